"""Pages far down a sorted result equal the ones that a plain sort gives."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tillwise.operators import browse


@pytest.mark.parametrize("page,limit", [(2, 7), (40, 11), (143, 7), (144, 7), (3, 400), (2, 5_000)])
def test_far_pages(spark, page, limit):
    # 1,003 rows with many equal and missing names, made up for the test
    df = spark.range(1_003).select("id", F.when(F.col("id") % 5 > 0, (F.col("id") * 7919 % 13).cast("string")).alias("name"))
    order = [F.col("name").desc(), F.col("id").asc()]
    near, far = (browse.page_of(df, order, page, limit, n).orderBy("position") for n in (10_000, 0))
    assert rows_of_spark(far) == rows_of_spark(near)
    want = sorted(df.collect(), key=lambda r: (r.name is None, [-ord(c) for c in r.name or ""] + [1], r.id))
    assert [r.id for r in far.collect()] == [r.id for r in want][(page - 1) * limit:page * limit]


def test_far_page_of_nothing(spark):
    df = spark.range(0)
    assert browse.page_of(df, [F.col("id")], 9, 10, 0).collect() == []
