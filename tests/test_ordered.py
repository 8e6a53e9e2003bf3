"""Per-key scans cut into hours equal plain per-key windows, also when one key
holds a third of the rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from tillwise.operators.ordered import previous_value, running_sums


def _skewed(spark, n=30_000):
    # Made up for the test: key 1 holds a third of the rows, the rest spread
    # over 500 keys; times repeat, and some keys, times and values are missing.
    return spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).when(F.col("id") % 500 > 5, F.col("id") % 500).alias("k"),
        F.when(F.col("id") % 101 > 0, F.timestamp_seconds((F.col("id") * 7919) % 100_000)).cast("timestamp_ntz").alias("t"),
        F.col("id").alias("seq"),
        F.when(F.col("id") % 7 > 0, (F.col("id") * 31) % 11 - 3).alias("v"))


def test_sums_equal_window(spark):
    df = _skewed(spark)
    w = Window.partitionBy("k").orderBy("t", "seq")
    late = F.when(F.col("v") > 4, F.col("t"))
    want = df.select("seq", F.sum(F.coalesce("v", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                     F.max(late).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"))
    got = running_sums(df, "k", ["t", "seq"], {"s": "v"}).select("seq", "s").join(
        running_sums(df, "k", ["t", "seq"], {"m": (late, "max")}, exclusive=True).select("seq", "m"), "seq")
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), tol=0)


def test_previous_equals_lag(spark):
    df = _skewed(spark)
    want = df.select("seq", F.lag("v").over(Window.partitionBy("k").orderBy("t", "seq")).alias("p"))
    got = previous_value(df, "k", ["t", "seq"], "v", "p").select("seq", "p")
    assert_same_rows(rows_of_spark(got), rows_of_spark(want), tol=0)
