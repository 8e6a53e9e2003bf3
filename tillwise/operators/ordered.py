"""Per-key ordered scans that stay balanced when one key holds many rows.

Stock ledgers are running sums per product in time order, and one product can
sit on a tenth of all sale lines. A window partitioned by product alone would
put all of that product's rows in one task. Instead, every key is cut into
hours of its leading order column, and windows run per (key, hour). What the
earlier hours leave behind enters each hour as one more row, ahead of its own
rows, so no join is needed and the plan is the same at every size. A key has as
many of these rows as hours with data: under 90,000 in ten years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import with_scalars
from tillwise.functions.dates import ntz_micros
from tillwise.session import cut_lineage

SLICE_MICROS = 3_600_000_000
_SLICE, _IS_ROW = "_slice", "_is_row"


def _slice_number(df: DataFrame, lead: str) -> Column:
    """The hour of ``lead``, a time or a count of microseconds; NULLs come first, as they sort."""
    kind = dict(df.dtypes)[lead]
    micros = (F.col(lead) if kind == "bigint" else ntz_micros(lead) if kind == "timestamp_ntz"
              else F.unix_micros(F.col(lead)))
    return F.coalesce(F.floor(micros / F.lit(SLICE_MICROS)).cast("long"), F.lit(-(1 << 62)))


def _with_carried(x: DataFrame, carried: DataFrame) -> DataFrame:
    """Rows and what each slice takes over from the ones before it."""
    return x.withColumn(_IS_ROW, F.lit(True)).unionByName(
        carried.withColumn(_IS_ROW, F.lit(False)), allowMissingColumns=True)


def running_sums(df: DataFrame, key: str, order: list[str], sums: dict, exclusive: bool = False) -> DataFrame:
    """Running aggregates per ``key`` in ``order``. Each ``out: value`` of
    ``sums`` gives column ``out``: the sum of ``value`` (NULL as 0) over the
    key's rows up to and including the row, or over earlier rows only when
    ``exclusive``. A value given as ``(column, "max")`` gives the running
    maximum instead (NULL when there is none). ``order`` must be unique per
    key; its first column is a time, or microseconds as a long."""
    totals, values = {}, {}
    for i, (out, value) in enumerate(sums.items()):
        value, how = value if isinstance(value, tuple) else (value, "sum")
        value = F.col(value) if isinstance(value, str) else value
        values[f"_v{i}"] = F.coalesce(value, F.lit(0)).cast("long") if how == "sum" else value
        totals[f"_v{i}"] = out, {"sum": F.sum, "max": F.max}[how]
    x = df.withColumns({_SLICE: _slice_number(df, order[0]), **values})
    earlier = Window.partitionBy(key).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carried = x.groupBy(key, _SLICE).agg(*[total(v).alias(v) for v, (_, total) in totals.items()]).select(
        key, _SLICE, *[total(v).over(earlier).alias(v) for v, (_, total) in totals.items()])
    upto = Window.partitionBy(key, _SLICE).orderBy(_IS_ROW, *order).rowsBetween(
        Window.unboundedPreceding, -1 if exclusive else Window.currentRow)
    run = _with_carried(x, carried).select("*", *[
        (F.coalesce(total(v).over(upto), F.lit(0)) if total is F.sum else total(v).over(upto)).alias(out)
        for v, (out, total) in totals.items()])
    return run.where(_IS_ROW).drop(_SLICE, _IS_ROW, *values)


def numbered(df: DataFrame, out: str, after: DataFrame) -> DataFrame:
    """Number the rows from 1 on, continuing ``after`` (one row, one column; NULL counts as 0). Each partition is
    numbered on its own, from where the ones before it end; ``df`` is written once, so that its rows stay where they are."""
    kept = cut_lineage(df).withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)})
    before = kept.groupBy("_part").agg(F.count("*").alias("_n")).withColumn("_before", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).drop("_n")
    last = F.coalesce(F.col(after.columns[0]), F.lit(0))
    return with_scalars(kept.join(F.broadcast(before), "_part"), after).withColumn(
        out, last + F.col("_before") + F.col("_row") + 1).select(*[c for c in df.columns if c != out], out)


def previous_value(df: DataFrame, key: str, order: list[str], value: str, out: str) -> DataFrame:
    """``value`` of the previous row of the same key in ``order`` (NULL for the first)."""
    x = df.withColumns({_SLICE: _slice_number(df, order[0]), "_v": F.col(value)})
    carried = x.groupBy(key, _SLICE).agg(F.max_by("_v", F.struct(*order)).alias("_v")).withColumn(
        "_v", F.lag("_v").over(Window.partitionBy(key).orderBy(_SLICE)))
    before = Window.partitionBy(key, _SLICE).orderBy(_IS_ROW, *order)
    run = _with_carried(x, carried).withColumn(out, F.lag("_v").over(before))
    return run.where(_IS_ROW).drop(_SLICE, _IS_ROW, "_v")
