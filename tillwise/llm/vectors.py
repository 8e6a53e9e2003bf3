"""Vector columns as integer matrices, and totals that hot keys share.

Vectors are scaled to whole numbers once, so that sums over any number of rows are exact and do
not depend on how Spark deals them to tasks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.textarrays import keep_table

#: A key counts as heavy from this share of all rows on, so there are at most as many heavy keys as this says.
HEAVY_KEYS = 1_000


def whole_vectors(df: DataFrame, id: str, vector: str, scale: int, shift: int = 0, also: tuple[str, ...] = ()) -> DataFrame:
    """``id``, the columns ``also`` and ``x``: every entry as floor(scale * entry) + shift.

    Rows whose vector is null or empty, or holds null or non-finite entries, are left out. So are those whose
    vector is not as long as most are; of two lengths that are as common, the longer one stays.
    """
    found = df.select(F.col(id).alias("id"), *also, F.col(vector).cast("array<double>").alias("x")).where(
        (F.size("x") > 0) & ~F.exists("x", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))))
    length = found.groupBy(F.size("x").alias("length")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first()
    found = found.where(F.size("x") == (length.length if length else 0))
    return found.withColumn("x", F.transform("x", lambda c: F.floor(c * scale) + shift))


def matrix(batch: pa.RecordBatch, name: str = "x") -> np.ndarray:
    """A batch's vectors as rows."""
    return batch.column(name).flatten().to_numpy().reshape(batch.num_rows, -1)


def summed(df: DataFrame, compute: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...], kind: str = "double") -> np.ndarray:
    """The sum over all rows of arrays of one ``shape``, which ``compute`` gives for a batch. Tasks add up their own
    batches first and executors add up the tasks, so only one such array reaches the driver."""
    def add(batches):
        total = np.zeros(shape, dtype=np.int64 if kind == "long" else np.float64)
        for batch in batches:
            if batch.num_rows:
                total += compute(batch)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    found = df.mapInArrow(add, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(int(np.prod(shape)), dtype=np.int64 if kind == "long" else np.float64)
    total[found["place"].to_numpy()] = found["value"].to_numpy()
    return total.reshape(shape)


def join_totals(df: DataFrame, key: str, rows: int, totals: DataFrame) -> DataFrame:
    """Add to each row what ``totals`` has for its ``key`` (null matches null); ``n`` says how many rows share the key.

    Keys with more than a thousandth of all ``rows`` are fewer than a thousand, so these are broadcast, and no task
    gets all rows of such a key. The others are joined by key.
    """
    totals = keep_table(totals.withColumnRenamed(key, "_key"), "totals")
    heavy = F.col("n") * HEAVY_KEYS > rows
    same = F.col(key).eqNullSafe(F.col("_key"))
    frequent = F.broadcast(totals.where(heavy))
    return df.join(frequent, same).drop("_key").unionByName(
        df.join(frequent, same, "left_anti").join(totals.where(~heavy), same).drop("_key"))
