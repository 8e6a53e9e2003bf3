"""Reading the shop tables from a folder of Parquet files.

A folder holds one ``{table}.parquet`` per table (file or directory). Each is
read with its declared schema, so column types never depend on the files and
Catalyst can push filters and column pruning into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.schemas import ALL_TABLES


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(ALL_TABLES[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the shop tables of one folder, e.g. ``tables.products``.

    Frames can be overridden (``tables.with_table("products", df)``) so that
    jobs can run on a snapshot produced by an earlier job in the same plan.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 frames: dict[str, DataFrame] | None = None,
                 feed_order: tuple[str, str] = ("event_time", "event_id")):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = dict(frames or {})
        # The order in which requests of the feed are applied: by event time in
        # batch runs, by arrival (received_at) when the feed is streamed.
        self.feed_order = tuple(feed_order)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None:
                raise KeyError(f"table {name} is not available")
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.folder, frames, self.feed_order)

    def with_feed_order(self, columns: tuple[str, str]) -> "Tables":
        """The same tables, applying feed requests in the order of ``columns``."""
        return Tables(self.spark, self.folder, dict(self._frames), columns)


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
