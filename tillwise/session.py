"""Spark session settings for the shop jobs, and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution (runtime re-planning, skewed
# join splitting, partition coalescing), the store's wall clock read as UTC so
# that no zone shifts apply, and Arrow for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# For written outputs: ids that follow each other are stored as differences.
PARQUET_OPTIONS = {"parquet.writer.version": "PARQUET_2_0"}


def build_session(master: str | None = None, app_name: str = "tillwise",
                  conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``
    (or the context's checkpoint directory), or None when neither is set."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root or None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so that later plans
    start from it and a lost executor does not recompute its history."""
    if checkpoint_root(df.sparkSession) is None:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return df.checkpoint()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    if root is None:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job state")
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
