"""Backups and SQL exports of the stored tables.

A backup writes every table with its declared schema and then a manifest of
(table, schema, row count); the manifest is written last, so a backup without
one is incomplete. The SQL export renders each row as an INSERT statement,
with one distributed text writer per table rather than one string in memory.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.text import sql_literal
from tillwise.sources.schemas import STORED_TABLES
from tillwise.sources.tables import Tables, table_path


def manifest(tables: Tables) -> DataFrame:
    """(table_name, schema_ddl, row_count) per stored table, repeats counted."""
    parts = []
    for name, schema in STORED_TABLES.items():
        parts.append(tables.get(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(schema.simpleString()).alias("schema_ddl"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def backup_tables(tables: Tables, out_dir: str) -> DataFrame:
    """Write every stored table as ``out_dir/{table}.parquet`` (the layout
    :class:`Tables` reads) and then the manifest under ``out_dir/_manifest``;
    returns the manifest as read back. Each backup needs a folder of its own:
    tables of an earlier one are never replaced."""
    spark = tables.spark
    for name in STORED_TABLES:
        tables.get(name).write.parquet(table_path(out_dir, name))
    written = Tables(spark, out_dir)
    man = manifest(written)
    man.write.parquet(os.path.join(out_dir, "_manifest"))
    return spark.read.parquet(os.path.join(out_dir, "_manifest"))


def insert_statements(name: str, df: DataFrame) -> DataFrame:
    """(table_name, statement) with one INSERT per row of ``df`` as table ``name``."""
    schema = STORED_TABLES[name]
    cols = ", ".join(f"`{f.name}`" for f in schema.fields)
    values = F.concat_ws(", ", *[sql_literal(F.col(f.name), f.dataType) for f in schema.fields])
    stmt = F.concat(F.lit(f"INSERT INTO `{name}` ({cols}) VALUES ("), values, F.lit(");"))
    return df.select(F.lit(name).alias("table_name"), stmt.alias("statement"))


def sql_inserts(tables: Tables) -> DataFrame:
    """One INSERT statement per row of every stored table."""
    out = None
    for name in STORED_TABLES:
        part = insert_statements(name, tables.get(name))
        out = part if out is None else out.unionByName(part)
    return out


def write_sql_inserts(tables: Tables, out_dir: str) -> None:
    """Write the statements as text files, one folder per table."""
    for name in STORED_TABLES:
        insert_statements(name, tables.get(name)).select("statement").write.mode("overwrite").text(
            os.path.join(out_dir, name))
