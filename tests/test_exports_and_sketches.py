"""Backups read back equal, SQL statements follow the literal rules, and the
sketches stay inside their error bounds."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from tillwise.operators import exports, sketches
from tillwise.sources.schemas import STORED_TABLES
from tillwise.sources.tables import Tables, load_tables


def test_backup_reads_back_equal(spark, scratch):
    src = load_tables(spark, os.path.join(data_root(), "odd"))
    man = {r.table_name: r.row_count for r in exports.backup_tables(src, scratch).collect()}
    back = Tables(spark, scratch)
    for name, schema in STORED_TABLES.items():
        a, b = src.get(name), back.get(name)
        assert b.schema == schema
        assert man[name] == a.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _literal(v):
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "1" if v else "0"
    if isinstance(v, (int, decimal.Decimal)):
        return str(v)
    if isinstance(v, dt.datetime):
        return "'" + v.strftime("%Y-%m-%d %H:%M:%S") + "'"
    if isinstance(v, dt.date):
        return "'" + v.strftime("%Y-%m-%d") + " 00:00:00'"
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


def test_sql_inserts_follow_literal_rules(spark):
    src = load_tables(spark, os.path.join(data_root(), "odd"))
    for name, schema in STORED_TABLES.items():
        got = sorted(r.statement for r in exports.insert_statements(name, src.get(name)).collect())
        cols = ", ".join(f"`{f.name}`" for f in schema.fields)
        want = sorted(f"INSERT INTO `{name}` ({cols}) VALUES (" + ", ".join(_literal(v) for v in row) + ");"
                      for row in src.get(name).collect())
        assert got == want, name


def test_quantiles_within_rank_error(tables):
    got = {r.month: r for r in sketches.approx_sale_value_quantiles(tables).collect()}
    rows = tables.pos_transactions.where(F.col("status") == "Completed").select(
        F.date_format("transaction_date", "yyyy-MM").alias("m"), "total_amount").collect()
    by_month = {}
    for r in rows:
        by_month.setdefault(r.m, []).append(r.total_amount)
    assert set(got) == set(by_month)
    for m, vals in by_month.items():
        vals.sort()
        n = len(vals)
        assert got[m].n == n
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (m, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (m, q)


def test_distinct_products_within_five_percent(tables):
    got = sketches.approx_distinct_products_daily(tables).collect()
    t = tables.pos_transactions.where(F.col("status") == "Completed").select(
        "transaction_id", F.to_date("transaction_date").alias("date"))
    exact = {r.date: (r.d, r.n) for r in tables.pos_transaction_items.join(t, "transaction_id").groupBy("date").agg(
        F.countDistinct("product_id").alias("d"), F.count(F.lit(1)).alias("n")).collect()}
    assert len(got) == len(exact)
    close = 0
    for r in got:
        d, n = exact[r.date]
        assert r.lines_count == n and r.distinct_products <= n
        close += abs(r.distinct_products - d) <= 0.05 * d
    assert close >= 0.95 * len(got)
