"""Invariants across jobs: pages partition a result, totals agree, sessions
and documents follow their rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tillwise.operators import browse, sales


def test_pages_partition_the_search(tables):
    first = browse.search_products(tables, search="a", sort="price_asc", page=1, limit=7).collect()
    total, pages = first[0].total_matches, first[0].total_pages
    seen = []
    for page in range(1, pages + 1):
        rows = browse.search_products(tables, search="a", sort="price_asc", page=page, limit=7).collect()
        seen += [(r.position, r.product_id) for r in rows]
    assert [p for p, _ in seen] == list(range(1, total + 1))
    assert len({pid for _, pid in seen}) == total
    prices = [r.selling_price for r in browse.search_products(tables, search="a", sort="price_asc", page=1,
                                                               limit=total).collect()]
    assert prices == sorted(prices)


def test_revenue_agrees_across_jobs(tables):
    kpis = sales.sales_kpis(tables, "2025-01-01", "2025-12-31").collect()[0]
    trend = sales.sales_trend(tables, "2025-01-01", "2025-12-31", "weekly").agg(
        F.sum("total_revenue").alias("r"), F.sum("total_sales_count").alias("n")).collect()[0]
    summary = sales.sales_summary(tables, "2025-01-01", "2025-12-31").collect()[0]
    assert kpis.total_revenue == trend.r == summary.total_sales
    assert kpis.total_transactions == trend.n == summary.total_transactions


def test_pairs_of_very_large_baskets_are_made_in_parts(tables):
    pairs = {part: sorted(map(tuple, sales.products_bought_together(tables, part).collect())) for part in (1, 3, 64)}
    assert pairs[1] == pairs[3] == pairs[64] != []
