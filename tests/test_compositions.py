"""Compositions agree with the jobs they are built from."""

from __future__ import annotations

from tests.compare import _norm, assert_same_rows, rows_of_spark
from tillwise.operators import  sales
from tillwise.plans import bundles


def test_dashboard_parts_equal_the_jobs(tables):
    row = bundles.sales_dashboard(tables, "2025-01-01", "2025-06-30", "monthly").collect()[0]
    assert tuple(row.summary) == tuple(sales.sales_kpis(tables, "2025-01-01", "2025-06-30").collect()[0])
    assert_same_rows([tuple(_norm(v) for v in x) for x in row.sales_trend],
                     rows_of_spark(sales.sales_trend(tables, "2025-01-01", "2025-06-30", "monthly")), tol=0)
    assert_same_rows([tuple(_norm(v) for v in x) for x in row.top_products],
                     rows_of_spark(sales.top_selling_products(tables, "2025-01-01", "2025-06-30")), tol=0)
    assert_same_rows([tuple(_norm(v) for v in x) for x in row.payment_methods],
                     rows_of_spark(sales.payment_method_mix(tables, "2025-01-01", "2025-06-30")), tol=0)


def test_sales_report_totals_equal_kpis(tables):
    row = bundles.sales_report(tables, "2025-01-01", "2025-06-30").collect()[0]
    kpis = sales.sales_kpis(tables, "2025-01-01", "2025-06-30").collect()[0]
    assert row.summary.total_sales == kpis.total_revenue
    assert row.summary.total_transactions == kpis.total_transactions
    assert sum(d.transaction_count for d in row.daily_sales) == kpis.total_transactions
