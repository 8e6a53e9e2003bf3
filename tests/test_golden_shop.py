"""Expected values on the hand-built shop (worked out by hand from the rules)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from tests import shop
from tillwise.operators import changes, sales
from tillwise.sources import schemas

START, END = "2024-12-30", "2025-01-05"


@pytest.fixture(scope="module")
def t(spark):
    return shop.build(spark)


def test_kpis(t):
    r = sales.sales_kpis(t, START, END).collect()[0]
    assert (r.total_revenue, r.total_transactions, r.average_transaction_value, r.top_payment_method) == (
        D("13000.00"), 5, 2600.0, "Cash")


def test_kpis_on_empty_range(t):
    r = sales.sales_kpis(t, "2030-01-01", "2030-01-02").collect()[0]
    assert (r.total_revenue, r.total_transactions, r.average_transaction_value, r.top_payment_method) == (
        0, 0, 0.0, None)


def test_weekly_trend_labels(t):
    got = [(r.date_label, r.total_revenue, r.total_sales_count)
           for r in sales.sales_trend(t, START, END, "weekly").collect()]
    assert got == [("2024-W53", D("12100.00"), 2), ("2025-W01", D("900.00"), 3)]


def test_sales_by_category(t):
    got = {r.category_name: (r.total_revenue, r.total_volume) for r in sales.sales_by_category(t, START, END).collect()}
    assert got == {"Rackets": (D("11000.00"), 3), "Shuttles": (D("1500.00"), 3)}


def test_payment_mix(t):
    got = {r.payment_method: r.usage_count for r in sales.payment_method_mix(t, START, END).collect()}
    assert got == {"Cash": 2, "GCash": 2, "Other": 1}


def test_top_selling(t):
    got = [(r.rank, r.product_id, r.total_sold, r.total_revenue, r.total_profit, r.margin_percent)
           for r in sales.top_selling_products(t, START, END).collect()]
    assert got == [(1, 4, 4, D("200.00"), D("120.00"), 60.0), (2, 3, 3, D("1500.00"), D("1500.00"), 100.0),
                   (3, 1, 2, D("10000.00"), D("4000.00"), 40.0), (4, 2, 1, D("1000.00"), D("400.00"), 40.0)]


def test_profitability(t):
    got = {r.product_id: (r.gross_profit, r.margin_percent)
           for r in sales.product_profitability(t, START, END).collect()}
    assert got == {1: (D("4000.00"), 40.0), 2: (D("400.00"), 40.0), 4: (D("120.00"), 60.0), 3: (D("0.00"), None)}


def test_summary_and_daily(t):
    s = sales.sales_summary(t, START, END).collect()[0]
    assert (s.total_transactions, s.total_sales, s.total_items_sold) == (5, D("13000.00"), 10)
    days = {r.date: r.total_items_sold for r in sales.daily_sales(t, START, END).collect()}
    assert days[dt.date(2025, 1, 2)] == 2 and len(days) == 4


def test_deletions(spark, t):
    ev = spark.createDataFrame(
        [(i, shop.T0, shop.T0, "product_delete", 1, pid) + (None,) * 15 for i, pid in enumerate(range(1, 8))] +
        [(20 + c, shop.T0, shop.T0, "category_delete", 1, None, None, None, c) + (None,) * 12 for c in (1, 2, 3, 9)],
        schemas.CHANGE_EVENTS)
    got = {r.product_id: r.outcome for r in changes.delete_products(t, ev).collect()}
    assert got == {1: "blocked", 2: "blocked", 3: "blocked", 4: "blocked", 5: "deleted", 6: "deleted",
                   7: "not_found"}
    cats = {r.category_id: r.outcome for r in changes.delete_categories(t, ev).collect()}
    assert cats == {1: "blocked", 2: "blocked", 3: "deleted", 9: "not_found"}


def _doc(tid, minute, lines, total="11000"):
    when = dt.datetime(2025, 1, 6, 9, 0) + dt.timedelta(minutes=minute)
    return (tid, when, when, 4, "Cash", D(total), D(total), None, "", [(p, q, None, None) for p, q in lines])


# Compatibility modes reproduce the legacy figures: revenue counted once per line,
# payment methods grouped by stored value, and stock checked line by line.

def test_compat_payment_mix(t):
    got = sorted((r.payment_method, r.usage_count) for r in sales.payment_method_mix(t, START, END, compat=True).collect())
    assert got == [("Cash", 2), ("GCash", 1), ("GCash", 1), ("Other", 1)]


def test_compat_summary(t):
    s = sales.sales_summary(t, START, END, compat=True).collect()[0]
    assert (s.total_transactions, s.total_sales, s.total_items_sold) == (7, D("17200.00"), 10)
