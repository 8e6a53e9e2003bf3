"""Stock replays: sliced per-key scans equal plain ones, and the interleaved
ledger equals a sequential model."""

from __future__ import annotations

import os
from collections import defaultdict

from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, rows_of_spark
from tillwise.operators import changes, ledger


def test_sale_ledger_with_hot_products_sliced(tables, duck):
    # A tiny row budget forces every busy product into many time slices.
    df = ledger.sale_stock_ledger(tables)
    assert_matches_sql(df, duck, ledger.SALE_STOCK_LEDGER_SQL)


def test_reconcile_sliced(tables, duck):
    df = ledger.reconcile_stock_logs(tables)
    assert_matches_sql(df, duck, ledger.RECONCILE_STOCK_LOGS_SQL)


def test_adjustments_sliced(tables, duck):
    df = ledger.apply_stock_adjustments(tables)
    assert_matches_sql(df, duck, ledger.APPLY_STOCK_ADJUSTMENTS_SQL)


def _adjust_stock_model(tables):
    stock = {r.product_id: r.quantity for r in tables.products.select("product_id", "quantity").collect()}
    sales = (tables.pos_transaction_items.join(tables.pos_transactions.select("transaction_id", "transaction_date"),
                                               "transaction_id")
             .select("item_id", "product_id", "quantity", "transaction_date").collect())
    adj = ledger.stock_requests(tables).where(F.col("reason").isNull()).collect()
    entries = defaultdict(list)
    for s in sales:
        entries[s.product_id].append((s.transaction_date, 0, s.item_id, "sale", "Sale", -s.quantity, None))
    for a in adj:
        entries[a.product_id].append((a.event_time, 1, a.event_id, "adjustment", a.change_type, None, a.quantity))
    out = []
    for pid, rows in entries.items():
        cur = stock.get(pid, 0)
        for ts, _, sid, src, ctype, delta, set_to in sorted(rows):
            new = cur + delta if set_to is None else set_to
            out.append((src, sid, pid, ctype, cur, new, new - cur, ts))
            cur = new
    return out


def test_adjust_stock_matches_sequential_model(tables):
    expected = _adjust_stock_model(tables)
    actual = ledger.adjust_stock(tables)
    from tests.compare import _norm
    assert_same_rows(rows_of_spark(actual), [tuple(_norm(x) for x in r) for r in expected], tol=0)


def test_adjust_stock_on_odd_rows(odd_tables):
    expected = _adjust_stock_model(odd_tables)
    from tests.compare import _norm
    assert_same_rows(rows_of_spark(ledger.adjust_stock(odd_tables)), [tuple(_norm(x) for x in r) for r in expected],
                     tol=0)


def test_alerts_to_everyone_are_spread_over_tasks(spark, tables):
    alerts = spark.range(4000).selectExpr("'all' as audience", "id as alert")
    before = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        notes = ledger.fan_out(alerts, tables.users.select("user_id", "role"))
        tasks = [r.n for r in notes.groupBy(F.spark_partition_id().alias("task")).agg(F.countDistinct("alert").alias("n")).collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(tasks) == 4000 and max(tasks) < 1500
    assert notes.count() == 4000 * tables.users.count()


def test_few_bytes_of_alerts_still_use_all_tasks(spark):
    # Made up: 8,000 short alerts to up to 50 users; adaptive execution is on, as in any job.
    users = spark.range(50).selectExpr("id as user_id", "if(id < 10, 'Admin', 'Staff') as role")
    alerts = spark.range(8000).selectExpr("if(id % 4 = 0, 'Admin', 'all') as audience", "id as alert")
    notes = ledger.fan_out(alerts, users)
    tasks = [r["count"] for r in notes.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == 6000 * 50 + 2000 * 10
    assert len(tasks) == int(spark.conf.get("spark.sql.shuffle.partitions")) and max(tasks) < sum(tasks) / 4


def test_alerts_stay_spread_when_recipients_are_too_many_to_broadcast(spark):
    # Made up: most alerts go to everyone. Without broadcasts, recipients are joined as if there were very many.
    users = spark.range(50).selectExpr("id as user_id", "if(id < 10, 'Admin', 'Staff') as role")
    alerts = spark.range(8000).selectExpr("if(id % 4 = 0, 'Admin', 'all') as audience", "id as alert")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        tasks = [r["count"] for r in ledger.fan_out(alerts, users).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(tasks) == 6000 * 50 + 2000 * 10 and max(tasks) < sum(tasks) / 4


def test_price_changes_alert_staff_with_both_prices(tables):
    """Each applied change of a selling price gives one alert, from the price before it to the new one."""
    price = {r.product_id: r.selling_price for r in tables.products.collect()}
    want = {}
    patches = changes.product_patches(tables).where("reason is null").orderBy("event_time", "event_id").collect()
    for p in patches:
        new = p.product.selling_price
        if "selling_price" in p.set_fields and new is not None:
            if new != price[p.product_id]:
                want[p.event_id] = (p.product_id, price[p.product_id], new, "Staff", "INVENTORY")
            price[p.product_id] = new
    got = {r.event_id: (r.related_id, r.old_price, r.new_price, r.audience, r.type) for r in changes.price_change_alerts(tables).collect()}
    assert got == want and want
