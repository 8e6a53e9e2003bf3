"""Runnable jobs: each takes a Spark session and a folder of shop tables and
returns the job's result as a DataFrame, with the job's default parameters.

These are the entry points a scheduler or notebook calls. The operators they
wrap take ``Tables`` and explicit parameters and can be composed freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.columns import cast_to
from tillwise.operators import browse, changes, exports, inventory, ledger, posting, reports, sales, sketches, users
from tillwise.plans import bundles, feed, nightly
from tillwise.session import scratch_path
from tillwise.sources.tables import load_tables
from tillwise.streaming import changes as stream_changes
from tillwise.streaming import sales as stream_sales
from tillwise.streaming import stock as stream_stock

# The store's posted history ends with November 2025; jobs that stamp rows or
# need "today" default to this moment so that reruns give the same rows.
DEFAULT_AS_OF = "2025-12-08 00:00:00"


# Sales aggregates -----------------------------------------------------------

def completed_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.completed_sales(load_tables(spark, folder))


def sales_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_kpis(load_tables(spark, folder))


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_trend(load_tables(spark, folder), period="weekly")


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_by_category(load_tables(spark, folder))


def payment_method_mix(spark: SparkSession, folder: str) -> DataFrame:
    return sales.payment_method_mix(load_tables(spark, folder))


def top_selling_products(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_selling_products(load_tables(spark, folder))


def product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return sales.product_profitability(load_tables(spark, folder), as_of=DEFAULT_AS_OF)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.daily_sales(load_tables(spark, folder))


def sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    return sales.sales_summary(load_tables(spark, folder))


def top_products_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    return sales.top_products_by_quantity(load_tables(spark, folder))


# Inventory --------------------------------------------------------------------

def low_stock_products(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.low_stock_products(load_tables(spark, folder))


def inventory_summary(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.inventory_summary(load_tables(spark, folder))


def inventory_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.inventory_by_category(load_tables(spark, folder))


def category_product_counts(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.category_product_counts(load_tables(spark, folder))


def resolve_settings(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.resolve_settings(load_tables(spark, folder))


def inventory_report(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.inventory_report(load_tables(spark, folder))


# Reports ----------------------------------------------------------------------

def daily_reports(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_reports(load_tables(spark, folder))


def weekly_reports(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_reports(load_tables(spark, folder))


def monthly_reports(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_reports(load_tables(spark, folder))


def latest_reports(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_reports(load_tables(spark, folder))


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_history(load_tables(spark, folder))


def report_metric_rows(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_metric_rows(load_tables(spark, folder))


def report_documents(spark: SparkSession, folder: str) -> DataFrame:
    return reports.report_documents(load_tables(spark, folder))


def upsert_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the Daily reports of 2025-11-24 .. 2025-12-07 into the stored reports."""
    t = load_tables(spark, folder)
    new = reports.as_report_rows("Daily", reports.daily_reports(t, "2025-11-24", "2025-12-07"))
    return reports.upsert_reports(t.reports, new, DEFAULT_AS_OF)


def backfill_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports of every run date of November 2025, as a timed run would make them."""
    t = load_tables(spark, folder)
    return reports.backfill_reports(t, "2025-11-01", "2025-11-30", as_of=DEFAULT_AS_OF)


# Browsing and lookups -----------------------------------------------------------

def search_products(spark: SparkSession, folder: str) -> DataFrame:
    """First page of the whole catalogue by name."""
    return browse.search_products(load_tables(spark, folder))


def product_lookup(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return browse.product_lookup(t, browse.scanned_barcodes(t))


def user_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every user id, username and email of the request feed, resolved to users."""
    t = load_tables(spark, folder)
    return browse.user_lookup(t, browse.named_users(t))


def clear_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Notifications that go when users who mark all as read clear them instead."""
    t = load_tables(spark, folder)
    requests = t.change_events.where("kind = 'notification_read_all'").selectExpr("user_id", "event_time AS cleared_at")
    removed = browse.cleared_notifications(t, requests)
    kept = t.notifications.join(removed.select("notification_id"), "notification_id", "left_anti")
    kept.write.parquet(scratch_path(spark, "notifications"))
    return removed


def stock_log_details(spark: SparkSession, folder: str) -> DataFrame:
    return browse.stock_log_details(load_tables(spark, folder))


def audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    return browse.audit_trail(load_tables(spark, folder))


def transaction_history(spark: SparkSession, folder: str) -> DataFrame:
    return browse.transaction_history(load_tables(spark, folder))


def transaction_details(spark: SparkSession, folder: str) -> DataFrame:
    return browse.transaction_details(load_tables(spark, folder))


def receipt_documents(spark: SparkSession, folder: str) -> DataFrame:
    return browse.receipt_documents(load_tables(spark, folder)).drop("document")


def reconcile_sale_totals(spark: SparkSession, folder: str) -> DataFrame:
    return browse.reconcile_sale_totals(load_tables(spark, folder))


def search_users(spark: SparkSession, folder: str) -> DataFrame:
    return browse.search_users(load_tables(spark, folder))


def notification_counts(spark: SparkSession, folder: str) -> DataFrame:
    return browse.notification_counts(load_tables(spark, folder))


def notification_inbox(spark: SparkSession, folder: str) -> DataFrame:
    return browse.notification_inbox(load_tables(spark, folder))


# Stock ledgers and alerts ---------------------------------------------------------

def sale_stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.sale_stock_ledger(load_tables(spark, folder))


def closing_stock_after_sales(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.closing_stock_after_sales(load_tables(spark, folder))


def sale_stock_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.sale_stock_alerts(load_tables(spark, folder))


def high_value_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.high_value_alerts(load_tables(spark, folder))


def sale_alert_notifications(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.sale_alert_notifications(load_tables(spark, folder))


def reconcile_stock_logs(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.reconcile_stock_logs(load_tables(spark, folder))


def apply_stock_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.apply_stock_adjustments(load_tables(spark, folder))


def adjustment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.adjustment_alerts(load_tables(spark, folder))


def adjust_stock(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.adjust_stock(load_tables(spark, folder))


# Sale posting -------------------------------------------------------------------------

def validate_sales(spark: SparkSession, folder: str) -> DataFrame:
    return posting.validate_sales(load_tables(spark, folder).sale_documents)


def check_stock(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return posting.check_stock(t, t.sale_documents)


def post_sale_documents(spark: SparkSession, folder: str) -> DataFrame:
    return posting.post_sale_documents(load_tables(spark, folder))


def nightly_run(spark: SparkSession, folder: str) -> DataFrame:
    """Post the waiting sales and stock counts and update their reports, published below spark.checkpoint.dir."""
    return nightly.nightly_run(load_tables(spark, folder), scratch_path(spark, "nightly_run"), "night", FEED_AS_OF)


# Catalogue, settings, sales and notification requests ---------------------------------

def validate_products(spark: SparkSession, folder: str) -> DataFrame:
    return changes.validate_products(load_tables(spark, folder))


def ingest_products(spark: SparkSession, folder: str) -> DataFrame:
    return cast_to(changes.ingest_products(load_tables(spark, folder)), changes.INGEST_COLUMNS)


def apply_product_patches(spark: SparkSession, folder: str) -> DataFrame:
    return changes.apply_product_patches(load_tables(spark, folder))


def product_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    return changes.product_change_audit(load_tables(spark, folder)).select(*changes.AUDIT_COLUMNS)


def price_change_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return changes.price_change_alerts(load_tables(spark, folder))


def delete_products(spark: SparkSession, folder: str) -> DataFrame:
    return changes.delete_products(load_tables(spark, folder)).select("product_id", "outcome")


def delete_categories(spark: SparkSession, folder: str) -> DataFrame:
    return changes.delete_categories(load_tables(spark, folder)).select("category_id", "outcome")


def apply_category_changes(spark: SparkSession, folder: str) -> DataFrame:
    return changes.apply_category_changes(load_tables(spark, folder))


def upsert_settings(spark: SparkSession, folder: str) -> DataFrame:
    return changes.upsert_settings(load_tables(spark, folder))


def set_sale_status(spark: SparkSession, folder: str) -> DataFrame:
    return changes.set_sale_status(load_tables(spark, folder))


def mark_notifications_read(spark: SparkSession, folder: str) -> DataFrame:
    return changes.mark_notifications_read(load_tables(spark, folder))


# Users and logins ---------------------------------------------------------------------------

# The request feed runs through December 2025; session views look at its end.
FEED_AS_OF = "2026-01-01 00:00:00"


def validate_users(spark: SparkSession, folder: str) -> DataFrame:
    return users.validate_users(load_tables(spark, folder))


def ingest_users(spark: SparkSession, folder: str) -> DataFrame:
    return users.ingest_users(load_tables(spark, folder)).select(*users.INGEST_USER_COLUMNS)


def apply_user_patches(spark: SparkSession, folder: str) -> DataFrame:
    return users.apply_user_patches(load_tables(spark, folder))


def retire_users(spark: SparkSession, folder: str) -> DataFrame:
    return users.retire_users(load_tables(spark, folder)).select("user_id", "outcome")


def login_lockouts(spark: SparkSession, folder: str) -> DataFrame:
    return users.login_lockouts(load_tables(spark, folder))


def security_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return users.security_alerts(load_tables(spark, folder))


def active_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return users.active_sessions(load_tables(spark, folder), FEED_AS_OF)


# The whole request feed ---------------------------------------------------------------------

def process_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed.process_change_feed(load_tables(spark, folder))


def audit_events(spark: SparkSession, folder: str) -> DataFrame:
    return feed.audit_events(load_tables(spark, folder))


def system_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts for users created by the feed and for November 2025's timed reports."""
    t = load_tables(spark, folder)
    timed = reports.backfill_reports(t, "2025-11-01", "2025-11-30", as_of=DEFAULT_AS_OF)
    return feed.system_alerts(t, timed, DEFAULT_AS_OF)


def rebuild_products_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return feed.rebuild_products_snapshot(load_tables(spark, folder))


def repair_stale_reports(spark: SparkSession, folder: str) -> DataFrame:
    return feed.repair_stale_reports(load_tables(spark, folder))


# Analyses of the stored tables ----------------------------------------------------------------

def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    return inventory.stock_cover(load_tables(spark, folder))


def stock_shrinkage(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.stock_shrinkage(load_tables(spark, folder))


def broken_references(spark: SparkSession, folder: str) -> DataFrame:
    return browse.broken_references(load_tables(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return sales.products_bought_together(load_tables(spark, folder))


# Sketches and exports -------------------------------------------------------------------------

def approx_sale_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_sale_value_quantiles(load_tables(spark, folder))


def approx_distinct_products_daily(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_products_daily(load_tables(spark, folder))


def export_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Back up the stored tables to a fresh folder below spark.checkpoint.dir; returns the manifest."""
    return exports.backup_tables(load_tables(spark, folder), scratch_path(spark, "export_snapshot"))


def export_sql_inserts(spark: SparkSession, folder: str) -> DataFrame:
    return exports.sql_inserts(load_tables(spark, folder))


# Streams: each runs over everything available in the folder's feed, keeping its
# checkpoint and state in a fresh folder below spark.checkpoint.dir ------------------------

def stream_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return stream_sales.stream_hourly_sales(spark, folder, scratch_path(spark, "stream_hourly_sales"))


def stream_sale_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return stream_sales.stream_sale_alerts(spark, load_tables(spark, folder), folder,
                                           scratch_path(spark, "stream_sale_alerts"))


def stream_sales_reports(spark: SparkSession, folder: str) -> DataFrame:
    return stream_sales.stream_sales_reports(spark, load_tables(spark, folder), folder,
                                             scratch_path(spark, "stream_sales_reports"), FEED_AS_OF)


def stream_period_reports(spark: SparkSession, folder: str) -> DataFrame:
    return stream_sales.stream_period_reports(spark, load_tables(spark, folder), folder,
                                              scratch_path(spark, "stream_period_reports"), FEED_AS_OF)


def stream_post_sales(spark: SparkSession, folder: str) -> DataFrame:
    return stream_sales.stream_post_sales(spark, load_tables(spark, folder), folder,
                                          scratch_path(spark, "stream_post_sales"))


def stream_stock_ledger(spark: SparkSession, folder: str) -> DataFrame:
    return stream_stock.stream_stock_ledger(spark, load_tables(spark, folder), folder,
                                            scratch_path(spark, "stream_stock_ledger"))


def stream_login_lockouts(spark: SparkSession, folder: str) -> DataFrame:
    return stream_stock.stream_login_lockouts(spark, load_tables(spark, folder), folder,
                                              scratch_path(spark, "stream_login_lockouts"))


def stream_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    return stream_changes.stream_change_feed(spark, load_tables(spark, folder), folder,
                                             scratch_path(spark, "stream_change_feed"))


# Bundles --------------------------------------------------------------------------------------

def sales_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return bundles.sales_dashboard(load_tables(spark, folder), period="monthly")


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """The sales report of the first half of 2025."""
    return bundles.sales_report(load_tables(spark, folder), "2025-01-01", "2025-06-30")


def validate_categories(spark: SparkSession, folder: str) -> DataFrame:
    return changes.validate_categories(load_tables(spark, folder))
