"""Declared schemas of the stored shop tables and of the incoming feeds.

Tables are always read with these schemas; nothing is inferred. Money is
``decimal(12,2)``, wall-clock times are ``timestamp_ntz`` (the store's local
clock, no zone) and ids are 64-bit.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


PRODUCT_CATEGORIES = T.StructType([
    _f("category_id", T.LongType()),
    _f("category_name", T.StringType()),
    _f("description", T.StringType()),
])

PRODUCTS = T.StructType([
    _f("product_id", T.LongType()),
    _f("barcode", T.StringType()),
    _f("product_name", T.StringType()),
    _f("category_id", T.LongType()),
    _f("cost_price", MONEY),
    _f("selling_price", MONEY),
    _f("quantity", T.IntegerType()),
    _f("reorder_level", T.IntegerType()),
    _f("status", T.StringType()),
    _f("date_added", TS),
    _f("last_updated", TS),
])

USERS = T.StructType([
    _f("user_id", T.LongType()),
    _f("full_name", T.StringType()),
    _f("username", T.StringType()),
    _f("email", T.StringType()),
    _f("role", T.StringType()),
    _f("status", T.StringType()),
    _f("created_at", TS),
    _f("last_login", TS),
    _f("last_updated", TS),
    _f("failed_login_attempts", T.IntegerType()),
    _f("lockout_until", TS),
])

POS_TRANSACTIONS = T.StructType([
    _f("transaction_id", T.LongType()),
    _f("user_id", T.LongType()),
    _f("transaction_date", TS),
    _f("payment_method", T.StringType()),
    _f("total_amount", MONEY),
    _f("amount_paid", MONEY),
    _f("change_due", MONEY),
    _f("status", T.StringType()),
    _f("remarks", T.StringType()),
])

POS_TRANSACTION_ITEMS = T.StructType([
    _f("item_id", T.LongType()),
    _f("transaction_id", T.LongType()),
    _f("product_id", T.LongType()),
    _f("quantity", T.IntegerType()),
    _f("unit_price", MONEY),
    _f("total_price", MONEY),
])

STOCK_LOGS = T.StructType([
    _f("log_id", T.LongType()),
    _f("product_id", T.LongType()),
    _f("user_id", T.LongType()),
    _f("change_type", T.StringType()),
    _f("quantity_change", T.IntegerType()),
    _f("previous_quantity", T.IntegerType()),
    _f("new_quantity", T.IntegerType()),
    _f("timestamp", TS),
])

NOTIFICATIONS = T.StructType([
    _f("notification_id", T.LongType()),
    _f("user_id", T.LongType()),
    _f("message", T.StringType()),
    _f("type", T.StringType()),
    _f("related_id", T.LongType()),
    _f("status", T.StringType()),
    _f("created_at", TS),
])

AUDIT_LOG = T.StructType([
    _f("audit_id", T.LongType()),
    _f("user_id", T.LongType()),
    _f("action", T.StringType()),
    _f("table_name", T.StringType()),
    _f("record_id", T.LongType()),
    _f("timestamp", TS),
])

REPORTS = T.StructType([
    _f("report_id", T.LongType()),
    _f("report_type", T.StringType()),
    _f("period_start", T.DateType()),
    _f("period_end", T.DateType()),
    _f("generated_by", T.LongType()),
    _f("total_sales", T.DecimalType(22, 2)),
    _f("total_transactions", T.LongType()),
    _f("format", T.StringType()),
    _f("data", T.StringType()),
    _f("file_path", T.StringType()),
    _f("created_at", TS),
])

SESSIONS = T.StructType([
    _f("session_id", T.LongType()),
    _f("user_id", T.LongType()),
    _f("expires_at", TS),
])

SYSTEM_SETTINGS = T.StructType([
    _f("setting_key", T.StringType()),
    _f("setting_value", T.StringType()),
    _f("updated_at", TS),
])

SALE_LINE = T.StructType([
    _f("product_id", T.LongType()),
    _f("quantity", T.IntegerType()),
    _f("unit_price", MONEY),
    _f("total_price", MONEY),
])

SALE_DOCUMENTS = T.StructType([
    _f("transaction_id", T.LongType()),
    _f("transaction_date", TS),
    _f("received_at", TS),
    _f("user_id", T.LongType()),
    _f("payment_method", T.StringType()),
    _f("total_amount", MONEY),
    _f("amount_paid", MONEY),
    _f("change_due", MONEY),
    _f("remarks", T.StringType()),
    _f("items", T.ArrayType(SALE_LINE)),
])

PRODUCT_BODY = T.StructType([
    _f("barcode", T.StringType()),
    _f("product_name", T.StringType()),
    _f("category_id", T.LongType()),
    _f("cost_price", MONEY),
    _f("selling_price", MONEY),
    _f("quantity", T.IntegerType()),
    _f("reorder_level", T.IntegerType()),
    _f("status", T.StringType()),
])

USER_BODY = T.StructType([
    _f("full_name", T.StringType()),
    _f("username", T.StringType()),
    _f("email", T.StringType()),
    _f("role", T.StringType()),
    _f("status", T.StringType()),
])

CATEGORY_BODY = T.StructType([
    _f("category_name", T.StringType()),
    _f("description", T.StringType()),
])

CHANGE_EVENTS = T.StructType([
    _f("event_id", T.LongType()),
    _f("event_time", TS),
    _f("received_at", TS),
    _f("kind", T.StringType()),
    _f("actor_id", T.LongType()),
    _f("product_id", T.LongType()),
    _f("transaction_id", T.LongType()),
    _f("user_id", T.LongType()),
    _f("category_id", T.LongType()),
    _f("notification_id", T.LongType()),
    _f("quantity", T.IntegerType()),
    _f("change_type", T.StringType()),
    _f("status", T.StringType()),
    _f("username", T.StringType()),
    _f("password_ok", T.BooleanType()),
    _f("setting_key", T.StringType()),
    _f("setting_value", T.StringType()),
    _f("set_fields", T.ArrayType(T.StringType())),
    _f("product", PRODUCT_BODY),
    _f("user", USER_BODY),
    _f("category", CATEGORY_BODY),
])

# The stored tables, in backup order, and the two incoming feeds.
STORED_TABLES: dict[str, T.StructType] = {
    "product_categories": PRODUCT_CATEGORIES,
    "products": PRODUCTS,
    "users": USERS,
    "pos_transactions": POS_TRANSACTIONS,
    "pos_transaction_items": POS_TRANSACTION_ITEMS,
    "stock_logs": STOCK_LOGS,
    "notifications": NOTIFICATIONS,
    "audit_log": AUDIT_LOG,
    "reports": REPORTS,
    "system_settings": SYSTEM_SETTINGS,
}

FEEDS: dict[str, T.StructType] = {
    "sale_documents": SALE_DOCUMENTS,
    "change_events": CHANGE_EVENTS,
}

ALL_TABLES: dict[str, T.StructType] = {**STORED_TABLES, "sessions": SESSIONS, **FEEDS}
