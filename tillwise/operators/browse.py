"""Browsing and lookup jobs: catalogue search, barcode lookup, ledgers, sale
history and documents, notifications and the user directory.

Paging never numbers the whole result with a global window: a page near the
start is a distributed top-k (``orderBy().offset().limit()``), one far down is
found by counting ranges of the sorted result, and positions are numbered
inside that page only; match totals come from a separate aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillwise.functions.columns import ceil_div, with_scalars
from tillwise.functions.dates import exact_times, ntz_micros, whole_days
from tillwise.functions.money import money_text
from tillwise.functions.text import matches_any
from tillwise.operators.ordered import running_sums
from tillwise.session import scratch_path
from tillwise.sources.tables import Tables

NEAR_ROWS = 100_000
SALE_LINE_TYPE = ("array<struct<item_id:bigint,product_id:bigint,product_name:string,barcode:string,"
                  "quantity:int,unit_price:decimal(12,2),total_price:decimal(12,2)>>")


def _far_rows(df: DataFrame, order: list[Column], skip: int, limit: int) -> DataFrame:
    """``limit`` rows after the first ``skip``. The rows are dealt into ranges of ``order``, each a folder of its own,
    and only the ranges that the page touches are read again; the others are just counted."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, "sorted-ranges")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.partitionBy("_range").parquet(path)
    ranges = spark.read.schema(StructType([*df.schema.fields, StructField("_range", IntegerType())])).parquet(path)
    before, touched, passed = 0, [], 0
    for part, size in sorted(map(tuple, ranges.groupBy("_range").count().collect())):
        if before + size <= skip:
            passed = before + size
        elif before < skip + limit:
            touched.append(part)
        before += size
    return ranges.where(F.col("_range").isin(touched)).drop("_range").orderBy(*order).offset(skip - passed).limit(limit)


def page_of(df: DataFrame, order: list[Column], page: int, limit: int, near_rows: int = NEAR_ROWS) -> DataFrame:
    """Rows of one page of ``df`` sorted by ``order`` with their 1-based position
    in the whole sorted result, plus total and total_pages. Pages that end within the
    first ``near_rows`` are gathered in one task with all rows before them."""
    page = max(int(page), 1)
    limit = max(int(limit), 1)
    skip = (page - 1) * limit
    if skip and skip + limit > near_rows:
        rows = _far_rows(df, order, skip, limit)
    else:
        rows = df.orderBy(*order).offset(skip).limit(limit) if skip else df.orderBy(*order).limit(limit)
    rows = rows.withColumn("position", (F.row_number().over(Window.orderBy(*order)) + skip).cast("long"))
    total = df.agg(F.count(F.lit(1)).alias("total"))
    return with_scalars(rows, total).withColumn(
        "total_pages", ceil_div(F.col("total"), F.lit(limit)))


def sort_products(option: str | None) -> list[Column]:
    """Catalogue sort options; anything unknown sorts by name ascending."""
    if option == "price_asc":
        key = [F.col("selling_price").asc()]
    elif option == "price_desc":
        key = [F.col("selling_price").desc()]
    elif option == "newest":
        key = [F.col("date_added").desc()]
    elif option == "name_desc":
        key = [F.lower(F.col("product_name")).desc()]
    else:
        key = [F.lower(F.col("product_name")).asc()]
    return key + [F.col("product_id").asc()]


def search_products(tables: Tables, search: str | None = None, category_id: int | None = None,
                    status: str | None = None, sort: str | None = None, page: int = 1,
                    limit: int = 10) -> DataFrame:
    """One page of the catalogue filtered by category, status and a text term."""
    p = tables.products
    if category_id is not None:
        p = p.where(F.col("category_id") == F.lit(category_id))
    if status is not None:
        p = p.where(F.col("status") == F.lit(status))
    cats = tables.product_categories.select("category_id", "category_name")
    p = p.join(cats, "category_id", "left")
    p = p.where(matches_any(search, "product_name", "barcode", "category_name"))
    out = page_of(p, sort_products(sort), page, limit)
    return out.select("position", "product_id", "product_name", "barcode", "category_name", "selling_price",
                      "quantity", "status", F.col("total").alias("total_matches"), "total_pages"
                      ).orderBy("position")


def scanned_barcodes(tables: Tables) -> DataFrame:
    """Barcodes sent in product requests of the feed, standing for till scans."""
    ev = tables.change_events.where(F.col("kind").isin("product_create", "product_patch"))
    return ev.select(F.col("product.barcode").alias("barcode")).where(F.col("barcode").isNotNull())


def product_lookup(tables: Tables, scans: DataFrame) -> DataFrame:
    """Resolve scanned barcodes (column ``barcode``) to products, exactly."""
    codes = scans.select("barcode").distinct()
    p = tables.products.select("product_id", "barcode", "product_name", "category_id", "selling_price",
                               "quantity", "status")
    cats = tables.product_categories.select("category_id", "category_name")
    hit = codes.join(p, "barcode", "left").join(cats, "category_id", "left")
    return hit.select("barcode", F.col("product_id").isNotNull().alias("found"), "product_id", "product_name",
                      "category_name", "selling_price", "quantity", "status")


def stock_log_details(tables: Tables, product_id: int | None = None, change_type: str | None = None,
                      start_time=None, end_time=None) -> DataFrame:
    """Ledger rows with product and user names, newest first."""
    s = tables.stock_logs
    if product_id is not None:
        s = s.where(F.col("product_id") == F.lit(product_id))
    if change_type is not None:
        s = s.where(F.col("change_type") == F.lit(change_type))
    s = s.where(exact_times("timestamp", start_time, end_time))
    p = tables.products.select("product_id", "product_name")
    u = tables.users.select("user_id", F.col("full_name").alias("user_name"))
    out = s.join(p, "product_id", "left").join(u, "user_id", "left")
    return out.select("log_id", "product_id", "product_name", "user_id", "user_name", "change_type",
                      "quantity_change", "previous_quantity", "new_quantity", "timestamp"
                      ).orderBy(F.desc("timestamp"), F.desc("log_id"))


def audit_trail(tables: Tables, user_id: int | None = None, table_name: str | None = None,
                start_time=None, end_time=None) -> DataFrame:
    """Audit rows with the actor's name, newest first."""
    a = tables.audit_log
    if user_id is not None:
        a = a.where(F.col("user_id") == F.lit(user_id))
    if table_name is not None:
        a = a.where(F.col("table_name") == F.lit(table_name))
    a = a.where(exact_times("timestamp", start_time, end_time))
    u = tables.users.select("user_id", F.col("full_name").alias("user_name"))
    out = a.join(u, "user_id", "left")
    return out.select("audit_id", "user_id", "user_name", "action", "table_name", "record_id", "timestamp"
                      ).orderBy(F.desc("timestamp"), F.desc("audit_id"))


def transaction_history(tables: Tables, start_date=None, end_date=None, status: str | None = None,
                        page: int = 1, limit: int = 10) -> DataFrame:
    """One page of sales with the cashier's name, newest first."""
    t = tables.pos_transactions.where(whole_days("transaction_date", start_date, end_date))
    if status is not None:
        t = t.where(F.col("status") == F.lit(status))
    u = tables.users.select("user_id", F.col("full_name").alias("cashier_name"))
    t = t.join(u, "user_id", "left")
    out = page_of(t, [F.col("transaction_date").desc(), F.col("transaction_id").desc()], page, limit)
    return out.select("position", "transaction_id", "transaction_date", "user_id", "cashier_name",
                      "payment_method", "total_amount", "status", "total", "total_pages").orderBy("position")


def _named_lines(tables: Tables) -> DataFrame:
    """Sale lines with product name and barcode (NULL for unknown products)."""
    items = tables.pos_transaction_items
    p = tables.products.select("product_id", "product_name", "barcode")
    return items.join(p, "product_id", "left")


def transaction_details(tables: Tables) -> DataFrame:
    """Each sale as one nested document with its lines ordered by item_id."""
    lines = _named_lines(tables)
    nested = lines.groupBy("transaction_id").agg(F.sort_array(F.collect_list(F.struct(
        "item_id", "product_id", "product_name", "barcode", "quantity", "unit_price", "total_price"))).alias("items"))
    t = tables.pos_transactions
    u = tables.users.select("user_id", F.col("full_name").alias("cashier_name"))
    out = t.join(nested, "transaction_id", "left").join(u, "user_id", "left")
    return out.select("transaction_id", "transaction_date", "user_id", "cashier_name", "payment_method",
                      "total_amount", "amount_paid", "change_due", "status", "remarks",
                      F.coalesce(F.col("items"), F.array().cast(SALE_LINE_TYPE)).cast(SALE_LINE_TYPE).alias("items"))


def receipt_documents(tables: Tables, store_name: str = "SPORTS GOODS STORE") -> DataFrame:
    """A text receipt per sale: cashier (or N/A), one line per item and the total."""
    lines = _named_lines(tables).select(
        "transaction_id", "item_id",
        F.format_string("%sx %s @%s = %s", F.col("quantity").cast("string"),
                        F.coalesce(F.col("product_name"), F.lit("Unknown product")),
                        money_text("unit_price"), money_text("total_price")).alias("text"))
    per_sale = lines.groupBy("transaction_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "text"))).alias("l"))
    t = tables.pos_transactions
    u = tables.users.select("user_id", "full_name")
    out = t.join(per_sale, "transaction_id", "left").join(u, "user_id", "left")
    text_lines = F.coalesce(F.transform("l", lambda x: x["text"]), F.array().cast("array<string>"))
    cashier = F.coalesce(F.col("full_name"), F.lit("N/A"))
    doc = F.array_join(F.concat(
        F.array(F.lit(store_name), F.concat(F.lit("Date: "), F.date_format("transaction_date", "yyyy-MM-dd HH:mm:ss")),
                F.concat(F.lit("Receipt #"), F.col("transaction_id").cast("string")),
                F.concat(F.lit("Cashier: "), cashier)),
        text_lines,
        F.array(F.concat(F.lit("TOTAL: "), money_text("total_amount")))), "\n")
    return out.select("transaction_id", "transaction_date", cashier.alias("cashier"),
                      text_lines.alias("lines"), F.col("total_amount").alias("total"), doc.alias("document"))


def reconcile_sale_totals(tables: Tables) -> DataFrame:
    """Sales whose header total differs from their lines, or with lines whose
    total is not quantity times unit price."""
    items = tables.pos_transaction_items
    per_sale = items.groupBy("transaction_id").agg(
        F.sum("total_price").alias("lines_total"), F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("total_price") != F.col("quantity") * F.col("unit_price")).alias("bad_lines"))
    t = tables.pos_transactions.select("transaction_id", "status", "total_amount")
    j = t.join(per_sale, "transaction_id", "left").select(
        "transaction_id", "status", "total_amount",
        F.coalesce("lines_total", F.lit(0)).cast("decimal(22,2)").alias("lines_total"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"))
    j = j.withColumn("difference", (F.col("total_amount") - F.col("lines_total")).cast("decimal(22,2)"))
    return j.where((F.col("difference") != 0) | (F.col("bad_lines") > 0)).select(
        "transaction_id", "status", "total_amount", "lines_total", "difference", "n_lines", "bad_lines")


def search_users(tables: Tables, search: str | None = None, role: str | None = None,
                 status: str | None = None) -> DataFrame:
    """User directory without credentials, by full name ignoring case."""
    u = tables.users
    if role is not None:
        u = u.where(F.col("role") == F.lit(role))
    if status is not None:
        u = u.where(F.col("status") == F.lit(status))
    u = u.where(matches_any(search, "full_name", "username", "email"))
    return u.select("user_id", "full_name", "username", "email", "role", "status", "created_at", "last_login",
                    "last_updated").orderBy(F.lower(F.col("full_name")), "user_id")


def notification_counts(tables: Tables) -> DataFrame:
    """Per user: notifications and unread ones, 0 when none."""
    n = tables.notifications.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "Unread").alias("unread"))
    u = tables.users.select("user_id")
    return u.join(n, "user_id", "left").select(
        "user_id", F.coalesce("total", F.lit(0)).cast("long").alias("total"),
        F.coalesce("unread", F.lit(0)).cast("long").alias("unread"))


def notification_inbox(tables: Tables, page: int = 1, limit: int = 10) -> DataFrame:
    """One page of each user's notifications, newest first, with counts."""
    page, limit = max(int(page), 1), max(int(limit), 1)
    n = tables.notifications.join(tables.users.select("user_id"), "user_id", "left_semi")
    w = Window.partitionBy("user_id").orderBy(F.desc("created_at"), F.desc("notification_id"))
    # A filter on row_number lets Spark keep only the first page*limit rows per
    # user in each partition before the shuffle, so a heavy recipient stays cheap.
    ranked = n.withColumn("position", F.row_number().over(w).cast("long")).where(
        F.col("position") <= page * limit).where(F.col("position") > (page - 1) * limit)
    counts = n.groupBy("user_id").agg(F.count(F.lit(1)).alias("total"),
                                      F.count_if(F.col("status") == "Unread").alias("unread_count"))
    out = ranked.join(counts, "user_id")
    return out.select("user_id", "position", "notification_id", "message", "type", "related_id", "status",
                      "created_at", F.col("total").cast("long"), F.col("unread_count").cast("long"),
                      ceil_div("total", F.lit(limit)).alias("total_pages")).orderBy("user_id", "position")


SEARCH_USERS_SQL = """
SELECT user_id, full_name, username, email, role, status, created_at, last_login, last_updated FROM users
"""

NOTIFICATION_COUNTS_SQL = """
SELECT u.user_id, count(n.notification_id)::BIGINT AS total,
       count(n.notification_id) FILTER (WHERE n.status = 'Unread')::BIGINT AS unread
FROM users u LEFT JOIN notifications n ON n.user_id = u.user_id GROUP BY u.user_id
"""

NOTIFICATION_INBOX_SQL = """
WITH n AS (SELECT * FROM notifications WHERE user_id IN (SELECT user_id FROM users)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC, notification_id DESC) AS position,
             count(*) OVER (PARTITION BY user_id) AS total,
             count(*) FILTER (WHERE status = 'Unread') OVER (PARTITION BY user_id) AS unread_count
      FROM n)
SELECT user_id, position::BIGINT, notification_id, message, type, related_id, status, created_at,
       total::BIGINT, unread_count::BIGINT, ceil(total / 10.0)::BIGINT AS total_pages
FROM r WHERE position <= 10
"""

#: Columns that name rows of other tables: (table, column) by the table and key they point to.
REFERENCES = {
    ("pos_transactions", "transaction_id"): [("pos_transaction_items", "transaction_id")],
    ("products", "product_id"): [("pos_transaction_items", "product_id"), ("stock_logs", "product_id")],
    ("product_categories", "category_id"): [("products", "category_id")],
    ("users", "user_id"): [("pos_transactions", "user_id"), ("stock_logs", "user_id"), ("notifications", "user_id"),
                           ("audit_log", "user_id"), ("sessions", "user_id"), ("reports", "generated_by")],
}


def broken_references(tables: Tables) -> DataFrame:
    """Ids that stored rows refer to but that no row has, with the number of rows that hold each.

    Rows are counted by id first, so a join moves each distinct id once, however many rows hold it."""
    found = []
    for (target, key), columns in REFERENCES.items():
        held = reduce(DataFrame.unionByName, [
            tables.get(table).where(F.col(column).isNotNull()).groupBy(F.col(column).alias("missing_id")).agg(F.count("*").alias("row_count"))
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "missing_id", "row_count")
            for table, column in columns])
        found.append(held.join(tables.get(target).select(F.col(key).alias("missing_id")), "missing_id", "left_anti").select(held.columns))
    return reduce(DataFrame.unionByName, found)


BROKEN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS missing_id, count(*) AS row_count FROM {table} "
    f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {target}) GROUP BY {column}"
    for (target, key), columns in REFERENCES.items() for table, column in columns)

RECONCILE_SALE_TOTALS_SQL = """
WITH s AS (
  SELECT t.transaction_id, t.status, t.total_amount, coalesce(sum(i.total_price), 0)::DECIMAL(22,2) AS lines_total,
         count(i.item_id)::BIGINT AS n_lines,
         count(i.item_id) FILTER (WHERE i.total_price <> i.quantity * i.unit_price)::BIGINT AS bad_lines
  FROM pos_transactions t LEFT JOIN pos_transaction_items i ON i.transaction_id = t.transaction_id
  GROUP BY t.transaction_id, t.status, t.total_amount)
SELECT transaction_id, status, total_amount, lines_total, (total_amount - lines_total)::DECIMAL(22,2) AS difference,
       n_lines, bad_lines
FROM s WHERE total_amount <> lines_total OR bad_lines > 0
"""

TRANSACTION_HISTORY_SQL = """
WITH m AS (SELECT t.*, u.full_name AS cashier_name FROM pos_transactions t LEFT JOIN users u ON u.user_id = t.user_id),
r AS (SELECT *, row_number() OVER (ORDER BY transaction_date DESC, transaction_id DESC) AS position,
             count(*) OVER () AS total FROM m)
SELECT position::BIGINT, transaction_id, transaction_date, user_id, cashier_name, payment_method, total_amount, status,
       total::BIGINT, ceil(total / 10.0)::BIGINT AS total_pages
FROM r WHERE position <= 10
"""

STOCK_LOG_DETAILS_SQL = """
SELECT s.log_id, s.product_id, p.product_name, s.user_id, u.full_name AS user_name, s.change_type, s.quantity_change,
       s.previous_quantity, s.new_quantity, s.timestamp
FROM stock_logs s LEFT JOIN products p ON p.product_id = s.product_id LEFT JOIN users u ON u.user_id = s.user_id
"""

AUDIT_TRAIL_SQL = """
SELECT a.audit_id, a.user_id, u.full_name AS user_name, a.action, a.table_name, a.record_id, a.timestamp
FROM audit_log a LEFT JOIN users u ON u.user_id = a.user_id
"""

TRANSACTION_DETAILS_SQL = """
WITH l AS (
  SELECT i.transaction_id,
         list({'item_id': i.item_id, 'product_id': i.product_id, 'product_name': p.product_name,
               'barcode': p.barcode, 'quantity': i.quantity, 'unit_price': i.unit_price,
               'total_price': i.total_price} ORDER BY i.item_id) AS items
  FROM pos_transaction_items i LEFT JOIN products p ON p.product_id = i.product_id GROUP BY i.transaction_id)
SELECT t.transaction_id, t.transaction_date, t.user_id, u.full_name AS cashier_name, t.payment_method, t.total_amount,
       t.amount_paid, t.change_due, t.status, t.remarks, coalesce(l.items, []) AS items
FROM pos_transactions t LEFT JOIN l ON l.transaction_id = t.transaction_id LEFT JOIN users u ON u.user_id = t.user_id
"""

SEARCH_PRODUCTS_SQL = """
WITH m AS (
  SELECT p.*, c.category_name FROM products p LEFT JOIN product_categories c ON c.category_id = p.category_id
),
r AS (SELECT *, row_number() OVER (ORDER BY lower(product_name), product_id) AS position, count(*) OVER () AS total
      FROM m)
SELECT position::BIGINT, product_id, product_name, barcode, category_name, selling_price, quantity, status,
       total::BIGINT AS total_matches, ceil(total / 10.0)::BIGINT AS total_pages
FROM r WHERE position <= 10
"""

PRODUCT_LOOKUP_SQL = """
WITH s AS (SELECT DISTINCT product.barcode AS barcode FROM change_events
           WHERE kind IN ('product_create', 'product_patch') AND product.barcode IS NOT NULL)
SELECT s.barcode, p.product_id IS NOT NULL AS found, p.product_id, p.product_name, c.category_name, p.selling_price,
       p.quantity, p.status
FROM s LEFT JOIN products p ON p.barcode = s.barcode LEFT JOIN product_categories c ON c.category_id = p.category_id
"""


def lookup_users(tables: Tables, keys: DataFrame, by: str = "user_id") -> DataFrame:
    """Users whose ``by`` column (user_id, username or email) equals a value of
    ``keys``' column of that name; names and emails compare ignoring case.
    Returns the directory columns, never credentials."""
    u = tables.users
    k = keys.select(F.col(by).alias("_k")).distinct()
    if by in ("username", "email"):
        u = u.withColumn("_k", F.lower(by))
        k = k.select(F.lower("_k").alias("_k"))
    else:
        u = u.withColumn("_k", F.col(by))
    return u.join(k, "_k", "left_semi").select(
        "user_id", "full_name", "username", "email", "role", "status", "created_at", "last_login", "last_updated")


def named_users(tables: Tables) -> DataFrame:
    """The distinct ways in which requests name users: ``field`` (user_id, username or email) and ``value``."""
    named = F.array(*[F.struct(F.lit(field).alias("field"), F.col(column).cast("string").alias("value")) for field, column in (
        ("user_id", "user_id"), ("user_id", "actor_id"), ("username", "username"), ("email", "user.email"))])
    return tables.change_events.select(F.explode(named).alias("n")).select("n.*").where("value is not null").distinct()


def user_lookup(tables: Tables, keys: DataFrame) -> DataFrame:
    """Users that match each ``field`` and ``value``; names and emails match in any letter case. A pair that matches
    nobody keeps one row with ``found`` false. Credentials are never read."""
    u = tables.users.select("user_id", "full_name", "username", "email", "role", "status")
    named = F.array(F.struct(F.lit("user_id").alias("field"), F.col("user_id").cast("string").alias("match")),
                    *[F.struct(F.lit(c).alias("field"), F.lower(c).alias("match")) for c in ("username", "email")])
    known = u.select("*", F.explode(named).alias("n")).select("*", "n.field", "n.match").drop("n")
    hit = keys.withColumn("match", F.lower("value")).join(known, ["field", "match"], "left")
    return hit.select("field", "value", F.col("user_id").isNotNull().alias("found"), *u.columns)


USER_LOOKUP_SQL = """
WITH k AS (SELECT 'user_id' AS field, user_id::VARCHAR AS value FROM change_events
           UNION SELECT 'user_id', actor_id::VARCHAR FROM change_events
           UNION SELECT 'username', username FROM change_events UNION SELECT 'email', "user".email FROM change_events)
SELECT k.field, k.value, u.user_id IS NOT NULL AS found, u.user_id, u.full_name, u.username, u.email, u.role, u.status
FROM k LEFT JOIN users u ON CASE k.field WHEN 'user_id' THEN u.user_id::VARCHAR = k.value
  WHEN 'username' THEN lower(u.username) = lower(k.value) ELSE lower(u.email) = lower(k.value) END
WHERE k.value IS NOT NULL
"""


def cleared_notifications(tables: Tables, requests: DataFrame) -> DataFrame:
    """The notifications that requests (``user_id``, ``cleared_at``) remove: all that the user had by then, with the
    time of the first request that took them."""
    n = tables.notifications.select("notification_id", "user_id", "status", F.col("created_at").alias("at"), F.lit(1).alias("rank"))
    asked = requests.where("user_id is not null and cleared_at is not null").select("user_id", F.col("cleared_at").alias("at"), F.lit(0).alias("rank")).distinct()
    # Newest first, requests before the notifications of their moment: the last request seen is the first that took a notification.
    both = n.unionByName(asked, allowMissingColumns=True).withColumn("back", -ntz_micros("at"))
    request = F.when(F.col("rank") == 0, F.struct("back", "at"))
    seen = running_sums(both, "user_id", ["back", "rank", "notification_id"], {"request": (request, "max")})
    return seen.where("rank = 1 and request is not null").select("notification_id", "user_id", "status", F.col("request.at").alias("cleared_at"))


CLEARED_NOTIFICATIONS_SQL = """
SELECT n.notification_id, n.user_id, n.status, min(e.event_time) AS cleared_at
FROM notifications n JOIN change_events e ON e.kind = 'notification_read_all' AND e.user_id = n.user_id AND e.event_time >= n.created_at
GROUP BY ALL
"""

RECEIPT_DOCUMENTS_SQL = """
WITH l AS (
  SELECT i.transaction_id,
         list(i.quantity || 'x ' || coalesce(p.product_name, 'Unknown product') || ' @'
              || printf('%.2f', i.unit_price) || ' = ' || printf('%.2f', i.total_price) ORDER BY i.item_id) AS lines
  FROM pos_transaction_items i LEFT JOIN products p ON p.product_id = i.product_id GROUP BY i.transaction_id)
SELECT t.transaction_id, t.transaction_date, coalesce(u.full_name, 'N/A') AS cashier,
       coalesce(l.lines, []) AS lines, t.total_amount AS total
FROM pos_transactions t LEFT JOIN l ON l.transaction_id = t.transaction_id LEFT JOIN users u ON u.user_id = t.user_id
"""
