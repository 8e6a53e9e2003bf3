"""Stock ledgers: replaying sales and stock counts against product stock,
checking the stored ledger, and the alerts these movements raise.

All per-product replays use the balanced running sums of
:mod:`tillwise.operators.ordered`, so a product on a large share of the lines
does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import cast_to
from tillwise.functions.money import money_text
from tillwise.operators.ordered import previous_value, running_sums
from tillwise.session import cut_lineage
from tillwise.sources.tables import Tables

#: Range of user ids whose recipients share a list.
LIST_IDS = 1000

SALE_ORDER = ["transaction_date", "transaction_id", "item_id"]


def _sale_lines(tables: Tables) -> DataFrame:
    """Lines of existing sales (any status) with the sale's time and cashier."""
    t = tables.pos_transactions.select("transaction_id", "transaction_date", "user_id")
    items = tables.pos_transaction_items.select("item_id", "transaction_id", "product_id", "quantity")
    return items.join(t, "transaction_id")


def _opening(tables: Tables) -> DataFrame:
    return tables.products.select("product_id", F.col("quantity").cast("long").alias("opening"))


def sale_stock_ledger(tables: Tables) -> DataFrame:
    """One Sale ledger row per line of an existing sale, replayed per product in
    (transaction_date, transaction_id, item_id) order from products.quantity
    (0 for unknown products). Cancelled and refunded sales still count."""
    lines = _sale_lines(tables)
    run = running_sums(lines, "product_id", SALE_ORDER, {"sold": "quantity"})
    run = run.join(_opening(tables), "product_id", "left")
    opening = F.coalesce(F.col("opening"), F.lit(0))
    new_q = opening - F.col("sold")
    out = run.select(
        "item_id", "transaction_id", "product_id", "user_id", F.lit("Sale").alias("change_type"),
        (-F.col("quantity")).cast("long").alias("quantity_change"),
        (new_q + F.col("quantity")).cast("long").alias("previous_quantity"),
        new_q.cast("long").alias("new_quantity"),
        F.col("transaction_date").alias("timestamp"))
    return out


def closing_stock_after_sales(tables: Tables) -> DataFrame:
    """Per product in the catalogue or on a sale line: opening stock, units sold
    (all statuses) and what remains."""
    sold = _sale_lines(tables).groupBy("product_id").agg(F.sum("quantity").alias("units_sold"))
    p = _opening(tables).withColumn("in_catalog", F.lit(True))
    j = p.join(sold, "product_id", "full")
    opening = F.coalesce(F.col("opening"), F.lit(0)).cast("long")
    units = F.coalesce(F.col("units_sold"), F.lit(0)).cast("long")
    return j.select("product_id", F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
                    opening.alias("opening_quantity"), units.alias("units_sold"),
                    (opening - units).alias("closing_quantity"))


def sale_stock_alerts(tables: Tables, critical: int = 10, low: int = 20) -> DataFrame:
    """CRITICAL_STOCK or LOW_STOCK per sale line whose product's stock after the
    whole sale is at or under the bands; lines of unknown products give none."""
    ledger = sale_stock_ledger(tables).join(
        tables.products.select("product_id"), "product_id", "left_semi")
    per_sale_product = Window.partitionBy("transaction_id", "product_id")
    after = F.max_by("new_quantity", "item_id").over(per_sale_product)
    x = ledger.withColumn("stock_after", after)
    kind = (F.when(F.col("stock_after") <= critical, F.lit("CRITICAL_STOCK"))
            .when(F.col("stock_after") <= low, F.lit("LOW_STOCK")))
    x = x.withColumn("type", kind).where(F.col("type").isNotNull())
    return x.select("item_id", "transaction_id", "product_id", "type", F.col("stock_after").cast("long"),
                    F.col("timestamp").alias("created_at"))


def high_value_alerts(tables: Tables, threshold: str = "10000.00") -> DataFrame:
    """A SALES alert to admins for every sale whose total reaches the threshold."""
    t = tables.pos_transactions.where(F.col("total_amount") >= F.lit(threshold).cast("decimal(12,2)"))
    return t.select(
        "transaction_id", F.lit("SALES").alias("type"), F.lit("Admin").alias("audience"),
        F.col("total_amount").alias("amount"),
        F.format_string("High-value sale #%s: %s", F.col("transaction_id").cast("string"),
                        money_text("total_amount")).alias("message"),
        F.col("transaction_date").alias("created_at"))


def recipients(users: DataFrame) -> DataFrame:
    """(audience, user_id): everyone is in audience 'all' and in their role."""
    every = users.select(F.lit("all").alias("audience"), "user_id")
    by_role = users.where(F.col("role").isNotNull()).select(F.col("role").alias("audience"), "user_id")
    return every.unionByName(by_role)


def fan_out(alerts: DataFrame, users: DataFrame) -> DataFrame:
    """One Unread notification per (alert, recipient). ``alerts`` carries an ``audience`` ('all' or a role). Recipients
    meet the alerts as lists, so that what is joined grows with the users and not with their notifications. The alerts are
    dealt over a fixed number of tasks: by their own few bytes, adaptive execution would leave the notifications of all to
    a handful. They stay there, and each task reads the lists: a join by audience would move all alerts to everyone into
    one task once the lists are too large to broadcast. The notifications of an alert follow each other by recipient,
    which files store in little space."""
    lists = recipients(users).groupBy("audience", F.floor(F.col("user_id") / LIST_IDS).alias("_list")).agg(
        F.sort_array(F.collect_list(F.struct("user_id"))).alias("_list_users")).drop("_list")
    tasks = int(alerts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = alerts.repartition(tasks, F.xxhash64(*[F.col(f"`{c}`") for c in alerts.columns]))
    return dealt.join(lists.hint("shuffle_replicate_nl"), "audience").select("*", F.explode("_list_users").alias("_to")).select(
        "audience", *[c for c in alerts.columns if c != "audience"], "_to.user_id", F.lit("Unread").alias("status"))


def notification_id(*alert: str) -> Column:
    """An id from what tells the alert (``alert`` columns) and the recipient: consecutive for recipients with consecutive ids."""
    return F.shiftrightunsigned(F.xxhash64(*alert), 2) + F.col("user_id")


def sale_alert_notifications(tables: Tables, critical: int = 10, low: int = 20,
                             threshold: str = "10000.00") -> DataFrame:
    """Stock alerts of posted sales to every user, SALES alerts to every Admin."""
    stock = sale_stock_alerts(tables, critical, low).select(
        F.lit("all").alias("audience"), F.concat(F.lit("item:"), F.col("item_id").cast("string")).alias("alert_key"),
        "type", F.col("product_id").alias("related_id"), F.col("transaction_id").alias("source_transaction_id"),
        F.format_string("%s: product %s has %s left after sale #%s", F.col("type"),
                        F.col("product_id").cast("string"), F.col("stock_after").cast("string"),
                        F.col("transaction_id").cast("string")).alias("message"),
        "created_at")
    sales = high_value_alerts(tables, threshold).select(
        F.col("audience"), F.concat(F.lit("sale:"), F.col("transaction_id").cast("string")).alias("alert_key"),
        "type", F.col("transaction_id").alias("related_id"), F.col("transaction_id").alias("source_transaction_id"),
        "message", "created_at")
    out = fan_out(stock.unionByName(sales), tables.users.select("user_id", "role"))
    return out.select("user_id", "alert_key", "type", "related_id", "source_transaction_id", "status", "message",
                      "created_at")


def reconcile_stock_logs(tables: Tables) -> DataFrame:
    """Stored ledger rows that do not add up, or do not start where the
    product's previous row (by timestamp, log_id) ended."""
    s = tables.stock_logs.select("log_id", "product_id", "quantity_change", "previous_quantity", "new_quantity",
                                 "timestamp")
    x = previous_value(s, "product_id", ["timestamp", "log_id"], "new_quantity", "expected_previous")
    arith = F.col("new_quantity") != F.col("previous_quantity") + F.col("quantity_change")
    cont = F.col("expected_previous").isNotNull() & (F.col("previous_quantity") != F.col("expected_previous"))
    problem = (F.when(arith & cont, F.lit("both")).when(arith, F.lit("arithmetic"))
               .when(cont, F.lit("continuity")))
    out = x.withColumn("problem", problem).where(F.col("problem").isNotNull())
    return out.select("log_id", "product_id", "problem", "previous_quantity",
                      F.col("expected_previous").cast("int"),
                      (F.col("previous_quantity") - F.col("expected_previous")).cast("long").alias("gap"))


def stock_shrinkage(tables: Tables) -> DataFrame:
    """Units lost per product and calendar month, by the stored ledger, valued at today's cost (NULL when unknown).

    ``written_off_units`` left stock other than by a sale; ``vanished_units`` are missing between where a row starts and
    where the product's previous row ended. Months without losses have no row."""
    s = tables.stock_logs.select("log_id", "product_id", "change_type", "quantity_change", "previous_quantity", "new_quantity", "timestamp")
    x = previous_value(s, "product_id", ["timestamp", "log_id"], "new_quantity", "_ended")
    sale = F.lower(F.trim("change_type")) == "sale"
    lost = x.groupBy("product_id", F.trunc("timestamp", "month").alias("month")).agg(
        F.sum(F.when(~sale & (F.col("quantity_change") < 0), -F.col("quantity_change").cast("long")).otherwise(0)).alias("written_off_units"),
        F.sum(F.coalesce(F.greatest(F.col("_ended").cast("long") - F.col("previous_quantity"), F.lit(0)), F.lit(0))).alias("vanished_units"))
    units = F.col("written_off_units") + F.col("vanished_units")
    return lost.where(units > 0).join(tables.products.select("product_id", "cost_price"), "product_id", "left").select(
        "product_id", "month", "written_off_units", "vanished_units", (units * F.col("cost_price")).cast("decimal(38,2)").alias("lost_value"))


STOCK_SHRINKAGE_SQL = """
WITH s AS (SELECT *, lag(new_quantity) OVER (PARTITION BY product_id ORDER BY timestamp, log_id) AS ended FROM stock_logs),
m AS (SELECT product_id, date_trunc('month', timestamp)::DATE AS month,
             sum(CASE WHEN quantity_change < 0 AND lower(trim(change_type)) <> 'sale' THEN -quantity_change ELSE 0 END)::BIGINT AS w,
             sum(greatest(coalesce(ended - previous_quantity, 0), 0))::BIGINT AS v
      FROM s GROUP BY ALL)
SELECT m.product_id, m.month, m.w, m.v, ((m.w + m.v) * p.cost_price)::DECIMAL(38,2)
FROM m LEFT JOIN products p ON p.product_id = m.product_id WHERE m.w + m.v > 0
"""


# Stock counts from the request feed ---------------------------------------------

def stock_requests(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """Stock count requests, one per event_id, checked: outcome applied or
    rejected with reason unknown_product or invalid_quantity."""
    ev = events if events is not None else tables.change_events
    req = (ev.where(F.col("kind") == "stock_adjustment")
           .select("event_id", "event_time", "received_at", "actor_id", "product_id", "quantity", "change_type")
           .dropDuplicates(["event_id"]))
    t_col, id_col = tables.feed_order
    req = req.withColumn("_ord_t", F.col(t_col)).withColumn("_ord_id", F.col(id_col))
    known = tables.products.select("product_id", F.lit(True).alias("_known"))
    users = tables.users.select(F.col("user_id").alias("actor_id"), F.lit(True).alias("_actor"))
    r = req.join(known, "product_id", "left").join(users, "actor_id", "left")
    reason = (F.when(F.col("product_id").isNull() | F.col("_known").isNull(), F.lit("unknown_product"))
              .when(F.col("quantity").isNull() | (F.col("quantity") < 0), F.lit("invalid_quantity")))
    return r.select("event_id", "event_time", "received_at", "_ord_t", "_ord_id", "product_id", "quantity",
                    F.when(F.col("_actor"), F.col("actor_id")).alias("user_id"),
                    F.coalesce(F.col("change_type"), F.lit("Adjustment")).alias("change_type"),
                    reason.alias("reason"))


def apply_stock_adjustments(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """Apply absolute stock counts per product in (event_time, event_id) order,
    starting from products.quantity. Rejected requests change nothing."""
    req = stock_requests(tables, events)
    ok = req.where(F.col("reason").isNull())
    prev = previous_value(ok, "product_id", ["_ord_t", "_ord_id"], "quantity", "_prev")
    prev = prev.join(tables.products.select("product_id", F.col("quantity").alias("_stock")), "product_id")
    applied = prev.select(
        "event_id", "product_id", F.lit("applied").alias("outcome"), F.lit(None).cast("string").alias("reason"),
        "user_id", "change_type", F.coalesce("_prev", "_stock").alias("previous_quantity"),
        F.col("quantity").alias("new_quantity"),
        (F.col("quantity") - F.coalesce("_prev", "_stock")).alias("quantity_change"),
        F.col("event_time").alias("timestamp"))
    rejected = req.where(F.col("reason").isNotNull()).select(
        "event_id", "product_id", F.lit("rejected").alias("outcome"), "reason", "user_id",
        F.lit(None).cast("string").alias("change_type"), F.lit(None).cast("int").alias("previous_quantity"),
        F.lit(None).cast("int").alias("new_quantity"), F.lit(None).cast("int").alias("quantity_change"),
        F.col("event_time").alias("timestamp"))
    out = applied.unionByName(rejected)
    return cast_to(out, [("event_id", "bigint"), ("product_id", "bigint"), ("outcome", "string"),
                         ("reason", "string"), ("user_id", "bigint"), ("change_type", "string"),
                         ("previous_quantity", "int"), ("new_quantity", "int"), ("quantity_change", "int"),
                         ("timestamp", "timestamp_ntz")])


def adjustment_alerts(tables: Tables, adjustments: DataFrame | None = None) -> DataFrame:
    """LOW_STOCK to admins when a count is at or under the reorder level;
    INVENTORY to staff when it is above 0 and the type is not Sale."""
    adj = adjustments if adjustments is not None else apply_stock_adjustments(tables)
    a = adj.where(F.col("outcome") == "applied").join(
        tables.products.select("product_id", "product_name", "reorder_level"), "product_id")
    low = a.where(F.col("new_quantity") <= F.col("reorder_level")).select(
        "event_id", F.lit("LOW_STOCK").alias("type"), F.lit("Admin").alias("audience"),
        F.col("product_id").alias("related_id"), "new_quantity",
        F.format_string("Low stock: %s is down to %s", F.col("product_name"),
                        F.col("new_quantity").cast("string")).alias("message"),
        F.col("timestamp").alias("created_at"))
    inv = a.where((F.col("new_quantity") > 0) & (F.col("change_type") != "Sale")).select(
        "event_id", F.lit("INVENTORY").alias("type"), F.lit("Staff").alias("audience"),
        F.col("product_id").alias("related_id"), "new_quantity",
        F.format_string("Stock updated: %s now has %s", F.col("product_name"),
                        F.col("new_quantity").cast("string")).alias("message"),
        F.col("timestamp").alias("created_at"))
    return low.unionByName(inv)


def adjust_stock(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """One ledger interleaving sale lines (any status) with applied stock counts
    per product, in (time, sales before counts, id) order from products.quantity.

    Counts and sales are replayed with :func:`replay_stock`."""
    sales = _sale_lines(tables).select(
        F.lit("sale").alias("source"), F.col("item_id").alias("source_id"), "product_id",
        F.lit("Sale").alias("change_type"), F.col("transaction_date").alias("timestamp"),
        F.lit(0).alias("kind_rank"), F.col("quantity").cast("long").alias("sold"),
        F.lit(None).cast("long").alias("set_to"))
    req = stock_requests(tables, events).where(F.col("reason").isNull())
    counts = req.select(
        F.lit("adjustment").alias("source"), F.col("event_id").alias("source_id"), "product_id", "change_type",
        F.col("event_time").alias("timestamp"), F.lit(1).alias("kind_rank"), F.lit(0).cast("long").alias("sold"),
        F.col("quantity").cast("long").alias("set_to"))
    entries = sales.unionByName(counts)
    out = replay_stock(entries, _opening(tables), ["timestamp", "kind_rank", "source_id"])
    return out.select("source", "source_id", "product_id", "change_type", "previous_quantity", "new_quantity",
                      (F.col("new_quantity") - F.col("previous_quantity")).cast("long").alias("quantity_change"),
                      "timestamp")


def replay_stock(entries: DataFrame, opening: DataFrame, order: list[str]) -> DataFrame:
    """Replay stock entries per product in ``order`` from ``opening``
    (product_id, opening; 0 when missing). An entry either sells ``sold`` units
    or, when ``set_to`` is not NULL, sets the stock to it. Adds
    previous_quantity and new_quantity.

    The stock before an entry is the latest earlier count (or the opening stock)
    less the units sold since; both come with the entry from ordered passes."""
    run = running_sums(entries, "product_id", order, {"_sold": "sold"}, exclusive=True)
    count = F.when(F.col("set_to").isNotNull(), F.struct(*order, "set_to", "_sold"))
    run = running_sums(cut_lineage(run), "product_id", order, {"_count": (count, "max")}, exclusive=True).join(
        opening, "product_id", "left")
    since = F.col("_sold") - F.coalesce(F.col("_count._sold"), F.lit(0))
    previous = F.coalesce(F.col("_count.set_to"), F.col("opening"), F.lit(0)) - since
    run = run.withColumn("previous_quantity", previous.cast("long"))
    new = F.coalesce(F.col("set_to"), F.col("previous_quantity") - F.coalesce("sold", F.lit(0)))
    return run.withColumn("new_quantity", new.cast("long")).drop("_sold", "_count", "opening")


SALE_STOCK_LEDGER_SQL = """
WITH l AS (
  SELECT i.item_id, i.transaction_id, i.product_id, t.user_id, i.quantity, t.transaction_date,
         coalesce(p.quantity, 0) AS opening,
         sum(i.quantity) OVER (PARTITION BY i.product_id ORDER BY t.transaction_date, i.transaction_id, i.item_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sold
  FROM pos_transaction_items i JOIN pos_transactions t ON t.transaction_id = i.transaction_id
  LEFT JOIN products p ON p.product_id = i.product_id)
SELECT item_id, transaction_id, product_id, user_id, 'Sale' AS change_type, (-quantity)::BIGINT AS quantity_change,
       (opening - sold + quantity)::BIGINT AS previous_quantity, (opening - sold)::BIGINT AS new_quantity,
       transaction_date AS timestamp
FROM l
"""

CLOSING_STOCK_AFTER_SALES_SQL = """
WITH sold AS (
  SELECT i.product_id, sum(i.quantity) AS units FROM pos_transaction_items i
  JOIN pos_transactions t ON t.transaction_id = i.transaction_id GROUP BY i.product_id)
SELECT coalesce(p.product_id, s.product_id) AS product_id, p.product_id IS NOT NULL AS in_catalog,
       coalesce(p.quantity, 0)::BIGINT AS opening_quantity, coalesce(s.units, 0)::BIGINT AS units_sold,
       (coalesce(p.quantity, 0) - coalesce(s.units, 0))::BIGINT AS closing_quantity
FROM products p FULL JOIN sold s ON s.product_id = p.product_id
"""

SALE_STOCK_ALERTS_SQL = f"""
WITH led AS ({SALE_STOCK_LEDGER_SQL}),
k AS (SELECT led.*, last_value(new_quantity) OVER (PARTITION BY transaction_id, product_id ORDER BY item_id
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS stock_after
      FROM led WHERE product_id IN (SELECT product_id FROM products))
SELECT item_id, transaction_id, product_id,
       CASE WHEN stock_after <= 10 THEN 'CRITICAL_STOCK' ELSE 'LOW_STOCK' END AS type,
       stock_after::BIGINT AS stock_after, timestamp AS created_at
FROM k WHERE stock_after <= 20
"""

RECONCILE_STOCK_LOGS_SQL = """
WITH s AS (SELECT *, lag(new_quantity) OVER (PARTITION BY product_id ORDER BY timestamp, log_id) AS expected_previous
           FROM stock_logs),
f AS (SELECT *, new_quantity <> previous_quantity + quantity_change AS a,
             expected_previous IS NOT NULL AND previous_quantity <> expected_previous AS c FROM s)
SELECT log_id, product_id, CASE WHEN a AND c THEN 'both' WHEN a THEN 'arithmetic' ELSE 'continuity' END AS problem,
       previous_quantity, expected_previous::INTEGER AS expected_previous,
       (previous_quantity - expected_previous)::BIGINT AS gap
FROM f WHERE a OR c
"""

APPLY_STOCK_ADJUSTMENTS_SQL = """
WITH r AS (SELECT DISTINCT ON (event_id) * FROM change_events WHERE kind = 'stock_adjustment'),
c AS (
  SELECT r.*, p.quantity AS stock, u.user_id AS known_actor,
         CASE WHEN r.product_id IS NULL OR p.product_id IS NULL THEN 'unknown_product'
              WHEN r.quantity IS NULL OR r.quantity < 0 THEN 'invalid_quantity' END AS reason
  FROM r LEFT JOIN products p ON p.product_id = r.product_id LEFT JOIN users u ON u.user_id = r.actor_id),
a AS (SELECT *, lag(quantity) OVER (PARTITION BY product_id ORDER BY event_time, event_id) AS prev
      FROM c WHERE reason IS NULL)
SELECT event_id, product_id, 'applied' AS outcome, NULL AS reason, known_actor AS user_id,
       coalesce(change_type, 'Adjustment') AS change_type, coalesce(prev, stock)::INTEGER AS previous_quantity,
       quantity AS new_quantity, (quantity - coalesce(prev, stock))::INTEGER AS quantity_change,
       event_time AS timestamp
FROM a
UNION ALL
SELECT event_id, product_id, 'rejected', reason, known_actor, NULL, NULL, NULL, NULL, event_time FROM c
WHERE reason IS NOT NULL
"""

HIGH_VALUE_ALERTS_SQL = """
SELECT transaction_id, 'SALES' AS type, 'Admin' AS audience, total_amount AS amount,
       'High-value sale #' || transaction_id || ': ' || printf('%.2f', total_amount) AS message,
       transaction_date AS created_at
FROM pos_transactions WHERE total_amount >= 10000.00
"""

ADJUSTMENT_ALERTS_SQL = f"""
WITH a AS ({APPLY_STOCK_ADJUSTMENTS_SQL}),
j AS (SELECT a.*, p.product_name, p.reorder_level FROM a JOIN products p ON p.product_id = a.product_id
      WHERE a.outcome = 'applied')
SELECT event_id, 'LOW_STOCK' AS type, 'Admin' AS audience, product_id AS related_id, new_quantity,
       'Low stock: ' || product_name || ' is down to ' || new_quantity AS message, timestamp AS created_at
FROM j WHERE new_quantity <= reorder_level
UNION ALL
SELECT event_id, 'INVENTORY', 'Staff', product_id, new_quantity,
       'Stock updated: ' || product_name || ' now has ' || new_quantity, timestamp
FROM j WHERE new_quantity > 0 AND change_type <> 'Sale'
"""

SALE_ALERT_NOTIFICATIONS_SQL = f"""
WITH s AS ({SALE_STOCK_ALERTS_SQL}),
h AS ({HIGH_VALUE_ALERTS_SQL})
SELECT u.user_id, 'item:' || s.item_id AS alert_key, s.type, s.product_id AS related_id,
       s.transaction_id AS source_transaction_id, 'Unread' AS status,
       s.type || ': product ' || s.product_id || ' has ' || s.stock_after || ' left after sale #' || s.transaction_id
         AS message,
       s.created_at
FROM s CROSS JOIN users u
UNION ALL
SELECT u.user_id, 'sale:' || h.transaction_id, h.type, h.transaction_id, h.transaction_id, 'Unread', h.message,
       h.created_at
FROM h JOIN users u ON u.role = 'Admin'
"""
