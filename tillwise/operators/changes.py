"""Applying the request feed to the catalogue, settings, sales and
notifications.

Each job reads the feed (``change_events``), keeps one row per event_id,
checks the requests against their rules and derives the new snapshot as a
function of (old snapshot, requests). Where later requests overwrite fields,
"latest wins" is an aggregate (``max_by`` on (event_time, event_id)), not a
sequential loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import cast_to
from tillwise.functions.dates import ntz_micros
from tillwise.functions.money import money_text
from tillwise.operators.ordered import previous_value, running_sums
from tillwise.sources.schemas import PRODUCTS
from tillwise.sources.tables import Tables

# Requests carry their place in the feed as (_ord_t, _ord_id): event_time and
# event_id in batch runs, received_at and event_id for a streamed feed.
ORDER = ["_ord_t", "_ord_id"]
SALE_STATUSES = ("Completed", "Cancelled", "Refunded")
PRODUCT_FIELDS = [f.name for f in PRODUCTS.fields if f.name not in ("product_id", "date_added", "last_updated")]


def with_feed_order(tables: Tables, ev: DataFrame) -> DataFrame:
    """Add the request's place in the feed as columns _ord_t and _ord_id."""
    t_col, id_col = tables.feed_order
    return ev.withColumn("_ord_t", F.col(t_col)).withColumn("_ord_id", F.col(id_col))


def requests(tables: Tables, *kinds: str, events: DataFrame | None = None) -> DataFrame:
    """Feed rows of the given kinds, one per event_id (copies are identical),
    with their place in the feed."""
    ev = events if events is not None else tables.change_events
    return with_feed_order(tables, ev.where(F.col("kind").isin(*kinds)).dropDuplicates(["event_id"]))


def order_key() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def named(field: str) -> Column:
    return F.coalesce(F.array_contains(F.col("set_fields"), field), F.lit(False))


def _filled(c: Column) -> Column:
    return c.isNotNull() & (c != "")


# Products ---------------------------------------------------------------------------

def product_rule_errors() -> Column:
    """Broken product rules of a create or patch request, in rule order."""
    def p(field: str) -> Column:
        return F.col(f"product.{field}")

    create = F.col("kind") == "product_create"

    def check(field: str, ok: Column, nullable_on_create: bool = False, patch_only: bool = False) -> Column:
        bad = ~F.coalesce(ok, F.lit(False))
        if nullable_on_create:
            on_create = p(field).isNotNull() & bad
        else:
            on_create = bad
        if patch_only:
            on_create = F.lit(False)
        return F.when(create, on_create).otherwise(named(field) & bad)

    rules = [
        ("invalid_barcode", check("barcode", _filled(p("barcode")))),
        ("invalid_name", check("product_name", _filled(p("product_name")))),
        ("invalid_category", check("category_id", p("category_id") >= 1)),
        ("invalid_selling_price", check("selling_price", p("selling_price") > 0)),
        ("invalid_cost_price", check("cost_price", p("cost_price") >= 0, nullable_on_create=True)),
        ("invalid_quantity", check("quantity", p("quantity") >= 1)),
        ("invalid_status", check("status", p("status").isin("Active", "Archived"), patch_only=True)),
    ]
    return F.array_compact(F.array(*[F.when(bad, F.lit(code)) for code, bad in rules]))


def validate_products(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """Every broken product rule per create or patch request row (repeats kept)."""
    ev = events if events is not None else tables.change_events
    ev = ev.where(F.col("kind").isin("product_create", "product_patch"))
    errors = product_rule_errors()
    return ev.select("event_id", "kind", (F.size(errors) == 0).alias("valid"), errors.alias("errors"))


def ingest_products(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """Create products from create requests in (event_time, event_id) order,
    rejecting invalid ones, known barcodes and barcodes already created here."""
    req = requests(tables, "product_create", events=events).withColumn("errors", product_rule_errors())
    known = tables.products.select(F.col("barcode").alias("_bc")).distinct().withColumn("_known", F.lit(True))
    r = req.join(known, F.col("product.barcode") == F.col("_bc"), "left")
    pre = (F.when(F.size("errors") > 0, F.lit("invalid"))
           .when(F.col("_known"), F.lit("barcode_exists")))
    r = r.withColumn("reason", pre)
    # Among the requests still standing, the first per barcode is created: a
    # balanced running count of earlier standing requests with the same barcode.
    standing = running_sums(r.where(F.col("reason").isNull()).withColumn("_bc_key", F.col("product.barcode")),
                            "_bc_key", ORDER, {"_earlier": F.lit(1)}, exclusive=True).drop("_bc_key")
    standing = standing.withColumn("reason", F.when(F.col("_earlier") > 0, F.lit("duplicate_barcode"))).drop(
        "_earlier")
    r = r.where(F.col("reason").isNotNull()).unionByName(standing)
    created = F.col("reason").isNull()
    out = r.select(
        "event_id", F.when(created, F.col("product_id")).alias("product_id"),
        F.when(created, F.lit("created")).otherwise(F.lit("rejected")).alias("outcome"), "reason",
        F.col("product.barcode").alias("barcode"),
        F.when(created, F.coalesce(F.col("product.cost_price"), F.lit(0))).alias("cost_price"),
        F.when(created, F.coalesce(F.col("product.reorder_level"), F.lit(5))).alias("reorder_level"),
        F.when(created, F.coalesce(F.col("product.status"), F.lit("Active"))).alias("status"),
        F.when(created, F.col("event_time")).alias("date_added"),
        # Carried for building the product rows and audit rows.
        F.col("product.product_name").alias("product_name"), F.col("product.category_id").alias("category_id"),
        F.col("product.selling_price").alias("selling_price"), F.col("product.quantity").alias("quantity"),
        "actor_id", "event_time")
    return out


INGEST_COLUMNS = [("event_id", "bigint"), ("product_id", "bigint"), ("outcome", "string"), ("reason", "string"),
                  ("barcode", "string"), ("cost_price", "decimal(12,2)"), ("reorder_level", "int"),
                  ("status", "string"), ("date_added", "timestamp_ntz")]


def created_products(ingested: DataFrame) -> DataFrame:
    """Product rows for the created requests of :func:`ingest_products`."""
    c = ingested.where(F.col("outcome") == "created")
    return cast_to(c.select(
        "product_id", "barcode", "product_name", "category_id", "cost_price", "selling_price", "quantity",
        "reorder_level", "status", "date_added", F.col("date_added").alias("last_updated")),
        [(f.name, f.dataType.simpleString()) for f in PRODUCTS.fields])


def product_patches(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """Patch requests with reason NULL (applicable), invalid or unknown_product."""
    req = requests(tables, "product_patch", events=events).withColumn("errors", product_rule_errors())
    known = tables.products.select("product_id", F.lit(True).alias("_known"))
    r = req.join(known, "product_id", "left")
    reason = (F.when(F.size("errors") > 0, F.lit("invalid"))
              .when(F.col("_known").isNull(), F.lit("unknown_product")))
    return r.withColumn("reason", reason).drop("_known")


def apply_product_patches(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """The products table after all applicable patches: per field, the value of
    the latest patch naming it; last_updated the time of the last patch."""
    ok = product_patches(tables, events).where(F.col("reason").isNull())
    aggs = [F.max_by(F.struct(F.col(f"product.{f}").alias("v")), F.when(named(f), order_key()))
            .alias(f"latest_{f}") for f in PRODUCT_FIELDS]
    latest = ok.groupBy("product_id").agg(*aggs, F.max("event_time").alias("_patched_at"))
    p = tables.products
    cols = []
    for f in PRODUCTS.fields:
        if f.name in PRODUCT_FIELDS:
            cols.append(F.when(F.col(f"latest_{f.name}").isNotNull(), F.col(f"latest_{f.name}.v"))
                        .otherwise(p[f.name]).cast(f.dataType).alias(f.name))
        elif f.name == "last_updated":
            cols.append(F.coalesce(F.col("_patched_at"), p["last_updated"]).alias("last_updated"))
        else:
            cols.append(p[f.name])
    j = p.join(latest, "product_id", "left")
    return j.select(*cols)


_AUDITED = [("selling_price", "SELLING_PRICE_CHANGE"), ("cost_price", "COST_PRICE_CHANGE"),
            ("quantity", "QUANTITY_CHANGE"), ("product_name", "NAME_CHANGE")]


def product_change_audit(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """One audit row per audited field an applied patch changes, compared with
    the product as it stood just before the patch."""
    ok = product_patches(tables, events).where(F.col("reason").isNull())
    as_text = {"selling_price": lambda c: money_text(c), "cost_price": lambda c: money_text(c),
               "quantity": lambda c: c.cast("string"), "product_name": lambda c: c}
    changes = ok.select("event_id", "event_time", *ORDER, "actor_id", "product_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), F.lit(code).alias("change"),
                 as_text[f](F.col(f"product.{f}")).alias("new_value"), named(f).alias("is_named"))
        for f, code in _AUDITED])).alias("c")).select("*", "c.*").drop("c")
    changes = changes.where(F.col("is_named") & F.col("new_value").isNotNull())
    base = tables.products
    originals = base.select("product_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("field"), as_text[f](F.col(f)).alias("orig")) for f, _ in _AUDITED])).alias("o")
    ).select("product_id", "o.*")
    # The value before a patch is the latest earlier value of the same field.
    keyed = changes.withColumn("_pf", F.concat_ws(":", F.col("product_id").cast("string"), F.col("field")))
    x = previous_value(keyed, "_pf", ORDER, "new_value", "prev").drop("_pf")
    x = x.join(originals, ["product_id", "field"]).withColumn("old_value", F.coalesce("prev", "orig"))
    # The name as it stood before each patch: number the product's name changes
    # in order; a patch sees the one numbered by the count of earlier changes.
    stamp = ok.select("product_id", "event_id", "event_time", *ORDER,
                      (named("product_name") & F.col("product.product_name").isNotNull()).cast("long")
                      .alias("_is_name"), F.col("product.product_name").alias("_name"))
    counted = running_sums(stamp, "product_id", ORDER, {"_seen": "_is_name"}, exclusive=True)
    names = counted.where(F.col("_is_name") == 1).select(
        "product_id", (F.col("_seen") + 1).alias("_seen"), F.col("_name").alias("name_before"))
    name_before = counted.join(names, ["product_id", "_seen"], "left").select(
        "product_id", "event_id", "name_before")
    x = x.join(name_before, ["product_id", "event_id"], "left").join(
        base.select("product_id", F.col("product_name").alias("orig_name")), "product_id")
    old_name = F.coalesce("name_before", "orig_name")
    x = x.where(F.col("old_value").isNull() | (F.col("old_value") != F.col("new_value")))
    old_text = F.coalesce(F.col("old_value"), F.lit("NULL"))
    action = F.when(F.col("change") == "NAME_CHANGE",
                    F.concat(F.lit("NAME_CHANGE: "), old_text, F.lit(" -> "), F.col("new_value"))
                    ).otherwise(F.concat(F.coalesce(old_name, F.lit("NULL")), F.lit(" "), F.col("change"),
                                         F.lit(": "), old_text, F.lit(" -> "), F.col("new_value")))
    return x.select("event_id", "change", F.col("actor_id").alias("user_id"), action.alias("action"),
                    F.lit("products").alias("table_name"), F.col("product_id").alias("record_id"), "old_value",
                    "new_value", F.col("event_time").alias("timestamp"), old_name.alias("name_before"))


AUDIT_COLUMNS = ["event_id", "change", "user_id", "action", "table_name", "record_id", "old_value", "new_value",
                 "timestamp"]


def price_change_alerts(tables: Tables, audit: DataFrame | None = None, events: DataFrame | None = None) -> DataFrame:
    """An INVENTORY alert to staff for every applied selling price change."""
    a = audit if audit is not None else product_change_audit(tables, events)
    a = a.where(F.col("change") == "SELLING_PRICE_CHANGE")
    old_name = F.col("name_before")
    return a.select(
        "event_id", F.lit("INVENTORY").alias("type"), F.lit("Staff").alias("audience"),
        F.col("record_id").alias("related_id"), F.col("old_value").cast("decimal(12,2)").alias("old_price"),
        F.col("new_value").cast("decimal(12,2)").alias("new_price"),
        F.concat(F.lit("Price of "), old_name, F.lit(" changed from "), F.col("old_value"), F.lit(" to "),
                 F.col("new_value")).alias("message"),
        F.col("timestamp").alias("created_at"))


def delete_products(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """Outcome per requested product: not_found, blocked by a sale line, or deleted."""
    req = requests(tables, "product_delete", events=events).groupBy("product_id").agg(
        F.min_by("event_id", order_key()).alias("event_id"), F.min_by("event_time", order_key()).alias("event_time"),
        F.min_by("actor_id", order_key()).alias("actor_id"))
    known = tables.products.select("product_id", F.lit(True).alias("_known"))
    used = tables.pos_transaction_items.select("product_id").distinct().withColumn("_used", F.lit(True))
    r = req.join(known, "product_id", "left").join(used, "product_id", "left")
    outcome = (F.when(F.col("_known").isNull(), F.lit("not_found"))
               .when(F.col("_used"), F.lit("blocked")).otherwise(F.lit("deleted")))
    return r.select("product_id", outcome.alias("outcome"), "event_id", "event_time", "actor_id")


def delete_categories(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """Outcome per requested category: not_found, blocked by a product, or deleted."""
    req = requests(tables, "category_delete", events=events).groupBy("category_id").agg(
        F.min_by("event_id", order_key()).alias("event_id"))
    known = tables.product_categories.select("category_id", F.lit(True).alias("_known"))
    used = tables.products.select("category_id").distinct().withColumn("_used", F.lit(True))
    r = req.join(known, "category_id", "left").join(used, "category_id", "left")
    outcome = (F.when(F.col("_known").isNull(), F.lit("not_found"))
               .when(F.col("_used"), F.lit("blocked")).otherwise(F.lit("deleted")))
    return r.select("category_id", outcome.alias("outcome"), "event_id")


def category_requests(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """Category create and patch requests with reason NULL, invalid or unknown_category."""
    req = requests(tables, "category_create", "category_patch", events=events)
    create = F.col("kind") == "category_create"
    name_ok = _filled(F.col("category.category_name"))
    invalid = F.when(create, ~name_ok).otherwise(named("category_name") & ~name_ok)
    creates = (req.where(create & name_ok).groupBy("category_id")
               .agg(F.min(order_key()).alias("_first_create")))
    stored = tables.product_categories.select("category_id", F.lit(True).alias("_stored"))
    r = req.join(creates, "category_id", "left").join(stored, "category_id", "left")
    exists = F.col("_stored") | (F.col("_first_create") < order_key())
    reason = (F.when(invalid | F.col("category_id").isNull(), F.lit("invalid"))
              .when(~create & ~F.coalesce(exists, F.lit(False)), F.lit("unknown_category")))
    return r.withColumn("reason", reason)


def apply_category_changes(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """The categories table after the create and patch requests, in order."""
    ok = category_requests(tables, events).where(F.col("reason").isNull())
    create = F.col("kind") == "category_create"
    desc = F.col("category.description")
    sets_name = create | named("category_name")
    sets_desc = create | named("description")
    latest = ok.groupBy("category_id").agg(
        F.max_by(F.struct(F.col("category.category_name").alias("v")), F.when(sets_name, order_key()))
        .alias("n"),
        F.max_by(F.struct(F.when(create & (desc == ""), F.lit(None)).otherwise(desc).alias("v")),
                 F.when(sets_desc, order_key())).alias("d"))
    c = tables.product_categories
    j = c.join(latest, "category_id", "full")
    return j.select("category_id",
                    F.when(F.col("n").isNotNull(), F.col("n.v")).otherwise(c["category_name"]).alias("category_name"),
                    F.when(F.col("d").isNotNull(), F.col("d.v")).otherwise(c["description"]).alias("description"))


# Settings, sales and notifications ------------------------------------------------------

def upsert_settings(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """Settings after update requests by exact key; the latest request wins."""
    req = requests(tables, "setting_update", events=events)
    latest = req.groupBy("setting_key").agg(
        F.max_by(F.struct("setting_value", F.col("event_time").alias("updated_at")), order_key()).alias("r"))
    s = tables.system_settings
    j = s.join(latest, "setting_key", "full")
    return j.select("setting_key",
                    F.when(F.col("r").isNotNull(), F.col("r.setting_value")).otherwise(s["setting_value"])
                    .alias("setting_value"),
                    F.when(F.col("r").isNotNull(), F.col("r.updated_at")).otherwise(s["updated_at"])
                    .alias("updated_at"))


def status_requests(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """Sale status requests with reason NULL (accepted), invalid_status or unknown_sale."""
    req = requests(tables, "sale_status", events=events)
    known = tables.pos_transactions.select("transaction_id", F.lit(True).alias("_known"))
    r = req.join(known, "transaction_id", "left")
    reason = (F.when(~F.coalesce(F.col("status").isin(*SALE_STATUSES), F.lit(False)), F.lit("invalid_status"))
              .when(F.col("_known").isNull(), F.lit("unknown_sale")))
    return r.withColumn("reason", reason).drop("_known")


def set_sale_status(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """Per sale with accepted requests: old status, the latest requested status,
    when it was set and how many distinct requests were accepted."""
    ok = status_requests(tables, events).where(F.col("reason").isNull())
    latest = ok.groupBy("transaction_id").agg(
        F.max_by(F.struct(F.col("status").alias("new_status"), F.col("event_time").alias("changed_at")),
                 order_key()).alias("r"),
        F.count(F.lit(1)).alias("accepted_requests"))
    t = tables.pos_transactions.select("transaction_id", F.col("status").alias("old_status"))
    return latest.join(t, "transaction_id").select(
        "transaction_id", "old_status", "r.new_status", "r.changed_at", F.col("accepted_requests").cast("long"))


def sales_after_status_changes(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """pos_transactions with the statuses set by accepted requests."""
    changed = set_sale_status(tables, events).select("transaction_id", "new_status")
    t = tables.pos_transactions
    return t.join(changed, "transaction_id", "left").withColumn(
        "status", F.coalesce("new_status", "status")).drop("new_status").select(*t.columns)


def mark_notifications_read(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """Notifications that become Read, with the earliest request that did it.

    A read-all request reads the user's notifications created at or before
    it. For each notification the first such request is found by walking the
    user's notifications and requests newest-first: a running count of
    requests numbers them, and the notification takes the request with the
    count it sees (an equi-join, balanced for users with many notifications)."""
    one = requests(tables, "notification_read", events=events).groupBy("notification_id").agg(
        F.min("event_time").alias("by_id"))
    all_req = requests(tables, "notification_read_all", events=events).select("user_id", "event_time", "event_id")
    n = tables.notifications
    notes = n.select("user_id", F.col("notification_id").alias("row_id"), F.col("created_at").alias("t"),
                     F.lit(1).alias("kind_rank"), F.lit(0).alias("is_req"))
    reqs = all_req.select("user_id", F.col("event_id").alias("row_id"), F.col("event_time").alias("t"),
                          F.lit(0).alias("kind_rank"), F.lit(1).alias("is_req"))
    both = notes.unionByName(reqs).withColumn("neg_t", -ntz_micros("t"))
    # Newest first; at equal times requests come before notifications. Among
    # requests of one time the one with the smallest event_id is seen last.
    both = both.withColumn("neg_id", -F.col("row_id"))
    seq = running_sums(both, "user_id", ["neg_t", "kind_rank", "neg_id"], {"k": "is_req"})
    req_k = seq.where(F.col("is_req") == 1).select("user_id", "k", F.col("t").alias("by_all"))
    note_k = seq.where((F.col("is_req") == 0) & (F.col("k") > 0)).select(
        "user_id", "k", F.col("row_id").alias("notification_id"))
    by_all = note_k.join(req_k, ["user_id", "k"]).select("notification_id", "by_all")
    x = n.join(one, "notification_id", "left").join(by_all, "notification_id", "left")
    read_at = F.least("by_id", "by_all")
    x = x.withColumn("read_at", read_at).where(F.col("read_at").isNotNull()
                                               & ~F.coalesce(F.col("status") == "Read", F.lit(False)))
    return x.select("notification_id", "user_id", F.col("status").alias("old_status"), "read_at")


UPSERT_SETTINGS_SQL = """
WITH r AS (SELECT DISTINCT ON (event_id) * FROM change_events WHERE kind = 'setting_update'),
l AS (SELECT setting_key, arg_max(setting_value, (event_time, event_id)) AS v, max(event_time) AS t FROM r
      GROUP BY setting_key)
SELECT coalesce(s.setting_key, l.setting_key) AS setting_key,
       CASE WHEN l.setting_key IS NOT NULL THEN l.v ELSE s.setting_value END AS setting_value,
       CASE WHEN l.setting_key IS NOT NULL THEN l.t ELSE s.updated_at END AS updated_at
FROM system_settings s FULL JOIN l ON l.setting_key = s.setting_key
"""

SET_SALE_STATUS_SQL = """
WITH r AS (SELECT DISTINCT ON (event_id) * FROM change_events WHERE kind = 'sale_status'),
a AS (SELECT r.* FROM r JOIN pos_transactions t ON t.transaction_id = r.transaction_id
      WHERE r.status IN ('Completed', 'Cancelled', 'Refunded'))
SELECT a.transaction_id, t.status AS old_status, arg_max(a.status, (a.event_time, a.event_id)) AS new_status,
       max(a.event_time) AS changed_at, count(*)::BIGINT AS accepted_requests
FROM a JOIN pos_transactions t ON t.transaction_id = a.transaction_id GROUP BY a.transaction_id, t.status
"""

DELETE_PRODUCTS_SQL = """
SELECT DISTINCT r.product_id,
       CASE WHEN p.product_id IS NULL THEN 'not_found'
            WHEN EXISTS (SELECT 1 FROM pos_transaction_items i WHERE i.product_id = r.product_id) THEN 'blocked'
            ELSE 'deleted' END AS outcome
FROM change_events r LEFT JOIN products p ON p.product_id = r.product_id WHERE r.kind = 'product_delete'
"""

DELETE_CATEGORIES_SQL = """
SELECT DISTINCT r.category_id,
       CASE WHEN c.category_id IS NULL THEN 'not_found'
            WHEN EXISTS (SELECT 1 FROM products p WHERE p.category_id = r.category_id) THEN 'blocked'
            ELSE 'deleted' END AS outcome
FROM change_events r LEFT JOIN product_categories c ON c.category_id = r.category_id WHERE r.kind = 'category_delete'
"""

MARK_NOTIFICATIONS_READ_SQL = """
WITH one AS (SELECT notification_id, min(event_time) AS t FROM change_events WHERE kind = 'notification_read'
             GROUP BY notification_id),
allr AS (SELECT n.notification_id, min(e.event_time) AS t FROM notifications n
         JOIN change_events e ON e.kind = 'notification_read_all' AND e.user_id = n.user_id
                              AND e.event_time >= n.created_at
         GROUP BY n.notification_id)
SELECT n.notification_id, n.user_id, n.status AS old_status, least(one.t, allr.t) AS read_at
FROM notifications n LEFT JOIN one ON one.notification_id = n.notification_id
LEFT JOIN allr ON allr.notification_id = n.notification_id
WHERE coalesce(one.t, allr.t) IS NOT NULL AND n.status IS DISTINCT FROM 'Read'
"""

VALIDATE_PRODUCTS_SQL = """
WITH e AS (
  SELECT event_id, kind, kind = 'product_create' AS c, product AS p,
         coalesce(list_contains(set_fields, 'barcode'), false) AS n_barcode,
         coalesce(list_contains(set_fields, 'product_name'), false) AS n_name,
         coalesce(list_contains(set_fields, 'category_id'), false) AS n_category,
         coalesce(list_contains(set_fields, 'selling_price'), false) AS n_price,
         coalesce(list_contains(set_fields, 'cost_price'), false) AS n_cost,
         coalesce(list_contains(set_fields, 'quantity'), false) AS n_quantity,
         coalesce(list_contains(set_fields, 'status'), false) AS n_status
  FROM change_events WHERE kind IN ('product_create', 'product_patch')),
f AS (
  SELECT event_id, kind, list_filter([
    CASE WHEN (c OR n_barcode) AND coalesce(p.barcode <> '', false) = false THEN 'invalid_barcode' END,
    CASE WHEN (c OR n_name) AND coalesce(p.product_name <> '', false) = false THEN 'invalid_name' END,
    CASE WHEN (c OR n_category) AND coalesce(p.category_id >= 1, false) = false THEN 'invalid_category' END,
    CASE WHEN (c OR n_price) AND coalesce(p.selling_price > 0, false) = false THEN 'invalid_selling_price' END,
    CASE WHEN ((c AND p.cost_price IS NOT NULL) OR (NOT c AND n_cost))
              AND coalesce(p.cost_price >= 0, false) = false THEN 'invalid_cost_price' END,
    CASE WHEN (c OR n_quantity) AND coalesce(p.quantity >= 1, false) = false THEN 'invalid_quantity' END,
    CASE WHEN NOT c AND n_status AND coalesce(p.status IN ('Active', 'Archived'), false) = false
         THEN 'invalid_status' END], lambda x: x IS NOT NULL) AS errors
  FROM e)
SELECT event_id, kind, len(errors) = 0 AS valid, errors FROM f
"""


def validate_categories(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """Every broken category rule per create or patch request row (repeats
    kept): the name must be non-NULL and not empty, on create and when a patch
    names it."""
    ev = events if events is not None else tables.change_events
    ev = ev.where(F.col("kind").isin("category_create", "category_patch"))
    create = F.col("kind") == "category_create"
    bad_name = ~F.coalesce(_filled(F.col("category.category_name")), F.lit(False))
    errors = F.array_compact(F.array(
        F.when(F.when(create, bad_name).otherwise(named("category_name") & bad_name), F.lit("invalid_name"))))
    return ev.select("event_id", "kind", (F.size(errors) == 0).alias("valid"), errors.alias("errors"))
