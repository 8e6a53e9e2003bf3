"""The whole request feed applied at once: one outcome per request, the audit
rows and alerts it causes, and the next snapshot of every table it touches.

Each kind of request is routed to the job that owns its rules; this module
only combines their results. Writing is separate (:func:`write_feed_outputs`)
so the same plan serves checks, tests and the scheduled run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import cast_to
from tillwise.operators import changes, inventory, ledger, reports, users
from tillwise.operators.changes import requests
from tillwise.operators.ordered import numbered
from tillwise.plans.publish import publish_batch
from tillwise.session import cut_lineage
from tillwise.sources.schemas import AUDIT_LOG, NOTIFICATIONS, PRODUCTS
from tillwise.sources.tables import Tables

OUTCOME_COLUMNS = [("event_id", "bigint"), ("kind", "string"), ("outcome", "string"), ("reason", "string")]
AUDIT_EVENT_COLUMNS = [("source_event_id", "bigint"), ("user_id", "bigint"), ("action", "string"),
                       ("table_name", "string"), ("record_id", "bigint"), ("timestamp", "timestamp_ntz")]


def _outcome(df: DataFrame, kind: str, applied: F.Column, reason: F.Column) -> DataFrame:
    return df.select("event_id", F.lit(kind).alias("kind"),
                     F.when(applied, F.lit("applied")).otherwise(F.lit("rejected")).alias("outcome"),
                     F.when(~applied, reason).alias("reason"))


def _per_request_deletes(req: DataFrame, first: DataFrame, key: str) -> DataFrame:
    """Outcome of every delete request: the first request per id carries the
    id's outcome; later ones find a deleted id gone (not_found) and others as before."""
    first = first.select(F.col(key).alias("_key"), F.col("event_id").alias("_first"), F.col("outcome").alias("_o"))
    x = req.join(first, F.col(key).eqNullSafe(F.col("_key")), "left").fillna({"_o": "not_found"})  # a null id names nothing
    outcome = F.when(F.col("event_id").eqNullSafe(F.col("_first")), F.col("_o")).otherwise(
        F.when(F.col("_o") == "deleted", F.lit("not_found")).otherwise(F.col("_o")))
    return x.withColumn("_res", outcome)


def process_change_feed(tables: Tables, events: DataFrame | None = None, lockouts: DataFrame | None = None,
                        new_users: DataFrame | None = None, patches: DataFrame | None = None) -> DataFrame:
    """One outcome per distinct request of the feed: applied, or rejected with
    the reason given by the rules of its kind. Results of the login, user creation
    and user patch jobs are used when given."""
    parts = []
    adj = ledger.apply_stock_adjustments(tables, events)
    parts.append(_outcome(adj, "stock_adjustment", F.col("outcome") == "applied", F.col("reason")))
    pp = changes.product_patches(tables, events)
    parts.append(_outcome(pp, "product_patch", F.col("reason").isNull(), F.col("reason")))
    pc = changes.ingest_products(tables, events)
    parts.append(_outcome(pc, "product_create", F.col("outcome") == "created", F.col("reason")))
    pd = _per_request_deletes(requests(tables, "product_delete", events=events),
                              changes.delete_products(tables, events), "product_id")
    parts.append(_outcome(pd, "product_delete", F.col("_res") == "deleted", F.col("_res")))
    cd = _per_request_deletes(requests(tables, "category_delete", events=events),
                              changes.delete_categories(tables, events), "category_id")
    parts.append(_outcome(cd, "category_delete", F.col("_res") == "deleted", F.col("_res")))
    cr = changes.category_requests(tables, events)
    parts.append(cr.select("event_id", "kind",
                           F.when(F.col("reason").isNull(), F.lit("applied")).otherwise(F.lit("rejected"))
                           .alias("outcome"), "reason"))
    st = changes.status_requests(tables, events)
    parts.append(_outcome(st, "sale_status", F.col("reason").isNull(), F.col("reason")))
    lo = lockouts if lockouts is not None else users.login_lockouts(tables, events=events, order=tables.feed_order)
    parts.append(_outcome(lo, "login", F.col("outcome") == "success", F.col("outcome")))
    uc = new_users if new_users is not None else users.ingest_users(tables, events)
    parts.append(_outcome(uc, "user_create", F.col("outcome") == "created", F.col("reason")))
    up = patches if patches is not None else users.user_patches(tables, events)
    parts.append(_outcome(up, "user_patch", F.col("applied"), F.col("reason")))
    ud = _per_request_deletes(requests(tables, "user_delete", events=events),
                              users.retire_users(tables, events), "user_id")
    ud = ud.withColumn("_res", F.when((F.col("_res") == "not_found") & (F.col("_o") == "deactivated"),
                                      F.lit("deactivated")).otherwise(F.col("_res")))
    parts.append(_outcome(ud, "user_delete", F.col("_res").isin("deleted", "deactivated"), F.col("_res")))
    known_notes = tables.notifications.select("notification_id", F.lit(True).alias("_k"))
    nr = requests(tables, "notification_read", events=events).join(known_notes, "notification_id", "left")
    parts.append(_outcome(nr, "notification_read", F.col("_k").isNotNull(), F.lit("unknown_target")))
    known_users = tables.users.select("user_id", F.lit(True).alias("_k"))
    na = requests(tables, "notification_read_all", events=events).join(known_users, "user_id", "left")
    parts.append(_outcome(na, "notification_read_all", F.col("_k").isNotNull(), F.lit("unknown_target")))
    su = requests(tables, "setting_update", events=events)
    parts.append(_outcome(su, "setting_update", F.lit(True), F.lit(None).cast("string")))
    handled = ["stock_adjustment", "product_patch", "product_create", "product_delete", "category_delete",
               "category_create", "category_patch", "sale_status", "login", "user_create", "user_patch",
               "user_delete", "notification_read", "notification_read_all", "setting_update"]
    ev = events if events is not None else tables.change_events
    other = ev.where(~F.col("kind").isin(*handled) | F.col("kind").isNull()).dropDuplicates(["event_id"])
    parts.append(other.select("event_id", "kind", F.lit("rejected").alias("outcome"),
                              F.lit("unknown_kind").alias("reason")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(cast_to(p, OUTCOME_COLUMNS))
    return cast_to(out, OUTCOME_COLUMNS)


def audit_events(tables: Tables, events: DataFrame | None = None, lockouts: DataFrame | None = None,
                 new_users: DataFrame | None = None, patches: DataFrame | None = None) -> DataFrame:
    """The audit rows one run of the change jobs appends, with the request that caused each."""
    rows = []
    pc = changes.ingest_products(tables, events).where(F.col("outcome") == "created")
    rows.append(pc.select(F.col("event_id").alias("source_event_id"), F.col("actor_id").alias("user_id"),
                          F.lit("CREATE_PRODUCT").alias("action"), F.lit("products").alias("table_name"),
                          F.col("product_id").alias("record_id"), F.col("event_time").alias("timestamp")))
    adj = ledger.apply_stock_adjustments(tables, events).where(F.col("outcome") == "applied")
    actors = requests(tables, "stock_adjustment", events=events).select("event_id", "actor_id")
    rows.append(adj.join(actors, "event_id").select(
        F.col("event_id").alias("source_event_id"), F.col("actor_id").alias("user_id"),
        F.lit("UPDATE_STOCK").alias("action"), F.lit("products").alias("table_name"),
        F.col("product_id").alias("record_id"), "timestamp"))
    dp = changes.delete_products(tables, events).where(F.col("outcome") == "deleted")
    rows.append(dp.select(F.col("event_id").alias("source_event_id"), F.col("actor_id").alias("user_id"),
                          F.lit("DELETE_PRODUCT").alias("action"), F.lit("products").alias("table_name"),
                          F.col("product_id").alias("record_id"), F.col("event_time").alias("timestamp")))
    uc = (new_users if new_users is not None else users.ingest_users(tables, events)).where(F.col("outcome") == "created")
    rows.append(uc.select(F.col("event_id").alias("source_event_id"), F.col("actor_id").alias("user_id"),
                          F.lit("CREATE_USER").alias("action"), F.lit("users").alias("table_name"),
                          F.col("user_id").alias("record_id"), F.col("event_time").alias("timestamp")))
    up = (patches if patches is not None else users.user_patches(tables, events)).where(F.col("applied"))
    rows.append(up.select(F.col("event_id").alias("source_event_id"), F.col("actor_id").alias("user_id"),
                          F.lit("UPDATE_USER").alias("action"), F.lit("users").alias("table_name"),
                          F.col("user_id").alias("record_id"), F.col("event_time").alias("timestamp")))
    ud = users.retire_users(tables, events).where(F.col("outcome").isin("deleted", "deactivated"))
    rows.append(ud.select(F.col("event_id").alias("source_event_id"), F.col("actor_id").alias("user_id"),
                          F.when(F.col("outcome") == "deleted", F.lit("DELETE_USER"))
                          .otherwise(F.lit("DEACTIVATE_USER")).alias("action"),
                          F.lit("users").alias("table_name"), F.col("user_id").alias("record_id"),
                          F.col("event_time").alias("timestamp")))
    lo = lockouts if lockouts is not None else users.login_lockouts(tables, events=events, order=tables.feed_order)
    times = requests(tables, "login", events=events).select("event_id", "event_time")
    rows.append(lo.where(F.col("outcome") == "success").join(times, "event_id").select(
        F.col("event_id").alias("source_event_id"), "user_id", F.lit("LOGIN").alias("action"),
        F.lit("users").alias("table_name"), F.col("user_id").alias("record_id"),
        F.col("event_time").alias("timestamp")))
    pa = changes.product_change_audit(tables, events)
    rows.append(pa.select(F.col("event_id").alias("source_event_id"), "user_id", "action", "table_name",
                          "record_id", "timestamp"))
    out = cast_to(rows[0], AUDIT_EVENT_COLUMNS)
    for r in rows[1:]:
        out = out.unionByName(cast_to(r, AUDIT_EVENT_COLUMNS))
    return out


def new_user_alerts(new_users: DataFrame) -> DataFrame:
    """SYSTEM alerts to admins for the users that :func:`users.ingest_users` created."""
    return new_users.where(F.col("outcome") == "created").select(
        F.lit("Admin").alias("audience"), F.lit("SYSTEM").alias("type"), F.col("user_id").alias("related_id"),
        F.concat(F.lit("New user created: "), F.col("username")).alias("message"), F.col("event_time").alias("created_at"), "event_id")


def system_alerts(tables: Tables, timed_reports: DataFrame, as_of, events: DataFrame | None = None) -> DataFrame:
    """SYSTEM alerts to admins for users created by the feed and for reports
    made by a timed run (``timed_reports``: rows of backfill_reports)."""
    from tillwise.functions.dates import ts_literal
    made = new_user_alerts(users.ingest_users(tables, events)).select(
        F.lit("user").alias("source"), "related_id", "message", "created_at")
    rep = timed_reports.select(F.lit("report").alias("source"), F.col("report_id").alias("related_id"),
                               F.concat(F.lit("Report ready: "), F.col("file_path")).alias("message"),
                               ts_literal(as_of).alias("created_at"))
    out = made.unionByName(rep)
    return out.select("source", "related_id", F.lit("SYSTEM").alias("type"), F.lit("Admin").alias("audience"),
                      "message", "created_at")


def rebuild_products_snapshot(tables: Tables, events: DataFrame | None = None,
                              order: tuple[str, ...] = ("received_at", "event_id")) -> DataFrame:
    """The next products table from every product request in ``order``, by
    default that of arrival: creates add rows, patches and stock counts set
    fields (the latest wins per field), deletes remove unreferenced rows."""
    created = changes.created_products(changes.ingest_products(tables, events))
    base = tables.products.unionByName(created)
    with_new = tables.with_table("products", base)
    patches = changes.product_patches(with_new, events).where(F.col("reason").isNull())
    place = F.struct(*order)
    fields = [f for f in changes.PRODUCT_FIELDS]
    p_rows = patches.select("product_id", "received_at", "event_id", "event_time", *[
        F.when(changes.named(f), F.struct(F.col(f"product.{f}").alias("v"))).alias(f) for f in fields])
    counts = ledger.stock_requests(with_new, events).where(F.col("reason").isNull())
    c_rows = counts.select("product_id", "received_at", "event_id", "event_time", *[
        (F.struct(F.col("quantity").alias("v")) if f == "quantity" else F.lit(None).cast(
            f"struct<v:{dict((x.name, x.dataType.simpleString()) for x in PRODUCTS.fields)[f]}>")).alias(f)
        for f in fields])
    changes_all = p_rows.unionByName(c_rows)
    latest = changes_all.groupBy("product_id").agg(
        *[F.max_by(F.col(f), F.when(F.col(f).isNotNull(), place)).alias(f"n_{f}") for f in fields],
        F.max_by("event_time", place).alias("_at"))
    j = base.join(latest, "product_id", "left")
    cols = []
    for f in PRODUCTS.fields:
        if f.name in fields:
            cols.append(F.when(F.col(f"n_{f.name}").isNotNull(), F.col(f"n_{f.name}.v"))
                        .otherwise(base[f.name]).cast(f.dataType).alias(f.name))
        elif f.name == "last_updated":
            cols.append(F.coalesce("_at", base["last_updated"]).alias("last_updated"))
        else:
            cols.append(base[f.name])
    snap = j.select(*cols)
    gone = changes.delete_products(with_new, events).where(F.col("outcome") == "deleted").select("product_id")
    return snap.join(gone, "product_id", "left_anti")


def repair_stale_reports(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """Stored reports made stale by status changes received after they were
    created, rebuilt with every accepted status change applied."""
    accepted = changes.status_requests(tables, events).where(F.col("reason").isNull()).select(
        "event_id", "transaction_id", "received_at")
    after = changes.sales_after_status_changes(tables, events)
    return reports.stale_reports(tables, after, accepted)


def lockouts_in_force(tables: Tables, events: DataFrame | None = None) -> DataFrame:
    """Login outcomes under the stored settings, written once for all that use them."""
    settings = inventory.settings_in_force(tables)
    return cut_lineage(users.login_lockouts(tables, settings["max_login_attempts"], settings["session_timeout"],
                                            events, tables.feed_order))


def feed_outputs(tables: Tables, events: DataFrame | None = None) -> dict[str, DataFrame]:
    """Every output of one feed run: outcomes, new snapshots and appended rows.
    Lockouts follow the stored settings."""
    lockouts = lockouts_in_force(tables, events)
    return feed_rows(tables, lockouts, events) | feed_tables(tables, lockouts, events)


def feed_rows(tables: Tables, lockouts: DataFrame, events: DataFrame | None = None,
              only: DataFrame | None = None, adjustments: DataFrame | None = None) -> dict[str, DataFrame]:
    """Outcomes and the ledger, audit and notification rows that requests cause. With ``only`` (``event_id``), the
    other requests just count as earlier ones. New ledger ids continue the stored ones. Results of the stock
    count job are used when given."""
    def chosen(rows: DataFrame, event: str = "event_id") -> DataFrame:
        return rows if only is None else rows.join(only.select(F.col("event_id").alias(event)), event, "left_semi")

    new_users = users.ingest_users(tables, events)
    patches = users.user_patches(tables, events)
    outcomes = cut_lineage(chosen(process_change_feed(tables, events, lockouts, new_users, patches)))
    adj = cut_lineage(adjustments if adjustments is not None else chosen(ledger.apply_stock_adjustments(tables, events)))
    applied_adj = adj.where(F.col("outcome") == "applied")
    stock_rows = numbered(applied_adj, "log_id", tables.stock_logs.agg(F.max("log_id").alias("last_log"))).select(
        "log_id", "product_id", "user_id", "change_type", "quantity_change",
        "previous_quantity", "new_quantity", "timestamp")
    alerts = reduce(DataFrame.unionByName, [chosen(a).select("audience", "type", "related_id", "message", "created_at") for a in (
        ledger.adjustment_alerts(tables, adj), changes.price_change_alerts(tables, events=events), new_user_alerts(new_users),
        users.security_alerts(tables, lockouts, events))])
    notes = ledger.fan_out(alerts, tables.users.select("user_id", "role"))
    new_notes = cast_to(notes.select(
        ledger.notification_id("audience", "type", "related_id", "created_at", "message").alias("notification_id"), "user_id", "message", "type", "related_id", "status", "created_at"),
        [(f.name, f.dataType.simpleString()) for f in NOTIFICATIONS.fields])
    audit = chosen(audit_events(tables, events, lockouts, new_users, patches), "source_event_id")
    audit_rows = cast_to(audit.select(
        F.abs(F.xxhash64("source_event_id", "action")).alias("audit_id"), "user_id", "action", "table_name",
        "record_id", "timestamp"), [(f.name, f.dataType.simpleString()) for f in AUDIT_LOG.fields])
    return {
        "outcomes": outcomes,
        "stock_logs_append": cast_to(stock_rows, [(c, t) for c, t in zip(
            ["log_id", "product_id", "user_id", "change_type", "quantity_change", "previous_quantity",
             "new_quantity", "timestamp"],
            ["bigint", "bigint", "bigint", "string", "int", "int", "int", "timestamp_ntz"])]),
        "audit_log_append": audit_rows,
        "notifications_append": new_notes,
        "quarantine": outcomes.where(F.col("outcome") == "rejected"),
    }


def feed_tables(tables: Tables, lockouts: DataFrame, events: DataFrame | None = None) -> dict[str, DataFrame]:
    """The next snapshot of every stored table that requests change."""
    new_users = users.ingest_users(tables, events)
    patches = users.user_patches(tables, events)
    read = changes.mark_notifications_read(tables, events).select("notification_id", F.lit("Read").alias("_read"))
    gone_users = users.retire_users(tables, events).where(F.col("outcome") == "deleted").select("user_id")
    stored_notes = (tables.notifications.join(read, "notification_id", "left")
                    .withColumn("status", F.coalesce("_read", "status")).drop("_read")
                    .join(gone_users, "user_id", "left_anti").select(*tables.notifications.columns))
    return {
        "notifications": stored_notes,
        "products": rebuild_products_snapshot(tables, events, tables.feed_order),
        "product_categories": changes.apply_category_changes(tables, events).join(
            changes.delete_categories(tables, events).where(F.col("outcome") == "deleted").select("category_id"),
            "category_id", "left_anti"),
        "users": users_after_feed(tables, events, lockouts, new_users, patches),
        "pos_transactions": changes.sales_after_status_changes(tables, events),
        "system_settings": changes.upsert_settings(tables, events),
    }


def users_after_feed(tables: Tables, events: DataFrame | None = None,
                     lockouts: DataFrame | None = None, new_users: DataFrame | None = None,
                     patches: DataFrame | None = None) -> DataFrame:
    """The users table after a feed run: patches applied, login state (failed
    attempts, lock, last login) after each user's last attempt, retired users
    deleted or made Inactive, and created users added."""
    lo = lockouts if lockouts is not None else users.login_lockouts(tables, events=events, order=tables.feed_order)
    place = requests(tables, "login", events=events).select("event_id", "_ord_t", "_ord_id")
    state = (lo.where(F.col("user_id").isNotNull()).join(place, "event_id")
             .groupBy("user_id").agg(F.max_by(F.struct("failed_login_attempts", "lockout_until", "last_login"),
                                              F.struct("_ord_t", "_ord_id")).alias("s")))
    patched = users.apply_user_patches(tables, events, patches)
    cols = patched.columns
    retired = users.retire_users(tables, events).select("user_id", F.col("outcome").alias("_retired"))
    x = patched.join(state, "user_id", "left").join(retired, "user_id", "left")
    x = x.where(~F.coalesce(F.col("_retired") == "deleted", F.lit(False)))
    out = x.select(*[
        (F.when(F.col("_retired") == "deactivated", F.lit("Inactive")).otherwise(F.col("status")).alias(c)
         if c == "status" else
         F.when(F.col("s").isNotNull(), F.col(f"s.{c}")).otherwise(F.col(c)).alias(c)
         if c in ("failed_login_attempts", "lockout_until", "last_login") else F.col(c))
        for c in cols])
    new_users = new_users if new_users is not None else users.ingest_users(tables, events)
    return out.unionByName(users.created_users(new_users))


def write_feed_outputs(tables: Tables, out_dir: str, batch_id: str, events: DataFrame | None = None) -> bool:
    """Write one feed run under ``out_dir/batch={batch_id}``; a rerun of a
    published batch writes nothing. Returns True when this call published it."""
    return publish_batch(feed_outputs(tables, events), out_dir, batch_id)

