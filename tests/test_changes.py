"""Request jobs against sequential models of their rules, and small golden cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import _norm, assert_same_rows, rows_of_spark
from tillwise.operators import browse, changes, ledger
from tillwise.sources import schemas

PRODUCT_FIELDS = ["barcode", "product_name", "category_id", "cost_price", "selling_price", "quantity",
                  "reorder_level", "status"]


def _requests(tables, kind):
    seen = {}
    for r in tables.change_events.where(F.col("kind") == kind).collect():
        seen.setdefault(r.event_id, r)
    return sorted(seen.values(), key=lambda r: (r.event_time, r.event_id))


def _applied_patches(tables):
    errs = {r.event_id: r.errors for r in changes.validate_products(tables).collect()}
    known = {r.product_id for r in tables.products.collect()}
    return [r for r in _requests(tables, "product_patch") if not errs[r.event_id] and r.product_id in known]


def test_product_patches_match_model(tables):
    state = {r.product_id: r.asDict() for r in tables.products.collect()}
    for r in _applied_patches(tables):
        for f in r.set_fields or []:
            if f in PRODUCT_FIELDS:
                state[r.product_id][f] = getattr(r.product, f)
        state[r.product_id]["last_updated"] = r.event_time
    cols = [f.name for f in schemas.PRODUCTS.fields]
    want = [tuple(_norm(v[c]) for c in cols) for v in state.values()]
    assert_same_rows(rows_of_spark(changes.apply_product_patches(tables).select(*cols)), want, tol=0)


def _text(field, v):
    return None if v is None else (str(v) if field != "product_name" else v)


def test_product_change_audit_matches_model(tables):
    state = {r.product_id: r.asDict() for r in tables.products.collect()}
    codes = {"selling_price": "SELLING_PRICE_CHANGE", "cost_price": "COST_PRICE_CHANGE",
             "quantity": "QUANTITY_CHANGE", "product_name": "NAME_CHANGE"}
    want = []
    for r in _applied_patches(tables):
        cur = state[r.product_id]
        named = set(r.set_fields or [])
        for f, code in codes.items():
            new = getattr(r.product, f)
            if f in named and new is not None and new != cur[f]:
                old_t, new_t = _text(f, cur[f]), _text(f, new)
                shown = "NULL" if old_t is None else old_t
                action = (f"NAME_CHANGE: {shown} -> {new_t}" if f == "product_name"
                          else f"{cur['product_name']} {code}: {shown} -> {new_t}")
                want.append((r.event_id, code, r.actor_id, action, "products", r.product_id, old_t, new_t,
                             _norm(r.event_time)))
        for f in named & set(PRODUCT_FIELDS):
            cur[f] = getattr(r.product, f)
    got = changes.product_change_audit(tables).select(*changes.AUDIT_COLUMNS)
    assert_same_rows(rows_of_spark(got), want, tol=0)


def test_category_changes_match_model(tables):
    cats = {r.category_id: [r.category_name, r.description] for r in tables.product_categories.collect()}
    reqs = sorted(_requests(tables, "category_create") + _requests(tables, "category_patch"),
                  key=lambda r: (r.event_time, r.event_id))
    for r in reqs:
        body = r.category
        name_ok = body is not None and body.category_name not in (None, "")
        if r.category_id is None:
            continue
        if r.kind == "category_create":
            if name_ok:
                cats[r.category_id] = [body.category_name, body.description or None if body.description == ""
                                       else body.description]
        elif r.category_id in cats:
            named = set(r.set_fields or [])
            if "category_name" in named and not name_ok:
                continue
            if "category_name" in named:
                cats[r.category_id][0] = body.category_name
            if "description" in named:
                cats[r.category_id][1] = body.description if body is not None else None
    want = [(k, v[0], v[1]) for k, v in cats.items()]
    assert_same_rows(rows_of_spark(changes.apply_category_changes(tables)), want, tol=0)


def test_alert_fan_out_counts(tables):
    stock = ledger.sale_stock_alerts(tables).count()
    big = ledger.high_value_alerts(tables).count()
    n_users = tables.users.count()
    n_admins = tables.users.where(F.col("role") == "Admin").count()
    assert ledger.sale_alert_notifications(tables).count() == stock * n_users + big * n_admins


def test_ingest_products_matches_model(tables):
    errs = {r.event_id: r.errors for r in changes.validate_products(tables).collect()}
    known = {r.barcode for r in tables.products.collect()}
    taken, want = set(), {}
    for r in _requests(tables, "product_create"):
        bc = r.product.barcode if r.product is not None else None
        if errs[r.event_id]:
            want[r.event_id] = ("rejected", "invalid", None)
        elif bc in known:
            want[r.event_id] = ("rejected", "barcode_exists", None)
        elif bc in taken:
            want[r.event_id] = ("rejected", "duplicate_barcode", None)
        else:
            taken.add(bc)
            want[r.event_id] = ("created", None, r.product_id)
    got = {r.event_id: (r.outcome, r.reason, r.product_id) for r in changes.ingest_products(tables).collect()}
    assert got == want


def test_validate_categories_agrees_with_category_changes(tables):
    from tillwise.operators import browse
    bad = {r.event_id for r in changes.validate_categories(tables).where(~F.col("valid")).collect()}
    invalid = {r.event_id for r in changes.category_requests(tables).where(F.col("reason") == "invalid").collect()}
    no_id = {r.event_id for r in changes.category_requests(tables).where(F.col("category_id").isNull()).collect()}
    assert bad == invalid - (no_id - bad)
    # Lookup by username ignores case, and returns directory columns only.
    first = tables.users.orderBy("user_id").limit(1).collect()[0]
    keys = tables.spark.createDataFrame([(first.username.upper(),)], "username string")
    got = browse.lookup_users(tables, keys, by="username").collect()
    assert [r.user_id for r in got] == [first.user_id] and "lockout_until" not in got[0].asDict()


def test_clearing_by_many_requests_of_one_user(spark, tables):
    # Made up: user 1 clears every other minute, up to the 4,000th; notifications come each minute, some after the last request.
    notes = spark.range(5000).selectExpr("id as notification_id", "1L as user_id", "'Read' as status",
                                         "timestamp_ntz'2025-01-01' + make_interval(0, 0, 0, 0, 0, id) as created_at")
    asked = spark.range(0, 4001, 2).selectExpr("1L as user_id", "timestamp_ntz'2025-01-01' + make_interval(0, 0, 0, 0, 0, id) as cleared_at")
    removed = browse.cleared_notifications(tables.with_table("notifications", notes), asked)
    plan = removed._jdf.queryExecution().optimizedPlan().toString()
    assert "collect_" not in plan  # no notification is compared with a list of all requests
    start = dt.datetime(2025, 1, 1)
    assert {r.notification_id: r.cleared_at for r in removed.collect()} == {
        i: start + dt.timedelta(minutes=i + i % 2) for i in range(4001)}
