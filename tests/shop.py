"""A small hand-built shop whose expected results are worked out by hand.

Made up for the tests: three categories, five users, six products (one with
no cost, one with no category, one out of stock, one below zero, one
archived) and six sales (one refunded, one without lines, one with no
payment method). Lines sell at the list price.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from tillwise.sources import schemas
from tillwise.sources.tables import Tables

T0 = dt.datetime(2024, 1, 1)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


CATEGORIES = [(1, "Rackets", "Frames"), (2, "Shuttles", None), (3, "Bags", "")]
USERS = [
    (1, "Ana Admin", "ana", "ana@shop.test", "Admin", "Active"),
    (2, "Ben Admin", "ben", "ben@shop.test", "Admin", "Inactive"),
    (3, "Cy Staff", "cy", "cy@shop.test", "Staff", "Active"),
    (4, "Di Cashier", "di", "di@shop.test", "Cashier", "Active"),
    (5, "Ed Cashier", "ed", "ed@shop.test", "Cashier", "Active"),
]
PRODUCTS = [
    (1, "0001", "Pro Racket", 1, D("3000"), D("5000"), 21, 5, "Active"),
    (2, "0002", "Club Racket", 1, D("600"), D("1000"), 20, 25, "Active"),
    (3, "0003", "Feather Tube", 2, None, D("500"), 10, 5, "Active"),
    (4, "0004", "Grip Tape", None, D("20"), D("50"), 0, 5, "Active"),
    (5, "0005", "Old Tube", 2, D("100"), D("150"), 3, 5, "Archived"),
    (6, "0006", "Nylon Tube", 2, D("100"), D("200"), -1, 5, "Active"),
]
SALES = [
    (1, 4, "2024-12-30 09:00:00", "Cash", "10000", "Completed", [(1, 2)]),
    (2, 4, "2024-12-31 23:59:59", "Mobile", "2100", "Completed", [(2, 1), (3, 2), (4, 2)]),
    (3, 4, "2025-01-01 00:00:00", "GCash", "500", "Completed", [(3, 1)]),
    (4, 1, "2025-01-01 12:00:00", "Card", "5000", "Refunded", [(1, 1)]),
    (5, 4, "2025-01-02 10:00:00", "Cash", "300", "Completed", []),
    (6, 4, "2025-01-02 11:00:00", None, "100", "Completed", [(4, 2)]),
]


def build(spark) -> Tables:
    price = {p[0]: p[5] for p in PRODUCTS}
    frames = {
        "product_categories": spark.createDataFrame(CATEGORIES, schemas.PRODUCT_CATEGORIES),
        "users": spark.createDataFrame(
            [u + (T0, None, None, 0, None) for u in USERS], schemas.USERS),
        "products": spark.createDataFrame(
            [p + (T0, None) for p in PRODUCTS], schemas.PRODUCTS),
        "pos_transactions": spark.createDataFrame(
            [(s[0], s[1], ts(s[2]), s[3], D(s[4]), D(s[4]), D("0"), s[5], None) for s in SALES],
            schemas.POS_TRANSACTIONS),
        "pos_transaction_items": spark.createDataFrame(
            [(s[0] * 10 + i, s[0], pid, q, price[pid], price[pid] * q)
             for s in SALES for i, (pid, q) in enumerate(s[6], start=1)], schemas.POS_TRANSACTION_ITEMS),
        "system_settings": spark.createDataFrame([], schemas.SYSTEM_SETTINGS),
        "stock_logs": spark.createDataFrame([], schemas.STOCK_LOGS),
        "notifications": spark.createDataFrame([], schemas.NOTIFICATIONS),
        "audit_log": spark.createDataFrame([], schemas.AUDIT_LOG),
        "reports": spark.createDataFrame([], schemas.REPORTS),
        "sale_documents": spark.createDataFrame([], schemas.SALE_DOCUMENTS),
        "change_events": spark.createDataFrame([], schemas.CHANGE_EVENTS),
    }
    return Tables(spark, None, frames)


def login(event_id: int, minute: int, username: str, ok: bool):
    """A login request row of the feed at 2025-01-10 10:00 plus ``minute``."""
    t = dt.datetime(2025, 1, 10, 10, 0) + dt.timedelta(minutes=minute)
    return (event_id, t, t, "login", None, None, None, None, None, None, None, None, None, username, ok,
            None, None, None, None, None, None)
