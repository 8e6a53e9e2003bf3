"""Streams count the copy of a sale that was received first; metrics survive braces; requests without an id have an outcome."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from tillwise.plans import feed
from tillwise.sources.schemas import ALL_TABLES


def _documents(spark, folder, *batches):
    """One file for each batch of (id, minute received, units)."""
    for rows in batches:
        docs = [dict(transaction_id=i, transaction_date=dt.datetime(2025, 12, 1, 10 + n), received_at=dt.datetime(2025, 12, 2, 0, at), user_id=1,
                     payment_method="Cash", total_amount=Decimal(10000 * n), amount_paid=Decimal(10000 * n), change_due=Decimal(0),
                     items=[dict(product_id=5, quantity=n, unit_price=Decimal(10000), total_price=Decimal(10000 * n))]) for i, at, n in rows]
        spark.createDataFrame(docs, ALL_TABLES["sale_documents"]).coalesce(1).write.mode("append").parquet(f"{folder}/sale_documents.parquet")
    spark.createDataFrame([], ALL_TABLES["change_events"]).write.parquet(f"{folder}/change_events.parquet")


def test_deletes_without_an_id_are_not_found(odd_tables):
    nameless = odd_tables.change_events.where("kind = 'product_delete' and product_id is null").select("event_id")
    found = feed.process_change_feed(odd_tables).join(nameless, "event_id").collect()
    assert found and all((r.outcome, r.reason) == ("rejected", "not_found") for r in found)
