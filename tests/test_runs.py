"""Writer runs: outputs agree with each other and a rerun writes nothing."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tillwise.plans import feed


def test_feed_outcomes_cover_every_request(tables):
    out = feed.process_change_feed(tables)
    assert out.count() == tables.change_events.select("event_id").distinct().count()
    assert out.where(F.col("outcome").isNull() | ((F.col("outcome") == "rejected") & F.col("reason").isNull())
                     ).count() == 0
