"""Approximate aggregates over completed sales, from mergeable sketches.

Both are single aggregation passes whose per-partition partial states are
small and fixed in size (a quantile summary, a HyperLogLog++ register set),
so they scale with the number of groups rather than the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.tables import Tables

# Relative rank error of the quantile summary is 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_sale_value_quantiles(tables: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month of completed sales: exact count and approximate median, 90th
    and 99th percentile of the sale totals (each an actual total of the month)."""
    t = tables.pos_transactions.where(F.col("status") == "Completed")
    q = F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy)
    out = (t.groupBy(F.date_format("transaction_date", "yyyy-MM").alias("month"))
           .agg(F.count(F.lit(1)).alias("n"), q.alias("q")))
    return out.select("month", "n", *[F.col("q")[i].cast("decimal(12,2)").alias(name)
                                      for i, name in enumerate(["p50", "p90", "p99"])]).orderBy("month")


def approx_distinct_products_daily(tables: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per date of completed sales with lines: estimated distinct products
    (never above the number of lines) and the exact number of lines."""
    t = tables.pos_transactions.where(F.col("status") == "Completed").select(
        "transaction_id", F.to_date("transaction_date").alias("date"))
    lines = tables.pos_transaction_items.select("transaction_id", "product_id").join(t, "transaction_id")
    out = lines.groupBy("date").agg(F.approx_count_distinct("product_id", rsd).alias("est"),
                                    F.count(F.lit(1)).alias("lines_count"))
    return out.select("date", F.least("est", "lines_count").cast("long").alias("distinct_products"),
                      "lines_count").orderBy("date")
