"""Report bundles: several sales results over one date range, as one row of
nested columns. Every part is a small aggregate (bounded by days, labels,
categories or ten products), so nesting them costs one tiny gather each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import with_scalars

from tillwise.functions.dates import date_literal
from tillwise.operators import sales
from tillwise.sources.tables import Tables


def _as_array(df: DataFrame, name: str, order: list[str]) -> DataFrame:
    """All rows of a small result as one array column, in ``order``."""
    key = F.struct(*[F.col(c) for c in order])
    return df.agg(F.transform(F.sort_array(F.collect_list(F.struct(key.alias("_k"), F.struct(*df.columns)
                                                                   .alias("_v")))),
                              lambda e: e["_v"]).alias(name))


def sales_dashboard(tables: Tables, start_date=None, end_date=None, period: str = "daily") -> DataFrame:
    """Headline figures, trend, category split, payment mix and top products."""
    summary = sales.sales_kpis(tables, start_date, end_date)
    parts = [
        summary.select(F.struct(*summary.columns).alias("summary")),
        _as_array(sales.sales_trend(tables, start_date, end_date, period), "sales_trend", ["date_label"]),
        _as_array(sales.sales_by_category(tables, start_date, end_date), "sales_by_category", ["category_id"]),
        _as_array(sales.payment_method_mix(tables, start_date, end_date), "payment_methods", ["payment_method"]),
        _as_array(sales.top_selling_products(tables, start_date, end_date), "top_products", ["rank"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = with_scalars(out, p)
    return out


def sales_report(tables: Tables, start_date, end_date) -> DataFrame:
    """Period, daily sales, top products by quantity and totals for a required range."""
    if start_date is None or end_date is None:
        raise ValueError("sales_report needs both start_date and end_date")
    summary = sales.sales_summary(tables, start_date, end_date)
    period = tables.spark.range(1).select(F.struct(date_literal(start_date).alias("start_date"),
                                                   date_literal(end_date).alias("end_date")).alias("period"))
    parts = [
        period,
        _as_array(sales.daily_sales(tables, start_date, end_date), "daily_sales", ["date"]),
        _as_array(sales.top_products_by_quantity(tables, start_date, end_date), "top_products", ["rank"]),
        summary.select(F.struct(*summary.columns).alias("summary")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = with_scalars(out, p)
    return out
