"""Money, profit and margin expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import as_col


def line_profit(quantity="quantity", unit_price="unit_price", cost_price="cost_price") -> Column:
    """Profit of a sale line at a product cost; a missing cost counts as 0."""
    return as_col(quantity) * (as_col(unit_price) - F.coalesce(as_col(cost_price), F.lit(0)))


def margin_percent(profit, revenue) -> Column:
    """round(100 * profit / revenue, 2) as a double, 0 unless revenue > 0.

    Computed exactly on whole cents: with P and R the amounts in cents, the
    margin in hundredths of a percent is 10000 * P / R rounded half away from
    zero, i.e. (20000 * |P| + R) div (2 * R) with P's sign."""
    p, r = as_col(profit), as_col(revenue)
    pc = (p * 100).cast("decimal(38,0)")
    rc = (r * 100).cast("decimal(38,0)")
    num = F.abs(pc) * 20000 + rc
    den = rc * 2
    # Exact integer division: num - num % den is a multiple of den.
    floor_div = ((num - num % den) / den).cast("decimal(38,0)")
    hundredths = F.when(pc >= 0, floor_div).otherwise(-floor_div)
    return F.when(r > 0, hundredths.cast("double") / 100.0).otherwise(F.lit(0.0)).cast("double")


def payment_label(method="payment_method") -> Column:
    """Reporting label of a stored payment method: Mobile is GCash, NULL or
    empty is Other, anything else stays as stored."""
    m = as_col(method)
    return (F.when(m == "Mobile", F.lit("GCash"))
            .when(m.isNull() | (m == ""), F.lit("Other"))
            .otherwise(m))


def incoming_payment_method(method="payment_method") -> Column:
    """Payment method of an incoming sale: Mobile and mobile are GCash."""
    m = as_col(method)
    return F.when(m.isin("Mobile", "mobile"), F.lit("GCash")).otherwise(m)


def money_text(x) -> Column:
    """Decimal amount as text with two places and no grouping."""
    return as_col(x).cast("decimal(38,2)").cast("string")
