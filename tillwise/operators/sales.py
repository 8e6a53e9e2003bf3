"""Sales aggregates over posted sales.

Every aggregate starts from :func:`completed_sales` (status exactly Completed,
whole calendar dates inclusive). Line-level aggregates first reduce the line
table per product or per sale (map-side partial aggregation absorbs the hot
products), and only then join the product catalogue, so the catalogue join
sees one row per product rather than one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import cast_to, with_scalars
from tillwise.functions.dates import period_label, whole_days
from tillwise.functions.money import margin_percent, payment_label
from tillwise.session import cut_lineage
from tillwise.sources.tables import Tables

COMPLETED = "Completed"


def completed_sales(tables: Tables, start_date=None, end_date=None) -> DataFrame:
    """Completed sales whose transaction date falls in [start_date, end_date]."""
    t = tables.pos_transactions
    return t.where((F.col("status") == COMPLETED) & whole_days("transaction_date", start_date, end_date))


def completed_lines(tables: Tables, start_date=None, end_date=None,
                    sale_columns: tuple[str, ...] = ()) -> DataFrame:
    """Lines of completed sales in range, with the requested sale columns."""
    sales = completed_sales(tables, start_date, end_date).select("transaction_id", *sale_columns)
    items = tables.pos_transaction_items
    if not sale_columns:
        return items.join(sales, "transaction_id", "left_semi")
    return items.join(sales, "transaction_id", "inner")


def sales_kpis(tables: Tables, start_date=None, end_date=None) -> DataFrame:
    """One row: total_revenue, total_transactions, average_transaction_value and
    the most used stored payment method (NULL can win; ties to the value that
    sorts first, NULL first)."""
    per_method = (completed_sales(tables, start_date, end_date)
                  .groupBy("payment_method")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("revenue")))
    order_key = F.struct((-F.col("n")).alias("k"),
                         F.col("payment_method").isNotNull().alias("has_value"),
                         F.col("payment_method").alias("value"))
    totals = per_method.agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_transactions"),
        F.min_by("payment_method", order_key).alias("top_payment_method"))
    avg = (F.when(F.col("total_transactions") > 0,
                  F.col("total_revenue").cast("double") / F.col("total_transactions"))
           .otherwise(F.lit(0.0)))
    return totals.select("total_revenue", "total_transactions",
                         avg.cast("double").alias("average_transaction_value"),
                         "top_payment_method")


def sales_trend(tables: Tables, start_date=None, end_date=None, period: str = "daily") -> DataFrame:
    """Revenue and number of sales per day, week or month label, ascending."""
    sales = completed_sales(tables, start_date, end_date)
    out = (sales.groupBy(period_label("transaction_date", period).alias("date_label"))
           .agg(F.sum("total_amount").cast("decimal(22,2)").alias("total_revenue"),
                F.count(F.lit(1)).alias("total_sales_count")))
    return out.orderBy("date_label")


def payment_method_mix(tables: Tables, start_date=None, end_date=None, compat: bool = False) -> DataFrame:
    """Number of completed sales per payment label (Mobile as GCash, blank as Other).

    ``compat=True`` groups by the stored value and labels each group, as the
    legacy system did, so GCash and Other can each appear twice."""
    sales = completed_sales(tables, start_date, end_date)
    if compat:
        out = (sales.groupBy("payment_method").agg(F.count(F.lit(1)).alias("usage_count"))
               .select(payment_label().alias("payment_method"), "usage_count"))
    else:
        out = sales.groupBy(payment_label().alias("payment_method")).agg(F.count(F.lit(1)).alias("usage_count"))
    return out.orderBy(F.desc("usage_count"), "payment_method")


def _product_rollup(tables: Tables, start_date, end_date) -> DataFrame:
    """Per product_id of completed lines: units, line revenue and units x unit price."""
    lines = completed_lines(tables, start_date, end_date)
    return (lines.groupBy("product_id")
            .agg(F.sum("quantity").cast("long").alias("units"),
                 F.sum("total_price").alias("revenue"),
                 F.sum(F.col("quantity") * F.col("unit_price")).alias("gross")))


def sales_by_category(tables: Tables, start_date=None, end_date=None) -> DataFrame:
    """Line revenue and units per category id; lines of missing products or
    categories are left out."""
    per_product = _product_rollup(tables, start_date, end_date)
    products = tables.products.select("product_id", "category_id")
    cats = tables.product_categories.select("category_id", "category_name")
    out = (per_product.join(products, "product_id").join(cats, "category_id")
           .groupBy("category_id", "category_name")
           .agg(F.sum("revenue").alias("total_revenue"), F.sum("units").alias("total_volume")))
    return cast_to(out, [("category_id", "bigint"), ("category_name", "string"),
                         ("total_revenue", "decimal(22,2)"), ("total_volume", "bigint")]
                   ).orderBy(F.desc("total_revenue"), "category_id")


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """Top n rows of ``df`` by ``order`` with a rank column from 1 (distributed top-k)."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_selling_products(tables: Tables, start_date=None, end_date=None, n: int = 10) -> DataFrame:
    """The ten products (present in the catalogue) with most units sold."""
    per_product = _product_rollup(tables, start_date, end_date)
    products = tables.products.select("product_id", "product_name", "category_id", "cost_price")
    cats = tables.product_categories.select("category_id", "category_name")
    joined = (per_product.join(products, "product_id")
              .join(cats, "category_id", "left"))
    profit = F.col("gross") - F.col("units") * F.coalesce(F.col("cost_price"), F.lit(0))
    full = joined.select(
        "product_id", "product_name", "category_name",
        F.col("units").alias("total_sold"),
        F.col("revenue").cast("decimal(22,2)").alias("total_revenue"),
        profit.cast("decimal(38,2)").alias("total_profit"))
    full = full.withColumn("margin_percent", margin_percent("total_profit", "total_revenue"))
    ranked = _ranked(full, [F.desc("total_sold"), F.asc("product_id")], n)
    return ranked.select("rank", "product_id", "product_name", "category_name", "total_sold",
                         "total_revenue", "total_profit", "margin_percent").orderBy("rank")


def product_profitability(tables: Tables, start_date="2000-01-01", end_date=None, as_of=None) -> DataFrame:
    """Per product sold in the period: units, revenue, gross profit at the current
    cost and the unrounded margin (NULL when the cost is unknown)."""
    if end_date is None and as_of is not None:
        end_date = str(as_of)[:10]
    per_product = _product_rollup(tables, start_date, end_date)
    products = tables.products.select("product_id", "product_name", "category_id", "cost_price", "selling_price")
    cats = tables.product_categories.select("category_id", "category_name")
    joined = per_product.join(products, "product_id").join(cats, "category_id", "left")
    raw_profit = F.col("revenue") - F.col("units") * F.col("cost_price")
    gross_profit = F.coalesce(raw_profit, F.lit(0)).cast("decimal(38,2)")
    margin = (F.when(F.col("revenue") > 0,
                     (raw_profit * 100).cast("double") / F.col("revenue").cast("double"))
              .otherwise(F.lit(0.0)))
    out = joined.select(
        "product_id", "product_name", "category_name", "cost_price", "selling_price",
        F.col("units").alias("total_quantity_sold"),
        F.col("revenue").cast("decimal(22,2)").alias("total_revenue"),
        gross_profit.alias("gross_profit"),
        margin.alias("margin_percent"))
    return out.orderBy(F.desc("gross_profit"), "product_id")


def _sale_rollup(tables: Tables, start_date, end_date) -> DataFrame:
    """One row per completed sale in range with its date, total, number of
    lines and units (units NULL when it has no lines)."""
    sales = completed_sales(tables, start_date, end_date).select(
        "transaction_id", F.to_date("transaction_date").alias("date"), "total_amount")
    items = tables.pos_transaction_items.select("transaction_id", "item_id", "quantity")
    return (sales.join(items, "transaction_id", "left")
            .groupBy("transaction_id", "date", "total_amount")
            .agg(F.count("item_id").alias("n_lines"), F.sum("quantity").alias("units")))


def daily_sales(tables: Tables, start_date=None, end_date=None, compat: bool = False) -> DataFrame:
    """Per date with completed sales: sales (once each), revenue and units.

    ``compat=True`` reproduces the legacy system, which joined lines before
    summing headers: each sale counts, and its total adds, once per line (at
    least once)."""
    per_sale = _sale_rollup(tables, start_date, end_date)
    weight = F.greatest(F.col("n_lines"), F.lit(1)) if compat else F.lit(1)
    out = (per_sale.groupBy("date")
           .agg(F.sum(weight).cast("long").alias("transaction_count"),
                F.sum(F.col("total_amount") * weight).cast("decimal(22,2)").alias("total_sales"),
                F.sum("units").cast("long").alias("total_items_sold")))
    return out.orderBy("date")


def sales_summary(tables: Tables, start_date=None, end_date=None, compat: bool = False) -> DataFrame:
    """Totals of :func:`daily_sales`, NULL taken as 0."""
    daily = daily_sales(tables, start_date, end_date, compat)
    return daily.agg(
        F.coalesce(F.sum("transaction_count"), F.lit(0)).cast("long").alias("total_transactions"),
        F.coalesce(F.sum("total_sales"), F.lit(0)).cast("decimal(22,2)").alias("total_sales"),
        F.coalesce(F.sum("total_items_sold"), F.lit(0)).cast("long").alias("total_items_sold"))


def top_products_by_quantity(tables: Tables, start_date=None, end_date=None, n: int = 10) -> DataFrame:
    """Top products by units; lines of unknown products form one NULL group."""
    per_product = _product_rollup(tables, start_date, end_date)
    products = tables.products.select(F.col("product_id").alias("pid"), "product_name")
    joined = per_product.join(products, per_product.product_id == products.pid, "left")
    grouped = (joined.groupBy(F.col("pid").alias("product_id"), "product_name")
               .agg(F.sum("units").cast("long").alias("total_quantity"),
                    F.sum("revenue").cast("decimal(22,2)").alias("total_revenue")))
    ranked = _ranked(grouped, [F.desc("total_quantity"), F.asc_nulls_last("product_id")], n)
    return ranked.select("rank", "product_id", "product_name", "total_quantity", "total_revenue").orderBy("rank")


_RANGE = "status = 'Completed'"

# round(100 * p / r, 2) on whole cents, half away from zero; 0 unless r > 0.
MARGIN_SQL = ("CASE WHEN {r} > 0 THEN (CASE WHEN {p} >= 0 "
              "THEN (20000 * CAST({p} * 100 AS HUGEINT) + CAST({r} * 100 AS HUGEINT)) "
              "// (2 * CAST({r} * 100 AS HUGEINT)) "
              "ELSE -((20000 * CAST(-({p}) * 100 AS HUGEINT) + CAST({r} * 100 AS HUGEINT)) "
              "// (2 * CAST({r} * 100 AS HUGEINT))) END) / 100.0 ELSE 0 END::DOUBLE")

def products_bought_together(tables: Tables, part: int = 64) -> DataFrame:
    """Pairs of products in the same completed sale: how many sales have both, how likely one comes with the other,
    and how much more often than chance (``lift``).

    Products of a sale are dealt into parts of about ``part`` and pairs made between two parts at a time, so a sale
    with very many lines is many small tasks, and pairs are added up before they move."""
    done = tables.pos_transactions.where(F.col("status") == "Completed").select("transaction_id")
    held = cut_lineage(tables.pos_transaction_items.select("transaction_id", "product_id").join(done, "transaction_id").distinct())
    sizes = held.groupBy("transaction_id").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))
    counted = sizes.agg(F.count("*").alias("n"))
    dealt = held.join(sizes.where(F.col("parts") > 0), "transaction_id").withColumn("own", F.pmod(F.xxhash64("product_id"), "parts").cast("int"))
    # each product goes to every pair of parts that its own part is in
    met = dealt.select("transaction_id", "product_id", "own", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")).groupBy(
        "transaction_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")).agg(
        F.collect_list(F.when(F.col("own") <= F.col("other"), F.col("product_id"))).alias("a"),
        F.collect_list(F.when(F.col("own") >= F.col("other"), F.col("product_id"))).alias("b"))
    pairs = met.select("low", "high", F.explode("a").alias("a"), "b").select("low", "high", "a", F.explode("b").alias("b")).where(
        (F.col("low") < F.col("high")) | (F.col("a") < F.col("b"))).groupBy(
        F.least("a", "b").alias("product_a"), F.greatest("a", "b").alias("product_b")).agg(F.count("*").alias("sales_together"))
    single = held.groupBy("product_id").agg(F.count("*").alias("sales"))
    both = pairs.join(single.select(F.col("product_id").alias("product_a"), F.col("sales").alias("sales_a")), "product_a").join(
        single.select(F.col("product_id").alias("product_b"), F.col("sales").alias("sales_b")), "product_b")
    together = F.col("sales_together").cast("double")
    return with_scalars(both, counted).select(
        "product_a", "product_b", "sales_together", "sales_a", "sales_b", (together / F.col("sales_a")).alias("confidence_a_b"),
        (together / F.col("sales_b")).alias("confidence_b_a"), (together * F.col("n") / (F.col("sales_a").cast("double") * F.col("sales_b"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT i.transaction_id, i.product_id FROM pos_transaction_items i
           JOIN pos_transactions t ON t.transaction_id = i.transaction_id WHERE t.status = 'Completed'),
s AS (SELECT product_id, count(*) AS n FROM h GROUP BY product_id),
p AS (SELECT a.product_id AS a, b.product_id AS b, count(*) AS n
      FROM h a JOIN h b ON a.transaction_id = b.transaction_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT p.a, p.b, p.n, sa.n, sb.n, p.n / sa.n::DOUBLE, p.n / sb.n::DOUBLE,
       p.n::DOUBLE * (SELECT count(DISTINCT transaction_id) FROM h) / (sa.n::DOUBLE * sb.n)
FROM p JOIN s sa ON sa.product_id = p.a JOIN s sb ON sb.product_id = p.b
"""

COMPLETED_SALES_SQL = f"SELECT * FROM pos_transactions WHERE {_RANGE}"

SALES_KPIS_SQL = f"""
WITH s AS (SELECT * FROM pos_transactions WHERE {_RANGE}),
m AS (SELECT payment_method, count(*) AS n FROM s GROUP BY payment_method)
SELECT coalesce((SELECT sum(total_amount) FROM s), 0)::DECIMAL(22,2) AS total_revenue,
       (SELECT count(*) FROM s)::BIGINT AS total_transactions,
       CASE WHEN (SELECT count(*) FROM s) > 0
            THEN (SELECT sum(total_amount) FROM s)::DOUBLE / (SELECT count(*) FROM s) ELSE 0 END
         AS average_transaction_value,
       (SELECT payment_method FROM m ORDER BY n DESC, payment_method ASC NULLS FIRST LIMIT 1)
         AS top_payment_method
"""

SALES_TREND_SQL = f"""
SELECT strftime(transaction_date, '%Y-%m-%d') AS date_label,
       sum(total_amount)::DECIMAL(22,2) AS total_revenue, count(*)::BIGINT AS total_sales_count
FROM pos_transactions WHERE {_RANGE} GROUP BY 1 ORDER BY 1
"""

PAYMENT_METHOD_MIX_SQL = f"""
SELECT CASE WHEN payment_method = 'Mobile' THEN 'GCash'
            WHEN payment_method IS NULL OR payment_method = '' THEN 'Other'
            ELSE payment_method END AS payment_method,
       count(*)::BIGINT AS usage_count
FROM pos_transactions WHERE {_RANGE} GROUP BY 1
"""

SALES_BY_CATEGORY_SQL = f"""
SELECT c.category_id, c.category_name, sum(i.total_price)::DECIMAL(22,2) AS total_revenue,
       sum(i.quantity)::BIGINT AS total_volume
FROM pos_transactions t JOIN pos_transaction_items i ON i.transaction_id = t.transaction_id
JOIN products p ON p.product_id = i.product_id
JOIN product_categories c ON c.category_id = p.category_id
WHERE t.{_RANGE} GROUP BY c.category_id, c.category_name
"""

TOP_SELLING_PRODUCTS_SQL = f"""
WITH agg AS (
  SELECT p.product_id, p.product_name, c.category_name,
         sum(i.quantity)::BIGINT AS total_sold,
         sum(i.total_price)::DECIMAL(22,2) AS total_revenue,
         sum(i.quantity * (i.unit_price - coalesce(p.cost_price, 0)))::DECIMAL(38,2) AS total_profit
  FROM pos_transactions t JOIN pos_transaction_items i ON i.transaction_id = t.transaction_id
  JOIN products p ON p.product_id = i.product_id
  LEFT JOIN product_categories c ON c.category_id = p.category_id
  WHERE t.{_RANGE}
  GROUP BY p.product_id, p.product_name, c.category_name)
SELECT (row_number() OVER (ORDER BY total_sold DESC, product_id))::INTEGER AS rank, product_id,
       product_name, category_name, total_sold, total_revenue, total_profit,
       {MARGIN_SQL.format(p="total_profit", r="total_revenue")} AS margin_percent
FROM agg ORDER BY total_sold DESC, product_id LIMIT 10
"""

PRODUCT_PROFITABILITY_SQL = f"""
WITH agg AS (
  SELECT i.product_id, sum(i.quantity)::BIGINT AS q, sum(i.total_price) AS r
  FROM pos_transactions t JOIN pos_transaction_items i ON i.transaction_id = t.transaction_id
  WHERE t.{_RANGE} AND t.transaction_date >= TIMESTAMP '2000-01-01'
  GROUP BY i.product_id)
SELECT p.product_id, p.product_name, c.category_name, p.cost_price, p.selling_price,
       agg.q AS total_quantity_sold, agg.r::DECIMAL(22,2) AS total_revenue,
       coalesce(agg.r - agg.q * p.cost_price, 0)::DECIMAL(38,2) AS gross_profit,
       CASE WHEN agg.r > 0 THEN ((agg.r - agg.q * p.cost_price) * 100 / agg.r)::DOUBLE ELSE 0 END
         AS margin_percent
FROM agg JOIN products p ON p.product_id = agg.product_id
LEFT JOIN product_categories c ON c.category_id = p.category_id
"""

DAILY_SALES_SQL = f"""
WITH s AS (
  SELECT t.transaction_id, t.transaction_date::DATE AS date, t.total_amount, sum(i.quantity) AS units
  FROM pos_transactions t LEFT JOIN pos_transaction_items i ON i.transaction_id = t.transaction_id
  WHERE t.{_RANGE} GROUP BY t.transaction_id, t.transaction_date, t.total_amount)
SELECT date, count(*)::BIGINT AS transaction_count, sum(total_amount)::DECIMAL(22,2) AS total_sales,
       sum(units)::BIGINT AS total_items_sold
FROM s GROUP BY date ORDER BY date
"""

SALES_SUMMARY_SQL = f"""
WITH s AS (
  SELECT t.transaction_id, t.total_amount, sum(i.quantity) AS units
  FROM pos_transactions t LEFT JOIN pos_transaction_items i ON i.transaction_id = t.transaction_id
  WHERE t.{_RANGE} GROUP BY t.transaction_id, t.total_amount)
SELECT count(*)::BIGINT AS total_transactions, coalesce(sum(total_amount), 0)::DECIMAL(22,2) AS total_sales,
       coalesce(sum(units), 0)::BIGINT AS total_items_sold
FROM s
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = f"""
WITH agg AS (
  SELECT p.product_id, p.product_name, sum(i.quantity)::BIGINT AS total_quantity,
         sum(i.total_price)::DECIMAL(22,2) AS total_revenue
  FROM pos_transactions t JOIN pos_transaction_items i ON i.transaction_id = t.transaction_id
  LEFT JOIN products p ON p.product_id = i.product_id
  WHERE t.{_RANGE} GROUP BY p.product_id, p.product_name)
SELECT (row_number() OVER (ORDER BY total_quantity DESC, product_id ASC NULLS LAST))::INTEGER AS rank,
       product_id, product_name, total_quantity, total_revenue
FROM agg ORDER BY total_quantity DESC, product_id ASC NULLS LAST LIMIT 10
"""

SALES_TREND_WEEKLY_SQL = f"""
WITH s AS (SELECT transaction_date::DATE AS d, total_amount FROM pos_transactions WHERE {_RANGE})
SELECT strftime(d, '%Y') || '-W' || lpad(CAST(CASE WHEN month(d) = 1 AND week(d) >= 52 THEN 0
                                                  WHEN month(d) = 12 AND week(d) = 1 THEN 53
                                                  ELSE week(d) END AS VARCHAR), 2, '0') AS date_label,
       sum(total_amount)::DECIMAL(22,2) AS total_revenue, count(*)::BIGINT AS total_sales_count
FROM s GROUP BY 1
"""
