"""Reports over the whole history at once: every day, store, month or customer.

These are the single-parameter reports of ``reports`` computed for every
parameter value in one pass. Aggregations use map-side partial sums, so hot
keys (one store with a fifth of the orders, one product on a tenth of the
lines, one counter-sale customer) are combined before any shuffle. Top-k per
group ranks with ``row_number`` filtered to the first k, which Spark plans as a
per-group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions.dates import parse_date_text
from velomart.functions.money import cents, line_amount, percent_of
from velomart.operators.common import distinct_orders, order_line_sums
from velomart.operators.reports import monthly_shipped_revenue, stock_by_category
from velomart.operators.sqltext import AMOUNT, DISTINCT_ORDERS


def daily_revenue_series(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Revenue per ship date, any status, for every date with an order that has lines."""
    shipped = distinct_orders(
        orders.select("order_id", parse_date_text("shipped_date").alias("shipped_date"))
        .where(F.col("shipped_date").isNotNull())
    )
    per_order = order_line_sums(lines).select("order_id", "spend")
    return (
        per_order.join(shipped, "order_id")
        .groupBy("shipped_date")
        .agg(cents(F.sum("spend")).alias("total_revenue"))
    )


def store_monthly_revenue_all(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every store's shipped revenue per ship month with month-over-month change."""
    return monthly_shipped_revenue(orders, lines)


def _placed_by_month(orders: DataFrame, *keys: str) -> DataFrame:
    """Distinct orders with a readable order date, with year and month columns."""
    placed = distinct_orders(
        orders.select("order_id", *keys, parse_date_text("order_date").alias("order_day"))
        .where(F.col("order_day").isNotNull())
    )
    return placed.select(
        "order_id", *keys,
        F.year("order_day").alias("year"),
        F.month("order_day").alias("month"),
        F.date_format("order_day", "yyyy-MM").alias("month_label"),
    )


def best_sellers_by_store_month(
    orders: DataFrame, lines: DataFrame, products: DataFrame, top: int = 5
) -> DataFrame:
    """Top products by units for every store and order month."""
    placed = _placed_by_month(orders, "store_id")
    units = (
        lines.select("order_id", "product_id", "quantity")
        .join(placed, "order_id")
        .groupBy("store_id", "year", "month", "product_id")
        .agg(F.sum("quantity").alias("total_quantity"))
        .join(products.select("product_id", "product_name"), "product_id")
    )
    order = Window.partitionBy("store_id", "year", "month").orderBy(
        F.desc_nulls_last("total_quantity"), F.asc("product_id")
    )
    return (
        units.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select(
            "store_id", "year", "month", "rank", "product_id", "product_name",
            F.col("total_quantity").cast("bigint").alias("total_quantity"),
        )
    )


def stock_by_category_all_stores(stocks: DataFrame, products: DataFrame, categories: DataFrame) -> DataFrame:
    """Units on hand per store and exact category name."""
    return stock_by_category(stocks, products, categories)


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Number of distinct orders per (store, status) pair held by at least one order."""
    return orders.groupBy("store_id", "order_status").agg(F.countDistinct("order_id").alias("order_count"))


def top_customers_by_month(
    orders: DataFrame, lines: DataFrame, customers: DataFrame, top: int = 5
) -> DataFrame:
    """The top spending customer ids of every order month, then their names."""
    placed = _placed_by_month(orders, "customer_id")
    spend = (
        lines.select("order_id", line_amount().alias("amount"))
        .join(placed, "order_id")
        .groupBy("month_label", "customer_id")
        .agg(F.sum("amount").alias("spend"))
    )
    order = Window.partitionBy("month_label").orderBy(F.desc_nulls_last("spend"), F.asc("customer_id"))
    kept = spend.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return kept.join(customers.select("customer_id", "first_name", "last_name"), "customer_id").select(
        F.col("month_label").alias("month"), "customer_id", "first_name", "last_name",
        cents(F.col("spend")).alias("total_spent"),
    )


def monthly_product_sales_share(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Units, sales and share of the month's sales per catalogue product and order month.

    The month total is a window sum over the month's per-product rows (at
    most one per catalogue product), partitioned by month, so the lines are
    read once.
    """
    placed = _placed_by_month(orders)
    per = (
        lines.select("order_id", "product_id", "quantity", line_amount().alias("amount"))
        .join(placed, "order_id")
        .groupBy("month_label", "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("exact"))
        .join(products.select("product_id"), "product_id", "left_semi")
    )
    month_total = F.sum("exact").over(Window.partitionBy("month_label"))
    return per.withColumn("month_exact", month_total).select(
        F.col("month_label").alias("month"),
        "product_id",
        F.col("units").cast("bigint").alias("total_quantity_sold"),
        cents(F.col("exact")).alias("total_sales_amount"),
        percent_of(F.col("exact"), F.col("month_exact")).alias("sales_percentage_of_total"),
    )


def _product_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    return products.select("product_id", "category_id").join(categories, "category_id").select(
        "product_id", "category_name"
    )


def category_sales_by_month(
    orders: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Units and sales per exact category name and order month."""
    placed = _placed_by_month(orders)
    per_product = (
        lines.select("order_id", "product_id", "quantity", line_amount().alias("amount"))
        .join(placed, "order_id")
        .groupBy("month_label", "product_id")
        .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("exact"))
    )
    return (
        per_product.join(_product_categories(products, categories), "product_id")
        .groupBy("month_label", "category_name")
        .agg(F.sum("units").alias("units"), F.sum("exact").alias("exact"))
        .select(
            F.col("month_label").alias("month"), "category_name",
            F.col("units").cast("bigint").alias("units"), cents(F.col("exact")).alias("sales"),
        )
    )


def category_sell_through(
    orders: DataFrame, lines: DataFrame, stocks: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Units sold over all time against units on hand, per store and category name."""
    cats = _product_categories(products, categories)
    stores_of = distinct_orders(orders.select("order_id", "store_id"))
    sold = (
        lines.select("order_id", "product_id", "quantity")
        .join(stores_of, "order_id")
        .groupBy("store_id", "product_id")
        .agg(F.sum("quantity").alias("units"))
        .join(cats, "product_id")
        .groupBy("store_id", "category_name")
        .agg(F.sum("units").alias("units_sold"))
    )
    on_hand = (
        stocks.join(cats, "product_id")
        .groupBy("store_id", "category_name")
        .agg(F.sum("quantity").alias("units_on_hand"))
    )
    both = sold.alias("s").join(
        on_hand.alias("h"),
        F.col("s.store_id").eqNullSafe(F.col("h.store_id"))
        & F.col("s.category_name").eqNullSafe(F.col("h.category_name")),
        "full_outer",
    )
    return both.select(
        F.coalesce("s.store_id", "h.store_id").alias("store_id"),
        F.coalesce("s.category_name", "h.category_name").alias("category_name"),
        F.coalesce("s.units_sold", F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce("h.units_on_hand", F.lit(0)).cast("bigint").alias("units_on_hand"),
    )


def customer_spend_summary(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per customer row: order count, lifetime spend and first and last order dates."""
    headers = distinct_orders(
        orders.select("order_id", "customer_id", parse_date_text("order_date").alias("order_day"))
    )
    per_order = order_line_sums(lines).select("order_id", "spend")
    per_customer = (
        headers.join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_count"),
            F.sum("spend").alias("spend"),
            F.min("order_day").alias("first_order_date"),
            F.max("order_day").alias("last_order_date"),
        )
    )
    return customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        cents(F.coalesce(F.col("spend"), F.lit(0))).alias("lifetime_spend"),
        "first_order_date",
        "last_order_date",
    )


def shipping_punctuality(orders: DataFrame) -> DataFrame:
    """Orders placed, shipped and shipped late per store and order month, with the mean days to ship."""
    dated = distinct_orders(orders).select(
        "store_id", *[parse_date_text(c).alias(c) for c in ("order_date", "required_date", "shipped_date")])
    return (
        dated.where(F.col("order_date").isNotNull())
        .groupBy("store_id", F.date_format("order_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"),
             F.count("shipped_date").alias("shipped"),
             F.count_if(F.col("shipped_date") > F.col("required_date")).alias("shipped_late"),
             F.avg(F.datediff("shipped_date", "order_date")).alias("mean_days_to_ship"))
    )


def order_pair_counts(lines: DataFrame) -> DataFrame:
    """``orders_together`` of product pairs in ascending order, and of each product with itself and with null.

    Each order's distinct products become one sorted basket, so repeated lines count once.
    The count of a null pair is the number of orders.
    """
    baskets = lines.where(F.col("product_id").isNotNull()).groupBy("order_id").agg(
        F.array_sort(F.collect_set("product_id")).alias("basket"))
    firsts = baskets.select("basket", F.explode(F.concat("basket", F.array(F.lit(None).cast("long")))).alias("product_a"))
    partners = F.when(F.col("product_a").isNotNull(), F.filter("basket", lambda b: b >= F.col("product_a")))
    pairs = firsts.select("product_a", F.explode_outer(partners).alias("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))


def products_bought_together(lines: DataFrame, persist=None) -> DataFrame:
    """Pairs of products that share orders: how often, and the lift over chance.

    Each order's distinct products become one sorted basket, so repeated lines
    count once and one shuffle by order serves every count. A basket yields its
    pairs, each product paired with itself (its own count) and one empty pair
    (the number of orders). ``persist`` writes the counts once for their three uses.
    """
    counts = order_pair_counts(lines)
    if persist is not None:
        counts = persist("pair_counts", counts)
    single = counts.where(F.col("product_a") == F.col("product_b"))
    with_a = single.select("product_a", F.col("orders_together").alias("orders_a"))
    with_b = single.select("product_b", F.col("orders_together").alias("orders_b"))
    order_count = counts.where(F.col("product_a").isNull()).select(F.max("orders_together")).scalar()
    return (
        counts.where(F.col("product_a") < F.col("product_b")).join(with_a, "product_a").join(with_b, "product_b")
        .select("product_a", "product_b", "orders_together",
                (F.col("orders_together").cast("double") * order_count
                 / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )


DAILY_REVENUE_SERIES_SQL = f"""
WITH o AS ({DISTINCT_ORDERS}),
s AS (SELECT order_id, sum({AMOUNT}) AS spend FROM order_lines GROUP BY order_id)
SELECT o.shipped_date, round(sum(s.spend), 2)::DECIMAL(18,2) AS total_revenue
FROM s JOIN o USING (order_id)
WHERE o.shipped_date IS NOT NULL
GROUP BY o.shipped_date
"""

MONTHLY_SHIPPED_REVENUE_ALL_STORES_SQL = f"""
WITH o AS ({DISTINCT_ORDERS}),
per_order AS (SELECT order_id, sum(round({AMOUNT}, 2)) AS revenue FROM order_lines GROUP BY order_id),
m AS (
  SELECT o.store_id, strftime(o.shipped_date, '%Y-%m') AS time, sum(revenue)::DECIMAL(18,2) AS total_revenue
  FROM per_order JOIN o USING (order_id) WHERE o.order_status = 4
  GROUP BY 1, 2
),
w AS (
  SELECT store_id, time, total_revenue,
         lag(total_revenue, 1, 0) OVER (PARTITION BY store_id ORDER BY time NULLS FIRST)::DECIMAL(18,2) AS prev_revenue
  FROM m
)
SELECT store_id, time, total_revenue, prev_revenue,
       round(100 * (total_revenue - prev_revenue)::DECIMAL(24,4) / nullif(prev_revenue, 0)::DECIMAL(24,4), 2)::DECIMAL(18,2)
         AS percent_change
FROM w
"""

BEST_SELLERS_PER_STORE_MONTH_SQL = f"""
WITH o AS ({DISTINCT_ORDERS}),
u AS (
  SELECT o.store_id, year(o.order_date) AS year, month(o.order_date) AS month, l.product_id,
         sum(l.quantity) AS total_quantity
  FROM order_lines l JOIN o USING (order_id)
  WHERE o.order_date IS NOT NULL
  GROUP BY 1, 2, 3, 4
),
r AS (
  SELECT u.*, p.product_name,
         row_number() OVER (PARTITION BY store_id, year, month
                            ORDER BY total_quantity DESC NULLS LAST, product_id) AS rank
  FROM u JOIN catalog_products p USING (product_id)
)
SELECT store_id, year::INT AS year, month::INT AS month, rank::INT AS rank, product_id, product_name,
       total_quantity::BIGINT AS total_quantity
FROM r WHERE rank <= 5
"""

STOCK_BY_CATEGORY_ALL_STORES_SQL = """
SELECT s.store_id, c.category_name, sum(s.quantity)::BIGINT AS total_stocks
FROM stock_levels s JOIN catalog_products p USING (product_id) JOIN product_categories c USING (category_id)
GROUP BY s.store_id, c.category_name
"""

ORDER_COUNTS_PER_STORE_STATUS_SQL = """
SELECT store_id, order_status, count(DISTINCT order_id)::BIGINT AS order_count
FROM shop_orders GROUP BY store_id, order_status
"""

TOP_5_CUSTOMERS_PER_MONTH_SQL = f"""
WITH o AS ({DISTINCT_ORDERS}),
s AS (
  SELECT strftime(o.order_date, '%Y-%m') AS month, o.customer_id, sum({AMOUNT}) AS spend
  FROM order_lines l JOIN o USING (order_id)
  WHERE o.order_date IS NOT NULL
  GROUP BY 1, 2
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY spend DESC NULLS LAST, customer_id) AS rank FROM s
)
SELECT r.month, r.customer_id, c.first_name, c.last_name, round(r.spend, 2)::DECIMAL(18,2) AS total_spent
FROM r JOIN shop_customers c USING (customer_id)
WHERE r.rank <= 5
"""

MONTHLY_PRODUCT_SALES_SHARE_SQL = f"""
WITH o AS ({DISTINCT_ORDERS}),
per AS (
  SELECT strftime(o.order_date, '%Y-%m') AS month, l.product_id,
         sum(l.quantity) AS units, sum(l.quantity * l.list_price * (1 - l.discount)) AS exact
  FROM order_lines l JOIN o USING (order_id)
  WHERE o.order_date IS NOT NULL AND l.product_id IN (SELECT product_id FROM catalog_products)
  GROUP BY 1, 2
),
t AS (SELECT month, sum(exact) AS month_exact FROM per GROUP BY month)
SELECT per.month, per.product_id, per.units::BIGINT AS total_quantity_sold,
       round(per.exact, 2)::DECIMAL(18,2) AS total_sales_amount,
       round(100 * per.exact::DECIMAL(24,4) / nullif(t.month_exact, 0)::DECIMAL(24,4), 2)::DECIMAL(18,2)
         AS sales_percentage_of_total
FROM per JOIN t USING (month)
"""

CATEGORY_SALES_PER_MONTH_SQL = f"""
WITH o AS ({DISTINCT_ORDERS})
SELECT strftime(o.order_date, '%Y-%m') AS month, c.category_name,
       sum(l.quantity)::BIGINT AS units,
       round(sum(l.quantity * l.list_price * (1 - l.discount)), 2)::DECIMAL(18,2) AS sales
FROM order_lines l JOIN o USING (order_id)
JOIN catalog_products p ON p.product_id = l.product_id
JOIN product_categories c ON c.category_id = p.category_id
WHERE o.order_date IS NOT NULL
GROUP BY 1, 2
"""

CATEGORY_SELL_THROUGH_SQL = f"""
WITH o AS ({DISTINCT_ORDERS}),
cat AS (SELECT p.product_id, c.category_name FROM catalog_products p JOIN product_categories c USING (category_id)),
sold AS (
  SELECT o.store_id, cat.category_name, sum(l.quantity) AS units_sold
  FROM order_lines l JOIN o USING (order_id) JOIN cat ON cat.product_id = l.product_id
  GROUP BY 1, 2
),
hand AS (
  SELECT s.store_id, cat.category_name, sum(s.quantity) AS units_on_hand
  FROM stock_levels s JOIN cat USING (product_id) GROUP BY 1, 2
)
SELECT coalesce(sold.store_id, hand.store_id) AS store_id,
       coalesce(sold.category_name, hand.category_name) AS category_name,
       coalesce(units_sold, 0)::BIGINT AS units_sold,
       coalesce(units_on_hand, 0)::BIGINT AS units_on_hand
FROM sold FULL OUTER JOIN hand
  ON sold.store_id IS NOT DISTINCT FROM hand.store_id
 AND sold.category_name IS NOT DISTINCT FROM hand.category_name
"""

CUSTOMER_SPEND_SUMMARY_SQL = f"""
WITH o AS ({DISTINCT_ORDERS}),
s AS (SELECT order_id, sum({AMOUNT}) AS spend FROM order_lines GROUP BY order_id),
c AS (
  SELECT o.customer_id, count(*) AS order_count, sum(s.spend) AS spend,
         min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
  FROM o LEFT JOIN s USING (order_id) GROUP BY o.customer_id
)
SELECT k.customer_id, coalesce(c.order_count, 0)::BIGINT AS order_count,
       round(coalesce(c.spend, 0), 2)::DECIMAL(18,2) AS lifetime_spend,
       c.first_order_date, c.last_order_date
FROM shop_customers k LEFT JOIN c USING (customer_id)
"""

SHIPPING_PUNCTUALITY_SQL = f"""
WITH o AS ({DISTINCT_ORDERS})
SELECT store_id, strftime(order_date, '%Y-%m') AS month, count(*) AS orders, count(shipped_date) AS shipped,
       count(*) FILTER (WHERE shipped_date > required_date) AS shipped_late,
       avg(shipped_date - order_date) AS mean_days_to_ship
FROM o WHERE order_date IS NOT NULL GROUP BY 1, 2
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (na.orders * nb.orders) AS lift
FROM p JOIN n na ON na.product_id = product_a JOIN n nb ON nb.product_id = product_b
"""
