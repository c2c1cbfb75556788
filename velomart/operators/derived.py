"""Derived columns added to the loaded tables: order totals and loyalty points.

Both aggregate the order lines per order first (a map-side partial sum, so a
shuffle moves one row per order and partition rather than every line) and then
join that result to the orders, both sides hashed on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions.money import cents, loyalty_points_from_spend
from velomart.operators.common import distinct_orders, order_line_sums
from velomart.operators.sqltext import AMOUNT, DISTINCT_ORDERS


def total_from_sums(spend: str = "spend", line_count: str = "line_count") -> F.Column:
    """Order total: 0 for an order without lines, else its spend rounded once."""
    return F.when(F.col(line_count).isNull(), F.lit(0).cast("decimal(18,2)")).otherwise(cents(F.col(spend)))


def order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``order_id, total_amount`` for every distinct stored order."""
    ids = orders.select("order_id").distinct()
    return ids.join(order_line_sums(lines), "order_id", "left").select(
        "order_id", total_from_sums().alias("total_amount")
    )


def customer_spend(orders: DataFrame, per_order: DataFrame) -> DataFrame:
    """Exact lifetime spend per customer over orders that have lines.

    ``per_order`` holds ``order_id, spend`` for orders with at least one line.
    """
    owners = distinct_orders(orders.select("order_id", "customer_id"))
    return (
        per_order.join(owners, "order_id")
        .groupBy("customer_id")
        .agg(F.sum("spend").alias("spend"))
    )


def with_points(customers: DataFrame, spend: DataFrame) -> DataFrame:
    """Customers with all their columns and their ``loyalty_point``: 0 without lines."""
    matched = spend.withColumn("has_lines", F.lit(True))
    return customers.join(matched, "customer_id", "left").select(
        *customers.columns,
        F.when(F.col("has_lines").isNull(), F.lit(0).cast("decimal(18,2)"))
        .otherwise(loyalty_points_from_spend(F.col("spend")))
        .alias("loyalty_point"),
    )


def points_for(customers: DataFrame, spend: DataFrame) -> DataFrame:
    """``customer_id, loyalty_point`` for every customer row."""
    return with_points(customers.select("customer_id"), spend)


def loyalty_points(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Loyalty points from lifetime spend over all orders, any status."""
    per_order = order_line_sums(lines).select("order_id", "spend")
    return points_for(customers, customer_spend(orders, per_order))


ORDER_TOTALS_SQL = f"""
WITH ids AS (SELECT DISTINCT order_id FROM shop_orders),
s AS (SELECT order_id, sum({AMOUNT}) AS spend, count(*) AS n FROM order_lines GROUP BY order_id)
SELECT ids.order_id,
       CASE WHEN s.n IS NULL THEN 0 ELSE round(s.spend, 2) END::DECIMAL(18,2) AS total_amount
FROM ids LEFT JOIN s USING (order_id)
"""

LOYALTY_POINTS_SQL = f"""
WITH o AS ({DISTINCT_ORDERS}),
s AS (SELECT order_id, sum({AMOUNT}) AS spend FROM order_lines GROUP BY order_id),
c AS (SELECT o.customer_id, sum(s.spend) AS spend FROM s JOIN o USING (order_id) GROUP BY o.customer_id)
SELECT k.customer_id,
       CASE WHEN c.customer_id IS NULL THEN 0
            ELSE round_even(round(c.spend * 0.1, 2), 0) END::DECIMAL(18,2) AS loyalty_point
FROM shop_customers k LEFT JOIN c USING (customer_id)
"""
