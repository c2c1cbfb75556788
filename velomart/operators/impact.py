"""What deletions would remove, and totals that deletions leave stale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions.money import cents, line_amount
from velomart.operators.common import LINE_IDENTITY, distinct_orders, events_of
from velomart.operators.sqltext import AMOUNT


def customer_deletion_impact(
    deletions: DataFrame, customers: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Per requested customer with a row: orders, lines and units a deletion removes."""
    requested = (
        deletions.select("customer_id").distinct()
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    doomed_orders = distinct_orders(
        orders.select("order_id", "customer_id").join(requested, "customer_id", "left_semi")
    )
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units")
    )
    per_customer = (
        doomed_orders.join(per_order, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders_removed"),
            F.sum("lines").alias("lines_removed"),
            F.sum("units").alias("units_removed"),
        )
    )
    return requested.join(per_customer, "customer_id", "left").select(
        "customer_id",
        F.coalesce("orders_removed", F.lit(0)).cast("bigint").alias("orders_removed"),
        F.coalesce("lines_removed", F.lit(0)).cast("bigint").alias("lines_removed"),
        F.coalesce("units_removed", F.lit(0)).cast("bigint").alias("units_removed"),
    )


def removed_by_deletes(lines: DataFrame, line_events: DataFrame) -> DataFrame:
    """Stored lines equal to some delete event in all five identity columns.

    Every delete removes all equal lines, so the removed set does not depend on
    the order of the deletes; an equi-join never matches a null, which is the
    rule that a null equals nothing.
    """
    deletes = events_of(line_events, "delete").select(*LINE_IDENTITY).distinct()
    return lines.join(deletes, list(LINE_IDENTITY), "left_semi")


def stale_order_totals(orders: DataFrame, lines: DataFrame, line_events: DataFrame) -> DataFrame:
    """Orders whose stored total differs from the total over the lines left after deletes.

    Only orders that a delete names can differ, so only their lines are joined
    and summed. Each is flagged by a left join with the distinct delete
    identities, and one aggregate per order sums all lines (the stored total)
    and the unflagged ones (the fresh total).
    """
    deletes = (
        events_of(line_events, "delete").select(*LINE_IDENTITY).distinct()
        .withColumn("deleted", F.lit(True))
    )
    kept = F.col("deleted").isNull()
    named = deletes.select("order_id").distinct()
    per_order = (
        lines.join(named, "order_id", "left_semi")
        .join(deletes, list(LINE_IDENTITY), "left")
        .withColumn("amount", line_amount())
        .groupBy("order_id")
        .agg(
            F.sum("amount").alias("stored_spend"),
            F.sum(F.when(kept, F.col("amount"))).alias("fresh_spend"),
            F.count_if(kept).alias("fresh_lines"),
            F.bool_or(~kept).alias("touched"),
        )
        .where(F.col("touched"))
        .join(orders.select("order_id"), "order_id", "left_semi")
    )
    zero = F.lit(0).cast("decimal(18,2)")
    return per_order.select(
        "order_id",
        cents(F.col("stored_spend")).alias("stored_total"),
        F.when(F.col("fresh_lines") == 0, zero).otherwise(cents(F.col("fresh_spend"))).alias("fresh_total"),
    ).where(~F.col("stored_total").eqNullSafe(F.col("fresh_total")))


CUSTOMER_DELETION_IMPACT_SQL = """
WITH req AS (SELECT DISTINCT customer_id FROM customer_deletions
             WHERE customer_id IN (SELECT customer_id FROM shop_customers)),
o AS (SELECT DISTINCT order_id, customer_id FROM shop_orders WHERE customer_id IN (SELECT customer_id FROM req)),
l AS (SELECT order_id, count(*) AS n, sum(quantity) AS u FROM order_lines GROUP BY order_id),
c AS (SELECT o.customer_id, count(*) AS orders_removed, sum(l.n) AS lines_removed, sum(l.u) AS units_removed
      FROM o LEFT JOIN l USING (order_id) GROUP BY o.customer_id)
SELECT req.customer_id, coalesce(orders_removed, 0)::BIGINT AS orders_removed,
       coalesce(lines_removed, 0)::BIGINT AS lines_removed, coalesce(units_removed, 0)::BIGINT AS units_removed
FROM req LEFT JOIN c USING (customer_id)
"""

STALE_TOTALS_AFTER_LINE_DELETES_SQL = f"""
WITH d AS (SELECT DISTINCT order_id, product_id, quantity, list_price, discount
           FROM line_events WHERE op = 'delete'),
keep AS (
  SELECT * FROM order_lines l WHERE NOT EXISTS (
    SELECT 1 FROM d WHERE d.order_id = l.order_id AND d.product_id = l.product_id AND d.quantity = l.quantity
      AND d.list_price = l.list_price AND d.discount = l.discount)
),
ids AS (SELECT DISTINCT order_id FROM shop_orders),
s1 AS (SELECT order_id, sum({AMOUNT}) AS spend, count(*) AS n FROM order_lines GROUP BY order_id),
s2 AS (SELECT order_id, sum({AMOUNT}) AS spend, count(*) AS n FROM keep GROUP BY order_id),
t AS (
  SELECT ids.order_id,
         CASE WHEN s1.n IS NULL THEN 0 ELSE round(s1.spend, 2) END::DECIMAL(18,2) AS stored_total,
         CASE WHEN s2.n IS NULL THEN 0 ELSE round(s2.spend, 2) END::DECIMAL(18,2) AS fresh_total
  FROM ids LEFT JOIN s1 USING (order_id) LEFT JOIN s2 USING (order_id)
)
SELECT * FROM t WHERE stored_total IS DISTINCT FROM fresh_total
"""
