"""Refreshing order totals and loyalty points when new lines arrive.

Only orders and customers touched by new lines get a new value, from their
whole history; everything else keeps its own. Where lines are only added, they are
summed once per order, with and without the new ones, and all values follow from those sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions.money import cents, line_amount, loyalty_points_from_spend
from velomart.operators.common import created_orders, events_of, order_directory, order_line_sums
from velomart.operators.derived import order_totals, points_for


def new_lines(line_events: DataFrame) -> DataFrame:
    """Line inserts, one per event id, as order line rows."""
    return events_of(line_events, "insert").select(
        "order_id", "product_id", "quantity", "list_price", "discount")


def _sums_with_new_lines(lines: DataFrame, incoming: DataFrame) -> DataFrame:
    """Per order the exact ``stored`` spend and number of ``stored_lines``, the ``spend`` with new lines, and whether it has any."""
    rows = lines.select("order_id", line_amount().alias("amount"), F.lit(False).alias("new")).unionByName(
        incoming.select("order_id", line_amount().alias("amount"), F.lit(True).alias("new")))
    return rows.groupBy("order_id").agg(
        F.sum(F.when(~F.col("new"), F.col("amount"))).alias("stored"), F.count_if(~F.col("new")).alias("stored_lines"),
        F.sum("amount").alias("spend"), F.max("new").alias("touched"))


def _refreshed_totals(orders: DataFrame, order_events: DataFrame, sums: DataFrame) -> DataFrame:
    """Totals of stored and created orders: from ``spend`` if ``touched``, else from what was stored."""
    ids = orders.select("order_id").distinct().withColumn("created", F.lit(False)).unionByName(
        created_orders(orders, order_events).select("order_id", F.lit(True).alias("created")))
    no_lines = F.col("created") | (F.coalesce("stored_lines", F.lit(0)) == 0)
    return ids.join(sums, "order_id", "left").select("order_id", (
        F.when(F.col("touched"), cents(F.col("spend")))
        .when(no_lines, F.lit(0).cast("decimal(18,2)")).otherwise(cents(F.col("stored")))).alias("total_amount"))


def _refreshed_points(customers: DataFrame, per_customer: DataFrame) -> DataFrame:
    """Points of all customers: from ``spend`` if ``touched``, else from what was stored."""
    no_lines = F.coalesce("stored_lines", F.lit(0)) == 0
    return customers.select("customer_id").join(per_customer, "customer_id", "left").select("customer_id", (
        F.when(F.col("touched"), loyalty_points_from_spend(F.col("spend")))
        .when(no_lines, F.lit(0).cast("decimal(18,2)")).otherwise(loyalty_points_from_spend(F.col("stored")))
    ).alias("loyalty_point"))


def refresh_order_totals(
    orders: DataFrame, lines: DataFrame, order_events: DataFrame, line_events: DataFrame
) -> DataFrame:
    """``order_id, total_amount`` for stored and created orders after the new lines."""
    return _refreshed_totals(orders, order_events, _sums_with_new_lines(lines, new_lines(line_events)))


def refresh_loyalty_points(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, order_events: DataFrame, line_events: DataFrame
) -> DataFrame:
    """``customer_id, loyalty_point`` after the new lines, touched customers recomputed."""
    directory = order_directory(orders, order_events).select("order_id", "customer_id")
    per_customer = _sums_with_new_lines(lines, new_lines(line_events)).join(directory, "order_id").groupBy("customer_id").agg(
        F.sum("stored").alias("stored"), F.sum("stored_lines").alias("stored_lines"),
        F.sum("spend").alias("spend"), F.max("touched").alias("touched"))
    return _refreshed_points(customers, per_customer)


def _replace_touched(start: DataFrame, fresh: DataFrame, key: str, value: str) -> DataFrame:
    flagged = fresh.withColumn("touched", F.lit(True)).withColumnRenamed(value, "fresh_value")
    return start.join(flagged, key, "left").select(
        key, F.when(F.col("touched").isNull(), F.col(value)).otherwise(F.col("fresh_value")).alias(value))


def _spend_by_customer(directory: DataFrame, lines: DataFrame) -> DataFrame:
    per_order = order_line_sums(lines).select("order_id", "spend")
    return per_order.join(directory, "order_id").groupBy("customer_id").agg(F.sum("spend").alias("spend"))


def _spend_at_last_insert(lifetimes: DataFrame, owners: DataFrame, owner: str) -> DataFrame:
    """Exact spend per owner over the lines present when its last line was added.

    An insert refreshes its order and customer from the lines of that moment;
    a delete refreshes nothing. So lines deleted before the last insert do not
    count and lines deleted after it still do. ``owners`` maps each
    ``order_id`` to its ``owner``.
    """
    added = lifetimes.where(F.col("added_by").isNotNull()).groupBy("order_id").agg(F.max("added_by").alias("last_insert"))
    last = added.join(owners, "order_id").groupBy(owner).agg(F.max("last_insert").alias("last_insert"))
    moments = owners.join(last, owner)
    present = lifetimes.join(moments, "order_id").where(
        F.col("deleted_by").isNull() | (F.col("deleted_by") > F.col("last_insert")))
    per_order = present.groupBy("order_id", F.col(owner).alias("owner")).agg(F.sum(line_amount()).alias("spend"))
    return per_order.groupBy(F.col("owner").alias(owner)).agg(F.sum("spend").alias("spend"))


def totals_after_line_events(orders: DataFrame, lines: DataFrame, order_events: DataFrame,
                             lifetimes: DataFrame) -> DataFrame:
    """``order_id, total_amount`` after accepted inserts among deletes (see ``stock.line_lifetimes``)."""
    created = created_orders(orders, order_events).select("order_id", F.lit(0).cast("decimal(18,2)").alias("total_amount"))
    start = order_totals(orders, lines).unionByName(created)
    owners = start.select("order_id", F.col("order_id").alias("owning_order"))
    fresh = _spend_at_last_insert(lifetimes, owners, "owning_order").select(
        F.col("owning_order").alias("order_id"), cents(F.col("spend")).alias("total_amount"))
    return _replace_touched(start, fresh, "order_id", "total_amount")


def points_after_line_events(customers: DataFrame, orders: DataFrame, lines: DataFrame, order_events: DataFrame,
                             lifetimes: DataFrame) -> DataFrame:
    """``customer_id, loyalty_point`` after accepted inserts among deletes."""
    directory = order_directory(orders, order_events).select("order_id", "customer_id")
    start = points_for(customers, _spend_by_customer(directory, lines))
    fresh = _spend_at_last_insert(lifetimes, directory, "customer_id").select(
        "customer_id", loyalty_points_from_spend(F.col("spend")).alias("loyalty_point"))
    return _replace_touched(start, fresh, "customer_id", "loyalty_point")


ORDER_TOTALS_AFTER_NEW_LINES_SQL = """
WITH ids AS (SELECT DISTINCT order_id FROM shop_orders),
created AS (SELECT DISTINCT order_id FROM order_events WHERE op = 'insert'
            AND order_id NOT IN (SELECT order_id FROM shop_orders)),
ins AS (SELECT DISTINCT event_id, order_id, product_id, quantity, list_price, discount
        FROM line_events WHERE op = 'insert'),
s AS (SELECT order_id, sum(quantity * list_price * (1 - discount)) AS spend, count(*) AS n
      FROM order_lines GROUP BY order_id),
start AS (
  SELECT ids.order_id, CASE WHEN s.n IS NULL THEN 0 ELSE round(s.spend, 2) END::DECIMAL(18,2) AS total_amount
  FROM ids LEFT JOIN s USING (order_id)
  UNION ALL SELECT order_id, 0::DECIMAL(18,2) FROM created
),
touched AS (SELECT DISTINCT order_id FROM ins WHERE order_id IN (SELECT order_id FROM start)),
allv AS (
  SELECT order_id, quantity, list_price, discount FROM order_lines WHERE order_id IN (SELECT order_id FROM touched)
  UNION ALL SELECT order_id, quantity, list_price, discount FROM ins WHERE order_id IN (SELECT order_id FROM touched)
),
fresh AS (SELECT order_id, round(sum(quantity * list_price * (1 - discount)), 2)::DECIMAL(18,2) AS t
          FROM allv GROUP BY order_id)
SELECT start.order_id,
       CASE WHEN start.order_id IN (SELECT order_id FROM touched) THEN fresh.t ELSE start.total_amount END AS total_amount
FROM start LEFT JOIN fresh USING (order_id)
"""

LOYALTY_POINTS_AFTER_NEW_LINES_SQL = """
WITH d AS (
  SELECT DISTINCT order_id, customer_id FROM shop_orders
  UNION ALL
  SELECT order_id, customer_id FROM (
    SELECT order_id, customer_id, row_number() OVER (PARTITION BY order_id ORDER BY event_id) AS rn
    FROM order_events WHERE op = 'insert' AND order_id NOT IN (SELECT order_id FROM shop_orders)
  ) WHERE rn = 1
),
ins AS (SELECT DISTINCT event_id, order_id, product_id, quantity, list_price, discount
        FROM line_events WHERE op = 'insert'),
touched AS (SELECT DISTINCT d.customer_id FROM ins JOIN d USING (order_id)),
stored AS (
  SELECT d.customer_id, sum(s.spend) AS spend FROM (
    SELECT order_id, sum(quantity * list_price * (1 - discount)) AS spend FROM order_lines GROUP BY order_id
  ) s JOIN d USING (order_id) GROUP BY d.customer_id
),
everything AS (
  SELECT d.customer_id, sum(s.spend) AS spend FROM (
    SELECT order_id, sum(quantity * list_price * (1 - discount)) AS spend FROM (
      SELECT order_id, quantity, list_price, discount FROM order_lines
      UNION ALL SELECT order_id, quantity, list_price, discount FROM ins
    ) GROUP BY order_id
  ) s JOIN d USING (order_id) GROUP BY d.customer_id
)
SELECT k.customer_id,
       CASE WHEN k.customer_id IN (SELECT customer_id FROM touched)
            THEN round_even(round(e.spend * 0.1, 2), 0)
            WHEN st.customer_id IS NULL THEN 0
            ELSE round_even(round(st.spend * 0.1, 2), 0) END::DECIMAL(18,2) AS loyalty_point
FROM shop_customers k LEFT JOIN stored st USING (customer_id) LEFT JOIN everything e USING (customer_id)
"""
