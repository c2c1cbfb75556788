"""Deletes and their cascades: lines, orders and customers, with restocking.

A removed line gives its units back to every stock row of its key (its
order's store, its product). No stock row is created, and a null stock
quantity stays null. Removed units are summed per key before they meet the
stock table, so the restock join moves one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.operators.common import LINE_IDENTITY, distinct_orders, events_of
from velomart.operators.impact import removed_by_deletes


def restock(stocks: DataFrame, removed: DataFrame, null_quantity_nulls: bool) -> DataFrame:
    """Add removed units to the stock rows of their key.

    ``removed`` has ``store_id, product_id, quantity`` per removed line. When
    ``null_quantity_nulls`` is set, a removed line with a null quantity makes
    its key's stock null (null plus anything is null).
    """
    back = removed.groupBy("store_id", "product_id").agg(
        F.sum("quantity").alias("back"),
        F.bool_or(F.col("quantity").isNull()).alias("has_null"),
    )
    added = F.col("quantity") + F.coalesce(F.col("back"), F.lit(0))
    if null_quantity_nulls:
        added = F.when(F.coalesce(F.col("has_null"), F.lit(False)), F.lit(None)).otherwise(added)
    return stocks.join(back, ["store_id", "product_id"], "left").select(
        "store_id", "product_id", added.cast("int").alias("quantity"))


def delete_order_items(
    lines: DataFrame, orders: DataFrame, stocks: DataFrame, line_events: DataFrame
) -> dict[str, DataFrame]:
    """Delete the lines named by delete events and restock their units.

    Returns ``stocks`` and the remaining ``lines``. Totals and points are not
    refreshed; a deleted line of an unknown order returns nothing.
    """
    removed = removed_by_deletes(lines, line_events)
    stores = distinct_orders(orders.select("order_id", "store_id"))
    back = removed.join(stores, "order_id").select("store_id", "product_id", "quantity")
    deletes = events_of(line_events, "delete").select(*LINE_IDENTITY).distinct()
    return {
        "stocks": restock(stocks, back, null_quantity_nulls=False),
        "lines": lines.join(deletes, list(LINE_IDENTITY), "left_anti"),
    }


def cascade_orders(doomed: DataFrame, orders: DataFrame, lines: DataFrame, stocks: DataFrame) -> dict[str, DataFrame]:
    """Remove the orders with ids in ``doomed`` and their lines, restocking the lines."""
    stores = distinct_orders(orders.select("order_id", "store_id").join(doomed, "order_id", "left_semi"))
    gone_lines = lines.join(doomed, "order_id", "left_semi")
    back = gone_lines.join(stores, "order_id").select("store_id", "product_id", "quantity")
    return {
        "stocks": restock(stocks, back, null_quantity_nulls=True),
        "orders": orders.join(doomed, "order_id", "left_anti"),
        "lines": lines.join(doomed, "order_id", "left_anti"),
    }


def delete_orders(orders: DataFrame, lines: DataFrame, stocks: DataFrame, order_events: DataFrame) -> dict[str, DataFrame]:
    """Delete the orders named by delete events, cascading to their lines."""
    doomed = (
        events_of(order_events, "delete").select("order_id").distinct()
        .join(orders.select("order_id"), "order_id", "left_semi")
    )
    return cascade_orders(doomed, orders, lines, stocks)


def delete_customers(
    customers: DataFrame, orders: DataFrame, lines: DataFrame, stocks: DataFrame, deletions: DataFrame, persist=None,
) -> dict[str, DataFrame]:
    """Delete requested customers that have a row, cascading to orders and lines.

    With ``persist`` (a function that writes a DataFrame and reads it back), the ids of
    their orders are found once for all results.
    """
    doomed_customers = (
        deletions.select("customer_id").distinct()
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    doomed_orders = orders.join(doomed_customers, "customer_id", "left_semi").select("order_id").distinct()
    if persist is not None:
        doomed_orders = persist("orders_of_deleted_customers", doomed_orders)
    result = cascade_orders(doomed_orders, orders, lines, stocks)
    result["customers"] = customers.join(doomed_customers, "customer_id", "left_anti")
    return result


RESTOCK_AFTER_LINE_DELETES_SQL = """
WITH d AS (SELECT DISTINCT order_id, product_id, quantity, list_price, discount FROM line_events WHERE op = 'delete'),
gone AS (SELECT l.* FROM order_lines l JOIN d USING (order_id, product_id, quantity, list_price, discount)),
o AS (SELECT DISTINCT order_id, store_id FROM shop_orders),
back AS (SELECT o.store_id, gone.product_id, sum(gone.quantity) AS back FROM gone JOIN o USING (order_id) GROUP BY 1, 2)
SELECT s.store_id, s.product_id, (s.quantity + coalesce(back.back, 0))::INT AS quantity
FROM stock_levels s LEFT JOIN back USING (store_id, product_id)
"""


def _cascade_sql(doomed_orders: str) -> str:
    return f"""
WITH doomed AS ({doomed_orders}),
o AS (SELECT DISTINCT order_id, store_id FROM shop_orders WHERE order_id IN (SELECT order_id FROM doomed)),
back AS (
  SELECT o.store_id, l.product_id, sum(l.quantity) AS back, bool_or(l.quantity IS NULL) AS has_null
  FROM order_lines l JOIN o USING (order_id) GROUP BY 1, 2
)
SELECT s.store_id, s.product_id,
       CASE WHEN coalesce(back.has_null, false) THEN NULL ELSE s.quantity + coalesce(back.back, 0) END::INT AS quantity
FROM stock_levels s LEFT JOIN back USING (store_id, product_id)
"""


RESTOCK_AFTER_ORDER_DELETES_SQL = _cascade_sql(
    "SELECT DISTINCT order_id FROM order_events WHERE op = 'delete' "
    "AND order_id IN (SELECT order_id FROM shop_orders)"
)

RESTOCK_AFTER_CUSTOMER_DELETES_SQL = _cascade_sql(
    "SELECT DISTINCT order_id FROM shop_orders WHERE customer_id IN "
    "(SELECT customer_id FROM customer_deletions WHERE customer_id IN (SELECT customer_id FROM shop_customers))"
)
