"""Planning which stores send spare units to stores that hold less than they sell."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions.dates import parse_date_text
from velomart.operators.common import distinct_orders
from velomart.operators.sqltext import DISTINCT_ORDERS
from velomart.operators.stock import opening_balances


def stock_transfer_plan(stocks: DataFrame, orders: DataFrame, lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Units of each product that one store sends another, to cover what the season from ``first`` to ``last`` sells.

    A store's spare units are those above what it sold in the season, its needed units
    those missing. Both are numbered in order of the stores, and equal numbers meet. So
    the plan changes only where a store's range of numbers begins, and one pass over these
    places gives it, without pairing all stores.
    """
    season = distinct_orders(
        orders.select("order_id", "store_id", parse_date_text("order_date").alias("day")).where(F.col("day").between(first, last)))
    sold = lines.join(season, "order_id").groupBy("store_id", "product_id").agg(F.sum("quantity").alias("sold"))
    left = F.col("opening") - F.greatest(F.lit(0), F.coalesce("sold", F.lit(0)))
    balance = opening_balances(stocks).join(sold, ["store_id", "product_id"], "left").select(
        "product_id", "store_id", left.alias("spare")).where("spare <> 0")

    by_store = Window.partitionBy("product_id", F.col("spare") > 0).orderBy("store_id")
    ranges = balance.select(
        "product_id", "store_id", "spare", (F.sum(F.abs("spare")).over(by_store) - F.abs("spare")).alias("at"),
        F.sum(F.abs("spare")).over(by_store.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))
    side = lambda positive, value: F.max(F.when((F.col("spare") > 0) == F.lit(positive), F.col(value)))
    places = ranges.groupBy("product_id", "at").agg(
        side(True, "store_id").alias("sender"), side(False, "store_id").alias("taker"),
        side(True, "total").alias("spare"), side(False, "total").alias("needed"))
    product, so_far = Window.partitionBy("product_id"), Window.partitionBy("product_id").orderBy("at")
    moved = F.when(F.max("spare").over(product).isNotNull() & F.max("needed").over(product).isNotNull(),
                   F.least(F.max("spare").over(product), F.max("needed").over(product)))
    return (
        places.select(
            "product_id", F.last("sender", ignorenulls=True).over(so_far).alias("from_store_id"),
            F.last("taker", ignorenulls=True).over(so_far).alias("to_store_id"),
            (F.least(F.lead("at").over(so_far), moved) - F.col("at")).cast("long").alias("units"), moved.alias("moved"))
        .where("moved IS NOT NULL AND units > 0").drop("moved")
    )


STOCK_TRANSFERS_Q4_2018_SQL = f"""
WITH k AS (SELECT store_id, product_id, any_value(quantity) AS quantity FROM stock_levels
           GROUP BY 1, 2 HAVING count(*) = 1 AND any_value(quantity) IS NOT NULL),
o AS (SELECT order_id, store_id FROM ({DISTINCT_ORDERS}) WHERE order_date BETWEEN '2018-10-01' AND '2018-12-31'),
s AS (SELECT store_id, product_id, sum(quantity) AS sold FROM order_lines JOIN o USING (order_id) GROUP BY 1, 2),
b AS (SELECT store_id, product_id, quantity - greatest(0, coalesce(sold, 0)) AS spare FROM k LEFT JOIN s USING (store_id, product_id)),
r AS (SELECT store_id, product_id, spare > 0 AS gives, abs(spare) AS units,
             sum(abs(spare)) OVER (PARTITION BY product_id, spare > 0 ORDER BY store_id) AS upto
      FROM b WHERE spare <> 0)
SELECT g.product_id, g.store_id AS from_store_id, t.store_id AS to_store_id,
       (least(g.upto, t.upto) - greatest(g.upto - g.units, t.upto - t.units))::BIGINT AS units
FROM r g JOIN r t ON g.product_id = t.product_id AND g.gives AND NOT t.gives
WHERE least(g.upto, t.upto) > greatest(g.upto - g.units, t.upto - t.units)
"""
