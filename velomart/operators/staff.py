"""Reporting chains of the staff: manager after manager up to the end.

The walk advances every employee's chain one manager per step with a join
against the staff table, until every chain has ended at the top (no manager),
at a manager with no row ('broken') or at an employee already visited on the
same walk ('cycle'). The number of steps is the depth of the deepest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions.money import cents
from velomart.operators.common import distinct_orders, order_line_sums
from velomart.operators.sqltext import AMOUNT


def _chains(staff: DataFrame) -> DataFrame:
    """Per staff row, its ended walk: ``staff_id, depth, top_id, chain_end, visited``."""
    managers = staff.select(F.col("staff_id").alias("at"), F.col("manager_id").alias("next_manager"))
    known = staff.select(F.col("staff_id").alias("next_manager"), F.lit(True).alias("has_row"))
    walk = staff.select(
        "staff_id",
        F.col("staff_id").alias("at"),
        F.lit(0).alias("depth"),
        F.array(F.col("staff_id")).alias("visited"),
        F.lit(None).cast("string").alias("chain_end"),
    )
    done = None
    while True:
        step = (
            walk.join(managers, "at", "left")
            .join(known, "next_manager", "left")
            .withColumn(
                "chain_end",
                F.when(F.col("next_manager").isNull(), F.lit("top"))
                .when(F.col("has_row").isNull(), F.lit("broken"))
                .when(F.array_contains("visited", F.col("next_manager")), F.lit("cycle")),
            )
        )
        ended = step.where(F.col("chain_end").isNotNull()).select("staff_id", "depth", F.col("at").alias("top_id"), "chain_end", "visited")
        ended = ended.checkpoint(eager=True)
        done = ended if done is None else done.unionByName(ended)
        walk = step.where(F.col("chain_end").isNull()).select(
            "staff_id",
            F.col("next_manager").alias("at"),
            (F.col("depth") + 1).alias("depth"),
            F.array_append("visited", F.col("next_manager")).alias("visited"),
            F.col("chain_end"),
        ).checkpoint(eager=True)
        if walk.isEmpty():
            return done


def staff_reporting_chain(staff: DataFrame) -> DataFrame:
    """``staff_id, depth, top_id, chain_end`` for every staff row."""
    return _chains(staff).select("staff_id", F.col("depth").cast("int").alias("depth"), "top_id", "chain_end")


def staff_sales_rollup(staff: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Own sales of every employee and those of the team that reports to them, themselves included."""
    sellers = distinct_orders(orders.select("order_id", "staff_id").where(F.col("staff_id").isNotNull()))
    own = order_line_sums(lines).join(sellers, "order_id").groupBy("staff_id").agg(F.sum("spend").alias("own"))
    teams = _chains(staff).select("staff_id", F.explode("visited").alias("leader"))
    sales = teams.join(own, "staff_id", "left").groupBy("leader").agg(
        F.sum(F.when(F.col("staff_id") == F.col("leader"), F.col("own"))).alias("own"),
        F.count(F.lit(1)).alias("team_size"), F.sum("own").alias("team"))
    return sales.select(
        F.col("leader").alias("staff_id"), cents(F.coalesce("own", F.lit(0))).alias("own_sales"),
        "team_size", cents(F.coalesce("team", F.lit(0))).alias("team_sales"))


STAFF_REPORTING_CHAINS_SQL = """
WITH RECURSIVE walk(staff_id, reached, depth, visited) AS (
  SELECT staff_id, staff_id, 0, [staff_id] FROM shop_staff
  UNION ALL
  SELECT w.staff_id, m.manager_id, w.depth + 1, list_append(w.visited, m.manager_id)
  FROM walk w JOIN shop_staff m ON m.staff_id = w.reached
  WHERE m.manager_id IS NOT NULL
    AND m.manager_id IN (SELECT staff_id FROM shop_staff)
    AND NOT list_contains(w.visited, m.manager_id)
),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY staff_id ORDER BY depth DESC) AS rn FROM walk)
  WHERE rn = 1
)
SELECT last.staff_id, last.depth::INT AS depth, last.reached AS top_id,
       CASE WHEN m.manager_id IS NULL THEN 'top'
            WHEN m.manager_id NOT IN (SELECT staff_id FROM shop_staff) THEN 'broken'
            ELSE 'cycle' END AS chain_end
FROM last JOIN shop_staff m ON m.staff_id = last.reached
"""

STAFF_SALES_ROLLUP_SQL = f"""
WITH RECURSIVE reach(leader, staff_id) AS (
  SELECT staff_id, staff_id FROM shop_staff
  UNION
  SELECT m.staff_id, r.staff_id FROM reach r
  JOIN shop_staff w ON w.staff_id = r.leader JOIN shop_staff m ON m.staff_id = w.manager_id
),
own AS (SELECT staff_id, sum({AMOUNT}) AS own FROM order_lines
        JOIN (SELECT DISTINCT order_id, staff_id FROM shop_orders) USING (order_id) GROUP BY staff_id)
SELECT leader AS staff_id,
       round(coalesce(sum(own) FILTER (WHERE staff_id = leader), 0), 2)::DECIMAL(18,2) AS own_sales,
       count(*) AS team_size, round(coalesce(sum(own), 0), 2)::DECIMAL(18,2) AS team_sales
FROM reach LEFT JOIN own USING (staff_id) GROUP BY leader
"""
