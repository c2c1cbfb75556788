"""Reports on buying behaviour: how long new customers stay, and which customers are worth an offer."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions.dates import parse_date_text
from velomart.functions.money import cents
from velomart.operators.common import distinct_orders, order_line_sums
from velomart.operators.sqltext import AMOUNT, DISTINCT_ORDERS


def _placed(orders: DataFrame) -> DataFrame:
    """Distinct orders of a customer with a readable order date."""
    dated = orders.select("order_id", "customer_id", parse_date_text("order_date").alias("order_day"))
    return distinct_orders(dated.where("order_day IS NOT NULL AND customer_id IS NOT NULL"))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered in each later month.

    Months are counted per customer before anything is compared, so a shared
    account with many orders has one row for each month.
    """
    month = F.year("order_day") * 12 + F.month("order_day") - 1
    active = _placed(orders).select("customer_id", month.alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customer_id"))
    counts = active.withColumn("first", first).groupBy("first", (F.col("month") - F.col("first")).alias("months_later")).agg(
        F.count("*").alias("active_customers"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    label = F.date_format(F.make_date(F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)), "yyyy-MM")
    return counts.withColumn("cohort_size", size).select(
        label.alias("cohort_month"), F.col("months_later").cast("int").alias("months_later"), "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("share"))


def _with_score(rows: DataFrame, name: str, merit: F.Column) -> DataFrame:
    """Rows with a score from 1 to 5: one more than five times the share of rows with less merit, cut to a whole number.

    Merits are counted, then summed in bands of like size and over the bands, of which
    there are some ten thousand at most; so no task sorts all rows.
    """
    rows = rows.withColumn("merit", merit.cast("long"))
    band = (F.signum("merit") * F.floor(F.ln(F.abs("merit") + 1) * 1000)).cast("long")
    counts = rows.groupBy("merit").agg(F.count("*").alias("n")).withColumn("band", band)
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bands = counts.groupBy("band").agg(F.sum("n").alias("n")).select(
        "band", before(Window.orderBy("band")).alias("lower"), F.sum("n").over(Window.partitionBy(F.lit(0))).alias("all"))
    worse = before(Window.partitionBy("band").orderBy("merit")) + F.col("lower")
    scores = counts.join(bands, "band").select("merit", (F.floor(5 * worse / F.col("all")) + 1).cast("int").alias(name))
    return rows.join(scores, "merit").drop("merit")


def customer_segments(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                      persist: Callable[[str, DataFrame], DataFrame] = lambda name, df: df) -> DataFrame:
    """Customers with orders, scored from 1 to 5 on how recently, how often and how much they bought.

    ``persist`` writes a DataFrame and reads it back, so that the sums per customer are made once.
    """
    bought = (
        _placed(orders).join(order_line_sums(lines).select("order_id", "spend"), "order_id", "left").groupBy("customer_id")
        .agg(F.max("order_day").alias("last_day"), F.count("*").alias("order_count"),
             cents(F.coalesce(F.sum("spend"), F.lit(0))).alias("spend"))
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )
    rows = persist("buyers", bought)
    rows = rows.withColumn("recency_days", F.datediff(rows.agg(F.max("last_day")).scalar(), "last_day"))
    rows = _with_score(rows, "recency_score", -F.col("recency_days"))
    rows = _with_score(rows, "frequency_score", F.col("order_count"))
    rows = _with_score(rows, "spend_score", F.col("spend") * 100)
    return rows.select("customer_id", "recency_days", "order_count", "spend", "recency_score", "frequency_score", "spend_score")


CUSTOMER_RETENTION_SQL = f"""
WITH o AS (SELECT customer_id, date_trunc('month', order_date) AS month FROM ({DISTINCT_ORDERS})
           WHERE order_date IS NOT NULL AND customer_id IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY 1),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, month)::INT AS months_later,
       any_value(cohort_size)::BIGINT AS cohort_size, count(DISTINCT customer_id)::BIGINT AS active_customers,
       count(DISTINCT customer_id) / any_value(cohort_size)::DOUBLE AS share
FROM o JOIN c USING (customer_id) JOIN s USING (cohort) GROUP BY cohort, month
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH o AS (SELECT order_id, customer_id, order_date FROM ({DISTINCT_ORDERS})
           WHERE order_date IS NOT NULL AND customer_id IN (SELECT customer_id FROM shop_customers)),
l AS (SELECT order_id, sum({AMOUNT}) AS spend FROM order_lines GROUP BY 1),
c AS (SELECT customer_id, max(order_date) AS last_day, count(*)::BIGINT AS order_count,
             round(coalesce(sum(spend), 0), 2)::DECIMAL(18,2) AS spend
      FROM o LEFT JOIN l USING (order_id) GROUP BY 1),
r AS (SELECT *, ((SELECT max(last_day) FROM c) - last_day)::INT AS recency_days, count(*) OVER () AS n FROM c)
SELECT customer_id, recency_days, order_count, spend,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // n)::INT AS spend_score
FROM r
"""
