"""Approximate distinct counts and quantiles, and the products that dominate sales.

The sketches run as ordinary grouped aggregates: each task builds a partial
HyperLogLog or quantile summary and the shuffle merges them, so a hot group
costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions.dates import parse_date_text
from velomart.operators.common import distinct_orders, order_line_sums


def approx_distinct_customers(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct customers per store and order month.

    Uses the DataSketches HLL sketch (``hll_sketch_agg``): it keeps exact
    coupon lists while a group is small and switches to 2^k registers when it
    grows, so small groups are counted without register collisions and large
    ones have a relative standard error near ``1.04 / sqrt(2^k)`` (0.8% for
    k = 14). Copies of an order carry the same customer, so the estimate needs
    no de-duplication of orders and no shuffle on ``order_id``.
    """
    dated = orders.select(
        "store_id", "customer_id",
        F.date_format(parse_date_text("order_date"), "yyyy-MM").alias("month"),
    ).where(F.col("month").isNotNull())
    return dated.groupBy("store_id", "month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("double").alias("customers")
    )


def approx_order_value_quantiles(orders: DataFrame, lines: DataFrame, accuracy: int = 20000) -> DataFrame:
    """Approximate median and 90th percentile of order value per store."""
    values = (
        order_line_sums(lines)
        .where(F.col("spend").isNotNull())
        .join(distinct_orders(orders.select("order_id", "store_id")), "order_id")
        .select("store_id", F.col("spend").cast("double").alias("value"))
    )
    q = values.groupBy("store_id").agg(
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select("store_id", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90"))


def heavy_hitter_products(lines: DataFrame, min_share: float = 1.0) -> DataFrame:
    """Products with at least ``min_share`` percent of all units sold, with their share.

    Units per product are an exact grouped sum with map-side combining; the
    grand total is a window sum over those per-product rows (one per product),
    so the lines are read once.
    """
    units = (
        lines.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    total = F.sum("units").over(Window.partitionBy())
    share = F.try_divide(F.col("units") * F.lit(100.0), total.cast("double"))
    return units.select("product_id", share.alias("share")).where(F.col("share") >= min_share)
