"""Posting new lines order by order: a line that can't be served refuses its whole order.

All new lines of an order form one statement. Statements run one after another, in
the order of their last event, so whether one posts depends on which earlier ones did,
across all the stock keys that its lines touch.

An order takes all its lines from one store, so stores are independent. A pass walks each
store's orders in turn, carrying only the balances of its products. It reads one row per
order and scarce stock key, and its work grows with their number, however many orders
decide each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.operators.kernels import walk_orders
from velomart.operators.stock import INSUFFICIENT_STOCK, KEY, Persist, keyed_line_events, opening_balances


def _statement_lines(orders: DataFrame, products: DataFrame, stocks: DataFrame, order_events: DataFrame,
                     line_events: DataFrame) -> DataFrame:
    """New lines with their order's last event, the units that their order needs up to them, and fixed problems."""
    keyed = keyed_line_events(order_events, orders, line_events)
    statements = keyed.groupBy("order_id").agg(F.max("event_id").alias("statement"))
    earlier = Window.partitionBy("order_id", "product_id").orderBy("event_id")
    return (
        keyed.join(statements, "order_id")
        .join(products.select("product_id", F.lit(True).alias("in_catalogue")), "product_id", "left")
        .join(opening_balances(stocks), KEY, "left")
        .withColumn("needed", F.sum(F.coalesce("quantity", F.lit(0))).over(earlier))
        .withColumn("problem", F.when(~F.col("known_order"), "unknown_order")
                    .when(F.col("in_catalogue").isNull(), "unknown_product")
                    .when(F.col("quantity").isNull() | F.col("opening").isNull(), INSUFFICIENT_STOCK))
        .drop("known_order", "in_catalogue")
    )


def _settled_claims(placed: DataFrame) -> DataFrame:
    """Per order and scarce stock key: ``available`` units when the order's turn comes.

    A key whose stock covers all that all orders may take refuses none, and has no rows.
    """
    sound = placed.groupBy("order_id").agg(F.every(F.col("problem").isNull()).alias("sound"))
    asked = (
        placed.where(F.col("problem").isNull())
        .groupBy(*KEY, "order_id", "statement")
        .agg(F.sum("quantity").alias("units"), F.max("needed").alias("most"), F.first("opening").alias("opening"))
    )
    scarce = asked.groupBy(*KEY, "opening").agg(F.sum(F.greatest("most", "units", F.lit(0))).alias("all")).where("all > opening")
    claims = asked.join(scarce.select(*KEY), KEY, "left_semi").join(sound, "order_id")
    return (
        claims.select("store_id", "statement", "order_id", "product_id", "units", "most", "opening", "sound")
        .repartition(int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions")), "store_id")
        .sortWithinPartitions("store_id", "statement")
        .mapInArrow(walk_orders, "order_id long, product_id long, available long")
    )


def post_whole_orders(
    orders: DataFrame, lines: DataFrame, products: DataFrame, stocks: DataFrame,
    order_events: DataFrame, line_events: DataFrame, persist: Persist,
) -> dict[str, DataFrame]:
    """Post each order's new lines together or not at all.

    Returns ``outcomes`` (per order: ``line_count``, ``posted`` and
    ``failed_event_id``, its first failing line), ``accepted`` lines, ``refused``
    lines with the reason of their order's first failure, and ``stocks``.
    ``persist`` writes a named table and reads it back.
    """
    placed = persist("statement_lines", _statement_lines(orders, products, stocks, order_events, line_events))
    short = F.when(F.col("available") < F.col("needed"), INSUFFICIENT_STOCK)
    failure = F.coalesce("problem", short)
    outcomes = persist("outcomes", (
        placed.join(_settled_claims(placed), ["order_id", "product_id"], "left")
        .groupBy("order_id").agg(
            F.count(F.lit(1)).alias("line_count"),
            F.min(F.when(failure.isNotNull(), F.struct("event_id", failure.alias("reason")))).alias("first"))
        .select("order_id", "line_count", F.col("first").isNull().alias("posted"),
                F.col("first.event_id").alias("failed_event_id"), F.col("first.reason").alias("reason"))
    ))
    judged = placed.join(outcomes, "order_id")
    sold = judged.where("posted").groupBy(*KEY).agg(F.sum("quantity").alias("sold"))
    return {
        "outcomes": outcomes.drop("reason"),
        "accepted": judged.where("posted").select("event_id", *lines.columns),
        "refused": judged.where("NOT posted").select("event_id", *lines.columns, "reason"),
        "stocks": stocks.join(sold, KEY, "left").select(
            *KEY, (F.col("quantity") - F.coalesce("sold", F.lit(0))).cast("int").alias("quantity")),
    }
