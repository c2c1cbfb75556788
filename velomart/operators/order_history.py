"""The history of orders: every state each order has had, and the period it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions.dates import ORDER_DATE_COLUMNS, parse_date_text
from velomart.operators.common import distinct_events, distinct_orders
from velomart.operators.orders import ORDER_COLUMNS, event_effects, insert_rule, parsed_orders


def order_history(orders: DataFrame, order_events: DataFrame) -> DataFrame:
    """One row per ``version`` of an order, with its values and ``valid_from`` and ``valid_to``.

    A stored order starts as version 1 with null ``valid_from``. An event that changes the
    order ends a version and starts the next, and a delete only ends it; versions count on
    when the order is created again. Times are the latest event time of the order so far, as
    events may arrive late. ``valid_to`` is null while a version is current. Orders
    without events skip the windows.
    """
    stored = parsed_orders(distinct_orders(orders))
    events = distinct_events(order_events.where(F.col("op").isin("insert", "update", "delete")))
    arrived = Window.partitionBy("order_id").orderBy("event_id")
    effects = event_effects(stored.select("order_id"), events).withColumn("time", F.max("event_time").over(arrived)).where("effective")
    date = {c: parse_date_text(c).alias(c) for c in ORDER_DATE_COLUMNS}
    steps = effects.select("event_id", "op", "time", *[date.get(c, c) for c in ORDER_COLUMNS]).withColumn("shipped_date", F.when(
        F.col("op") == "insert", insert_rule(F.col("order_status"), F.col("shipped_date"), F.col("required_date")),
    ).otherwise(F.col("shipped_date")))
    named = steps.select("order_id").distinct()
    starts = stored.join(named, "order_id", "left_semi").withColumn("op", F.lit("insert"))

    by_order = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("event_id"))
    life = Window.partitionBy("order_id", "life").orderBy(F.asc_nulls_first("event_id"))
    status, is_update = F.first("order_status").over(life), F.col("op") == "update"
    shipped = F.max(is_update & F.col("old_date").isNull() & F.col("shipped_date").isNotNull()).over(life)
    kept = [F.first(c).over(life).alias(c) for c in ORDER_COLUMNS if c not in ("order_id", "order_status", "shipped_date")]
    changes = (
        steps.unionByName(starts, allowMissingColumns=True)
        .withColumn("life", F.count(F.when(F.col("op") == "insert", 1)).over(by_order))
        .withColumn("old_date", F.lag("shipped_date").over(life))
        .select("order_id", "event_id", "op", "time", "old_date", "shipped_date", *kept,
                F.when(shipped & (status != 3), F.lit(4)).otherwise(status).alias("order_status"))
        .where(~is_update | ~F.col("shipped_date").eqNullSafe(F.col("old_date")))
        .withColumns({"version": F.count(F.when(F.col("op") != "delete", 1)).over(by_order), "valid_to": F.lead("time").over(by_order)})
        .where("op <> 'delete'").withColumnRenamed("time", "valid_from")
    )
    untouched = stored.join(named, "order_id", "left_anti").withColumn("version", F.lit(1))
    return changes.drop("event_id", "op", "old_date").unionByName(untouched, allowMissingColumns=True).select(
        "order_id", F.col("version").cast("int").alias("version"), *ORDER_COLUMNS[1:], "valid_from", "valid_to")
