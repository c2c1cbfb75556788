"""Change-feed intake: redelivery, malformed events and late arrival.

The three feeds (order changes, line changes, customer deletions) arrive in
``event_id`` order; a few events are delivered twice as identical rows and a
few carry an ``event_time`` earlier than events before them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions.dates import utc_day
from velomart.functions.money import cents, line_amount
from velomart.operators.common import distinct_events, events_of, id_range_width, order_directory
from velomart.operators.sqltext import AMOUNT, ORDER_STORES_AND_CUSTOMERS

FEEDS = ("order_events", "line_events", "customer_deletions")

# Operations each feed may carry; customer deletions have no op column.
FEED_OPERATIONS = {
    "order_events": ("insert", "update", "delete"),
    "line_events": ("insert", "delete"),
}

# Columns an operation needs; an event missing one is rejected.
REQUIRED_BY_OPERATION = {
    "order_events": {
        None: ("order_id",),
        "insert": ("customer_id", "order_status", "staff_id", "store_id"),
    },
    "line_events": {None: ("order_id",)},
    "customer_deletions": {None: ("customer_id",)},
}


def rejection_reason(feed: str) -> Column:
    """Why an event of ``feed`` is malformed, or null when it is well formed."""
    checks: list[tuple[Column, str]] = []
    ops = FEED_OPERATIONS.get(feed)
    if ops is not None:
        checks.append((~F.coalesce(F.col("op").isin(*ops), F.lit(False)), "unknown_op"))
    for op, columns in REQUIRED_BY_OPERATION[feed].items():
        for c in columns:
            missing = F.col(c).isNull()
            if op is not None:
                missing = (F.col("op") == op) & missing
            checks.append((missing, f"missing_{c}"))
    reason = F.lit(None).cast("string")
    for cond, label in reversed(checks):
        reason = F.when(cond, F.lit(label)).otherwise(reason)
    return reason


def clean_feed(feed: str, events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejected)``: one row per event id, split on the rejection rules."""
    marked = distinct_events(events).withColumn("reason", rejection_reason(feed))
    clean = marked.where(F.col("reason").isNull()).drop("reason")
    rejected = marked.where(F.col("reason").isNotNull())
    return clean, rejected


def feed_summary(feed: str, events: DataFrame) -> DataFrame:
    """``feed, rows_read, events, redelivered, rejected`` in one aggregate pass.

    Copies of an event are identical, so a rejected event id is rejected in
    every copy and distinct counts need no prior de-duplication.
    """
    reason = rejection_reason(feed)
    return events.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.countDistinct("event_id").alias("events"),
        F.countDistinct(F.when(reason.isNotNull(), F.col("event_id"))).alias("rejected"),
    ).select(
        F.lit(feed).alias("feed"), "rows_read", "events",
        (F.col("rows_read") - F.col("events")).alias("redelivered"), "rejected",
    )


def ingest_summary(feeds: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [feed_summary(name, df) for name, df in feeds.items()])


def latest_before(events: DataFrame, bucket_width: int | None = None, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """``event_id, event_time, latest_before``: the latest time among smaller event ids.

    The running maximum is computed as a two-level prefix: the maximum of each
    ``event_id`` range (one small row per range), a running maximum over those
    range rows, and a running maximum within each range. No step puts the
    whole feed in one partition. The range width follows the data (about
    ``rows_per_bucket`` events per range) unless ``bucket_width`` is given.
    """
    ev = distinct_events(events.select("event_id", "event_time"))
    width = F.lit(bucket_width) if bucket_width else id_range_width(ev, "event_id", rows_per_bucket)
    ev = ev.withColumn("bucket", F.floor(F.col("event_id") / width))
    per_bucket = ev.groupBy("bucket").agg(F.max("event_time").alias("bucket_max"))
    earlier_buckets = per_bucket.select(
        "bucket",
        F.max("bucket_max").over(
            Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("before_bucket"),
    )
    within = Window.partitionBy("bucket").orderBy("event_id").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ev.withColumn("within_bucket", F.max("event_time").over(within))
        .join(earlier_buckets, "bucket")
        .select("event_id", "event_time", F.greatest("within_bucket", "before_bucket").alias("latest_before"))
    )


def late_events(feed: str, events: DataFrame, bucket_width: int | None = None,
                rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Events whose time is earlier than the latest time among smaller event ids."""
    return (
        latest_before(events, bucket_width, rows_per_bucket)
        .where(F.col("latest_before") > F.col("event_time"))
        .select(
            F.lit(feed).alias("feed"), "event_id", "event_time",
            ((F.unix_micros("latest_before") - F.unix_micros("event_time")) / F.lit(1_000_000.0))
            .alias("lateness_seconds"),
        )
    )


def late_line_revenue_by_day(line_events: DataFrame, orders: DataFrame, order_events: DataFrame) -> DataFrame:
    """Revenue of new lines per store and UTC day, split by whether the day's report was already closed.

    A line is late when an event that arrived before it has a later UTC date.
    """
    arrivals = latest_before(line_events).select(
        "event_id", F.coalesce(utc_day("latest_before") > utc_day("event_time"), F.lit(False)).alias("late"))
    lines = events_of(line_events, "insert").join(arrivals, "event_id") \
        .join(order_directory(orders, order_events).select("order_id", "store_id"), "order_id")

    def revenue(late: bool) -> Column:
        return cents(F.coalesce(F.sum(F.when(F.col("late") == late, line_amount())), F.lit(0)))

    return lines.groupBy("store_id", utc_day("event_time").alias("sale_day")).agg(
        revenue(False).alias("on_time_revenue"), revenue(True).alias("late_revenue"))


def all_late_events(feeds: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [late_events(name, df) for name, df in feeds.items()])


def _ingest_sql(feed: str) -> str:
    ops = FEED_OPERATIONS.get(feed)
    conds = []
    if ops:
        conds.append("op IS NULL OR op NOT IN (" + ", ".join(f"'{o}'" for o in ops) + ")")
    for op, cols in REQUIRED_BY_OPERATION[feed].items():
        for c in cols:
            conds.append(f"{c} IS NULL" if op is None else f"(op = '{op}' AND {c} IS NULL)")
    bad = " OR ".join(f"({c})" for c in conds)
    return (
        f"SELECT '{feed}' AS feed, count(*)::BIGINT AS rows_read, count(DISTINCT event_id)::BIGINT AS events, "
        f"(count(*) - count(DISTINCT event_id))::BIGINT AS redelivered, "
        f"count(DISTINCT CASE WHEN {bad} THEN event_id END)::BIGINT AS rejected FROM {feed}"
    )


FEED_INTAKE_SUMMARY_SQL = " UNION ALL ".join(_ingest_sql(f) for f in FEEDS)

LATE_EVENTS_SQL = " UNION ALL ".join(
    f"""SELECT * FROM (
  SELECT '{f}' AS feed, event_id, event_time,
         (epoch_us(max(event_time) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
          - epoch_us(event_time)) / 1000000.0 AS lateness_seconds
  FROM (SELECT DISTINCT event_id, event_time FROM {f})
) WHERE lateness_seconds > 0"""
    for f in FEEDS
)

LATE_LINE_REVENUE_SQL = f"""
WITH d AS ({ORDER_STORES_AND_CUSTOMERS}),
e AS (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS day FROM (SELECT DISTINCT * FROM line_events)),
w AS (SELECT *, coalesce(max(day) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > day,
                         false) AS late FROM e)
SELECT store_id, day AS sale_day,
       round(coalesce(sum({AMOUNT}) FILTER (WHERE NOT late), 0), 2)::DECIMAL(18,2) AS on_time_revenue,
       round(coalesce(sum({AMOUNT}) FILTER (WHERE late), 0), 2)::DECIMAL(18,2) AS late_revenue
FROM w JOIN d USING (order_id) WHERE op = 'insert' GROUP BY 1, 2
"""
