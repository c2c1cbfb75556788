"""Building blocks shared by the operators.

* Order exports may repeat an order as exact copies; ``distinct_orders`` keeps
  one row per ``order_id``. Filters on order columns commute with it, so callers
  filter first and de-duplicate the smaller result.
* Change feeds may redeliver an event; ``distinct_events`` keeps one row per
  ``event_id``.
* A line's order is a stored order or one created by an order insert event;
  ``order_directory`` maps every such ``order_id`` to its store and customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velomart.functions.money import line_amount

# The five columns that identify an order line for a delete.
LINE_IDENTITY = ("order_id", "product_id", "quantity", "list_price", "discount")


def distinct_orders(orders: DataFrame) -> DataFrame:
    """One row per order id; repeated rows of an order are identical copies."""
    return orders.dropDuplicates(["order_id"])


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per event id; a redelivered event is an identical copy."""
    return feed.dropDuplicates(["event_id"])


def events_of(feed: DataFrame, op: str) -> DataFrame:
    """Distinct events of one operation."""
    return distinct_events(feed.where(F.col("op") == op))


def created_orders(orders: DataFrame, order_events: DataFrame) -> DataFrame:
    """Orders that insert events create: ids not stored, the lowest event id winning."""
    inserts = order_events.where(F.col("op") == "insert")
    fresh = inserts.join(orders.select("order_id"), "order_id", "left_anti")
    first = fresh.groupBy("order_id").agg(
        F.min_by(F.struct(*[c for c in fresh.columns if c != "order_id"]), F.col("event_id")).alias("e")
    )
    return first.select("order_id", "e.*")


def first_known(orders: DataFrame, order_events: DataFrame, **columns: Column) -> DataFrame:
    """``order_id`` and ``columns`` of stored orders, and of others from the insert event with the lowest id.

    Stored and inserted rows meet in one aggregate. Columns of fixed width let it hash instead of sort.
    """
    stored = orders.select("order_id", F.lit(-2**63).cast("long").alias("event_id"), *[c.alias(n) for n, c in columns.items()])
    inserted = order_events.where(F.col("op") == "insert").select(
        "order_id", "event_id", *[c.alias(n) for n, c in columns.items()])
    return stored.unionByName(inserted).groupBy("order_id").agg(*[F.min_by(n, "event_id").alias(n) for n in columns])


def order_directory(orders: DataFrame, order_events: DataFrame) -> DataFrame:
    """``order_id -> store_id, customer_id`` for stored and event-created orders."""
    return first_known(orders, order_events, store_id=F.col("store_id"), customer_id=F.col("customer_id"))


def with_amount(lines: DataFrame, name: str = "amount") -> DataFrame:
    """Lines with their exact amount."""
    return lines.withColumn(name, line_amount())


def order_line_sums(lines: DataFrame) -> DataFrame:
    """Per order id: exact spend over its lines and the number of lines."""
    return with_amount(lines).groupBy("order_id").agg(
        F.sum("amount").alias("spend"),
        F.count(F.lit(1)).alias("line_count"),
    )


def append_rows(table: DataFrame, rows: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Append ``rows`` to ``table`` by column name, as an insert statement does.

    Columns of ``table`` missing from ``rows`` take their value from
    ``defaults`` when it names one, otherwise null; the result has the
    table's columns and types.
    """
    defaults = defaults or {}
    filled = rows.select(*[
        (F.col(f.name) if f.name in rows.columns
         else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
        for f in table.schema.fields
    ])
    return table.unionByName(filled)


def id_range_width(df: DataFrame, column: str, rows_per_range: int) -> F.Column:
    """Width of ``column`` value ranges that hold about ``rows_per_range`` rows each.

    Computed from the column's minimum, maximum and count in one scalar
    subquery, so the number of ranges follows the data size and not the
    spacing of the ids.
    """
    stats = df.agg(
        F.greatest(
            F.lit(1),
            F.ceil((F.max(column) - F.min(column) + 1)
                   / F.greatest(F.lit(1), F.ceil(F.count(column) / F.lit(rows_per_range)))),
        ).cast("long")
    )
    return stats.scalar()


def month_bounds(year: int, month: int):
    """First and last day of a calendar month, as Python dates."""
    import calendar
    import datetime as dt

    last = calendar.monthrange(year, month)[1]
    return dt.date(year, month, 1), dt.date(year, month, last)
