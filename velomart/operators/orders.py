"""Change rules for order headers: the insert rule, ship-date updates and merges.

The rules, as the store database applies them row by row:

* insert: status 1, 2 or 3 clears the ship date; status 4 takes the required
  date, overwriting a given one; any other status keeps the given date.
* update: sets the ship date (null clears it). A first ship date (old date
  null, new date set) promotes the status to 4, unless the old status is 3 or
  null. Clearing never demotes.
* delete: removes the order.

Sequences of events on one order are evaluated with window functions over
that order's events in ``event_id`` order, so each order is processed where
its events are and no order's history passes through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velomart.functions.dates import ORDER_DATE_COLUMNS, parse_date_text
from velomart.operators.common import append_rows, created_orders, distinct_events, distinct_orders, events_of
from velomart.operators.derived import order_totals
from velomart.operators.sqltext import DISTINCT_ORDERS, parsed_date

ORDER_COLUMNS = (
    "order_id", "customer_id", "order_status", "order_date",
    "required_date", "shipped_date", "staff_id", "store_id",
)


def insert_rule(status: Column, shipped: Column, required: Column) -> Column:
    """Ship date of a newly inserted order."""
    return (
        F.when(status.isin(1, 2, 3), F.lit(None).cast("date"))
        .when(status == 4, required)
        .otherwise(shipped)
    )


def parsed_orders(orders: DataFrame) -> DataFrame:
    """Order columns with the three dates parsed."""
    return orders.select(*[parse_date_text(c).alias(c) if c in ORDER_DATE_COLUMNS else c for c in ORDER_COLUMNS])


def normalize_new_orders(order_events: DataFrame) -> DataFrame:
    """Insert events with dates parsed and the insert rule applied to the ship date."""
    inserts = parsed_orders_with_event(events_of(order_events, "insert"))
    return inserts.withColumn(
        "shipped_date", insert_rule(F.col("order_status"), F.col("shipped_date"), F.col("required_date"))
    ).select("event_id", *ORDER_COLUMNS)


def parsed_orders_with_event(events: DataFrame) -> DataFrame:
    return events.select("event_id", *[parse_date_text(c).alias(c) if c in ORDER_DATE_COLUMNS else c
                                       for c in ORDER_COLUMNS])


def _fold_ship_dates(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply ordered ship-date updates to base states.

    ``base``: ``order_id, order_status, shipped_date``. ``updates``:
    ``order_id, event_id, new_date`` for updates that reach an existing order.
    Status becomes 4 when some update sets a date over a null date, unless the
    base status is 3 or null; the last update decides the ship date. Only the
    updates are put in order; the base meets one row for each updated order.
    """
    in_order = Window.partitionBy("order_id").orderBy("event_id")
    steps = updates.withColumns({"old_date": F.lag("new_date").over(in_order), "step": F.row_number().over(in_order)})
    per_order = steps.groupBy("order_id").agg(
        F.bool_or((F.col("step") > 1) & F.col("new_date").isNotNull() & F.col("old_date").isNull()).alias("ships_later"),
        F.min_by("new_date", "step").alias("first_date"),
        F.max_by("new_date", "step").alias("last_date"),
    )
    joined = base.join(per_order, "order_id", "left")
    first_ship = F.col("ships_later") | (F.col("first_date").isNotNull() & F.col("shipped_date").isNull())
    promote = F.coalesce(first_ship, F.lit(False)) & F.col("order_status").isNotNull() & (F.col("order_status") != 3)
    return joined.withColumns({
        "order_status": F.when(promote, F.lit(4)).otherwise(F.col("order_status")),
        "shipped_date": F.when(F.col("ships_later").isNull(), F.col("shipped_date")).otherwise(F.col("last_date")),
    }).drop("ships_later", "first_date", "last_date")


def apply_order_updates(orders: DataFrame, order_events: DataFrame) -> DataFrame:
    """``order_id, order_status, shipped_date`` of every stored order after all updates."""
    base = distinct_orders(orders).select(
        "order_id", "order_status", parse_date_text("shipped_date").alias("shipped_date"))
    updates = (
        events_of(order_events, "update")
        .join(base.select("order_id"), "order_id", "left_semi")
        .select("order_id", "event_id", parse_date_text("shipped_date").alias("new_date"))
    )
    return _fold_ship_dates(base, updates).select("order_id", "order_status", "shipped_date")


def event_effects(stored_ids: DataFrame, events: DataFrame) -> DataFrame:
    """Mark which events take effect, given whether their order exists at that point.

    An order exists after an insert and not after a delete; before its first
    insert or delete event it exists when it is stored. An insert takes effect
    on a missing order, an update or delete on an existing one.
    """
    flagged = events.join(stored_ids.withColumn("stored", F.lit(True)), "order_id", "left")
    w = Window.partitionBy("order_id").orderBy("event_id")
    last_change = F.last(F.when(F.col("op").isin("insert", "delete"), F.col("op")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1))
    exists_before = F.coalesce(last_change == "insert", F.col("stored"), F.lit(False))
    flagged = flagged.withColumn("exists_before", exists_before)
    return flagged.withColumns({
        "effective": F.when(F.col("op") == "insert", ~F.col("exists_before"))
        .when(F.col("op").isin("update", "delete"), F.col("exists_before"))
        .otherwise(F.lit(False)),
        "exists_after": F.when(F.col("op") == "insert", F.lit(True))
        .when(F.col("op") == "delete", F.lit(False))
        .otherwise(F.col("exists_before")),
    })


def merge_order_events(orders: DataFrame, order_events: DataFrame, persist=None) -> tuple[DataFrame, DataFrame]:
    """Upsert every order event in ``event_id`` order.

    Returns ``(merged, deleted_ids)``: the orders present at the end with their
    eight columns, dates parsed, and the ids of orders that a delete removed,
    created again or not (their stored lines leave with them). With ``persist`` (a
    function that writes a DataFrame and reads it back), the marked events
    are materialised once and both results read from them. The stored orders are
    parsed before repeated rows are dropped, as dates can be hashed where texts are sorted.
    """
    stored = distinct_orders(parsed_orders(orders))
    events = distinct_events(order_events).where(F.col("op").isin("insert", "update", "delete"))
    effects = event_effects(orders.select("order_id").distinct(), events)
    if persist is not None:
        effects = persist("event_effects", effects)

    per_order = effects.groupBy("order_id").agg(
        F.max_by("exists_after", "event_id").alias("exists_at_end"),
        F.max(F.when((F.col("op") == "insert") & F.col("effective"), F.col("event_id"))).alias("version_start"),
        F.bool_or((F.col("op") == "delete") & F.col("effective")).alias("deleted"),
    )
    # Base state of each order's current version: its insert, or the stored row.
    inserted = parsed_orders_with_event(events.where(F.col("op") == "insert")).withColumn(
        "shipped_date", insert_rule(F.col("order_status"), F.col("shipped_date"), F.col("required_date")))
    from_insert = inserted.join(
        per_order.where(F.col("exists_at_end") & F.col("version_start").isNotNull())
        .select("order_id", F.col("version_start").alias("event_id")),
        ["order_id", "event_id"],
    ).select(*ORDER_COLUMNS)
    kept_stored = stored.join(
        per_order.where(~F.col("exists_at_end") | F.col("version_start").isNotNull()).select("order_id"),
        "order_id", "left_anti",
    )
    updates = (
        effects.where((F.col("op") == "update") & F.col("effective"))
        .join(per_order.where("exists_at_end").select("order_id", "version_start"), "order_id")
        .where(F.col("version_start").isNull() | (F.col("event_id") > F.col("version_start")))
        .select("order_id", "event_id", parse_date_text("shipped_date").alias("new_date"))
    )
    merged = reduce(DataFrame.unionByName, [
        _fold_ship_dates(base, updates).select(*ORDER_COLUMNS) for base in (kept_stored, from_insert)])
    deleted = per_order.where(F.col("deleted")).select("order_id")
    return merged, deleted


def append_new_orders(orders: DataFrame, lines: DataFrame, order_events: DataFrame) -> DataFrame:
    """Stored orders with their totals, plus orders created by insert events with total 0."""
    columns = ("order_id", "customer_id", "order_status", "order_date", "required_date",
               "shipped_date", "total_amount", "staff_id", "store_id")
    stored = parsed_orders(distinct_orders(orders)).join(order_totals(orders, lines), "order_id")
    created = parsed_orders(created_orders(orders, order_events)).withColumn(
        "shipped_date", insert_rule(F.col("order_status"), F.col("shipped_date"), F.col("required_date")))
    return append_rows(stored.select(*columns), created, defaults={"total_amount": 0})


def current_orders(orders: DataFrame, order_events: DataFrame) -> DataFrame:
    """Stored orders and those that insert events create, with the stored table's columns and date texts."""
    created = created_orders(orders, order_events).withColumn("shipped_date", F.when(
        F.col("order_status") == 4, F.col("required_date")).when(
        F.coalesce(F.col("order_status").isin(1, 2, 3), F.lit(False)), F.lit(None)).otherwise(F.col("shipped_date")))
    return append_rows(distinct_orders(orders), created)


NEW_ORDERS_AFTER_INSERT_RULE_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM order_events WHERE op = 'insert')
SELECT event_id, order_id, customer_id, order_status,
       {parsed_date('order_date')} AS order_date,
       {parsed_date('required_date')} AS required_date,
       CASE WHEN order_status IN (1, 2, 3) THEN NULL
            WHEN order_status = 4 THEN {parsed_date('required_date')}
            ELSE {parsed_date('shipped_date')} END AS shipped_date,
       staff_id, store_id
FROM e
"""

APPENDED_ORDERS_SQL = f"""
WITH o AS ({DISTINCT_ORDERS}),
s AS (SELECT order_id, sum(quantity * list_price * (1 - discount)) AS spend, count(*) AS n
      FROM order_lines GROUP BY order_id),
ins AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY event_id) AS rn
    FROM (SELECT DISTINCT * FROM order_events WHERE op = 'insert')
    WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
  ) WHERE rn = 1
)
SELECT o.order_id, o.customer_id, o.order_status, o.order_date, o.required_date, o.shipped_date,
       CASE WHEN s.n IS NULL THEN 0 ELSE round(s.spend, 2) END::DECIMAL(18,2) AS total_amount,
       o.staff_id, o.store_id
FROM o LEFT JOIN s USING (order_id)
UNION ALL
SELECT order_id, customer_id, order_status,
       {parsed_date('order_date')}, {parsed_date('required_date')},
       CASE WHEN order_status IN (1, 2, 3) THEN NULL
            WHEN order_status = 4 THEN {parsed_date('required_date')}
            ELSE {parsed_date('shipped_date')} END,
       0::DECIMAL(18,2), staff_id, store_id
FROM ins
"""

LOADED_ORDERS_WITH_TOTALS_SQL = f"""
WITH o AS ({DISTINCT_ORDERS}),
s AS (SELECT order_id, sum(quantity * list_price * (1 - discount)) AS spend, count(*) AS n
      FROM order_lines GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_status, o.order_date, o.required_date, o.shipped_date,
       CASE WHEN s.n IS NULL THEN 0 ELSE round(s.spend, 2) END::DECIMAL(18,2) AS total_amount,
       o.staff_id, o.store_id
FROM o LEFT JOIN s USING (order_id)
"""
