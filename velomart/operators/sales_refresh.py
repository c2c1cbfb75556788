"""Bringing the stored sales table up to date with added and removed order lines.

Line events name their orders, and with them the parts of the table that they can touch. Only
those parts are read to settle the events, and only those that did change are written again. So
the cost of a refresh follows the feed, not the length of the sales history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.functions.dates import parse_date_text
from velomart.functions.money import cents
from velomart.operators.common import LINE_IDENTITY, first_known
from velomart.operators.stock import Persist, apply_line_events, lasting_inserts, nameable_lines
from velomart.sources.sales_table import PART, UNDATED, SalesTable


def order_months(orders: DataFrame, order_events: DataFrame) -> DataFrame:
    """``order_id, order_month`` of stored orders and of those that insert events create."""
    dated = first_known(orders, order_events, order_date=parse_date_text("order_date"))
    return dated.select("order_id", F.date_format("order_date", "yyyy-MM").alias("order_month"))


def sales_lines(lines: DataFrame, months: DataFrame) -> DataFrame:
    """Order lines with their order's month; null if it has no date or isn't known."""
    return lines.join(months, "order_id", "left").select("order_month", *LINE_IDENTITY)


def refresh_sales(
    table: SalesTable, version: int, orders: DataFrame, order_events: DataFrame, stocks: DataFrame,
    line_events: DataFrame, persist: Persist,
) -> DataFrame:
    """Apply line events in arrival order to the table's last version and write ``version``.

    Stock decides which inserts are accepted. Orders must have the months that they had when
    the table was loaded. Returns per month with changes how many lines were added and removed
    (a line may count as both), and the month's lines and amount afterwards.
    """
    months = persist("event_order_months", order_months(orders, order_events).join(
        line_events.select("order_id").distinct(), "order_id", "left_semi"))
    named = table.with_part(line_events.select("order_id").distinct().join(months, "order_id", "left"))
    current = table.read(version - 1, only=named).drop("order_month")
    verdicts = apply_line_events(current, orders, order_events, stocks, line_events, persist)["verdicts"]
    changes = persist("changes", table.with_part(
        verdicts.where("accepted OR op = 'delete'").join(months, "order_id", "left")))

    effective = changes.where("accepted OR lines_removed > 0")
    touched = persist("touched_parts", effective.select(*PART).distinct())
    table.change(lasting_inserts(changes), nameable_lines(changes.where("op = 'delete'")), touched, version)

    moved = effective.groupBy("month").agg(
        F.count_if("accepted").alias("lines_added"),
        F.coalesce(F.sum("lines_removed"), F.lit(0)).alias("lines_removed"))
    return moved.join(table.monthly(version), "month").select(
        F.nullif("month", F.lit(UNDATED)).alias("order_month"), "lines_added", "lines_removed", "lines",
        cents(F.coalesce("amount", F.lit(0))).alias("amount"))
