"""Jobs for loading, checking and changing the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velomart.operators import (
    checks, deletes, feeds, impact, order_history, orders, refresh, sales_refresh, sketches, staff, statements, stock,
)
from velomart.operators.common import order_directory, order_line_sums
from velomart.operators.derived import loyalty_points, order_totals, total_from_sums, with_points
from velomart.plans.output import RunOutput
from velomart.sources.sales_table import SalesTable
from velomart.sources.tables import Shop, load_shop, read_table


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated primary key values, and repeated stock keys."""
    return checks.check_primary_keys(load_shop(spark, data_dir))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference values with no parent row, per declared reference."""
    return checks.check_foreign_keys(load_shop(spark, data_dir))


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null required columns and over-long texts, per table and column."""
    return checks.check_columns(load_shop(spark, data_dir))


def normalize_order_dates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parsed orders; the counts of unreadable texts per column are written alongside."""
    raw = load_shop(spark, data_dir).orders
    out = RunOutput(spark, "normalize_order_dates", out_dir)
    out.write("unparsed_date_counts", checks.unparsed_date_counts(raw))
    return checks.normalize_order_dates(raw)


def order_date_rejects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unreadable date texts, written to a quarantine table."""
    out = RunOutput(spark, "order_date_rejects", out_dir)
    return out.write("quarantine", checks.order_date_rejects(load_shop(spark, data_dir).orders))


def ingest_change_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean feeds and a quarantine of rejected events; returns the intake summary."""
    out = RunOutput(spark, "ingest_change_feeds", out_dir)
    raw = {name: read_table(spark, data_dir, name) for name in feeds.FEEDS}
    for name, df in raw.items():
        clean, rejected = feeds.clean_feed(name, df)
        out.write(name, clean)
        out.write(f"quarantine/{name}", rejected)
    return feeds.ingest_summary(raw)


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the three feeds that arrive after events with a later time, and how late."""
    return feeds.all_late_events({name: read_table(spark, data_dir, name) for name in feeds.FEEDS})


def customer_deletion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, lines and units each customer deletion request would remove."""
    shop = load_shop(spark, data_dir)
    return impact.customer_deletion_impact(shop.customer_deletions, shop.customers, shop.orders, shop.lines)


def stale_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose stored total no longer matches their lines after line deletes."""
    shop = load_shop(spark, data_dir)
    return impact.stale_order_totals(shop.orders, shop.lines, shop.line_events)


def staff_reporting_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth, last manager and end of every employee's chain of managers."""
    return staff.staff_reporting_chain(load_shop(spark, data_dir).staff)


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct customers per store and order month."""
    return sketches.approx_distinct_customers(load_shop(spark, data_dir).orders)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of order value per store."""
    shop = load_shop(spark, data_dir)
    return sketches.approx_order_value_quantiles(shop.orders, shop.lines)


def heavy_hitter_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with at least one percent of all units sold, with their share."""
    return sketches.heavy_hitter_products(load_shop(spark, data_dir).lines)


def normalize_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order insert events with dates parsed and the insert rule applied."""
    return orders.normalize_new_orders(load_shop(spark, data_dir).order_events)


def apply_order_updates(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status and ship date of every stored order after all ship-date updates; writes the whole orders."""
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "apply_order_updates", out_dir)
    updated = out.write("updates", orders.apply_order_updates(shop.orders, shop.order_events))
    others = orders.distinct_orders(shop.orders).drop("order_status", "shipped_date")
    changed = updated.withColumn("shipped_date", F.col("shipped_date").cast("string"))
    out.write("shop_orders", others.join(changed, "order_id").select(*shop.orders.columns))
    return updated


def append_new_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored orders with totals plus orders created by insert events (total 0)."""
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "append_new_orders", out_dir)
    return out.write("orders", orders.append_new_orders(shop.orders, shop.lines, shop.order_events))


def _write_totals(out: RunOutput, shop: Shop, totals: DataFrame) -> DataFrame:
    """Write all orders with all their columns and totals; returns ``order_id, total_amount``.

    The totals are written first, so that no task holds what both the sums and the whole orders need.
    """
    totals = out.write("refreshed_totals", totals)
    everything = orders.current_orders(shop.orders, shop.order_events).join(totals, "order_id")
    return out.write("shop_orders", everything).select("order_id", "total_amount")


def _write_points(out: RunOutput, shop: Shop, points: DataFrame) -> DataFrame:
    """Write all customers with all their columns and points; returns ``customer_id, loyalty_point``."""
    return out.write("shop_customers", shop.customers.join(points, "customer_id")).select("customer_id", "loyalty_point")


def refresh_order_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Order totals after new lines, touched orders recomputed from all their lines."""
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "refresh_order_totals", out_dir)
    return _write_totals(out, shop, refresh.refresh_order_totals(
        shop.orders, shop.lines, shop.order_events, shop.line_events))


def refresh_loyalty_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loyalty points after new lines, touched customers recomputed from their history."""
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "refresh_loyalty_points", out_dir)
    return _write_points(out, shop, refresh.refresh_loyalty_points(
        shop.customers, shop.orders, shop.lines, shop.order_events, shop.line_events))


def allocate_stock(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Allocation verdicts; writes stock after all lines, accepted and refused lines."""
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "allocate_stock", out_dir)
    verdicts = out.write("verdicts", stock.allocate_stock(shop.stocks, shop.orders, shop.order_events, shop.line_events))
    facts = verdicts.withColumnRenamed("stock_after", "balance_after")
    out.write("stocks", stock.final_balances(shop.stocks, facts))
    events = shop.line_events.dropDuplicates(["event_id"]).select("event_id", *shop.lines.columns)
    out.write("accepted", events.join(verdicts.where("accepted").select("event_id"), "event_id", "left_semi"))
    out.write("refused", events.join(verdicts.where("NOT accepted").select("event_id"), "event_id", "left_semi"))
    return verdicts


def check_stock_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Failing lines of the all-or-nothing batch; stock is written only if none fail.

    ``outcome`` says whether the batch was applied, with the error message if
    not. With ``strict``, a failing batch raises that error instead.
    """
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "check_stock_batch", out_dir)
    failures = out.write("failures", stock.check_stock_batch(shop.stocks, shop.orders, shop.order_events, shop.line_events))
    applied = failures.isEmpty()
    message = None if applied else stock.INSUFFICIENT_STOCK
    out.write("outcome", spark.createDataFrame([(applied, message)], "applied boolean, message string"))
    if applied:
        out.write("stocks", stock.apply_stock_batch(shop.stocks, shop.orders, shop.order_events, shop.line_events))
    elif strict:
        raise ValueError(message)
    return failures


def delete_order_items(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stock after deleting the lines named by delete events; writes the remaining lines."""
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "delete_order_items", out_dir)
    result = deletes.delete_order_items(shop.lines, shop.orders, shop.stocks, shop.line_events)
    out.write("order_lines", result["lines"])
    return out.write("stock_levels", result["stocks"])


def delete_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stock after deleting the orders named by delete events and their lines."""
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "delete_orders", out_dir)
    result = deletes.delete_orders(shop.orders, shop.lines, shop.stocks, shop.order_events)
    out.write("shop_orders", result["orders"])
    out.write("order_lines", result["lines"])
    return out.write("stock_levels", result["stocks"])


def delete_customers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stock after deleting requested customers with their orders and lines."""
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "delete_customers", out_dir)
    result = deletes.delete_customers(shop.customers, shop.orders, shop.lines, shop.stocks, shop.customer_deletions)
    out.write("shop_customers", result["customers"])
    out.write("shop_orders", result["orders"])
    out.write("order_lines", result["lines"])
    return out.write("stock_levels", result["stocks"])


def post_order_items(spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False) -> DataFrame:
    """Post line inserts; writes stock, lines, refused lines and refreshed points.

    With ``strict``, a line that stock cannot serve raises an error before any
    stock, lines or points are written; the refused lines are.
    """
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "post_order_items", out_dir)
    result = stock.post_order_items(shop.orders, shop.lines, shop.products, shop.stocks,
                                    shop.order_events, shop.line_events, persist=out.write)
    refused = out.write("refused", result["refused"])
    if strict and not refused.where("reason = 'stock'").isEmpty():
        raise ValueError(stock.INSUFFICIENT_STOCK)
    _write_posted(out, shop, result)
    return out.write("order_totals", result["totals"])


def _write_posted(out: RunOutput, shop: Shop, result: dict[str, DataFrame]) -> None:
    """Stock, lines, totals and points after posting the ``accepted`` lines."""
    accepted = out.write("accepted", result["accepted"])
    out.write("stock_levels", result["stocks"])
    out.write("order_lines", shop.lines.unionByName(accepted.drop("event_id")))
    accepted_feed = accepted.withColumn("op", F.lit("insert"))
    _write_points(out, shop, refresh.refresh_loyalty_points(
        shop.customers, shop.orders, shop.lines, shop.order_events, accepted_feed))
    _write_totals(out, shop, refresh.refresh_order_totals(shop.orders, shop.lines, shop.order_events, accepted_feed))


def post_whole_orders(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Post each order's new lines as one statement; writes stock, lines, refused lines, totals and points.

    Returns per order how many new lines it has, whether they were posted, and the line that failed.
    """
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "post_whole_orders", out_dir)
    result = statements.post_whole_orders(shop.orders, shop.lines, shop.products, shop.stocks,
                                          shop.order_events, shop.line_events, persist=out.write)
    out.write("refused", result["refused"])
    _write_posted(out, shop, result)
    return result["outcomes"]


def apply_line_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply every line event in order; writes lines, refused inserts, totals and points."""
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "apply_line_events", out_dir)
    result = stock.apply_line_events(shop.lines, shop.orders, shop.order_events, shop.stocks, shop.line_events,
                                     persist=out.write)
    stocks = out.write("stock_levels", result["stocks"])
    out.write("refused", result["refused"])
    lifetimes = out.write("lifetimes", result["lifetimes"])
    out.write("order_lines", lifetimes.where("deleted_by IS NULL").select(*shop.lines.columns))
    _write_totals(out, shop, refresh.totals_after_line_events(shop.orders, shop.lines, shop.order_events, lifetimes))
    _write_points(out, shop, refresh.points_after_line_events(
        shop.customers, shop.orders, shop.lines, shop.order_events, lifetimes))
    return stocks


def stock_shortfall_by_store(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Units asked for by refused line inserts against units left, after all line events."""
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "stock_shortfall_by_store", out_dir)
    keyed = stock.keyed_line_events(shop.order_events, shop.orders, shop.line_events, ops=("insert", "delete"))
    facts = out.write("verdicts", stock.settle(out.write("keyed_events", keyed), shop.stocks, shop.lines))
    return stock.stock_shortfall_by_store(facts, shop.stocks)


def merge_order_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert all order events; lines of deleted orders leave and restock."""
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "merge_order_events", out_dir)
    merged, deleted = orders.merge_order_events(shop.orders, shop.order_events, persist=out.write)
    deleted = out.write("deleted_orders", deleted)
    cascade = deletes.cascade_orders(
        deleted, order_directory(shop.orders, shop.order_events), shop.lines, shop.stocks)
    out.write("order_lines", cascade["lines"])
    out.write("stock_levels", cascade["stocks"])
    return out.write("shop_orders", merged)


def order_history_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every state each order has had and the period it held, to report as of any moment."""
    shop = load_shop(spark, data_dir)
    return RunOutput(spark, "order_history_load", out_dir).write(
        "order_history", order_history.order_history(shop.orders, shop.order_events))


def sales_history_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Initial load: parsed, de-duplicated orders with totals; customers with points."""
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "sales_history_load", out_dir)
    loaded = orders.parsed_orders(orders.distinct_orders(shop.orders)).join(
        order_totals(shop.orders, shop.lines), "order_id")
    columns = ("order_id", "customer_id", "order_status", "order_date", "required_date",
               "shipped_date", "total_amount", "staff_id", "store_id")
    out.write("shop_customers", shop.customers.join(
        loyalty_points(shop.customers, shop.orders, shop.lines), "customer_id"))
    out.write("order_lines", shop.lines)
    out.write("violations/primary_keys", checks.check_primary_keys(shop))
    out.write("violations/foreign_keys", checks.check_foreign_keys(shop))
    out.write("violations/columns", checks.check_columns(shop))
    return out.write("shop_orders", loaded.select(*columns))


def sales_mart_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the monthly sales table, apply the line events to the parts they touch, and list how each month moved."""
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "sales_mart_refresh", out_dir)
    table = SalesTable(spark, out.path("sales"))
    if not out.committed("sales/parts/0"):
        table.load(sales_refresh.sales_lines(shop.lines, sales_refresh.order_months(shop.orders, shop.order_events)))
    return out.write("moved", sales_refresh.refresh_sales(
        table, 1, shop.orders, shop.order_events, shop.stocks, shop.line_events, persist=out.write))


def nightly_close(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the order, line and customer feeds in turn and write the tables that the next run reads.

    Each feed works on what the one before left: orders are merged first, line
    events then meet the orders that remain, and customer deletions take
    inserted orders and lines with them. Returns the remaining orders with totals.
    """
    shop = load_shop(spark, data_dir)
    out = RunOutput(spark, "nightly_close", out_dir)
    merged, deleted = orders.merge_order_events(shop.orders, shop.order_events, persist=out.write)
    merged = out.write("merged_orders", merged)
    kept = deletes.cascade_orders(out.write("deleted_orders", deleted),
                                  order_directory(shop.orders, shop.order_events), shop.lines, shop.stocks)
    kept_lines, kept_stocks = out.write("kept_lines", kept["lines"]), out.write("kept_stocks", kept["stocks"])

    changed = stock.apply_line_events(kept_lines, merged, shop.order_events.where(F.lit(False)), kept_stocks,
                                      shop.line_events, persist=out.write)
    out.write("refused", changed["refused"])
    # Keys with several stock rows have no balance to fold; their returns go to each row.
    returned = changed["verdicts"].where("op = 'delete' AND lines_removed > 0 AND balance_after IS NULL").select(
        "store_id", "product_id", (F.col("quantity") * F.col("lines_removed")).alias("quantity"))
    stocks = out.write("changed_stocks", deletes.restock(changed["stocks"], returned, null_quantity_nulls=False))
    lines = out.write("changed_lines", changed["lines"])

    left = deletes.delete_customers(shop.customers, merged, lines, stocks, shop.customer_deletions, persist=out.write)
    out.write("stock_levels", left["stocks"])
    lines = out.write("order_lines", left["lines"])
    # Totals are rounded for each order, points for each customer: both come from the exact sums of each order's lines.
    summed = out.write("order_sums", left["orders"].join(order_line_sums(lines), "order_id", "left"))
    spend = summed.where("line_count IS NOT NULL").groupBy("customer_id").agg(F.sum("spend").alias("spend"))
    out.write("shop_customers", with_points(left["customers"], spend))
    return out.write("shop_orders", summed.select(
        "order_id", "customer_id", "order_status", "order_date", "required_date", "shipped_date",
        total_from_sums().alias("total_amount"), "staff_id", "store_id"))
