"""The streaming jobs.

Each job has the signature ``(spark, data_dir, source=None, out_dir=None,
checkpoint=None, max_files_per_trigger=None)``. ``source`` defaults to the
feed's table in ``data_dir``; pass a folder to stream files as they land.
The job runs until the available input is processed and returns its current
result as a batch DataFrame read from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from velomart.functions.dates import utc_day
from velomart.functions.money import cents, line_amount, loyalty_points_from_spend
from velomart.operators import orders as order_rules
from velomart.operators import stock
from velomart.operators.common import LINE_IDENTITY, distinct_orders, order_directory
from velomart.operators.deletes import cascade_orders
from velomart.operators.sqltext import ORDER_STORES_AND_CUSTOMERS
from velomart.plans.output import RunOutput
from velomart.sources.tables import SCHEMAS, Shop, load_shop
from velomart.streaming.keyed_table import KeyedTable
from velomart.streaming.runner import StreamRun, feed_stream, table_file_pattern


def _source(data_dir: str, feed: str, source: str | None) -> str:
    return source or table_file_pattern(data_dir, feed)


def _order_owners(spark: SparkSession, shop: Shop) -> DataFrame:
    """``order_id, store_id, customer_id`` of every order, written once per start for all micro-batches."""
    return RunOutput(spark, "stream_order_owners").write("orders", order_directory(shop.orders, shop.order_events))


def _line_inserts(spark, data_dir, source, max_files_per_trigger) -> DataFrame:
    return feed_stream(spark, _source(data_dir, "line_events", source), "line_events", max_files_per_trigger) \
        .where(F.col("op") == "insert")


def _lines_so_far(spark, data_dir, source, max_files_per_trigger) -> DataFrame:
    """All stored order lines in the first micro-batch, and line inserts as they arrive; ``new`` marks the latter.

    Sums over this stream start from the stored lines, which are read once in the stream's
    life and then live on in its state. Files added to the stored table later count too.
    """
    stored = spark.readStream.schema(SCHEMAS["order_lines"]).parquet(table_file_pattern(data_dir, "order_lines"))
    inserts = _line_inserts(spark, data_dir, source, max_files_per_trigger)
    return stored.select("order_id", line_amount().alias("amount"), F.lit(False).alias("new")).union(
        inserts.select("order_id", line_amount().alias("amount"), F.lit(True).alias("new")))


def _spend_of_touched(lines: DataFrame, key: str) -> DataFrame:
    """Exact spend per key over all lines so far, for the keys that received a new line; null if no line has an amount."""
    spend = lines.groupBy(key).agg(F.sum("amount").alias("spend"), F.max("new").alias("touched"))
    return spend.where("touched").select(key, "spend")


def stream_order_totals(spark: SparkSession, data_dir: str, source: str | None = None,
                        out_dir: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Running total per order as line inserts stream in.

    The stream's state starts from the stored lines, so each micro-batch writes
    the full totals of the orders it touches.
    """
    spend = _spend_of_touched(_lines_so_far(spark, data_dir, source, max_files_per_trigger), "order_id")
    run = StreamRun(spark, "stream_order_totals", out_dir, checkpoint)
    run.drive(spend.select("order_id", cents(F.col("spend")).alias("total_amount")), keys=["order_id"])
    return run.latest(["order_id"])


def stream_loyalty_points(spark: SparkSession, data_dir: str, source: str | None = None,
                          out_dir: str | None = None, checkpoint: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Points per customer as line inserts stream in, from the exact spend over all their orders.

    The state holds each customer's exact spend and starts from the stored lines. Each
    micro-batch writes the points of the customers it touches; ids without a customer row are left out.
    """
    shop = load_shop(spark, data_dir)
    known = _order_owners(spark, shop).join(shop.customers.select("customer_id"), "customer_id", "left_semi")
    lines = _lines_so_far(spark, data_dir, source, max_files_per_trigger).join(known.select("order_id", "customer_id"), "order_id")
    run = StreamRun(spark, "stream_loyalty_points", out_dir, checkpoint)
    run.drive(_spend_of_touched(lines, "customer_id").select(
        "customer_id", loyalty_points_from_spend(F.col("spend")).alias("loyalty_point")), keys=["customer_id"])
    return run.latest(["customer_id"])


def _insert_lines_with_store(spark, data_dir, source, max_files_per_trigger):
    owners = _order_owners(spark, load_shop(spark, data_dir)).select("order_id", "store_id")
    return _line_inserts(spark, data_dir, source, max_files_per_trigger).join(owners, "order_id")


def stream_store_daily_sales(spark: SparkSession, data_dir: str, source: str | None = None,
                             out_dir: str | None = None, checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Units and sales per store and UTC day of the event; late events revise their day."""
    lines = _insert_lines_with_store(spark, data_dir, source, max_files_per_trigger)
    daily = lines.groupBy("store_id", utc_day("event_time").alias("sale_day")).agg(
        F.sum("quantity").alias("units"), F.sum(line_amount()).alias("exact"))
    run = StreamRun(spark, "stream_store_daily_sales", out_dir, checkpoint)
    run.drive(daily, keys=["store_id", "sale_day"])
    return run.latest(["store_id", "sale_day"]).select(
        "store_id", "sale_day", F.col("units").cast("bigint").alias("units"), cents(F.col("exact")).alias("amount"))


def stream_best_sellers(spark: SparkSession, data_dir: str, source: str | None = None,
                        out_dir: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None, top: int = 5) -> DataFrame:
    """Each store's top products by streamed units; the ranking reads the current units."""
    lines = _insert_lines_with_store(spark, data_dir, source, max_files_per_trigger)
    units = lines.groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units"))
    run = StreamRun(spark, "stream_best_sellers", out_dir, checkpoint)
    run.drive(units, keys=["store_id", "product_id"])
    order = Window.partitionBy("store_id").orderBy(F.desc_nulls_last("units"), F.asc("product_id"))
    return (
        run.latest(["store_id", "product_id"])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("store_id", F.col("rank").cast("int").alias("rank"), "product_id",
                F.col("units").cast("bigint").alias("units"))
    )


ORDER_STATE = ("order_id long, present boolean, customer_id long, order_status int, order_date date, "
               "required_date date, shipped_date date, staff_id long, store_id long")


def _merge_orders(spark, data_dir, source, max_files_per_trigger, ops: tuple[str, ...], job: str,
                  out_dir, checkpoint) -> tuple[Shop, StreamRun, DataFrame]:
    """Apply order events to the orders, micro-batch by micro-batch, with the batch merge's rules.

    Each micro-batch reads the current rows of the orders it names, merges its
    events into them and writes those orders' new rows (``present`` is false
    for a missing or deleted order) and the ids that it deleted.
    Returns the tables, the run and the current rows of all orders named so far.
    """
    shop = load_shop(spark, data_dir)
    events = feed_stream(spark, _source(data_dir, "order_events", source), "order_events", max_files_per_trigger)
    run = StreamRun(spark, job, out_dir, checkpoint)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = run.keep("events", batch, batch_id)
        named = batch.select("order_id").distinct()
        seen = run.latest(["order_id"], "orders", ORDER_STATE, before=batch_id).join(named, "order_id", "left_semi")
        stored = shop.orders.join(named, "order_id", "left_semi").join(seen.select("order_id"), "order_id", "left_anti")
        current = seen.where("present").select(*[F.col(f.name).cast(f.dataType) for f in shop.orders.schema])
        merged, deleted = order_rules.merge_order_events(stored.unionByName(current), batch)
        after = named.join(merged.withColumn("present", F.lit(True)), "order_id", "left")
        columns = StructType.fromDDL(ORDER_STATE).names
        run.keep("orders", after.withColumn("present", F.coalesce("present", F.lit(False))).select(*columns),
                 batch_id, keys=["order_id"])
        run.keep("deleted_orders", deleted, batch_id)

    run.drive(events.where(F.col("op").isin(*ops)), name="merge", output_mode="append", each_batch=merge)
    return shop, run, run.latest(["order_id"], "orders", ORDER_STATE)


def stream_order_status(spark: SparkSession, data_dir: str, source: str | None = None,
                        out_dir: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Current status and ship date of every existing order named by an insert or update."""
    _, _, current = _merge_orders(spark, data_dir, source, max_files_per_trigger, ("insert", "update"),
                                  "stream_order_status", out_dir, checkpoint)
    return current.where("present").select("order_id", "order_status", "shipped_date")


def _all_orders(shop: Shop, current: DataFrame) -> DataFrame:
    """Stored orders that no event named, and the current rows of the others."""
    untouched = distinct_orders(shop.orders).join(current.select("order_id"), "order_id", "left_anti")
    return order_rules.parsed_orders(untouched).unionByName(current.where("present").drop("present"))


def stream_order_status_counts(spark: SparkSession, data_dir: str, source: str | None = None,
                               out_dir: str | None = None, checkpoint: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Order counts per store and status over the current orders, deletes applied."""
    shop, _, current = _merge_orders(spark, data_dir, source, max_files_per_trigger, ("insert", "update", "delete"),
                                     "stream_order_status_counts", out_dir, checkpoint)
    return _all_orders(shop, current).groupBy("store_id", "order_status").agg(F.count(F.lit(1)).alias("order_count"))


def stream_merge_order_events(spark: SparkSession, data_dir: str, source: str | None = None,
                              out_dir: str | None = None, checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """The orders table kept current; the lines left and the restocked stock are written alongside."""
    shop, run, current = _merge_orders(spark, data_dir, source, max_files_per_trigger, ("insert", "update", "delete"),
                                       "stream_merge_order_events", out_dir, checkpoint)
    doomed = run.batches("deleted_orders", "order_id long").select("order_id").distinct()
    cascade = cascade_orders(doomed, order_directory(shop.orders, shop.order_events), shop.lines, shop.stocks)
    cascade["lines"].write.mode("overwrite").parquet(run.sink("order_lines"))
    cascade["stocks"].write.mode("overwrite").parquet(run.sink("stock_levels"))
    return _all_orders(shop, current)


LEDGER = ("order_id long, store_id long, product_id long, event_id long, op string, quantity int, "
          "list_price decimal(10,2), discount decimal(4,2), accepted boolean, lines_removed long, balance_after int")
BALANCES = "store_id long, product_id long, quantity int"
LINE_COPIES = "order_id long, product_id long, quantity int, list_price decimal(10,2), discount decimal(4,2), copies long"


def _stock_ledger(spark, data_dir, source, max_files_per_trigger, job: str, out_dir, checkpoint
                  ) -> tuple[Shop, StreamRun, DataFrame]:
    """Fold line events into stock and lines, micro-batch by micro-batch, with the batch fold.

    The balances and the numbers of equal lines are kept in key buckets, of which a
    micro-batch reads and changes those that its events name. It writes its verdicts
    and its refused inserts. Returns the tables, the run and the verdicts of all events.
    """
    shop = load_shop(spark, data_dir)
    owners = _order_owners(spark, shop)
    events = feed_stream(spark, _source(data_dir, "line_events", source), "line_events", max_files_per_trigger)
    run = StreamRun(spark, job, out_dir, checkpoint)
    balances = KeyedTable(spark, run.sink("balances"), BALANCES, ["store_id", "product_id"])
    balances.seed(stock.opening_balances(shop.stocks).withColumnRenamed("opening", "quantity"))
    copies = KeyedTable(spark, run.sink("line_copies"), LINE_COPIES, list(LINE_IDENTITY))
    copies.seed_counts(stock.nameable_lines(shop.lines), "copies")

    def fold(batch: DataFrame, batch_id: int) -> None:
        keyed = run.keep("events", stock.with_order_stores(batch, owners), batch_id)
        start, present = balances.read(keyed, batch_id), run.keep("named_lines", copies.read(keyed, batch_id), batch_id)
        facts = run.keep("ledger", stock.settle(keyed, start, present).select(*StructType.fromDDL(LEDGER).names), batch_id)
        run.keep("refused", facts.where((F.col("op") == "insert") & ~F.col("accepted")), batch_id)
        balances.write(stock.final_balances(start, facts), batch_id)
        copies.write(stock.copies_after(present, facts), batch_id)

    run.drive(events.where(F.col("op").isin("insert", "delete")), name="fold", output_mode="append", each_batch=fold)
    return shop, run, run.batches("ledger", LEDGER).drop("batch_id")


def stream_stock_ledger(spark: SparkSession, data_dir: str, source: str | None = None,
                        out_dir: str | None = None, checkpoint: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """A verdict and balance per line insert or delete, applied in arrival order; refused inserts are written."""
    _, _, ledger = _stock_ledger(spark, data_dir, source, max_files_per_trigger,
                                 "stream_stock_ledger", out_dir, checkpoint)
    return ledger.select("event_id", "op", "store_id", "product_id", "accepted", "lines_removed", "balance_after")


def stream_apply_line_events(spark: SparkSession, data_dir: str, source: str | None = None,
                             out_dir: str | None = None, checkpoint: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The order lines kept current; the stock levels and refused inserts are written alongside."""
    shop, run, ledger = _stock_ledger(spark, data_dir, source, max_files_per_trigger,
                                      "stream_apply_line_events", out_dir, checkpoint)
    stock.final_balances(shop.stocks, ledger).write.mode("overwrite").parquet(run.sink("stock_levels"))
    return stock.lines_after(shop.lines, ledger)


def stream_customer_deletions(spark: SparkSession, data_dir: str, source: str | None = None,
                              out_dir: str | None = None, checkpoint: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply deletion requests as they stream in; returns the restocked stock rows.

    Each micro-batch writes the ids it deleted (customers and orders) and the
    units it gives back per stock key; the remaining customers, orders and
    lines are the stored tables without the deleted ids.
    """
    shop = load_shop(spark, data_dir)
    requests = (
        feed_stream(spark, _source(data_dir, "customer_deletions", source), "customer_deletions",
                    max_files_per_trigger)
        .join(shop.customers.select("customer_id"), "customer_id", "left_semi")
        .select("customer_id")
        .dropDuplicates(["customer_id"])
    )
    run = StreamRun(spark, "stream_customer_deletions", out_dir, checkpoint)

    def cascade(batch: DataFrame, batch_id: int) -> None:
        ids = run.keep("deleted_customers", batch.select("customer_id").distinct(), batch_id)
        doomed = shop.orders.join(ids, "customer_id", "left_semi").select("order_id", "store_id").distinct()
        back = (
            shop.lines.join(doomed, "order_id")
            .groupBy("store_id", "product_id")
            .agg(F.sum("quantity").alias("back"), F.bool_or(F.col("quantity").isNull()).alias("has_null"))
        )
        run.keep("deleted_orders", doomed.select("order_id"), batch_id)
        run.keep("restock", back, batch_id)

    run.drive(requests, name="requests", output_mode="append", each_batch=cascade)
    deltas = run.batches("restock", schema="store_id long, product_id long, back long, has_null boolean")
    removed = deltas.select("store_id", "product_id", F.col("back").alias("quantity"), "has_null")
    summed = removed.groupBy("store_id", "product_id").agg(
        F.sum("quantity").alias("back"), F.bool_or("has_null").alias("has_null"))
    added = F.col("quantity") + F.coalesce(F.col("back"), F.lit(0))
    return shop.stocks.join(summed, ["store_id", "product_id"], "left").select(
        "store_id", "product_id",
        F.when(F.coalesce("has_null", F.lit(False)), F.lit(None)).otherwise(added).cast("int").alias("quantity"))


def remaining_after_deletions(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Customers, orders and lines left after a customer-deletion stream's batches so far."""
    shop = load_shop(spark, data_dir)
    run = StreamRun(spark, "stream_customer_deletions", out_dir)
    gone_customers = run.batches("deleted_customers", schema="customer_id long").select("customer_id")
    gone_orders = run.batches("deleted_orders", schema="order_id long").select("order_id")
    return {
        "customers": shop.customers.join(gone_customers, "customer_id", "left_anti"),
        "orders": shop.orders.join(gone_orders, "order_id", "left_anti"),
        "lines": shop.lines.join(gone_orders, "order_id", "left_anti"),
    }


# DuckDB statements of the streaming results once all events have arrived.

_INSERTS_SQL = "SELECT DISTINCT * FROM line_events WHERE op = 'insert'"

STREAMED_ORDER_TOTALS_SQL = f"""
WITH ins AS ({_INSERTS_SQL}),
allv AS (
  SELECT order_id, quantity * list_price * (1 - discount) AS a FROM order_lines
  WHERE order_id IN (SELECT order_id FROM ins)
  UNION ALL SELECT order_id, quantity * list_price * (1 - discount) FROM ins
)
SELECT order_id, round(sum(a), 2)::DECIMAL(18,2) AS total_amount FROM allv GROUP BY order_id
"""

STREAMED_LOYALTY_POINTS_SQL = f"""
WITH d AS ({ORDER_STORES_AND_CUSTOMERS}),
ins AS ({_INSERTS_SQL}),
touched AS (SELECT DISTINCT d.customer_id FROM ins JOIN d USING (order_id)
            WHERE d.customer_id IN (SELECT customer_id FROM shop_customers)),
allv AS (
  SELECT order_id, quantity * list_price * (1 - discount) AS a FROM order_lines
  UNION ALL SELECT order_id, quantity * list_price * (1 - discount) FROM ins
),
s AS (SELECT d.customer_id, sum(a) AS spend FROM allv JOIN d USING (order_id) GROUP BY 1)
SELECT t.customer_id, round_even(round(s.spend * 0.1, 2), 0)::DECIMAL(18,2) AS loyalty_point
FROM touched t LEFT JOIN s USING (customer_id)
"""

STREAMED_STORE_DAILY_SALES_SQL = f"""
WITH d AS ({ORDER_STORES_AND_CUSTOMERS}), ins AS ({_INSERTS_SQL})
SELECT d.store_id, CAST(timezone('UTC', ins.event_time) AS DATE) AS sale_day,
       sum(quantity)::BIGINT AS units,
       round(sum(quantity * list_price * (1 - discount)), 2)::DECIMAL(18,2) AS amount
FROM ins JOIN d USING (order_id) GROUP BY 1, 2
"""

STREAMED_BEST_SELLERS_SQL = f"""
WITH d AS ({ORDER_STORES_AND_CUSTOMERS}), ins AS ({_INSERTS_SQL}),
u AS (SELECT d.store_id, ins.product_id, sum(quantity) AS units FROM ins JOIN d USING (order_id) GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY units DESC NULLS LAST, product_id) AS rank FROM u)
SELECT store_id, rank::INT AS rank, product_id, units::BIGINT AS units FROM r WHERE rank <= 5
"""
