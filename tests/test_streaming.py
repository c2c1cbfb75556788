"""Streaming jobs over several files and a restart equal their batch forms."""

import os
import random
import re
from decimal import Decimal as D

from pyspark.sql import functions as F

from velomart.functions.money import cents, line_amount, loyalty_points_from_spend
from velomart.operators import stock
from velomart.operators.common import order_directory
from velomart.sources.tables import SCHEMAS, load_shop, read_table
from velomart.streaming import jobs
from velomart.streaming.keyed_table import KeyedTable
from tests.shop_fixture import build_shop, line_delete, line_insert


def _split_feed(spark, data_dir, feed, folder, parts=3):
    """Write a feed as ordered Parquet files, one per event-id range."""
    events = read_table(spark, data_dir, feed)
    bounds = events.agg(F.min("event_id"), F.max("event_id")).first()
    lo, hi = bounds[0], bounds[1] + 1
    step = (hi - lo) // parts + 1
    paths = []
    for i in range(parts):
        part = events.where((F.col("event_id") >= lo + i * step) & (F.col("event_id") < lo + (i + 1) * step))
        path = os.path.join(folder, f"part-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def read_events(spark, folder):
    return spark.read.schema(SCHEMAS["line_events"]).parquet(folder)


def _stage(src_paths, landing, upto):
    """Move the first ``upto`` part folders' files into the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for i, path in enumerate(src_paths[:upto]):
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(landing, f"{i:03d}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def test_totals_and_points_start_from_stored_lines(spark, data_root, scratch):
    """After every stop, the sink itself holds what a batch over all lines so far gives, and reading it reads no order lines."""
    data_dir = os.path.join(data_root, "odd")
    parts = _split_feed(spark, data_dir, "line_events", os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    shop = load_shop(spark, data_dir)
    owners = order_directory(shop.orders, shop.order_events)
    for upto in (1, 3):
        _stage(parts, landing, upto)
        inserts = read_events(spark, landing).dropDuplicates(["event_id"]).where("op = 'insert'")
        lines = shop.lines.unionByName(inserts.select(*shop.lines.columns))
        touched = inserts.select("order_id").distinct()
        totals = lines.join(touched, "order_id", "left_semi").groupBy("order_id").agg(cents(F.sum(line_amount())))
        buyers = owners.join(touched, "order_id", "left_semi").select("customer_id").distinct()
        points = (
            lines.join(owners, "order_id").join(buyers, "customer_id", "left_semi")
            .join(shop.customers, "customer_id", "left_semi").groupBy("customer_id")
            .agg(loyalty_points_from_spend(F.sum(line_amount())))
        )
        for job, expected in ((jobs.stream_order_totals, totals), (jobs.stream_loyalty_points, points)):
            out = os.path.join(scratch, job.__name__)
            streamed = job(spark, data_dir, source=landing, out_dir=out, max_files_per_trigger=1)
            assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
            assert all("/updates" in path for path in streamed.inputFiles())


def test_stock_ledger_resume_equals_batch_fold(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    parts = _split_feed(spark, data_dir, "line_events", os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    _stage(parts, landing, 2)
    jobs.stream_stock_ledger(spark, data_dir, source=landing, out_dir=out, max_files_per_trigger=1)
    _stage(parts, landing, 3)
    ledger = jobs.stream_stock_ledger(spark, data_dir, source=landing, out_dir=out, max_files_per_trigger=1)
    shop = load_shop(spark, data_dir)
    keyed = stock.keyed_line_events(shop.order_events, shop.orders, shop.line_events, ops=("insert", "delete"))
    batch = keyed.join(stock.allocate(keyed, shop.stocks, shop.lines), "event_id").select(*ledger.columns)
    assert sorted(map(tuple, ledger.collect()), key=repr) == sorted(map(tuple, batch.collect()), key=repr)


def test_customer_deletion_stream_equals_batch(spark, data_root, scratch):
    from velomart.operators import deletes

    data_dir = os.path.join(data_root, "odd")
    streamed = jobs.stream_customer_deletions(spark, data_dir, out_dir=os.path.join(scratch, "out"))
    shop = load_shop(spark, data_dir)
    batch = deletes.delete_customers(shop.customers, shop.orders, shop.lines, shop.stocks, shop.customer_deletions)
    assert sorted(map(tuple, streamed.collect()), key=repr) == sorted(map(tuple, batch["stocks"].collect()), key=repr)
    left = jobs.remaining_after_deletions(spark, data_dir, os.path.join(scratch, "out"))
    assert left["orders"].count() == batch["orders"].count()
    assert left["lines"].count() == batch["lines"].count()


def test_order_status_counts_resume_equals_batch_merge(spark, data_root, scratch):
    from velomart.operators import orders as order_rules

    data_dir = os.path.join(data_root, "odd")
    parts = _split_feed(spark, data_dir, "order_events", os.path.join(scratch, "parts"))
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    _stage(parts, landing, 1)
    jobs.stream_order_status_counts(spark, data_dir, source=landing, out_dir=out, max_files_per_trigger=1)
    _stage(parts, landing, 3)
    counts = jobs.stream_order_status_counts(spark, data_dir, source=landing, out_dir=out, max_files_per_trigger=1)
    shop = load_shop(spark, data_dir)
    merged, _ = order_rules.merge_order_events(shop.orders, shop.order_events)
    expected = merged.groupBy("store_id", "order_status").count()
    assert sorted(map(tuple, counts.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_sale_day_is_utc_in_any_time_zone(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    expected = {tuple(r) for r in jobs.stream_store_daily_sales(spark, folder).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert {tuple(r) for r in jobs.stream_store_daily_sales(spark, folder).collect()} == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_empty_landing_folder_gives_an_empty_ranking(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    assert jobs.stream_best_sellers(spark, folder, source=scratch).count() == 0


def _streamed_with_a_stop(spark, job, data_dir, feed, scratch):
    """The job's result after a stop between the first and the later files of a feed."""
    parts = _split_feed(spark, data_dir, feed, os.path.join(scratch, "parts"))
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    _stage(parts, landing, 1)
    job(spark, data_dir, source=landing, out_dir=out, max_files_per_trigger=1)
    _stage(parts, landing, 3)
    return job(spark, data_dir, source=landing, out_dir=out, max_files_per_trigger=1)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_order_merge_resume_equals_batch_merge(spark, data_root, scratch, monkeypatch):
    from velomart.plans import maintenance
    from velomart.streaming import runner

    monkeypatch.setattr(runner, "SNAPSHOT_EVERY", 2)
    data_dir = os.path.join(data_root, "odd")
    streamed = _streamed_with_a_stop(spark, jobs.stream_merge_order_events, data_dir, "order_events", scratch)
    batch = os.path.join(scratch, "batch")
    merged = maintenance.merge_order_events(spark, data_dir, out_dir=batch)
    assert _rows(streamed.select(*merged.columns)) == _rows(merged)
    for table in ("order_lines", "stock_levels"):
        assert _rows(spark.read.parquet(f"{scratch}/out/{table}")) == _rows(spark.read.parquet(f"{batch}/{table}"))


def test_order_status_resume_equals_sequential_model(spark, data_root, scratch):
    from tests.models import order_events_model, parse_date

    data_dir = os.path.join(data_root, "odd")
    streamed = _streamed_with_a_stop(spark, jobs.stream_order_status, data_dir, "order_events", scratch)
    shop = load_shop(spark, data_dir)
    stored = {r.order_id: {"order_status": r.order_status, "shipped_date": parse_date(r.shipped_date),
                           "store_id": r.store_id} for r in shop.orders.collect()}
    events = [r.asDict() for r in shop.order_events.dropDuplicates(["event_id"]).collect()]
    model = order_events_model(stored, events, apply_deletes=False)
    named = {e["order_id"] for e in events if e["op"] in ("insert", "update")}
    assert {r.order_id: (r.order_status, r.shipped_date) for r in streamed.collect()} == {
        k: (v["order_status"], v["shipped_date"]) for k, v in model.items() if k in named}


def test_line_event_stream_resume_equals_batch(spark, data_root, scratch, monkeypatch):
    from velomart.streaming import runner

    monkeypatch.setattr(runner, "SNAPSHOT_EVERY", 2)
    data_dir = os.path.join(data_root, "odd")
    streamed = _streamed_with_a_stop(spark, jobs.stream_apply_line_events, data_dir, "line_events", scratch)
    shop = load_shop(spark, data_dir)
    batch = stock.apply_line_events(shop.lines, shop.orders, shop.order_events, shop.stocks, shop.line_events)
    assert _rows(streamed) == _rows(batch["lines"])
    assert _rows(spark.read.parquet(f"{scratch}/out/stock_levels")) == _rows(batch["stocks"])


def test_point_and_sales_streams_resume_after_a_stop(spark, data_root, scratch):
    data_dir = os.path.join(data_root, "odd")
    for job in (jobs.stream_loyalty_points, jobs.stream_store_daily_sales, jobs.stream_best_sellers):
        folder = os.path.join(scratch, job.__name__)
        assert _rows(_streamed_with_a_stop(spark, job, data_dir, "line_events", folder)) == _rows(job(spark, data_dir))


def test_empty_landing_folder_gives_empty_results(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    for job in (jobs.stream_order_totals, jobs.stream_loyalty_points, jobs.stream_stock_ledger, jobs.stream_order_status):
        assert job(spark, folder, source=scratch).count() == 0


def test_keyed_table_reads_what_micro_batches_named(spark, scratch):
    """The rows are made up. A repeated micro-batch finds the state before its first attempt, merges included."""
    rng = random.Random(3)
    rows = lambda state: spark.createDataFrame(sorted(state.items()), "k long, v long")
    state = {k: 0 for k in range(0, 40, 2)}
    table = KeyedTable(spark, f"{scratch}/table", "k long, v long", ["k"], buckets=4, merge_every=3)
    table.seed(rows(state))
    for batch in range(8):
        named = rng.sample(range(44), 6)
        for _ in range(1 + batch % 3 // 2):
            found = table.read(spark.createDataFrame([(k,) for k in named + [None]], "k long"), batch)
            assert {tuple(r) for r in found.collect()} == {(k, state[k]) for k in named if k in state}
            changed = {k: batch + 1 for k in named[:4]}
            table.write(rows(changed), batch)
        state |= changed
        table = KeyedTable(spark, f"{scratch}/table", "k long, v long", ["k"], buckets=4, merge_every=3)
        table.seed(rows({}) if state else None)
    found = table.read(rows({2: 0}), 8)
    assert {f for f in map(os.path.dirname, found.inputFiles()) if "/changes/" in f} == {f"file://{scratch}/table/changes/{n}" for n in (6, 7)}
    assert re.search(r"PartitionFilters: \[[^\]]*bucket", found._jdf.queryExecution().executedPlan().toString())


def test_counted_seed_moves_rows_once_and_holds_each_key_with_its_number(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/counted", "a long, b int, copies long", ["a", "b"], buckets=4)
    rows = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (7, 3), (7, 3), (7, 3)], "a long, b int")
    table.seed_counts(rows, "copies")
    table.seed_counts(rows.limit(1), "copies")
    named = spark.createDataFrame([(1, 1), (7, 3), (8, 8)], "a long, b int")
    assert {tuple(r) for r in table.read(named, 0).collect()} == {(1, 1, 2), (7, 3, 3)}


def test_lines_after_events_hash_the_named_lines(spark, capsys):
    """Order 2's only line is deleted, then inserted again; order 3 has no store stock, so its insert is refused."""
    shop = build_shop(spark, line_events=[
        line_delete(1, 2, 1, 2, D("52.50"), D("0.00")), line_insert(2, 2, 1, 2), line_insert(3, 3, 2, 1)])
    keyed = stock.keyed_line_events(shop.order_events, shop.orders, shop.line_events, ops=("insert", "delete"))
    left = stock.lines_after(shop.lines, stock.settle(keyed, shop.stocks, shop.lines))
    assert sorted((r.order_id, r.product_id, r.quantity) for r in left.collect()) == [(1, 1, 1), (1, 2, 1), (2, 1, 2), (3, 2, 5)]
    left.explain("formatted")
    assert "ShuffledHashJoin LeftAnti" in capsys.readouterr().out
