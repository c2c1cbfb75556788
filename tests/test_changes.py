from decimal import Decimal as D
import datetime as dt

import pytest

from velomart.operators import deletes, orders, refresh, stock
from tests.shop_fixture import build_shop, line_delete, line_insert, order_event


def stock_map(df):
    return {(r.store_id, r.product_id): r.quantity for r in df.collect()}


def test_insert_rule_overwrites_ship_date(spark):
    shop = build_shop(spark, order_events=[
        order_event(1, "insert", 2, status=4, order_date="2016-01-31", required="2016-02-02", shipped="2016-03-01",
                    customer_id=2, staff_id=1, store_id=1),
        order_event(2, "insert", 5, status=2, shipped="2016-03-01", customer_id=2, staff_id=1, store_id=1),
        order_event(3, "insert", 6, status=None, shipped="2016-3-1", customer_id=2, staff_id=1, store_id=1),
    ])
    got = {r.order_id: r.shipped_date for r in orders.normalize_new_orders(shop.order_events).collect()}
    assert got == {2: dt.date(2016, 2, 2), 5: None, 6: dt.date(2016, 3, 1)}


def test_first_ship_date_promotes_unless_status_3(spark):
    shop = build_shop(spark, order_events=[
        order_event(1, "update", 3, shipped="2016-01-20"),
        order_event(2, "update", 4, shipped="2016-02-05"),
        order_event(3, "update", 99, shipped="2016-02-05"),
    ])
    got = {r.order_id: (r.order_status, r.shipped_date) for r in orders.apply_order_updates(shop.orders, shop.order_events).collect()}
    assert got[3] == (3, dt.date(2016, 1, 20))
    assert got[4] == (4, dt.date(2016, 2, 5))
    assert 99 not in got


def test_set_then_clear_keeps_status_4(spark):
    shop = build_shop(spark, order_events=[
        order_event(1, "update", 4, shipped="2016-02-05"),
        order_event(2, "update", 4, shipped=None),
    ])
    got = {r.order_id: (r.order_status, r.shipped_date) for r in orders.apply_order_updates(shop.orders, shop.order_events).collect()}
    assert got[4] == (4, None)


def test_allocation_is_a_fold(spark):
    shop = build_shop(spark, line_events=[line_insert(1, 1, 1, 4), line_insert(2, 1, 1, 9), line_insert(3, 1, 1, 3),
                                          line_insert(4, 4, 2, 1), line_insert(5, 77, 1, 1)])
    got = {r.event_id: (r.accepted, r.stock_after) for r in
           stock.allocate_stock(shop.stocks, shop.orders, shop.order_events, shop.line_events).collect()}
    assert got == {1: (True, 6), 2: (False, 6), 3: (True, 3), 4: (False, None), 5: (False, None)}


def test_equal_stock_is_enough(spark):
    shop = build_shop(spark, line_events=[line_insert(1, 1, 1, 10)])
    got = [(r.accepted, r.stock_after) for r in stock.allocate_stock(shop.stocks, shop.orders, shop.order_events, shop.line_events).collect()]
    assert got == [(True, 0)]


def test_batch_check_is_all_or_nothing(spark):
    shop = build_shop(spark, line_events=[line_insert(1, 1, 1, 4), line_insert(2, 1, 1, 9), line_insert(3, 1, 1, 3)])
    failures = {r.event_id: (r.demand, r.on_hand, r.reason) for r in
                stock.check_stock_batch(shop.stocks, shop.orders, shop.order_events, shop.line_events).collect()}
    assert failures == {2: (13, 10, "short"), 3: (16, 10, "short")}
    with pytest.raises(ValueError, match="Insufficient stock quantity"):
        stock.apply_stock_batch(shop.stocks, shop.orders, shop.order_events, shop.line_events)


def test_delete_line_restocks_without_refreshing_totals(spark):
    shop = build_shop(spark, line_events=[line_delete(1, 2, 1, 2, D("52.50"), D("0.00"))])
    result = deletes.delete_order_items(shop.lines, shop.orders, shop.stocks, shop.line_events)
    assert stock_map(result["stocks"])[(1, 1)] == 12
    assert result["lines"].count() == 3


def test_customer_cascade(spark):
    shop = build_shop(spark, deletions=[(1, dt.datetime(2019, 1, 1), 1)])
    result = deletes.delete_customers(shop.customers, shop.orders, shop.lines, shop.stocks, shop.customer_deletions)
    assert sorted(r.order_id for r in result["orders"].collect()) == [2, 3]
    s = stock_map(result["stocks"])
    assert (s[(1, 1)], s[(1, 2)]) == (11, 1)
    nobody = build_shop(spark, deletions=[(1, dt.datetime(2019, 1, 1), 9)])
    result = deletes.delete_customers(nobody.customers, nobody.orders, nobody.lines, nobody.stocks, nobody.customer_deletions)
    assert result["orders"].count() == 4 and stock_map(result["stocks"]) == stock_map(nobody.stocks)


def test_refresh_equals_recompute(spark):
    shop = build_shop(spark, line_events=[line_insert(1, 4, 1, 2, D("5.00")), line_insert(2, 1, 2, 1, D("10.00"))])
    totals = {r.order_id: r.total_amount for r in
              refresh.refresh_order_totals(shop.orders, shop.lines, shop.order_events, shop.line_events).collect()}
    assert totals == {1: D("28.09"), 2: D("105.00"), 3: D("400.00"), 4: D("10.00")}
    points = {r.customer_id: r.loyalty_point for r in
              refresh.refresh_loyalty_points(shop.customers, shop.orders, shop.lines, shop.order_events, shop.line_events).collect()}
    assert points == {1: D("4.00"), 2: D("10.00"), 3: D("0.00")}


def test_delete_then_insert_equal_line(spark):
    shop = build_shop(spark, line_events=[
        line_delete(1, 1, 1, 1, D("10.05"), D("0.10")),
        line_insert(2, 1, 1, 1, D("10.05"), D("0.10")),
        line_delete(3, 1, 1, 1, D("10.05"), D("0.10")),
    ])
    result = stock.apply_line_events(shop.lines, shop.orders, shop.order_events, shop.stocks, shop.line_events)
    # 10 on hand, +1 for the stored line deleted, -1 for the re-insert, +1 when it is deleted again.
    assert stock_map(result["stocks"])[(1, 1)] == 11
    assert result["lines"].where("order_id = 1 AND product_id = 1").count() == 0


def test_job_resumes_from_committed_steps(spark, data_root, scratch):
    import os

    from velomart.plans import maintenance
    from velomart.plans.output import RunOutput
    from velomart.sources.tables import load_shop

    folder = os.path.join(data_root, "sf0.001")
    first = maintenance.apply_line_events(spark, folder, out_dir=os.path.join(scratch, "full"))
    # A run that stopped after its first step: only the verdicts were committed.
    partial = os.path.join(scratch, "partial")
    shop = load_shop(spark, folder)
    keyed = stock.keyed_line_events(shop.order_events, shop.orders, shop.line_events, ops=("insert", "delete"))
    RunOutput(spark, "apply_line_events", partial).write(
        "verdicts", keyed.join(stock.allocate(keyed, shop.stocks, shop.lines), "event_id"))
    committed = sorted(os.listdir(os.path.join(partial, "verdicts")))
    resumed = maintenance.apply_line_events(spark, folder, out_dir=partial)
    assert sorted(os.listdir(os.path.join(partial, "verdicts"))) == committed
    assert sorted(map(tuple, resumed.collect()), key=repr) == sorted(map(tuple, first.collect()), key=repr)


def test_append_rows_fills_defaults_and_nulls(spark):
    from velomart.operators.common import append_rows

    table = spark.createDataFrame([(1, "a", D("5.00"))], "id long, name string, total decimal(18,2)")
    rows = spark.createDataFrame([(2,)], "id long")
    got = [tuple(r) for r in append_rows(table, rows, defaults={"total": 0}).orderBy("id").collect()]
    assert got == [(1, "a", D("5.00")), (2, None, D("0.00"))]


def test_post_order_items_checks_references_first(spark):
    from tests.shop_fixture import STOCKS, frame

    # Product 9 has stock at store 1 but no catalogue row; order 77 does not exist.
    shop = build_shop(spark, line_events=[line_insert(1, 1, 9, 1), line_insert(2, 77, 1, 1),
                                          line_insert(3, 1, 1, 4, D("2.00")), line_insert(4, 1, 1, 7)],
                      stocks=frame(spark, "stock_levels", STOCKS + [(1, 9, 5)]))
    result = stock.post_order_items(shop.orders, shop.lines, shop.products, shop.stocks,
                                    shop.order_events, shop.line_events)
    assert {r.event_id: r.reason for r in result["refused"].collect()} == {
        1: "unknown_product", 2: "unknown_order", 4: "stock"}
    assert {r.order_id: r.total_amount for r in result["totals"].collect()} == {1: D("26.09")}
    assert stock_map(result["stocks"])[(1, 1)] == 6


def test_created_order_without_a_store_is_known(spark):
    shop = build_shop(spark, order_events=[order_event(1, "insert", 50, status=1, store_id=None)],
                      line_events=[line_insert(1, 50, 1, 1), line_insert(2, 50, 1, None), line_insert(3, 77, 1, 1)])
    failures = stock.check_stock_batch(shop.stocks, shop.orders, shop.order_events, shop.line_events)
    assert {r.event_id: r.reason for r in failures.collect()} == {1: "no_stock", 2: "null_quantity", 3: "unknown_order"}
    posted = stock.post_order_items(shop.orders, shop.lines, shop.products, shop.stocks, shop.order_events, shop.line_events)
    assert {r.event_id: r.reason for r in posted["refused"].collect()} == {1: "stock", 2: "stock", 3: "unknown_order"}


def test_line_events_refresh_at_the_last_insert(spark):
    from tests.shop_fixture import line_delete

    # Order 1 holds 9.045 twice. The first line goes before the insert, the second after it.
    shop = build_shop(spark, line_events=[line_delete(1, 1, 1, 1, D("10.05"), D("0.10")),
                                          line_insert(2, 1, 3, 2, D("10.00")),
                                          line_delete(3, 1, 2, 1, D("10.05"), D("0.10"))])
    result = stock.apply_line_events(shop.lines, shop.orders, shop.order_events, shop.stocks, shop.line_events)
    totals = refresh.totals_after_line_events(shop.orders, shop.lines, shop.order_events, result["lifetimes"])
    assert {r.order_id: r.total_amount for r in totals.collect()} == {
        1: D("29.05"), 2: D("105.00"), 3: D("400.00"), 4: D("0.00")}
    points = refresh.points_after_line_events(
        shop.customers, shop.orders, shop.lines, shop.order_events, result["lifetimes"])
    assert {r.customer_id: r.loyalty_point for r in points.collect()} == {1: D("3.00"), 2: D("10.00"), 3: D("0.00")}


def test_line_events_job_equals_sequential_replay(spark, data_root, scratch):
    import os

    from tests.models import refreshed_values_model
    from velomart.plans import maintenance
    from velomart.sources.tables import load_shop

    folder = os.path.join(data_root, "odd")
    maintenance.apply_line_events(spark, folder, out_dir=scratch)
    shop = load_shop(spark, folder)
    directory = {r.order_id: (r.store_id, r.customer_id) for r in
                 stock.order_directory(shop.orders, shop.order_events).collect()}
    events = [tuple(r) for r in shop.line_events.dropDuplicates(["event_id"]).select(
        "event_id", "op", *shop.lines.columns).collect()]
    totals, points = refreshed_values_model(
        [tuple(r) for r in shop.stocks.collect()], [tuple(r) for r in shop.lines.collect()], directory, events)
    orders_after = {r.order_id: r.total_amount for r in spark.read.parquet(f"{scratch}/shop_orders").collect()}
    assert set(orders_after) == set(directory)
    assert {k: orders_after[k] for k in totals} == totals
    customers_after = {r.customer_id: r.loyalty_point for r in spark.read.parquet(f"{scratch}/shop_customers").collect()}
    assert {k: customers_after[k] for k in points if k in customers_after} == {
        k: v for k, v in points.items() if k in customers_after}


def test_strict_batches_raise(spark, data_root, scratch):
    import os

    from velomart.plans import maintenance

    folder = os.path.join(data_root, "odd")
    for job in (maintenance.check_stock_batch, maintenance.post_order_items):
        out = os.path.join(scratch, job.__name__)
        with pytest.raises(ValueError, match="Insufficient stock quantity"):
            job(spark, folder, out_dir=out, strict=True)
        assert not os.path.exists(os.path.join(out, "stock_levels")) and not os.path.exists(os.path.join(out, "stocks"))
    outcome = spark.read.parquet(os.path.join(scratch, "check_stock_batch", "outcome")).collect()
    assert [tuple(r) for r in outcome] == [(False, "Insufficient stock quantity")]


def test_batch_that_stock_can_serve_lowers_it(spark):
    shop = build_shop(spark, line_events=[line_insert(1, 1, 1, 4), line_insert(2, 2, 1, 6), line_insert(3, 4, 1, 1)])
    after = stock.apply_stock_batch(shop.stocks, shop.orders, shop.order_events, shop.line_events)
    assert stock_map(after) == {(1, 1): 0, (1, 2): 0, (1, 3): 7, (2, 1): 3}


def test_written_orders_keep_every_column(spark, data_root, scratch):
    import os

    from velomart.plans import maintenance
    from velomart.sources.tables import SCHEMAS, load_shop

    folder = os.path.join(data_root, "odd")
    updated = {tuple(r) for r in maintenance.apply_order_updates(spark, folder, out_dir=scratch).collect()}
    again = spark.read.schema(SCHEMAS["shop_orders"]).parquet(f"{scratch}/shop_orders")
    no_events = load_shop(spark, folder).order_events.where("false")
    assert {tuple(r) for r in orders.apply_order_updates(again, no_events).collect()} == updated


def test_shortfall_counts_refused_units_against_what_is_left(spark):
    shop = build_shop(spark, line_events=[line_insert(1, 1, 1, 4), line_insert(2, 1, 1, 9), line_insert(3, 1, 2, 2),
                                          line_insert(4, 4, 2, 3), line_insert(5, 1, 1, None), line_insert(6, 77, 1, 1)])
    keyed = stock.keyed_line_events(shop.order_events, shop.orders, shop.line_events, ops=("insert", "delete"))
    facts = keyed.join(stock.allocate(keyed, shop.stocks, shop.lines), "event_id")
    got = {tuple(r) for r in stock.stock_shortfall_by_store(facts, shop.stocks).collect()}
    assert got == {(1, 1, 9, 6, 3), (1, 2, 2, 0, 2), (2, 2, 3, None, 3)}


def test_nightly_close_equals_sequential_replay(spark, data_root, scratch):
    import os

    from tests.models import nightly_close_model
    from velomart.plans import maintenance
    from velomart.sources.tables import read_table

    folder = os.path.join(data_root, "odd")
    names = ("shop_customers", "shop_orders", "order_lines", "stock_levels")
    feeds = ("order_events", "line_events", "customer_deletions")
    tables = {n: [r.asDict() for r in read_table(spark, folder, n).collect()] for n in names}
    tables |= {n: [r.asDict() for r in read_table(spark, folder, n).dropDuplicates(["event_id"]).collect()] for n in feeds}
    rows, lines, stocks = nightly_close_model(tables)
    closed = maintenance.nightly_close(spark, folder, out_dir=scratch)
    assert {tuple(r) for r in closed.select(
        "order_id", "order_status", "shipped_date", "store_id", "total_amount").collect()} == rows
    for name, expected in (("order_lines", lines), ("stock_levels", stocks)):
        columns = tables[name][0].keys()
        got = spark.read.parquet(f"{scratch}/{name}").select(*columns).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)


def test_refreshed_totals_read_the_stored_lines_once(spark, data_root, capsys):
    from velomart.sources.tables import load_shop

    shop = load_shop(spark, f"{data_root}/sf0.001")
    refresh.refresh_order_totals(shop.orders, shop.lines, shop.order_events, shop.line_events).explain("formatted")
    assert capsys.readouterr().out.count("order_lines.parquet") == 1


def test_stale_totals_join_only_lines_of_orders_that_deletes_name(spark, data_root, capsys):
    from velomart.operators import impact
    from velomart.sources.tables import load_shop

    shop = load_shop(spark, f"{data_root}/sf0.001")
    impact.stale_order_totals(shop.orders, shop.lines, shop.line_events).explain("formatted")
    assert capsys.readouterr().out.count("Join type: LeftSemi") == 2


def test_merged_orders_read_the_stored_orders_once(spark, data_root, scratch, capsys):
    from velomart.sources.tables import load_shop

    def persist(name, df):
        df.write.parquet(f"{scratch}/{name}")
        return spark.read.parquet(f"{scratch}/{name}")

    shop = load_shop(spark, f"{data_root}/sf0.001")
    orders.merge_order_events(shop.orders, shop.order_events, persist=persist)[0].explain("formatted")
    assert capsys.readouterr().out.count("shop_orders.parquet") == 1


def test_settled_events_keep_their_columns_without_a_join(spark, capsys):
    shop = build_shop(spark, line_events=[line_insert(1, 1, 1, 4), line_insert(2, 1, 1, 9), line_insert(3, 77, 1, 1)])
    keyed = stock.keyed_line_events(shop.order_events, shop.orders, shop.line_events, ops=("insert", "delete"))
    settled = stock.settle(keyed, shop.stocks)
    got = settled.select("event_id", "op", "order_id", "store_id", "quantity", "accepted", "balance_after").collect()
    assert {tuple(r) for r in got} == {
        (1, "insert", 1, 1, 4, True, 6), (2, "insert", 1, 1, 9, False, 6), (3, "insert", 77, None, 1, False, None)}
    settled.explain("formatted")
    plan = capsys.readouterr().out
    assert plan.index("MapInArrow") < plan.index("Join")
