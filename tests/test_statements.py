"""Orders posted as whole statements, against running them one by one."""

import random
from decimal import Decimal as D

import pytest

from tests.models import whole_orders_model
from tests.shop_fixture import build_shop, frame, line_insert
from velomart.operators import statements
from velomart.operators.common import order_directory
from velomart.plans import maintenance
from velomart.plans.output import RunOutput
from velomart.sources.tables import load_shop


def outcomes_of(rows):
    return {r.order_id: (r.line_count, r.posted, r.failed_event_id) for r in rows}


@pytest.mark.parametrize("seed", [1, 2])
def test_orders_that_decide_each_other(spark, scratch, seed):
    """Made-up orders with several lines compete for scarce stock, some with unknown orders or products."""
    rng = random.Random(seed)
    orders = [(i, 1, 1, "2016-01-01", "2016-01-02", None, 1, rng.choice([1, 2])) for i in range(1, 60)]
    inserts = [(e, rng.randrange(1, 62), rng.choice([1, 1, 2, 2, 3, 9]), rng.choice([None, -2, *[1, 2, 3, 4, 6] * 4]))
               for e in range(1, 150)]
    stocks = [(1, 1, 30), (1, 2, 25), (1, 3, 9), (2, 1, 17), (2, 2, 40), (2, 3, None)]
    shop = build_shop(spark, line_events=[line_insert(*e) for e in inserts], stocks=frame(spark, "stock_levels", stocks),
                      orders=frame(spark, "shop_orders", orders))
    result = statements.post_whole_orders(shop.orders, shop.lines, shop.products, shop.stocks, shop.order_events,
                                          shop.line_events, persist=RunOutput(spark, "whole", scratch).write)
    expected, balance = whole_orders_model(stocks, {o[0]: o[7] for o in orders}, {1, 2, 3}, inserts)
    assert outcomes_of(result["outcomes"].collect()) == expected
    assert {(r.store_id, r.product_id): r.quantity for r in result["stocks"].collect()} == {(2, 3): None, **balance}
    posted = {o for o, (_, good, _) in expected.items() if good}
    assert {r.event_id for r in result["accepted"].collect()} == {e[0] for e in inserts if e[1] in posted}


def test_refused_orders_keep_a_reason_and_give_their_units_back(spark, scratch):
    shop = build_shop(spark, line_events=[line_insert(1, 1, 1, 9), line_insert(2, 1, 3, 8), line_insert(3, 2, 1, 10),
                                          line_insert(4, 77, 1, 1), line_insert(5, 3, 8, 1, D("2.00"))])
    result = statements.post_whole_orders(shop.orders, shop.lines, shop.products, shop.stocks, shop.order_events,
                                          shop.line_events, persist=RunOutput(spark, "whole", scratch).write)
    assert outcomes_of(result["outcomes"].collect()) == {
        1: (2, False, 2), 2: (1, True, None), 3: (1, False, 5), 77: (1, False, 4)}
    short = "Insufficient stock quantity"
    assert {r.event_id: r.reason for r in result["refused"].collect()} == {
        1: short, 2: short, 4: "unknown_order", 5: "unknown_product"}


def test_a_long_chain_of_orders_takes_one_pass(spark, scratch):
    """Made-up orders that each share a scarce product with the next, so every other one is refused."""
    n = 40
    orders = [(i, 1, 1, "2016-01-01", "2016-01-02", None, 1, 1) for i in range(1, n + 1)]
    inserts = [line_insert(2 * i + step, i, i + step, 1) for i in range(1, n + 1) for step in (0, 1)]
    products = [(i, f"p{i}", 1, 1, 2016, D("1.00")) for i in range(1, n + 2)]
    shop = build_shop(spark, line_events=inserts, orders=frame(spark, "shop_orders", orders),
                      stocks=frame(spark, "stock_levels", [(1, i, 1) for i in range(1, n + 2)]))
    out, written = RunOutput(spark, "whole", scratch), []

    def persist(name, df):
        written.append(name)
        return out.write(name, df)

    result = statements.post_whole_orders(shop.orders, shop.lines, frame(spark, "catalog_products", products), shop.stocks,
                                          shop.order_events, shop.line_events, persist=persist)
    assert outcomes_of(result["outcomes"].collect()) == {
        i: (2, True, None) if i % 2 else (2, False, 2 * i) for i in range(1, n + 1)}
    assert written == ["statement_lines", "outcomes"]


def test_job_equals_sequential_replay(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    shop = load_shop(spark, folder)
    found = outcomes_of(maintenance.post_whole_orders(spark, folder, out_dir=scratch).collect())
    inserts = {tuple(r) for r in shop.line_events.where("op = 'insert'").select("event_id", "order_id", "product_id", "quantity").collect()}
    store_of = {r.order_id: r.store_id for r in order_directory(shop.orders, shop.order_events).collect()}
    expected, _ = whole_orders_model([tuple(r) for r in shop.stocks.select("store_id", "product_id", "quantity").collect()],
                                     store_of, {r.product_id for r in shop.products.collect()}, inserts)
    assert found == expected
