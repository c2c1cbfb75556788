"""Generated event sequences: the Spark jobs equal the sequential models."""

import datetime as dt
import random
from decimal import Decimal as D

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from velomart.operators import orders as order_rules
from velomart.operators import stock
from velomart.operators.kernels import walk_stock_keys
from velomart.sources.tables import SCHEMAS, Shop
from tests.models import line_events_model, order_events_model

T0 = dt.datetime(2019, 1, 1)
PRICES = [D("1.00"), D("2.50")]

quantity = st.one_of(st.none(), st.integers(min_value=-3, max_value=8))
line_event = st.tuples(
    st.sampled_from(["insert", "insert", "delete"]),
    st.sampled_from([1, 2, 3, 99]),
    st.sampled_from([1, 2]),
    quantity,
    st.sampled_from(PRICES),
)
stock_row = st.tuples(st.sampled_from([1, 2]), st.sampled_from([1, 2]), st.one_of(st.none(), st.integers(0, 12)))


def _events(raw):
    return [(i + 1, op, o, p, q, price, D("0.00")) for i, (op, o, p, q, price) in enumerate(raw)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["insert", "delete"]), st.sampled_from([1, 2]),
                          st.one_of(st.none(), st.integers(-2, 6)), st.integers(0, 3)), max_size=30),
       st.one_of(st.none(), st.integers(0, 10)))
def test_fold_kernel_matches_model(raw, opening):
    """The in-task fold, fed one key's sorted events, equals the sequential model."""
    events = [(i + 1, op, 1, product, q, PRICES[0], D("0.00")) for i, (op, product, q, _) in enumerate(raw)]
    events = [e for e in events if e[3] == 1]
    stored = [(1, 1, 2, PRICES[0], D("0.00"))]
    stocks = [] if opening is None else [(1, 1, opening)]
    _, expected, _ = line_events_model(stocks, stored, {1: 1}, events)
    first_delete, stored_removed, next_delete = set(), [], []
    for i, (event_id, op, o, p, q, price, disc) in enumerate(events):
        identity = (o, p, q, price, disc)
        if op == "delete":
            first = q is not None and identity not in first_delete
            first_delete.add(identity)
            stored_removed.append(1 if first and identity == stored[0] else 0)
            next_delete.append(None)
        else:
            later = [e[0] for e in events[i + 1:] if e[1] == "delete" and e[2:] == events[i][2:] and q is not None]
            stored_removed.append(None)
            next_delete.append(later[0] if later else None)
    batch = pa.RecordBatch.from_pydict({
        "store_id": [1] * len(events), "product_id": [1] * len(events), "segment": [0] * len(events),
        "event_id": [e[0] for e in events], "op": [e[1] for e in events], "quantity": [e[4] for e in events],
        "opening": [opening] * len(events), "stored_removed": stored_removed, "next_delete": next_delete,
    })
    got = {}
    for out in walk_stock_keys(iter([batch.slice(0, len(events) // 2), batch.slice(len(events) // 2)])):
        d = out.to_pydict()
        for j in range(out.num_rows):
            got[d["event_id"][j]] = (d["accepted"][j], d["lines_removed"][j], d["balance_after"][j])
    assert got == expected


def _shop(spark, stocks, line_events, orders, order_events=()):
    empty = lambda name: spark.createDataFrame([], SCHEMAS[name])
    return Shop(
        stores=empty("shop_stores"), staff=empty("shop_staff"), categories=empty("product_categories"),
        brands=empty("product_brands"), products=empty("catalog_products"),
        stocks=spark.createDataFrame(stocks, SCHEMAS["stock_levels"]),
        customers=empty("shop_customers"),
        orders=spark.createDataFrame(orders, SCHEMAS["shop_orders"]),
        lines=spark.createDataFrame([(1, 1, 2, PRICES[0], D("0.00")), (2, 2, 1, PRICES[1], D("0.00"))],
                                    SCHEMAS["order_lines"]),
        order_events=spark.createDataFrame(list(order_events), SCHEMAS["order_events"]),
        line_events=spark.createDataFrame([(e[0], T0, *e[1:]) for e in line_events], SCHEMAS["line_events"]),
        customer_deletions=empty("customer_deletions"),
    )


ORDERS = [(1, 1, 1, "2016-01-01", "2016-01-02", None, 1, 1), (2, 1, 4, "2016-01-01", "2016-01-02", "2016-01-02", 1, 2),
          (3, 2, 3, "2016-01-01", "2016-01-02", None, 1, 1), (3, 2, 3, "2016-01-01", "2016-01-02", None, 1, 1)]


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(line_event, max_size=25), st.lists(stock_row, max_size=5))
def test_line_events_job_matches_model(spark, raw, stocks):
    events = _events(raw)
    shop = _shop(spark, stocks, events, ORDERS)
    result = stock.apply_line_events(shop.lines, shop.orders, shop.order_events, shop.stocks, shop.line_events)
    stored = [(1, 1, 2, PRICES[0], D("0.00")), (2, 2, 1, PRICES[1], D("0.00"))]
    balance, _, present = line_events_model(stocks, stored, {1: 1, 2: 2, 3: 1}, events)
    expected = sorted(((s, p, balance.get((s, p), q)) for s, p, q in stocks), key=repr)
    got = sorted(((r.store_id, r.product_id, r.quantity) for r in result["stocks"].collect()), key=repr)
    assert got == expected
    lines = sorted(((r.order_id, r.product_id, r.quantity, r.list_price, r.discount) for r in result["lines"].collect()), key=repr)
    assert lines == sorted(present.elements(), key=repr)


order_event = st.tuples(
    st.sampled_from(["insert", "update", "update", "delete"]),
    st.sampled_from([1, 2, 3, 7]),
    st.one_of(st.none(), st.sampled_from([1, 2, 3, 4, 5])),
    st.one_of(st.none(), st.sampled_from(["2016-02-01", "2016-2-3", "bad", ""])),
)


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(order_event, max_size=20))
def test_order_merge_matches_model(spark, raw):
    events = [(i + 1, T0, op, o, 5, s, "2016-01-05", "2016-01-06", shipped, 1, 2)
              for i, (op, o, s, shipped) in enumerate(raw)]
    shop = _shop(spark, [], [], ORDERS, events)
    merged, _ = order_rules.merge_order_events(shop.orders, shop.order_events)
    stored = {o[0]: {"order_status": o[2], "shipped_date": None if o[5] is None else dt.date(2016, 1, 2), "store_id": o[7]}
              for o in ORDERS}
    cols = ["event_id", "event_time", "op", "order_id", "customer_id", "order_status", "order_date",
            "required_date", "shipped_date", "staff_id", "store_id"]
    model = order_events_model(stored, [dict(zip(cols, e)) for e in events])
    got = {r.order_id: (r.order_status, r.shipped_date) for r in merged.collect()}
    assert got == {k: (v["order_status"], v["shipped_date"]) for k, v in model.items()}


insert_only = st.tuples(st.sampled_from([1, 2, 3]), st.sampled_from([1, 2]),
                        st.one_of(st.none(), st.integers(min_value=-2, max_value=7)))


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(insert_only, min_size=1, max_size=40), st.lists(stock_row, max_size=5))
def test_segmented_keys_match_model(spark, raw, stocks):
    """Keys folded in parallel segments give the sequential verdicts."""
    events = [(i + 1, "insert", o, p, q, PRICES[0], D("0.00")) for i, (o, p, q) in enumerate(raw)]
    shop = _shop(spark, stocks, events, ORDERS)
    got = {r.event_id: (r.accepted, None, r.stock_after) for r in
           stock.allocate_stock(shop.stocks, shop.orders, shop.order_events, shop.line_events, segment_events=3).collect()}
    _, expected, _ = line_events_model(stocks, [], {1: 1, 2: 2, 3: 1}, events)
    assert got == expected


def test_whole_keys_are_folded_in_one_pass(spark, monkeypatch):
    """Made-up inserts and deletes that decide each other need no written steps in between."""
    monkeypatch.delattr(stock, "write_step")
    rng = random.Random(5)
    events = _events([(rng.choice(["insert", "insert", "delete"]), rng.choice([1, 3]), 1, rng.choice([1, 2, 3]), PRICES[0])
                      for _ in range(200)])
    shop = _shop(spark, [(1, 1, 9)], events, ORDERS)
    keyed = stock.keyed_line_events(shop.order_events, shop.orders, shop.line_events, ops=("insert", "delete"))
    got = {r.event_id: (r.accepted, r.lines_removed, r.balance_after) for r in stock.allocate(keyed, shop.stocks, shop.lines).collect()}
    stored = [(1, 1, 2, PRICES[0], D("0.00")), (2, 2, 1, PRICES[1], D("0.00"))]
    _, expected, _ = line_events_model([(1, 1, 9)], stored, {1: 1, 2: 2, 3: 1}, events)
    assert got == expected


@pytest.mark.parametrize("opening, segment_events", [(3, 4), (25, 7), (10_000, 40), (-2, 5), (1_500_000_000, 20)])
def test_hot_key_with_deletes_is_folded_in_segments(spark, opening, segment_events):
    """Deletes remove lines that earlier segments accepted, whatever those segments started with.

    Where the stock is large, some lines ask for 100 million units; memory must not follow them.
    """
    rng = random.Random(opening)
    most = 100_000_000 if opening > 1_000_000 else 5
    raw = [(rng.choice(["insert", "insert", "delete"]), rng.choice([1, 3, 99]), rng.choice([1, 1, 1, 2]),
            rng.choice([None, -2, 1, 2, 3, most]), PRICES[0]) for _ in range(240)]
    events, stocks = _events(raw), [(1, 1, opening), (1, 2, 4), (2, 1, None)]
    shop = _shop(spark, stocks, events, ORDERS)
    keyed = stock.keyed_line_events(shop.order_events, shop.orders, shop.line_events, ops=("insert", "delete"))
    got = {r.event_id: (r.accepted, r.lines_removed, r.balance_after)
           for r in stock.allocate(keyed, shop.stocks, shop.lines, segment_events=segment_events).collect()}
    stored = [(1, 1, 2, PRICES[0], D("0.00")), (2, 2, 1, PRICES[1], D("0.00"))]
    _, expected, _ = line_events_model(stocks, stored, {1: 1, 2: 2, 3: 1}, events)
    assert got == expected


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(order_event, max_size=20))
def test_order_updates_match_model(spark, raw):
    """Ship-date updates alone, applied in order, equal the sequential model."""
    events = [(i + 1, T0, op, o, 5, s, "2016-01-05", "2016-01-06", shipped, 1, 2)
              for i, (op, o, s, shipped) in enumerate(raw)]
    shop = _shop(spark, [], [], ORDERS, events)
    got = {r.order_id: (r.order_status, r.shipped_date)
           for r in order_rules.apply_order_updates(shop.orders, shop.order_events).collect()}
    stored = {o[0]: {"order_status": o[2], "shipped_date": None if o[5] is None else dt.date(2016, 1, 2), "store_id": o[7]}
              for o in ORDERS}
    cols = ["event_id", "event_time", "op", "order_id", "customer_id", "order_status", "order_date",
            "required_date", "shipped_date", "staff_id", "store_id"]
    updates = [dict(zip(cols, e)) for e in events if e[2] == "update"]
    model = order_events_model(stored, updates, apply_deletes=False)
    assert got == {k: (v["order_status"], v["shipped_date"]) for k, v in model.items()}
