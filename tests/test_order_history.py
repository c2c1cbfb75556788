"""Order histories equal a plain replay of the events, one at a time."""

import os

import pytest

from velomart.operators.orders import ORDER_COLUMNS, merge_order_events
from velomart.plans import maintenance
from velomart.sources.tables import load_shop
from tests.models import parse_date


def replay(orders, events):
    """Versions by (order, number): values, start and end."""
    dated = lambda r: {c: parse_date(r[c]) if c.endswith("_date") else r[c] for c in ORDER_COLUMNS}
    current, versions, last, time = {}, {}, {}, {}

    def end(order):
        if current.pop(order, None):
            versions[order, last[order]][2] = time[order]

    def begin(order, values):
        end(order)
        current[order], last[order] = values, last.get(order, 0) + 1
        versions[order, last[order]] = [values, time.get(order), None]

    for r in orders:
        if r["order_id"] not in current:
            begin(r["order_id"], dated(r))
    for e in sorted(events, key=lambda e: e["event_id"]):
        order, old = e["order_id"], current.get(e["order_id"])
        time[order] = max(e["event_time"], time.get(order, e["event_time"]))
        if e["op"] == "insert" and old is None:
            new = dated(e)
            new["shipped_date"] = {1: None, 2: None, 3: None, 4: new["required_date"]}.get(new["order_status"], new["shipped_date"])
            begin(order, new)
        elif e["op"] == "update" and old is not None:
            new = {**old, "shipped_date": parse_date(e["shipped_date"])}
            if new["shipped_date"] and not old["shipped_date"] and old["order_status"] not in (3, None):
                new["order_status"] = 4
            if new != old:
                begin(order, new)
        elif e["op"] == "delete":
            end(order)
    return {(*k, *values.values(), start, stop) for k, (values, start, stop) in versions.items()}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_history_equals_replay(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    shop = load_shop(spark, folder)
    history = maintenance.order_history_load(spark, folder)
    events = {r["event_id"]: r for r in shop.order_events.collect()}.values()
    found = [(r["order_id"], r["version"], *[r[c] for c in ORDER_COLUMNS], r["valid_from"], r["valid_to"]) for r in history.collect()]
    expected = replay(shop.orders.collect(), events)
    assert len(found) == len(expected) and set(found) == expected
    assert max(row[1] for row in found) > 1
    merged, _ = merge_order_events(shop.orders, shop.order_events)
    assert {row[2:-2] for row in found if row[-1] is None} == {tuple(r[c] for c in ORDER_COLUMNS) for r in merged.collect()}
