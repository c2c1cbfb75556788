"""Plain sequential models of the stock and order rules, one event at a time."""

import datetime as dt
import re
from collections import Counter
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal


def parse_date(text):
    if text is None:
        return None
    t = text.strip()
    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", t):
        return None
    y, m, d = map(int, t.split("-"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def line_events_model(stock_rows, stored_lines, store_of, events):
    """Final balances and verdicts applying line inserts and deletes in order."""
    rows = {}
    for store, product, quantity in stock_rows:
        rows.setdefault((store, product), []).append(quantity)
    balance = {k: v[0] for k, v in rows.items() if len(v) == 1 and v[0] is not None}
    present = Counter(stored_lines)
    verdicts = {}
    for event_id, op, order_id, product_id, quantity, price, discount in sorted(events):
        key = (store_of.get(order_id), product_id)
        identity = (order_id, product_id, quantity, price, discount)
        if op == "insert":
            ok = key in balance and quantity is not None and balance[key] >= quantity
            if ok:
                balance[key] -= quantity
                present[identity] += 1
            verdicts[event_id] = (ok, None, balance.get(key))
        else:
            removed = 0 if None in identity else present.pop(identity, 0)
            if key in balance and quantity is not None:
                balance[key] += removed * quantity
            verdicts[event_id] = (None, removed, balance.get(key))
    return balance, verdicts, present


def whole_orders_model(stock_rows, store_of, products, inserts):
    """Per order: new lines, whether all were posted, and the first that failed; and the balances left."""
    rows, statements = {}, {}
    for store, product, quantity in stock_rows:
        rows.setdefault((store, product), []).append(quantity)
    balance = {k: v[0] for k, v in rows.items() if len(v) == 1 and v[0] is not None}
    for event_id, order_id, product, quantity in sorted(inserts):
        statements.setdefault(order_id, []).append((event_id, product, quantity))
    outcomes = {}
    for order_id, lines in sorted(statements.items(), key=lambda s: s[1][-1][0]):
        before, failed = dict(balance), None
        for event_id, product, quantity in lines:
            key = (store_of.get(order_id), product)
            if (order_id not in store_of or product not in products or quantity is None
                    or key not in balance or balance[key] < quantity):
                balance, failed = before, event_id
                break
            balance[key] -= quantity
        outcomes[order_id] = (len(lines), failed is None, failed)
    return outcomes, balance


def order_events_model(stored, events, apply_deletes=True):
    """Orders after applying order events in ``event_id`` order."""
    state = {k: dict(v) for k, v in stored.items()}
    for e in sorted(events, key=lambda e: e["event_id"]):
        oid = e["order_id"]
        if e["op"] == "insert":
            if oid in state:
                continue
            status, required = e["order_status"], parse_date(e["required_date"])
            shipped = None if status in (1, 2, 3) else (required if status == 4 else parse_date(e["shipped_date"]))
            state[oid] = {"order_status": status, "shipped_date": shipped, "store_id": e["store_id"]}
        elif e["op"] == "update":
            if oid not in state:
                continue
            row, new = state[oid], parse_date(e["shipped_date"])
            if new is not None and row["shipped_date"] is None and row["order_status"] not in (None, 3):
                row["order_status"] = 4
            row["shipped_date"] = new
        elif e["op"] == "delete" and apply_deletes:
            state.pop(oid, None)
    return state


def refreshed_values_model(stock_rows, stored_lines, directory, events):
    """Order totals and customer points that accepted inserts leave, replayed one event at a time.

    ``directory`` maps an order to its store and customer. Each accepted insert
    recomputes its order and its customer from the lines of that moment.
    """
    rows = {}
    for store, product, quantity in stock_rows:
        rows.setdefault((store, product), []).append(quantity)
    balance = {k: v[0] for k, v in rows.items() if len(v) == 1 and v[0] is not None}
    lines_of, orders_of = {}, {}
    for line in stored_lines:
        lines_of.setdefault(line[0], []).append(line)
    for order_id, (_, customer) in directory.items():
        orders_of.setdefault(customer, []).append(order_id)

    def spend(order_id):
        amounts = [q * p * (1 - d) for _, _, q, p, d in lines_of.get(order_id, []) if None not in (q, p, d)]
        return sum(amounts) if amounts else None

    totals, points = {}, {}
    for _, op, *line in sorted(events, key=lambda e: e[0]):
        line = tuple(line)
        order_id, product, quantity = line[:3]
        store, customer = directory.get(order_id, (None, None))
        key = (store, product)
        if op == "delete":
            if None not in line:
                current = lines_of.get(order_id, [])
                removed = current.count(line)
                lines_of[order_id] = [x for x in current if x != line]
                if key in balance:
                    balance[key] += removed * quantity
        elif key in balance and quantity is not None and balance[key] >= quantity:
            balance[key] -= quantity
            lines_of.setdefault(order_id, []).append(line)
            total = spend(order_id)
            totals[order_id] = None if total is None else total.quantize(Decimal("0.01"), ROUND_HALF_UP)
            spends = [s for s in map(spend, orders_of[customer]) if s is not None]
            points[customer] = None if not spends else (sum(spends) / 10).quantize(
                Decimal("0.01"), ROUND_HALF_UP).quantize(Decimal("1"), ROUND_HALF_EVEN)
    return totals, points


def nightly_close_model(tables):
    """Orders with totals, lines and stock after the three feeds, applied one event at a time.

    ``tables`` holds lists of row dicts by table name, each event once.
    """
    orders = {r["order_id"]: {**r, "shipped_date": parse_date(r["shipped_date"])} for r in tables["shop_orders"]}
    lines = [tuple(r.values()) for r in tables["order_lines"]]
    stock = {}
    for r in tables["stock_levels"]:
        stock.setdefault((r["store_id"], r["product_id"]), []).append(r["quantity"])

    def give_back(store, removed):
        for line in removed:
            rows = stock.get((store, line[1]), [])
            stock[(store, line[1])] = [None if None in (q, line[2]) else q + line[2] for q in rows]

    def remove_order(order_id):
        gone = [x for x in lines if x[0] == order_id]
        lines[:] = [x for x in lines if x[0] != order_id]
        give_back(orders.pop(order_id)["store_id"], gone)

    for e in sorted(tables["order_events"], key=lambda e: e["event_id"]):
        if e["op"] == "delete" and e["order_id"] in orders:
            remove_order(e["order_id"])
        elif e["op"] != "delete":
            after = order_events_model({k: orders[k] for k in [e["order_id"]] if k in orders}, [e])
            for k, v in after.items():
                orders[k] = {"customer_id": e["customer_id"], **v}
    for e in sorted(tables["line_events"], key=lambda e: e["event_id"]):
        line = tuple(e[c] for c in ("order_id", "product_id", "quantity", "list_price", "discount"))
        store = orders.get(line[0], {}).get("store_id")
        rows = stock.get((store, line[1]), [])
        if e["op"] == "delete":
            gone = [x for x in lines if x == line and None not in line]
            if gone:
                lines = [x for x in lines if x != line]
                give_back(store, gone)
        elif len(rows) == 1 and None not in (rows[0], line[2]) and rows[0] >= line[2]:
            rows[0] -= line[2]
            lines.append(line)
    customers = {r["customer_id"] for r in tables["shop_customers"]}
    doomed = {e["customer_id"] for e in tables["customer_deletions"]} & customers
    for order_id in [k for k, v in orders.items() if v["customer_id"] in doomed]:
        remove_order(order_id)
    amounts = {}
    for order_id, _, q, p, d in lines:
        amounts.setdefault(order_id, []).append(None if None in (q, p, d) else q * p * (1 - d))
    totals = {}
    for order_id in orders:
        known = [a for a in amounts.get(order_id, [Decimal(0)]) if a is not None]
        totals[order_id] = sum(known).quantize(Decimal("0.01"), ROUND_HALF_UP) if known else None
    rows = {(k, v["order_status"], v["shipped_date"], v["store_id"], totals[k]) for k, v in orders.items()}
    return rows, lines, [(*k, q) for k, qs in stock.items() for q in qs]
