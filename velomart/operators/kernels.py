"""Python code that runs inside Spark tasks.

These functions are shipped to the executors by value, so a job runs even
where the executors' Python path does not hold this package. They work on
one partition's Arrow batches or one group's pandas frames at a time.
"""

from __future__ import annotations

import bisect
import sys
from collections import deque
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def walk_stock_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold the sorted events of each key and segment; state is the current balance.

    Rows arrive sorted by ``store_id, product_id, segment, event_id``; a new
    (key, segment) starts from its row's ``opening``.
    """
    key = None
    balance = None
    pending: dict[int, int] = {}
    for batch in batches:
        cols = batch.to_pydict()
        n = batch.num_rows
        acc, removed_out, after = [None] * n, [None] * n, [None] * n
        stores, products, segments, ops = cols["store_id"], cols["product_id"], cols["segment"], cols["op"]
        qty, opening, events = cols["quantity"], cols["opening"], cols["event_id"]
        stored_removed, next_delete = cols["stored_removed"], cols["next_delete"]
        for i in range(n):
            k = (stores[i], products[i], segments[i])
            if k != key:
                key, balance, pending = k, opening[i], {}
            q = qty[i]
            if ops[i] == "insert":
                ok = balance is not None and q is not None and balance >= q
                if ok:
                    balance -= q
                    nd = next_delete[i]
                    if nd is not None:
                        pending[nd] = pending.get(nd, 0) + 1
                acc[i] = ok
            else:
                removed = (stored_removed[i] or 0) + pending.pop(events[i], 0)
                if balance is not None and q is not None:
                    balance += removed * q
                removed_out[i] = removed
            after[i] = balance
        yield pa.RecordBatch.from_pydict(
            {"store_id": stores, "product_id": products, "event_id": events, "accepted": acc,
             "lines_removed": removed_out, "balance_after": after},
            schema=pa.schema([("store_id", pa.int64()), ("product_id", pa.int64()), ("event_id", pa.int64()),
                              ("accepted", pa.bool_()), ("lines_removed", pa.int64()), ("balance_after", pa.int32())]),
        )


def settle_stock_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fold sorted events like ``walk_stock_keys`` and return them whole, their verdicts beside their own columns."""
    fold_only = ("segment", "opening", "stored_removed", "next_delete")
    walked = deque()

    def folded():
        for batch in batches:
            walked.append(batch)
            yield batch.select(["store_id", "product_id", "event_id", "op", "quantity", *fold_only])

    for verdicts in walk_stock_keys(folded()):
        events = walked.popleft()
        own = [name for name in events.schema.names if name not in fold_only]
        found = ["accepted", "lines_removed", "balance_after"]
        yield pa.RecordBatch.from_arrays([*map(events.column, own), *map(verdicts.column, found)], [*own, *found])


def tabulate_segment(pdf):
    """End balance of one segment of a key's events for every start balance it may have.

    ``pdf`` holds one (store, product, segment) group: ``event_id, op, quantity,
    stored_removed, next_delete`` (an insert's own id if no delete of the segment
    removes its line) and the bounds of starts, ``lowest`` to ``highest``. Starts that see
    the same inserts served differ from their ends by one number, so the effect is a list
    of ranges of starts, ``first`` their lowest, each with the ``change`` of its balances.
    An insert splits a range where it begins to be served, however many units it asks for.
    """
    import numpy as np
    import pandas as pd

    ordered = pdf.sort_values("event_id", kind="stable")
    row = ordered.iloc[0]
    first, change, end = np.array([int(row["lowest"])]), np.zeros(1, dtype=np.int64), int(row["highest"]) + 1
    accepted = {}
    for event, op, q, stored, delete in zip(*(ordered[c].tolist() for c in (
            "event_id", "op", "quantity", "stored_removed", "next_delete")), strict=True):
        if q is None or q != q:
            continue
        if op == "insert":
            needed = int(q) - change
            split = np.flatnonzero((needed > first) & (needed < np.append(first[1:], end)))
            if len(split):
                accepted = {d: np.insert(n, split + 1, n[split]) for d, n in accepted.items()}
                first, change = np.insert(first, split + 1, needed[split]), np.insert(change, split + 1, change[split])
            served = first + change >= int(q)
            change = np.where(served, change - int(q), change)
            if delete != event:
                accepted[delete] = accepted.get(delete, 0) + served.astype(np.int64)
        else:
            change = change + (int(stored) + accepted.pop(event, 0)) * int(q)
        same = np.ones(len(first), dtype=bool)
        for values in (change, *accepted.values()):
            same[1:] &= values[1:] == values[:-1]
        if same[1:].any():
            keep = np.flatnonzero(np.append(True, ~same[1:]))
            first, change = first[keep], change[keep]
            accepted = {d: n[keep] for d, n in accepted.items()}
    return pd.DataFrame({
        "store_id": [int(row["store_id"])], "product_id": [int(row["product_id"])], "segment": [int(row["segment"])],
        "first": [first.tolist()], "change": [change.tolist()],
    })


def compose_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Start balance of every segment from the key's opening and the segment tables.

    Rows arrive sorted by ``store_id, product_id, segment``; each segment
    starts where the ranges of the one before lead from its start.
    """
    key = None
    current = None
    for batch in batches:
        cols = batch.to_pydict()
        starts = []
        for i in range(batch.num_rows):
            k = (cols["store_id"][i], cols["product_id"][i])
            if k != key:
                key, current = k, cols["opening"][i]
            starts.append(current)
            current += cols["change"][i][max(0, bisect.bisect_right(cols["first"][i], current) - 1)]
        yield pa.RecordBatch.from_pydict(
            {"store_id": cols["store_id"], "product_id": cols["product_id"],
             "segment": cols["segment"], "start": starts},
            schema=pa.schema([("store_id", pa.int64()), ("product_id", pa.int64()),
                              ("segment", pa.int64()), ("start", pa.int64())]),
        )


def walk_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Post each store's orders one after another; state is the store's balances.

    Rows are an order's claims on stock keys: ``store_id, statement, order_id, product_id, units,
    most, opening, sound``, sorted by the first two. An order posts if it is sound and each key has
    at least the ``most`` units that it needs at a time; then it takes its ``units``. Returns the
    units ``available`` to each claim when its order's turn comes.
    """
    rows = chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)

    def walked():
        store, balances = None, {}
        for (own, _), claims in groupby(rows, key=itemgetter(0, 1)):
            if own != store:
                store, balances = own, {}
            claims = list(claims)
            found = [balances.get(product, opening) for _, _, _, product, _, _, opening, _ in claims]
            if all(claim[7] and left >= claim[5] for claim, left in zip(claims, found, strict=True)):
                balances.update((claim[3], left - claim[4]) for claim, left in zip(claims, found, strict=True))
            yield from ((claim[2], claim[3], left) for claim, left in zip(claims, found, strict=True))

    verdicts = walked()
    while part := list(islice(verdicts, 10_000)):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, pa.int64()) for column in zip(*part, strict=True)], ["order_id", "product_id", "available"])
