"""The prefix trie of conversations: every distinct beginning, with totals of what grows from it.

Conversations that start with the same turns share nodes. A node is known by its depth and a
128-bit hash of its turns, so the trie is an ordinary table, and members are counted by grouping.

Totals over whole subtrees (leaves, saved tokens) are computed by time-forward processing.
Conversations are dealt to shards; a shard holds the nodes on their paths, sorted by
descending depth. Each node sends its total up to its parent through a priority queue, in
which the messages wait in the order in which the nodes are read, and which spills to the
shared folder. What a node adds is counted in one shard only, that of its smallest member, so
the total of a node that lies in several shards is the sum of its totals there. A conversation
too long for one shard is cut; totals that find no parent in their shard are handed to all
nodes above them afterwards.
"""

from __future__ import annotations

import hashlib
import heapq
import uuid
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from velomart.llm.words import mix
from velomart.llm.warc import open_folder
from velomart.session import run_dir, write_step

#: Messages that a queue holds in memory, and reads from a file at a time.
HELD = 200_000
READ = 8_192

#: Neighbouring conversation ids that are written as one text before hashing.
ID_BITS = 16

NODE = ["depth", "a", "b"]
_BASE = 0xD6E8FEB86659FD93


def _power(places: np.ndarray) -> np.ndarray:
    """``_BASE`` to the power of each place, modulo 2**64."""
    out, factor = np.ones(len(places), dtype=np.uint64), _BASE
    for bit in range(int(places.max(initial=0)).bit_length()):
        out *= np.where(places >> bit & 1 == 1, np.uint64(factor), np.uint64(1))
        factor = factor * factor % (1 << 64)
    return out


def _running(values: int):
    """Rows sorted by their first column, with the row's place among those of equal key and hashes of the values so far."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, key, done, held = TaskContext.get().partitionId(), None, 0, [np.uint64(0)] * values
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            size = np.diff(np.r_[first, len(keys)])
            place = np.arange(len(keys)) - np.repeat(first, size)
            if keys[0] == key:
                place[:size[0]] += done
            columns = []
            for i in range(values):
                sums = np.r_[np.uint64(0), np.cumsum(mix(batch.column(1 + i).to_numpy().view(np.uint64)) * _power(place))]
                start = np.repeat(-sums[first], size)
                if keys[0] == key:
                    start[:size[0]] += held[i]
                columns += [sums[:-1] + start, sums[1:] + start]
                held[i] = columns[-1][-1]
            key, done = keys[-1], place[-1] + 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(keys), part)), pa.array(place), *[pa.array(c.view(np.int64)) for c in columns]],
                [*batch.schema.names, "part", "place", *[f"{side}_{i}" for i in range(values) for side in ("before", "after")]])
    return run


def _joined(carried, values: int):
    """Complete places and hashes of keys that began in an earlier partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = batch.num_columns - 2 - 2 * values
            keys, parts = batch.column(0).to_numpy(), batch.column(width).to_numpy()
            columns = [c.to_numpy().copy() for c in batch.columns[width + 1:]]
            for part in np.unique(parts):
                key, done, held = carried.value.get(int(part), (None, 0, []))
                at = np.flatnonzero((parts == part) & (keys == key)) if done else []
                if len(at):
                    columns[0][at] += done
                    factor = np.uint64(pow(_BASE, done, 1 << 64))
                    for i, column in enumerate(columns[1:]):
                        whole = column.view(np.uint64)
                        whole[at] = whole[at] * factor + np.uint64(held[i // 2])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:width], *[pa.array(c) for c in columns]],
                [*batch.schema.names[:width], *batch.schema.names[width + 1:]])
    return run


def in_order(rows: DataFrame, key: str, order: list, columns: list[str], values: list[str] | None = None) -> DataFrame:
    """``columns`` of each row, and ``place``, its number (from 0) among the rows of its ``key``, a long, in the given order.

    For the i-th of ``values`` (longs), ``before_i`` and ``after_i`` are hashes of the
    sequence of values of the key up to this row, without and with it. A key may have any
    share of all rows: its rows are spread over several tasks, and only one summary per task passes the driver.
    """
    values = values or []
    picked = rows.repartitionByRange(key, *order).sortWithinPartitions(key, *order).select(key, *values, *columns)
    added = [f"{side}_{i}" for i in range(len(values)) for side in ("before", "after")]
    fields = [StructField(n, LongType()) for n in ("place", *added)]
    local = write_step(
        picked.mapInArrow(_running(len(values)), StructType([*picked.schema, StructField("part", LongType()), *fields])),
        run_dir(rows.sparkSession, "in-order"), "local")
    last = F.max(F.struct(key, "place", *added[1::2])).alias("last")
    carried, before = {}, (None, 0, [])
    for part, (own, place, *sums) in local.groupBy("part").agg(last).orderBy("part").collect():
        carried[part] = before
        done, held = (before[1], before[2]) if own == before[0] else (0, [0] * len(values))
        before = own, done + place + 1, [(h + pow(_BASE, done, 1 << 64) * s) % (1 << 64) for h, s in zip(held, sums, strict=True)]
    shared = rows.sparkSession.sparkContext.broadcast(carried)
    return local.mapInArrow(_joined(shared, len(values)), StructType([*picked.schema, *fields])).select(key, *columns, "place", *added)


class SpillingQueue:
    """A priority queue of equally long tuples of whole numbers; above ``held`` items, they wait in sorted files."""

    def __init__(self, folder: str, width: int, held: int = HELD):
        self.folder, self.width, self.held = folder, width, held
        self.heap, self.runs = [], []

    def __len__(self) -> int:
        return len(self.heap) + len(self.runs)

    def push(self, item: tuple) -> None:
        if len(self.heap) >= self.held:
            self._spill()
        heapq.heappush(self.heap, item)

    def first(self) -> tuple:
        return min(x[0] if x is self.heap else x[0][0] for x in (self.heap, self.runs) if x)

    def pop(self) -> tuple:
        if self.heap and (not self.runs or self.heap[0] <= self.runs[0][0]):
            return heapq.heappop(self.heap)
        item, number, run = self.runs[0]
        after = next(run, None)
        if after is None:
            heapq.heappop(self.runs)
        else:
            heapq.heapreplace(self.runs, (after, number, run))
        return item

    def _spill(self) -> None:
        system, path = open_folder(self.folder)
        system.create_dir(path, recursive=True)
        name = f"{path}/{uuid.uuid4().hex}"
        with system.open_output_stream(name, compression=None) as out:
            out.write(np.array(sorted(self.heap), dtype=np.int64).tobytes())
        run = self._read(system, name)
        heapq.heappush(self.runs, (next(run), id(run), run))
        self.heap = []

    def _read(self, system, name: str) -> Iterator[tuple]:
        with system.open_input_stream(name, compression=None) as file:
            while data := file.read(READ * self.width * 8):
                yield from map(tuple, np.frombuffer(data, np.int64).reshape(-1, self.width).tolist())


def _subtree_totals(folder: str, held: int):
    """Totals of the nodes of a shard, read by descending depth. Rows with a conversation are totals that found no parent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue, out = SpillingQueue(folder, 6, held), []
        names = [*NODE, "leaves", "saved", "conv"]
        schema = pa.schema([(n, pa.int64()) for n in names])
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for (level, a, b), own in groupby(rows, lambda row: row[:3]):
            leaves = saved = 0
            for *_, up_a, up_b, more, tokens, conv in own:
                leaves, saved = leaves + more, saved + tokens
            while queue and queue.first()[:3] <= (level, a, b):
                *node, more, tokens, sender = queue.pop()
                if node == [level, a, b]:
                    leaves, saved = leaves + more, saved + tokens
                else:
                    out.append((-node[0], node[1], node[2], more, tokens, sender))
            out.append((-level, a, b, leaves, saved, None))
            if level:
                queue.push((level + 1, up_a, up_b, leaves, saved, conv))
            if len(out) >= READ:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], schema=schema)
                out = []
        while queue:
            level, *rest = queue.pop()
            out.append((-level, *rest))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out, strict=True)], schema=schema)
    return run


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts, joined by commas, from rows sorted by node."""
    node, digest = None, None
    for batch in batches:
        out = []
        for *own, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != node:
                if node:
                    out.append((*node, digest.hexdigest()))
                node, digest = own, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], [*NODE, "ends_sha256"])
    if node:
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*node, digest.hexdigest())], [*NODE, "ends_sha256"])


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Nodes with ``parent_conv_id``. Parents of more than a thousandth of all nodes, a thousand at most, are broadcast."""
    child = [F.col("depth") - 1 == F.col("up_depth"), F.col("up_a") == F.col("parent_a"), F.col("up_b") == F.col("parent_b")]
    parents = nodes.where("n_children > 0").select(
        F.col("depth").alias("up_depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
        F.col("conv_id").alias("parent_conv_id"), (F.col("n_children") * 1000 > nodes.count()).alias("common"))
    drop = ["up_depth", "parent_a", "parent_b", "common"]
    near = nodes.join(F.broadcast(parents.where("common")), child, "left")
    found = near.where("common OR depth = 0").drop(*drop)
    others = near.where("common IS NULL AND depth > 0").drop(*drop, "parent_conv_id")
    return found.unionByName(others.join(parents.where("NOT common"), child).drop(*drop))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn",
                      role_col: str = "role", text_col: str = "text", held: int = HELD) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    Turns are ordered by ``turn_col`` (null first), then role and text; repeated rows are
    turns of their own. Null roles and texts count as empty, rows without a
    conversation id are left out. ``conversations`` may name conversations without turns.

    Returns ``conv_id`` (the smallest of the conversations that start so, the members), ``depth``
    (turns), ``parent_conv_id`` (of the beginning one turn shorter; null at the root), ``n_convs``
    (members), ``n_children`` (beginnings one turn longer), ``n_leaves`` (beginnings in the
    subtree that none continues), ``saved_tokens`` (bytes of last turns that members share
    instead of repeating them, summed over the subtree) and ``ends_sha256`` (a digest of the ids
    of the members that end here, ascending and joined by commas). Without conversations, there are no rows.
    """
    folder = run_dir(turns.sparkSession, "conversation-trie")
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"),
    ).withColumns({
        "x": F.xxhash64("role", "text"), "y": F.xxhash64("text", F.lit(1), "role"), "bytes": F.octet_length("text").cast("long")})
    placed = in_order(rows, "conv", ["turn", "role", "text"], ["bytes"], ["x", "y"]).select(
        "conv", (F.col("place") + 1).alias("depth"), F.col("after_0").alias("a"), F.col("after_1").alias("b"),
        F.col("before_0").alias("up_a"), F.col("before_1").alias("up_b"), "bytes")
    ids = rows.select("conv")
    if conversations is not None:
        ids = ids.union(conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long")))
    zero = F.lit(0).cast("long")
    paths = write_step(placed.union(ids.distinct().select("conv", *[zero] * 6)), folder, "paths")

    nodes = write_step(paths.groupBy(*NODE).agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"),
        ((F.count("*") - 1) * F.min("bytes")).alias("saved")), folder, "nodes")
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = write_step(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), folder, "families")

    added = nodes.select(F.col("conv_id").alias("conv"), "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), "saved")
    shards = (
        paths.join(added, ["conv", "depth"], "left").fillna(0, ["leaves", "saved"])
        .repartitionByRange("conv", "depth").select((-F.col("depth")).alias("level"), "a", "b", "up_a", "up_b", "leaves", "saved", "conv")
        .sortWithinPartitions("level", "a", "b")
    )
    sent = write_step(shards.mapInArrow(
        _subtree_totals(f"{folder}/queues", held), "depth long, a long, b long, leaves long, saved long, conv long"), folder, "totals")
    cut = sent.where("conv IS NOT NULL").select("conv", F.col("depth").alias("below"), "leaves", "saved")
    above = paths.join(F.broadcast(cut), "conv").where("depth <= below").select(*NODE, "leaves", "saved")
    totals = sent.where("conv IS NULL").select(*NODE, "leaves", "saved").union(above).groupBy(*NODE).agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    ends = paths.groupBy("conv").agg(F.max(F.struct(*NODE)).alias("end")).select("end.*", "conv")
    digests = (
        ends.groupBy(*NODE, F.shiftright("conv", ID_BITS).alias("range"))
        .agg(F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
        .repartition(*NODE).sortWithinPartitions(*NODE, "range").select(*NODE, "ids")
        .mapInArrow(_digests, "depth long, a long, b long, ends_sha256 string")
    )
    return _with_parents(nodes).join(totals, NODE).join(digests, NODE, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
