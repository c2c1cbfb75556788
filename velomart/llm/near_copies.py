"""Groups of near copies: an exact Jaccard join on word shingles, split by set size.

A document's set holds its distinct five-word shingles. Equal sets form one class
and only classes are compared. Two sets link if they share at least 80 % of their
union, so they must share ``overlap(n, m)`` shingles.

* Small sets list all their subsets of the size they would have to share. Two sets
  that meet in a subset are linked, with no check left to do.
* Large sets go through inverted lists. Of the lowest two fifths of their hashes, two
  linked sets share at least a fifth of their size. Sets with fewer repeated shingles
  drop out; the others meet in the lists of their rarest repeated shingles. Sets that
  meet, directly or through others, form a candidate group, which is scanned exactly.

The boundary between small and large is the size at which the estimated cost of
both parts is lowest.

A group of thousands of near copies has millions of links. A list yields a star, not
all its pairs, and a scan yields only links that join two parts of a group. Groups
above ``BLOCK_SHINGLES`` are cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velomart.llm.components import connected_components
from velomart.llm.words import bounded, mix, split_words, window_hashes
from velomart.session import run_dir, write_step

WORDS = 5
PERCENT = 80
BLOCK_SHINGLES = 2_000_000
SMALL_LIMIT = 24
SCAN_COST = 4
RANGES_PER_PARTITION = 64
FLUSH = 1_000_000


def overlap(n: int, m: int) -> int:
    """Shingles that sets of sizes n and m must share to reach the threshold."""
    return -(-PERCENT * (n + m) // (100 + PERCENT))


def partners(n: int) -> range:
    """Sizes that a set linked with one of size n can have."""
    return range(-(-PERCENT * n // 100), 100 * n // PERCENT + 1)


def lowest(n: int) -> int:
    """Hashes of a large set that are indexed."""
    return -(-2 * n // 5) + 2


def subset_count(n: int) -> int:
    return sum(comb(n, overlap(n, m)) for m in partners(n))


def boundary(sizes: dict[int, int]) -> int:
    """Largest size treated as small, from the number of sets of each size up to ``SMALL_LIMIT``."""
    def cost(x: int) -> int:
        listed = sum(k * subset_count(n) for n, k in sizes.items() if n <= x)
        scanned = sum(k * lowest(n) * SCAN_COST for n, k in sizes.items() if 100 * n >= PERCENT * (x + 1))
        return listed + scanned
    return min(range(SMALL_LIMIT + 1), key=cost)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray, pa.RecordBatch]]:
    """Ids, sorted distinct shingle hashes and a hash of the set, for each slice of documents."""
    for batch in bounded(batches):
        words = split_words(batch.column(1), lower=True)
        hashes = words.hashes()
        shingles = window_hashes(hashes, WORDS)
        sets = []
        for first, end in zip(words.first[:-1], words.first[1:], strict=True):
            if end - first >= WORDS:
                sets.append(np.unique(shingles[first:end - WORDS + 1]))
            else:
                sets.append(window_hashes(hashes[first:end], end - first) if end > first else hashes[:0])
        sums = np.array([mix(s ^ np.uint64(len(s))).sum(dtype=np.uint64) for s in sets], dtype=np.uint64)
        yield batch.column(0).to_numpy(), sets, mix(sums).view(np.int64), batch


def _members(batches):
    for ids, sets, sigs, _ in _sets(batches):
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(sigs), pa.array([len(s) for s in sets], pa.int64())], ["doc", "sig", "n"])


def _postings(small: int, ranges: int):
    """Lowest hashes of each large set, cut by hash range: 32 bits of the hash, and the set."""
    def pack(tokens: list[np.ndarray], sigs: list[int]) -> pa.RecordBatch:
        owner = np.repeat(np.array(sigs, dtype=np.int64), [len(t) for t in tokens])
        token = np.concatenate(tokens)
        order = np.argsort(token)
        token, owner = token[order], owner[order]
        slot = ((token >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]])
        low = mix(token).astype(np.uint32)
        return pa.RecordBatch.from_arrays([
            pa.array(slot[cuts]),
            pa.array([x.tobytes() for x in np.split(low, cuts[1:])], pa.binary()),
            pa.array([x.tobytes() for x in np.split(owner, cuts[1:])], pa.binary()),
        ], ["slot", "tokens", "sigs"])

    def run(batches):
        seen, tokens, sigs, held = set(), [], [], 0
        for _, sets, found, _ in _sets(batches):
            for s, sig in zip(sets, found.tolist(), strict=True):
                if 100 * len(s) >= PERCENT * (small + 1) and sig not in seen:
                    seen.add(sig)
                    tokens.append(s[:lowest(len(s))])
                    sigs.append(sig)
                    held += len(tokens[-1])
            if held > FLUSH:
                yield pack(tokens, sigs)
                tokens, sigs, held = [], [], 0
        if tokens:
            yield pack(tokens, sigs)
    return run


def _repeated(batches):
    """Postings of hashes that two or more sets share; of the others only the current range is held."""
    slot, tokens, sigs = None, np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for batch in batches:
        for at, more, owners in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            more, owners = np.frombuffer(more, np.uint32), np.frombuffer(owners, np.int64)
            if at != slot:
                yield from _shared(slot, tokens, sigs)
                slot, tokens, sigs = at, [], []
            tokens.append(more)
            sigs.append(owners)
    yield from _shared(slot, tokens, sigs)


def _shared(slot, tokens, sigs):
    if slot is None:
        return
    token, sig = np.concatenate(tokens), np.concatenate(sigs)
    order = np.lexsort((sig, token))
    token, sig = token[order], sig[order]
    new = np.r_[True, (token[1:] != token[:-1]) | (sig[1:] != sig[:-1])]
    token, sig = token[new], sig[new]
    cuts = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
    count = np.diff(np.r_[cuts, len(token)])
    count = np.repeat(count, count)
    keep = count > 1
    if keep.any():
        yield pa.RecordBatch.from_arrays(
            [pa.array((slot << 32) + token[keep].astype(np.int64)), pa.array(sig[keep]), pa.array(count[keep])],
            ["token", "sig", "df"])


def _subsets(small: int):
    """Every subset that a small set could share with another small one; ``side`` tells the smaller set's side."""
    def run(batches):
        for _, sets, sigs, _ in _sets(batches):
            keys, owner, side = [], [], []
            for s, sig in zip(sets, sigs.tolist(), strict=True):
                n = len(s)
                if not 0 < n <= small:
                    continue
                for m in partners(n):
                    if m > small or overlap(n, m) > min(n, m):
                        continue
                    chosen = np.array(list(combinations(s.tolist(), overlap(n, m))), dtype=np.uint64)
                    seed = np.uint64(min(n, m) * 1000 + max(n, m))
                    keys.append(mix(mix(chosen ^ seed).sum(axis=1, dtype=np.uint64)))
                    owner += [sig] * len(chosen)
                    side += [(n > m) - (n < m)] * len(chosen)
            if keys:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate(keys).view(np.int64)), pa.array(owner, pa.int64()), pa.array(side, pa.int64()),
                ], ["token", "sig", "side"])
    return run


def _set_rows(batches):
    for _, sets, sigs, batch in _sets(batches):
        meant = pa.array(sigs == batch.column(2).to_numpy())
        yield pa.RecordBatch.from_arrays(
            [batch.column(2), batch.column(3), batch.column(4), pa.array([s.tobytes() for s in sets], pa.binary())],
            ["sig", "root", "blocks", "shingles"]).filter(meant)


def spanning_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the sets into their components, found by scanning inverted lists.

    Sets are scanned one by one, first the most connected, then those outside the
    largest component. Once all sets not yet scanned are in one component, no link
    that is left can join anything.
    """
    sizes = np.array([len(s) for s in sets])
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(token, kind="stable")
    holders, counts = owner[order], np.bincount(token)
    begin = np.r_[0, np.cumsum(counts)]
    bounds = np.r_[0, np.cumsum(sizes)]
    weight = np.bincount(owner, weights=counts[token], minlength=len(sets))
    label, waiting, links = np.arange(len(sets)), np.ones(len(sets), dtype=bool), []
    pick = int(np.argmax(weight))
    while True:
        waiting[pick] = False
        lists = [holders[begin[t]:begin[t + 1]] for t in token[bounds[pick]:bounds[pick + 1]]]
        shared = np.bincount(np.concatenate(lists), minlength=len(sets))
        hits = np.flatnonzero(100 * shared >= PERCENT * (sizes + sizes[pick] - shared))
        labels, at = np.unique(label[hits], return_index=True)
        links += [(pick, int(h)) for h, of in zip(hits[at], labels, strict=True) if of != label[pick]]
        label[np.isin(label, labels)] = label[pick]
        if not waiting.any():
            return links
        outside = np.flatnonzero(waiting & (label != np.bincount(label[waiting]).argmax()))
        if not len(outside):
            return links
        pick = int(outside[np.argmax(weight[outside])])


def _links(group: pa.Table) -> pa.Table:
    sigs = group.column("sig").to_numpy()
    sets = [np.frombuffer(s, dtype=np.uint64) for s in group.column("shingles").to_pylist()]
    links = np.array(spanning_links(sets), dtype=np.int64).reshape(-1, 2)
    return pa.table({"a": sigs[links[:, 0]], "b": sigs[links[:, 1]]})


def _stars(lists: DataFrame) -> DataFrame:
    """For each list, an edge from every set to the list's smallest."""
    hubs = lists.groupBy("token").agg(F.min("sig").alias("b"), F.max("sig").alias("top")).where("b < top")
    return lists.join(hubs, "token").select(F.col("sig").alias("a"), "b").where("a <> b").distinct()


def _small_links(rows: DataFrame, small: int) -> DataFrame:
    """Links among small sets: each set with the smallest set of the other size that has the same subset."""
    lists = rows.mapInArrow(_subsets(small), "token long, sig long, side long").distinct()
    hubs = lists.groupBy("token", F.col("side").alias("other")).agg(F.min("sig").alias("b"))
    return lists.join(hubs, (lists["token"] == hubs["token"]) & (lists["side"] == -hubs["other"])).select(
        F.col("sig").alias("a"), "b").where("a <> b").distinct()


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's set size and near-copy group: ``doc``, ``n_shingles``, ``component_id``.

    A group holds all documents reachable by links; its id is the smallest id in it.
    Words are split at ASCII white space after lower-casing A-Z. A text with fewer than
    five words has one shingle, the whole text. Null and wordless texts have none and
    link with nothing. Rows without an id get no row; of rows sharing an id, each gets one.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-copies")
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
    members = write_step(rows.mapInArrow(_members, "doc long, sig long, n long"), folder, "members")
    classes = members.where("n > 0").groupBy("sig").agg(F.min("doc").alias("doc"), F.max("n").alias("n"))
    small = boundary(dict(classes.where(F.col("n") <= 2 * SMALL_LIMIT).groupBy("n").count().collect()))

    ranges = RANGES_PER_PARTITION * rows.rdd.getNumPartitions()
    repeated = (
        rows.mapInArrow(_postings(small, ranges), "slot long, tokens binary, sigs binary")
        .repartition("slot").sortWithinPartitions("slot")
        .mapInArrow(_repeated, "token long, sig long, df long")
    )
    by_set = Window.partitionBy("sig")
    shared_least = F.greatest(F.lit(1), F.floor(F.col("n") / 5))
    lists = (
        repeated.withColumn("held", F.count("*").over(by_set))
        .withColumn("rank", F.row_number().over(by_set.orderBy("df", "token")))
        .join(classes.select("sig", "n"), "sig")
        .where((F.col("held") >= shared_least) & (F.col("rank") <= F.col("held") - shared_least + 1))
        .select("token", "sig")
    )
    groups = connected_components(_stars(write_step(lists, folder, "lists")))

    sizes = groups.withColumnRenamed("node", "sig").join(classes, "sig")
    blocks = sizes.groupBy("root").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("blocks"))
    chosen = sizes.join(blocks, "root").select("doc", "sig", "root", "blocks")
    sets = rows.join(chosen, "doc").select("doc", "text", "sig", "root", "blocks").mapInArrow(
        _set_rows, "sig long, root long, blocks long, shingles binary")
    own = F.pmod(F.xxhash64("sig"), F.col("blocks"))
    pairs = (
        sets.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
    )
    links = pairs.groupBy("root", "i", "j").applyInArrow(_links, "a long, b long")

    joined = connected_components(links.union(_small_links(rows, small)))
    placed = members.join(joined.withColumnRenamed("node", "sig"), "sig", "left").withColumn(
        "root", F.when(F.col("n") > 0, F.coalesce("root", "sig")))
    first = placed.where("n > 0").groupBy("root").agg(F.min("doc").alias("first"))
    return placed.join(first, "root", "left").select(
        "doc", F.col("n").alias("n_shingles"), F.coalesce("first", "doc").alias("component_id"))
