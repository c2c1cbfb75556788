"""Removal of passages that an earlier document already holds.

A window is ``width`` consecutive words of one document. A word goes if a window
covers it whose word sequence also starts in a document with a smaller id. So the
first document with a passage keeps it, and every later copy loses it.

Two equal windows have the same smallest gram hash inside them. Neighbouring windows
mostly share theirs, so a document falls into runs of windows with one such key, about
one for every 17 words. A count-min sketch of the keys rules out nearly all runs that occur once. The
windows of the remaining runs are compared exactly, by a window hash within their
key (128 bits together).

Comparing is done in two levels. The first spreads each key over ``SALTS`` groups of
documents and sends on only the first document of each window; the second compares
those. A passage in a third of all documents thus never meets in one task.

A phrase in very many documents gives their windows one key, though their other words differ.
The sketch tells which keys are that frequent. Their windows are spread by window hash too, and
over more groups of documents, so that no task takes much more than ``OFTEN`` runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from velomart.llm.sketch import count_keys
from velomart.llm.words import WHITE_SPACE, bounded, mix, split_words, text_bytes, window_hashes

SALTS = 16

#: Runs with one key that one task compares; the windows of a more frequent key are spread.
OFTEN = 50_000
RUNS = "key long, doc long, body long, start long, stop long, windows binary"
NAMES = ["key", "doc", "body", "start", "stop", "windows"]


def _gram(width: int) -> int:
    """Words in the grams whose smallest hash keys a window: a third of the window."""
    return max(1, width // 3)


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _runs(column: pa.Array, width: int):
    """Runs of windows with one key: key, text row, first word in the text, window hashes and their bounds."""
    words = split_words(column)
    hashes = words.hashes()
    if len(hashes) < width:
        return None
    windows = window_hashes(hashes, width)
    keys = _sliding_min(window_hashes(mix(hashes), _gram(width)), width - _gram(width) + 1)
    row = np.repeat(np.arange(len(column)), np.diff(words.first))[:len(windows)]
    inside = np.flatnonzero(np.arange(len(windows)) + width <= words.first[row + 1])
    if not len(inside):
        return None
    windows, keys, row = windows[inside], keys[inside], row[inside]
    cuts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])])
    return keys[cuts], row[cuts], inside[cuts] - words.first[row[cuts]], windows, np.r_[cuts, len(windows)]


def _keys(width: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in bounded(batches):
            if found := _runs(batch.column(1), width):
                yield found[0]
    return read


def _binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Consecutive slices of 64-bit values as binaries."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths * 8, out=offsets[1:])
    return pa.Array.from_buffers(pa.binary(), len(lengths),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _candidates(counts, width: int, often: int):
    """Runs whose key may repeat, and over how many times the usual groups to ``spread`` their documents."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            if not (found := _runs(batch.column(1), width)):
                continue
            keys, row, start, windows, bounds = found
            keep, lengths = counts.value.may_repeat(keys), np.diff(bounds)
            spread = 1 + counts.value.frequent(keys) // np.uint64(often)
            windows, single = windows[np.repeat(keep, lengths)], np.repeat(spread[keep] > 1, lengths[keep])
            keys, row, start, spread, lengths = (x[keep] for x in (keys, row, start, spread, lengths))
            if single.any():
                # Every window of a frequent key becomes a run of its own, with a key for its range of window hashes.
                run = np.repeat(np.arange(len(keys)), lengths)
                within = np.arange(len(run)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                first = np.flatnonzero(single | (within == 0))
                run, alone = run[first], single[first]
                keys = np.where(alone, mix(keys[run] ^ mix((windows[first] >> np.uint64(32)) % spread[run])), keys[run])
                row, start, spread = row[run], start[run] + within[first], spread[run]
                lengths = np.diff(np.r_[first, len(windows)])
            doc, body = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            yield pa.RecordBatch.from_arrays([
                pa.array(keys.view(np.int64)), pa.array(doc[row]), pa.array(body[row]),
                pa.array(start), pa.array(start + lengths), _binary(windows, lengths), pa.array(spread.astype(np.int64)),
            ], [*NAMES, "spread"])
    return read


def _compare(last: bool):
    """Split runs, sorted by group and document, into windows that an earlier document of the group has and others.

    The former leave as rows without windows, keyed by their document. The others
    go on to the next level, or end here at the last one. Only the distinct windows
    of the group at the end of a batch are carried to the next batch.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, seen, first_doc = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            done = batch.filter(batch.column("windows").is_null())
            if done.num_rows:
                yield done.select(NAMES)
            batch = batch.filter(batch.column("windows").is_valid())
            if not batch.num_rows:
                continue
            part, key, doc, body, start = (batch.column(c).to_numpy() for c in ("part", "key", "doc", "body", "start"))
            lengths = batch.column("stop").to_numpy() - start
            windows = np.frombuffer(b"".join(batch.column("windows").to_pylist()), dtype=np.uint64)
            docs, row = np.repeat(doc, lengths), np.repeat(np.arange(len(doc)), lengths)
            if part[0] != group:
                seen, first_doc = seen[:0], first_doc[:0]
            values, at, back = np.unique(np.r_[seen, windows], return_index=True, return_inverse=True)
            earliest = np.r_[first_doc, docs][at]
            gone = earliest[back[len(seen):]] < docs
            group = part[-1]
            here = np.zeros(len(values), dtype=bool)
            here[back[len(seen):][part[row] == group]] = True
            if part[0] == group:
                here[back[:len(seen)]] = True
            seen, first_doc = values[here], earliest[here]

            cuts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (gone[1:] != gone[:-1])])
            sizes = np.diff(np.r_[cuts, len(row)])
            of = row[cuts]
            begin = start[of] + cuts - np.r_[0, np.cumsum(lengths)][of]
            hit = gone[cuts]
            yield pa.RecordBatch.from_arrays([
                pa.array(doc[of[hit]]), pa.array(doc[of[hit]]), pa.array(body[of[hit]]), pa.array(begin[hit]),
                pa.array((begin + sizes)[hit]), pa.nulls(int(hit.sum()), pa.binary()),
            ], NAMES)
            if not last:
                yield pa.RecordBatch.from_arrays([
                    pa.array(key[of[~hit]]), pa.array(doc[of[~hit]]), pa.array(body[of[~hit]]), pa.array(begin[~hit]),
                    pa.array((begin + sizes)[~hit]), _binary(windows[~gone], sizes[~hit]),
                ], NAMES)
    return read


def candidate_runs(rows: DataFrame, width: int, often: int = OFTEN) -> DataFrame:
    """Runs of windows of ``doc``, ``text`` and ``body`` rows that may repeat, keyed so that equal windows share a key."""
    counts = rows.sparkSession.sparkContext.broadcast(count_keys(rows, _keys(width), often))
    return rows.mapInArrow(_candidates(counts, width, often), f"{RUNS}, spread long")


def repeated_windows(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text",
                     often: int = OFTEN) -> DataFrame:
    """Ranges of window starts whose word sequence also starts in a document with a smaller id.

    Returns ``doc``, ``body`` (a hash of the text, to tell apart rows that share an
    id), ``start`` and ``stop``. Rows without an id take no part.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("body"),
    ).where("doc IS NOT NULL AND text IS NOT NULL")
    runs = candidate_runs(rows, width, often)
    salted = F.xxhash64("key", F.pmod(F.xxhash64("doc"), F.lit(SALTS) * F.col("spread")))
    for last, part in ((False, salted), (True, F.col("key"))):
        runs = (
            runs.withColumn("part", part).drop("spread").repartition("part").sortWithinPartitions("part", "doc", "start")
            .mapInArrow(_compare(last), RUNS)
        )
    return runs.select("doc", "body", "start", "stop")


def _cut(width: int, text_name: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text_name):
            at = batch.schema.names.index(text_name)
            column, spans = batch.column(at), batch.column(batch.num_columns - 1)
            words, (raw, offsets) = split_words(column), text_bytes(column)
            n_words, row = np.diff(words.first), np.repeat(np.arange(len(column)), np.diff(words.first))
            edges = np.zeros(len(row) + 1, dtype=np.int64)
            flat = spans.flatten()
            first = words.first[np.repeat(np.arange(len(column)), spans.value_lengths().fill_null(0).to_numpy())]
            np.add.at(edges, first + flat.field("start").to_numpy(), 1)
            np.add.at(edges, first + flat.field("stop").to_numpy() + width - 1, -1)
            gone = np.flatnonzero(np.cumsum(edges)[:-1])
            if len(gone):
                following = np.r_[words.starts, len(raw)][gone + 1]
                edges = np.zeros(len(raw) + 1, dtype=np.int32)
                np.add.at(edges, words.starts[gone], 1)
                np.add.at(edges, np.minimum(following, offsets[row[gone] + 1]), -1)
                keep = np.cumsum(edges)[:-1] == 0
                offsets = np.r_[0, np.cumsum(keep)][offsets].astype(np.int32)
                valid = pa.array(column.is_valid().to_numpy(zero_copy_only=False).astype(np.uint8)).cast(pa.bool_())
                column = pa.StringArray.from_buffers(
                    len(column), pa.py_buffer(offsets), pa.py_buffer(raw[keep]), valid.buffers()[1])
            columns = [column if i == at else c for i, c in enumerate(batch.columns[:-1])]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(n_words), pa.array(np.bincount(row[gone], minlength=len(n_words)))],
                [*batch.schema.names[:-1], "n_words", "n_removed"])
    return read


def remove_repeated_passages(docs: DataFrame, width: int = 50, id_col: str = "doc_id",
                             text_col: str = "text", often: int = OFTEN) -> DataFrame:
    """Documents without the passages that a document with a smaller id already holds.

    All columns stay, and ``n_words`` and ``n_removed`` are added (they replace columns
    of those names). Removed words go with the white space after them; texts that lose
    nothing stay as they are. Null, empty and short texts keep all their words, and so
    do rows without an id. Rows that share an id never remove words from each other.
    """
    docs = docs.drop("n_words", "n_removed")
    names = docs.columns
    inner = docs.toDF(*[f"c{i}" for i in range(len(names))])
    doc, text = f"c{names.index(id_col)}", f"c{names.index(text_col)}"
    spans = (
        repeated_windows(docs, width, id_col, text_col, often)
        .groupBy("doc", "body").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    )
    matched = inner.join(
        spans, (inner[doc].cast("long") == spans["doc"]) & (F.xxhash64(inner[text]) == spans["body"]), "left",
    ).drop("doc", "body")
    schema = StructType([*inner.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return matched.mapInArrow(_cut(width, text), schema).toDF(*names, "n_words", "n_removed")
