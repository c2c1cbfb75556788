"""Packing of documents into training sequences along a space-filling curve.

Each document becomes token ids, an end id, and a place on a Hilbert curve: its
words' hash vectors are averaged into ``DIMS`` numbers, so documents with like words
lie close together. Range-sorted by that place, the documents of a partition form one
stream of tokens, cut at every ``length`` tokens. Neighbours on the curve thus share
sequences, and no sequence but the last of a partition has room left. That last one
is cut into sequences of powers of two, which need no padding either.

Token ids are computed once and written to the shared folder, since range
partitioning reads its input twice.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.llm.words import bounded, mix, split_words
from velomart.session import run_dir, write_step

DIMS = 4
BITS = 12
SPREAD = 6.0

#: Memory for the token ids of known words; beyond it, they are forgotten and learned anew.
CACHED_BYTES = 32 << 20


class WordIds:
    """Token ids of words. A tokenizer that splits at white space gives a word the same ids anywhere."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.at = self.length = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def learn(self, words, hashes: np.ndarray, where: np.ndarray) -> None:
        """Encode the words at ``where`` whose hashes aren't known yet."""
        place = np.searchsorted(self.hashes, hashes)
        new = np.ones(len(hashes), dtype=bool)
        if len(self.hashes):
            new = self.hashes[np.minimum(place, len(self.hashes) - 1)] != hashes
        if not new.any():
            return
        found = [e.ids for e in self.tokenizer.encode_batch_fast(
            [words.text(w) for w in where[new]], add_special_tokens=False)]
        length = np.array([len(x) for x in found], dtype=np.int64)
        at = len(self.ids) + np.cumsum(length) - length
        self.ids = np.concatenate([self.ids, *[np.array(x, dtype=np.uint32) for x in found]])
        self.hashes = np.insert(self.hashes, place[new], hashes[new])
        self.at = np.insert(self.at, place[new], at)
        self.length = np.insert(self.length, place[new], length)

    def encode(self, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of all words in order, the number of ids of each word, and the words' hashes."""
        hashes = words.hashes()
        distinct, where, back = np.unique(hashes, return_index=True, return_inverse=True)
        if sum(x.nbytes for x in (self.hashes, self.at, self.length, self.ids)) > CACHED_BYTES:
            self.clear()
        self.learn(words, distinct, where)
        place = np.searchsorted(self.hashes, distinct)[back]
        length = self.length[place]
        ends = np.cumsum(length)
        total = int(ends[-1]) if len(ends) else 0
        return self.ids[np.repeat(self.at[place] - ends + length, length) + np.arange(total)], length, hashes


_LOADED: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The worker's tokenizer and its known words, kept from task to task."""
    if path not in _LOADED:
        _LOADED[path] = WordIds(path)
    return _LOADED[path]


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of whole coordinates below ``2**bits``."""
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        side = (1 << bit) - 1
        for axis in x:
            high = (axis >> bit) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ axis) & side)
            x[0] ^= np.where(high, side, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit) & 1
    return key


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return sums[first[1:]] - sums[first[:-1]]


def _encode(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(path)
        for batch in bounded(batches):
            words = split_words(batch.column(1))
            ids, length, hashes = known.encode(words)
            bounds = np.r_[0, np.cumsum(length)][words.first]
            vectors = np.stack([(mix(hashes + np.uint64(d)) >> np.uint64(40)).astype(np.float32) for d in range(DIMS)], 1)
            mean = _per_text(vectors / np.float32(1 << 23) - 1, words.first) / np.maximum(np.diff(words.first), 1)[:, None]
            cells = np.clip((mean * SPREAD + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1)
            ended = np.insert(ids, bounds[1:], end_id).astype("<u4")
            offsets = bounds + np.arange(len(bounds))
            packed = ended.astype("<u2") if known.tokenizer.get_vocab_size() <= 1 << 16 else ended
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(hilbert_key(cells)), pa.array(np.diff(offsets)),
                pa.Array.from_buffers(pa.binary(), len(batch), [
                    None, pa.py_buffer((offsets * packed.itemsize).astype(np.int32)), pa.py_buffer(packed)]),
            ], ["doc", "place", "doc_tokens", "ids"])
    return run


def cut_pieces(lengths: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut a stream of documents at ``bounds``: each piece's document, place in it, length, and sequence.

    ``bounds`` are the first positions of all sequences and the end of the stream.
    """
    first = np.cumsum(lengths) - lengths
    begin = np.union1d(first, bounds[:-1])
    owner = np.searchsorted(first, begin, side="right") - 1
    size = np.diff(np.r_[begin, bounds[-1]])
    return owner, begin - first[owner], size, np.searchsorted(bounds, begin, side="right") - 1


def _powers(total: int) -> np.ndarray:
    """Bounds that cut ``total`` tokens into powers of two, largest first."""
    sizes = [1 << b for b in range(total.bit_length() - 1, -1, -1) if total >> b & 1]
    return np.r_[0, np.cumsum(sizes, dtype=np.int64)].astype(np.int64)


def _pack(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        held = [np.zeros(0, np.int64)] * 4 + [np.zeros(0, "<u4")]

        def pieces(doc, start, size, total, ids, bounds):
            owner, begin, cut, of = cut_pieces(size, bounds)
            at = np.r_[np.cumsum(cut) - cut, cut.sum()]
            return pa.RecordBatch.from_arrays([
                pa.array(doc[owner]), pa.array(start[owner] + begin), pa.array(cut), pa.array(total[owner]),
                pa.array(sequence + of), pa.array(at[:-1] - bounds[of]),
                pa.Array.from_buffers(pa.binary(), len(cut), [
                    None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(np.ascontiguousarray(ids))]),
            ], ["doc", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            if not batch.num_rows:
                continue
            doc, total = batch.column(0).to_numpy(), batch.column(2).to_numpy()
            raw = b"".join(batch.column(3).to_pylist())
            ids = np.frombuffer(raw, "<u2" if len(raw) == 2 * total.sum() else "<u4").astype("<u4")
            doc, start, size, total, ids = (
                np.concatenate(x) for x in zip(held, (doc, np.zeros_like(doc), total, total, ids), strict=True))
            full = len(ids) // length * length
            ends = np.cumsum(size)
            whole = int(np.searchsorted(ends, full, side="right"))
            part = full - (ends[whole - 1] if whole else 0)
            if full:
                upto = whole + (part > 0)
                sizes = size[:upto].copy()
                if part > 0:
                    sizes[-1] = part
                yield pieces(doc[:upto], start[:upto], sizes, total[:upto], ids[:full], np.arange(0, full + 1, length))
                sequence += full // length
            held = [doc[whole:], start[whole:].copy(), size[whole:].copy(), total[whole:], ids[full:]]
            if part > 0:
                held[1][0] += part
                held[2][0] -= part
        if len(held[4]):
            yield pieces(*held, _powers(len(held[4])))
    return run


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents placed in sequences of at most ``length`` tokens.

    Returns, per piece, ``doc`` (the id), ``start`` (tokens of the document before it),
    ``length``, ``doc_tokens`` (with the end id), ``sequence_id``, ``offset`` in the
    sequence, and ``ids`` (unsigned 32-bit, little-endian). Null, empty and blank texts
    have the end id only. Rows without an id are left out; rows sharing an id are
    packed one by one.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
    encoded = write_step(
        rows.mapInArrow(_encode(tokenizer_path, end_id), "doc long, place long, doc_tokens long, ids binary"),
        run_dir(docs.sparkSession, "packing"), "encoded")
    return (
        encoded.repartitionByRange("place", "doc").sortWithinPartitions("place", "doc")
        .mapInArrow(_pack(length), "doc long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
    )
