"""A count-min sketch of 64-bit keys, built per partition and merged by cell range.

Two questions are asked of it: may a key occur more than once, and does it occur so often
that one task shouldn't take all its rows? A cell counts every key that falls on it, so no
answer is too low. Each task sends the cells it touched, cut into ranges; each range is added
up on its own. The driver receives one bit a cell, ``DEPTH * 2**CELL_BITS / 8`` bytes, and the
counts of cells with ``often`` keys or more, 12 bytes each and at most ``DEPTH / often`` of the
number of keys.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from velomart.llm.words import mix

CELL_BITS = 27
RANGE_BITS = 20
DEPTH = 2

_SEEDS = (np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344))


def _cells(keys: np.ndarray, row: int) -> np.ndarray:
    return (mix(keys ^ _SEEDS[row]) >> np.uint64(64 - CELL_BITS)).astype(np.uint32)


def _count(keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = [k for k in keys_of(batches) if len(k)]
        if not keys:
            return
        keys = np.concatenate(keys)
        for row in range(DEPTH):
            cells, counts = np.unique(_cells(keys, row), return_counts=True)
            ranges = cells >> RANGE_BITS
            cuts = np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]])
            parts = list(zip(np.split(cells & ((1 << RANGE_BITS) - 1), cuts[1:]),
                             np.split(counts.astype(np.uint32), cuts[1:]), strict=True))
            yield pa.RecordBatch.from_pydict({
                "slot": pa.array(ranges[cuts].astype(np.int64) + (row << (CELL_BITS - RANGE_BITS))),
                "cells": pa.array([c.tobytes() for c, _ in parts], pa.binary()),
                "counts": pa.array([n.tobytes() for _, n in parts], pa.binary()),
            })
    return run


def _merge(often: int):
    """Add up the ranges, which come sorted, one at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for slot, parts in groupby(rows, key=lambda row: row[0]):
            total = np.zeros(1 << RANGE_BITS, dtype=np.uint64)
            for _, cells, counts in parts:
                total[np.frombuffer(cells, dtype=np.uint32)] += np.frombuffer(counts, dtype=np.uint32)
            bits = zlib.compress(np.packbits(total >= 2, bitorder="little").tobytes(), 1)
            full = np.flatnonzero(total >= often)
            yield pa.RecordBatch.from_pydict({
                "slot": pa.array([slot], pa.int64()), "bits": pa.array([bits], pa.binary()),
                "cells": pa.array([full.astype(np.uint32).tobytes()], pa.binary()),
                "counts": pa.array([total[full].tobytes()], pa.binary()),
            })
    return run


@dataclass(frozen=True)
class KeyCounts:
    """What the merged sketch tells about a key."""

    bits: np.ndarray
    full_cells: list[np.ndarray]
    full_counts: list[np.ndarray]

    def may_repeat(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key's smallest estimate is two or more; never false for a repeated key."""
        found = np.ones(len(keys), dtype=bool)
        for row in range(DEPTH):
            cells = _cells(keys, row)
            found &= (self.bits[row][cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
        return found

    def frequent(self, keys: np.ndarray) -> np.ndarray:
        """Each key's smallest estimate if that is ``often`` or more, else 0; never too low for a frequent key."""
        found = np.full(len(keys), np.iinfo(np.uint64).max, dtype=np.uint64)
        for row in range(DEPTH):
            full, counts = self.full_cells[row], np.r_[self.full_counts[row], np.uint64(0)]
            cells = _cells(keys, row)
            at = np.searchsorted(full, cells)
            hit = np.r_[full, np.uint32(0)][at] == cells
            found = np.minimum(found, np.where(hit, counts[at], np.uint64(0)))
        return found


def count_keys(rows: DataFrame, keys_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], often: int) -> KeyCounts:
    """The merged sketch of the keys that ``keys_of`` reads from ``rows``."""
    merged = (
        rows.mapInArrow(_count(keys_of), "slot long, cells binary, counts binary")
        .repartition("slot").sortWithinPartitions("slot")
        .mapInArrow(_merge(often), "slot long, bits binary, cells binary, counts binary")
    )
    size, ranges = 1 << (RANGE_BITS - 3), 1 << (CELL_BITS - RANGE_BITS)
    bits = np.zeros(DEPTH << (CELL_BITS - 3), dtype=np.uint8)
    full_cells = [[np.zeros(0, np.uint32)] for _ in range(DEPTH)]
    full_counts = [[np.zeros(0, np.uint64)] for _ in range(DEPTH)]
    for slot, packed, cells, counts in sorted(merged.collect()):
        bits[slot * size:(slot + 1) * size] = np.frombuffer(zlib.decompress(packed), dtype=np.uint8)
        row, place = divmod(slot, ranges)
        full_cells[row].append(np.frombuffer(cells, dtype=np.uint32) + np.uint32(place << RANGE_BITS))
        full_counts[row].append(np.frombuffer(counts, dtype=np.uint64))
    return KeyCounts(bits.reshape(DEPTH, -1), [np.concatenate(c) for c in full_cells], [np.concatenate(c) for c in full_counts])
