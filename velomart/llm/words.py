"""Words of whole texts as numpy arrays, straight from Arrow buffers.

The operators on documents read Arrow batches inside tasks. Turning every word
into a Python string would dominate their cost, so a text column is cut into
words by byte classes (all separators are ASCII, so this is exact in UTF-8) and
each word is reduced to a 64-bit hash of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLY_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_SHIFT = np.uint64(32)

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

NOT_ALPHANUMERIC = np.zeros(256, dtype=bool)
NOT_ALPHANUMERIC[:128] = [not chr(b).isalnum() for b in range(128)]

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> _SHIFT)) * _MULTIPLY
    values = (values ^ (values >> np.uint64(29))) * _MULTIPLY_2
    return values ^ (values >> _SHIFT)


@dataclass
class Words:
    """Words of several texts: byte bounds, hashes, and each text's first word index."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes, eight bytes a step."""
        lengths = self.ends - self.starts
        eight = np.ndarray(len(self.data) - 7, dtype="<u8", buffer=self.data, strides=(1,))
        out = lengths.astype(np.uint64) * _MULTIPLY_2
        rows, at, left = slice(None), self.starts, lengths
        while len(left):
            drop = (8 - np.minimum(left, 8)).astype(np.uint64) * np.uint64(8)
            out[rows] = mix(out[rows] ^ ((eight[at] << drop) >> drop))
            more = np.flatnonzero(left > 8)
            rows = more if isinstance(rows, slice) else rows[more]
            at, left = at[more] + 8, left[more] - 8
        return out

    def text(self, word: int) -> str:
        return self.data[self.starts[word]:self.ends[word]].tobytes().decode("utf-8")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offsets of its rows; null counts as empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, separators: np.ndarray = WHITE_SPACE, lower: bool = False) -> Words:
    """Cut each text into its maximal runs of bytes that are no separators."""
    raw, offsets = text_bytes(column)
    data = np.zeros(len(raw) + 8, dtype=np.uint8)
    data[:len(raw)] = LOWER[raw] if lower else raw
    inside = ~separators[data[:len(raw)]]
    begins, stops = inside.copy(), inside.copy()
    if len(raw):
        begins[1:] &= ~inside[:-1]
        stops[:-1] &= ~inside[1:]
        edges = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(raw))]
        begins[edges] = inside[edges]
        stops[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, offsets))


def bounded(batches: Iterator[pa.RecordBatch], column: str = "text",
            most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about ``most`` text bytes, so memory doesn't follow the batch size.

    After the last one, Arrow's unused memory is given back, since workers live on from task to task.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index(column)))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most, side="right")) - 1)
            yield batch.slice(row, end - row)
            row = end
    pa.default_memory_pool().release_unused()


_BASE = 0xD6E8FEB86659FD93
_BACK = pow(_BASE, -1, 1 << 64)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` consecutive values, from one prefix sum."""
    if len(hashes) < width:
        return np.zeros(0, dtype=np.uint64)
    powers = np.full(len(hashes) + 1, _BASE, dtype=np.uint64)
    back = np.full(len(hashes) - width + 1, _BACK, dtype=np.uint64)
    powers[0] = back[0] = 1
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * np.multiply.accumulate(powers)[:-1], out=sums[1:])
    return mix((sums[width:] - sums[:-width]) * np.multiply.accumulate(back))
