"""Approximate nearest neighbours by a forest of sorted hash strings.

Each tree gives a vector a string of ``BITS`` bits, one for each random hyperplane, and
keeps a shard's strings in sorted order. Rows that share a prefix with a query lie
next to each other there. A query first descends to its longest matches in all trees.
Then all trees ascend together, one bit at a time, until the matching rows number
``LEAST`` and ``share`` of the shard, a row counting once for each tree. Those rows are scored exactly.

Vectors without much structure need a large share: the nearest rows are then hardly
nearer than others, and random hyperplanes can't tell them apart.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.llm.vectors import best_rows, finite, search

TREES = 24
BITS = 32
SHARE = 0.55
LEAST = 1500


def forest_search(k: int, trees: int = TREES, share: float = SHARE, seed: int = 11):
    """The search of one shard for a block of queries."""
    def find(ids, rows, query_ids, queries):
        rng = np.random.default_rng(seed)
        powers = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        middle = rows.mean(axis=0)
        orders, low, high = [], [], []
        levels = np.arange(BITS, -1, -1, dtype=np.int64)
        for _ in range(trees):
            planes = rng.standard_normal((rows.shape[1], BITS))
            strings, asked = ((x - middle) @ planes > 0 for x in (rows, queries))
            strings, asked = strings @ powers, asked @ powers
            order = np.argsort(strings, kind="stable")
            prefix = asked[:, None] >> (BITS - levels) << (BITS - levels)
            low.append(np.searchsorted(strings[order], prefix))
            high.append(np.searchsorted(strings[order], prefix + (1 << (BITS - levels))))
            orders.append(order)
        low, high = np.stack(low), np.stack(high)
        enough = (high - low).sum(axis=0) >= LEAST + share * len(ids)
        level = np.where(enough.any(axis=1), enough.argmax(axis=1), BITS)
        found = []
        for i, query_id in enumerate(query_ids.tolist()):
            met = np.zeros(len(ids), dtype=bool)
            for order, a, b in zip(orders, low[:, i, level[i]], high[:, i, level[i]], strict=True):
                met[order[a:b]] = True
            met = np.flatnonzero(met & (ids != query_id))
            scores = np.einsum("ij,j->i", rows[met], queries[i])
            best = best_rows(ids[met], scores, k)
            found.append((np.full(len(best), query_id), ids[met[best]], scores[best]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))
    return find


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` rows with the largest inner product among those its trees find.

    Returns ``query_id, rank, id, score``, nearest first, ties to the smaller id. A query's
    own id is no candidate. Vectors that are null, zero, or hold a null or non-finite
    component take no part; shorter vectors count as ending in zeros.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.where(finite(vector_col)).where(F.exists(vector_col, lambda x: x != 0) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return search(usable(vectors), usable(queries), k, "double", forest_search(k))
