"""Exact top-k search by MaxScore over whole-numbered sparse or dense vectors.

A query's terms are its components. In a shard, a term can add at most its bound to
any row's score. Terms are taken from the highest bound down. The first ``STEP`` are
scored for all rows, whatever their bounds: dense vectors have every term, so no row could
be passed over for lacking the essential ones. The best rows so far are then scored in full
and give a lower limit of the k-th best score. The other terms are only scored for rows that
are still competitive: every ``STEP`` terms, rows leave whose score so far and the bounds of
the terms left fall below that limit.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.llm.vectors import best_rows, finite, search

STEP = 8
SEEDS = 64


def max_score(k: int):
    """The search of one shard for a block of queries."""
    def find(ids, rows, query_ids, queries):
        postings = np.ascontiguousarray(rows.T)
        highest, lowest = rows.max(axis=0, initial=0), rows.min(axis=0, initial=0)
        place = {int(x): i for i, x in enumerate(ids)}
        found = []
        for query_id, query in zip(query_ids.tolist(), queries, strict=True):
            bound = np.maximum(query * highest, query * lowest)
            terms = np.argsort(-bound, kind="stable")
            left = np.r_[np.cumsum(bound[terms][::-1])[::-1], 0]
            own = place.get(query_id, -1)
            scores = np.zeros(len(ids), dtype=np.int64)
            for t in terms[:STEP]:
                scores += query[t] * postings[t]
            alive = np.flatnonzero(np.arange(len(ids)) != own)
            scores = scores[alive]
            if len(alive) > k:
                few = min(max(SEEDS, k), len(alive))
                seeds = alive[np.argpartition(scores, -few)[-few:]]
                worst = np.sort(rows[seeds] @ query)[-k]
            else:
                worst = np.iinfo(np.int64).min
            for step in range(STEP, len(terms) + STEP, STEP):
                competitive = scores + left[min(step, len(terms))] >= worst
                alive, scores = alive[competitive], scores[competitive]
                for t in terms[step:step + STEP]:
                    scores += query[t] * postings[t][alive]
            best = best_rows(ids[alive], scores, k)
            found.append((np.full(len(best), query_id), ids[alive[best]], scores[best]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))
    return find


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` rows with the highest inner product of components ``floor(scale * x)``.

    Returns ``query_id, rank, id, score``. A query's own id is no candidate. Ties go to
    the smaller id. Vectors that are null or hold a null or non-finite component take
    no part; shorter vectors count as ending in zeros; ids are unique and not null.
    """
    def whole(df: DataFrame) -> DataFrame:
        return df.where(finite(vector_col)).where(F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"),
            F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))
    return search(whole(vectors), whole(queries), k, "long", max_score(k))
