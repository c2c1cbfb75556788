"""Search of query vectors against a table of vectors, shard by shard.

Rows go to shards and queries to blocks by a hash of their ids, both of bounded size.
Each pair of a shard and a block is one task, which returns the best rows of that
shard; the best of all shards are then ranked. No task holds more than one shard and
one block, whatever the size of the tables or however often a vector repeats.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
BLOCK_QUERIES = 8192

#: Takes ids and vectors of a shard and of a block; returns query ids, row ids and scores.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def finite(vector: str) -> Column:
    """Whether a vector is present and all its components are finite numbers."""
    return F.expr(f"{vector} IS NOT NULL AND forall({vector}, x -> x IS NOT NULL AND NOT isnan(x) "
                  f"AND abs(x) < double('Infinity'))")


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of a matrix; missing components at the end of a shorter vector are 0."""
    column = column.combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    length = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy()
    out = np.zeros((len(length), width), dtype=values.dtype)
    row = np.repeat(np.arange(len(length)), length)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(length) - length, length)] = values
    return out


def _width(column: pa.ChunkedArray) -> int:
    return max((int(x) for chunk in column.chunks for x in chunk.value_lengths().to_numpy()), default=0)


def _spread(vectors: DataFrame, name: str, parts: int) -> DataFrame:
    return vectors.withColumn(name, F.pmod(F.xxhash64("id", F.lit(name)), F.lit(parts)))


def search(rows: DataFrame, queries: DataFrame, k: int, score_type: str, find: Search) -> DataFrame:
    """Each query's ``k`` highest scores among the rows that ``find`` returns: ``query_id, rank, id, score``.

    Both tables have ``id`` and ``vector``. Ties go to the smaller id.
    """
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            found = (np.zeros(0, np.int64),) * 3
        else:
            width = max(_width(left["vector"]), _width(right["vector"]))
            found = find(left["id"].to_numpy(), matrix(left["vector"], width),
                         right["id"].to_numpy(), matrix(right["vector"], width))
        score = pa.array(found[2]).cast(pa.int64() if score_type == "long" else pa.float64())
        return pa.table({"query_id": pa.array(found[0]), "id": pa.array(found[1]), "score": score})

    spread_rows = _spread(rows, "shard", shards).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    spread_queries = _spread(queries, "block", blocks).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    keys = [F.col("shard").cast("long"), F.col("block").cast("long")]
    best = spread_rows.groupBy(*keys).cogroup(spread_queries.groupBy(*keys)).applyInArrow(
        run, f"query_id long, id long, score {score_type}")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def best_rows(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))[:k]]
