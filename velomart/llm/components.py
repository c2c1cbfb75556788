"""Connected components of an edge table, by alternating star contraction.

Every round joins each node's neighbours to the smallest of them, first the larger
neighbours and then the smaller ones, until only stars are left. Edges stay in Spark
throughout; each round is written to the shared folder, so a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.session import run_dir, write_step


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge's end ``b`` with the smallest of ``a`` and its neighbours."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(smallest, "a").withColumn("low", F.least("a", "low"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, its component's smallest node, for all nodes of edges ``(a, b)``.

    Loops and repeated edges are harmless. Edges with a null end are ignored.
    """
    folder = run_dir(edges.sparkSession, "components")
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, step = None, 0
    while True:
        edges = write_step(edges, folder, str(step))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b")).distinct()
        both = edges.union(edges.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _to_smallest(large)
        edges = small.select("a", F.col("low").alias("b")).union(small.select("b", "low")).where("a <> b").distinct()
        before, step = now, step + 1
