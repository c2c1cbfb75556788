"""Products to suggest to each customer: what most often shares orders with what they have bought."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velomart.operators.common import distinct_orders
from velomart.operators.history import order_pair_counts


def _places(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where the ``wanted`` numbers stand in sorted ``values``; those that are missing have no place."""
    at = np.searchsorted(values, wanted)
    inside = at < len(values)
    at = at[inside]
    return at[values[at] == wanted[inside]]


def _highest(score: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores above 0, highest first, ties in order of place."""
    least = np.partition(score, -top)[-top] if len(score) > top else 0
    likely = np.flatnonzero(score >= max(least, 1))
    return likely[np.argsort(-score[likely], kind="stable")[:top]]


def _best_partners(shared, top: int):
    """Add up the partners of each customer's products and keep the ``top`` they haven't bought."""
    def read(batches):
        catalogue, owned, first, partner, together = shared.value
        for batch in batches:
            found = []
            for customer, bought in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                own = bought.values.to_numpy()
                score = np.zeros(len(catalogue), dtype=np.int64)
                for at in _places(owned, own):
                    part = slice(first[at], first[at + 1])
                    score[partner[part]] += together[part]
                score[_places(catalogue, own)] = 0
                found += [(customer, rank, catalogue[i], score[i]) for rank, i in enumerate(_highest(score, top), 1)]
            columns = zip(*found, strict=True) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                ["customer_id", "rank", "product_id", "score"])
    return read


def product_suggestions(customers: DataFrame, orders: DataFrame, lines: DataFrame, products: DataFrame,
                        top: int = 5) -> DataFrame:
    """Per customer the ``top`` catalogue products they haven't bought, by orders shared with their own products.

    Nearly every customer has some link to nearly every product, so scores are added up where a customer's
    products are and never shuffled. Each task gets the pair counts: 24 bytes for each pair of products
    that share an order. That is bounded by the square of the catalogue (108 MB for 3,000 products), not by sales.
    """
    counts = order_pair_counts(lines).where("product_a < product_b").toArrow()
    a, b, n = (counts.column(c).to_numpy() for c in counts.column_names)
    catalogue = np.sort(products.select("product_id").distinct().toArrow().column(0).to_numpy())
    owned, partner, together = np.r_[a, b], np.r_[b, a], np.r_[n, n]
    kept = np.isin(partner, catalogue)
    order = np.argsort(owned[kept], kind="stable")
    owned, partner, together = (x[kept][order] for x in (owned, partner, together))
    owned, first = np.unique(owned, return_index=True)
    shared = lines.sparkSession.sparkContext.broadcast(
        (catalogue, owned, np.r_[first, len(partner)], np.searchsorted(catalogue, partner).astype(np.int32), together))

    buyers = distinct_orders(orders.select("order_id", "customer_id")).join(
        customers.select("customer_id"), "customer_id", "left_semi")
    bought = lines.where("product_id IS NOT NULL").select("order_id", "product_id").join(buyers, "order_id")
    return bought.groupBy("customer_id").agg(F.collect_set("product_id").alias("bought")).mapInArrow(
        _best_partners(shared, top), "customer_id long, rank int, product_id long, score long")


FIVE_SUGGESTIONS_PER_CUSTOMER_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE product_id IS NOT NULL),
bought AS (SELECT DISTINCT customer_id, product_id FROM l JOIN shop_orders USING (order_id)
           WHERE customer_id IN (SELECT customer_id FROM shop_customers)),
pairs AS (SELECT a.product_id AS owned, b.product_id AS other, count(*) AS n
          FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
scores AS (SELECT customer_id, other AS product_id, sum(n) AS score FROM bought JOIN pairs ON owned = product_id
           WHERE other IN (SELECT product_id FROM catalog_products) GROUP BY ALL)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id)::INT AS rank,
       product_id, score::BIGINT AS score
FROM scores ANTI JOIN bought USING (customer_id, product_id)
QUALIFY rank <= 5
"""
