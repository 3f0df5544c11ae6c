"""Approximate nearest neighbours by a permutation index.

A sample of a block's vectors serves as its pivots.  Every vector is represented by
the order of its nearest pivots, and posted under each of them with its place
in that order.  Vectors that see the pivots in a similar order lie near each
other, so a query ranks the vectors by the footrule distance of the orders
(the sum of differences in place) and computes true inner products only for
the best ranked part.

How well these orders tell near from far depends on the vectors: the more
dimensions they fill, the less.  So some queries are compared with a whole
block first, and the ranked part grows until it holds nearly all vectors that
are truly nearest to them.

The index is cut into blocks, each of vectors with the same number of
components.  A block holds, for each pivot, the places at
which its vectors list that pivot: the pivot's inverted file, kept dense
because half of the vectors stand in it.  Equal vectors are indexed and
searched once.

Of vectors in the same direction the longer one has the larger inner product,
but sees the pivots in the same order.  So indexed vectors get one more
coordinate that makes them all equally long, and queries get a zero there:
inner products stay as they are, and near then means large.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcela.llm.common import settle

PIVOTS = 256
# Nearest pivots that represent a vector.
PREFIX = 128
# Least part of each block, best by footrule, whose inner products are computed.
RERANKED = 0.25
# Part of the truly nearest vectors that the ranked part must hold, and the queries it is measured on.
RECALL = 0.98
MEASURED_QUERIES = 64
# Vectors and queries that one task compares.
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id`` and ``vector`` of the rows that can be searched: neither null, zero, nor with null or non-finite components."""
    value = F.col(vector_column).cast("array<double>")
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), value.alias("vector"))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, prefix: int) -> np.ndarray:
    """For each pivot (row) its place in each vector's order; ``prefix`` where it isn't among the nearest."""
    prefix = min(prefix, len(pivots))
    nearest = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :prefix]
    places = np.full((len(vectors), len(pivots)), prefix, "u1" if prefix < 256 else "i4")
    np.put_along_axis(places, nearest, np.arange(prefix, dtype=places.dtype)[None], axis=1)
    return np.ascontiguousarray(places.T)


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """``vectors`` with a coordinate added that makes each as long as ``longest``."""
    missing = longest**2 - np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(missing, 0.0))])


def _search(queries: np.ndarray, vectors: np.ndarray, pivots: int, prefix: int, reranked: float, count: int):
    """Yields for each query the places and inner products of its best vectors in a block."""
    raised = lifted(vectors, np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max()))
    chosen = raised[np.random.default_rng(0).permutation(len(vectors))[:pivots]]
    posted = pivot_orders(raised, chosen, prefix)
    asked = pivot_orders(np.column_stack([queries, np.zeros(len(queries))]), chosen, prefix)

    def footrule(k: int) -> np.ndarray:
        total = np.zeros(len(vectors), "u4")
        for pivot in np.flatnonzero(asked[:, k] < prefix):
            place = asked[pivot, k]
            total += np.maximum(posted[pivot], place) - np.minimum(posted[pivot], place)
        return total

    depth = max(int(np.ceil(reranked * len(vectors))), 10 * count)
    if depth < len(vectors):
        needed = []
        for k in np.unique(np.linspace(0, len(queries) - 1, MEASURED_QUERIES).astype(int)):
            far = footrule(k)
            true = np.argpartition(-(vectors @ queries[k]), count - 1)[:count]
            needed.append(np.searchsorted(np.sort(far), far[true], side="right"))
        depth = max(depth, int(np.quantile(np.concatenate(needed), RECALL, method="higher")))
    for k, query in enumerate(queries):
        near = np.argpartition(footrule(k), depth - 1)[:depth] if depth < len(vectors) else np.arange(len(vectors))
        products = vectors[near] @ query
        # All ties with the last place stay: ids decide between them later.
        best = products >= np.partition(products, -count)[-count] if len(products) > count else np.ones(len(products), bool)
        yield near[best], products[best]


def nearest(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    reranked: float = RERANKED,
    pivots: int = PIVOTS,
    prefix: int = PREFIX,
) -> DataFrame:
    """The ``count`` rows of ``vectors`` nearest to each row of ``queries`` by inner product.

    Returns query_id, rank (from 1), vec_id and score, nearest first and ties
    by smaller id; a query never finds its own id, and finds fewer rows if
    there are fewer.  Rows that ``usable`` refuses take no part, and vectors
    are compared with those of as many components.  Rows that repeat an id
    with the same vector count once.  ``reranked`` is the least part of the
    vectors whose inner products are computed.
    """
    rows = settle(usable(vectors, id_column, vector_column).distinct(), "vectors")
    # Of equal vectors only the smallest ids can be among the nearest; one more than asked, as a query skips itself.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    copies = rows.withColumn("place", place).where(F.col("place") <= count + 1)
    distinct = settle(copies.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")), "distinct-vectors")

    asked = settle(usable(queries, id_column, vector_column).distinct(), "queries")
    # A query vector is searched once, under its smallest id, for all ids that have it.
    searched = settle(asked.groupBy("vector").agg(F.min("id").alias("search")), "searches")
    blocks, query_blocks = (max(1, -(-frame.count() // size)) for frame, size in ((distinct, BLOCK_VECTORS), (searched, BLOCK_QUERIES)))

    def spread(frame: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Deal rows over their own blocks, and repeat them for each block of the other side."""
        # Both sides need keys of one type, or equal ones would go to different partitions.
        dealt = frame.withColumn(own, F.pmod(F.xxhash64("vector"), F.lit(parts)).cast("int"))
        repeated = dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))
        return repeated.withColumn("components", F.size("vector")).groupBy("components", "block", "query_block")

    def compare(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(block):
            # In the same order in every run, as pivots and measured queries are chosen by place.
            queries, block = queries.sort_values("search"), block.sort_values("ids", key=lambda ids: ids.str[0])
            matrix, wanted, ids = np.vstack(block["vector"]), np.vstack(queries["vector"]), block["ids"].to_numpy()
            hits = _search(wanted, matrix, pivots, prefix, reranked, count + 1)
            for search, (near, scores) in zip(queries["search"], hits):
                found = sorted((-score, i) for place, score in zip(near, scores) for i in ids[place])
                out += [(search, i, -score) for score, i in found[: count + 1]]
        return pd.DataFrame(out, columns=["search", "vec_id", "score"])

    left = spread(searched, "query_block", query_blocks, "block", blocks)
    right = spread(distinct, "block", blocks, "query_block", query_blocks)
    found = left.cogroup(right).applyInPandas(compare, "search long, vec_id long, score double")

    def best(frame: DataFrame, key: str, most: int) -> DataFrame:
        order = Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
        return frame.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    members = asked.join(searched, "vector").select(F.col("id").alias("query_id"), "search")
    answers = members.join(best(found, "search", count + 1).drop("rank"), "search").where("vec_id <> query_id")
    return best(answers, "query_id", count).select("query_id", "rank", "vec_id", "score")
