"""Exact top-k inner products by branch and bound over blocks of dimensions.

Candidates lie column by column. Partial products grow one block of dimensions
at a time; after each block, a candidate whose partial product plus the most
that its remaining dimensions could add (the product of both remainders'
norms) stays below the query's k-th best certain score is dropped, and the
survivors are packed together before the next block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 16
CANDIDATES, QUERIES = 8_192, 4_096


def _remainders(vectors: np.ndarray, starts: list[int]) -> np.ndarray:
    """Norm of each column's part from each start on."""
    squares = vectors.astype(np.float64) ** 2
    return np.sqrt(np.stack([squares[start:].sum(0) for start in starts]))


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, columns: np.ndarray, ids: np.ndarray,
                  k: int) -> list[tuple[int, int, int]]:
    """``(query_id, vec_id, score)`` of each query's k best among ``columns`` (dimensions by candidates)."""
    starts = list(range(0, len(columns), DIMENSIONS))
    norms, query_norms = _remainders(columns, [*starts[1:], len(columns)]), _remainders(queries.T, [*starts[1:], len(columns)])
    wide, best = columns.astype(np.float64), []
    first = queries[:, :DIMENSIONS].astype(np.float64) @ wide[:DIMENSIONS]
    for q, query in enumerate(queries):
        alive = np.flatnonzero(ids != query_ids[q])
        partial = first[q, alive]
        for block, start in enumerate(starts):
            if block:
                partial = partial + query[start:start + DIMENSIONS].astype(np.float64) @ wide[start:start + DIMENSIONS, alive]
            if len(alive) > k:
                slack = norms[block, alive] * query_norms[block, q] * (1 + 1e-9) + 1e-9 * np.abs(partial)
                certain = np.partition(partial - slack, -k)[-k]
                stay = partial + slack >= certain
                alive, partial = alive[stay], partial[stay]
        scores = query @ columns[:, alive]
        for i in np.lexsort((ids[alive], -scores))[:k]:
            best.append((int(query_ids[q]), int(ids[alive[i]]), int(scores[i])))
    return best


def top_products(embeddings: DataFrame, k: int = 5, every: int = 50, scale: int = 256) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k largest inner products of every query with all other rows.

    Components become ``floor(scale * x)``. Queries are the rows of
    ``embeddings(vec_id, embedding)`` whose vec_id is divisible by ``every``;
    a row never finds itself. Ties go to the smaller vec_id. Vectors that are
    null or empty, or hold null or non-finite components, take no part, nor do
    rows without an id; repeats of an id and vector count once, and vectors
    of different lengths never meet. Sums must fit a long.

    Candidates and queries are dealt into blocks of bounded size, and every
    query block meets every candidate block of its length in a task of its own.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & (F.size(value) > 0) & F.coalesce(finite, F.lit(False)))
    vectors = usable.select(F.col("vec_id").cast("long").alias("vec_id"),
                            F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")) \
        .distinct().withColumn("size", F.size("v"))
    asked = vectors.where(F.col("vec_id") % every == 0)
    rows, columns = asked.count() // QUERIES + 1, vectors.count() // CANDIDATES + 1
    place = F.xxhash64("vec_id")
    left = asked.select("size", F.pmod(place, F.lit(rows)).alias("i"), "vec_id", "v",
                        F.explode(F.expr(f"sequence(0L, {columns - 1}L)")).alias("j"))
    right = vectors.select("size", F.pmod(place, F.lit(columns)).alias("j"), "vec_id", "v",
                           F.explode(F.expr(f"sequence(0L, {rows - 1}L)")).alias("i"))

    def search(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(candidates):
            found = best_in_block(np.stack(queries["v"]), queries["vec_id"].to_numpy(),
                                  np.ascontiguousarray(np.stack(candidates["v"]).T), candidates["vec_id"].to_numpy(), k)
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    keys = ["size", "i", "j"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)) \
        .applyInPandas(search, "query_id long, vec_id long, score long").distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
