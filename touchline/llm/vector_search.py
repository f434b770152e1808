"""Exact top-k inner-product search by branch and bound over blocks of dimensions.

Candidate vectors are kept in vertical layout (one row per dimension).  For a query the
scores grow dimension block by dimension block; what the remaining dimensions can still
add is bounded by the remaining lengths of both vectors, and candidates whose upper bound
falls below the k-th best lower bound are dropped before the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSION_BLOCK = 16
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 2048


def whole_steps(vector: Column, steps: int = 256) -> Column:
    """Each component as the whole number ``floor(steps * x)``; null unless all components are finite numbers."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * steps).cast("long")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vertical layout: one row per dimension, zeros where a vector is shorter."""
    out = np.zeros((width, len(vectors)))
    for i, v in enumerate(vectors):
        out[: len(v), i] = v
    return out


def top_of_block(query: np.ndarray, own: np.ndarray, columns: np.ndarray, rest: np.ndarray, ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates of one block, ties to the smaller id.

    ``own`` marks candidates that are the query's own row; ``rest[b]`` holds the
    candidates' lengths over the dimensions from block ``b`` on.
    """
    alive = np.flatnonzero(~own)
    scores = np.zeros(len(alive))
    for block, low in enumerate(range(0, len(query), DIMENSION_BLOCK)):
        high = low + DIMENSION_BLOCK
        part = columns[low:high] if len(alive) == columns.shape[1] else columns[low:high, alive]
        scores = scores + query[low:high] @ part
        if len(alive) <= k or high >= len(query):
            continue
        bound = np.linalg.norm(query[high:]) * rest[block + 1][alive] * (1 + 1e-9) + 1e-6
        lower = scores - bound
        kept = scores + bound >= np.partition(lower, len(lower) - k)[len(lower) - k]
        alive, scores = alive[kept], scores[kept]
    best = np.lexsort((ids[alive], -scores))[:k]
    return ids[alive[best]], scores[best]


def search(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of every query row with all rows but its own id.

    Columns: query_id, rank (from 1), the candidate's id, score.  ``vector_col`` holds
    whole numbers; products must stay below 2**53, where doubles are exact.  Null ids and
    null vectors take no part; shorter vectors count as filled up with zeros; repeated
    rows are separate candidates; equal scores go to the smaller id.

    Queries and candidates are cut into blocks, and each pair of blocks is one piece of
    work that yields ``k`` rows per query.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), is_query.alias("q"))
    rows = rows.filter("id IS NOT NULL AND v IS NOT NULL")
    n, queries = rows.agg(F.count("*"), F.count(F.when(F.col("q"), 1))).first()
    n_blocks, q_blocks = max(1, -(-n // CANDIDATE_BLOCK)), max(1, -(-queries // QUERY_BLOCK))
    block = lambda count, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(count))
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.select("id", "v", block(n_blocks, 1).cast("int").alias("c"), every(q_blocks).alias("b"))
    asked = rows.filter("q").select("id", "v", block(q_blocks, 2).cast("int").alias("b"), every(n_blocks).alias("c"))

    def pair(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype("int64")
        width = max(left.v.map(len).max(), right.v.map(len).max())
        columns, wanted, ids = _matrix(right.v, width), _matrix(left.v, width), right.id.to_numpy()
        squares = [np.sum(columns[low: low + DIMENSION_BLOCK] ** 2, axis=0) for low in range(0, width, DIMENSION_BLOCK)]
        rest = [np.sqrt(np.sum(squares[b:], axis=0)) for b in range(len(squares))]
        out = []
        for i, query in enumerate(left.id):
            found, scores = top_of_block(wanted[:, i], ids == query, columns, rest, ids, k)
            out.append(pd.DataFrame({"query_id": query, "id": found, "score": scores.astype(np.int64)}))
        return pd.concat(out)

    found = asked.groupBy("b", "c").cogroup(candidates.groupBy("b", "c")).applyInPandas(
        pair, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
