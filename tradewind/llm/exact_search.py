"""Exact top-k search by inner product: columnar branch and bound.

Candidates are stored dimension by dimension. A query adds up its products one
block of dimensions at a time. After each block, what the remaining dimensions
can still add is at most the product of the remaining lengths (Cauchy-Schwarz).
Candidates that cannot reach the k-th best score so far are dropped, and the
survivors are compacted before the next block.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.vectors import best_ranked, search_grid

DIMENSION_BLOCK = 16
#: Candidates scored in full first, to have a k-th best score from the start.
FIRST = 256
#: Inner products of whole numbers are exact in floating point up to here.
EXACT = float(1 << 53)


def top_inner_products(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query, the ``k`` candidates of largest integer inner product, its own row left out; ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    if np.abs(vectors).max() * np.abs(queries).max() * vectors.shape[1] >= EXACT:
        vectors, queries = vectors.astype(np.int64), queries.astype(np.int64)  # slower, exact to 63 bits
    vertical = np.ascontiguousarray(vectors.T)
    blocks = range(0, len(vertical), DIMENSION_BLOCK)
    left = np.stack([np.sqrt((vertical[b:].astype(float) ** 2).sum(axis=0)) for b in blocks])
    found = []
    for query_id, query in zip(query_ids, queries, strict=True):
        first = query @ vertical[:, :FIRST]
        first = first[ids[:FIRST] != query_id]
        bound = np.partition(first, len(first) - k)[len(first) - k] if len(first) >= k else -np.inf
        alive, scores = np.flatnonzero(ids != query_id), None
        for i, b in enumerate(blocks):
            part = vertical[b : b + DIMENSION_BLOCK]
            part = query[b : b + DIMENSION_BLOCK] @ (part if len(alive) == len(ids) else part[:, alive])
            scores = part if scores is None else scores + part
            if i + 1 < len(left) and np.isfinite(bound):
                reach = scores + left[i + 1][alive] * (np.sqrt((query[b + DIMENSION_BLOCK :].astype(float) ** 2).sum()) * (1 + 1e-9))
                keep = reach + 1e-6 >= bound
                if keep.sum() < 0.8 * len(keep):
                    alive, scores = alive[keep], scores[keep]
        if len(scores) > k:  # everything at the k-th score stays, then the smaller ids win
            keep = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
            alive, scores = alive[keep], scores[keep]
        best = np.lexsort((ids[alive], -scores))[:k]
        found.append((np.full(len(best), query_id), ids[alive[best]], scores[best].astype(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query vector, over components ``floor(scale * x)``.

    Columns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``. The query set
    may grow with the table: both are compared group by group. Scores are
    exact while they fit a 64-bit integer.
    """

    def search(ids: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, ...]:
        return top_inner_products(ids, np.floor(scale * candidates), query_ids, np.floor(scale * queries), k)

    return best_ranked(search_grid(vectors, is_query, search, "long"), k)


def every_twentieth(vectors: DataFrame) -> DataFrame:
    """Search with every row whose id is divisible by 20."""
    return nearest_by_inner_product(vectors, F.col("vec_id") % 20 == 0)
