"""Approximate nearest neighbours by cosine, with a vantage-point tree per group of rows.

Each node of a tree holds one vector, the vantage point, and divides the others
at their median distance from it. The triangle inequality says which halves a
search can skip. ``REACH`` scales the distance within which the other half is
still searched: 1 gives exact results, less gives up some for speed.
Distances are those between vectors of length one, which order like cosines.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.llm.vectors import best_ranked, search_grid

LEAF = 128
REACH = 0.6
#: Distances differ by so much at most through rounding.
ROUNDING = 1e-7


class VantagePointTree:
    def __init__(self, units: np.ndarray, ids: np.ndarray) -> None:
        self.units, self.ids = units, ids
        self.root = self._build(np.arange(len(ids)))

    def _build(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF:
            return (rows,)
        distances = _distances(self.units[rows], self.units[rows[:1]])[:, 0]
        order = np.argsort(distances[1:], kind="stable") + 1
        half = len(order) // 2
        return rows[:1], float(distances[order[half]]), self._build(rows[order[:half]]), self._build(rows[order[half:]])

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers (-1: none) and distances of the ``k`` nearest found for each query, itself left out."""
        rows, distances = np.full((len(queries), k), -1), np.full((len(queries), k), np.inf)

        def offer(asked: np.ndarray, offered: np.ndarray) -> np.ndarray:
            """Measure ``offered`` rows for the ``asked`` queries and keep the ``k`` best; return the distances."""
            new = _distances(queries[asked], self.units[offered])
            usable = np.where(self.ids[offered] == query_ids[asked, None], np.inf, new)
            both = np.concatenate([distances[asked], usable], axis=1)
            which = np.concatenate([rows[asked], np.broadcast_to(offered, new.shape)], axis=1)
            ties = np.where(which < 0, np.iinfo(np.int64).max, self.ids[which])
            best = np.lexsort((ties, np.round(both, 7)), axis=1)[:, :k]
            distances[asked], rows[asked] = np.take_along_axis(both, best, 1), np.take_along_axis(which, best, 1)
            return new

        def visit(node: tuple, asked: np.ndarray) -> None:
            if not len(asked):
                return
            if len(node) == 1:
                offer(asked, node[0])
                return
            point, radius, inner, outer = node
            gap = offer(asked, point)[:, 0] - radius
            for near, far, side in ((inner, outer, gap < 0), (outer, inner, gap >= 0)):
                visit(near, asked[side])
                within = np.abs(gap[side]) <= reach * distances[asked[side], -1] + ROUNDING
                visit(far, asked[side][within])

        if len(self.ids):
            visit(self.root, np.arange(len(queries)))
        return np.where(np.isfinite(distances), rows, -1), distances


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * (a @ b.T)))


def nearest_by_cosine(vectors: DataFrame, is_query: Column, k: int = 5, reach: float = REACH) -> DataFrame:
    """The nearest ``k`` vectors found for each query vector: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``score`` is the exact cosine in double precision. Vectors of length zero
    take no part, like those that ``search_grid`` leaves out.
    """

    def search(ids: np.ndarray, candidates: np.ndarray, query_ids: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, ...]:
        own, asked = (np.sqrt((m * m).sum(axis=1)) for m in (candidates, queries))
        ids, candidates, own = ids[own > 0], candidates[own > 0], own[own > 0]
        query_ids, queries, asked = query_ids[asked > 0], queries[asked > 0], asked[asked > 0]
        tree = VantagePointTree(candidates / own[:, None], ids)
        rows, _ = tree.search(queries / asked[:, None], query_ids, k, reach)
        query, place = np.nonzero(rows >= 0)
        row = rows[query, place]
        cosine = (candidates[row] * queries[query]).sum(axis=1) / (own[row] * asked[query])
        return query_ids[query], ids[row], cosine

    return best_ranked(search_grid(vectors, is_query, search, "double"), k)


def every_fiftieth(vectors: DataFrame) -> DataFrame:
    """Search with every row whose id is divisible by 50."""
    return nearest_by_cosine(vectors, F.col("vec_id") % 50 == 0)
