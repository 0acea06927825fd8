"""Compare a set of query vectors with all vectors of a table, in blocks.

Candidates and queries are dealt by hash into groups of bounded size, and each
group of one meets each group of the other. That grid of pairs is what Spark
shuffles and what its tasks share; no task sees more than one pair of groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows in a group, on average.
QUERIES, CANDIDATES = 2_048, 4_096

#: From (candidate ids, candidates, query ids, queries) to (query id, candidate id, score) of what each query found.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _matrices(rows: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Ids and usable vectors by width: not null or empty, all components present and finite."""
    found: dict[int, list[tuple[int, np.ndarray]]] = {}
    for key, vector in zip(rows.column("vec_id").to_pylist(), rows.column("embedding").combine_chunks(), strict=True):
        if key is None or not vector.is_valid or not len(vector.values) or vector.values.null_count:
            continue
        values = vector.values.to_numpy().astype(np.float64)
        if np.isfinite(values).all():
            found.setdefault(len(values), []).append((key, values))
    return {width: (np.asarray([k for k, _ in r], dtype=np.int64), np.stack([v for _, v in r])) for width, r in found.items()}


def search_grid(vectors: DataFrame, is_query: Column, search: Search, score_type: str) -> DataFrame:
    """Run ``search`` on every pair of a candidate group and a query group; columns ``query_id``, ``vec_id``, ``score``.

    Vectors that are null, empty, or hold a null or non-finite component take
    no part. Only vectors of equal width are compared.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    columns, lines = (max(1, math.ceil(n / size)) for n, size in ((rows.count(), CANDIDATES), (rows.where(is_query).count(), QUERIES)))
    dealt = F.xxhash64("vec_id")

    def spread(groups: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))

    candidates = rows.withColumn("column", F.pmod(dealt, F.lit(columns)).cast("int")).withColumn("line", spread(lines))
    queries = rows.where(is_query).withColumn("line", F.pmod(dealt, F.lit(lines)).cast("int")).withColumn("column", spread(columns))
    kind = pa.int64() if score_type == "long" else pa.float64()

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        own, asked = _matrices(left), _matrices(right)
        parts = [search(*own[width], *asked[width]) for width in asked if width in own]
        joined = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0)] * 3
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "vec_id", "score"), joined, (pa.int64(), pa.int64(), kind), strict=True)})

    return (
        candidates.groupBy("column", "line")
        .cogroup(queries.groupBy("column", "line"))
        .applyInArrow(compare, f"query_id long, vec_id long, score {score_type}")
    )


def best_ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of all that each query found: highest score first, ties to the smaller ``vec_id``."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
