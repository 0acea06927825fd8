"""Bounded samples for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_by_hash(rows: DataFrame, key: str, at_most: int) -> DataFrame:
    """The ``at_most`` rows with the smallest hash of ``key``: the same rows on every run.

    Only the key is sorted; the chosen keys, a table bounded by ``at_most``,
    are then joined back to the rows.
    """
    chosen = (
        rows.where(F.col(key).isNotNull())
        .select(F.col(key).alias("_chosen"))
        .distinct()
        .orderBy(F.xxhash64("_chosen"), "_chosen")
        .limit(at_most)
    )
    return rows.join(F.broadcast(chosen), F.col(key) == F.col("_chosen"), "left_semi")
