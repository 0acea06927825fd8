"""Dense numbering of rows within groups of any size.

A window over a whole group would sort it in one task. Here the rows are
range-partitioned, so a large group spreads over many tasks; each task's share
of a group is counted, and a prefix sum over those counts (one row per task and
group) gives every share its first number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.names import free_name
from tradewind.workspace import checkpoint_root


def with_positions(rows: DataFrame, group: list[str], order: list[str], name: str = "position") -> DataFrame:
    """Add ``name``: the place of each row within its ``group`` by ``order``, from 0 without gaps.

    Nulls form a group of their own and sort first. Rows equal in ``order``
    are numbered in an arbitrary order, which a checkpoint then fixes.
    """
    checkpoint_root(rows.sparkSession)
    task, serial, first, before = (free_name([*rows.columns, name], c) for c in ("_task", "_serial", "_first", "_before"))
    keys = [*group, *order]
    placed = (
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .select("*", F.spark_partition_id().alias(task), F.monotonically_increasing_id().alias(serial))
        .checkpoint()
    )
    shares = placed.groupBy(*group, task).agg(F.min(serial).alias(first), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*group).orderBy(task).rowsBetween(Window.unboundedPreceding, -1)
    starts = shares.select(
        *[F.col(c).alias(f"_start_{i}") for i, c in enumerate(group)],
        F.col(task).alias("_start_task"),
        first,
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias(before),
    )
    same = [placed[c].eqNullSafe(starts[f"_start_{i}"]) for i, c in enumerate(group)]
    joined = placed.join(starts, [placed[task] == starts["_start_task"], *same])
    return joined.select(*[placed[c] for c in rows.columns], (F.col(before) + F.col(serial) - F.col(first)).alias(name))
