"""Conversations as rows in the order in which they were said."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_turn_order(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` with each conversation in one partition, by turn (nulls first), role and text."""
    columns = ["conv_id", "turn", "role", "text"]
    return turns.select(*[F.col(c) for c in columns]).repartition("conv_id").sortWithinPartitions(*columns)
