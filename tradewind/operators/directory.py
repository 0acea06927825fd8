"""The symbol directory: clean one-row-per-symbol views and listing conflicts.

The directory is a fixed-size dimension (one row per listing), so joins
against its per-symbol views are left to the planner, which broadcasts them
while their estimated size stays under ``spark.sql.autoBroadcastJoinThreshold``
and falls back to a shuffle join beyond it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNLISTED = "unlisted"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def directory_current(directory: DataFrame) -> DataFrame:
    """One row per symbol: the listing with the smallest (kind, exchange, currency) and cleaned labels."""
    return directory.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("listings"),
        F.min(F.struct("kind", "exchange", "currency")).alias("_pick"),
        F.min(strip_blanks(F.col("display_symbol"))).alias("display_symbol"),
        F.min(strip_blanks(F.col("description"))).alias("description"),
        F.min("listed_on").alias("listed_on"),
    ).select(
        "symbol",
        "listings",
        F.col("_pick.kind").alias("kind"),
        F.col("_pick.exchange").alias("exchange"),
        F.col("_pick.currency").alias("currency"),
        "display_symbol",
        "description",
        "listed_on",
    )


def directory_conflicts(directory: DataFrame) -> DataFrame:
    """Symbols listed more than once, with how many distinct labels their listings carry."""
    return (
        directory.groupBy("symbol")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.countDistinct("description").alias("descriptions"),
            F.countDistinct("kind").alias("kinds"),
            F.countDistinct("exchange").alias("exchanges"),
            F.min("listed_on").alias("first_listed_on"),
        )
        .filter(F.col("listings") >= 2)
    )


def symbol_kinds(directory: DataFrame) -> DataFrame:
    """``(symbol, kind, exchange, currency)`` per listed symbol: smallest kind, then exchange; smallest currency."""
    return directory.filter(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.min(F.struct("kind", "exchange")).alias("_ke"),
        F.min("currency").alias("currency"),
    ).select("symbol", F.col("_ke.kind").alias("kind"), F.col("_ke.exchange").alias("exchange"), "currency")


def with_kind(trades: DataFrame, directory: DataFrame) -> DataFrame:
    """Attach kind and exchange from the directory; unlisted symbols get ``unlisted`` for both."""
    kinds = symbol_kinds(directory).select("symbol", "kind", "exchange")
    return trades.join(kinds, "symbol", "left").withColumn("kind", F.coalesce("kind", F.lit(UNLISTED))).withColumn(
        "exchange", F.coalesce("exchange", F.lit(UNLISTED))
    )
