"""Requested tickers against the symbol directory, and the subscription filter on trades.

Matching is exact and case-sensitive. The valid-ticker set is bounded by the
request list, so the semi-join that applies it to the trade stream is a
broadcast-sized build side; the planner still checks its estimated size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.directory import strip_blanks


def listed_symbols(directory: DataFrame) -> DataFrame:
    return directory.select("symbol").filter(F.col("symbol").isNotNull()).distinct()


def valid_tickers(requests: DataFrame, directory: DataFrame) -> DataFrame:
    return (
        requests.filter(F.col("symbol").isNotNull())
        .join(listed_symbols(directory), "symbol", "left_semi")
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_requested_at"))
    )


def valid_symbol_set(requests: DataFrame, directory: DataFrame) -> DataFrame:
    return requests.select("symbol").filter(F.col("symbol").isNotNull()).distinct().join(
        listed_symbols(directory), "symbol", "left_semi"
    )


def rejected_tickers(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Requested values with no exact listing, with a near match where only case or blanks differ."""
    listed = listed_symbols(directory)
    rejected = (
        requests.join(listed, "symbol", "left_anti")
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("requests"))
    )

    def norm(c):
        return F.upper(strip_blanks(c))

    candidates = listed.select(F.col("symbol").alias("near_match"), norm(F.col("symbol")).alias("_norm"))
    near = (
        rejected.filter(F.col("symbol").isNotNull())
        .select(F.col("symbol").alias("_requested"), norm(F.col("symbol")).alias("_norm"))
        .join(candidates, "_norm")
        .groupBy("_requested")
        .agg(F.min("near_match").alias("near_match"))
    )
    return rejected.join(near, F.col("symbol") == F.col("_requested"), "left").select("symbol", "requests", "near_match")


def subscribed(trades: DataFrame, valid: DataFrame) -> DataFrame:
    """Trades whose symbol is a valid ticker (stream-static semi-join), columns as given."""
    return trades.join(valid, "symbol", "left_semi").select(*trades.columns)


def subscription_activity(trades: DataFrame, valid: DataFrame) -> DataFrame:
    counts = (
        subscribed(trades, valid)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("trades"), F.max("trade_timestamp").alias("last_trade"))
    )
    return valid.join(counts, "symbol", "left").select(
        "symbol", F.coalesce("trades", F.lit(0)).cast("bigint").alias("trades"), "last_trade"
    )
