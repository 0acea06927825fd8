"""Approximate profiles with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.timecols import utc_hour

TS = "trade_timestamp"


def approx_distinct_symbols_hourly(detail: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct symbols per UTC hour.

    With a relative standard deviation of 1 %, the stated 5 % bound is five
    standard deviations; small hours are counted exactly by the sparse sketch.
    Copies never change a distinct count, so no replay removal is needed.
    """
    return (
        detail.filter(F.col(TS).isNotNull())
        .groupBy(utc_hour(TS).alias("hour"))
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("symbol", relative_sd).alias("symbols_estimate"))
    )


def approx_price_quantiles(trades: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile price per symbol (rank error at most n / accuracy)."""
    q = F.percentile_approx("price", [0.5, 0.95, 0.99], accuracy)
    return (
        trades.filter(F.col("symbol").isNotNull() & F.col("price").isNotNull())
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("symbol", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))
    )


def heavy_hitter_symbols(detail: DataFrame, share_percent: int = 1) -> DataFrame:
    """Symbols with at least ``share_percent`` percent of an hour's rows (compared in integers, so 1 % is exact).

    The per-(hour, symbol) counts come from a partially aggregated hash
    aggregate, so each task ships at most one row per (hour, symbol) it saw;
    a frequency sketch would not remove that shuffle, and exact counts meet
    any error bound.
    """
    rows = detail.filter(F.col("symbol").isNotNull() & F.col(TS).isNotNull()).withColumn("hour", utc_hour(TS))
    per_symbol = rows.groupBy("hour", "symbol").agg(F.count(F.lit(1)).alias("count_estimate"))
    per_hour = rows.groupBy("hour").agg(F.count(F.lit(1)).alias("hour_rows"))
    return (
        per_symbol.join(per_hour, "hour")
        .filter(F.col("count_estimate") * 100 >= F.lit(share_percent) * F.col("hour_rows"))
        .select("hour", "symbol", "hour_rows", "count_estimate")
    )
