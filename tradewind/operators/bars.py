"""Aggregates of trades over symbols and time: means, bars, VWAP, daily stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.timecols import utc_date, utc_hour, utc_minute
from tradewind.operators.trades import notional

TS = "trade_timestamp"


def _notional_or_zero():
    return F.coalesce(F.sum(notional()), F.lit(0.0))


def avg_notional(trades: DataFrame) -> DataFrame:
    """Mean of price * volume per (symbol, exact trade timestamp); nulls form their own groups."""
    return trades.groupBy("symbol", TS).agg(
        F.avg(notional()).alias("price_volume_multiply"),
        F.count(F.lit(1)).alias("trades"),
    )


def window_avg_notional(trades: DataFrame, width: str = "15 seconds") -> DataFrame:
    """Mean notional per symbol over tumbling event-time windows."""
    return (
        trades.filter(F.col(TS).isNotNull())
        .groupBy("symbol", F.window(TS, width).alias("w"))
        .agg(F.avg(notional()).alias("avg_notional"), F.count(F.lit(1)).alias("trades"))
        .select(
            "symbol",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "avg_notional",
            "trades",
        )
    )


def _priced(trades: DataFrame) -> DataFrame:
    return trades.filter(F.col("symbol").isNotNull() & F.col(TS).isNotNull() & F.col("price").isNotNull())


def minute_bars(trades: DataFrame) -> DataFrame:
    """OHLCV bars per (symbol, UTC minute); open/close break time ties by lowest/highest price."""
    return (
        _priced(trades)
        .groupBy("symbol", utc_minute(TS).alias("minute"))
        .agg(
            F.min_by("price", F.struct(TS, "price")).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", F.struct(TS, "price")).alias("close"),
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
            F.sum(notional()).alias("notional"),
            F.count(F.lit(1)).alias("trades"),
        )
    )


def filled_minute_bars(trades: DataFrame) -> DataFrame:
    """Minute bars with every minute between a symbol's first and last bar present.

    Each bar generates its own minute and the quiet ones up to the next bar of
    its symbol (found with ``lead`` over the bars, which are at most one row per
    minute). The quiet minutes repeat its close with zero volume.
    """
    bars = minute_bars(trades).withColumn("_next", F.lead("minute").over(Window.partitionBy("symbol").orderBy("minute")))
    minute = F.expr("INTERVAL 1 MINUTE")
    until = F.coalesce(F.col("_next") - minute, F.col("minute"))
    every = bars.select("*", F.explode(F.sequence("minute", until, minute)).alias("_minute")).withColumn("filled", F.col("_minute") > F.col("minute"))

    def quiet(value, column: str):
        return F.when(F.col("filled"), value).otherwise(F.col(column)).alias(column)

    return every.select(
        "symbol",
        F.col("_minute").alias("minute"),
        *[quiet(F.col("close"), c) for c in ("open", "high", "low")],
        "close",
        quiet(F.lit(0.0), "volume"),
        quiet(F.lit(0).cast("bigint"), "trades"),
        "filled",
    )


def vwap_daily(trades: DataFrame) -> DataFrame:
    """VWAP, total volume and trade count per (symbol, UTC day)."""
    both = F.col("price").isNotNull() & F.col("volume").isNotNull()
    return (
        trades.filter(F.col("symbol").isNotNull() & F.col(TS).isNotNull())
        .groupBy("symbol", utc_date(TS).alias("day"))
        .agg(
            F.sum(notional()).alias("_pv"),
            F.sum(F.when(both, F.col("volume"))).alias("_v"),
            F.sum("volume").alias("total_volume"),
            F.count(F.lit(1)).alias("trades"),
        )
        .select("symbol", "day", F.try_divide("_pv", F.nullif("_v", F.lit(0.0))).alias("vwap"), "total_volume", "trades")
    )


def sliding_vwap(trades: DataFrame, width: str = "1 minute", slide: str = "15 seconds") -> DataFrame:
    """VWAP per symbol over sliding event-time windows."""
    return (
        trades.filter(
            F.col("symbol").isNotNull() & F.col(TS).isNotNull() & F.col("price").isNotNull() & F.col("volume").isNotNull()
        )
        .groupBy("symbol", F.window(TS, width, slide).alias("w"))
        .agg(F.sum(notional()).alias("_pv"), F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("trades"))
        .select(
            "symbol",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.try_divide("_pv", F.nullif("volume", F.lit(0.0))).alias("vwap"),
            "volume",
            "trades",
        )
    )


def symbol_day_stats(trades: DataFrame) -> DataFrame:
    return (
        trades.filter(F.col("symbol").isNotNull() & F.col(TS).isNotNull())
        .groupBy("symbol", utc_date(TS).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.min(TS).alias("first_trade"),
            F.max(TS).alias("last_trade"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
            _notional_or_zero().alias("notional"),
        )
    )


def top_symbols_by_notional(trades: DataFrame, k: int = 10) -> DataFrame:
    """The k symbols with the largest notional per UTC hour (ties by symbol)."""
    per = (
        trades.filter(F.col("symbol").isNotNull() & F.col(TS).isNotNull())
        .groupBy(utc_hour(TS).alias("hour"), "symbol")
        .agg(F.sum(notional()).alias("notional"), F.count(F.lit(1)).alias("trades"))
        .filter(F.col("notional").isNotNull())
    )
    rank = F.row_number().over(Window.partitionBy("hour").orderBy(F.desc("notional"), F.asc("symbol")))
    return (
        per.withColumn("rank", rank.cast("int"))
        .filter(F.col("rank") <= k)
        .select("hour", "rank", "symbol", "notional", "trades")
    )


def last_trade_per_symbol(detail: DataFrame) -> DataFrame:
    """The latest trade per symbol; ties by batch, price, volume (nulls lowest)."""
    order = F.struct(TS, "batch_id", "price", "volume")
    return (
        detail.filter(F.col("symbol").isNotNull() & F.col(TS).isNotNull())
        .groupBy("symbol")
        .agg(F.max_by(F.struct(TS, "price", "volume", "batch_id"), order).alias("r"))
        .select("symbol", "r.*")
    )


def minute_closes(trades: DataFrame) -> DataFrame:
    """Close per (symbol, UTC minute) over trades with a positive price; highest price on time ties."""
    return (
        trades.filter(F.col("symbol").isNotNull() & F.col(TS).isNotNull() & (F.col("price") > 0))
        .groupBy("symbol", utc_minute(TS).alias("minute"))
        .agg(F.max_by("price", F.struct(TS, "price")).alias("close"))
    )


def realized_volatility_hourly(trades: DataFrame) -> DataFrame:
    """Sample std-dev of 1-minute log returns of closes within each (symbol, UTC hour)."""
    closes = minute_closes(trades).withColumn("hour", utc_hour("minute"))
    prev = F.lag("close").over(Window.partitionBy("symbol", "hour").orderBy("minute"))
    return (
        closes.withColumn("r", F.ln(F.col("close") / prev))
        .filter(F.col("r").isNotNull())
        .groupBy("symbol", "hour")
        .agg(F.count(F.lit(1)).alias("returns"), F.stddev_samp("r").alias("volatility"))
        .filter(F.col("returns") >= 2)
    )
