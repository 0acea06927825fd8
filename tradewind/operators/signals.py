"""Trade-by-trade signals: returns, jumps, sessions, EWMA and cross-symbol correlation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.timecols import MICROS_PER_MINUTE, utc_minute
from tradewind.operators.bars import minute_closes
from tradewind.operators.sequences import ewma, with_previous
from tradewind.operators.trades import notional

TS = "trade_timestamp"


def trade_order() -> list[Column]:
    """Per-symbol trade order: time, then batch, then price, then volume (ascending, nulls first)."""
    return [F.col(TS), F.col("batch_id"), F.col("price"), F.col("volume")]


def _positive_priced(trades: DataFrame) -> DataFrame:
    return trades.filter(F.col("symbol").isNotNull() & F.col(TS).isNotNull() & (F.col("price") > 0))


def trade_returns(trades: DataFrame) -> DataFrame:
    prev = with_previous(_positive_priced(trades), ["symbol"], trade_order(), ["price"])
    return prev.filter(F.col("prev_price").isNotNull()).select(
        "symbol", TS, "price", "prev_price", F.ln(F.col("price") / F.col("prev_price")).alias("log_return")
    )


def price_jumps(trades: DataFrame, threshold: float = 0.05) -> DataFrame:
    prev = with_previous(_positive_priced(trades), ["symbol"], trade_order(), ["price"])
    change = F.col("price") / F.col("prev_price") - 1
    return (
        prev.filter(F.col("prev_price").isNotNull())
        .withColumn("change", change)
        .filter(F.abs("change") > threshold)
        .select("symbol", TS, "price", "prev_price", "change", "batch_id")
    )


def ewma_price(trades: DataFrame, alpha: float = 0.1, staging: str | None = None) -> DataFrame:
    rows = trades.filter(F.col("symbol").isNotNull() & F.col(TS).isNotNull() & F.col("price").isNotNull())
    rows = rows.select("symbol", TS, "batch_id", "price", "volume")
    return ewma(rows, alpha, trade_order(), staging=staging).select("symbol", "seq", TS, "price", "ewma")


def trading_sessions(trades: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Activity sessions per symbol, split where trades are more than ``gap_seconds`` apart.

    Trades in one UTC minute are less than a minute apart, so for gaps of at
    least a minute no session breaks inside a minute: trades are first reduced
    to per-minute summaries (partial aggregation) and only those are ordered.
    """
    if gap_seconds < 60:
        raise ValueError("sessions are built from minute summaries; the gap must be at least 60 seconds")
    minutes = (
        trades.filter(F.col("symbol").isNotNull() & F.col(TS).isNotNull())
        .groupBy("symbol", utc_minute(TS).alias("minute"))
        .agg(
            F.min(TS).alias("first"),
            F.max(TS).alias("last"),
            F.count(F.lit(1)).alias("n"),
            F.sum(notional()).alias("pv"),
        )
    )
    w = Window.partitionBy("symbol").orderBy("minute")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(w))
    starts = minutes.withColumn("_new", F.when(gap.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0))
    sessions = starts.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return sessions.groupBy("symbol", "_session").agg(
        F.min("first").alias("session_start"),
        F.max("last").alias("session_end"),
        F.sum("n").alias("trades"),
        F.coalesce(F.sum("pv"), F.lit(0.0)).alias("notional"),
    ).drop("_session")


def most_traded_symbols(trades: DataFrame, k: int) -> DataFrame:
    counts = trades.filter(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    # A top-k the planner runs as a per-partition top-k and one small merge.
    return counts.orderBy(F.desc("rows"), F.asc("symbol")).limit(k).select("symbol")


def return_correlation(trades: DataFrame, k: int = 20, min_pairs: int = 3) -> DataFrame:
    """Pearson correlation of 1-minute log returns between pairs of the k most traded symbols."""
    top = most_traded_symbols(trades, k)
    closes = minute_closes(trades.join(top, "symbol", "left_semi"))
    w = Window.partitionBy("symbol").orderBy("minute")
    prev_minute = F.lag("minute").over(w)
    prev_close = F.lag("close").over(w)
    rets = closes.select(
        "symbol",
        "minute",
        F.when(F.unix_micros("minute") - F.unix_micros(prev_minute) == MICROS_PER_MINUTE, F.ln(F.col("close") / prev_close)).alias("r"),
    ).filter(F.col("r").isNotNull())
    a = rets.select(F.col("symbol").alias("symbol_a"), "minute", F.col("r").alias("x"))
    b = rets.select(F.col("symbol").alias("symbol_b"), "minute", F.col("r").alias("y"))
    pairs = a.join(b, "minute").filter(F.col("symbol_a") < F.col("symbol_b"))
    stats = pairs.groupBy("symbol_a", "symbol_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
        F.covar_pop("x", "y").alias("cxy"),
    )
    corr = F.when(
        (F.col("n") >= min_pairs) & (F.col("vx") > 0) & (F.col("vy") > 0),
        F.col("cxy") / F.sqrt(F.col("vx") * F.col("vy")),
    )
    all_pairs = top.select(F.col("symbol").alias("symbol_a")).join(
        top.select(F.col("symbol").alias("symbol_b")), F.col("symbol_a") < F.col("symbol_b")
    )
    return (
        all_pairs.join(stats, ["symbol_a", "symbol_b"], "left")
        .select("symbol_a", "symbol_b", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), corr.alias("correlation"))
    )
