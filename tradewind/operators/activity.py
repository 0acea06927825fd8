"""Activity profiles of the detail table: by kind, rollups, lag, quality and codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.numeric import array_gcd
from tradewind.functions.timecols import millis_between, utc_hour
from tradewind.operators.directory import with_kind
from tradewind.operators.trades import notional

TS = "trade_timestamp"


def activity_by_kind_hourly(trades: DataFrame, directory: DataFrame) -> DataFrame:
    rows = trades.filter(F.col("symbol").isNotNull() & F.col(TS).isNotNull())
    return (
        with_kind(rows, directory)
        .groupBy("kind", utc_hour(TS).alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.countDistinct("symbol").alias("symbols"),
            F.coalesce(F.sum(notional()), F.lit(0.0)).alias("notional"),
        )
    )


def notional_rollup(trades: DataFrame, directory: DataFrame) -> DataFrame:
    """Trades and notional by (kind, exchange, symbol) with subtotals and a grand total."""
    rows = with_kind(trades.filter(F.col("symbol").isNotNull()), directory)
    gid = F.col("_gid")
    level = F.when(gid == 0, "symbol").when(gid == 1, "exchange").when(gid == 3, "kind").otherwise("total")
    return (
        rows.rollup("kind", "exchange", "symbol")
        .agg(
            F.grouping_id("kind", "exchange", "symbol").alias("_gid"),
            F.count(F.lit(1)).alias("trades"),
            F.coalesce(F.sum(notional()), F.lit(0.0)).alias("notional"),
        )
        .select(level.alias("level"), "kind", "exchange", "symbol", "trades", "notional")
    )


def unlisted_symbols(trades: DataFrame, directory: DataFrame) -> DataFrame:
    listed = directory.select("symbol").filter(F.col("symbol").isNotNull())
    return (
        trades.filter(F.col("symbol").isNotNull())
        .join(listed, "symbol", "left_anti")
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("trades"), F.min(TS).alias("first_trade"), F.max(TS).alias("last_trade"))
    )


def ingest_lag_hourly(detail: DataFrame, late_ms: int = 15000) -> DataFrame:
    lag = millis_between("ingest_timestamp", TS)
    return (
        detail.withColumn("_lag", lag)
        .groupBy(utc_hour("ingest_timestamp").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(TS).alias("timed_rows"),
            F.avg("_lag").alias("mean_lag_ms"),
            F.max("_lag").alias("max_lag_ms"),
            F.count(F.when(F.col("_lag") > late_ms, 1)).alias("late_rows"),
            F.count(F.when(F.col("_lag") < 0, 1)).alias("early_rows"),
        )
    )


def batch_quality_report(detail: DataFrame) -> DataFrame:
    """Per micro-batch: rows, write count (gcd of replay group sizes) and null counts."""
    keys = ["batch_id", "ingest_timestamp", "trade_conditions", "price", "symbol", TS, "volume"]
    groups = detail.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))

    def nulls(c):
        return F.sum(F.when(F.col(c).isNull(), F.col("n")).otherwise(0)).alias(f"null_{c if c != 'trade_conditions' else 'conditions'}")

    return groups.groupBy("batch_id").agg(
        F.min("ingest_timestamp").alias("ingest_timestamp"),
        F.sum("n").alias("rows"),
        array_gcd(F.collect_set("n")).alias("writes"),
        nulls("price"),
        nulls("volume"),
        nulls("symbol"),
        nulls(TS),
        nulls("trade_conditions"),
    ).select(
        "batch_id", "ingest_timestamp", "rows", "writes", "null_price", "null_volume", "null_symbol",
        F.col(f"null_{TS}").alias("null_trade_timestamp"), "null_conditions",
    )


def identical_trades(trades: DataFrame) -> DataFrame:
    cols = ["trade_conditions", "price", "symbol", TS, "volume"]
    return (
        trades.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"), F.countDistinct("batch_id").alias("batches"))
        .filter(F.col("copies") >= 2)
    )


def condition_code_counts(trades: DataFrame) -> DataFrame:
    """Occurrences of each condition code, rows holding it and distinct symbols among them."""
    codes = F.filter(F.from_json("trade_conditions", "array<string>"), lambda x: x.isNotNull())
    per_row = trades.select("symbol", codes.alias("_codes")).filter(F.size("_codes") > 0)
    exploded = per_row.select("symbol", "_codes", F.explode(F.array_distinct("_codes")).alias("code"))
    return exploded.groupBy("code").agg(
        F.sum(F.size(F.filter("_codes", lambda x: x == F.col("code")))).cast("bigint").alias("occurrences"),
        F.count(F.lit(1)).alias("trades"),
        F.countDistinct("symbol").alias("symbols"),
    )
