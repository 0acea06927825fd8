"""Symbol profiles: clusters of similar instruments, trade anomaly scores and volume forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.timecols import MICROS_PER_MINUTE, utc_hour, utc_hour_of_day, utc_minute
from tradewind.operators.bars import minute_bars, minute_closes
from tradewind.operators.directory import symbol_kinds

TS = "trade_timestamp"
PROFILE_COLUMNS = ["log_trades", "mean_return", "return_vol", "log_notional", "night", "morning", "afternoon", "evening"]
#: Spread of log values, about one basis point, that a history of equal values is given.
FLAT_SPREAD = 1e-4


def symbol_profiles(trades: DataFrame) -> DataFrame:
    """Per symbol: activity, minute-return level and volatility, size, and the share of trades per 6-hour block."""
    rows = trades.filter(F.col("symbol").isNotNull() & F.col(TS).isNotNull())
    block = F.floor(utc_hour_of_day(TS) / 6)
    activity = rows.groupBy("symbol").agg(
        F.ln(F.count(F.lit(1)).cast("double")).alias("log_trades"),
        F.log1p(F.coalesce(F.sum(F.abs(F.col("price") * F.col("volume"))), F.lit(0.0))).alias("log_notional"),
        *[F.avg((block == i).cast("double")).alias(name) for i, name in enumerate(["night", "morning", "afternoon", "evening"])],
    )
    closes = minute_closes(trades)
    w = Window.partitionBy("symbol").orderBy("minute")
    rets = closes.withColumn("r", F.ln(F.col("close") / F.lag("close").over(w))).filter(F.col("r").isNotNull())
    moves = rets.groupBy("symbol").agg(F.avg("r").alias("mean_return"), F.stddev_pop("r").alias("return_vol"))
    return activity.join(moves, "symbol", "left").fillna(0.0, subset=["mean_return", "return_vol"])


def symbol_clusters(trades: DataFrame, directory: DataFrame, k: int = 8, seed: int = 7, staging: str | None = None) -> DataFrame:
    """k-means (MLlib) over standardised symbol profiles; one row per traded symbol with its cluster.

    The profiles (one row per symbol) are written to ``staging`` first when
    given, so the k-means iterations read a small table instead of
    recomputing the profile aggregates.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    profiles = symbol_profiles(trades)
    if staging is not None:
        profiles.write.parquet(staging)
        profiles = trades.sparkSession.read.parquet(staging)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROFILE_COLUMNS, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
        ]
    ).fit(profiles)
    kinds = symbol_kinds(directory).select("symbol", "kind")
    out = model.transform(profiles).join(kinds, "symbol", "left")
    return out.select("symbol", F.coalesce("kind", F.lit("unlisted")).alias("kind"), F.col("cluster").cast("int").alias("cluster"), *PROFILE_COLUMNS)


def trade_anomaly_scores(trades: DataFrame, lookback_minutes: int = 15, min_history: int = 5) -> DataFrame:
    """Z-scores of each trade's log price and log size against the symbol's previous minutes.

    History is summarised per (symbol, minute) as count, mean and squared
    deviations. The summaries of the previous ``lookback_minutes`` minutes are
    merged, and each trade joins its own minute's history. Where all values of
    the history are equal, ``FLAT_SPREAD`` stands in for their spread: an equal
    value scores 0, and the smallest move has a score. ``score`` is the larger
    absolute z-score; it is null with fewer than ``min_history`` trades of history.
    """
    rows = trades.filter(F.col("symbol").isNotNull() & F.col(TS).isNotNull() & (F.col("price") > 0)).select(
        "symbol", TS, "price", "volume", "batch_id",
        F.ln("price").alias("_lp"),
        F.when(F.col("volume") > 0, F.ln("volume")).alias("_lv"),
        utc_minute(TS).alias("minute"),
    )

    def summary(x):
        spread = F.var_pop(x) * F.count(x)
        return F.struct(F.count(x).alias("n"), F.avg(x).alias("mean"), spread.alias("squares"), F.min(x).alias("low"), F.max(x).alias("high"))

    per_minute = rows.groupBy("symbol", "minute").agg(summary("_lp").alias("p"), summary("_lv").alias("v"))
    back = Window.partitionBy("symbol").orderBy((F.unix_micros("minute") / MICROS_PER_MINUTE).cast("bigint")).rangeBetween(-lookback_minutes, -1)
    # One summary per minute, so no list is longer than the look-back.
    hist = per_minute.select("symbol", "minute", *[F.filter(F.collect_list(c).over(back), lambda m: m["n"] > 0).alias(f"h_{c}") for c in ("p", "v")])

    def total(minutes, value):
        return F.aggregate(minutes, F.lit(0.0), lambda acc, m: acc + value(m))

    for c in ("p", "v"):
        minutes = F.col(f"h_{c}")
        hist = hist.withColumn(f"n_{c}", total(minutes, lambda m: m["n"]))
        hist = hist.withColumns({
            f"low_{c}": F.array_min(minutes["low"]),
            f"high_{c}": F.array_max(minutes["high"]),
            f"mean_{c}": F.when(F.col(f"n_{c}") > 0, total(minutes, lambda m: m["n"] * m["mean"]) / F.col(f"n_{c}")),
        })
        mean = F.col(f"mean_{c}")
        hist = hist.withColumn(f"squares_{c}", total(minutes, lambda m: m["squares"] + m["n"] * (m["mean"] - mean) * (m["mean"] - mean))).drop(f"h_{c}")

    def z(x, c):
        n, flat = F.col(f"n_{c}"), F.col(f"low_{c}") == F.col(f"high_{c}")
        moved = F.when(flat, (F.col(x) - F.col(f"low_{c}")) / FLAT_SPREAD).otherwise((F.col(x) - F.col(f"mean_{c}")) / F.sqrt(F.col(f"squares_{c}") / n))
        return F.when(n >= max(min_history, 1), moved)

    scored = rows.join(hist, ["symbol", "minute"], "left").select(
        "symbol", TS, "price", "volume", "batch_id",
        F.coalesce("n_p", F.lit(0)).cast("bigint").alias("history"),
        z("_lp", "p").alias("price_z"),
        z("_lv", "v").alias("size_z"),
    )
    return scored.withColumn("score", F.greatest(F.abs("price_z"), F.abs("size_z")))


def hourly_volumes(trades: DataFrame) -> DataFrame:
    bars = minute_bars(trades)
    return bars.groupBy("symbol", utc_hour("minute").alias("hour")).agg(F.sum("volume").alias("volume"))


def volume_forecast(trades: DataFrame, decay: float = 0.5, holdout_hours: int = 1) -> DataFrame:
    """Next-hour volume per symbol: an exponentially weighted mean of its past hourly volumes.

    Quiet hours count as zero volume. Alongside the forecast for the hour after
    the last traded hour, the same method is scored on held-out data: the
    last ``holdout_hours`` hours are forecast from the hours before them, and
    ``holdout_error`` is the absolute error of that forecast.
    """
    hourly = hourly_volumes(trades)
    spans = hourly.groupBy("symbol").agg(F.min("hour").alias("_lo"), F.max("hour").alias("_hi"))
    grid = spans.select("symbol", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    full = grid.join(hourly, ["symbol", "hour"], "left").fillna(0.0, subset=["volume"]).join(spans, "symbol")
    age = ((F.unix_micros("_hi") - F.unix_micros("hour")) / 3_600_000_000).cast("int")
    full = full.withColumn("_age", age)

    def ewm(df, shift):
        part = df.filter(F.col("_age") >= shift).withColumn("_w", F.pow(F.lit(decay), F.col("_age") - shift))
        return part.groupBy("symbol").agg((F.sum(F.col("_w") * F.col("volume")) / F.sum("_w")).alias("forecast"), F.count(F.lit(1)).alias("hours"))

    nxt = ewm(full, 0).withColumnRenamed("forecast", "forecast_volume")
    back = ewm(full, holdout_hours).withColumnRenamed("forecast", "_held_forecast").drop("hours")
    actual = full.filter(F.col("_age") < holdout_hours).groupBy("symbol").agg(F.avg("volume").alias("_actual"))
    out = nxt.join(back, "symbol", "left").join(actual, "symbol", "left").join(spans, "symbol")
    return out.select(
        "symbol",
        (F.col("_hi") + F.expr("INTERVAL 1 HOUR")).alias("forecast_hour"),
        "forecast_volume",
        F.col("hours").cast("bigint").alias("history_hours"),
        F.abs(F.col("_held_forecast") - F.col("_actual")).alias("holdout_error"),
    )
