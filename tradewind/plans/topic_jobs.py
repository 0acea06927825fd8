"""Jobs over the message topic, the ticker requests and the summary's late-data rule."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.schemas import with_field
from tradewind.functions.timecols import epoch_millis_to_timestamp, utc_date, utc_hour_of_day, utc_minute
from tradewind.operators import tickers, topic_audit, triggers
from tradewind.operators.trades import conditions_json, explode_trades
from tradewind.sources import tables as T
from tradewind.sources import topic as topic_io
from tradewind.sources.sinks import current_partitions, overwrite_partitions, read_back, staged
from tradewind.workspace import job_folder, run_folder

TRIGGER_SECONDS = 10
WATERMARK_SECONDS = 15
#: Files that an archived hour is spread over at most.
ARCHIVE_FILES = 8


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_table(spark, folder, T.TOPIC)


def _trades(records: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``data`` (null elements included) with its position."""
    decoded = topic_io.decode(records, keep)
    return explode_trades(decoded, keep)


def decode_topic(spark: SparkSession, folder: str) -> DataFrame:
    return topic_io.decode(_records(spark, folder))


def _offsets_once(spark: SparkSession, folder: str, job: str, *cols: str) -> DataFrame:
    """Distinct (topic, partition, offset) records written once: the offset-ordered audits read them twice."""
    return staged(topic_audit.distinct_offsets(_records(spark, folder), *cols), run_folder(spark, f"{job}_offsets", folder))


def topic_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return topic_audit.topic_gaps(_offsets_once(spark, folder, "topic_gaps", "timestamp"), 60)


def topic_offset_audit(spark: SparkSession, folder: str) -> DataFrame:
    per_offset = _records(spark, folder).groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("timestamp")
    )
    return topic_audit.offset_audit_from_counts(staged(per_offset, run_folder(spark, "topic_offset_audit_offsets", folder)))


def topic_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return topic_audit.topic_retry_duplicates(_offsets_once(spark, folder, "topic_retry_duplicates", "timestamp", "value"))


def topic_throughput(spark: SparkSession, folder: str) -> DataFrame:
    return topic_audit.topic_throughput(topic_io.decode(_records(spark, folder), ["timestamp", "value"]))


def archive_topic_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Archive records unchanged under dt=yyyy-MM-dd/hour=H of broker time; re-runs replace those partitions."""
    target = job_folder(spark, "topic_archive", folder)
    records = _records(spark, folder).dropDuplicates(["topic", "partition", "offset"])
    dated = records.withColumn("dt", utc_date("timestamp").cast("string")).withColumn("hour", utc_hour_of_day("timestamp"))
    # A few tasks per hour, so that not every task writes into every hour's folder.
    spread = dated.repartition("dt", "hour", F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(ARCHIVE_FILES)))
    overwrite_partitions(spread, target, ["dt", "hour"])
    return current_partitions(read_back(spark, target, dated.schema), dated, ["dt", "hour"]).select(*dated.columns)


def replay_topic_window(
    spark: SparkSession,
    folder: str,
    start: dt.datetime = dt.datetime(2026, 3, 3, 9, 0, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2026, 3, 3, 10, 0, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Re-deliver the trades of one window of broker time in detail layout into a repair table."""
    lo = int(start.timestamp() * 1_000_000)
    hi = int(end.timestamp() * 1_000_000)
    records = _records(spark, folder).filter(
        (F.col("timestamp") >= F.timestamp_micros(F.lit(lo))) & (F.col("timestamp") < F.timestamp_micros(F.lit(hi)))
    )
    rows = _trades(records, ["partition", "offset"])
    out = rows.select(
        "partition",
        "offset",
        F.col("position").cast("int").alias("position"),
        conditions_json(F.col("trade.c")).alias("trade_conditions"),
        F.col("trade.p").alias("price"),
        F.col("trade.s").alias("symbol"),
        F.col("trade.v").alias("volume"),
        epoch_millis_to_timestamp(F.col("trade.t")).alias("trade_timestamp"),
    )
    label = f"{start.strftime('%Y%m%dT%H%M')}-{end.strftime('%Y%m%dT%H%M')}"
    target = job_folder(spark, "topic_repair", folder)
    overwrite_partitions(out.withColumn("replay_window", F.lit(label)), target, ["replay_window"])
    return read_back(spark, target, with_field(out.schema, "replay_window", "string")).filter(
        F.col("replay_window") == label
    ).select(*out.columns)


def valid_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return tickers.valid_tickers(T.read_table(spark, folder, T.TICKERS), T.read_table(spark, folder, T.DIRECTORY))


def rejected_tickers(spark: SparkSession, folder: str) -> DataFrame:
    return tickers.rejected_tickers(T.read_table(spark, folder, T.TICKERS), T.read_table(spark, folder, T.DIRECTORY))


def _valid_set(spark: SparkSession, folder: str) -> DataFrame:
    return tickers.valid_symbol_set(T.read_table(spark, folder, T.TICKERS), T.read_table(spark, folder, T.DIRECTORY))


def _flat_trades(spark: SparkSession, folder: str) -> DataFrame:
    rows = _trades(_records(spark, folder), ["partition", "offset"]).filter(F.col("trade").isNotNull())
    return rows.select(
        "partition",
        "offset",
        F.col("position").cast("int").alias("position"),
        F.col("trade.s").alias("symbol"),
        F.col("trade.p").alias("price"),
        F.col("trade.v").alias("volume"),
        epoch_millis_to_timestamp(F.col("trade.t")).alias("trade_timestamp"),
    )


def subscribed_trades(spark: SparkSession, folder: str) -> DataFrame:
    return tickers.subscribed(_flat_trades(spark, folder), _valid_set(spark, folder))


def subscription_activity(spark: SparkSession, folder: str) -> DataFrame:
    return tickers.subscription_activity(_flat_trades(spark, folder), _valid_set(spark, folder))


# --- the summary's trigger and watermark, stated over the whole topic -------------------------


def _batched_trades(spark: SparkSession, folder: str, table: str = T.TOPIC) -> DataFrame:
    """Trades tagged with their trigger batch, decoded once into a table the later steps read."""
    records = triggers.with_trigger_batch(T.read_table(spark, folder, table), TRIGGER_SECONDS)
    rows = _trades(records, ["partition", "offset", "batch"])
    staged = run_folder(spark, "batched_trades", folder)
    rows.select(
        "partition",
        "offset",
        F.col("position").cast("int").alias("position"),
        "batch",
        F.col("trade").isNull().alias("_null_element"),
        F.col("trade.s").alias("symbol"),
        F.col("trade.p").alias("price"),
        F.col("trade.v").alias("volume"),
        epoch_millis_to_timestamp(F.col("trade.t")).alias("trade_timestamp"),
    ).write.parquet(staged)
    return spark.read.parquet(staged)


def summary_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Final state of the summary stream over the topic: mean notional per (symbol, exact time) of kept trades.

    ``batch_id`` is the last trigger batch holding kept trades of the key,
    which is the batch of its final revision.
    """
    rows = triggers.with_late_cutoff(_batched_trades(spark, folder), "trade_timestamp", WATERMARK_SECONDS)
    return (
        rows.filter(triggers.kept("trade_timestamp"))
        .groupBy("symbol", "trade_timestamp")
        .agg(F.avg(F.col("price") * F.col("volume")).alias("price_volume_multiply"), F.max("batch").alias("batch_id"))
    )


def summary_changelog_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The summary changelog of the whole topic table."""
    return summary_changelog(spark, folder, T.TOPIC)


def summary_changelog(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The update-mode summary changelog rebuilt from a topic dump: one row per key per trigger batch that changed it.

    Each row holds the cumulative mean of price * volume of the key's kept
    trades up to that batch, as the live query appends it; the window runs
    over one row per (key, batch), so a key's revisions stay small.
    """
    from pyspark.sql import Window

    rows = triggers.with_late_cutoff(_batched_trades(spark, folder, table), "trade_timestamp", WATERMARK_SECONDS)
    pv = F.col("price") * F.col("volume")
    per_batch = rows.filter(triggers.kept("trade_timestamp")).groupBy("symbol", "trade_timestamp", "batch").agg(
        F.sum(pv).alias("_s"), F.count(pv).alias("_n")
    )
    upto = Window.partitionBy("symbol", "trade_timestamp").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return per_batch.select(
        F.col("batch").alias("batch_id"),
        "symbol",
        "trade_timestamp",
        F.try_divide(F.sum("_s").over(upto), F.nullif(F.sum("_n").over(upto), F.lit(0))).alias("price_volume_multiply"),
    )


def late_trades_report(spark: SparkSession, folder: str) -> DataFrame:
    rows = triggers.with_late_cutoff(_batched_trades(spark, folder), "trade_timestamp", WATERMARK_SECONDS)
    return rows.filter(~triggers.kept("trade_timestamp")).select(
        "partition", "offset", "position", "symbol", "trade_timestamp", "cutoff", F.col("batch").alias("batch")
    )


def summary_final_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append-mode summary: each key once, after the final watermark passed it."""
    rows = _batched_trades(spark, folder)
    wm = triggers.final_watermark_micros(rows, "trade_timestamp", WATERMARK_SECONDS)
    kept = triggers.with_late_cutoff(rows, "trade_timestamp", WATERMARK_SECONDS).filter(triggers.kept("trade_timestamp"))
    settled = kept.filter(F.col("trade_timestamp").isNotNull() & (F.unix_micros("trade_timestamp") <= F.lit(wm if wm is not None else -(1 << 62))))
    return settled.groupBy("symbol", "trade_timestamp").agg(
        F.avg(F.col("price") * F.col("volume")).alias("price_volume_multiply")
    )


def window_avg_replay(spark: SparkSession, folder: str, width_seconds: int = 15) -> DataFrame:
    """Final state of the 15-second windowed mean stream under the watermark."""
    rows = _batched_trades(spark, folder).filter(~F.col("_null_element") & F.col("trade_timestamp").isNotNull())
    rows = triggers.with_late_cutoff(rows, "trade_timestamp", WATERMARK_SECONDS).filter(triggers.kept("trade_timestamp"))
    return (
        rows.groupBy("symbol", F.window("trade_timestamp", f"{width_seconds} seconds").alias("w"))
        .agg(
            F.avg(F.col("price") * F.col("volume")).alias("avg_notional"),
            F.count(F.lit(1)).alias("trades"),
            F.max("batch").alias("batch_id"),
        )
        .select("symbol", F.col("w.start").alias("window_start"), "avg_notional", "trades", "batch_id")
    )


def ohlcv_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Bars the append-mode minute-bar stream emits: minutes closed by the final watermark."""
    rows = _batched_trades(spark, folder).filter(
        ~F.col("_null_element") & F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull() & F.col("price").isNotNull()
    )
    wm = triggers.final_watermark_micros(rows, "trade_timestamp", WATERMARK_SECONDS)
    rows = triggers.with_late_cutoff(rows, "trade_timestamp", WATERMARK_SECONDS).filter(triggers.kept("trade_timestamp"))
    ts = "trade_timestamp"
    bars = rows.groupBy("symbol", utc_minute(ts).alias("minute")).agg(
        F.min_by("price", F.struct(ts, "price")).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", F.struct(ts, "price")).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
        F.count(F.lit(1)).alias("trades"),
    )
    limit = wm if wm is not None else -(1 << 62)
    return bars.filter(F.unix_micros("minute") + 60_000_000 <= F.lit(limit))
