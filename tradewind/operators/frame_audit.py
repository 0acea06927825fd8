"""Landed feed frames: accept or reject each line, and profile files and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions import frames as J
from tradewind.functions.timecols import utc_hour


@J.keeping_last_keys
def with_reason(frames: DataFrame) -> DataFrame:
    """Add ``_v`` (the parsed line) and ``reason`` (null when the frame is accepted)."""
    parsed = frames.withColumn("_v", J.parse("value"))
    return parsed.withColumn("reason", J.reject_reason("value", F.col("_v")))


def reject_bad_frames(frames: DataFrame) -> DataFrame:
    return with_reason(frames).filter(F.col("reason").isNotNull()).select("frame_no", "source_file", "reason")


def accepted_envelopes(frames: DataFrame, keep: list[str]) -> DataFrame:
    """Accepted frames with their typed ``data`` and ``type``."""
    ok = with_reason(frames).filter(F.col("reason").isNull())
    return ok.select(*keep, J.envelope_data(F.col("_v")).alias("data"), J.envelope_type(F.col("_v")).alias("type"))


@J.keeping_last_keys
def duplicate_frames(frames: DataFrame) -> DataFrame:
    """Trade frames (data array with a non-null element) landed on more than one line."""
    v = J.parse("value")
    elems = J.data_array(v)
    has_trade = J.is_object(v) & F.coalesce(F.exists(elems, lambda e: e.isNotNull() & (J.kind(e) != "VOID")), F.lit(False))
    return (
        frames.filter(has_trade)
        .groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("frame_no").alias("first_frame_no"),
            F.max("frame_no").alias("last_frame_no"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("copies") >= 2)
    )


@J.keeping_last_keys
def frame_file_health(frames: DataFrame) -> DataFrame:
    v = F.col("_v")
    is_obj = J.is_object(v)
    type_is_ping = F.coalesce(J.kind(J.field(v, "type")) == "STRING", F.lit(False)) & (
        F.variant_get(v, "$.type", "string") == "ping"
    )
    elems = J.data_array(v)
    trade_frame = is_obj & elems.isNotNull()
    return (
        frames.withColumn("_v", J.parse("value"))
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(~J.is_complete_json(v), 1)).alias("broken_lines"),
            F.count(F.when(is_obj & F.coalesce(type_is_ping, F.lit(False)), 1)).alias("ping_lines"),
            F.count(F.when(trade_frame, 1)).alias("trade_frames"),
            F.coalesce(F.sum(F.when(trade_frame, F.size(elems))), F.lit(0)).cast("bigint").alias("trades"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
    )


@J.keeping_last_keys
def feed_latency_hourly(frames: DataFrame, late_ms: int = 15000) -> DataFrame:
    """Lag from trade time to landing per UTC hour of landing, over frames whose data is an array."""
    v = J.parse("value")
    lines = frames.select("frame_no", "received_at", J.data_array(v).alias("_elems")).filter(
        J.is_object(v) & F.col("_elems").isNotNull()
    )
    per_trade = lines.select(
        "frame_no", "received_at", F.posexplode_outer("_elems").alias("_pos", "_e")
    ).withColumn("_t", F.when(J.kind(J.field(F.col("_e"), "t")) == "BIGINT", F.variant_get(F.col("_e"), "$.t", "bigint")))
    lag = F.floor(F.unix_micros("received_at") / 1000).cast("bigint") - F.col("_t")
    return (
        per_trade.withColumn("_lag", F.when(F.col("_e").isNotNull() & (J.kind(F.col("_e")) != "VOID"), lag))
        .groupBy(utc_hour("received_at").alias("hour"))
        .agg(
            F.count(F.when(F.col("_pos").isNull() | (F.col("_pos") == 0), 1)).alias("frames"),
            F.count("_lag").alias("trades"),
            F.avg("_lag").alias("mean_lag_ms"),
            F.max("_lag").alias("max_lag_ms"),
            F.count(F.when(F.col("_lag") > late_ms, 1)).alias("late_trades"),
            F.count(F.when(F.col("_lag") < 0, 1)).alias("ahead_trades"),
        )
    )


@J.keeping_last_keys
def bad_frame_files(frames: DataFrame) -> DataFrame:
    """Files holding at least one line that is not one complete JSON value, with the count of such lines."""
    v = J.parse("value")
    return (
        frames.filter(~J.is_complete_json(v))
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("broken_lines"))
    )


def load_frames_skip_bad_files(frames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(lines of good files, report of skipped files)``."""
    bad = bad_frame_files(frames)
    good = frames.join(bad.select("source_file"), "source_file", "left_anti").select("frame_no", "source_file", "value")
    return good, bad
