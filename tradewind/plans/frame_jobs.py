"""Jobs over landed feed frames: validation, quarantine, backfill and landing on the topic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.sources import storage
from tradewind.schemas import TOPIC, with_field
from tradewind.functions.timecols import epoch_millis_to_timestamp
from tradewind.operators import frame_audit
from tradewind.operators.trades import conditions_json, explode_trades
from tradewind.sources import tables as T
from tradewind.sources import topic as topic_io
from tradewind.sources.landing import TopicLanding
from tradewind.sources.sinks import overwrite_partitions, read_back, staged
from tradewind.workspace import job_folder, run_folder

TOPIC_NAME = "market-trades"


def _frames(spark: SparkSession, folder: str) -> DataFrame:
    return T.read_table(spark, folder, T.FRAMES)


def reject_bad_frames(spark: SparkSession, folder: str) -> DataFrame:
    return frame_audit.reject_bad_frames(_frames(spark, folder))


def duplicate_frames(spark: SparkSession, folder: str) -> DataFrame:
    return frame_audit.duplicate_frames(_frames(spark, folder))


def frame_file_health(spark: SparkSession, folder: str) -> DataFrame:
    return frame_audit.frame_file_health(_frames(spark, folder))


def feed_latency_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return frame_audit.feed_latency_hourly(_frames(spark, folder))


def load_frames_skip_bad_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the frame files that hold no broken line; the skipped files go to a report table."""
    good, bad = frame_audit.load_frames_skip_bad_files(_frames(spark, folder))
    bad.write.parquet(run_folder(spark, "skipped_frame_files", folder))
    return good


def validated(spark: SparkSession, frames: DataFrame, folder: str) -> DataFrame:
    """Every line with its reject reason and, when accepted, its typed envelope; parsed once and written."""
    from tradewind.functions import frames as J

    checked = frame_audit.with_reason(frames).select(
        "frame_no", "source_file", "value", "reason",
        F.when(F.col("reason").isNull(), J.envelope_data(F.col("_v"))).alias("data"),
        F.when(F.col("reason").isNull(), J.envelope_type(F.col("_v"))).alias("type"),
    )
    return staged(checked, run_folder(spark, "validated_frames", folder))


def quarantine(checked: DataFrame, target: str, run_id: str) -> None:
    """Write rejected lines with their reason, replacing an earlier quarantine of the same run."""
    rejected = checked.filter(F.col("reason").isNotNull()).select(
        "frame_no", "source_file", "value", "reason", F.lit(run_id).alias("run_id")
    )
    overwrite_partitions(rejected, target, ["run_id"])


def backfill_detail_from_frames(spark: SparkSession, folder: str, run_id: str = "backfill") -> DataFrame:
    """Detail rows straight from accepted frames, appended idempotently per backfill run."""
    checked = validated(spark, _frames(spark, folder), folder)
    quarantine(checked, job_folder(spark, "frame_quarantine", folder), run_id)
    env = checked.filter(F.col("reason").isNull()).select("frame_no", "data", "type")
    rows = explode_trades(env, ["frame_no"]).select(
        "frame_no",
        F.col("position").cast("int").alias("position"),
        conditions_json(F.col("trade.c")).alias("trade_conditions"),
        F.col("trade.p").alias("price"),
        F.col("trade.s").alias("symbol"),
        F.col("trade.v").alias("volume"),
        epoch_millis_to_timestamp(F.col("trade.t")).alias("trade_timestamp"),
    )
    target = job_folder(spark, "detail_backfill", folder)
    overwrite_partitions(rows.withColumn("backfill_run", F.lit(run_id)), target, ["backfill_run"])
    return read_back(spark, target, with_field(rows.schema, "backfill_run", "string")).filter(
        F.col("backfill_run") == run_id
    ).select(*rows.columns)


def land_frames_to_topic(spark: SparkSession, folder: str, topic_path: str | None = None, reached: Callable[[str], None] = lambda step: None) -> DataFrame:
    """Validate frames, quarantine rejects, encode the rest and append them to a topic folder, each frame once.

    The topic's files keep the ``frame_no`` of each record, so a later run
    appends only frames that have not landed. A run stopped at any write leaves
    no frame out and none twice once the job is run again. ``reached`` is called
    after each step of the landing.
    """
    checked = validated(spark, _frames(spark, folder), folder)
    quarantine(checked, job_folder(spark, "frame_quarantine", folder), "landing")
    encoded = topic_io.encode(checked.filter(F.col("reason").isNull()).select("frame_no", "data", "type"), ["frame_no"])
    landing = TopicLanding(spark, topic_path or job_folder(spark, "landed_topic", folder), TOPIC_NAME, reached=reached)
    landing.complete()
    numbered = with_field(TOPIC, "frame_no", "bigint")
    new = encoded
    if storage.exists(landing.path):
        new = encoded.join(spark.read.schema(numbered).parquet(landing.path), "frame_no", "left_anti")
    new = staged(new, run_folder(spark, "landed_topic_staging", folder))
    if not new.isEmpty():
        landing.land(landing.next_batch, new, ["frame_no"])
    if not storage.exists(landing.path):
        return new
    return spark.read.schema(numbered).parquet(landing.path).join(encoded.select("frame_no"), "frame_no", "left_semi").select("frame_no", "value")
