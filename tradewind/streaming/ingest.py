"""Landed frame files to the topic, as a stream: validate, quarantine and publish each new file's frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradewind.functions import frames as J
from tradewind.operators.frame_audit import with_reason
from tradewind.sources import topic as topic_io
from tradewind.sources.frames import read_frame_stream
from tradewind.sources.landing import TopicLanding
from tradewind.sources.sinks import overwrite_partitions
from tradewind.streaming.settings import StreamSettings


class FrameLandingWriter:
    """Publish a micro-batch's accepted frames to the topic and put its rejected lines into quarantine, once each."""

    def __init__(self, landing: TopicLanding, quarantine: str):
        self.landing = landing
        self.quarantine = quarantine

    def __call__(self, lines: DataFrame, batch_id: int) -> None:
        parsed = with_reason(lines).select(
            "source_file", F.col("value").alias("line"), "reason",
            F.when(F.col("reason").isNull(), J.envelope_data(F.col("_v"))).alias("data"),
            F.when(F.col("reason").isNull(), J.envelope_type(F.col("_v"))).alias("type"),
        )
        # Numbering reads its rows more than once, so they are kept with their encoded values.
        checked = topic_io.encode(parsed, ["source_file", "line", "reason"]).persist()
        try:
            rejected = checked.where(F.col("reason").isNotNull()).select("source_file", F.col("line").alias("value"), "reason", F.lit(batch_id).cast("bigint").alias("batch_id"))
            overwrite_partitions(rejected, self.quarantine, ["batch_id"])
            accepted = checked.where(F.col("reason").isNull()).select("source_file", "value")
            self.landing.land(batch_id, accepted, ["source_file", "value"])
        finally:
            checked.unpersist()


def start_frame_landing(spark: SparkSession, settings: StreamSettings, frames_path: str, topic: str) -> StreamingQuery:
    """Publish the frames of every file that lands under ``frames_path`` as records of ``topic``."""
    writer = FrameLandingWriter(TopicLanding(spark, settings.topic_path, topic), settings.path("tables", "quarantine"))
    query = (
        read_frame_stream(spark, frames_path, settings.max_files_per_trigger)
        .writeStream.queryName(f"frames_{settings.generation}")
        .option("checkpointLocation", settings.checkpoint("frames"))
        .foreachBatch(writer)
    )
    return (query.trigger(availableNow=True) if settings.available_now else query).start()
