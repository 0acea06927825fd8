"""Further streaming queries over the trade stream: price board, record log, settled means on screen or in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradewind.streaming.pipeline import _trigger, topic_source, trade_rows
from tradewind.streaming.settings import StreamSettings
from tradewind.streaming.sinks import BatchPartitionWriter


def latest_price_rows(trades: DataFrame) -> DataFrame:
    """Latest trade per symbol as streaming state (no watermark: a late trade with the largest time still wins)."""
    live = trades.filter(
        ~F.col("null_element") & F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull() & F.col("price").isNotNull()
    )
    order = F.struct("trade_timestamp", "partition", "offset", "position")
    return live.groupBy("symbol").agg(
        F.max_by(F.struct("trade_timestamp", "price", "volume", "partition", "offset"), order).alias("r")
    ).select("symbol", "r.*")


def _start(df: DataFrame, settings: StreamSettings, name: str, mode: str, columns: list[str], interval: str | None) -> StreamingQuery:
    writer = BatchPartitionWriter(settings.path("tables", name), columns)
    w = (
        df.writeStream.queryName(f"{name}_{settings.generation}")
        .outputMode(mode)
        .option("checkpointLocation", settings.checkpoint(name))
        .foreachBatch(writer)
    )
    return _trigger(w, settings, interval).start()


def start_latest_price(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    rows = latest_price_rows(trade_rows(topic_source(spark, settings, "latest_price")))
    return _start(rows, settings, "latest_price", "update", rows.columns, settings.detail_trigger)


def start_record_log(spark: SparkSession, settings: StreamSettings) -> StreamingQuery:
    """Log the coordinates of every topic record the query reads (for offset checks and replays)."""
    rows = topic_source(spark, settings, "record_log").select("topic", "partition", "offset", "timestamp")
    return _start(rows, settings, "record_log", "append", rows.columns, settings.detail_trigger)


def start_summary_append(spark: SparkSession, settings: StreamSettings, sink: str = "memory", name: str = "settled_summary") -> StreamingQuery:
    """Append-mode summary: each key emitted once, after the watermark passes it, to a console or memory sink."""
    trades = trade_rows(topic_source(spark, settings, "summary_append"))
    rows = (
        trades.select("symbol", "trade_timestamp", (F.col("price") * F.col("volume")).alias("_pv"))
        .withWatermark("trade_timestamp", settings.watermark_delay)
        .groupBy("symbol", "trade_timestamp")
        .agg(F.avg("_pv").alias("price_volume_multiply"))
    )
    w = rows.writeStream.queryName(name).outputMode("append").format(sink).option(
        "checkpointLocation", settings.checkpoint("summary_append")
    )
    return _trigger(w, settings, settings.summary_trigger).start()
