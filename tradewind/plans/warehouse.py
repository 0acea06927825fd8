"""The whole application as one job: landed frame files, through the topic, into two catalog tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tradewind.operators.trades import conditions_json, conditions_variant
from tradewind.sources import storage
from tradewind.schemas import TOPIC
from tradewind.sources.frames import listing_settings
from tradewind.sources.sinks import create_namespace, create_table
from tradewind.streaming import pipeline
from tradewind.streaming.ingest import start_frame_landing
from tradewind.streaming.settings import StreamSettings
from tradewind.streaming.sinks import CatalogTableWriter
from tradewind.workspace import settings as session_settings

DETAIL_DDL = "trade_conditions {conditions}, price double, symbol string, trade_timestamp timestamp, volume double, uuid string, ingest_timestamp timestamp, batch_id bigint"
SUMMARY_DDL = "symbol string, trade_timestamp timestamp, price_volume_multiply double, uuid string, ingest_timestamp timestamp, batch_id bigint"


@dataclass
class Warehouse:
    """Names and format of the tables that the job fills.

    Parquet stores trade conditions as a semi-structured VARIANT column; the
    other formats have no such type and keep them as JSON text.
    """

    namespace: str
    detail: str = "detail"
    summary: str = "summary"
    fmt: str = "parquet"

    def table(self, name: str) -> str:
        return f"`{self.namespace}`.`{name}`"

    @property
    def semi_structured(self) -> bool:
        return self.fmt == "parquet"

    def create(self, spark: SparkSession, settings: StreamSettings) -> None:
        """Create the namespace and both tables where they are missing; their files lie with the job's checkpoints.

        A catalog that has forgotten the tables, such as one that lives in the session only, finds their rows again.
        """
        current = spark.catalog.currentDatabase()
        create_namespace(spark, self.namespace, settings.path("tables"))
        conditions = "variant" if self.semi_structured else "string"
        for name, ddl in ((self.detail, DETAIL_DDL.format(conditions=conditions)), (self.summary, SUMMARY_DDL)):
            create_table(spark, self.table(name), ddl, settings.path("tables", name), ["batch_id"], fmt=self.fmt)
        spark.catalog.setCurrentDatabase(current)

    def detail_rows(self, spark: SparkSession) -> DataFrame:
        """The detail table with trade conditions as compact JSON text."""
        rows = spark.table(self.table(self.detail))
        return rows.withColumn("trade_conditions", F.to_json("trade_conditions")) if self.semi_structured else rows


def start_feed(spark: SparkSession, settings: StreamSettings, warehouse: Warehouse, frames_path: str, topic: str = "market-trades") -> list[StreamingQuery]:
    """Start the three queries of the application and return them: frames to topic, topic to detail, topic to summary.

    Only trades of ``settings.tickers`` reach the tables. With
    ``settings.available_now`` the frames that have landed are published first,
    so that the other two queries find them; otherwise all three run on until stopped.
    """
    warehouse.create(spark, settings)
    settings.conditions = conditions_variant if warehouse.semi_structured else conditions_json
    settings.sinks = {"detail": CatalogTableWriter(warehouse.table(warehouse.detail)), "summary": CatalogTableWriter(warehouse.table(warehouse.summary))}
    with session_settings(spark, listing_settings(spark)):
        frames = start_frame_landing(spark, settings, frames_path, topic)
        if settings.available_now:
            frames.awaitTermination()
    if not storage.exists(settings.topic_path):  # the topic must exist before it can be read as a stream
        spark.createDataFrame([], StructType(TOPIC.fields)).write.mode("append").parquet(settings.topic_path)
    return [frames, *pipeline.start_both(spark, settings)]
