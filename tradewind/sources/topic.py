"""The message topic: batch and streaming reads of a topic folder, decoding and encoding.

Offline, the topic is a folder of Parquet files in the broker's record
layout (key, value, topic, partition, offset, timestamp, timestampType). With
the Kafka connector on the classpath, ``read_topic_stream`` can read a live
topic instead.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.sources import storage
from tradewind.functions.avro import from_avro_envelope, to_avro_envelope
from tradewind.schemas import TOPIC

COORDINATES = ["topic", "partition", "offset", "timestamp"]


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOPIC).parquet(path)


def stream_path(path: str) -> str:
    """The file stream source lists folders; a single Parquet file is addressed as a one-file glob."""
    if storage.is_file(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_topic_stream(spark: SparkSession, path: str | None = None, kafka: dict | None = None, max_files: int | None = None) -> DataFrame:
    """A streaming topic: a Parquet topic folder (or file), or Kafka when ``kafka`` options are given."""
    if kafka:
        reader = spark.readStream.format("kafka")
        for k, v in kafka.items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(TOPIC)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(path))


def decode(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode each value into ``data`` and ``type``; an undecodable payload fails the job."""
    keep = COORDINATES if keep is None else keep
    env = from_avro_envelope(F.col("value"), records.sparkSession)
    return records.select(*keep, env.alias("_env")).select(*keep, "_env.data", "_env.type")


def encode(envelopes: DataFrame, keep: list[str]) -> DataFrame:
    """Encode ``struct(data, type)`` rows as bare Avro ``value`` bytes."""
    env = F.struct("data", "type")
    return envelopes.select(*keep, to_avro_envelope(env, envelopes.sparkSession).alias("value"))


def next_offsets(spark: SparkSession, topic_path: str) -> dict[tuple[str, int], int]:
    """Next free offset of each (topic, partition) in a topic folder (empty when the folder is new)."""
    if not storage.exists(topic_path):
        return {}
    last = read_topic(spark, topic_path).groupBy("topic", "partition").agg(F.max("offset").alias("last"))
    return {(r["topic"], r["partition"]): r["last"] + 1 for r in last.collect()}


def publish_kafka(values: DataFrame, options: dict) -> None:
    """Publish keyless records (``value`` bytes) to Kafka; needs the Kafka connector on the classpath.

    ``options`` carries at least ``kafka.bootstrap.servers`` and ``topic``.
    """
    writer = values.select(F.lit(None).cast("binary").alias("key"), "value").write.format("kafka")
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()
