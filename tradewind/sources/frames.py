"""Landed feed frames: text files with one frame per line, read in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _with_file(lines: DataFrame) -> DataFrame:
    return lines.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "value",
    )


def read_frame_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the landed files under ``path`` with the file it came from (files may be nested by hour)."""
    return _with_file(spark.read.option("recursiveFileLookup", "true").text(path))


def read_frame_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Landed files as a stream: each new file's lines arrive in the next micro-batch (files may be nested by hour)."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return _with_file(reader.load(path))


def listing_settings(spark: SparkSession) -> dict[str, str]:
    """Session settings for reading thousands of small files: a few tasks for each core list them, not one task for each path."""
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(4 * spark.sparkContext.defaultParallelism)}
