"""Load the named tables of a folder (one Parquet file or directory per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

DETAIL = "detail_history"
SUMMARY = "summary_revisions"
TOPIC = "topic_records"
FRAMES = "feed_frames"
DIRECTORY = "symbol_directory"
TICKERS = "ticker_requests"
# One run of the streaming job: the topic it read and what it wrote.
RUN_TOPIC = "run_topic"
RUN_DETAIL = "run_detail"
RUN_SUMMARY = "run_summary"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``; columns are pruned by the callers' selects."""
    return spark.read.parquet(table_path(folder, name))
