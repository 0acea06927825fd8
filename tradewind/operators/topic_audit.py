"""Audits of the message topic: gaps, offsets, retries and load.

Records are ordered by offset within (topic, partition). A topic may have a
single partition, so ordering by partition alone would put the whole topic
in one task; ``with_previous`` instead buckets offsets into fixed ranges and
carries one row per range across range boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.functions.timecols import millis_between, utc_minute
from tradewind.operators.sequences import with_previous

OFFSET_RANGE = 100_000
_KEY = ["topic", "partition"]


def _offset_bucket():
    return F.floor(F.col("offset") / F.lit(OFFSET_RANGE))


def distinct_offsets(records: DataFrame, *cols: str) -> DataFrame:
    """One row per (topic, partition, offset); rows equal in those are copies of one record."""
    return records.select(*_KEY, "offset", *cols).dropDuplicates([*_KEY, "offset"])


def topic_gaps(offsets: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Gaps over ``distinct_offsets(records, "timestamp")`` rows."""
    prev = with_previous(offsets, _KEY, [F.col("offset")], ["offset", "timestamp"], _offset_bucket())
    gap = millis_between("timestamp", "prev_timestamp")
    return (
        prev.filter(F.col("prev_offset").isNotNull())
        .withColumn("gap_ms", gap)
        .filter(F.col("gap_ms") > gap_seconds * 1000)
        .select(
            *_KEY,
            F.col("prev_offset").alias("from_offset"),
            F.col("offset").alias("to_offset"),
            F.col("prev_timestamp").alias("gap_start"),
            F.col("timestamp").alias("gap_end"),
            "gap_ms",
        )
    )


def topic_retry_duplicates(offsets: DataFrame) -> DataFrame:
    """Records whose payload equals that of the next lower offset present, over ``distinct_offsets(records, "timestamp", "value")``."""
    prev = with_previous(offsets, _KEY, [F.col("offset")], ["offset", "timestamp", "value"], _offset_bucket())
    return prev.filter(F.col("prev_value").isNotNull() & (F.col("value") == F.col("prev_value"))).select(
        *_KEY,
        "offset",
        F.col("prev_offset").alias("original_offset"),
        millis_between("timestamp", "prev_timestamp").alias("delay_ms"),
    )


def topic_offset_audit(records: DataFrame) -> DataFrame:
    per_offset = records.groupBy(*_KEY, "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("timestamp")
    )
    return offset_audit_from_counts(per_offset)


def offset_audit_from_counts(per_offset: DataFrame) -> DataFrame:
    """The audit from ``(topic, partition, offset, copies, timestamp)``, one row per distinct offset."""
    prev = with_previous(per_offset, _KEY, [F.col("offset")], ["timestamp"], _offset_bucket())
    reversed_ = F.coalesce(F.col("timestamp") < F.col("prev_timestamp"), F.lit(False))
    stats = prev.groupBy(*_KEY).agg(
        F.sum("copies").alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.count(F.lit(1)).alias("_distinct"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.sum(F.when(reversed_, F.col("copies")).otherwise(0)).alias("time_reversals"),
    )
    return stats.select(
        *_KEY,
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")).alias("missing_offsets"),
        (F.col("records") - F.col("_distinct")).alias("repeated_offsets"),
        "first_timestamp",
        "last_timestamp",
        F.col("time_reversals").cast("bigint").alias("time_reversals"),
    )


def topic_throughput(decoded: DataFrame) -> DataFrame:
    """Per UTC minute of broker time: records, payload bytes, trades, empty frames, largest frame."""
    n = F.when(F.col("data").isNull(), 0).otherwise(F.size("data"))
    return decoded.groupBy(utc_minute("timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.length("value")).cast("bigint").alias("payload_bytes"),
        F.sum(n).cast("bigint").alias("trades"),
        F.count(F.when(n == 0, 1)).alias("empty_frames"),
        F.max(n).cast("bigint").alias("max_frame_trades"),
    )
