"""The summary changelog: compaction, churn, upserts and reconciliation with the detail table.

A key is (symbol, trade_timestamp) with nulls counting as values; a later
``batch_id`` is a later revision, and replayed copies of a batch carry equal
values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["symbol", "trade_timestamp"]


def latest_revision(revisions: DataFrame) -> DataFrame:
    return revisions.groupBy(*KEY).agg(
        F.max_by(F.struct("price_volume_multiply", "batch_id", "ingest_timestamp"), "batch_id").alias("_r"),
        F.countDistinct("batch_id").alias("revisions"),
        F.min("batch_id").alias("first_batch_id"),
    ).select(*KEY, "_r.price_volume_multiply", "_r.batch_id", "_r.ingest_timestamp", "revisions", "first_batch_id")


def current_state(revisions: DataFrame) -> DataFrame:
    """Highest-batch revision per key with one uuid of that batch: an order- and repeat-free merge."""
    return revisions.groupBy(*KEY).agg(
        F.max_by(
            F.struct("price_volume_multiply", "batch_id", "ingest_timestamp", "uuid"), F.struct("batch_id", "uuid")
        ).alias("_r")
    ).select(*KEY, "_r.*")


def revision_churn(revisions: DataFrame) -> DataFrame:
    per_key = revisions.groupBy("batch_id", *KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ingest_timestamp").alias("ingest_timestamp"),
        F.max(F.col("price_volume_multiply").isNull().cast("int")).alias("has_null"),
    )
    first_seen = F.min("batch_id").over(Window.partitionBy(*KEY))
    per_key = per_key.withColumn("_new", (F.col("batch_id") == first_seen).cast("int"))
    return per_key.groupBy("batch_id").agg(
        F.min("ingest_timestamp").alias("ingest_timestamp"),
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.max("n").alias("writes"),
        F.sum("_new").cast("bigint").alias("new_keys"),
        F.sum(1 - F.col("_new")).cast("bigint").alias("revised_keys"),
        F.sum("has_null").cast("bigint").alias("null_values"),
    )


def reconcile(revisions: DataFrame, detail_trades: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Final summary value vs. the mean recomputed from detail rows, per non-null key."""
    s = (
        revisions.filter(F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull())
        .groupBy(*KEY)
        .agg(F.max_by("price_volume_multiply", "batch_id").alias("summary_value"))
        .withColumn("_in_summary", F.lit(True))
    )
    d = (
        detail_trades.filter(F.col("symbol").isNotNull() & F.col("trade_timestamp").isNotNull())
        .groupBy(*KEY)
        .agg(F.avg(F.col("price") * F.col("volume")).alias("detail_value"))
        .withColumn("_in_detail", F.lit(True))
    )
    a, b = F.col("summary_value"), F.col("detail_value")
    close = F.abs(a - b) <= F.lit(rel_tol) * F.greatest(F.abs(a), F.abs(b))
    status = (
        F.when(F.col("_in_detail").isNull(), "summary_only")
        .when(F.col("_in_summary").isNull(), "detail_only")
        .when(a.isNull() & b.isNull(), "match")
        .when(a.isNotNull() & b.isNotNull() & close, "match")
        .otherwise("mismatch")
    )
    return s.join(d, KEY, "full").select(*KEY, "summary_value", "detail_value", status.alias("status"))
