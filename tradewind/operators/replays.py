"""Undo replayed micro-batch writes in the detail table.

A retried micro-batch is appended again with the same rows and ingest time
but fresh uuids. Within one ``batch_id``, rows equal in every column except
``uuid`` (nulls equal) form a group. If the batch was written k times, every
group size is a multiple of k, so k is the greatest common divisor of the
batch's group sizes, and each group keeps size / k rows. Genuine identical
trades survive because they make the group size a larger multiple.

The plan avoids putting any large batch or group of copies in one task:

* rows are first counted per batch and hash bucket of those columns. k divides
  every group, so also every bucket; a batch with a bucket of one row was
  written once, and its rows are not grouped any further;
* for the others, group sizes come from a hash aggregate with map-side combining, and each
  batch's write count from the small set of distinct sizes it has;
* rows of batches written once (almost all) pass through an anti-join
  against the replayed batches, a set the planner broadcasts while small;
* rows of replayed batches are salted by a hash of their uuid, numbered per
  (group, salt), and each group's quota of kept rows is shared out over its
  salts in order, from one row per (group, salt).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.numeric import array_gcd

_ALL_BUT_UUID = ["batch_id", "ingest_timestamp", "trade_conditions", "price", "symbol", "trade_timestamp", "volume"]
SALTS = 64
#: Hash buckets in which the rows of a batch are counted.
BUCKETS = 4096


def possibly_replayed(detail: DataFrame) -> DataFrame:
    """``batch_id`` of every batch that may have been written more than once, and of few others."""
    counts = detail.groupBy("batch_id", F.pmod(F.xxhash64(*_ALL_BUT_UUID), F.lit(BUCKETS)).alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("batch_id").agg(F.min("n").alias("least")).where("least > 1").select("batch_id")


def batch_write_counts(detail: DataFrame) -> DataFrame:
    """``(batch_id, writes)``: how many times each micro-batch was written."""
    groups = detail.groupBy(*_ALL_BUT_UUID).agg(F.count(F.lit(1)).alias("n"))
    return groups.groupBy("batch_id").agg(array_gcd(F.collect_set("n")).alias("writes"))


BROADCAST_BATCHES = 2_000_000


def without_replays(detail: DataFrame) -> DataFrame:
    """Rows of the detail table with replayed copies removed."""
    from tradewind.workspace import checkpoint_root

    cols = detail.columns
    checkpoint_root(detail.sparkSession)
    # The replayed batches, computed once (reliable checkpoint); broadcast only under a checked bound.
    suspects = detail.join(possibly_replayed(detail), "batch_id", "left_semi")
    replayed = batch_write_counts(suspects).filter(F.col("writes") > 1).checkpoint()
    n_replayed = replayed.count()
    if n_replayed == 0:
        return detail.select(*cols)
    if n_replayed <= BROADCAST_BATCHES:
        replayed = F.broadcast(replayed)
    once = detail.join(replayed.select("batch_id"), "batch_id", "left_anti").select(*cols)

    salted = detail.join(replayed, "batch_id").withColumn("_salt", F.pmod(F.xxhash64("uuid"), F.lit(SALTS)))
    sub = salted.groupBy(*_ALL_BUT_UUID, "_salt").agg(F.count(F.lit(1)).alias("_cnt"), F.first("writes").alias("_k"))
    # At most SALTS rows per group: the quota of kept rows is handed out over salts in order.
    group = Window.partitionBy(*_ALL_BUT_UUID)
    before = F.coalesce(F.sum("_cnt").over(group.orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    quota = (F.sum("_cnt").over(group) / F.col("_k")).cast("bigint")
    shares = sub.select(
        *[F.col(c).alias(f"_g_{c}") for c in _ALL_BUT_UUID],
        F.col("_salt").alias("_g_salt"),
        F.greatest(F.lit(0), F.least(F.col("_cnt"), quota - before)).alias("_keep"),
    )
    numbered = salted.withColumn("_rn", F.row_number().over(Window.partitionBy(*_ALL_BUT_UUID, "_salt").orderBy("uuid")))
    match = [numbered[c].eqNullSafe(shares[f"_g_{c}"]) for c in _ALL_BUT_UUID] + [numbered["_salt"] == shares["_g_salt"]]
    kept = numbered.join(shares, match).filter(F.col("_rn") <= F.col("_keep")).select(*cols)
    return once.unionByName(kept)
