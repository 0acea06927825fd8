"""Repair the detail table from the topic it was filled from.

Both are multisets of trades. Each distinct trade has a quota, the number of
times it was sent: missing rows are added, surplus ones removed, and all others
left as they are. Counting is partially aggregated, and only rows of trades with
a surplus are numbered, so a trade that fills much of the table does no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.operators.numbering import with_positions
from tradewind.schemas import DETAIL_TRADE_COLUMNS as TRADE
from tradewind.workspace import checkpoint_root

#: Missing copies of one trade that are written from one row at a time.
COPIES = 10_000


def trade_balance(detail: DataFrame, sent: DataFrame) -> DataFrame:
    """Each distinct trade with the number of times it was ``sent`` and ``stored``; nulls equal each other."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = sent.select(*TRADE, one.alias("sent"), none.alias("stored")).unionByName(detail.select(*TRADE, none.alias("sent"), one.alias("stored")))
    return both.groupBy(*TRADE).agg(F.sum("sent").alias("sent"), F.sum("stored").alias("stored"))


def _same_trade(left: DataFrame, right: DataFrame) -> Column:
    same = F.lit(True)
    for c in TRADE:
        same = same & left[c].eqNullSafe(right[f"_{c}"])
    return same


def repaired_detail(detail: DataFrame, sent: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(table, report)``: the rows of ``detail`` that were sent and those it lacks, and how many were restored and removed.

    ``detail`` has the columns of the detail table, ``sent`` at least those of a
    trade. Restored rows have ``restored`` true, a new ``uuid``, the present time
    and the batch number after the last one stored.
    """
    checkpoint_root(detail.sparkSession)
    balance = trade_balance(detail, sent).where("sent != stored").checkpoint()
    surplus = balance.where("stored > sent").select(*[F.col(c).alias(f"_{c}") for c in TRADE], "sent")
    untouched = detail.join(surplus, _same_trade(detail, surplus), "left_anti")
    partly_sent = surplus.where("sent > 0")
    crowded = detail.join(partly_sent, _same_trade(detail, partly_sent)).select(*detail.columns, F.col("sent").alias("_quota"))
    kept = with_positions(crowded, TRADE, ["uuid"], "_copy").where("_copy < _quota").select(*detail.columns)

    following = (detail.agg(F.max("batch_id").alias("last")).first()["last"] or 0) + 1
    blocks = balance.where("sent > stored").select(
        *TRADE, (F.col("sent") - F.col("stored")).alias("lost"), F.explode(F.expr(f"sequence(0, (sent - stored - 1) div {COPIES})")).alias("block")
    )
    copies = blocks.select(*TRADE, F.explode(F.sequence(F.lit(1), F.least(F.lit(COPIES), F.col("lost") - F.col("block") * COPIES).cast("int"))))
    restored = copies.select(
        *TRADE,
        F.expr("uuid()").alias("uuid"),
        F.current_timestamp().alias("ingest_timestamp"),
        F.lit(following).cast("bigint").alias("batch_id"),
        F.lit(True).alias("restored"),
    )
    whole = untouched.unionByName(kept).withColumn("restored", F.lit(False)).unionByName(restored)
    difference = F.col("sent") - F.col("stored")
    report = balance.agg(
        F.coalesce(F.sum(F.greatest(difference, F.lit(0))), F.lit(0)).alias("restored"), F.coalesce(F.sum(F.greatest(-difference, F.lit(0))), F.lit(0)).alias("removed")
    )
    return whole, report
