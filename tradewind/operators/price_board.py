"""The price board as it stood at any past instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.timecols import utc_hour


def board_history(detail: DataFrame) -> DataFrame:
    """Stretches of time in which a symbol's latest known price stayed the same.

    A row is known from its ``ingest_timestamp`` on, and the board shows the known
    trade with the latest time (of several, the highest price). A trade that
    arrives after a newer one changes nothing.

    The running maximum is taken within each symbol's hours of ingest, and one row
    per hour carries it, and the start of the next stretch, across their edges. So
    no task sorts more than an hour of a busy symbol.
    """
    trade = F.struct("trade_timestamp", "price")
    known = (
        detail.where("symbol is not null and trade_timestamp is not null and price is not null")
        .groupBy("symbol", F.col("ingest_timestamp").alias("known_from"))
        .agg(F.max(trade).alias("entry"))
        .withColumn("hour", utc_hour("known_from"))
    )
    hours = Window.partitionBy("symbol").orderBy("hour")
    carried = known.groupBy("symbol", "hour").agg(F.max("entry").alias("latest")).select(
        "symbol", "hour", F.max("latest").over(hours.rowsBetween(Window.unboundedPreceding, -1)).alias("carried")
    )
    before = F.max("entry").over(Window.partitionBy("symbol", "hour").orderBy("known_from").rowsBetween(Window.unboundedPreceding, -1))
    shown = known.withColumn("before", before).join(carried, ["symbol", "hour"])
    earlier = F.greatest("before", "carried")
    stretches = shown.where(earlier.isNull() | (F.col("entry") > earlier)).select("symbol", "hour", "known_from", "entry")
    firsts = stretches.groupBy("symbol", "hour").agg(F.min("known_from").alias("first")).select("symbol", "hour", F.lead("first").over(hours).alias("next_hour"))
    following = F.lead("known_from").over(Window.partitionBy("symbol", "hour").orderBy("known_from"))
    return (
        stretches.withColumn("following", following)
        .join(firsts, ["symbol", "hour"])
        .select("symbol", "known_from", F.coalesce("following", "next_hour").alias("known_until"), "entry.trade_timestamp", "entry.price")
    )
