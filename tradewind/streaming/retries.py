"""Drop producer retries from the topic stream."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from tradewind.sources.sinks import overwrite_partitions
from tradewind.streaming.timeline import MICROS, Portion, PortionProcess


class RetryFreeWriter(PortionProcess):
    """Append the place of each record whose payload its partition has not given in the last ``seconds``.

    Broker time is cut into intervals of that length. Within one, every record
    but the first with a payload is a retry; the first is one if the latest of
    the interval before is close enough. So records are only aggregated, by
    partition, payload digest and interval, and the state is one row for each
    payload of each partition's last two intervals. The timeline must use the same intervals.
    """

    def __init__(self, target: str, seconds: int = 10):
        self.target = target
        self.seconds = seconds

    def __call__(self, portion: Portion) -> None:
        place = ["topic", "partition"]
        payload = [*place, "digest"]
        interval = F.floor((F.unix_micros("timestamp") - portion.origin) / (self.seconds * MICROS)).cast("bigint")
        seen = portion.records.select(
            *place, F.sha2("value", 256).alias("digest"), interval.alias("interval"), F.struct("offset", "timestamp").alias("first"), F.col("timestamp").alias("latest")
        )
        known = portion.earlier("payloads")
        if known is not None:  # the first record of these intervals has been judged already
            seen = seen.unionByName(known.withColumn("first", F.lit(None).cast(seen.schema["first"].dataType)))
        groups = seen.groupBy(*payload, "interval").agg(F.min("first").alias("first"), F.max("latest").alias("latest"), F.bool_or(F.col("first").isNull()).alias("judged"))
        groups = portion.keep("groups", groups)
        before = F.lag("latest").over(Window.partitionBy(*payload).orderBy("interval"))
        gap = F.unix_micros("first.timestamp") - F.unix_micros("before")
        kept = groups.withColumn("before", before).where(~F.col("judged") & (F.col("before").isNull() | (gap > self.seconds * MICROS)))
        latest = groups.groupBy(*place).agg(F.max("interval").alias("last"))
        portion.keep("payloads", groups.join(latest, place).where(F.col("interval") >= F.col("last") - 1).select(*payload, "interval", "latest"))
        overwrite_partitions(kept.select(*place, "first.*", F.lit(portion.step).cast("bigint").alias("step")), self.target, ["step"])
