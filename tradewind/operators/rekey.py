"""Turn a keyless topic into one keyed by symbol, in which each symbol's trades keep their order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewind.operators.numbering import with_positions
from tradewind.sources import topic as topic_io

SOURCE = ["topic", "partition", "offset"]


def records_by_symbol(records: DataFrame) -> DataFrame:
    """One record per input record and symbol in it, with that symbol's trades alone; nothing is shuffled.

    Trades without a symbol, and null elements, share a record with a null key.
    """
    decoded = topic_io.decode(records, [*SOURCE, "timestamp"])
    symbols = F.array_distinct(F.transform("data", lambda trade: trade["s"]))
    split = decoded.select("*", F.explode(symbols).alias("symbol")).withColumn(
        "data", F.filter("data", lambda trade: trade["s"].eqNullSafe(F.col("symbol")))
    )
    encoded = topic_io.encode(split, [*SOURCE, "timestamp", "symbol"])
    return encoded.select(*[F.col(c).alias(f"source_{c}") for c in SOURCE], F.encode("symbol", "utf-8").alias("key"), "value", "timestamp")


def rekeyed_topic(records: DataFrame, topic: str, partitions: int = 8) -> DataFrame:
    """The records of ``records_by_symbol`` in the layout of the new ``topic``, with their source in the headers.

    A key's records share a partition, where offsets follow broker time and then
    the source record, from 0 without gaps. Offsets are prefix sums over the
    tasks that sort a partition, so a busy symbol does not end up in one task.
    """
    keyed = records_by_symbol(records).withColumn("partition", F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int"))
    order = ["timestamp", *[f"source_{c}" for c in SOURCE], "key"]
    headers = F.array(*[F.struct(F.lit(f"source_{c}").alias("key"), F.encode(F.col(f"source_{c}").cast("string"), "utf-8").alias("value")) for c in SOURCE])
    return with_positions(keyed, ["partition"], order, "offset").select(
        "key", "value", F.lit(topic).alias("topic"), "partition", "offset", "timestamp", F.lit(0).alias("timestampType"), headers.alias("headers")
    )


def with_source(records: DataFrame) -> DataFrame:
    """Rekeyed records with the place of their source record, read from the headers."""

    def header(name: str):
        return F.decode(F.filter("headers", lambda h: h["key"] == name)[0]["value"], "utf-8")

    types = {"topic": "string", "partition": "int", "offset": "bigint"}
    return records.select(*[header(f"source_{c}").cast(t).alias(f"source_{c}") for c, t in types.items()], "key", "value", "timestamp", "partition", "offset")
