"""Divide documents into shards of limited size by extendible hashing.

A directory is indexed by the first bits of each row's hash. All rows start in
one bucket; only a bucket that holds more bytes than a shard may is divided on
its next bit, until every shard fits.

Bytes are added up once per entry of a deep directory. Splitting then works on
those sums, not on rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.sources.sinks import staged
from tradewind.workspace import run_folder

SHARD_BYTES = 16 << 20
#: Bits by which the directory is deeper than equal shards would need, and grows when buckets stay too large.
SPARE_BITS = 6
HASH_BITS = 62


def _first_bits(column: str, width: int, bits: int | Column) -> Column:
    """The first ``bits`` of a column of ``width`` bits."""
    return F.call_function("shiftright", F.col(column), (F.lit(width) - bits).cast("int"))


def _directory(rows: DataFrame, low: int, high: int, limit: int, folder: str) -> DataFrame:
    """For each entry of ``high`` bits the fewest bits, at least ``low``, whose bucket fits; null if none does.

    Buckets of all depths are added up at once. Depths are then handed down bit
    by bit: a bucket meets only its two halves, so no task ever holds more of the
    directory than its share.
    """
    entries = rows.groupBy(_first_bits("hash", HASH_BITS, high).alias("entry")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
    depths = entries.select("entry", "bytes", "rows", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
    sums = depths.groupBy("depth", _first_bits("entry", high, F.col("depth")).alias("bucket")).agg(F.sum("bytes").alias("bytes"), F.sum("rows").alias("rows"))
    fits = F.when((F.col("bytes") <= limit) | (F.col("rows") == 1), F.col("depth"))
    buckets = staged(sums.select("depth", "bucket", fits.alias("own")), f"{folder}/buckets-{high}")
    found = buckets.where(F.col("depth") == low).select("bucket", F.col("own").alias("found"))
    for bits in range(low + 1, high + 1):
        halves = buckets.where(F.col("depth") == bits).select("bucket", "own", F.shiftright("bucket", 1).alias("above"))
        found = halves.join(found.withColumnRenamed("bucket", "above"), "above").select("bucket", F.coalesce("found", "own").alias("found"))
    return found.select(F.col("bucket").alias("entry"), F.col("found").alias("depth"))


def assign_shards(documents: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Each row's ``doc_id``, ``bytes`` of text and ``shard``, the bits that all rows of the shard share.

    No shard holds more than ``limit`` bytes of text, unless it is a single
    document that is larger. Null texts have 0 bytes. Equal rows are told apart
    by their place, so they can be divided too. The input must read the same
    every time, as a written table does.
    """
    folder = run_folder(documents.sparkSession, "sharding", "tables")
    place = F.monotonically_increasing_id()
    rows = staged(
        documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes"), F.call_function("shiftrightunsigned", F.xxhash64("doc_id", place), F.lit(64 - HASH_BITS)).alias("hash")),
        f"{folder}/sizes",
    )
    total = rows.agg(F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    low, high, done = 0, min(HASH_BITS, max(0, -(-total // limit)).bit_length() + SPARE_BITS), None
    left = rows
    while True:
        directory = staged(_directory(left, low, high, limit, folder), f"{folder}/directory-{high}")
        found = left.withColumn("entry", _first_bits("hash", HASH_BITS, high)).join(directory, "entry").drop("entry")
        fitting = found if high == HASH_BITS else found.where(F.col("depth").isNotNull())
        fitting = fitting.withColumn("depth", F.coalesce("depth", F.lit(high)))
        done = fitting if done is None else done.unionByName(fitting)
        if high == HASH_BITS or directory.where(F.col("depth").isNull()).isEmpty():
            break
        left, low, high = found.where(F.col("depth").isNull()).drop("depth"), high + 1, min(HASH_BITS, high + SPARE_BITS)
    bits = F.lpad(F.bin(_first_bits("hash", HASH_BITS, F.col("depth"))), F.col("depth"), F.lit("0"))
    return done.select("doc_id", "bytes", F.when(F.col("depth") == 0, F.lit("")).otherwise(bits).alias("shard"))
