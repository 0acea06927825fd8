"""Mix the sources of a corpus to target weights, evenly from the first word to the last.

Each source's documents are shuffled into one stream, read again from its start
when it ends, and cut into blocks of equally many words. The mix is a row of
slots for such blocks. Slot ``j`` belongs to the source in whose share of the
line from 0 to 1 the ``j``-th van der Corput point falls, so every stretch of
the mix keeps the weights. The ``r``-th slot of a source takes its ``r``-th
block.

How many earlier points fall into a share follows from the bits of ``j``, so
slots are ranked without sorting or grouping them. Word positions within a
source are added up in two steps, over small groups of documents and then over
the groups, so a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.names import free_name
from tradewind.sources.sinks import staged
from tradewind.workspace import run_folder

BLOCK_WORDS = 1_024
#: A document is read so many times at most.
MOST_COPIES = 3
#: Documents that are put in order together, on average.
GROUP = 256
WORD = r"[^\x20\x09-\x0D]+"


def _points(slot: Column, bits: int) -> Column:
    """The van der Corput point of each slot as an integer below 2**bits: the slot's bits reversed."""
    point = F.lit(0).cast("long")
    for b in range(bits):
        point = point.bitwiseOR(F.shiftleft(F.shiftright(slot, b).bitwiseAND(F.lit(1)), bits - 1 - b))
    return point


def _earlier_points_below(slot: Column, point: Column, limit: Column, bits: int) -> Column:
    """How many slots before ``slot`` have a point below ``limit``.

    Each bit of ``slot`` stands for a run of 2**b earlier slots whose points
    are spaced evenly, so their number below a limit is a division.
    """
    total = F.lit(0).cast("long")
    for b in range(bits):
        ahead = limit - point.bitwiseAND(F.lit((1 << (bits - 1 - b)) - 1)) + ((1 << (bits - b)) - 1)
        below = F.greatest(F.lit(0), F.least(F.lit(1 << b), F.shiftright(ahead, bits - b)))
        total = total + F.shiftright(slot, b).bitwiseAND(F.lit(1)) * below
    return total


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source its size, weight (1, 2, 3, repeating in code-point order, null last) and target in words.

    Targets share the size of the whole corpus by weight. None exceeds
    ``MOST_COPIES`` times its source's size; what that leaves over is shared
    again among the others. One row per source is all that is ever sorted.
    """
    by_name, by_need = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy(F.col("most") / F.col("weight"), "number")
    before, after = by_need.rowsBetween(Window.unboundedPreceding, -1), by_need.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", F.row_number().over(by_name))
        .withColumn("weight", (F.col("number") - 1) % 3 + 1)
        .withColumn("most", MOST_COPIES * F.col("source_size"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("left", F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0)))
        .withColumn("level", F.max(F.col("left") / F.sum("weight").over(after)).over(everything))
        .withColumn("target", F.least(F.col("level") * F.col("weight"), F.col("most").cast("double")))
        .select("source", "number", "source_size", "target", "total")
    )


def mix(documents: DataFrame) -> DataFrame:
    """The mix as pieces of documents: ``row, doc_id, size, source_size, target, copy, slot, start, length``.

    ``row`` numbers the rows of ``documents`` as ``row_number_of_input`` does,
    so equal rows stay apart. ``start`` and ``length`` count words within the
    document. A document that the mix does not take has one piece without a
    slot and of length 0, as have null and empty texts. The input must read
    the same every time, as a written table does.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "mixing", "tables")
    sized = staged(
        documents.select(row_number_of_input().alias("row"), "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")),
        f"{folder}/sizes",
    )
    targets = source_targets(sized)
    share = Window.orderBy("number")
    sources = staged(targets.withColumn("until", F.sum("target").over(share)), f"{folder}/sources")
    total, count = sources.agg(F.coalesce(F.max("total"), F.lit(0)), F.count("*")).first()
    slots = total // BLOCK_WORDS + count  # the last block of each source may be short
    bits = max(1, int(slots).bit_length())
    groups = max(1, sized.count() // GROUP)

    def limit(words: Column) -> Column:
        return F.coalesce(F.round(words / F.col("total") * (1 << bits)), F.lit(0)).cast("long")

    point = _points(F.col("slot"), bits)
    shares = sources.select("number", limit(F.col("until") - F.col("target")).alias("low"), limit(F.col("until")).alias("high"))
    schedule = (
        spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point)
        .join(shares, (F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
        .select("number", "slot", (_earlier_points_below(F.col("slot"), F.col("point"), F.col("high"), bits) - _earlier_points_below(F.col("slot"), F.col("point"), F.col("low"), bits)).alias("block"))
    )

    shuffled = sized.join(sources.drop("until", "total"), sized["source"].eqNullSafe(sources["source"])).drop("source").withColumn("order", F.xxhash64("doc_id", "row"))
    shuffled = shuffled.withColumn("group", F.pmod(F.shiftright("order", 8), F.lit(groups)))
    within = Window.partitionBy("number", "group").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, 0)
    groups_before = Window.partitionBy("number").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = shuffled.groupBy("number", "group").agg(F.sum("size").alias("words")).select("number", "group", F.coalesce(F.sum("words").over(groups_before), F.lit(0)).alias("before"))
    placed = shuffled.withColumn("at", F.sum("size").over(within) - F.col("size")).join(starts, ["number", "group"]).withColumn("at", F.col("at") + F.col("before"))

    wanted = F.floor("target")
    copies = F.filter(F.sequence(F.lit(0), F.lit(MOST_COPIES - 1)), lambda c: (F.col("at") + c * F.col("source_size") < wanted) & (F.col("size") > 0))
    first = F.col("at") + F.col("copy") * F.col("source_size")
    pieces = (
        placed.select("*", F.explode_outer(copies).alias("copy"))
        .withColumn("from", first)
        .withColumn("to", F.least(first + F.col("size"), wanted))
        .select("*", F.explode_outer(F.sequence(F.floor(F.col("from") / BLOCK_WORDS), F.floor((F.col("to") - 1) / BLOCK_WORDS))).alias("block"))
        .withColumn("begin", F.greatest("from", F.col("block") * BLOCK_WORDS))
        .withColumn("length", F.coalesce(F.least("to", (F.col("block") + 1) * BLOCK_WORDS) - F.col("begin"), F.lit(0)))
    )
    taken = pieces.where("length > 0").join(schedule, ["number", "block"], "left").withColumn("slot", F.coalesce("slot", F.lit(slots) + F.col("block")))
    columns = ["row", "doc_id", "size", "source_size", "target", "copy", "slot", (F.col("begin") - F.col("from")).alias("start"), "length"]
    return taken.select(*columns).unionByName(pieces.where("length = 0").withColumn("slot", F.lit(None).cast("long")).select(*columns))


def row_number_of_input() -> Column:
    """Tells the rows of a table apart; the same at every reading of a written table."""
    return F.monotonically_increasing_id()


def words_taken(documents: DataFrame) -> DataFrame:
    """Per document, the words that the mix takes from it, repeats counted."""
    same = [F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")]
    return mix(documents).groupBy("row").agg(*same, F.sum("length").alias("taken")).drop("row")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix in its order, with the columns of ``documents``.

    A document is repeated as often as the mix takes it. Where a source's target
    ends within a document, the last copy is cut there, and its ``n_chars``, if
    the table has it, follows. Documents without words stay, once, at the end.
    """
    own, row, slot, taken, size = (free_name(documents.columns, c) for c in ("_own_row", "_row", "_slot", "_taken", "_size"))
    copies = (
        mix(documents).groupBy("row", "copy").agg(F.sum("length").alias(taken), F.first("size").alias(size), F.min("slot").alias(slot))
        .where((F.col(size) == 0) | (F.col(taken) > 0))
        .select(F.col("row").alias(row), taken, size, slot)
    )
    words = F.regexp_extract_all("text", F.lit(rf"([\x20\x09-\x0D]*{WORD})"), F.lit(1))
    cut = F.col(taken) < F.col(size)
    text = F.when(cut, F.array_join(F.slice(words, F.lit(1), F.col(taken).cast("int")), "")).otherwise(F.col("text"))
    changed = {"text": text}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.when(cut, F.length(text).cast(documents.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    rows = documents.withColumn(own, row_number_of_input()).join(copies, F.col(own) == F.col(row)).orderBy(F.col(slot).asc_nulls_last())
    return rows.select(*[changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in documents.columns])
