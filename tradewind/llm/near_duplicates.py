"""Find near-duplicate documents by the weighted Jaccard similarity of their five-word shingles.

BagMinHash: a shingle that occurs ``n`` times carries the weight ``n``. Its
weights are covered by intervals (0, 1], (1, 2], (2, 4], ... and each interval
has a Poisson process of its own whose rate is the interval's length. Every
point has a time, a weight within its interval and a register. Points above the
document's weight are skipped, and each register keeps its earliest time. Two
documents agree in a register with the probability of their similarity.

Documents that agree in a band of registers meet in a bucket. Large buckets are
not expanded into pairs. First each member is compared with the bucket's hub,
the member whose buckets are fullest, and linked documents form classes. Then
members outside the bucket's largest class are compared with all others by their
signatures, block by block, and each names its closest partner in every other
class. All links are verified on the exact shingle counts. Where classes stay
apart although members have further partners, a second round names all of those.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.names import free_name
from tradewind.llm.components import connected_components
from tradewind.llm.prefilter import drop_most_others
from tradewind.llm.words import WordHasher, mix
from tradewind.sources.sinks import staged
from tradewind.workspace import run_folder

SHINGLE_WORDS, SIMILARITY = 5, 0.8
BANDS, ROWS = 40, 4
#: Registers of a signature; the bands use the first of them, estimates all.
REGISTERS = 400
#: Signatures of documents at ``SIMILARITY`` agree in a smaller share only four standard deviations below it.
LEAST_AGREEMENT = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / REGISTERS) ** 0.5
#: Members of a bucket that are compared in one go: those outside its largest class, and those of that class.
BLOCK, MAIN_BLOCK = 512, 4096
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_counts(words: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: text number, shingle hash, occurrences. A shorter text is one shingle."""
    text = np.repeat(np.arange(len(per_text)), per_text)
    ends = np.repeat(np.cumsum(per_text), per_text)
    place = np.arange(len(words))
    shingle = np.zeros(len(words), dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        at = place + i
        inside = at < ends
        shingle = np.where(inside, mix(shingle ^ words[np.minimum(at, len(words) - 1)]) + _STEP, shingle) if len(words) else shingle
    first = place == ends - np.repeat(per_text, per_text)
    full = (place + SHINGLE_WORDS <= ends) | first
    text, shingle = text[full], shingle[full]
    _, where, n = np.unique(mix(shingle + mix(text.astype(np.uint64) + np.uint64(1))), return_index=True, return_counts=True)
    return text[where], shingle[where], n


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int) -> np.ndarray:
    """Earliest times per text and register; infinite for a text without shingles."""
    times = np.full(texts * REGISTERS, np.inf)
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1  # intervals that reach below the count
    item = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(item)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level == 0, 0.0, 2.0 ** (level - 1))
    width, count, text = np.maximum(low, 1.0), count[item].astype(float), text[item]
    state = mix(shingle[item] + level.astype(np.uint64) * _STEP)
    time = np.zeros(len(item))
    while len(text):
        state = state + _STEP
        random = mix(state)
        time = time - np.log(((random >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53) / width
        other = mix(random)
        register = ((other & np.uint64(0xFFFFFFFF)) * np.uint64(REGISTERS)) >> np.uint64(32)
        weight = low + np.floor((other >> np.uint64(32)).astype(float) * 2.0**-32 * width) + 1
        counts = weight <= count
        np.minimum.at(times, text[counts] * REGISTERS + register[counts].astype(np.int64), time[counts])
        latest = times.reshape(texts, REGISTERS).max(axis=1)
        on = time < latest[text]
        text, low, width, count, state, time = (x[on] for x in (text, low, width, count, state, time))
    return times.reshape(texts, REGISTERS)


def sign_texts(texts: DataFrame) -> DataFrame:
    """``row``, one byte per register in ``signature``, and the bucket of each band in ``buckets``.

    Texts without words have no signature and are left out.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        band = np.arange(BANDS, dtype=np.uint64) * _STEP
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for first, words, per_text in hasher.chunks(batch.column(1)):
                has = np.flatnonzero(per_text)
                if not len(has):
                    continue
                bits = mix(signatures(*shingle_counts(words, per_text), len(per_text))[has].view(np.uint64))
                key = np.broadcast_to(band, (len(has), BANDS))
                for i in range(ROWS):
                    key = mix(key ^ bits[:, i : BANDS * ROWS : ROWS]) + _STEP
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(rows[first + has]),
                        pa.array([s.tobytes() for s in (bits & np.uint64(255)).astype(np.uint8)], pa.binary()),
                        pa.ListArray.from_arrays(np.arange(len(has) + 1, dtype=np.int32) * BANDS, key.view(np.int64).ravel()),
                    ],
                    ["row", "signature", "buckets"],
                )

    return texts.select("row", "text").mapInArrow(sign, "row long, signature binary, buckets array<long>")


def _similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of each pair of texts."""
    hasher, out = WordHasher(), []
    texts = pa.chunked_array([a, b]).combine_chunks().take(pa.array(np.arange(2 * len(a)).reshape(2, -1).T.ravel()))
    for i in range(0, len(texts), 512):
        words, per_text = [], []
        for _, w, n in hasher.chunks(texts.slice(i, 512)):
            words.append(w)
            per_text.append(n)
        n = np.concatenate(per_text)
        text, shingle, count = shingle_counts(np.concatenate(words), n)
        pairs = len(n) // 2
        total = np.bincount(text // 2, count, pairs)
        order = np.lexsort((text, shingle, text // 2))
        text, shingle, count = text[order], shingle[order], count[order]
        both = np.flatnonzero((shingle[1:] == shingle[:-1]) & (text[1:] // 2 == text[:-1] // 2))
        shared = np.bincount(text[both] // 2, np.minimum(count[both], count[both + 1]), pairs)
        out.append(shared / np.maximum(total - shared, 1))
    return pa.array(np.concatenate(out) if out else [], pa.float64())


def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    x, y = (np.frombuffer(b"".join(c.to_pylist()), dtype=np.uint8).reshape(-1, REGISTERS) for c in (a, b))
    return pa.array((x == y).mean(axis=1), pa.float64())


def _closest_elsewhere(members: pa.Table, partners: float) -> pa.Table:
    """For each member outside its bucket's largest class, the closest ``partners`` in every other class whose signatures agree enough.

    ``open`` is the pair's bucket if one of its members there has further partners, else null.
    """
    members = members.sort_by([(c, "ascending") for c in ("bucket", "first", "second", "row")])
    block, rows, classes = (np.stack([members.column(c).to_numpy() for c in names]) for names in (("bucket", "first", "second"), ("row",), ("component",)))
    outside = members.column("outside").to_numpy()
    all_signs = np.frombuffer(b"".join(members.column("signature").to_pylist()), dtype=np.uint8).reshape(-1, REGISTERS)
    edges = np.flatnonzero(np.r_[True, (block[:, 1:] != block[:, :-1]).any(axis=0), True])
    found, buckets, is_open = [], [], []
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        row, component, signs = rows[0, start:end], classes[0, start:end], all_signs[start:end]
        named, further = len(found), False
        for i in np.flatnonzero(outside[start:end]):
            agreement = (signs == signs[i]).mean(axis=1)
            near = np.flatnonzero((agreement >= LEAST_AGREEMENT) & (component != component[i]))
            near = near[np.lexsort((row[near], -agreement[near], component[near]))]
            rank = np.arange(len(near)) - np.searchsorted(component[near], component[near])
            found += [(row[i], row[j]) for j in near[rank < partners]]
            further |= bool((rank >= partners).any())
        buckets += [block[0, start]] * (len(found) - named)
        is_open += [further] * (len(found) - named)
    pairs = np.sort(np.asarray(found, dtype=np.int64).reshape(-1, 2), axis=1)
    is_open = np.asarray(is_open, dtype=bool)
    named = np.unique(np.column_stack([pairs, is_open, np.where(is_open, np.asarray(buckets, dtype=np.int64), 0)]), axis=0)
    return pa.table({"a": named[:, 0], "b": named[:, 1], "open": pa.array(named[:, 3], mask=named[:, 2] == 0)})


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``a``-``b`` pairs whose texts are similar enough."""
    ends = pairs.select(F.col("a").alias("row")).unionByName(pairs.select(F.col("b").alias("row")))
    needed = drop_most_others(texts, ends, "row")
    left, right = needed.select(F.col("row").alias("a"), F.col("text").alias("text_a")), needed.select(F.col("row").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").where(F.arrow_udf(_similarity, "double")("text_a", "text_b") >= SIMILARITY).select("a", "b")


def near_duplicate_components(texts: DataFrame, distinct: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` of the rows in ``distinct`` (``row``) that have a near duplicate among them."""
    signed = staged(sign_texts(texts).join(distinct, "row", "left_semi"), f"{folder}/signatures")
    signs = signed.select("row", "signature")
    dealt = signed.select("row", F.explode("buckets").alias("bucket"))
    shared = dealt.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    members = staged(dealt.join(shared, "bucket"), f"{folder}/members")

    fullness = members.groupBy("row").agg(F.sum("members").alias("fullness"))
    hubs = members.join(fullness, "row").groupBy("bucket").agg(F.min_by("row", F.struct(-F.col("fullness"), "row")).alias("hub"))
    spokes = members.join(hubs, "bucket").where("row <> hub").select(F.least("row", "hub").alias("a"), F.greatest("row", "hub").alias("b")).distinct()
    signed_pairs = spokes.join(signs.toDF("a", "sign_a"), "a").join(signs.toDF("b", "sign_b"), "b")
    to_hubs = staged(signed_pairs.where(F.arrow_udf(_agreement, "double")("sign_a", "sign_b") >= LEAST_AGREEMENT).select("a", "b"), f"{folder}/hub-pairs")
    links = staged(_verified(to_hubs, texts), f"{folder}/hub-links")
    classes = connected_components(links, f"{folder}/hub-classes")

    # A bucket of two has been compared already; in larger ones members of different classes are left to compare.
    left, tested = members.where("members > 2"), to_hubs
    for partners, step in ((1, f"{folder}/closest"), (math.inf, f"{folder}/others")):
        labelled = left.join(classes, F.col("row") == F.col("node"), "left").select("row", "bucket", F.coalesce("component", "row").alias("component"))
        labelled = staged(labelled, f"{step}/members")
        named = staged(_named_partners(labelled, signs, partners), f"{step}/named")
        pairs = staged(named.select("a", "b").distinct().join(tested, ["a", "b"], "left_anti"), f"{step}/pairs")
        found = staged(_verified(pairs, texts), f"{step}/links")
        if not found.isEmpty():
            links = links.unionByName(found)
            classes = connected_components(links, f"{step}/classes")
        still_open = named.where("open is not null").select(F.col("open").alias("bucket")).distinct()
        if still_open.isEmpty():
            break
        left, tested = labelled.select("row", "bucket").join(still_open, "bucket", "left_semi"), tested.unionByName(pairs)
    return classes


def _named_partners(labelled: DataFrame, signs: DataFrame, partners: float) -> DataFrame:
    """The pairs of ``_closest_elsewhere`` in all buckets whose members (``row, bucket, component``) are in different classes.

    Members of a bucket's largest class, which may be thousands of copies, are
    compared with those outside it only. So each makes one row for every
    ``BLOCK`` outsiders, of which few buckets have more. Outsiders of one block
    meet each other where they meet the largest class.
    """
    sizes = labelled.groupBy("bucket", "component").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("members")
    )
    unsettled = sizes.where("members > largest.n").select(
        "bucket",
        F.col("largest.component").alias("main"),
        F.ceil(F.col("largest.n") / MAIN_BLOCK).cast("int").alias("main_blocks"),
        F.ceil((F.col("members") - F.col("largest.n")) / BLOCK).cast("int").alias("other_blocks"),
    )
    outside, place = F.col("component") != F.col("main"), F.xxhash64("row")
    own = F.when(outside, F.col("main_blocks") + F.pmod(place, F.col("other_blocks"))).otherwise(F.pmod(place, F.col("main_blocks"))).cast("int")
    from_block = F.when(outside, F.lit(0)).otherwise(F.col("main_blocks"))
    others = F.array_remove(F.sequence(from_block, F.col("main_blocks") + F.col("other_blocks") - 1), F.col("own"))
    tasks = max(1, labelled.count() // (8 * BLOCK))
    return (
        labelled.join(unsettled, "bucket").join(signs, "row")
        .withColumns({"own": own, "outside": outside})
        .withColumn("other", F.explode(others))
        .select("row", "bucket", "component", "outside", "signature", F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
        .groupBy(F.pmod(F.xxhash64("bucket", "first", "second"), F.lit(tasks)).alias("task"))
        .applyInArrow(lambda table: _closest_elsewhere(table, partners), "a long, b long, open long")
        .distinct()
    )


def duplicate_classes(documents: DataFrame) -> DataFrame:
    """Every row of ``documents`` with its class: ``row``, ``doc_id``, ``class_id``, ``kept``.

    ``class_id`` is the smallest ``doc_id`` among documents that exact copies
    and links of similarity ``SIMILARITY`` or more connect. One row of each
    class is ``kept``. Null texts and texts without words are never duplicates.
    ``row`` numbers the input's rows, which must read the same every time.
    """
    folder = run_folder(documents.sparkSession, "near_duplicates", "tables")
    texts = documents.select(row_of_input().alias("row"), "doc_id", "text")
    has_words = F.coalesce(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False))
    salt = F.when(has_words, F.lit(-1)).otherwise(F.col("row"))
    rows = staged(texts.select("row", "doc_id", F.xxhash64("text", salt).alias("digest"), F.xxhash64(salt, "text").alias("digest_2")), f"{folder}/rows")
    first = staged(rows.groupBy("digest", "digest_2").agg(F.min("row").alias("first")), f"{folder}/texts")
    components = near_duplicate_components(texts.select("row", "text").where(has_words), first.select(F.col("first").alias("row")), folder)
    labels = first.join(components, F.col("first") == F.col("node"), "left").select("digest", "digest_2", F.coalesce("component", "first").alias("label"))
    labelled = staged(rows.join(labels, ["digest", "digest_2"]).select("row", "doc_id", "label"), f"{folder}/labels")
    heads = labelled.groupBy("label").agg(F.min(F.struct("doc_id", "row")).alias("head"))
    return labelled.join(heads, "label").select("row", "doc_id", F.col("head.doc_id").alias("class_id"), (F.col("row") == F.col("head.row")).alias("kept"))


def row_of_input() -> Column:
    """Tells the rows of a table apart; the same at every reading of a written table."""
    return F.monotonically_increasing_id()


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each class, with the columns of ``documents``."""
    row = free_name(documents.columns, "_row")
    dropped = duplicate_classes(documents).where(~F.col("kept")).select(F.col("row").alias(row))
    return documents.withColumn(row, row_of_input()).join(dropped, row, "left_anti").select(*documents.columns)
