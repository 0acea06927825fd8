"""Score texts with a log-bilinear neural language model.

A word's probability given the text so far is the softmax of an inner product:
the vector of the latest frequent word times the vector of each candidate, plus
its bias. The vectors are trained in numpy by noise-contrastive estimation on every
place of the training corpus: tasks learn from the texts they hold, and their
changes are averaged several times. Batched matrix products then give each
context's normaliser, so the log-probability of any pair is an inner product of
two vectors.

The model's vocabulary grows with the square root of the number of tokens. All
words outside it share one entry. A word behind it shares its probability by its
count in the corpus, and a word never seen gets the share of one count.

Word counts cover the whole corpus. Words with at least one in
``FREQUENT`` of all tokens (so at most ``FREQUENT`` words) are sent to all
workers; the rarer words of each text are joined to the count table by their
hash. Words are known by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.llm.words import WordHasher, mix
from tradewind.sources.sinks import staged
from tradewind.workspace import run_folder

#: Words of the model for each square root of a token.
VOCABULARY = 2
FREQUENT = 400_000
#: Entries of the model's vocabulary: the end of a text, any word outside it, then the frequent words.
END, OTHER = 0, 1
#: The end of a text as a token of the count table.
END_HASH = np.uint64(0x454E44)
DIMENSIONS, NOISE_WORDS, BATCH, RATE = 16, 32, 512, 0.1
#: Training ends after so many turns, and shows at least so many places.
TURNS, LEAST_PLACES = 8, 4_000_000
#: Square roots of a token for each task that learns. What the tasks report then grows no faster than the corpus.
ROOTS_PER_TASK = 600
#: Parts of one in which tasks report changes of the model.
FRACTIONS = 2.0**20


def _table(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def word_counts(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each word's hash ``word`` in a table's one text column, with one end per text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            parts = [np.unique(h, return_counts=True) for _, h, _ in hasher.chunks(batch.column(0))]
            parts.append((np.asarray([END_HASH]), np.asarray([batch.num_rows])))
            words, n = _merged(parts)
            yield _table(word=words.view(np.int64), n=n)

    return texts.mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class FrequentWords:
    """Sorted hashes of the frequent words, their counts, and their entries in the model's vocabulary."""

    hashes: np.ndarray
    counts: np.ndarray
    entries: np.ndarray

    @staticmethod
    def of(words: np.ndarray, counts: np.ndarray, vocabulary: int) -> FrequentWords:
        order = np.lexsort((words, -counts))
        order = order[words[order] != END_HASH]
        entries = np.full(len(words), OTHER, dtype=np.int32)
        entries[order[:vocabulary]] = np.arange(len(order[:vocabulary])) + 2
        entries[words == END_HASH] = END
        by_hash = np.argsort(words)
        return FrequentWords(words[by_hash], counts[by_hash], entries[by_hash])

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in the table, and which words are in it."""
        if not len(self.hashes):
            return np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=bool)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return at, self.hashes[at] == words

    def sequence(self, words: np.ndarray, per_text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each text's entries with an end after each text, the latest known entry before each, table positions, which are frequent."""
        at, known = self.find(words)
        entries = np.full(len(words) + len(per_text), END, dtype=np.int32)
        places = np.arange(len(words)) + np.repeat(np.arange(len(per_text)), per_text)
        entries[places] = np.where(known, self.entries[at] if len(self.entries) else OTHER, OTHER)
        latest = np.maximum.accumulate(np.where(entries != OTHER, np.arange(len(entries)), 0))
        before = np.concatenate([[END], entries[latest[:-1]]]).astype(np.int32) if len(entries) else entries
        return entries, np.where(before == OTHER, END, before), at, known


@dataclass(frozen=True)
class LogBilinearModel:
    """Natural-log probability of an entry after a context: ``ahead[context] @ word[entry] + bias[entry] - normaliser[context]``."""

    ahead: np.ndarray
    word: np.ndarray
    bias: np.ndarray
    normaliser: np.ndarray

    def log_probability(self, context: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", self.ahead[context], self.word[entry]) + self.bias[entry] - self.normaliser[context]


def _row_sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ``rows``, the sum of the ``values`` that belong to each, and how many there are."""
    order = np.argsort(rows, kind="stable")
    starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
    return rows[order[starts]], np.add.reduceat(values[order], starts), np.diff(starts, append=len(rows))


class Learner:
    """One task's copy of the model, which learns from places of texts by noise-contrastive estimation.

    It learns to tell the entries that follow a context from entries drawn by
    frequency, ``NOISE_WORDS`` for each ``BATCH`` of places. A row of ``tables`` holds
    an entry's vector and, last, the length of its slopes so far, which shortens its
    steps. The second table has the entry's bias before that.
    """

    def __init__(self, tables: list[np.ndarray], counts: np.ndarray, seed: list[int]):
        self.tables = [t.copy() for t in tables]
        self.met = [np.zeros(len(t)) for t in tables]
        noise = (counts + 1) / (counts.sum() + len(counts))
        self.cumulated = np.cumsum(noise)
        self.offset = np.log(NOISE_WORDS * noise).astype(np.float32)
        self.rng = np.random.default_rng(seed)

    def learn(self, context: np.ndarray, entry: np.ndarray) -> None:
        """Go over all places once, in random order."""
        for own in np.array_split(self.rng.permutation(len(entry)), -(-len(entry) // BATCH)):
            self._step(context[own], entry[own])

    def _step(self, c: np.ndarray, w: np.ndarray) -> None:
        drawn = np.searchsorted(self.cumulated, self.rng.random(NOISE_WORDS) * self.cumulated[-1]).clip(max=len(self.cumulated) - 1)
        ahead = np.ones((len(c), DIMENSIONS + 1), dtype=np.float32)
        ahead[:, :-1] = self.tables[0][c, :-1]
        true, false = self.tables[1][w, :-1], self.tables[1][drawn, :-1]
        missed = 1 / (1 + np.exp(np.einsum("ij,ij->i", ahead, true) - self.offset[w]))[:, None]
        taken = 1 / (1 + np.exp(self.offset[drawn] - ahead @ false.T))
        self._move(0, c, (missed * true - taken @ false)[:, :-1])
        self._move(1, np.concatenate([w, drawn]), np.concatenate([missed * ahead, -taken.T @ ahead]))

    def _move(self, table: int, rows: np.ndarray, slopes: np.ndarray) -> None:
        rows, slopes, n = _row_sums(rows, slopes)
        own = self.tables[table]
        length = np.sqrt(own[rows, -1] ** 2 + (slopes**2).mean(axis=1))
        own[rows, -1] = length
        own[rows, :-1] += RATE * slopes / (length[:, None] + 1e-6)
        self.met[table][rows] += n

    def changes(self, before: list[np.ndarray]) -> np.ndarray:
        """How often each row was met, and its change times that, as whole numbers: their sum is the same in any order."""
        parts = [np.column_stack([(now - old) * met[:, None], met]) for now, old, met in zip(self.tables, before, self.met, strict=True)]
        return np.rint(np.column_stack(parts) * FRACTIONS).astype(np.int64)


def train_log_bilinear(texts: DataFrame, frequent: FrequentWords, counts: np.ndarray, seed: int = 7) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The vectors ``ahead`` and ``word`` and the ``bias`` of each entry, learned from all places in a table's one text column.

    In each of ``TURNS`` turns, every task starts from the same model and goes over its texts; each row of the
    model then moves by the mean of the tasks' changes, weighted by how often they met it. A large corpus is
    divided among the turns, so that each place is seen once. A small one is repeated up to ``LEAST_PLACES`` places.
    """
    spark, rng, size, tokens = texts.sparkSession, np.random.default_rng(seed), len(counts), int(counts.sum())
    tables = [rng.normal(0, 0.1, (size, DIMENSIONS + 1 + t)).astype(np.float32) for t in (0, 1)]
    tables[0][:, -1] = tables[1][:, -1] = 0
    tables[1][:, -2] = np.log((counts + 1) / (tokens + size))
    views = max(1.0, LEAST_PLACES / max(tokens, 1))
    parts = 2 ** int(np.log2(max(1.0, TURNS / views)))
    repeats = max(1, round(views / TURNS))
    tasks = max(1, round(tokens**0.5 / ROOTS_PER_TASK))
    words = spark.sparkContext.broadcast((astuple(frequent), counts))
    for turn in range(TURNS if tokens else 0):
        shared = spark.sparkContext.broadcast(tables)

        def learned(batches: Iterator[pa.RecordBatch], shared=shared, turn=turn) -> Iterator[pa.RecordBatch]:
            hasher, (known, counts) = WordHasher(), words.value
            frequent, learner = FrequentWords(*known), Learner(shared.value, counts, [turn, TaskContext.get().partitionId()])
            for batch in batches:
                for _, hashes, per_text in hasher.chunks(batch.column(0)):
                    entries, before, _, _ = frequent.sequence(hashes, per_text)
                    for _ in range(repeats):
                        learner.learn(before, entries)
            yield _table(changes=[learner.changes(shared.value).tobytes()])

        part = texts.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == turn % parts)
        changes = part.coalesce(tasks).mapInArrow(learned, "changes binary").rdd.map(lambda r: np.frombuffer(r[0], dtype=np.int64))
        total = changes.treeAggregate(np.int64(0), np.add, np.add, depth=3).reshape(size, -1) / FRACTIONS
        for table, own in zip(tables, np.split(total, [DIMENSIONS + 2], axis=1), strict=True):
            table += own[:, :-1] / np.maximum(own[:, -1:], 1)
        shared.unpersist()
    return tables[0][:, :-1], tables[1][:, :-2], tables[1][:, -2]


def normalised(spark: SparkSession, ahead: np.ndarray, word: np.ndarray, bias: np.ndarray) -> LogBilinearModel:
    """The model with each context's normaliser, which tasks compute for some hundred contexts at a time."""
    ahead, word, bias = (x.astype(np.float32) for x in (ahead, word, bias))
    shared = spark.sparkContext.broadcast((ahead, word, bias))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ahead, word, bias = shared.value
        for batch in batches:
            contexts = batch.column(0).to_numpy()
            for own in np.array_split(contexts, -(-len(contexts) // 256)) if len(contexts) else []:
                logits = ahead[own] @ word.T + bias
                top = logits.max(axis=1)
                yield _table(context=own, total=(top + np.log(np.exp(logits - top[:, None]).sum(axis=1))).astype(np.float64))

    rows = spark.range(len(bias)).mapInArrow(sums, "context long, total double").toArrow()
    normaliser = np.zeros(len(bias), dtype=np.float32)
    normaliser[rows["context"].to_numpy()] = rows["total"].to_numpy()
    return LogBilinearModel(ahead, word, bias, normaliser)


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Every row of ``documents`` scored by models of the rows where ``training`` is true.

    Columns: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    word counts) and ``score`` (log10 probability by the neural model). A null
    text is an empty one: a single end. Equal rows are scored one by one.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text"), training.alias("training"), "doc_id")
    corpus = texts.where("training").select("text")
    folder = run_folder(spark, "language_model", "counts")
    counts = staged(word_counts(corpus), f"{folder}/words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("n") * FREQUENT >= total).toArrow()
    frequent = FrequentWords.of(top["word"].to_numpy().view(np.uint64), top["n"].to_numpy(), int(VOCABULARY * total**0.5))
    in_model = frequent.entries != OTHER
    of_entry = np.bincount(frequent.entries, frequent.counts, minlength=2)
    of_entry[OTHER] = total - of_entry.sum() + of_entry[OTHER]
    model = normalised(spark, *train_log_bilinear(corpus, frequent, of_entry))
    #: Counts behind the entry for other words, smoothed by one for each word and for one unseen.
    others = (total - int(frequent.counts[in_model].sum())) + (distinct - int(in_model.sum())) + 1
    shared = spark.sparkContext.broadcast((astuple(frequent), astuple(model)))
    scored = texts.select("doc_id", "training", "text").mapInArrow(
        _partial_scores(lambda: shared.value), "row long, doc_id long, training boolean, word long, tokens long, known long, counts double, model double, others long"
    )
    rare = counts.where(F.col("n") * FREQUENT < total).withColumnRenamed("word", "rare")
    tokens = F.sum("tokens")
    seen = F.coalesce(F.log10(F.col("n") + 1), F.lit(0.0))
    return (
        scored.join(rare, scored["word"] == rare["rare"], "left")
        .groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            (~F.max("training")).alias("held_out"),
            tokens.alias("n_tokens"),
            F.sum(F.col("known") + F.col("n").isNotNull().cast("long")).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.sum(F.col("counts") + seen) - tokens * float(np.log10(total + distinct + 1))).alias("base_score"),
            (F.sum(F.col("model") + seen) - F.sum("others") * float(np.log10(others))).alias("score"),
        )
        .drop("row")
    )


def _partial_scores(tables: Callable[[], tuple[tuple, tuple]]):
    """One row per text with the sums over its frequent words, and one row per rarer word still to be counted."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_of_model, vectors = tables()
        frequent, model = FrequentWords(*words_of_model), LogBilinearModel(*vectors)
        hasher, row = WordHasher(), TaskContext.get().partitionId() << 36
        ends = frequent.counts[frequent.hashes == END_HASH]
        end_count = float(np.log10(ends[0] + 1)) if len(ends) else 0.0
        logs = np.log10(frequent.counts + 1.0)
        for batch in batches:
            ids, training = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            for first, words, per_text in hasher.chunks(batch.column(2)):
                n = len(per_text)
                entries, before, at, known = frequent.sequence(words, per_text)
                text = np.repeat(np.arange(n), per_text)
                of_entry = np.repeat(np.arange(n), per_text + 1)
                value = np.where(known, logs[at], 0.0) if len(logs) else np.zeros(len(words))
                outside = known & (frequent.entries[at] == OTHER) if len(logs) else known
                rare = np.flatnonzero(~known)
                sums = np.bincount(of_entry, model.log_probability(before, entries) / np.log(10), n) + np.bincount(text, value * outside, n)
                own, zeros = row + np.arange(n), np.zeros(len(rare), dtype=np.int64)
                yield _table(
                    row=np.concatenate([own, own[text[rare]]]),
                    doc_id=np.concatenate([ids[first : first + n], ids[first + text[rare]]]).astype(np.int64),
                    training=np.concatenate([training[first : first + n], training[first + text[rare]]]).astype(bool),
                    word=np.concatenate([own, words[rare].view(np.int64)]),  # a text's own row joins nothing, wherever it goes
                    tokens=np.concatenate([per_text + 1, zeros]),
                    known=np.concatenate([np.bincount(text, known, n).astype(np.int64) + bool(len(ends)), zeros]),
                    counts=np.concatenate([np.bincount(text, value, n) + end_count, zeros]),
                    model=np.concatenate([sums, zeros]),
                    others=np.concatenate([np.bincount(of_entry, entries == OTHER, n).astype(np.int64), zeros]),
                )
                row += n

    return scored


def in_training(doc_id: Column) -> Column:
    """Six of seven documents; the others are held out to measure the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 7 != 2, F.lit(True))


def scored_documents(documents: DataFrame) -> DataFrame:
    """``score_texts`` with the usual division into training and held-out documents."""
    return score_texts(documents, in_training(F.col("doc_id")))
