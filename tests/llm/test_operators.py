"""The text operators against brute force on small tables with nulls, empty texts, ties and repeated rows.

All texts are made up for the tests.
"""

import collections
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradewind.llm import exact_search, language_model, mixing, near_duplicates, packing, personal_data, sharding, toxicity, tree_search

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    made = [" ".join(rng.choices(words, k=rng.randint(5, 120))) for _ in range(60)]
    near = [t.replace(t.split()[7], "changed", 1) for t in made[:12] if len(t.split()) > 60]
    lines = ["\n".join(made[i : i + 3]) for i in range(0, 30, 3)]
    short = ["All rights reserved.\n\n1 2 3 4", "all rights reserved.\n\n1 2 3 4 5\none"]
    return [None, "", "  ", "one", *made, *made[:5], *near, *lines, "long " * 5000, *short]


@pytest.fixture(scope="module")
def documents(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("documents"))
    rows = [(i, t, "en", [None, "a", "b"][i % 3], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).coalesce(2).write.parquet(f"{folder}/t")
    return spark.read.parquet(f"{folder}/t")


@pytest.fixture(scope="module")
def nothing(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("nothing"))
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/t")
    return spark.read.parquet(f"{folder}/t")


def test_every_token_is_packed_once(documents, texts):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encode = packing.encoder(vocabulary).encode_ordinary
    rows = packing.pack_documents(documents, F.col("doc_id"), F.col("text"), vocabulary, 64).toPandas()
    for i, pieces in rows.groupby("doc_key"):
        ids = np.frombuffer(b"".join(pieces.sort_values("start").ids), "<u4").tolist()
        assert ids == [*encode(texts[i] or ""), 0]
    filled = rows.groupby("sequence_id").length.sum()
    assert rows.doc_key.nunique() == len(texts) and filled.max() <= 64
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum()[:-1]]
    room = (64 - filled).groupby(filled.index // (1 << 33)).sum()
    assert (room < 64).all()  # less than one sequence for each task


def test_long_white_space_and_doubled_dots_are_read(spark):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    encode = packing.DocumentEncoder(vocabulary)
    assert len(encode(" " * 1_000_000 + "end")) > 1
    assert encode("a  b\n\n c").tolist() == Tokenizer.from_file(vocabulary.replace("tiktoken", "json")).encode("a  b\n\n c", add_special_tokens=False).ids
    rows = [(1, "pages 10...20 and 1..2.3 or ...."), (2, None), (3, ""), (4, "10.0.0.1")]
    found = personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_ip, r.spans) for r in found} == {1: (0, ""), 2: (0, ""), 3: (0, ""), 4: (1, "ip:0:8")}


def test_clauses_are_read_from_their_start():
    grammar = toxicity.Grammar(("zorb",))
    far, near = (f"you are never {'so ' * n}zorb" for n in (200, 1))
    assert grammar.matcher()(far) == grammar.matcher()(near)


def test_no_source_vanishes_from_the_mix(spark, tmp_path):
    rows = [(1, "\n".join(f"w{i} x" for i in range(5_000)), "en", "a", 1), (2, "short text " * 2_000, "en", "b", 1)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/t")
    table = spark.read.parquet(f"{tmp_path}/t")
    taken = {r.doc_id: r.taken for r in mixing.words_taken(table).collect()}
    mixed = mixing.mixed_documents(table).collect()
    for doc_id, text, *_ in rows:
        parts = [r for r in mixed if r.doc_id == doc_id]
        assert parts and sum(len(r.text.split()) for r in parts) == taken[doc_id]
        assert all(text.startswith(r.text) and (r.n_chars == len(r.text) or r.text == text) for r in parts)


def test_personal_data_patterns():
    text = "to a.b@c.de, +1 (269) 555-3296 or 4524132264652876 at 10.0.0.255 not 10.0.0.256"
    found = [(personal_data.KINDS[k], text[s:e]) for s, k, e in personal_data.pattern_spans(text)[0]]
    assert found == [("email", "a.b@c.de"), ("phone", "+1 (269) 555-3296"), ("card", "4524132264652876"), ("ip", "10.0.0.255")]


def test_near_duplicate_classes_equal_brute_force(documents, texts, nothing):
    def shingles(t):
        w = (t or "").split()
        return collections.Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else None

    counts, label = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(counts):
        for j, b in enumerate(counts[:i]):
            if a and b and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                label = [label[j] if x == label[i] else x for x in label]
    found = near_duplicates.duplicate_classes(documents).toPandas()
    assert {frozenset(g) for _, g in found.groupby("class_id").doc_id} == {frozenset(i for i, x in enumerate(label) if x == y) for y in set(label)}
    assert found.kept.sum() == len(set(label))
    assert near_duplicates.duplicate_classes(nothing).count() == 0


def test_partners_beyond_the_closest_are_tried(spark, tmp_path, monkeypatch):
    """Two classes joined by one link, 1 to 3, where made-up signatures put other partners first for both."""
    def text(*edits):
        return " ".join(f"x{i}" if i % 60 in edits else f"w{i}" for i in range(900))

    texts = [text(), text(0, 30), text(15), text(0), text(0, 30, 45)]
    signs = np.zeros((5, near_duplicates.REGISTERS), dtype=np.uint8)
    signs[3, :40] = signs[4, :20] = 1
    buckets = [[7, 9], [7, 8], [7, 9], [7, 9], [7, 8]]
    signed = spark.createDataFrame([(i, bytearray(s.tobytes()), b) for i, (s, b) in enumerate(zip(signs, buckets))], "row long, signature binary, buckets array<long>")
    table = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    monkeypatch.setattr(near_duplicates, "sign_texts", lambda _: signed)
    found = near_duplicates.near_duplicate_components(table, table.select("row"), str(tmp_path)).collect()
    assert {r.node: r.component for r in found} == dict.fromkeys(range(5), 0)


def test_a_large_bucket_is_compared_twice_at_most(spark, tmp_path, monkeypatch):
    """A text whose made-up signature equals those of seventy near copies, although it resembles none of them."""
    texts = [" ".join(f"x{i}" if i == edit else f"w{i}" for i in range(90)) for edit in range(70)] + ["quite another text"]
    signed = spark.createDataFrame([(i, bytearray(near_duplicates.REGISTERS), [7]) for i in range(len(texts))], "row long, signature binary, buckets array<long>")
    table = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    compare, rounds = near_duplicates._named_partners, []
    monkeypatch.setattr(near_duplicates, "sign_texts", lambda _: signed)
    monkeypatch.setattr(near_duplicates, "_named_partners", lambda *given: rounds.append(given) or compare(*given))
    found = near_duplicates.near_duplicate_components(table, table.select("row"), str(tmp_path)).collect()
    assert {r.node: r.component for r in found} == dict.fromkeys(range(70), 0)
    assert len(rounds) == 2


def test_language_model_beats_word_counts_where_order_matters(spark, documents, nothing):
    pairs = spark.range(400).select("id", F.repeat(F.when(F.col("id") % 2 == 0, F.lit("a b ")).otherwise(F.lit("c d ")), 20).alias("text")).toDF("doc_id", "text")
    scored = language_model.scored_documents(pairs).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert scored[0] > scored[1] / 2
    assert language_model.scored_documents(documents).count() == documents.count()
    assert language_model.scored_documents(nothing).count() == 0


def test_language_model_learns_from_every_place():
    context, entry = np.arange(5_000) % 7, np.arange(5_000) % 11
    tables = [np.full((11, language_model.DIMENSIONS + 1 + t), 0.1, dtype=np.float32) for t in (0, 1)]
    learner = language_model.Learner(tables, np.bincount(entry), [0])
    learner.learn(context, entry)
    assert learner.met[0].tolist() == np.bincount(context, minlength=11).tolist()
    drawn = language_model.NOISE_WORDS * -(-len(entry) // language_model.BATCH)
    assert learner.met[1].sum() == len(entry) + drawn and (learner.met[1] >= np.bincount(entry)).all()


def test_toxicity_learns_word_beginnings():
    texts = [f"text {i} zorb{'abcdefgh'[i % 8]} here" if i % 2 else f"text {i} nothing here" for i in range(80)]
    grammar = toxicity.fit_grammar(texts, [i % 2 for i in range(80)])
    toxic, clean = grammar.scores(np.asarray([grammar.matcher()(t) for t in ("a zorbx is", "a quiet day")], dtype=float))
    assert toxic > 0.3 > clean


def test_searches_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(300, 24)).astype(np.float32)
    matrix[50:60] = matrix[0]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(matrix)] + [(1000, None), (1001, [float("nan")] * 24), (1002, [0.0] * 24)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(64 * np.vstack([matrix, np.zeros((1, 24))]).astype(float))
    ids = np.r_[np.arange(300), 1002]
    for query, hits in exact_search.every_twentieth(vectors).toPandas().groupby("query_id"):
        scores = whole @ whole[ids == query][0]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:20]
        assert hits.sort_values("rank").vec_id.tolist() == ids[order].tolist()
    unit = matrix.astype(float) / np.linalg.norm(matrix.astype(float), axis=1)[:, None]
    for query, hits in tree_search.nearest_by_cosine(vectors, F.col("vec_id") % 50 == 0, reach=1.0).toPandas().groupby("query_id"):
        cosine = np.round(unit @ unit[query], 9)
        assert hits.sort_values("rank").vec_id.tolist() == [i for i in np.lexsort((np.arange(300), -cosine)) if i != query][:5]


def test_mix_meets_targets_and_shards_fit(documents, nothing):
    taken = mixing.words_taken(documents).toPandas()
    assert len(taken) == documents.count() and (taken.taken <= 3 * taken["size"]).all()
    assert abs(taken.taken.sum() - taken["size"].sum()) <= 3
    shards = sharding.assign_shards(documents, 2_000).toPandas().groupby("shard").bytes.agg(["sum", "count"])
    assert shards["count"].sum() == documents.count() and ((shards["sum"] <= 2_000) | (shards["count"] == 1)).all()
    assert mixing.words_taken(nothing).count() == sharding.assign_shards(nothing).count() == 0
