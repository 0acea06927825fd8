"""Prepare a corpus for language-model training, stage by stage.

``run`` applies ``STAGES`` in order to the table ``documents``. Each stage
works on all that the one before it kept; its result is written and read again,
so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.names import free_name
from tradewind.llm import line_duplicates, mixing, near_duplicates, packing, toxicity
from tradewind.sources.sinks import staged
from tradewind.sources.tables import read_table
from tradewind.workspace import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold; the grammar is fitted on the table ``labels``."""
    grammar = toxicity.fit_grammar(*toxicity.labelled_sample(docs, read_table(spark, sf_dir, "labels")))
    score = free_name(docs.columns, "_toxicity")
    return toxicity.score_texts(docs, grammar, score=score).where(F.col(score) < toxicity.THRESHOLD).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones; those of which nothing is left go."""
    removed = free_name(docs.columns, "lines_removed")
    cleaned = line_duplicates.without_repeated_lines(docs, removed)
    emptied = (F.col(removed) > 0) & (F.length(F.trim("text")) == 0)
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order and number in which the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: one row per packed piece, with its token ids."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack_documents(docs, F.col("doc_id"), F.col("text"), vocabulary).withColumnRenamed("doc_key", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line duplicates", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus_pipeline", sf_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"{folder}/{name.replace(' ', '_')}")
    return docs
