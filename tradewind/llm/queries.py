"""The operators over a folder of tables, each as (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.llm import exact_search, language_model, mixing, near_duplicates, packing, personal_data, sharding, toxicity, tree_search
from tradewind.sources.tables import read_table


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    return packing.packed_pieces(read_table(spark, folder, "documents"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data.personal_data(read_table(spark, folder, "documents"))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    return language_model.scored_documents(read_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.toxic_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    return exact_search.every_twentieth(read_table(spark, folder, "embeddings"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return tree_search.every_fiftieth(read_table(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    return sharding.assign_shards(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.words_taken(read_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates.duplicate_classes(read_table(spark, folder, "documents")).select("doc_id", "class_id", "kept")
