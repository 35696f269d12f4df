"""Runnable corpus jobs: each reads the tables of one folder and returns its result DataFrame.

Every function takes ``(spark, tables_dir)``; ``tables_dir`` holds ``documents.parquet`` and, where
a job needs them, ``labels.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import (
    alignment,
    collocations,
    decontamination,
    exact_search,
    language,
    line_dedup,
    mixing,
    neighbours,
    passages,
    quality,
    simhash,
    tokens,
    toxicity,
)


def read(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, from labels of two thirds of the ids."""
    return quality.quality_scores(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the ids."""
    return language.language_predictions(read(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that repeat 13-word runs of benchmark items."""
    return decontamination.contamination(read(spark, tables_dir, "documents"),
                                         read(spark, tables_dir, "benchmark"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without runs of 20 or more words whose lines and clauses all stood earlier."""
    return line_dedup.remove_repeated_units(read(spark, tables_dir, "documents"))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies of every document in a mix of sources weighted 5, 2 and 1."""
    return mixing.mixture(read(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, from labels of three quarters of the ids."""
    return toxicity.toxicity_scores(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(read(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document; the tokenizer file lies in the folder TOKENIZER_DIR names."""
    return tokens.count_tokens(read(spark, tables_dir, "documents"),
                               os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the 200-byte strings that also start elsewhere in the corpus."""
    return passages.repeated_passages(read(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is a multiple of 100."""
    vectors = read(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def largest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten vectors with the largest inner product with every vector whose id is a multiple of 100."""
    vectors = read(spark, tables_dir, "embeddings")
    return exact_search.largest_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a word-piece tokenizer cover every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return alignment.align(read(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))


def strongest_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in every language."""
    return collocations.collocations(read(spark, tables_dir, "documents"))
