"""Prepares a text corpus for training, stage by stage.

The stages drop documents in no known language or between two, keep one of each group of near
duplicates, leave one copy of each passage that repeats anywhere in the corpus, drop documents contaminated by benchmark items, and
repeat or leave out documents so that the sources meet their target sizes.

Each stage works on everything the stage before it kept.  Its result is written as Parquet under
the session's ``spark.checkpoint.dir`` and read again, so a lost executor never costs more than
the stage at hand.  A stage's files go once the next stage is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.llm import decontamination, language, mixing, passages, simhash
from courtside.llm.jobs import read
from courtside.session import new_run_folder, remove_run_folder


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language is recognised; texts without letters or between two languages go."""
    return language.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the 200-byte strings that another place keeps."""
    return passages.remove_passages(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth repeats benchmark items."""
    return decontamination.drop_contaminated(docs, read(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: every document as often as its source's target asks for."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("mixture", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``tables_dir`` and return the training mix."""
    folder = new_run_folder(spark, "corpus-pipeline")
    docs, before = read(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            remove_run_folder(spark, before)
        before = f"{folder}/{name}"
    return docs
