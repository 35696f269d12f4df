"""Learned operators: accuracy on documents whose labels they did not see, and odd input."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtside.llm import decontamination, jobs, language, mixing, passages, quality, simhash, toxicity


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def held_out_accuracy(spark, tables_dir, found, truth, guess):
    labels = jobs.read(spark, tables_dir, "labels").join(
        jobs.read(spark, tables_dir, "documents").select("doc_id", "lang"), "doc_id")
    joined = found.where("held_out").join(labels, "doc_id").where(F.col(truth).isNotNull())
    return joined.agg(F.avg((F.col(truth) == F.col(guess)).cast("double"))).first()[0]


def test_quality_of_unseen_documents(spark, tables_dir):
    found = jobs.quality_scores(spark, tables_dir)
    assert held_out_accuracy(spark, tables_dir, found, "quality", "predicted") > 0.97


def test_language_of_unseen_documents(spark, tables_dir):
    found = jobs.language_predictions(spark, tables_dir)
    assert held_out_accuracy(spark, tables_dir, found, "lang", "lang_pred") > 0.97


def test_toxicity_of_unseen_documents(spark, tables_dir):
    found = jobs.toxicity_scores(spark, tables_dir)
    assert held_out_accuracy(spark, tables_dir, found, "toxic", "predicted") > 0.95


def test_disguised_insults_are_restored(spark, tables_dir):
    documents = jobs.read(spark, tables_dir, "documents")
    model = toxicity.CharacterModel(toxicity.gram_counts(documents))
    # insults made up for the test, in the disguises the decoder knows
    for token, word in (("1d10t", "idiot"), ("m0r0n", "moron"), ("s.c.u.m", "scum"), ("idiooot", "idiot")):
        assert model.restore(token) == word


def test_doubled_letters_and_spaced_words_before_punctuation_count(spark, tables_dir):
    model = toxicity.CharacterModel(toxicity.gram_counts(jobs.read(spark, tables_dir, "documents")))
    restorer = toxicity.Restorer(model, {"stupid.": 1.0, "moron": 1.0, "scum": 1.0})
    # texts made up for the test
    for text, feature in (("so stuupid", "stupid."), ("what a morron!", "moron"), ("sccum", "scum"),
                          ("you s c u m.", "scum"), ('they said "s c u m", twice', "scum")):
        assert list(restorer.text_features(text.encode())) == [feature]
    assert not restorer.text_features(b"a summer book, a b c.")


DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, _row int, _label string"
ROWS = [(1, None, None, None, None, None, None), (2, "", "en", "a", 0, 1, "x"), (2, "", "en", "a", 0, 1, "x"),
        (None, "word " * 60_000, "en", None, -5, 1, "x"), (4, "12 34", "de", "b", 5, 1, "x"), (5, "ja", "de", "b", 2, 1, "x")]


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd rows", "no rows"])
def test_odd_documents(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame([(2, 1, None), (2, 0, 1), (None, 1, 1), (77, None, 0)][:len(rows)],
                                   "doc_id long, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, None), (None, "word word"), (3, "")], "item_id long, text string")
    for found in (quality.quality_scores(docs, labels), toxicity.toxicity_scores(docs, labels),
                  language.language_predictions(docs), mixing.mixture(docs), passages.repeated_passages(docs),
                  simhash.near_duplicates(docs), decontamination.contamination(docs, benchmark)):
        assert found.count() == len(rows)
    unknown = language.language_predictions(docs).where("lang_pred = 'und'").count()
    assert unknown >= min(len(rows), 4)
    for kept in (language.keep_identified(docs), simhash.keep_one_of_each(docs), passages.remove_passages(docs),
                 decontamination.drop_contaminated(docs, benchmark), mixing.mixed_documents(docs)):
        assert kept.columns == docs.columns and kept.count() <= 2 * len(rows)


def test_toxicity_without_labels_calls_nothing_toxic(spark):
    docs = spark.createDataFrame([(i, f"some words {i}") for i in range(20)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity_scores(docs, labels).where("predicted = 1").count() == 0


def test_texts_between_two_languages_go(spark, tables_dir):
    docs = jobs.read(spark, tables_dir, "documents").where("length(text) between 400 and 4000")
    pairs = docs.groupBy().pivot("lang", ["en", "fr", "de", "es"]).agg(F.min("text")).first()
    mixed = [(-1 - k, a[:300] + " " + b[:300], "en") for k, (a, b) in enumerate(zip(pairs, [*pairs[1:], pairs[0]]))]
    both = docs.select("doc_id", "text", "lang").union(spark.createDataFrame(mixed, "doc_id long, text string, lang string"))
    kept = language.keep_identified(both)
    assert kept.where("doc_id >= 0").count() > 0.99 * docs.count()
    assert kept.where("doc_id < 0").count() < len(mixed)


def test_every_stage_of_the_pipeline_does_its_work(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    given = jobs.read(spark, folder, "documents").where("n_chars between 300 and 5000").limit(60)
    long, passage = given.orderBy("doc_id").select("text").first()[0], " ".join(f"phrase{i}" for i in range(60))
    item = " ".join(f"question{i}" for i in range(30))
    # rows made up for the test, one kind for each stage
    extra = [(9001, "12 34 -- 56"), (9002, long), (9003, item)] + [
        (9010 + i, f"{' '.join(f'own{i}x{k}' for k in range(90))}. {passage}") for i in range(3)]
    docs = given.union(spark.createDataFrame([(i, t, "en", "made", len(t)) for i, t in extra], given.schema))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    seen = {}
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, kept, str(tmp_path)).checkpoint()
        seen[name] = {r.doc_id: r.text for r in kept.collect()}
        assert kept.columns == docs.columns
    assert 9001 not in seen["language"] and 9002 in seen["language"]
    assert sum(t == long for t in seen["near_duplicates"].values()) == 1 < sum(t == long for t in seen["language"].values())
    holders = [i for i in (9010, 9011, 9012) if passage[20:-20] in seen["passages"][i]]
    assert len(holders) == 1 and 9003 in seen["passages"]
    assert 9003 not in seen["decontamination"] and holders[0] in seen["decontamination"]
    assert kept.count() != len(seen["decontamination"])


PROBE = """
import os, sys
sys.path.insert(0, sys.argv[1])
from courtside.llm import jobs
from courtside.session import build_session
spark = build_session("probe", master="local[2]", shuffle_partitions=2, checkpoint_dir=sys.argv[2])
for job in (jobs.quality_scores, jobs.language_predictions, jobs.toxicity_scores, jobs.benchmark_contamination,
            jobs.repeated_lines, jobs.near_duplicate_documents, jobs.tokenizer_alignment, jobs.largest_products):
    job(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).write.format("noop").mode("overwrite").save()
print("all done")
"""


def test_jobs_run_on_workers_without_this_package(tmp_path):
    """Only the driver of the started session can import the package."""
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", PROBE, root, str(tmp_path / "shared")], cwd=tmp_path,
                          env=environment, capture_output=True, text=True)
    assert "all done" in done.stdout, done.stderr[-2000:]


def test_pipeline_keeps_the_columns_of_documents(spark):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    mixed = corpus_pipeline.run(spark, tables_dir)
    assert mixed.columns == jobs.read(spark, tables_dir, "documents").columns and mixed.count() > 0
