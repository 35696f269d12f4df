"""Loads that must not lose rows or leave tables half replaced."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from feed_tables import data_root
from pyspark.sql import functions as F

from courtside import jobs, loads
from courtside.plans import ingest, model
from courtside.sinks.warehouse import rebuild_table, replace_table
from courtside.sources import tables as src


@pytest.fixture()
def where():
    tag = uuid.uuid4().hex[:8]
    return tempfile.mkdtemp(prefix="courtside-wh-"), (lambda name: f"{name}_{tag}")


@pytest.fixture(scope="module")
def tables_dir():
    return os.path.join(data_root(), "odd")


def test_replaced_table_shows_its_new_columns(spark, where):
    root, name = where
    replace_table(spark.createDataFrame([(1, "a")], "id int, old string"), name("t"), root)
    fresh = spark.createDataFrame([(2, 5)], "id int, fresh int")
    rebuild_table([fresh, fresh.select("fresh", "id")], name("t"), root)
    assert spark.table(name("t")).columns == ["id", "fresh"]
    assert [tuple(r) for r in spark.table(name("t")).collect()] == [(2, 5)] * 2


def test_failed_fact_build_leaves_both_tables(spark, where, tables_dir, monkeypatch):
    root, name = where
    actions = src.read_actions(spark, tables_dir)
    loads.build_dim_action_and_fact(actions, name("dim"), name("fact"), root)
    before = [spark.table(name(t)).count() for t in ("dim", "fact")]

    def fail(*_):
        raise RuntimeError("made to fail")
    monkeypatch.setattr(model, "build_fact", fail)
    with pytest.raises(RuntimeError):
        loads.build_dim_action_and_fact(actions.limit(5), name("dim"), name("fact"), root)
    assert [spark.table(name(t)).count() for t in ("dim", "fact")] == before


def test_document_that_names_another_game_is_landed(spark, where, tables_dir):
    root, name = where
    logs, docs = src.read_game_logs(spark, tables_dir), src.read_game_docs(spark, tables_dir)
    one = docs.where("error is null and size(game.actions) > 0").agg(F.min("request_game_id")).first()[0]
    renamed = docs.withColumn("game", F.when(F.col("request_game_id") == one, F.col("game").withField(
        "gameId", F.lit("0099999999"))).otherwise(F.col("game")))
    expected = ingest.ingest_all_games(logs, renamed).count()
    report = loads.ingest_all_games(spark, logs, renamed, name("pbp"), name("rejects"), root, batch_size=50)
    assert report.rows == expected == spark.table(name("pbp")).count()


def test_rebuilding_game_logs_records_each_failure_once(spark, where, tables_dir):
    root, name = where
    logs = src.read_game_logs(spark, tables_dir)
    for _ in range(2):
        report = loads.load_game_logs(logs, name("logs"), name("rejects"), root)
    assert spark.table(name("rejects")).count() == report.rejects > 0


def test_player_dimension_holds_the_whole_profile(spark, where, tables_dir):
    root, name = where
    loads.build_dim_players(src.read_roster(spark, tables_dir), src.read_player_profiles(spark, tables_dir),
                            name("players"), root)
    profile = spark.table(name("players")).schema["profile"].dataType
    assert len(profile.names) == 31 and "draft_number" in profile.names  # 30 fields and the fetch time


def test_probe_returns_the_first_action_of_a_known_game(spark, tables_dir):
    docs = src.read_game_docs(spark, tables_dir)
    game = docs.where("error is null and size(game.actions) > 0").agg(F.max("request_game_id")).first()[0]
    first = docs.where((F.col("request_game_id") == game) & F.col("error").isNull()) \
        .select(F.array_min("game.actions.actionNumber")).first()[0]
    assert ingest.single_game_probe(docs, game).first().action_number == first


def test_rebuilt_warehouse_does_not_depend_on_earlier_runs(spark, tables_dir):
    first, second = ({r.table_name: r.row_count for r in jobs.rebuild_warehouse(spark, tables_dir).collect()}
                     for _ in range(2))
    assert first == second and len(first) == 8
    assert first["dim_clock"] == 49_200
    assert first["dim_players"] == src.read_roster(spark, tables_dir).count()
    assert first["PlayByPlay"] == jobs.ingest_all_games(spark, tables_dir).count()
    keys = spark.table("fact_playByPlay").select("action_key").distinct()
    assert keys.join(spark.table("dim_action"), "action_key", "left_anti").isEmpty()
