"""Physical plans: the fact join broadcasts the bounded dimension, filters reach the Parquet
scan, only needed columns are read, and jobs expressible in SQL run no Python."""

from __future__ import annotations

import os

import pytest

from feed_tables import data_root, duck
from courtside import jobs
from courtside.plans import model
from courtside.sources import tables as src

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "FlatMapCoGroupsInPandas", "AggregateInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def tables():
    return os.path.join(data_root(), "sf0.01")


def test_fact_join_broadcasts_the_dimension(spark):
    actions = src.read_actions(spark, tables())
    plan = plan_of(model.build_fact(actions, model.build_dim_action(actions)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_fact_rows_plus_null_attribute_rows_equal_raw_rows(spark):
    d = os.path.join(data_root(), "odd")
    fact = jobs.build_fact_play_by_play(spark, d).count()
    raw, nulls = duck(d).execute(
        "SELECT count(*), count(*) FILTER (WHERE actionType IS NULL OR subType IS NULL "
        "OR shotResult IS NULL OR isFieldGoal IS NULL) FROM play_by_play").fetchone()
    assert fact + nulls == raw


def test_floater_scan_is_pruned_and_filtered(spark):
    plan = plan_of(jobs.floater_efficiency(spark, tables()))
    scans = [line for line in plan.split("\n") if "FileScan parquet" in line and "play_by_play" in line]
    assert len(scans) == 1
    assert "EqualTo(subType,Driving Floating Jump Shot)" in scans[0]
    assert "description" not in scans[0] and "ReadSchema: struct<personId" in scans[0]


def formatted(spark, df) -> str:
    utils = spark._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def test_newest_fetch_choice_reads_only_key_columns(spark):
    plan = formatted(spark, jobs.ingest_all_games(spark, tables()))
    schemas = [line for line in plan.split("\n") if line.startswith("ReadSchema:")]
    assert "ReadSchema: struct<fetch_id:bigint,request_game_id:string,fetched_at:timestamp," \
           "error:string,game:struct<gameId:string>>" in schemas


@pytest.mark.parametrize("name", ["player_game_box_scores", "turnovers_by_season", "scoring_runs",
                                  "lead_changes_per_game", "reconcile_box_totals", "game_summary",
                                  "lineup_stints", "teammate_components", "upsert_game_logs",
                                  "shot_type_trends", "build_dim_team"])
def test_sql_expressible_jobs_run_no_python(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, tables()))
    assert not any(node in plan for node in PYTHON_NODES), name
