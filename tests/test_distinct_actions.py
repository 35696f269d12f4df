"""Analyses that count each distinct action once compare whole rows without holding them."""

from __future__ import annotations

import os
import re

import pytest
from feed_tables import data_root

from courtside import jobs
from courtside.operators import rows

QUERIES = [
    "player_game_box_scores",
    "player_season_averages",
    "aging_curve",
    "rolling_player_points",
    "top_scorers_per_season",
]


@pytest.mark.parametrize("name", QUERIES)
def test_whole_actions_are_not_grouped(spark, name):
    result = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("description#" in line for line in grouped)


@pytest.mark.parametrize("name", ["aging_curve", "player_season_averages"])
def test_parts_to_compare_grow_in_number_not_in_size(spark, name, monkeypatch):
    tables = os.path.join(data_root(), "sf0.001")
    monkeypatch.setattr(rows, "ROWS_PER_TASK", 50, raising=False)
    actions = spark.read.parquet(os.path.join(tables, "play_by_play.parquet")).where("personId <> 0").count()
    plan = getattr(jobs, name)(spark, tables)._jdf.queryExecution().executedPlan().toString()
    parts = [int(n) for n in re.findall(r"hashpartitioning\(game_id#\d+, person_id#\d+L, (\d+)\)", plan)]
    assert parts == [1 + actions // 50]
    compared = re.search(r"Aggregate\(keys=\[[^\]]*_rest#", plan[plan.index("REPARTITION_BY_NUM"):])
    assert not compared  # no file split's rows are held before they are dealt


def test_a_part_to_compare_fits_one_memory_page(spark):
    actions = spark.range(5_000_000).selectExpr("id % 1000 AS game_id", "id % 7 AS person_id", "id AS action_id")
    keys = ["game_id", "person_id"]
    plan = rows.distinct_rows(actions, keys, keys)._jdf.queryExecution().executedPlan().toString()
    parts = int(re.search(r"hashpartitioning\(game_id#\d+L, person_id#\d+L, (\d+)\)", plan)[1])
    assert 5_000_000 / parts <= 250_000
