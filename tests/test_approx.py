"""Approximate and sampled jobs checked against exact answers and their stated error bounds."""

from __future__ import annotations

import math
import os

import pytest

from feed_tables import data_root, duck
from courtside import jobs

SCALES = ("sf0.001", "sf0.01", "odd")
SEASON = ("CAST(2000 + CAST(substr(gameId, 4, 2) AS INTEGER) AS VARCHAR) || '-' || "
          "lpad(CAST((2000 + CAST(substr(gameId, 4, 2) AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0')")


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_players_within_five_percent(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    exact = dict(duck(tables_dir).execute(
        f"SELECT {SEASON}, count(DISTINCT personId) FROM play_by_play WHERE personId <> 0 GROUP BY 1"
    ).fetchall())
    got = {r.season_year: r.players
           for r in jobs.approx_distinct_players_per_season(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for season, n in exact.items():
        assert abs(got[season] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", SCALES)
def test_distance_quantiles_within_rank_bound(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    rows = duck(tables_dir).execute(
        "SELECT subType, list(shotDistance ORDER BY shotDistance) FROM play_by_play "
        "WHERE isFieldGoal = 1 AND subType IS NOT NULL GROUP BY subType").fetchall()
    exact = {s: [d for d in ds if d is not None] for s, ds in rows}
    counts = dict(duck(tables_dir).execute(
        "SELECT subType, count(*) FROM play_by_play WHERE isFieldGoal = 1 AND subType IS NOT NULL "
        "GROUP BY subType").fetchall())
    got = {r.sub_type: r for r in jobs.approx_shot_distance_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for sub, values in exact.items():
        row = got[sub]
        assert row.shots == counts[sub]
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            assert value in values
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            slack = 0.01 * row.shots + 1
            assert any(abs(r - q * row.shots) <= slack for r in ranks)


@pytest.mark.parametrize("scale", SCALES)
def test_top_players_meet_heavy_hitter_bounds(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    exact = dict(duck(tables_dir).execute(
        "SELECT personId, count(*) FROM play_by_play WHERE personId <> 0 GROUP BY 1").fetchall())
    total = sum(exact.values())
    got = {r.person_id: r.actions for r in jobs.approx_top_players_by_actions(spark, tables_dir).collect()}
    assert len(got) <= 20
    for person, n in got.items():
        assert abs(n - exact[person]) <= 0.01 * total
    twentieth = sorted(exact.values(), reverse=True)[min(19, len(exact) - 1)]
    for person, n in exact.items():
        if n > twentieth + 0.02 * total:
            assert person in got


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sample_size_per_season_and_repeatable(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    sizes = dict(duck(tables_dir).execute(f"SELECT {SEASON}, count(*) FROM play_by_play GROUP BY 1").fetchall())
    sample = jobs.sample_actions_by_season(spark, tables_dir)
    got = dict((r.season_year, r["count"]) for r in sample.groupBy("season_year").count().collect())
    for season, n in sizes.items():
        sd = math.sqrt(n * 0.01 * 0.99)
        assert abs(got.get(season, 0) - 0.01 * n) <= 4 * sd + 1
    again = jobs.sample_actions_by_season(spark, tables_dir)
    assert sorted(map(repr, sample.collect())) == sorted(map(repr, again.collect()))
    assert sample.columns[-1] == "season_year" and len(sample.columns) == 25
