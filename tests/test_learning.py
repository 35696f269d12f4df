"""Learned jobs: exact counts, the stated quality laws, invariants, and nearest players against
a brute-force scan of every pair."""

from __future__ import annotations

import os

import numpy as np
import pytest

from feed_tables import data_root, duck
from courtside import jobs

SHOTS = ("FROM (SELECT DISTINCT * FROM play_by_play) WHERE isFieldGoal = 1 "
         "AND shotResult IN ('Made', 'Missed') AND subType IS NOT NULL")
YEAR = "2000 + CAST(substr(gameId, 4, 2) AS INTEGER)"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shot_make_model_counts_and_quality(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    con = duck(tables_dir)
    n_train, n_test, train_rate = con.execute(
        f"SELECT count(*) FILTER (WHERE {YEAR} <= 2019), count(*) FILTER (WHERE {YEAR} > 2019), "
        f"avg(CASE WHEN shotResult = 'Made' THEN 1.0 ELSE 0.0 END) FILTER (WHERE {YEAR} <= 2019) {SHOTS}"
    ).fetchone()
    train_rate = float(train_rate)
    test_made = np.array([float(r[0]) for r in con.execute(
        f"SELECT CASE WHEN shotResult = 'Made' THEN 1.0 ELSE 0.0 END {SHOTS} AND {YEAR} > 2019").fetchall()])
    row = jobs.shot_make_model(spark, tables_dir).collect()[0]
    assert (row.n_train, row.n_test) == (n_train, n_test)
    train_rate = float(train_rate)
    baseline = -np.mean(test_made * np.log(train_rate) + (1 - test_made) * np.log(1 - train_rate))
    assert row.auc >= 0.55
    assert row.log_loss < baseline


def test_home_win_model_counts_labelled_games(spark):
    tables_dir = os.path.join(data_root(), "sf0.1")
    row = jobs.home_win_model(spark, tables_dir).collect()[0]
    assert row.n_train > 0 and row.n_test > 0
    assert row.accuracy > 0.6  # guessing the commoner outcome gets about half


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_expected_points_added_sums_to_zero(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    df = jobs.expected_points_added(spark, tables_dir)
    rows = df.collect()
    assert rows
    assert sum(r.points_added for r in rows) == pytest.approx(0.0, abs=1e-6)
    assert sum(r.points for r in rows) == pytest.approx(sum(r.expected_points for r in rows))


def test_shot_profile_clusters_assign_each_player_once(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    rows = jobs.shot_profile_clusters(spark, tables_dir).collect()
    ids = [r.person_id for r in rows]
    assert len(ids) == len(set(ids)) > 0
    assert all(r.shots >= 50 for r in rows)
    assert {r.cluster for r in rows} <= set(range(5))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_similar_players_match_all_pairs(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    counts = duck(tables_dir).execute(
        "SELECT personId, subType, count(*) FROM (SELECT DISTINCT * FROM play_by_play) "
        "WHERE isFieldGoal = 1 AND personId <> 0 AND subType IS NOT NULL GROUP BY 1, 2").fetchall()
    types = sorted({t for _, t, _ in counts})
    vectors = {}
    for p, t, c in counts:
        vectors.setdefault(p, np.zeros(len(types)))[types.index(t)] = c
    players = sorted(p for p, v in vectors.items() if v.sum() >= 50)
    m = np.array([vectors[p] / np.linalg.norm(vectors[p]) for p in players])
    sims = np.round(m @ m.T, 12)
    got = {}
    for r in jobs.similar_players(spark, tables_dir).collect():
        got.setdefault(r.person_id, []).append((r.rank, r.other_id, r.similarity))
    assert set(got) == set(players)
    for i, p in enumerate(players):
        others = sorted(((-sims[i, j], players[j]) for j in range(len(players)) if j != i))[:5]
        ranked = sorted(got[p])
        assert [r for r, _, _ in ranked] == list(range(1, len(others) + 1))
        for (_, other, sim), (neg, want) in zip(ranked, others):
            assert sim == pytest.approx(-neg, abs=1e-9)
            assert other == want or abs(sims[i, players.index(other)] + neg) == pytest.approx(1e-12, abs=1e-13)
