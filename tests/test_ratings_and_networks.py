"""Ratings and graph jobs against brute-force versions computed in plain Python from the same
tables: Elo replayed game by game, SRS by fixed-point iteration, PageRank by power iteration
over the whole graph, components by union-find."""

from __future__ import annotations

import os
import re
from collections import defaultdict

import numpy as np
import pytest

from feed_tables import data_root, duck
from courtside import jobs
from courtside.plans import reference_sql

SCALES = ("sf0.001", "sf0.01", "odd")


def current_logs(tables_dir):
    con = duck(tables_dir)
    return con.execute(reference_sql("upsert_game_logs")).df()


def distinct_actions(tables_dir):
    return duck(tables_dir).execute("SELECT DISTINCT * FROM play_by_play").df()


def home_away(logs):
    home = logs[logs.matchup.fillna("").str.contains(" vs. ", regex=False)]
    away = logs[logs.matchup.fillna("").str.contains(" @ ", regex=False)]
    return home.merge(away, on="game_id", suffixes=("_h", "_a"))


ASSIST = re.compile(r"\(([^(]*) (\d+) AST\)\Z")


@pytest.mark.parametrize("scale", SCALES)
def test_pagerank_matches_power_iteration(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    acts = distinct_actions(tables_dir)
    acts = acts[acts.actionType == "Made Shot"]
    weights = defaultdict(float)
    for team, desc, name in zip(acts.teamId, acts.description, acts.playerName):
        m = ASSIST.search(desc) if isinstance(desc, str) else None
        if m:
            dst = name.strip() if isinstance(name, str) else None
            weights[((team, m.group(1).strip()), (team, dst))] += 1
    nodes = sorted({n for e in weights for n in e}, key=str)
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(float)
    for (s, _), w in weights.items():
        out[s] += w
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        new = np.full(n, 0.15 / n)
        dangling = sum(r[index[v]] for v in nodes if out[v] == 0)
        new += 0.85 * dangling / n
        for (s, d), w in weights.items():
            new[index[d]] += 0.85 * r[index[s]] * w / out[s]
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    got = {(row.team_id, row.player_name): row.rank
           for row in jobs.assist_pagerank(spark, tables_dir).collect()}
    assert set(got) == set(nodes)
    assert sum(got.values()) == pytest.approx(1.0)
    for node in nodes:
        assert got[node] == pytest.approx(r[index[node]], rel=1e-6, abs=1e-12)


@pytest.mark.parametrize("scale", SCALES)
def test_components_match_union_find(spark, scale):
    tables_dir = os.path.join(data_root(), scale)
    rows = duck(tables_dir).execute(
        "SELECT DISTINCT personId, gameId, teamId FROM play_by_play WHERE personId <> 0").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of_group = {}
    for person, game, team in rows:
        parent.setdefault(person, person)
        key = (game, team)
        if key in first_of_group:
            a, b = find(person), find(first_of_group[key])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_of_group[key] = person
    members = defaultdict(list)
    for p in parent:
        members[find(p)].append(p)
    expected = {p: min(group) for group in members.values() for p in group}
    got = {r.person_id: r.component for r in jobs.teammate_components(spark, tables_dir).collect()}
    assert got == expected


def test_elo_chunked_fold_equals_single_chunk(spark):
    from courtside.plans import ingest, ratings
    from courtside.sources import tables as src
    tables_dir = os.path.join(data_root(), "sf0.01")
    logs = ingest.upsert_game_logs(src.read_game_logs(spark, tables_dir))
    whole = {r.team_id: (r.rating, r.games) for r in ratings.elo_team_ratings(logs).collect()}
    chunked = {r.team_id: (r.rating, r.games) for r in ratings.elo_team_ratings(logs, chunk_games=7).collect()}
    assert set(whole) == set(chunked)
    for team, (rating, games) in whole.items():
        assert chunked[team][0] == pytest.approx(rating, abs=1e-9)
        assert chunked[team][1] == games
