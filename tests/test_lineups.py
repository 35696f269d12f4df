"""Lineups from the court record: stints, and ratings against a plain least-squares solution."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from feed_tables import data_root

from courtside import jobs
from courtside.sources.tables import read_actions, read_rotations


def made_up_game(spark, scores, spells):
    """A made-up game for the test: (team, clock, points) scores and (team, person, in, out) spells."""
    actions = spark.createDataFrame(
        [("G", 1, clock, team, "Made Shot", "Made", points, n) for n, (team, clock, points) in enumerate(scores)],
        "game_id string, period bigint, clock string, team_id bigint, action_type string, shot_result string, "
        "shot_value bigint, action_id bigint")
    return actions, spark.createDataFrame(
        [("G", *s) for s in spells],
        "game_id string, team_id bigint, person_id bigint, in_time_real bigint, out_time_real bigint")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stints_hold_five_and_add_up(spark, scale):
    d = os.path.join(data_root(), scale)
    stints = jobs.lineup_stints(spark, d).toPandas()
    assert len(stints) and (stints["lineup"].map(lambda x: len(set(x))) == 5).all()
    assert (stints["duration_seconds"] > 0).all()
    assert (stints["margin"] == stints["points_for"] - stints["points_against"]).all()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ratings_solve_the_least_squares_problem(spark, scale):
    d = os.path.join(data_root(), scale)
    rotations = {tuple(r) for r in read_rotations(spark, d).select(
        "game_id", "team_id", "person_id", "in_time_real", "out_time_real").collect()}
    scores = defaultdict(list)
    seen = set()
    for r in read_actions(spark, d).distinct().collect():
        seen.add(r.game_id)
        points = r.shot_value or 0 if r.action_type == "Made Shot" else \
            int(r.action_type == "Free Throw" and r.shot_result == "Made")
        minutes, seconds = r.clock[2:-1].split("M")
        end = r.period * 7200 if r.period <= 4 else 28800 + (r.period - 4) * 3000
        scores[r.game_id].append((max(1, end - round(int(minutes) * 600 + float(seconds) * 10)), r.team_id, points))
    by_game = defaultdict(list)
    for game, *spell in rotations:
        by_game[game].append(spell)
    rows, played = [], defaultdict(float)
    for game in by_game.keys() & seen:
        teams = sorted({s[0] for s in by_game[game]})
        if len(teams) != 2:
            continue
        cuts = sorted({t for s in by_game[game] for t in s[2:]})
        for start, end in zip(cuts, cuts[1:]):
            fives = [{p for team, p, a, b in by_game[game] if team == t and a <= start and b >= end} for t in teams]
            if [len(five) for five in fives] == [5, 5]:
                margin = sum(n * ((t == teams[0]) - (t == teams[1])) for at, t, n in scores[game] if start < at <= end)
                rows.append((*fives, (end - start) / 600, margin))
                for p in fives[0] | fives[1]:
                    played[p] += (end - start) / 600
    people = sorted(played)
    place = {p: k for k, p in enumerate(people)}
    # one weighted equation per span, and one that pulls each rating towards 0
    x, y = np.zeros((len(rows) + len(people), len(people))), np.zeros(len(rows) + len(people))
    for k, (first, second, minutes, margin) in enumerate(rows):
        x[k, [place[p] for p in first]] += minutes ** 0.5
        x[k, [place[p] for p in second]] -= minutes ** 0.5
        y[k] = 48 * margin / minutes ** 0.5
    x[len(rows):] = np.eye(len(people)) * 2000 ** 0.5
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    got = jobs.adjusted_plus_minus(spark, d).toPandas().sort_values("person_id")
    assert got["person_id"].tolist() == people
    np.testing.assert_allclose(got["rating"], expected, atol=1e-8)
    np.testing.assert_allclose(got["minutes"], [played[p] for p in people])
