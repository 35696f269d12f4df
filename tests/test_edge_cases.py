"""Edge cases on small inputs built by the test: thresholds, nulls against empty strings,
repeated rows and keys, odd text, and per-response flag cleaning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from courtside.plans import ingest, turnovers
from courtside.plans.model import build_dim_action, build_fact
from courtside.sources.fetches import flatten_actions
from courtside.sources.tables import ACTION_COLUMNS

TEXT = {"game_id", "clock", "team_tricode", "player_name", "player_name_i", "shot_result",
        "score_home", "score_away", "location", "description", "action_type", "sub_type"}
SCHEMA = ", ".join(f"{c} {'string' if c in TEXT else 'bigint'}" for c in ACTION_COLUMNS)


def actions(spark, rows):
    """rows: dicts of the fields that matter; everything else gets a neutral value."""
    base = {c: ("" if c in TEXT else 0) for c in ACTION_COLUMNS}
    base.update(game_id="0021900001", clock="PT10M00.00S", period=1)
    return spark.createDataFrame([tuple({**base, **r}[c] for c in ACTION_COLUMNS) for r in rows], SCHEMA)


def test_null_and_empty_subtypes_in_dimension_and_fact(spark):
    acts = actions(spark, [dict(action_type="Turnover", sub_type=None),
                           dict(action_type="Turnover", sub_type=""),
                           dict(action_type="Turnover", sub_type="")])
    dim = build_dim_action(acts)
    assert sorted((r.sub_type is None, r.sub_type) for r in dim.collect()) == [(False, ""), (True, None)]
    fact = build_fact(acts, dim)
    assert fact.count() == 2  # the null-subtype row has a key but no fact row; repeats kept


def test_turnover_counts_per_team_row_and_odd_subtypes(spark):
    acts = actions(spark, [dict(action_type="Turnover", sub_type="Player's Fault"),
                           dict(action_type="Turnover", sub_type="Bad Pass")])
    logs = spark.createDataFrame([("0021900001", "2019-20", None), ("0021900001", "2019-20", None)],
                                 "GAME_ID string, SEASON_YEAR string, error string")
    once = {r.subtype: r["count"] for r in turnovers.turnovers_by_season(acts, logs).collect()}
    assert once == {"Player's Fault": 1, "Bad Pass": 1}
    loaded = logs.select(F.col("GAME_ID").alias("game_id"), F.col("SEASON_YEAR").alias("season_year"))
    twice = {r.subtype: r["count"] for r in turnovers.turnovers_by_season_per_team_row(acts, loaded).collect()}
    assert twice == {"Player's Fault": 2, "Bad Pass": 2}
    series = {r.subtype: r.series for r in turnovers.turnover_series(
        turnovers.turnovers_by_season(acts, logs)).collect()}
    assert len(series["Player's Fault"]) == 1


def test_audit_counts_a_null_game_once(spark):
    acts = actions(spark, [dict(game_id="a"), dict(game_id="a"), dict(game_id=None)])
    row = ingest.audit_play_by_play(acts).first()
    assert (row.total_actions, row.games) == (3, 2)


def test_flatten_uses_document_id_and_skips_empty_documents(spark):
    action = "struct<" + ", ".join(f"{f}: {'string' if f in ('clock', 'teamTricode', 'playerName', 'playerNameI', 'shotResult', 'scoreHome', 'scoreAway', 'location', 'description', 'actionType', 'subType') else 'bigint'}"
                                   for f in ("actionNumber", "clock", "period", "teamId", "teamTricode", "personId",
                                             "playerName", "playerNameI", "xLegacy", "yLegacy", "shotDistance",
                                             "shotResult", "isFieldGoal", "scoreHome", "scoreAway", "pointsTotal",
                                             "location", "description", "actionType", "subType",
                                             "videoAvailable", "shotValue", "actionId")) + ">"
    schema = f"request_game_id string, game struct<gameId: string, actions: array<{action}>>"
    one = tuple([7] + [None] * 22)
    docs = spark.createDataFrame([("A", ("B", [one])), ("C", ("C", []))], schema)
    rows = flatten_actions(docs).collect()
    assert [(r.game_id, r.action_number) for r in rows] == [("B", 7)]


def test_flags_are_cleaned_per_response(spark):
    when = dt.datetime(2025, 1, 1)
    rows = []
    for rid, flags in ((1, ["1", "1"]), (2, ["1", None]), (3, [None, None]), (4, ["1", "x"]), (5, ["1.0", "0"])):
        for i, f in enumerate(flags):
            rows.append((rid, "Regular Season", when, None, f"200{rid}-0{rid + 1}", 100 + i, f"00{rid}{i}", f))
    logs = spark.createDataFrame(rows, "response_id bigint, season_type string, fetched_at timestamp, "
                                       "error string, SEASON_YEAR string, TEAM_ID bigint, GAME_ID string, "
                                       "AVAILABLE_FLAG string")
    for c in ingest.GAME_LOG_FIELDS:
        if c not in logs.columns:
            logs = logs.withColumn(c, F.lit(None).cast("string"))
    got = {}
    for r in ingest.load_game_logs(logs).collect():
        got.setdefault(r.game_id[2], []).append((r.game_id, r.available_flag))
    flags = {k: [f for _, f in sorted(v)] for k, v in got.items()}
    assert flags == {"1": [1, 1], "2": [1, 0], "3": [0, 0], "4": [0, 0], "5": [1, 0]}


def test_profile_weights_from_text(spark):
    # made-up profile payloads for the test
    payloads = [(1, '{"CommonPlayerInfo": [{"WEIGHT": "215", "FIRST_NAME": "A"}]}'),
                (2, '{"CommonPlayerInfo": [{"FIRST_NAME": "B", "WEIGHT": ""}]}'),
                (3, '{"CommonPlayerInfo": []}'),
                (4, None)]
    df = spark.createDataFrame([(p, dt.datetime(2025, 1, 1), text, None if text else "timeout")
                                for p, text in payloads],
                               "person_id bigint, fetched_at timestamp, payload string, error string")
    got = {r.person_id: (r.first_name, r.weight) for r in ingest.upsert_player_profiles(df).collect()}
    assert got == {1: ("A", 215), 2: ("B", None)}


def test_game_log_rebuild_limited_to_a_season_range(spark):
    import os

    from feed_tables import data_root
    from courtside.sources.tables import read_game_logs
    logs = read_game_logs(spark, os.path.join(data_root(), "sf0.01"))
    every = ingest.load_game_logs(logs)
    some = ingest.load_game_logs(logs, first=2005, last=2009)
    seasons = {r.season_year for r in some.select("season_year").distinct().collect()}
    assert seasons and all("2005" <= s[:4] <= "2009" for s in seasons)
    assert some.count() == every.where(F.substring("season_year", 1, 4).between("2005", "2009")).count()
