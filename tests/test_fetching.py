"""Fetching by key: retries, failures that stay with their key, and reruns."""

from __future__ import annotations

import os

import pytest
from feed_tables import data_root

from courtside import fetching
from courtside.sources import tables as src

KEYS = [("game", "1"), ("game", "2"), ("team", "1"), ("player", "9"), ("player", "9")]


@pytest.fixture()
def feed(tmp_path):
    """A feed made up for the test: one file per request tells what was asked for."""
    asked = tmp_path / "asked"
    asked.mkdir()

    def fetch_one(source, key, attempt):
        (asked / f"{source}-{key}-{len(os.listdir(asked))}").touch()
        if key == "2" and not (tmp_path / "repaired").exists():
            raise TimeoutError("no answer")
        if source == "team" and attempt < 3:
            return None
        return f"{source} {key}"

    return fetch_one, lambda: sorted(name.rsplit("-", 1)[0] for name in os.listdir(asked))


def test_a_failing_key_is_reported_and_a_rerun_asks_only_for_it(spark, tmp_path, feed):
    fetch_one, asked = feed
    root, keys = str(tmp_path / "feed"), spark.createDataFrame(KEYS, "source string, request_key string")
    request = fetching.in_tasks(fetch_one, parallel=1)
    first = sorted(map(tuple, fetching.fetch_feed(keys, request, root).collect()))
    assert first == [("game", "1", 1, True, None), ("game", "2", 3, False, "TimeoutError: no answer"),
                     ("player", "9", 1, True, None), ("team", "1", 3, True, None)]
    assert asked() == ["game-1", *["game-2"] * 3, "player-9", *["team-1"] * 3]
    stored = fetching.stored_replies(spark, root).where("fetched").select("request_key", "payload").collect()
    assert sorted(map(tuple, stored)) == [("1", "game 1"), ("1", "team 1"), ("9", "player 9")]
    rejects = spark.read.parquet(f"{root}/rejects").select("source", "request_key", "error").collect()
    assert [tuple(r) for r in rejects] == [("game", "2", "TimeoutError: no answer")]

    (tmp_path / "repaired").touch()
    again = {tuple(r)[:2]: r.fetched for r in fetching.fetch_feed(keys, request, root).collect()}
    assert len(again) == 4 and all(again.values())
    assert asked() == ["game-1", *["game-2"] * 4, "player-9", *["team-1"] * 3]


def test_nothing_to_fetch(spark, tmp_path, feed):
    none = spark.createDataFrame([], "source string, request_key string")
    assert fetching.fetch_feed(none, fetching.in_tasks(feed[0]), str(tmp_path / "feed")).count() == 0


def test_stored_game_documents_can_be_decoded(spark, tmp_path):
    from courtside.sources.fetches import decode_game
    tables = os.path.join(data_root(), "sf0.001")
    docs = src.read_game_docs(spark, tables)
    request = fetching.replay(docs, src.read_team_details(spark, tables), src.read_player_profiles(spark, tables))
    keys = fetching.feed_keys(src.read_game_logs(spark, tables), src.read_roster(spark, tables)).where("source = 'game'")
    fetching.fetch_feed(keys, request, str(tmp_path))
    stored = fetching.stored_replies(spark, str(tmp_path)).where("fetched")
    games = stored.select("request_key", decode_game(stored["payload"]).alias("game"))
    assert games.where("game.gameId = request_key").count() == stored.count() > 0
    assert games.selectExpr("sum(size(game.actions))").first()[0] > 0


def test_game_documents_are_not_moved_to_answer_requests(spark):
    from courtside.session import settings
    tables = os.path.join(data_root(), "sf0.001")
    request = fetching.replay(src.read_game_docs(spark, tables), src.read_team_details(spark, tables),
                              src.read_player_profiles(spark, tables))
    wanted = spark.createDataFrame([("game", "0021900001", 1)], "source string, request_key string, attempt int")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = request(wanted)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [fetch_id" in plan
