"""Tables that change together, games brought in line with their documents, histories of profiles."""

from __future__ import annotations

import os
import uuid

import pytest
from feed_tables import data_root
from pyspark.sql import functions as F

from courtside import jobs, loads
from courtside.plans import ingest, model
from courtside.sinks.releases import Releases
from courtside.sinks.warehouse import replace_table, stage_table
from courtside.sources import tables as src


@pytest.fixture()
def name():
    tag = uuid.uuid4().hex[:8]
    return lambda table: f"{table}_{tag}"


@pytest.fixture(scope="module")
def feed(spark):
    return jobs._feed(spark, os.path.join(data_root(), "odd"))


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_readers_see_all_tables_of_a_release_or_none(spark, tmp_path):
    root, releases = str(tmp_path), Releases(spark, str(tmp_path))
    assert releases.labels() == []
    for value in (1, 2):
        releases.publish("current", {t: stage_table(spark.range(value), t, root) for t in ("a", "b")})
    stage_table(spark.range(3), "a", root)  # a build that dies before its second table
    assert [releases.read(t).count() for t in ("a", "b")] == [2, 2]


def test_weekly_releases_stay_as_they_were(spark, tmp_path, feed, monkeypatch):
    responses, docs, roster, profiles, details = feed
    root = str(tmp_path)
    early = [df.where("fetched_at < timestamp'2025-03-31 00:00:00'") for df in (responses, docs, profiles, details)]
    first = loads.publish_weekly_releases(spark, early[0], early[1], roster, early[2], early[3], root)
    built = Releases(spark, root).locations("2025-03-17")

    def fail(*_):
        raise RuntimeError("made to fail")
    with monkeypatch.context() as broken:
        broken.setattr(model, "build_fact", fail)
        with pytest.raises(RuntimeError):
            loads.publish_weekly_releases(spark, *feed, root)
    assert Releases(spark, root).labels() == ["2025-03-17", "2025-03-24"]
    every = loads.publish_weekly_releases(spark, *feed, root)
    assert set(rows(first)) < set(rows(every)) and every.count() == 24
    assert Releases(spark, root).locations("2025-03-17") == built
    newest = every.orderBy(F.desc("week_start")).limit(8).select("table_name", "row_count")
    assert rows(newest) == rows(loads.rebuild_warehouse(spark, *feed, root, prefix=f"w{uuid.uuid4().hex[:6]}_"))


def test_synced_actions_match_their_documents(spark, tmp_path, feed, name):
    responses, docs, *_ = feed
    landed = src.read_actions(spark, os.path.join(data_root(), "odd"))
    table, root = name("pbp"), str(tmp_path)
    replace_table(landed, table, root)
    changes = loads.sync_play_by_play(spark, responses, docs, table, name("rejects"), root)
    assert changes.count() > 0 and changes.where("rows_after != rows_before + rows_added - rows_removed").count() == 0
    now, trusted = spark.table(table), ingest.trusted_actions(responses, docs)
    mine = now.join(trusted.select("game_id").distinct(), "game_id", "left_semi").select(*trusted.columns)
    assert mine.exceptAll(trusted).count() == trusted.exceptAll(mine).count() == 0
    before = now.count()
    assert loads.sync_play_by_play(spark, responses, docs, table, name("rejects"), root).count() == 0
    assert spark.table(table).count() == before


def test_history_does_not_depend_on_the_order_of_arrival(spark, tmp_path, feed, name):
    profiles = feed[3]
    expected = rows(ingest.player_profile_history(profiles))
    late = profiles.where("fetched_at >= timestamp'2025-03-30 00:00:00'")
    for part in (late, profiles.where("fetched_at < timestamp'2025-03-30 00:00:00'"), late):
        loads.add_profile_fetches(part, name("fetches"), name("history"), str(tmp_path))
    assert rows(spark.table(name("history"))) == expected
    assert spark.table(name("history")).where("valid_to is null").count() == ingest.upsert_player_profiles(profiles).count()


def test_possessions_are_replaced_as_a_whole(spark, tmp_path, name):
    actions = src.read_actions(spark, os.path.join(data_root(), "sf0.001"))
    for part in (actions, actions.where("period = 1")):
        loads.build_possessions(part, name("possessions"), str(tmp_path))
    assert [r.period for r in spark.table(name("possessions")).select("period").distinct().collect()] == [1]


def test_documents_stay_where_they_are_for_a_short_list_of_games(spark, feed):
    plan = ingest.ingest_all_games(*feed[:2])._jdf.queryExecution().executedPlan().toString()
    # the documents' side of the join comes first; the exchange below the broadcast holds keys only
    documents = plan[plan.index("BroadcastHashJoin"):plan.index("BroadcastExchange")]
    assert "FileScan" in documents and "Exchange" not in documents
