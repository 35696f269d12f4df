"""Table-writing loads: batches, resume and back-fill invariants, whole-table replacement that
survives a failed rebuild, and merges that are order- and repeat-proof."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feed_tables import duck, data_root, rows_of_duck, rows_of_spark
from courtside import loads
from courtside.plans import reference_sql
from courtside.sinks.warehouse import replace_table
from courtside.sources import tables as src


@pytest.fixture()
def where():
    root = tempfile.mkdtemp(prefix="courtside-wh-")
    tag = uuid.uuid4().hex[:8]
    return root, (lambda name: f"{name}_{tag}")


def tables(spark, scale="odd"):
    d = os.path.join(data_root(), scale)
    return d, src.read_game_logs(spark, d), src.read_game_docs(spark, d)


def bag(rows):
    return Counter(tuple(r) for r in rows)


def expected_full(d):
    _, rows = rows_of_duck(duck(d), reference_sql("ingest_all_games"))
    return bag(rows)


def test_failed_rebuild_keeps_previous_table(spark, where):
    root, name = where
    replace_table(spark.range(3), name("t"), root)
    failing = spark.range(10).select("id", F.assert_true(F.col("id") < 5).alias("check"))
    with pytest.raises(Exception):
        replace_table(failing, name("t"), root)
    assert sorted(r.id for r in spark.table(name("t")).collect()) == [0, 1, 2]
    replace_table(spark.range(4), name("t"), root)
    assert spark.table(name("t")).count() == 4


def test_profile_merge_never_drops_players(spark, where):
    root, name = where
    d = os.path.join(data_root(), "odd")
    profiles = src.read_player_profiles(spark, d)
    loads.upsert_player_profiles(profiles, name("prof"), root)
    # a later batch holding only failures must not change or delete anything
    failures = profiles.where(F.col("error").isNotNull()).withColumn("fetched_at", F.current_timestamp())
    before = bag(rows_of_spark(spark.table(name("prof"))))
    loads.upsert_player_profiles(failures, name("prof"), root)
    assert bag(rows_of_spark(spark.table(name("prof")))) == before
    _, expected = rows_of_duck(duck(d), reference_sql("upsert_player_profiles"))
    assert before == bag(expected)


def test_quarantine_and_fact_loads(spark, where):
    root, name = where
    d = os.path.join(data_root(), "odd")
    con = duck(d)
    src.read_actions(spark, d).write.option("path", os.path.join(root, "pbp")).saveAsTable(name("pbp"))
    clean = loads.quarantine_actions(spark, name("pbp"), name("quarantine"), root)
    _, expected = rows_of_duck(con, reference_sql("quarantine_actions"))
    assert bag(rows_of_spark(spark.table(name("quarantine")).drop("recorded_at"))) == bag(expected)
    assert clean.count() == con.execute(
        "SELECT count(*) FROM (SELECT DISTINCT * FROM play_by_play) WHERE actionType IS NOT NULL "
        "AND subType IS NOT NULL AND shotResult IS NOT NULL AND isFieldGoal IS NOT NULL").fetchone()[0]
    loads.build_dim_action_and_fact(src.read_actions(spark, d), name("dim"), name("fact"), root)
    _, fact = rows_of_duck(con, reference_sql("build_fact_play_by_play"))
    assert bag(rows_of_spark(spark.table(name("fact")))) == bag(fact)
    _, dim = rows_of_duck(con, reference_sql("build_dim_action"))
    assert bag(rows_of_spark(spark.table(name("dim")))) == bag(dim)


def test_team_dimension_and_fetch_rejects_tables(spark, where):
    root, name = where
    d = os.path.join(data_root(), "odd")
    logs, details = src.read_game_logs(spark, d), src.read_team_details(spark, d)
    report = loads.build_dim_team(logs, details, name("dim_team"), name("rejects"), root)
    _, expected = rows_of_duck(duck(d), reference_sql("build_dim_team"))
    assert bag(rows_of_spark(spark.table(name("dim_team")))) == bag(expected)
    teams = duck(d).execute(
        "SELECT count(DISTINCT TEAM_ID) FROM team_game_logs WHERE error IS NULL AND TEAM_ID IS NOT NULL").fetchone()[0]
    assert report.rejects == teams - len(expected)
    loads.write_fetch_rejects(src.read_game_docs(spark, d), src.read_player_profiles(spark, d), details,
                              name("fetch_rejects"), root)
    _, rejects = rows_of_duck(duck(d), reference_sql("fetch_rejects"))
    assert bag(rows_of_spark(spark.table(name("fetch_rejects")))) == bag(rejects)
