"""Column functions and row operators on small inputs built by the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from courtside.functions.columns import clock_key, clock_seconds_left, rate, season_label, snake_case
from courtside.operators.rows import global_row_number, latest_per_key
from courtside.plans.model import build_dim_action, build_dim_clock
from courtside.sources.fetches import decode_game


def one(spark, column):
    return spark.range(1).select(column.alias("v")).first()["v"]


@pytest.mark.parametrize("year,label", [(1999, "1999-00"), (2008, "2008-09"), (2009, "2009-10")])
def test_season_label(spark, year, label):
    assert one(spark, season_label(F.lit(year))) == label


@pytest.mark.parametrize("m,s,t,key,legacy", [(5, 30, 0, "PT05M30.00S", "PT05M030.00S"),
                                               (11, 5, 0, "PT11M05.00S", "PT11M5.00S")])
def test_clock_keys(spark, m, s, t, key, legacy):
    args = (F.lit(m), F.lit(s), F.lit(t))
    assert one(spark, clock_key(*args)) == key
    assert one(spark, clock_key(*args, legacy=True)) == legacy


def test_clock_seconds_and_rate(spark):
    assert one(spark, clock_seconds_left(F.lit("PT04M38.50S"))) == pytest.approx(278.5)
    assert one(spark, clock_seconds_left(F.lit("garbage"))) is None
    assert one(spark, rate(F.lit(1), F.lit(0))) is None
    assert one(spark, rate(F.lit(1), F.lit(4))) == 0.25


def test_snake_case():
    assert [snake_case(c) for c in ("gameId", "playerNameI", "FG3M", "SEASON_YEAR")] == \
        ["game_id", "player_name_i", "fg3m", "season_year"]


def test_clock_dimension_grid(spark):
    dim = build_dim_clock(spark)
    assert dim.count() == 49_200
    assert dim.select("period", "clock").distinct().count() == 49_200


def test_global_row_number_matches_sorted_order(spark):
    rng = random.Random(5)
    values = [(rng.randint(0, 50), rng.choice(["a", "b", None]), i) for i in range(3000)]
    df = spark.createDataFrame(values, "x int, y string, i int").repartition(7)
    numbered = global_row_number(df, [F.col("x").asc(), F.col("y").asc_nulls_first(), F.col("i").asc()],
                                 "n", partitions=5)
    got = [r.i for r in numbered.orderBy("n").collect()]
    want = [v[2] for v in sorted(values, key=lambda v: (v[0], v[1] is not None, v[1] or "", v[2]))]
    assert got == want
    assert [r.n for r in numbered.orderBy("n").collect()] == list(range(1, 3001))


def test_action_keys_do_not_depend_on_partitioning(spark):
    rows = [("Made Shot", "Layup", "Made", 1), ("Made Shot", "Layup", "Missed", 1),
            ("Turnover", None, "", 0), ("Turnover", "", "", 0), (None, "x", "", 0)] * 3
    df = spark.createDataFrame(rows, "action_type string, sub_type string, shot_result string, is_field_goal bigint")
    a = sorted(map(tuple, build_dim_action(df.repartition(1)).collect()), key=lambda r: r[-1])
    b = sorted(map(tuple, build_dim_action(df.repartition(6)).collect()), key=lambda r: r[-1])
    assert a == b and [r[-1] for r in a] == [1, 2, 3, 4, 5]
    assert a[0][2] is None  # the null action type sorts first


def test_latest_per_key_breaks_ties_by_order(spark):
    df = spark.createDataFrame([(1, 10, 1, "old"), (1, 10, 2, "new"), (2, 5, 1, "only")],
                               "k int, t int, id int, v string")
    got = {r.k: r.v for r in latest_per_key(df, ["k"], ["t", "id"]).collect()}
    assert got == {1: "new", 2: "only"}


def test_decode_game_reads_keys_in_any_order(spark):
    # made-up documents for the test: same action with its keys in two orders, and junk
    docs = ['{"game": {"gameId": "001", "actions": [{"actionNumber": 1, "clock": "PT12M00.00S"}]}}',
            '{"game": {"actions": [{"clock": "PT12M00.00S", "actionNumber": 1}], "gameId": "001"}}',
            'not json']
    df = spark.createDataFrame([(d,) for d in docs], "payload string")
    rows = df.select(decode_game(F.col("payload")).alias("g")).collect()
    assert rows[0].g == rows[1].g and rows[0].g.actions[0].actionNumber == 1
    assert rows[2].g is None
