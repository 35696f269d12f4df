"""Property tests of the row operators against plain Python on generated rows, nulls and
repeats included."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from courtside.operators.rows import distinct_rows, global_row_number, latest_per_key

ROWS = st.lists(st.tuples(st.sampled_from([1, 2, 3, None]), st.integers(0, 3),
                          st.integers(0, 1000), st.sampled_from(["a", "b", "", None])),
                max_size=60)
SCHEMA = "k int, t int, id int, v string"
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS)
def test_distinct_rows_is_the_set_of_rows(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(map(tuple, distinct_rows(df).collect()), key=repr)
    assert got == sorted(set(rows), key=repr)


@SETTINGS
@given(rows=ROWS)
def test_distinct_rows_gives_some_columns_of_each_whole_row(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sorted(map(tuple, distinct_rows(df, ["v", "k"]).collect()), key=repr)
    assert got == sorted(((v, k) for k, _, _, v in set(rows)), key=repr)


@SETTINGS
@given(rows=ROWS)
def test_latest_per_key_keeps_the_greatest_row(spark, rows):
    # make (t, id) unique per key so the greatest row is well defined
    unique = {}
    for k, t, i, v in rows:
        unique.setdefault((k, t, i), (k, t, i, v))
    rows = list(unique.values())
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {r.k: (r.t, r.id, r.v) for r in latest_per_key(df, ["k"], ["t", "id"]).collect()}
    want = {}
    for k, t, i, v in rows:
        if k not in want or (t, i) > want[k][:2]:
            want[k] = (t, i, v)
    assert got == want


@SETTINGS
@given(values=st.lists(st.integers(-50, 50), max_size=80, unique=True), parts=st.integers(1, 6))
def test_global_row_number_is_the_rank(spark, values, parts):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(v,) for v in values], "x int").repartition(4)
    got = {r.x: r.n for r in global_row_number(df, [F.col("x").asc()], "n", partitions=parts).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}
