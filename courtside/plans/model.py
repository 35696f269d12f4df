"""Star-schema modelling: the action dimension, the action fact and the game-clock dimension.

The action dimension holds each distinct combination of the four descriptive attributes of an
action; the fact keeps every landed action with those attributes swapped for the dimension's key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import clock_key
from courtside.operators.rows import broadcast_if_small, global_row_number
from courtside.sources.tables import ACTION_ATTRIBUTES, ACTION_COLUMNS

# Columns of the action dimension, as stored.
DIM_ACTION_COLUMNS = ("shot_result", "is_field_goal", "action_type", "sub_type", "action_key")

# Descriptive columns the fact drops: the four attributes and three name columns.
FACT_DROPPED = ACTION_ATTRIBUTES + ("player_name", "player_name_i", "team_tricode")

# Number of ranges used to number small, bounded tables such as the action dimension.
SMALL_RANGES = 4

# Longest action dimension that is still shipped whole to every task when building the fact.
DIM_ACTION_BROADCAST_ROWS = 100_000


def all_attributes_present(actions: DataFrame) -> Column:
    return F.col("action_type").isNotNull() & F.col("sub_type").isNotNull() \
        & F.col("shot_result").isNotNull() & F.col("is_field_goal").isNotNull()


def build_dim_action(actions: DataFrame) -> DataFrame:
    """One row per distinct (action_type, sub_type, shot_result, is_field_goal), null being a
    value of its own, numbered from 1 in ascending attribute order with nulls first.

    Text compares by code point (Spark compares UTF-8 bytes), so keys do not depend on how the
    input is partitioned.
    """
    combos = actions.select(*ACTION_ATTRIBUTES).distinct()
    order = [F.col(c).asc_nulls_first() for c in ACTION_ATTRIBUTES]
    # the dimension is bounded by the feed's vocabulary: a few ranges suffice on any cluster
    keyed = global_row_number(combos, order, name="action_key", partitions=SMALL_RANGES)
    return keyed.select("shot_result", "is_field_goal", "action_type", "sub_type",
                        F.col("action_key").cast("int").alias("action_key"))


def build_fact(actions: DataFrame, dim_action: DataFrame, dim_rows: int | None = None) -> DataFrame:
    """Swap each action's four attributes for its action key and drop the name columns.

    Actions with a null attribute have a dimension row but no fact row (an inner join on four
    nullable columns); empty strings match.  The dimension is bounded by the feed's vocabulary,
    so it is broadcast when its row count (``dim_rows``, counted if not given) is within
    ``DIM_ACTION_BROADCAST_ROWS``; beyond that the join falls back to a shuffle join.
    """
    dim = broadcast_if_small(dim_action, DIM_ACTION_BROADCAST_ROWS, dim_rows)
    joined = actions.join(dim, list(ACTION_ATTRIBUTES), "inner")
    kept = [c for c in ACTION_COLUMNS if c not in FACT_DROPPED]
    return joined.select(*kept, "action_key")


def build_dim_clock(spark: SparkSession, periods: int = 9, legacy_keys: bool = False) -> DataFrame:
    """Game-clock dimension: every tenth of a second of every period.

    Periods 1-4 run minutes 0-12 and overtime periods minutes 0-5, each with 60 seconds and ten
    tenths (49,200 rows for nine periods).  ``millisecond`` holds the tenth, 0-9.  The key text
    is ``PT{mm}M{ss}.{t}0S``; ``legacy_keys`` gives the legacy, mis-padded keys that older tables hold.
    """
    grid = spark.range(1, periods + 1).select(F.col("id").cast("int").alias("period")) \
        .withColumn("minute", F.explode(F.sequence(
            F.lit(0), F.when(F.col("period") < 5, F.lit(12)).otherwise(F.lit(5))))) \
        .withColumn("second", F.explode(F.sequence(F.lit(0), F.lit(59)))) \
        .withColumn("millisecond", F.explode(F.sequence(F.lit(0), F.lit(9))))
    return grid.select(clock_key(F.col("minute"), F.col("second"), F.col("millisecond"),
                                 legacy=legacy_keys).alias("clock"),
                       "period", "minute", "second", "millisecond")
