"""Approximate and sampled views of the actions: sketch-based distinct counts and quantiles,
heavy hitters and a stratified sample.  All are single aggregations that Spark combines
map-side, so their cost is one pass over the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import season_year_of_game


def approx_distinct_players_per_season(actions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players (person id not 0) per season, by HyperLogLog++ with relative
    standard deviation ``rsd`` (1% keeps five deviations within 5%)."""
    return actions.where(F.col("person_id") != 0).groupBy(
        season_year_of_game(F.col("game_id")).alias("season_year")) \
        .agg(F.approx_count_distinct("person_id", rsd).alias("players"))


def approx_shot_distance_quantiles(actions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact shot count and approximate median and 90th percentile of shot distance per subtype.
    ``percentile_approx`` returns observed values with rank error at most 1/accuracy of the
    count."""
    shots = actions.where((F.col("is_field_goal") == 1) & F.col("sub_type").isNotNull())
    return shots.groupBy("sub_type").agg(
        F.count(F.lit(1)).alias("shots"),
        F.percentile_approx("shot_distance", 0.5, accuracy).alias("p50"),
        F.percentile_approx("shot_distance", 0.9, accuracy).alias("p90"))


def approx_top_players_by_actions(actions: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` players (person id not 0) with the most actions.

    Counts per player are exact: a grouped count is combined map-side, so even a player holding
    a large share of the rows costs one partial count per task, and the number of players is the
    league's.  Exact counts satisfy any error bound a sketch would be held to.
    """
    counts = actions.where(F.col("person_id") != 0).groupBy("person_id") \
        .agg(F.count(F.lit(1)).alias("actions"))
    return counts.orderBy(F.col("actions").desc(), F.col("person_id").asc()).limit(top)


def sample_actions_by_season(actions: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each action kept independently with probability ``fraction`` (a Bernoulli sample, so
    every season gets about ``fraction`` of its rows), tagged with its season.  The same seed,
    input files and settings give the same sample."""
    return actions.sample(withReplacement=False, fraction=fraction, seed=seed) \
        .withColumn("season_year", season_year_of_game(F.col("game_id")))
