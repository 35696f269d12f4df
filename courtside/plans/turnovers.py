"""Turnovers by season and subtype, the series behind the trend chart, and the year-over-year
comparison the season-turnover table is named for.

Turnovers are counted per game first and only those small per-game counts meet the season
lookup, so the join never sees individual actions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import season_year_of_game
from courtside.operators.rows import distinct_rows
from courtside.plans.model import all_attributes_present


def turnovers_per_game(actions: DataFrame) -> DataFrame:
    """Fact-row turnovers (all four attributes present, repeats counted) per game and subtype."""
    return (actions.where((F.col("action_type") == "Turnover") & all_attributes_present(actions))
            .groupBy("game_id", "sub_type").agg(F.count(F.lit(1)).alias("n")))


def turnovers_by_season(actions: DataFrame, responses: DataFrame) -> DataFrame:
    """Turnovers per season and exact subtype.  Each game is placed in its season once, through
    the distinct (game, season) pairs of successful game-log rows; games absent there drop out."""
    seasons = responses.where(F.col("error").isNull()).select(
        F.col("GAME_ID").alias("game_id"), F.col("SEASON_YEAR").alias("season_year")).distinct()
    joined = turnovers_per_game(actions).join(seasons, "game_id")
    return joined.groupBy("season_year", F.col("sub_type").alias("subtype")) \
        .agg(F.sum("n").cast("bigint").alias("count"))


def turnovers_by_season_per_team_row(actions: DataFrame, game_logs: DataFrame) -> DataFrame:
    """The legacy counting: each turnover once per row of its game in the rebuilt game-log
    table (normally two), so a game's counts are multiplied by its number of log rows."""
    log_rows = game_logs.groupBy("game_id", "season_year").agg(F.count(F.lit(1)).alias("rows"))
    joined = turnovers_per_game(actions).join(log_rows, "game_id")
    return joined.groupBy("season_year", F.col("sub_type").alias("subtype")) \
        .agg(F.sum(F.col("n") * F.col("rows")).cast("bigint").alias("count"))


def turnover_series(turnovers: DataFrame) -> DataFrame:
    """One row per subtype with its (season_year, count) pairs in season order; seasons without
    turnovers of that kind are absent, not zero.  A series holds one entry per season, so the
    collected list is bounded by the number of seasons."""
    return turnovers.groupBy("subtype").agg(
        F.sort_array(F.collect_list(F.struct("season_year", "count"))).alias("series"))


def turnover_yoy_change(turnovers: DataFrame) -> DataFrame:
    """Each (season, subtype) count beside the same subtype's count one season earlier (0 when
    absent), with the change and the relative change (null when the earlier count is 0)."""
    year = F.substring(F.col("season_year"), 1, 4).try_cast("int")
    current = turnovers.withColumn("_year", year)
    previous = turnovers.select(F.col("subtype").alias("_p_subtype"),
                                (year + 1).alias("_p_year"), F.col("count").alias("_p_count"))
    joined = current.join(previous, current["subtype"].eqNullSafe(previous["_p_subtype"])
                          & (current["_year"] == previous["_p_year"]), "left")
    prev = F.coalesce(F.col("_p_count"), F.lit(0)).cast("bigint")
    change = (F.col("count") - prev).cast("bigint")
    return joined.select("season_year", "subtype", "count", prev.alias("prev_count"),
                         change.alias("change"),
                         F.when(prev != 0, change / prev).cast("double").alias("pct_change"))


def turnovers_by_team_season(actions: DataFrame) -> DataFrame:
    """Turnovers per season, team and exact subtype, counted over distinct actions (a repeated
    landing does not inflate them); the season comes from the game id.  Sets the turnover mix of
    each team beside the league trend."""
    rows = distinct_rows(actions.where(F.col("action_type") == "Turnover"))
    return rows.groupBy(season_year_of_game(F.col("game_id")).alias("season_year"), "team_id",
                        F.col("sub_type").alias("subtype")).agg(F.count(F.lit(1)).alias("count"))
