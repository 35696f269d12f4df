"""Player analyses: box scores counted from the actions, season lines, rolling form, scoring
leaders, career spans, team history and name search."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import action_points, season_start_year, season_year_of_game
from courtside.operators.rows import distinct_rows

BOX_COLUMNS = ("pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "stl", "blk",
               "tov", "pf")
SCORING = ("game_id", "person_id", "action_type", "shot_result", "shot_value")
GAME_LINE = ("game_id", "person_id")


def points() -> Column:
    return action_points(F.col("action_type"), F.col("shot_result"), F.col("shot_value"))


def player_game_box_scores(actions: DataFrame) -> DataFrame:
    """Box score of every player (person id not 0) in every game, from distinct actions."""
    acts = distinct_rows(actions.where(F.col("person_id") != 0), [*SCORING, "sub_type", "is_field_goal"], GAME_LINE)
    kind = F.col("action_type")
    fga = F.col("is_field_goal") == 1
    made = kind == "Made Shot"
    three = F.col("shot_value") == 3
    rebound = F.lower(F.col("sub_type"))
    return acts.groupBy("game_id", "person_id").agg(
        F.sum(points()).cast("bigint").alias("pts"),
        F.count_if(fga & made).alias("fgm"),
        F.count_if(fga).alias("fga"),
        F.count_if(fga & three & made).alias("fg3m"),
        F.count_if(fga & three).alias("fg3a"),
        F.count_if((kind == "Free Throw") & (F.col("shot_result") == "Made")).alias("ftm"),
        F.count_if(kind == "Free Throw").alias("fta"),
        F.count_if((kind == "Rebound") & (rebound == "offensive")).alias("oreb"),
        F.count_if((kind == "Rebound") & (rebound == "defensive")).alias("dreb"),
        F.count_if(kind == "Steal").alias("stl"),
        F.count_if(kind == "Block").alias("blk"),
        F.count_if(kind == "Turnover").alias("tov"),
        F.count_if(kind == "Foul").alias("pf"))


def player_season_averages(actions: DataFrame) -> DataFrame:
    """Games, points per game and field-goal rate of every player in every season."""
    box = player_game_box_scores(actions)
    season = box.groupBy(season_year_of_game(F.col("game_id")).alias("season_year"), "person_id") \
        .agg(F.count(F.lit(1)).alias("games"), F.sum("pts").cast("bigint").alias("pts"),
             F.sum("fgm").cast("bigint").alias("fgm"), F.sum("fga").cast("bigint").alias("fga"))
    return season.select(
        "season_year", "person_id", "games", "pts",
        (F.col("pts") / F.col("games")).alias("pts_per_game"), "fgm", "fga",
        F.when(F.col("fga") != 0, F.col("fgm") / F.col("fga")).alias("fg_pct"))


def aging_curve(actions: DataFrame, profiles: DataFrame) -> DataFrame:
    """How scoring changes with age: points per game at each age beside the same players' a season later.

    ``profiles`` has one row per player with a birthdate.  Only players with both seasons count at an
    age, so the comparison is not one of different players; every one of them weighs the same.
    """
    career = Window.partitionBy("person_id").orderBy("start")
    seasons = player_season_averages(actions).select(
        "person_id", "pts_per_game", F.substring("season_year", 1, 4).cast("int").alias("start")) \
        .withColumn("next", F.lead(F.struct("start", "pts_per_game")).over(career)) \
        .where(F.col("next.start") == F.col("start") + 1)
    born = profiles.select("person_id", F.substring("birthdate", 1, 4).try_cast("int").alias("born")).where("born IS NOT NULL")
    return seasons.join(born, "person_id").groupBy((F.col("start") - F.col("born")).alias("age")).agg(
        F.count(F.lit(1)).alias("players"), F.avg("pts_per_game").alias("pts_per_game"),
        F.avg("next.pts_per_game").alias("next_pts_per_game"))


def game_dates(responses: DataFrame) -> DataFrame:
    """Date of every game named by a successful game-log row."""
    return responses.where(F.col("error").isNull() & F.col("GAME_ID").isNotNull()) \
        .groupBy(F.col("GAME_ID").alias("game_id")).agg(F.max("GAME_DATE").alias("game_date")) \
        .where(F.col("game_date").isNotNull())


def rolling_player_points(actions: DataFrame, responses: DataFrame, games: int = 10) -> DataFrame:
    """Points of every player in every dated game, with the mean over that game and up to nine
    earlier games of the player in (date, game id) order.  A player's career is a bounded
    window partition."""
    pts = actions.where(F.col("person_id") != 0)
    per_game = distinct_rows(pts, SCORING, GAME_LINE).groupBy("game_id", "person_id") \
        .agg(F.sum(points()).cast("bigint").alias("pts"))
    dated = per_game.join(game_dates(responses), "game_id")
    recent = Window.partitionBy("person_id").orderBy("game_date", "game_id") \
        .rowsBetween(-(games - 1), 0)
    return dated.select("person_id", "game_id", "game_date", "pts",
                        F.avg("pts").over(recent).alias("rolling_avg_10"))


def top_scorers_per_season(actions: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` leading scorers of each season, ties at the cut all kept."""
    per_player = distinct_rows(actions.where(F.col("person_id") != 0), SCORING, GAME_LINE) \
        .groupBy(season_year_of_game(F.col("game_id")).alias("season_year"), "person_id") \
        .agg(F.sum(points()).cast("bigint").alias("pts"))
    ranked = per_player.withColumn(
        "rank", F.rank().over(Window.partitionBy("season_year").orderBy(F.col("pts").desc())))
    return ranked.where(F.col("rank") <= top).select(
        "season_year", "person_id", "pts", F.col("rank").cast("int").alias("rank"))


def player_career_span(actions: DataFrame, roster: DataFrame) -> DataFrame:
    """First and last season and games of every player in the actions, against the roster's
    years.  Only minima, maxima and distinct counts are taken, so repeated rows need no
    de-duplication."""
    year = season_start_year(F.col("game_id"))
    seen = actions.where(F.col("person_id") != 0).groupBy("person_id").agg(
        F.min(year).alias("first_year"), F.max(year).alias("last_year"),
        F.count_distinct("game_id").alias("games"))
    years = roster.select("person_id",
                          F.trim(F.col("from_year")).try_cast("int").alias("roster_from_year"),
                          F.trim(F.col("to_year")).try_cast("int").alias("roster_to_year"))
    joined = seen.join(years, "person_id", "left")
    outside = (F.col("roster_from_year").isNull() | F.col("roster_to_year").isNull()
               | (F.col("first_year") < F.col("roster_from_year"))
               | (F.col("last_year") > F.col("roster_to_year")))
    return joined.select("person_id", F.col("first_year").cast("int").alias("first_year"),
                         F.col("last_year").cast("int").alias("last_year"), "games",
                         "roster_from_year", "roster_to_year", outside.alias("outside_span"))


def player_team_history(actions: DataFrame) -> DataFrame:
    """Teams each player acted for in each season, with the number of games."""
    return actions.where(F.col("person_id") != 0).groupBy(
        "person_id", season_year_of_game(F.col("game_id")).alias("season_year"), "team_id") \
        .agg(F.count_distinct("game_id").alias("games"))


def _normalizer():
    """Name normaliser built inside a factory so that Spark ships it to Python workers by value,
    without the workers having to import this package."""
    def normalize(text):
        if text is None:
            return None
        decomposed = unicodedata.normalize("NFKD", text)
        stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        return " ".join(stripped.casefold().split())
    return normalize


normalize_name = _normalizer()
normalize_name.__doc__ = "Decompose (NFKD), drop combining marks, fold case and collapse white space."


def normalized_name(names: Column) -> Column:
    """Column form of ``normalize_name``, a vectorised pandas UDF."""
    normalize = _normalizer()

    @F.pandas_udf("string")
    def normalized(values: pd.Series) -> pd.Series:
        return values.map(normalize)

    return normalized(names)


def player_search(roster: DataFrame, query: str = "") -> DataFrame:
    """Roster players whose name contains ``query``, ignoring case, accents and spacing.

    Unicode decomposition has no built-in Spark expression, so names are normalised by a
    vectorised pandas UDF; the roster is the fixed league list.
    """
    wanted = normalize_name(query) or ""
    matched = roster.where(F.instr(normalized_name(F.col("display_first_last")), wanted) > 0)
    return matched.select("person_id", "display_first_last")
