"""Team analyses over the current game-log table (one row per game and team, newest response):
records, standings, streaks, splits, pace, head-to-head, ball security, Elo and SRS ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.plans.games import AWAY, HOME, sides


def season_type() -> Column:
    return F.when(F.col("playoffs") == "1", "Playoffs").otherwise("Regular Season")


def team_season_records(game_logs: DataFrame) -> DataFrame:
    """Games, wins, losses and winning rate per team, season and season type."""
    return game_logs.groupBy("season_year", season_type().alias("season_type"), "team_id").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("wl") == "W").alias("wins"),
        F.count_if(F.col("wl") == "L").alias("losses")) \
        .withColumn("win_pct", (F.col("wins") / F.col("games")).cast("double"))


def season_standings_rank(game_logs: DataFrame) -> DataFrame:
    """Regular-season standings: rank by winning rate within each season, ties sharing a rank."""
    records = team_season_records(game_logs).where(F.col("season_type") == "Regular Season")
    standing = Window.partitionBy("season_year").orderBy(F.col("win_pct").desc())
    return records.select("season_year", "team_id", "wins", "losses", "win_pct",
                          F.rank().over(standing).cast("int").alias("rank"))


def team_win_streaks(game_logs: DataFrame) -> DataFrame:
    """Longest winning streak of each team in each season (regular season and playoffs together,
    games in date order) and the date it started; 0 and null without a win."""
    order = Window.partitionBy("season_year", "team_id").orderBy("game_date", "game_id")
    win = F.col("wl") == "W"
    marked = game_logs.select("season_year", "team_id", "game_date", "game_id",
                              F.coalesce(win, F.lit(False)).alias("_win")) \
        .withColumn("_breaks", F.sum((~F.col("_win")).cast("int"))
                    .over(order.rowsBetween(Window.unboundedPreceding, 0)))
    streaks = marked.where("_win").groupBy("season_year", "team_id", "_breaks").agg(
        F.count(F.lit(1)).alias("length"),
        F.min_by("game_date", F.struct("game_date", "game_id")).alias("start"))
    best = streaks.groupBy("season_year", "team_id").agg(
        F.max_by(F.struct("length", "start"), F.struct(F.col("length"), -F.col("_breaks"))).alias("b"))
    teams = game_logs.select("season_year", "team_id").distinct()
    b = best.withColumnsRenamed({"season_year": "_season", "team_id": "_team"})
    joined = teams.join(b, teams["season_year"].eqNullSafe(b["_season"])
                        & teams["team_id"].eqNullSafe(b["_team"]), "left")
    return joined.select(
        "season_year", "team_id",
        F.coalesce(F.col("b.length"), F.lit(0)).cast("bigint").alias("longest_streak"),
        F.col("b.start").alias("streak_start_date"))


def venue() -> Column:
    return F.when(F.col("matchup").contains(HOME), "home").when(F.col("matchup").contains(AWAY), "away")


def home_away_splits(game_logs: DataFrame) -> DataFrame:
    """Games, wins and mean points of every team at home and away, per season."""
    return game_logs.withColumn("venue", venue()).where(F.col("venue").isNotNull()) \
        .groupBy("season_year", "team_id", "venue").agg(
            F.count(F.lit(1)).alias("games"),
            F.count_if(F.col("wl") == "W").alias("wins"),
            F.avg("pts").alias("avg_pts"))


def possessions() -> Column:
    return F.col("fga") - F.col("oreb") + F.col("tov") + F.lit(0.44) * F.col("fta")


def pace_by_season(game_logs: DataFrame) -> DataFrame:
    """Mean possessions per team game (FGA - OREB + TOV + 0.44 FTA) per season and type."""
    poss = possessions()
    return game_logs.groupBy("season_year", "playoffs").agg(
        F.count(poss).alias("team_games"), F.avg(poss).alias("avg_possessions"))


def head_to_head_records(game_logs: DataFrame) -> DataFrame:
    """Games and wins of every ordered pair of teams that met, counting games with a home and
    an away row whose results are one W and one L."""
    home, away = sides(game_logs)
    games = home.select("game_id", F.col("team_id").alias("home_id"), F.col("wl").alias("home_wl")) \
        .join(away.select("game_id", F.col("team_id").alias("away_id"), F.col("wl").alias("away_wl")),
              "game_id") \
        .where(((F.col("home_wl") == "W") & (F.col("away_wl") == "L"))
               | ((F.col("home_wl") == "L") & (F.col("away_wl") == "W")))
    both = games.select(F.col("home_id").alias("team_id"), F.col("away_id").alias("opponent_id"),
                        (F.col("home_wl") == "W").alias("won")) \
        .unionByName(games.select(F.col("away_id").alias("team_id"),
                                  F.col("home_id").alias("opponent_id"),
                                  (F.col("away_wl") == "W").alias("won")))
    return both.groupBy("team_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("won").alias("wins"))


def team_turnover_rate(game_logs: DataFrame) -> DataFrame:
    """Turnovers per 100 possessions of every team in every season."""
    rows = game_logs.withColumn("_poss", possessions()).where(F.col("_poss").isNotNull())
    agg = rows.groupBy("season_year", "team_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum("tov").cast("bigint").alias("turnovers"),
        F.sum("_poss").alias("possessions"))
    return agg.withColumn("tov_per_100", F.when(F.col("possessions") != 0,
                                                100 * F.col("turnovers") / F.col("possessions")))
