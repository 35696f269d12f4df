"""Team strength ratings: Elo replayed over every game in date order, and the simple rating
system (schedule-adjusted margin) solved per regular season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.sequential import ordered_fold
from courtside.plans.games import sides


def elo_games(game_logs: DataFrame) -> DataFrame:
    """Games with a home and an away row whose home result is W or L."""
    home, away = sides(game_logs)
    return home.select("game_id", "game_date", F.col("team_id").alias("home_id"),
                       (F.col("wl") == "W").alias("home_win"), F.col("wl").alias("_wl")) \
        .where(F.col("_wl").isin("W", "L")).drop("_wl") \
        .join(away.select("game_id", F.col("team_id").alias("away_id")), "game_id")


def _elo_fold(base: float, k: float):
    def make(initial):
        def fold(batches):
            import pandas as pd
            ratings = {t: r for t, (r, _) in initial.items()}
            played = {t: g for t, (_, g) in initial.items()}
            for pdf in batches:
                for home, away, won in zip(pdf["home_id"], pdf["away_id"], pdf["home_win"]):
                    rh = ratings.get(home, base)
                    ra = ratings.get(away, base)
                    expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / 400.0))
                    delta = k * ((1.0 if won else 0.0) - expected)
                    ratings[home] = rh + delta
                    ratings[away] = ra - delta
                    played[home] = played.get(home, 0) + 1
                    played[away] = played.get(away, 0) + 1
            teams = list(ratings)
            yield pd.DataFrame({"team_id": pd.Series(teams, dtype="int64"),
                                "rating": pd.Series([ratings[t] for t in teams], dtype="float64"),
                                "games": pd.Series([played[t] for t in teams], dtype="int64")})
        return fold
    return make


def elo_team_ratings(game_logs: DataFrame, base: float = 1500.0, k: float = 20.0,
                     chunk_games: int = 1_000_000) -> DataFrame:
    """Final Elo rating and games played of every team after replaying all games (regular season
    and playoffs, all seasons) in (date, game id) order, every team starting at ``base``.  The
    result holds one row per team of the league, built from the fold's final state."""
    spark = game_logs.sparkSession
    games = elo_games(game_logs).select("game_id", "game_date", "home_id", "away_id", "home_win")
    state = ordered_fold(games, [F.col("game_date").asc_nulls_first(), F.col("game_id").asc()],
                         _elo_fold(base, k), "team_id long, rating double, games long", "team_id",
                         chunk_games)
    schema = T.StructType([T.StructField("team_id", T.LongType()),
                           T.StructField("rating", T.DoubleType()),
                           T.StructField("games", T.LongType())])
    return spark.createDataFrame([(int(t), float(r), int(g)) for t, (r, g) in state.items()], schema)


def _srs_solver():
    def solve(pdf):
        import numpy as np
        import pandas as pd
        teams = sorted(set(pdf["team_id"]) | set(pdf["opponent_id"]))
        index = {t: i for i, t in enumerate(teams)}
        n = len(teams)
        laplacian = np.zeros((n, n))
        margin = np.zeros(n)
        games = np.zeros(n)
        for t, o, c, m in zip(pdf["team_id"], pdf["opponent_id"], pdf["games"], pdf["margin"]):
            i, j = index[t], index[o]
            laplacian[i, i] += c
            laplacian[i, j] -= c
            margin[i] += m
            games[i] += c
        srs = np.linalg.lstsq(laplacian, margin, rcond=None)[0]
        keep = games > 0
        return pd.DataFrame({"season_year": [pdf["season_year"].iloc[0]] * int(keep.sum()),
                             "team_id": np.array(teams, dtype="int64")[keep],
                             "games": games[keep].astype("int64"),
                             "avg_margin": margin[keep] / games[keep],
                             "srs": srs[keep]})
    return solve


def simple_rating_system(game_logs: DataFrame) -> DataFrame:
    """Schedule-adjusted strength per regular season.

    Ratings solve srs_t = mean over t's games of (margin + srs_opponent), i.e. L srs = m with L
    the season's game-count Laplacian.  The minimum-norm least-squares solution is orthogonal to
    L's null space, which is spanned by the connected groups of teams, so ratings sum to zero in
    every group.  Games are first reduced to (season, team, opponent) totals, so a season's
    system has one row and column per team however many games it holds.
    """
    regular = game_logs.where(F.col("playoffs") != "1")
    home, away = sides(regular)
    games = home.select("season_year", "game_id", F.col("team_id").alias("h"), F.col("pts").alias("hp")) \
        .join(away.select("game_id", F.col("team_id").alias("a"), F.col("pts").alias("ap")), "game_id") \
        .where(F.col("hp").isNotNull() & F.col("ap").isNotNull())
    both = games.select("season_year", F.col("h").alias("team_id"), F.col("a").alias("opponent_id"),
                        (F.col("hp") - F.col("ap")).alias("m")) \
        .unionByName(games.select("season_year", F.col("a").alias("team_id"),
                                  F.col("h").alias("opponent_id"), (F.col("ap") - F.col("hp")).alias("m")))
    pairs = both.groupBy("season_year", "team_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum("m").cast("double").alias("margin"))
    schema = "season_year string, team_id long, games long, avg_margin double, srs double"
    return pairs.groupBy("season_year").applyInPandas(_srs_solver(), schema)
