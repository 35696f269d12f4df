"""Per-game analyses from the running score and the game logs.

Maxima and minima do not change when rows repeat, so those analyses skip de-duplication; sums,
counts and sequences work on distinct actions.  Sequence logic runs in windows partitioned by
game: a game is a naturally bounded unit (a few hundred actions), and repeated rows are removed
before any window sees them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtside.functions.columns import action_points, score_value, season_year_of_game, tenths_played
from courtside.operators.rows import distinct_rows
from courtside.plans.model import build_dim_clock

HOME = " vs. "
AWAY = " @ "

SCORING = ("action_type", "shot_result", "shot_value")  # what an action's points depend on


def margin() -> Column:
    return score_value(F.col("score_home")) - score_value(F.col("score_away"))


def lead_changes_per_game(actions: DataFrame) -> DataFrame:
    """Lead changes in every game: actions whose non-zero margin has the opposite sign of the
    previous non-zero margin, in (action_number, action_id) order."""
    moments = actions.select("game_id", "action_number", "action_id",
                             F.signum(margin()).alias("sign")).distinct()
    order = Window.partitionBy("game_id").orderBy("action_number", "action_id", "sign") \
        .rowsBetween(Window.unboundedPreceding, -1)
    leader = F.when(F.col("sign") != 0, F.col("sign"))
    previous = F.last(leader, ignorenulls=True).over(order)
    flagged = moments.select("game_id", (leader.isNotNull() & previous.isNotNull()
                                         & (leader != previous)).alias("change"))
    return flagged.groupBy("game_id").agg(F.count_if("change").alias("lead_changes"))


def largest_lead_per_game(actions: DataFrame) -> DataFrame:
    """Largest lead of each side in every game (0 when that side never led)."""
    m = margin()
    return actions.groupBy("game_id").agg(
        F.coalesce(F.greatest(F.max(m), F.lit(0)), F.lit(0)).cast("bigint").alias("home_max_lead"),
        F.coalesce(F.greatest(F.max(-m), F.lit(0)), F.lit(0)).cast("bigint").alias("away_max_lead"))


def scoring_runs(actions: DataFrame) -> DataFrame:
    """Longest unanswered run of every game: consecutive scoring actions by one side (others do
    not interrupt it); the run with the most points, the earliest on ties."""
    scoring = distinct_rows(actions, ["game_id", "action_number", "action_id", "location", *SCORING]).select(
        "game_id", "action_number", "action_id", "location",
        action_points(F.col("action_type"), F.col("shot_result"), F.col("shot_value")).alias("points")) \
        .where((F.col("points") > 0) & F.col("location").isin("h", "v"))
    order = Window.partitionBy("game_id").orderBy("action_number", "action_id", "location", "points")
    changed = F.coalesce(F.lag("location").over(order) != F.col("location"), F.lit(True))
    runs = scoring.withColumn("_new", changed.cast("int")) \
        .withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    per_run = runs.groupBy("game_id", "_run").agg(
        F.first("location").alias("location"),
        F.sum("points").cast("bigint").alias("run_points"),
        F.min_by("action_number", F.struct("action_number", "action_id")).alias("start_action_number"))
    best = per_run.groupBy("game_id").agg(F.max_by(
        F.struct("location", "run_points", "start_action_number"),
        F.struct(F.col("run_points"), -F.col("_run"))).alias("b"))
    return best.select("game_id", "b.location", "b.run_points", "b.start_action_number")


def points_by_period(actions: DataFrame) -> DataFrame:
    """Points of each side in each period: the period's greatest running score minus the
    greatest score of the earlier periods."""
    per_period = actions.groupBy("game_id", "period").agg(
        F.max(score_value(F.col("score_home"))).alias("_home"),
        F.max(score_value(F.col("score_away"))).alias("_away"))
    earlier = Window.partitionBy("game_id").orderBy("period") \
        .rowsBetween(Window.unboundedPreceding, -1)
    return per_period.select(
        "game_id", "period",
        (F.col("_home") - F.coalesce(F.max("_home").over(earlier), F.lit(0))).alias("home_points"),
        (F.col("_away") - F.coalesce(F.max("_away").over(earlier), F.lit(0))).alias("away_points"))


def sides(game_logs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Home rows and away rows of the current game-log table, told apart by MATCHUP."""
    home = game_logs.where(F.col("matchup").contains(HOME))
    away = game_logs.where(F.col("matchup").contains(AWAY))
    return home, away


def reconcile_scores(actions: DataFrame, game_logs: DataFrame) -> DataFrame:
    """Final score from the actions (greatest running scores) against the home and away PTS of
    the game logs, for every game found in either."""
    pbp = actions.groupBy("game_id").agg(
        F.max(score_value(F.col("score_home"))).alias("pbp_home"),
        F.max(score_value(F.col("score_away"))).alias("pbp_away"))
    home_row = F.col("matchup").contains(HOME)
    away_row = F.col("matchup").contains(AWAY)
    logs = game_logs.groupBy("game_id").agg(
        F.max(F.when(home_row, F.col("pts"))).alias("log_home"),
        F.max(F.when(away_row, F.col("pts"))).alias("log_away"))
    joined = pbp.join(logs, "game_id", "full_outer")
    matches = F.coalesce((F.col("pbp_home") == F.col("log_home"))
                         & (F.col("pbp_away") == F.col("log_away")), F.lit(False))
    return joined.select("game_id", "pbp_home", "pbp_away", "log_home", "log_away",
                         matches.alias("matches"))


BOX_STATS = ("fga", "fgm", "fta", "ftm", "tov", "pts")


def reconcile_box_totals(actions: DataFrame, game_logs: DataFrame) -> DataFrame:
    """Team totals counted from distinct actions that disagree with the game-log box score
    (a null log value disagrees), one row per (game, team, stat)."""
    counted_kinds = (F.col("is_field_goal") == 1) | F.col("action_type").isin("Made Shot", "Free Throw", "Turnover")
    acts = distinct_rows(actions.where(counted_kinds), ["game_id", "team_id", "is_field_goal", *SCORING])
    made_ft = (F.col("action_type") == "Free Throw") & (F.col("shot_result") == "Made")
    counted = acts.groupBy("game_id", "team_id").agg(
        F.count_if(F.col("is_field_goal") == 1).alias("fga"),
        F.count_if(F.col("action_type") == "Made Shot").alias("fgm"),
        F.count_if(F.col("action_type") == "Free Throw").alias("fta"),
        F.count_if(made_ft).alias("ftm"),
        F.count_if(F.col("action_type") == "Turnover").alias("tov"),
        F.sum(action_points(F.col("action_type"), F.col("shot_result"), F.col("shot_value")))
        .cast("bigint").alias("pts"))
    # teams with actions of other kinds only are still reconciled, with zero counts
    present = actions.select("game_id", "team_id").distinct()
    logs = game_logs.select("game_id", "team_id", *[F.col(s).alias(f"log_{s}") for s in BOX_STATS])
    joined = present.join(logs, ["game_id", "team_id"]).join(counted, ["game_id", "team_id"], "left") \
        .fillna(0, subset=list(BOX_STATS))
    pairs = F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("bigint").alias("from_actions"),
                               F.col(f"log_{s}").cast("bigint").alias("from_log")) for s in BOX_STATS])
    long = joined.select("game_id", "team_id", F.inline(pairs))
    return long.where(F.col("from_log").isNull() | (F.col("from_actions") != F.col("from_log")))


def game_summary(actions: DataFrame, game_logs: DataFrame) -> DataFrame:
    """One row per game with a home and an away log row: date, season, teams, final score, and
    the periods played according to the actions."""
    home, away = sides(game_logs)
    periods = actions.groupBy("game_id").agg(F.max("period").alias("periods"))
    games = home.select("game_id", "game_date", "season_year", "playoffs",
                        F.col("team_id").alias("home_team_id"), F.col("pts").alias("home_pts")) \
        .join(away.select("game_id", F.col("team_id").alias("away_team_id"),
                          F.col("pts").alias("away_pts")), "game_id") \
        .join(periods, "game_id", "left")
    return games.select("game_id", "game_date", "season_year", "playoffs", "home_team_id",
                        "away_team_id", "home_pts", "away_pts", "periods",
                        (F.col("periods") > 4).alias("overtime"))


def actions_with_elapsed_time(spark: SparkSession, actions: DataFrame) -> DataFrame:
    """Every distinct action placed on one game timeline through the clock dimension: seconds
    elapsed since tip-off (12-minute periods, then 5-minute overtimes); null when its period and
    clock have no dimension row.  The clock dimension has a fixed 49,200 rows and is broadcast."""
    clock = build_dim_clock(spark).select(
        F.col("period").cast("bigint").alias("period"), "clock",
        (F.col("minute") * 60 + F.col("second") + F.col("millisecond") / 10.0).alias("_remaining"))
    acts = distinct_rows(actions, ["game_id", "action_number", "action_id", "period", "clock"])
    joined = acts.join(F.broadcast(clock), ["period", "clock"], "left")
    regulation = (F.col("period") - 1) * 720 + 720 - F.col("_remaining")
    overtime = 2880 + (F.col("period") - 5) * 300 + 300 - F.col("_remaining")
    elapsed = F.when(F.col("period") <= 4, regulation).otherwise(overtime).cast("double")
    return joined.select("game_id", "action_number", "action_id", "period", "clock",
                         elapsed.alias("elapsed_seconds"))


def foul_outs(actions: DataFrame, limit: int = 6) -> DataFrame:
    """Players with six or more non-technical fouls in a game, and the action number of the
    sixth foul."""
    fouls = distinct_rows(actions.where(
        (F.col("action_type") == "Foul") & (F.col("person_id") != 0)
        & (F.col("sub_type").isNull() | (F.col("sub_type") != "Technical"))))
    order = Window.partitionBy("game_id", "person_id").orderBy("action_number", "action_id")
    numbered = fouls.withColumn("_n", F.row_number().over(order))
    return numbered.groupBy("game_id", "person_id").agg(
        F.count(F.lit(1)).alias("fouls"),
        F.max(F.when(F.col("_n") == limit, F.col("action_number"))).alias("sixth_foul_action")) \
        .where(F.col("fouls") >= limit)


POSSESSION_EVENTS = ("Made Shot", "Missed Shot", "Turnover", "Free Throw")


def build_possessions(actions: DataFrame) -> DataFrame:
    """Every game cut into possessions: runs of shots, free throws and turnovers of one team within
    a period.  Other actions do not end a possession, so an offensive rebound prolongs it; technical
    free throws belong to none."""
    return possessions_with_ends(actions).drop("end_sub_type")


def points_after_turnovers(actions: DataFrame) -> DataFrame:
    """What each kind of turnover costs, by season: the points of the possession that follows it in the
    same period, none if the period ends.  A turnover after which the team has the ball again ends no
    possession and does not count."""
    period = Window.partitionBy("game_id", "period").orderBy("possession_number")
    ended = possessions_with_ends(actions).withColumn("cost", F.coalesce(F.lead("points").over(period), F.lit(0))) \
        .where(F.col("end_type") == "Turnover")
    return ended.groupBy(season_year_of_game(F.col("game_id")).alias("season_year"), F.col("end_sub_type").alias("subtype")) \
        .agg(F.count(F.lit(1)).alias("turnovers"), F.sum("cost").alias("points")) \
        .withColumn("points_per_turnover", F.col("points") / F.col("turnovers"))


def possessions_with_ends(actions: DataFrame) -> DataFrame:
    """The possessions, with the subtype of their last event as well."""
    technical = F.coalesce(F.col("sub_type") == "Free Throw Technical", F.lit(False))
    events = distinct_rows(actions.where(
        (F.col("team_id") != 0) & F.col("action_type").isin(*POSSESSION_EVENTS) & ~technical),
        ["game_id", "period", "team_id", "action_number", "action_id", "sub_type", *SCORING]).select(
        "game_id", "period", "team_id", "action_number", "action_id", "action_type", "sub_type",
        action_points(F.col("action_type"), F.col("shot_result"), F.col("shot_value")).alias("points"))
    order = Window.partitionBy("game_id").orderBy("action_number", "action_id", "period", "team_id", "action_type", "points")
    before = F.lag(F.struct("period", "team_id")).over(order)
    runs = events.withColumn("_new", (~before.eqNullSafe(F.struct("period", "team_id"))).cast("int")) \
        .withColumn("possession_number", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    last = F.struct("action_number", "action_id", "action_type", "sub_type")
    return runs.groupBy("game_id", "possession_number", "period", "team_id").agg(
        F.min("action_number").alias("start_action_number"), F.max("action_number").alias("end_action_number"),
        F.sum("points").alias("points"), F.max(last).alias("_last")) \
        .withColumns({"end_type": F.col("_last.action_type"), "end_sub_type": F.col("_last.sub_type")}).drop("_last")


def win_probability_by_state(actions: DataFrame, summary: DataFrame) -> DataFrame:
    """How often the home team wins from each state: full minutes left in regular time and margin.

    ``summary`` is the result of ``game_summary``.  A game counts at a minute if it has an action at
    that moment or later, so partly landed games count as far as they go.
    """
    results = summary.where(F.col("home_pts") != F.col("away_pts")) \
        .select("game_id", (F.col("home_pts") > F.col("away_pts")).alias("home_wins"))
    # full minutes played at which an action is already known; the greatest scores per minute
    # are all that is shuffled, and repeated actions do not change them
    at = tenths_played(F.col("period"), F.col("clock"))
    scores = actions.groupBy("game_id", F.ceil(at / 600).alias("minute")).agg(
        F.max(score_value(F.col("score_home"))).alias("home"),
        F.max(score_value(F.col("score_away"))).alias("away"), F.max(at).alias("last_at"))
    minutes = scores.groupBy("game_id").agg(F.max("last_at").alias("last_at")).where("last_at >= 0").select(
        "game_id", F.explode(F.sequence(F.lit(0), F.least(F.floor(F.col("last_at") / 600), F.lit(47)))).alias("minute"),
        F.lit(True).alias("asked"))
    upto = Window.partitionBy("game_id").orderBy("minute")  # rows of the same minute included
    states = scores.where(F.col("minute").isNotNull()).drop("last_at").unionByName(minutes, allowMissingColumns=True) \
        .select("game_id", "minute", "asked", *[F.coalesce(F.max(side).over(upto), F.lit(0)).alias(side)
                                                for side in ("home", "away")]).where("asked")
    return states.join(results, "game_id").groupBy(
        (48 - F.col("minute")).cast("bigint").alias("minutes_left"), (F.col("home") - F.col("away")).alias("margin")) \
        .agg(F.count("*").alias("games"), F.count_if("home_wins").alias("home_wins")) \
        .withColumn("win_rate", F.col("home_wins") / F.col("games"))
