"""Ingestion: rebuilding game logs from landed responses and landing game actions from fetched
documents, in full, resumed after an interruption, or back-filling gaps.

These functions compute *what* to land.  Writing it (in batches, replacing or merging tables) is
done by ``courtside.sinks.warehouse``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import snake_case
from courtside.operators.rows import distinct_rows, global_row_number, latest_per_key
from courtside.sources.fetches import (
    decode_player_profiles,
    decode_team_details,
    flatten_actions,
    FULL_PROFILE_FIELDS,
    keep_fetches,
    latest_successful_game_fetches,
    PROFILE_FIELDS,
    winning_game_fetches,
)
from courtside.sources.tables import ACTION_COLUMNS, GAME_LOG_FIELDS

BATCH_SIZE = 100


# ----------------------------------------------------------------------------------------------
# Game logs


def _not_numeric(flag: Column) -> Column:
    return flag.isNotNull() & F.trim(flag).try_cast("double").isNull()


def _clean_and_tag(rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Apply the per-response flag rule and the season-type tags to game-log rows.

    ``responses`` carries ``response_id`` and ``bad_flag``: a response holding any non-numeric
    flag text has every row's flag zeroed; otherwise the flag is its numeric value truncated to
    an int, and a missing flag is 0.
    """
    flag = F.trim(F.col("AVAILABLE_FLAG")).try_cast("double").try_cast("int")
    playoffs = F.col("season_type") == "Playoffs"
    tagged = rows.join(responses.select("response_id", "bad_flag"), "response_id")
    return tagged.select(
        *[F.col(c).alias(snake_case(c)) for c in GAME_LOG_FIELDS],
        F.when(F.col("bad_flag"), F.lit(0)).otherwise(F.coalesce(flag, F.lit(0)))
        .cast("int").alias("available_flag"),
        F.when(playoffs, "0").otherwise("1").alias("regular_season"),
        F.when(playoffs, "1").otherwise("0").alias("playoffs"),
        "fetched_at")


def _response_flags(ok_rows: DataFrame) -> DataFrame:
    return ok_rows.groupBy("response_id").agg(
        F.bool_or(_not_numeric(F.col("AVAILABLE_FLAG"))).alias("bad_flag"))


def load_game_logs(responses: DataFrame, first: int | None = None, last: int | None = None) -> DataFrame:
    """Rebuild the game-log table: for each (season, season type) only the latest successful
    response is used (latest ``fetched_at``, ties to the larger ``response_id``); its records
    keep their values under snake_case names, with the flag cleaned and the season type tagged.
    Failed requests contribute nothing.  ``first`` and ``last`` optionally limit the seasons by
    start year (inclusive); by default every landed season is rebuilt."""
    ok = responses.where(F.col("error").isNull())
    start = F.substring(F.col("SEASON_YEAR"), 1, 4).try_cast("int")
    if first is not None:
        ok = ok.where(start >= first)
    if last is not None:
        ok = ok.where(start <= last)
    winners = ok.groupBy("SEASON_YEAR", "season_type").agg(
        F.max_by("response_id", F.struct("fetched_at", "response_id")).alias("response_id"))
    chosen = ok.join(winners, [ok["SEASON_YEAR"].eqNullSafe(winners["SEASON_YEAR"]),
                               ok["season_type"] == winners["season_type"],
                               ok["response_id"] == winners["response_id"]], "left_semi")
    return _clean_and_tag(chosen, _response_flags(ok)).drop("fetched_at")


def game_log_rejects(responses: DataFrame) -> DataFrame:
    """Failed game-log requests with their season type and error."""
    return responses.where(F.col("error").isNotNull()).select(
        "response_id", "season_type", "fetched_at", "error").distinct()


def upsert_game_logs(responses: DataFrame) -> DataFrame:
    """The current game-log table: one row per (game, team) from the newest response holding it
    (latest ``fetched_at``, ties to the larger ``response_id``), flag cleaned per response and
    season type tagged, with the winning response's ``fetched_at``.

    Choosing the newest row per key is associative, so merging responses one at a time, in any
    grouping, or merging one twice gives this same table.
    """
    ok = responses.where(F.col("error").isNull())
    rows = ok.where(F.col("GAME_ID").isNotNull())
    latest = latest_per_key(rows, ["GAME_ID", "TEAM_ID"], ["fetched_at", "response_id"])
    return _clean_and_tag(latest, _response_flags(ok))


def duplicate_response_report(responses: DataFrame) -> DataFrame:
    """One row per landed response: what it held, whether it failed, and for successful ones how
    many newer successful fetches of the same season and season type exist (``fetch_rank``)."""
    per_response = responses.groupBy("response_id").agg(
        F.first("season_type", ignorenulls=True).alias("season_type"),
        F.max("fetched_at").alias("fetched_at"),
        F.max("SEASON_YEAR").alias("season_year"),
        F.bool_or(F.col("error").isNotNull()).alias("failed"),
        F.count("GAME_ID").alias("records"))
    newest_first = Window.partitionBy("season_type", "season_year").orderBy(F.col("fetched_at").desc())
    # failures have no rank and no season; they stay out of the window, where they would all meet
    ranked = per_response.where(~F.col("failed")).withColumn("fetch_rank", F.rank().over(newest_first))
    failures = per_response.where("failed").withColumn("fetch_rank", F.lit(None).cast("int"))
    return ranked.union(failures).select(
        "response_id", "season_type", "fetched_at", "season_year", "failed", "records", "fetch_rank")


def audit_game_logs(game_logs: DataFrame) -> DataFrame:
    """Team rows per season and season type of a rebuilt game-log table."""
    return game_logs.groupBy("season_year", "playoffs").count()


# ----------------------------------------------------------------------------------------------
# Landing actions


def listed_games(responses: DataFrame) -> DataFrame:
    """Distinct game ids named by successful game-log rows."""
    return responses.where(F.col("error").isNull() & F.col("GAME_ID").isNotNull()) \
        .select(F.col("GAME_ID").alias("game_id")).distinct()


def ingest_batches_of(games: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Each game with its commit batch: ids in ascending order, ``size`` per batch, batch 0
    first; only the last batch may be smaller."""
    numbered = global_row_number(games.select("game_id"), [F.col("game_id").asc()], "n")
    return numbered.select("game_id", F.floor((F.col("n") - 1) / size).cast("bigint").alias("batch"))


def ingest_batches(responses: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Commit batch of every listed game."""
    return ingest_batches_of(listed_games(responses), size)


def actions_for_games(games: DataFrame, game_docs: DataFrame, keys: DataFrame | None = None,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Actions of each game's latest successful fetch, game id taken from the document, after any
    ``keep`` columns of the fetch.  The winning fetches are narrowed to the wanted games on the
    key columns before any document is touched."""
    winners = winning_game_fetches(game_docs if keys is None else keys) \
        .join(games.select(F.col("game_id").alias("request_game_id")), "request_game_id", "left_semi")
    return flatten_actions(keep_fetches(game_docs, winners), keep)


def unfetched_games(games: DataFrame, game_docs: DataFrame) -> DataFrame:
    """Games in ``games`` with no successful fetch: the rejects of a landing run.  Pass the
    narrow key read of the documents when there is one."""
    ok = game_docs.where(F.col("error").isNull() & F.col("game").isNotNull()) \
        .select(F.col("request_game_id").alias("game_id"))
    return games.select("game_id").join(ok, "game_id", "left_anti")


def ingest_all_games(responses: DataFrame, game_docs: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Actions of every listed game from its latest successful fetch: the rows one full run
    appends.  Repeated fetches never duplicate actions."""
    return actions_for_games(listed_games(responses), game_docs, keys)


def trusted_actions(responses: DataFrame, game_docs: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """What ``ingest_all_games`` lands, without documents that name another game than the one asked for."""
    return actions_for_games(listed_games(responses), game_docs, keys, keep=("request_game_id",)) \
        .where(F.col("game_id") == F.col("request_game_id")).drop("request_game_id")


def sync_play_by_play(responses: DataFrame, game_docs: DataFrame, landed: DataFrame,
                      keys: DataFrame | None = None) -> DataFrame:
    """Games whose landed rows differ from their fetched document, and by how much.

    Both sides are counted per whole row, so a row that is landed twice counts as one to remove.  Games
    without fetched rows, and those the logs do not list, stay as they are.
    """
    def side(rows: DataFrame, before: int) -> DataFrame:
        return rows.select(*ACTION_COLUMNS, F.lit(before).alias("_before"), F.lit(1 - before).alias("_after"))

    copies = side(landed, 1).union(side(trusted_actions(responses, game_docs, keys), 0)) \
        .groupBy(*ACTION_COLUMNS).agg(F.sum("_before").alias("b"), F.sum("_after").alias("a"))
    return copies.groupBy("game_id").agg(
        F.sum("b").alias("rows_before"), F.sum("a").alias("rows_after"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("rows_added"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("rows_removed")) \
        .where("rows_after > 0 AND rows_added + rows_removed > 0")


def games_above_mark(responses: DataFrame, landed: DataFrame) -> DataFrame:
    """Listed games whose id is greater, as text, than the greatest landed game id; every listed
    game when nothing is landed.  The mark is a scalar subquery, evaluated once."""
    mark = landed.agg(F.max("game_id")).scalar()
    games = listed_games(responses)
    return games.where(mark.isNull() | (F.col("game_id") > mark))


def resume_ingest(responses: DataFrame, game_docs: DataFrame, landed: DataFrame,
                  keys: DataFrame | None = None) -> DataFrame:
    """Actions for games above the high-water mark of the landed table.  Games at or below the
    mark are not retried, even if absent; ``backfill_missing_games`` covers those."""
    return actions_for_games(games_above_mark(responses, landed), game_docs, keys)


def missing_games(responses: DataFrame, landed: DataFrame) -> DataFrame:
    """Listed games with no landed action at all (partly landed games are not missing)."""
    landed_ids = landed.select("game_id").distinct()
    return listed_games(responses).join(landed_ids, "game_id", "left_anti")


def backfill_missing_games(responses: DataFrame, game_docs: DataFrame, landed: DataFrame,
                           keys: DataFrame | None = None) -> DataFrame:
    """Actions for every listed game that has no landed action."""
    return actions_for_games(missing_games(responses, landed), game_docs, keys)


def single_game_probe(game_docs: DataFrame, game_id: str = "0041700315") -> DataFrame:
    """First action (smallest action number) of one game's latest successful fetch."""
    docs = game_docs.where(F.col("request_game_id") == F.lit(game_id))
    actions = flatten_actions(latest_successful_game_fetches(docs))
    return actions.orderBy(F.col("action_number").asc_nulls_last(),
                           F.col("action_id").asc_nulls_last()).limit(1)


def ingest_status_by_game(responses: DataFrame, game_docs: DataFrame, landed: DataFrame,
                          keys: DataFrame | None = None) -> DataFrame:
    """For every listed game: landed rows, distinct action numbers, actions in the latest
    successful fetch, and whether it is complete, partial, repeated or missing."""
    games = listed_games(responses)
    counts = landed.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("landed_rows"),
        F.count_distinct("action_number").alias("distinct_actions"))
    # counting one leaf of the action array reads that leaf only, not the whole documents
    fetched = latest_successful_game_fetches(game_docs, keys).select(
        F.col("request_game_id").alias("game_id"),
        F.size(F.col("game.actions.actionNumber")).cast("bigint").alias("fetched_actions"))
    fetched = fetched.where(F.col("fetched_actions") >= 0)
    joined = games.join(counts, "game_id", "left").join(fetched, "game_id", "left")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0))
    distinct_actions = F.coalesce(F.col("distinct_actions"), F.lit(0))
    status = (F.when(landed_rows == 0, "missing")
              .when(landed_rows > distinct_actions, "repeated")
              .when(F.col("fetched_actions").isNotNull()
                    & (distinct_actions < F.col("fetched_actions")), "partial")
              .otherwise("complete"))
    return joined.select("game_id", landed_rows.cast("bigint").alias("landed_rows"),
                         distinct_actions.cast("bigint").alias("distinct_actions"),
                         "fetched_actions", status.alias("status"))


# ----------------------------------------------------------------------------------------------
# Fetch failures and data quality of landed actions


def fetch_rejects(game_docs: DataFrame, player_profiles: DataFrame, team_details: DataFrame) -> DataFrame:
    """Every failed fetch of the three fetched sources, and whether a strictly later fetch of the
    same key succeeded."""
    fetches = (
        game_docs.select(F.lit("game").alias("source"),
                         F.col("request_game_id").alias("request_key"), "fetched_at", "error")
        .unionByName(player_profiles.select(F.lit("player").alias("source"),
                                            F.col("person_id").cast("string").alias("request_key"),
                                            "fetched_at", "error"))
        .unionByName(team_details.select(F.lit("team").alias("source"),
                                         F.col("team_id").cast("string").alias("request_key"),
                                         "fetched_at", "error")))
    last_success = fetches.where(F.col("error").isNull()).groupBy("source", "request_key") \
        .agg(F.max("fetched_at").alias("last_ok"))
    failed = fetches.where(F.col("error").isNotNull())
    return failed.join(last_success, ["source", "request_key"], "left").select(
        "source", "request_key", "fetched_at", "error",
        F.coalesce(F.col("last_ok") > F.col("fetched_at"), F.lit(False)).alias("recovered"))


def dedupe_play_by_play(landed: DataFrame) -> DataFrame:
    """Each distinct whole row of the landed actions once."""
    return distinct_rows(landed.select(*ACTION_COLUMNS))


def _any_attribute_null() -> Column:
    return F.col("action_type").isNull() | F.col("sub_type").isNull() \
        | F.col("shot_result").isNull() | F.col("is_field_goal").isNull()


def quarantine_actions(landed: DataFrame) -> DataFrame:
    """Rows that cannot enter the fact table, each with its reason: every row with a null
    attribute (``null_attribute``), and each copy beyond the first of a repeated whole row
    (``repeated_row``; n copies give n - 1 rows)."""
    rows = landed.select(*ACTION_COLUMNS)
    null_attr = rows.where(_any_attribute_null()).withColumn("reason", F.lit("null_attribute"))
    copies = rows.where(~_any_attribute_null()).groupBy(*ACTION_COLUMNS) \
        .agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    extra = copies.withColumn("_copy", F.explode(F.sequence(F.lit(2), F.col("_copies")))) \
        .select(*ACTION_COLUMNS, F.lit("repeated_row").alias("reason"))
    return null_attr.unionByName(extra)


def clean_actions(landed: DataFrame) -> DataFrame:
    """The rows quarantine passes on: one copy of each whole row with all attributes present."""
    return distinct_rows(landed.select(*ACTION_COLUMNS).where(~_any_attribute_null()))


def audit_play_by_play(landed: DataFrame) -> DataFrame:
    """Total landed rows and number of games, a null game id counting as one more game."""
    per_game = landed.groupBy("game_id").agg(F.count(F.lit(1)).alias("n"))
    return per_game.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_actions"),
                        F.count(F.lit(1)).alias("games"))


# ----------------------------------------------------------------------------------------------
# Team and player dimensions from fetched details


def build_dim_team(responses: DataFrame, team_details: DataFrame) -> DataFrame:
    """Detail record of every team named by successful game-log rows, from its latest usable
    details fetch.  Teams without one give no row."""
    teams = responses.where(F.col("error").isNull() & F.col("TEAM_ID").isNotNull()) \
        .select(F.col("TEAM_ID").alias("request_team_id")).distinct()
    decoded = decode_team_details(team_details)
    latest = latest_per_key(decoded, ["request_team_id"], ["fetched_at"])
    joined = latest.join(teams, "request_team_id", "left_semi")
    return joined.select(
        F.col("team_id").cast("int").alias("team_id"), "abbreviation", "nickname",
        F.col("year_founded").cast("int").alias("year_founded"), "city", "arena", "arena_capacity",
        "owner", "general_manager", "head_coach", "d_league_affiliation")


def teams_without_details(responses: DataFrame, team_details: DataFrame) -> DataFrame:
    """Teams named by the game logs that have no usable details fetch: the rejects of a build."""
    teams = responses.where(F.col("error").isNull() & F.col("TEAM_ID").isNotNull()) \
        .select(F.col("TEAM_ID").alias("team_id")).distinct()
    usable = decode_team_details(team_details).select(F.col("request_team_id").alias("team_id"))
    return teams.join(usable, "team_id", "left_anti")


def upsert_player_profiles(player_profiles: DataFrame) -> DataFrame:
    """Current profile of every player with a usable fetch, from the latest such fetch."""
    decoded = decode_player_profiles(player_profiles)
    return latest_per_key(decoded, ["person_id"], ["fetched_at"])


def profile_versions(fetches: DataFrame) -> DataFrame:
    """Versions of every player's profile with the time each held, from decoded fetches.

    A version begins with the first fetch that differs from the one before it in any field, so a profile
    that returns to earlier values is a new version.  The current version has no end.
    """
    fields = [name for _, name, _ in PROFILE_FIELDS]
    career = Window.partitionBy("person_id").orderBy("fetched_at")
    values = F.struct(*fields)
    begins = fetches.withColumn("_before", F.lag(values).over(career)) \
        .where(F.col("_before").isNull() | ~values.eqNullSafe(F.col("_before")))
    return begins.select("person_id", F.col("fetched_at").alias("valid_from"),
                         F.lead("fetched_at").over(career).alias("valid_to"), *fields)


def player_profile_history(player_profiles: DataFrame) -> DataFrame:
    """History of every player's profile, from all usable fetches."""
    return profile_versions(decode_player_profiles(player_profiles))


def build_dim_players(roster: DataFrame, player_profiles: DataFrame) -> DataFrame:
    """Player dimension: every roster player with their current profile, all its fields, as a
    nested record (null when no usable profile fetch exists).  The roster is the league's player
    list; the profiles are reduced to one row per player before the join."""
    profiles = latest_per_key(decode_player_profiles(player_profiles, FULL_PROFILE_FIELDS),
                              ["person_id"], ["fetched_at"])
    fields = [c for c in profiles.columns if c != "person_id"]
    nested = profiles.select("person_id", F.struct(*fields).alias("profile"))
    return roster.join(nested, "person_id", "left")


# ----------------------------------------------------------------------------------------------
# References between warehouse tables


def check_warehouse_references(actions: DataFrame, responses: DataFrame, team_details: DataFrame,
                               roster: DataFrame, dim_clock: DataFrame) -> DataFrame:
    """Keys that one warehouse table refers to and another lacks, with the rows that hold them.

    References are counted per key before they meet the other table, so a key held by very many rows is
    one row there.  Null keys, and player or team 0, refer to nothing.
    """
    logs = load_game_logs(responses)
    clock = F.concat_ws(" ", F.col("period").cast("string"), "clock")
    known_teams = build_dim_team(responses, team_details).select(F.col("team_id").cast("string"))

    def lacking(reference: str, rows: DataFrame, key: Column, known: DataFrame) -> DataFrame:
        held = rows.select(key.cast("string").alias("missing_key")).where(F.col("missing_key").isNotNull()) \
            .groupBy("missing_key").agg(F.count(F.lit(1)).alias("row_count"))
        return held.join(known.toDF("missing_key"), "missing_key", "left_anti") \
            .select(F.lit(reference).alias("reference"), "missing_key", "row_count")

    def real(column: str) -> Column:
        return F.when(F.col(column) != 0, F.col(column))

    checks = [
        lacking("action_game", actions, F.col("game_id"), logs.select("game_id")),
        lacking("action_player", actions, real("person_id"), roster.select(F.col("person_id").cast("string"))),
        lacking("action_team", actions, real("team_id"), known_teams),
        lacking("action_clock", actions.where("period IS NOT NULL AND clock IS NOT NULL"), clock, dim_clock.select(clock)),
        lacking("log_team", logs, real("team_id"), known_teams),
        lacking("log_game", logs, F.col("game_id"), actions.select("game_id")),
    ]
    return reduce(DataFrame.union, checks)
