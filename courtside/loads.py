"""Warehouse loads: the jobs that write tables, built from the plans in ``courtside.plans``.

Each function takes DataFrames of the raw feed, the catalog names of the tables it maintains and
the warehouse root folder; it performs the writes and returns what it did.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.plans import games, ingest, model, turnovers
from courtside.session import new_run_folder, remove_run_folder
from courtside.sinks.releases import Releases
from courtside.sinks.warehouse import (
    append_to_table,
    merge_into_table,
    rebuild_table,
    replace_table,
    stage_table,
    switch_table,
    table_exists,
)
from courtside.sources.fetches import decode_player_profiles
from courtside.sources.tables import ACTION_COLUMNS


@dataclass
class LoadReport:
    """What a load wrote: the batches it committed and the rows and rejects per table."""
    committed_batches: list[int] = field(default_factory=list)
    rows: int = 0
    rejects: int = 0


def _landed(spark: SparkSession, table: str) -> DataFrame:
    """The landed actions, or an empty frame when nothing has been landed yet."""
    if table_exists(spark, table):
        return spark.table(table)
    schema = ", ".join(f"{c} {t}" for c, t in _ACTION_TYPES)
    return spark.createDataFrame([], schema)


_ACTION_TYPES = (
    ("game_id", "string"), ("action_number", "bigint"), ("clock", "string"), ("period", "bigint"),
    ("team_id", "bigint"), ("team_tricode", "string"), ("person_id", "bigint"),
    ("player_name", "string"), ("player_name_i", "string"), ("x_legacy", "bigint"),
    ("y_legacy", "bigint"), ("shot_distance", "bigint"), ("shot_result", "string"),
    ("is_field_goal", "bigint"), ("score_home", "string"), ("score_away", "string"),
    ("points_total", "bigint"), ("location", "string"), ("description", "string"),
    ("action_type", "string"), ("sub_type", "string"), ("video_available", "bigint"),
    ("shot_value", "bigint"), ("action_id", "bigint"),
)


def land_in_batches(spark: SparkSession, games: DataFrame, game_docs: DataFrame, table: str,
                    rejects_table: str, root: str, batch_size: int = ingest.BATCH_SIZE,
                    keys: DataFrame | None = None) -> LoadReport:
    """Append the actions of ``games`` to ``table``, ``batch_size`` games per commit in
    ascending id order, each batch committed on its own so a crash keeps the batches before
    it.  Games without a successful fetch go to ``rejects_table``; a batch without actions
    writes nothing.

    The actions are flattened once, tagged with their batch and staged in the shared folder
    partitioned by batch; each commit then copies one staged partition.
    """
    report = LoadReport()
    numbered = ingest.ingest_batches_of(games, batch_size)
    # a document may name another game than the one asked for: its batch is that of the request
    actions = ingest.actions_for_games(games, game_docs, keys, keep=("request_game_id",)).join(
        numbered.select(F.col("game_id").alias("request_game_id"), "batch"), "request_game_id")
    staged_at = new_run_folder(spark, "land-batches")
    actions.repartition("batch", "game_id").write.partitionBy("batch").parquet(staged_at)
    staged = spark.read.schema(actions.schema).parquet(staged_at)
    sizes = staged.groupBy("batch").count().orderBy("batch").collect()
    for row in sizes:
        batch = staged.where(F.col("batch") == row["batch"]).select(*ACTION_COLUMNS)
        append_to_table(batch, table, root, cluster_by=["game_id"])
        report.committed_batches.append(int(row["batch"]))
        report.rows += int(row["count"])
    remove_run_folder(spark, staged_at)
    rejects = ingest.unfetched_games(games, game_docs if keys is None else keys) \
        .withColumn("reason", F.lit("no successful fetch")).withColumn("recorded_at", F.current_timestamp())
    report.rejects = rejects.count()
    if report.rejects:
        append_to_table(rejects, rejects_table, root)
    return report


def ingest_all_games(spark: SparkSession, responses: DataFrame, game_docs: DataFrame, table: str,
                     rejects_table: str, root: str, batch_size: int = ingest.BATCH_SIZE,
                     keys: DataFrame | None = None) -> LoadReport:
    """Full ingest of every listed game (a plain append: running it twice lands games twice;
    ``dedupe_play_by_play`` repairs that, ``backfill_missing_games`` avoids it).  ``keys`` is
    the optional narrow read of the documents' key columns."""
    return land_in_batches(spark, ingest.listed_games(responses), game_docs, table,
                           rejects_table, root, batch_size, keys)


def resume_ingest(spark: SparkSession, responses: DataFrame, game_docs: DataFrame, table: str,
                  rejects_table: str, root: str, batch_size: int = ingest.BATCH_SIZE,
                  keys: DataFrame | None = None) -> LoadReport:
    """Land the games above the high-water mark of ``table``, in batches."""
    games = ingest.games_above_mark(responses, _landed(spark, table))
    return land_in_batches(spark, _materialized(spark, games, "resume-games"), game_docs, table,
                           rejects_table, root, batch_size, keys)


def backfill_missing_games(spark: SparkSession, responses: DataFrame, game_docs: DataFrame,
                           table: str, rejects_table: str, root: str,
                           keys: DataFrame | None = None) -> LoadReport:
    """Land every listed game without any landed action, in one commit; nothing happens when
    no game is missing, so a second run adds nothing."""
    games = _materialized(spark, ingest.missing_games(responses, _landed(spark, table)), "backfill-games")
    report = LoadReport()
    actions = ingest.actions_for_games(games, game_docs, keys).select(*ACTION_COLUMNS)
    staged_at = new_run_folder(spark, "backfill")
    actions.write.parquet(staged_at)
    staged = spark.read.schema(actions.schema).parquet(staged_at)
    report.rows = staged.count()
    if report.rows:
        append_to_table(staged, table, root, cluster_by=["game_id"])
        report.committed_batches.append(0)
    remove_run_folder(spark, staged_at)
    rejects = ingest.unfetched_games(games, game_docs if keys is None else keys) \
        .withColumn("reason", F.lit("no successful fetch")).withColumn("recorded_at", F.current_timestamp())
    report.rejects = rejects.count()
    if report.rejects:
        append_to_table(rejects, rejects_table, root)
    return report


def _materialized(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write a small intermediate result to the shared folder and read it back, so that later
    writes to the table it was computed from cannot change it."""
    folder = new_run_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def load_game_logs(responses: DataFrame, table: str, rejects_table: str, root: str) -> LoadReport:
    """Rebuild the game-log table and replace it whole once complete; each failed request goes to
    ``rejects_table`` once, however often the table is rebuilt.  If the rebuild fails the previous
    table stays."""
    loaded = ingest.load_game_logs(responses)
    location = replace_table(loaded, table, root)
    report = LoadReport(rows=responses.sparkSession.read.parquet(location).count())
    rejects = ingest.game_log_rejects(responses)
    report.rejects = rejects.count()
    if report.rejects:
        merge_into_table(rejects, rejects_table, root, ["response_id"], ["fetched_at"])
    return report


def upsert_game_logs(responses: DataFrame, table: str, root: str) -> None:
    """Merge landed responses into the current game-log table by (game_id, team_id)."""
    merge_into_table(ingest.upsert_game_logs(responses), table, root,
                     ["game_id", "team_id"], ["fetched_at"])


def upsert_player_profiles(profiles: DataFrame, table: str, root: str) -> None:
    """Merge usable profile fetches into the current profile table by person_id."""
    merge_into_table(ingest.upsert_player_profiles(profiles), table, root, ["person_id"], ["fetched_at"])


def build_dim_team(responses: DataFrame, team_details: DataFrame, table: str, rejects_table: str,
                   root: str) -> LoadReport:
    """Replace the team dimension; teams without a usable details fetch go to rejects."""
    replace_table(ingest.build_dim_team(responses, team_details), table, root)
    rejects = ingest.teams_without_details(responses, team_details) \
        .withColumn("recorded_at", F.current_timestamp())
    report = LoadReport(rejects=rejects.count())
    if report.rejects:
        append_to_table(rejects, rejects_table, root)
    return report


def build_dim_action_and_fact(actions: DataFrame, dim_table: str, fact_table: str, root: str) -> None:
    """Replace the action dimension and, always together with it, the fact table keyed by it.
    Both are written before either table is switched, so a failure leaves both as they were."""
    spark = actions.sparkSession
    dim_at = stage_table(model.build_dim_action(actions), dim_table, root)
    fact_at = stage_table(model.build_fact(actions, spark.read.parquet(dim_at)), fact_table, root)
    switch_table(spark, dim_table, dim_at)
    switch_table(spark, fact_table, fact_at)


def build_dim_players(roster: DataFrame, player_profiles: DataFrame, table: str, root: str) -> None:
    """Replace the player dimension."""
    replace_table(ingest.build_dim_players(roster, player_profiles), table, root)


def dedupe_play_by_play(spark: SparkSession, table: str, root: str) -> int:
    """Rewrite the landed actions with one copy of each whole row; the table is switched to the
    de-duplicated copy only after it is complete.  Returns the rows kept."""
    location = replace_table(ingest.dedupe_play_by_play(spark.table(table)), table, root)
    return spark.read.parquet(location).count()


def quarantine_actions(spark: SparkSession, table: str, quarantine_table: str, root: str) -> DataFrame:
    """Append rows that cannot enter the fact table (with their reason) to ``quarantine_table``
    and return the remaining clean rows, unchanged."""
    landed = spark.table(table)
    append_to_table(ingest.quarantine_actions(landed).withColumn("recorded_at", F.current_timestamp()),
                    quarantine_table, root)
    return ingest.clean_actions(landed)


def write_fetch_rejects(game_docs: DataFrame, player_profiles: DataFrame, team_details: DataFrame,
                        table: str, root: str) -> None:
    """Replace the fetch-rejects table with every failed fetch and whether it recovered."""
    replace_table(ingest.fetch_rejects(game_docs, player_profiles, team_details), table, root)


def turnovers_by_season(actions: DataFrame, responses: DataFrame, table: str, root: str) -> None:
    """Replace the season-turnover table."""
    replace_table(turnovers.turnovers_by_season(actions, responses), table, root)


def turnovers_by_season_per_team_row(actions: DataFrame, game_logs: DataFrame, table: str, root: str) -> None:
    """Replace the season-turnover table that counts each turnover once per game-log row."""
    replace_table(turnovers.turnovers_by_season_per_team_row(actions, game_logs), table, root)


@dataclass
class WarehouseNames:
    """Catalog names of the warehouse tables; ``prefix`` is prepended to each (a database
    such as ``"stats."`` or a table prefix)."""
    prefix: str = ""

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return f"{self.prefix}{name}"


def refresh_warehouse(spark: SparkSession, responses: DataFrame, game_docs: DataFrame,
                      team_details: DataFrame, player_profiles: DataFrame, root: str,
                      names: WarehouseNames | None = None, keys: DataFrame | None = None,
                      roster: DataFrame | None = None) -> dict:
    """Bring every warehouse table up to date from the landed feed, in dependency order:
    game logs (rebuilt), landed actions (back-filled), player profiles (merged), team
    dimension, player dimension (with a ``roster``), action dimension and fact (rebuilt together),
    season turnovers in both countings and fetch rejects.  Returns what each step wrote."""
    n = names or WarehouseNames()
    report = {"game_logs": load_game_logs(responses, n.game_logs, n.game_log_rejects, root)}
    report["play_by_play"] = backfill_missing_games(spark, responses, game_docs, n.play_by_play,
                                                    n.ingest_rejects, root, keys)
    upsert_player_profiles(player_profiles, n.player_profiles, root)
    report["dim_team"] = build_dim_team(responses, team_details, n.dim_team, n.team_rejects, root)
    if roster is not None:
        build_dim_players(roster, player_profiles, n.dim_players, root)
    landed = spark.table(n.play_by_play)
    build_dim_action_and_fact(landed, n.dim_action, n.fact_play_by_play, root)
    turnovers_by_season(landed, responses, n.turnovers_by_season, root)
    turnovers_by_season_per_team_row(landed, spark.table(n.game_logs), n.turnovers_by_season_per_team_row, root)
    write_fetch_rejects(game_docs, player_profiles, team_details, n.fetch_rejects, root)
    return report


REJECTS = ("GameLogRejects", "FetchRejects")


def stage_warehouse(spark: SparkSession, responses: DataFrame, game_docs: DataFrame, roster: DataFrame,
                    player_profiles: DataFrame, team_details: DataFrame, root: str,
                    keys: DataFrame | None = None, prefix: str = "") -> dict[str, str]:
    """Write every warehouse table anew from the landed responses, in order of dependence and using
    nothing that earlier runs left.  Returns each table's new data folder; no reader sees it yet."""
    written: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        written[name] = stage_table(df, prefix + name, root)
        return spark.read.schema(df.schema).parquet(written[name])

    write("GameLogs", ingest.load_game_logs(responses))
    actions = write("PlayByPlay", ingest.ingest_all_games(responses, game_docs, keys))
    write("dim_team", ingest.build_dim_team(responses, team_details))
    write("dim_players", ingest.build_dim_players(roster, player_profiles))
    write("dim_clock", model.build_dim_clock(spark))
    dim_action = write("dim_action", model.build_dim_action(actions))
    write("fact_playByPlay", model.build_fact(actions, dim_action))
    write("YOY_TO", turnovers.turnovers_by_season(actions, responses))
    write("GameLogRejects", ingest.game_log_rejects(responses))
    write("FetchRejects", ingest.fetch_rejects(game_docs if keys is None else keys, player_profiles, team_details))
    return written


def rebuild_warehouse(spark: SparkSession, responses: DataFrame, game_docs: DataFrame, roster: DataFrame,
                      player_profiles: DataFrame, team_details: DataFrame, root: str,
                      keys: DataFrame | None = None, prefix: str = "") -> DataFrame:
    """Build every warehouse table anew and return (table_name, row_count).

    The tables are complete before any is shown, so a failed build leaves the previous warehouse as it
    was.  They appear together as release ``current`` under ``root``; the catalog's tables, which can
    only change one by one, follow.  Failed requests and fetches go to the tables in REJECTS.
    """
    written = stage_warehouse(spark, responses, game_docs, roster, player_profiles, team_details, root, keys, prefix)
    Releases(spark, root).publish("current", written)
    for name, location in written.items():
        switch_table(spark, prefix + name, location)
    counts = [(name, spark.table(prefix + name).count()) for name in written if name not in REJECTS]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def week_of(moment: Column) -> Column:
    """Monday 00:00 UTC of a moment's week, whatever the session's time zone."""
    day = F.floor(F.unix_seconds(moment) / 86400)
    return F.timestamp_seconds((day - F.pmod(day + 3, F.lit(7))) * 86400)  # day 0 was a Thursday


def publish_weekly_releases(spark: SparkSession, responses: DataFrame, game_docs: DataFrame, roster: DataFrame,
                            player_profiles: DataFrame, team_details: DataFrame, root: str,
                            keys: DataFrame | None = None) -> DataFrame:
    """Publish the warehouse as it stood after each week in which anything was fetched.

    Every release has its week's Monday as its label and holds the tables built from what was fetched
    before the week's end.  What is fetched later cannot change it, so published weeks are not built
    again, except for the newest, which may have been published before it was over.  Returns
    (week_start, table_name, row_count).
    """
    releases = Releases(spark, root)
    moments = [df.select("fetched_at") for df in (responses, game_docs if keys is None else keys,
                                                  player_profiles, team_details)]
    weeks = reduce(DataFrame.union, moments).select(week_of(F.col("fetched_at")).alias("week")).distinct() \
        .select("week", F.unix_seconds("week").alias("start")).orderBy("start").collect()
    label = {row.start: datetime.fromtimestamp(row.start, UTC).date().isoformat() for row in weeks}
    published = releases.labels()
    for row in weeks:
        if label[row.start] in published[:-1]:
            continue

        def before(df: DataFrame, end: int = row.start + 7 * 86400) -> DataFrame:
            return df.where(F.col("fetched_at") < F.timestamp_seconds(F.lit(end)))

        releases.publish(label[row.start], stage_warehouse(
            spark, before(responses), before(game_docs), roster, before(player_profiles), before(team_details),
            root, keys if keys is None else before(keys)))
    counts = [(row.week, name, releases.read(name, label[row.start]).count())
              for row in weeks for name in releases.locations(label[row.start]) if name not in REJECTS]
    return spark.createDataFrame(counts, "week_start timestamp, table_name string, row_count bigint")


def sync_play_by_play(spark: SparkSession, responses: DataFrame, game_docs: DataFrame, table: str,
                      rejects_table: str, root: str, keys: DataFrame | None = None) -> DataFrame:
    """Replace the landed actions of every game that differs from its fetched document, and return what
    changed per game.  The table is switched once its new content is complete, so no game is ever half
    replaced; listed games without a successful fetch go to ``rejects_table``."""
    landed = _landed(spark, table)
    changes = _materialized(spark, ingest.sync_play_by_play(responses, game_docs, landed, keys), "sync")
    if not changes.isEmpty():
        kept = landed.select(*ACTION_COLUMNS).join(changes, "game_id", "left_anti")
        fresh = ingest.trusted_actions(responses, game_docs, keys).join(changes, "game_id", "left_semi")
        rebuild_table([kept, fresh.select(*ACTION_COLUMNS)], table, root)
    rejects = ingest.unfetched_games(ingest.listed_games(responses), game_docs if keys is None else keys) \
        .withColumn("reason", F.lit("no successful fetch")).withColumn("recorded_at", F.current_timestamp())
    merge_into_table(rejects, rejects_table, root, ["game_id"], ["recorded_at"])
    return changes


def add_profile_fetches(profiles: DataFrame, fetches_table: str, history_table: str, root: str) -> None:
    """Add profile fetches to the stored ones and bring the history of profiles up to date, closing the
    versions they replace.  Fetches may arrive in any order, and more than once."""
    merge_into_table(decode_player_profiles(profiles), fetches_table, root, ["person_id", "fetched_at"], [])
    replace_table(ingest.profile_versions(profiles.sparkSession.table(fetches_table)), history_table, root)


def build_possessions(actions: DataFrame, table: str, root: str) -> None:
    """Replace the possession table."""
    replace_table(games.build_possessions(actions), table, root)
