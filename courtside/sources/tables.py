"""Reading the raw feed tables.

Each table is a Parquet dataset named after the table inside one folder.  Readers return plain
lazy DataFrames, so projections and filters written later still reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.functions.columns import snake_case

FEED_TABLES = ("team_game_logs", "game_docs", "play_by_play", "roster", "player_profiles",
               "team_details", "game_rotations")

# Action fields of a game document, in feed order; a landed action row is gameId plus these.
ACTION_FIELDS = ("actionNumber", "clock", "period", "teamId", "teamTricode", "personId",
                 "playerName", "playerNameI", "xLegacy", "yLegacy", "shotDistance", "shotResult",
                 "isFieldGoal", "scoreHome", "scoreAway", "pointsTotal", "location", "description",
                 "actionType", "subType", "videoAvailable", "shotValue", "actionId")

ACTION_COLUMNS = tuple(["game_id"] + [snake_case(f) for f in ACTION_FIELDS])

# The four descriptive attributes that the action dimension replaces by a key.
ACTION_ATTRIBUTES = ("action_type", "sub_type", "shot_result", "is_field_goal")

# Record columns of a game-log response, in feed order.
GAME_LOG_FIELDS = ("SEASON_YEAR", "TEAM_ID", "TEAM_ABBREVIATION", "TEAM_NAME", "GAME_ID",
                   "GAME_DATE", "MATCHUP", "WL", "MIN", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A",
                   "FTM", "FTA", "OREB", "DREB", "REB", "AST", "TOV", "STL", "BLK", "PF", "PTS",
                   "PLUS_MINUS")


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def stream_source_path(tables_dir: str, name: str) -> str:
    """Path a streaming job reads a table from: a one-name glob, so that a table stored as a
    single Parquet file and one stored as a folder of arriving files are read alike (a file
    stream needs a folder or a glob to list)."""
    return os.path.join(tables_dir, f"{name}.parque[t]")


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by name; catalog names resolve without regard to case."""
    return spark.table(name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw table, columns as the feed spells them."""
    return spark.read.parquet(table_path(tables_dir, name))


def to_snake_case(df: DataFrame) -> DataFrame:
    """Rename every column to its warehouse spelling."""
    return df.select([F.col(c).alias(snake_case(c)) for c in df.columns])


def read_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed actions (``play_by_play``) with snake_case columns, repeated rows included."""
    return to_snake_case(read_table(spark, tables_dir, "play_by_play"))


def read_rotations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells of players on the court (``game_rotations``), repeated rows included."""
    return to_snake_case(read_table(spark, tables_dir, "game_rotations"))


def read_game_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed game-log responses, feed spelling (one row per record or per failed request)."""
    return read_table(spark, tables_dir, "team_game_logs")


def read_game_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_docs")


# Key columns of the game documents; ``game`` keeps only its id so that the nested actions are
# not read, while Parquet's definition levels still tell whether ``game`` itself is null.
GAME_DOC_KEYS_SCHEMA = ("fetch_id bigint, request_game_id string, fetched_at timestamp, "
                        "error string, game struct<gameId: string>")


def read_game_doc_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The game documents' key columns only (a narrow read of the same files)."""
    return spark.read.schema(GAME_DOC_KEYS_SCHEMA).parquet(table_path(tables_dir, "game_docs"))


def read_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return to_snake_case(read_table(spark, tables_dir, "roster"))


def read_player_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "player_profiles")


def read_team_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "team_details")
