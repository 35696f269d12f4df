"""Decoding landed fetches.

A fetch is one request to the statistics feed, landed as a row with its key, the time it was
fetched, an error text (set when the request failed) and the payload.  Every decoder works by key
name with an explicit schema, so reordered or extra keys do not shift values, and integer-looking
fields are read as text first and converted with ``try_cast`` so that stray text becomes null
instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.columns import snake_case
from courtside.sources.tables import ACTION_FIELDS

# Team-detail record fields, in payload order, with their warehouse names.
TEAM_DETAIL_FIELDS = (
    ("TEAM_ID", "team_id"), ("ABBREVIATION", "abbreviation"), ("NICKNAME", "nickname"),
    ("YEARFOUNDED", "year_founded"), ("CITY", "city"), ("ARENA", "arena"),
    ("ARENACAPACITY", "arena_capacity"), ("OWNER", "owner"), ("GENERALMANAGER", "general_manager"),
    ("HEADCOACH", "head_coach"), ("DLEAGUEAFFILIATION", "d_league_affiliation"),
)
TEAM_DETAIL_INTS = ("team_id", "year_founded")

# All fields of a player profile besides PERSON_ID, as the payload spells and orders them.
FULL_PROFILE_KEYS = (
    "FIRST_NAME", "LAST_NAME", "DISPLAY_FIRST_LAST", "DISPLAY_LAST_COMMA_FIRST", "DISPLAY_FI_LAST",
    "PLAYER_SLUG", "BIRTHDATE", "SCHOOL", "COUNTRY", "LAST_AFFILIATION", "HEIGHT", "WEIGHT",
    "SEASON_EXP", "JERSEY", "POSITION", "ROSTERSTATUS", "TEAM_ID", "TEAM_NAME", "TEAM_ABBREVIATION",
    "TEAM_CODE", "TEAM_CITY", "PLAYERCODE", "FROM_YEAR", "TO_YEAR", "DLEAGUE_FLAG", "NBA_FLAG",
    "GAMES_PLAYED_FLAG", "DRAFT_YEAR", "DRAFT_ROUND", "DRAFT_NUMBER",
)
INTEGER_PROFILE_KEYS = ("WEIGHT", "SEASON_EXP", "TEAM_ID", "FROM_YEAR", "TO_YEAR")
FULL_PROFILE_FIELDS = tuple((k, k.lower(), k in INTEGER_PROFILE_KEYS) for k in FULL_PROFILE_KEYS)

# Player-profile fields kept in the current profile table: (payload key, name, integer?).
PROFILE_FIELDS = (
    ("FIRST_NAME", "first_name", False), ("LAST_NAME", "last_name", False),
    ("BIRTHDATE", "birthdate", False), ("HEIGHT", "height", False), ("WEIGHT", "weight", True),
    ("POSITION", "position", False), ("TEAM_ID", "team_id", True), ("FROM_YEAR", "from_year", True),
    ("TO_YEAR", "to_year", True), ("DRAFT_YEAR", "draft_year", False),
)


def loose_int(text: Column) -> Column:
    """Integer from numeric text or a JSON number (read as text); anything else is null."""
    return F.trim(text).try_cast("double").try_cast("int")


def game_document_schema(action_types: dict[str, T.DataType] | None = None) -> T.StructType:
    """Schema of a game document, ``{"game": {"gameId": ..., "actions": [...]}}``.  Action
    fields are decoded by name; integer fields are bigint, the rest text, and callers can
    override or extend the types."""
    ints = {"actionNumber", "period", "teamId", "personId", "xLegacy", "yLegacy", "shotDistance",
            "isFieldGoal", "pointsTotal", "videoAvailable", "shotValue", "actionId"}
    types = {f: (T.LongType() if f in ints else T.StringType()) for f in ACTION_FIELDS}
    types.update(action_types or {})
    action = T.StructType([T.StructField(f, t) for f, t in types.items()])
    game = T.StructType([T.StructField("gameId", T.StringType()),
                         T.StructField("actions", T.ArrayType(action))])
    return T.StructType([T.StructField("game", game)])


def decode_game(payload: Column) -> Column:
    """The ``game`` struct of a game document delivered as JSON text (null when unreadable)."""
    return F.from_json(payload, game_document_schema())["game"]


def winning_game_fetches(game_docs: DataFrame) -> DataFrame:
    """(request_game_id, fetch_id) of each requested game's latest successful fetch (error null,
    document present; latest ``fetched_at``, ties to the larger ``fetch_id``)."""
    ok = game_docs.where(F.col("error").isNull() & F.col("game").isNotNull())
    return ok.groupBy("request_game_id").agg(
        F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))


def keep_fetches(game_docs: DataFrame, winners: DataFrame, most: int = 2_000_000) -> DataFrame:
    """The documents whose ``fetch_id`` is in ``winners``.

    Up to ``most`` ids (numbers of 8 bytes) are sent to the documents, which then stay where they are.
    A longer list meets them in a hash join, so the documents are never sorted.
    """
    ids = winners.select("fetch_id")
    few = ids.count() <= most  # reads key columns only
    return game_docs.join(F.broadcast(ids) if few else ids.hint("shuffle_hash"), "fetch_id", "left_semi")


def latest_successful_game_fetches(game_docs: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """For each requested game id, the row of its latest successful fetch.

    The winner is chosen on the key columns and the documents are then kept by a semi join on
    ``fetch_id`` (unique per fetch), so the heavy nested payloads are never sorted or
    aggregated.  ``keys`` is an optional narrow read of the same table (see
    ``read_game_doc_keys``); with it the choice does not read the nested actions at all.
    """
    winners = winning_game_fetches(game_docs if keys is None else keys)
    return keep_fetches(game_docs, winners)


def flatten_actions(fetches: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``game.actions``, stamped with the document's own ``game.gameId``
    (not the requested id), fields renamed to snake_case, after any ``keep`` columns of the
    fetch.  No actions means no rows."""
    exploded = fetches.select(*keep, F.col("game.gameId").alias("game_id"), F.inline("game.actions"))
    return exploded.select(*keep, "game_id", *[F.col(f).alias(snake_case(f)) for f in ACTION_FIELDS])


def decode_team_details(team_details: DataFrame) -> DataFrame:
    """Usable team-detail fetches decoded: error null and a JSON array whose first element is an
    object.  Keeps ``team_id`` (the requested key) and ``fetched_at`` beside the record."""
    record = T.StructType([T.StructField(key, T.StringType()) for key, _ in TEAM_DETAIL_FIELDS])
    decoded = team_details.where(F.col("error").isNull()).select(
        F.col("team_id").alias("request_team_id"), "fetched_at",
        F.try_element_at(F.from_json("payload", T.ArrayType(record)), F.lit(1)).alias("rec"))
    usable = decoded.where(F.col("rec").isNotNull())
    fields = []
    for key, name in TEAM_DETAIL_FIELDS:
        value = F.col("rec")[key]
        fields.append((loose_int(value) if name in TEAM_DETAIL_INTS else value).alias(name))
    return usable.select("request_team_id", "fetched_at", *fields)


def decode_player_profiles(profiles: DataFrame,
                           wanted: tuple[tuple[str, str, bool], ...] = PROFILE_FIELDS) -> DataFrame:
    """Usable profile fetches decoded: error null and a non-empty ``CommonPlayerInfo`` list; the
    first record's ``wanted`` fields by key name."""
    record = T.StructType([T.StructField(key, T.StringType()) for key, _, _ in wanted])
    document = T.StructType([T.StructField("CommonPlayerInfo", T.ArrayType(record))])
    decoded = profiles.where(F.col("error").isNull()).select(
        "person_id", "fetched_at",
        F.try_element_at(F.from_json("payload", document)["CommonPlayerInfo"], F.lit(1)).alias("rec"))
    usable = decoded.where(F.col("rec").isNotNull())
    fields = []
    for key, name, is_int in wanted:
        value = F.col("rec")[key]
        fields.append((loose_int(value) if is_int else value).alias(name))
    return usable.select("person_id", "fetched_at", *fields)
