"""Scalar column expressions of the basketball domain."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_CAMEL_BOUNDARY = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


def snake_case(name: str) -> str:
    """Feed spelling to warehouse spelling: ``playerNameI`` -> ``player_name_i``,
    ``SEASON_YEAR`` -> ``season_year``, ``FG3M`` -> ``fg3m``."""
    if name.isupper() or "_" in name:
        return name.lower()
    return _CAMEL_BOUNDARY.sub("_", name).lower()


def season_label(start_year: Column) -> Column:
    """Season label from its start year: 2008 gives ``2008-09`` and 1999 gives ``1999-00``."""
    year = start_year.cast("int")
    return F.when(year.isNotNull(), F.format_string("%d-%02d", year, F.pmod(year + F.lit(1), F.lit(100))))


def season_start_year(game_id: Column) -> Column:
    """Start year of a game's season: 2000 plus characters 4-5 of the game id
    (``0021900007`` belongs to the season starting in 2019)."""
    return F.lit(2000) + F.substring(game_id, 4, 2).try_cast("int")


def season_year_of_game(game_id: Column) -> Column:
    """Season label of a game, read from its id: ``0021900007`` gives ``2019-20``."""
    return season_label(season_start_year(game_id))


def score_value(text: Column) -> Column:
    """Running score text as an integer; empty or malformed text gives null."""
    return F.trim(text).try_cast("bigint")


def action_points(action_type: Column, shot_result: Column, shot_value: Column) -> Column:
    """Points an action scores: the shot value of a made field goal, one for a made free throw."""
    return (F.when(action_type == "Made Shot", F.coalesce(shot_value, F.lit(0)))
            .when((action_type == "Free Throw") & (shot_result == "Made"), F.lit(1))
            .otherwise(F.lit(0))).cast("bigint")


def clock_seconds_left(clock: Column) -> Column:
    """Seconds left in the period from a clock such as ``PT04M38.50S`` (minutes*60 + seconds)."""
    pattern = r"^PT(\d+)M(\d+(?:\.\d+)?)S$"
    minutes = F.regexp_extract(clock, pattern, 1)
    seconds = F.regexp_extract(clock, pattern, 2)
    return F.when(minutes != "", minutes.cast("double") * 60 + seconds.cast("double"))


def tenths_played(period: Column, clock: Column) -> Column:
    """Tenths of a second played since tip-off: 12-minute periods, then 5-minute overtimes."""
    end = F.when(period <= 4, period * 7200).otherwise(28800 + (period - 4) * 3000)
    return (end - F.round(clock_seconds_left(clock) * 10)).cast("bigint")


def clock_key(minute: Column, second: Column, tenth: Column, legacy: bool = False) -> Column:
    """Clock text of the clock dimension, ``PT{mm}M{ss}.{t}0S``.

    ``legacy=True`` reproduces the legacy key builder, which pads the seconds only when the
    *minute* is below ten, giving keys such as ``PT05M030.00S`` and ``PT11M5.00S``.
    """
    if not legacy:
        return F.format_string("PT%02dM%02d.%d0S", minute, second, tenth)
    minute_text = F.lpad(minute.cast("string"), 2, "0")
    second_text = F.when(minute < 10, F.concat(F.lit("0"), second.cast("string"))) \
        .otherwise(second.cast("string"))
    return F.concat(F.lit("PT"), minute_text, F.lit("M"), second_text, F.lit("."),
                    tenth.cast("string"), F.lit("0S"))


def rate(part: Column, whole: Column) -> Column:
    """``part / whole`` as a double; null instead of an error when ``whole`` is 0."""
    return F.try_divide(part.cast("double"), whole.cast("double"))
