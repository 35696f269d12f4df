"""Column expressions shared by the jobs.  All are built-in Spark expressions, so they stay
inside whole-stage code generation."""

from courtside.functions.columns import (
    action_points,
    clock_key,
    clock_seconds_left,
    rate,
    season_label,
    season_start_year,
    season_year_of_game,
    score_value,
    snake_case,
)
