"""Column expressions used across the jobs."""

from hardwood.functions.plays import (
    clock_part,
    elapsed_seconds,
    hundredths_left,
    is_made_free_throw,
    is_scored_row,
    minutes_left,
    play_points,
    repaired_action_type,
    score_value,
    seconds_left,
)
from hardwood.functions.seasons import (
    POST_SEASON,
    REGULAR_SEASON,
    parse_game_date,
    previous_game_day,
    season_code,
    season_label,
    season_start_year,
    season_type_for_code,
    week_dates,
)
from hardwood.functions.timeutil import utc_date

__all__ = [
    "POST_SEASON",
    "REGULAR_SEASON",
    "clock_part",
    "elapsed_seconds",
    "hundredths_left",
    "is_made_free_throw",
    "is_scored_row",
    "minutes_left",
    "parse_game_date",
    "play_points",
    "previous_game_day",
    "repaired_action_type",
    "score_value",
    "season_code",
    "season_label",
    "season_start_year",
    "season_type_for_code",
    "seconds_left",
    "utc_date",
    "week_dates",
]
