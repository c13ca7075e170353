"""Season, calendar and routing expressions.

All are Column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REGULAR_SEASON = "regular_season"
POST_SEASON = "post_season"

# Feed game-kind digits routed to each season type when landing raw data.
REGULAR_SEASON_CODES = ("2", "6")
POST_SEASON_CODES = ("4", "5")
# The weekly catch-up load skips play-in games (kind 5).
WEEKLY_POST_SEASON_CODES = ("4",)
# Kinds kept when staging gamelogs: regular season, playoff, play-in.
STAGED_GAMELOG_CODES = ("2", "4", "5")
# Kinds a feed season id may legally start with.
VALID_SEASON_CODES = ("1", "2", "3", "4", "5", "6")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_start_year(date: Column | str) -> Column:
    """October or later starts that year's season; earlier months the one before."""
    d = _col(date)
    return F.when(F.month(d) >= 10, F.year(d)).otherwise(F.year(d) - 1)


def season_label(date: Column | str) -> Column:
    """Season label ``YYYY-YY`` of a date, e.g. 2024-09-30 -> ``2023-24``."""
    start = season_start_year(date)
    return F.concat(
        start.cast("string"),
        F.lit("-"),
        F.lpad(((start + 1) % 100).cast("string"), 2, "0"),
    )


def season_code(season_id: Column | str) -> Column:
    """Game-kind digit: the first character of the feed season id ('' stays '')."""
    return F.substring(_col(season_id).cast("string"), 1, 1)


def season_type_for_code(
    code: Column | str,
    regular_codes: tuple[str, ...] = REGULAR_SEASON_CODES,
    post_codes: tuple[str, ...] = POST_SEASON_CODES,
) -> Column:
    """Route a game-kind digit to a season type; NULL for kinds not loaded."""
    c = _col(code)
    return F.when(c.isin(*regular_codes), F.lit(REGULAR_SEASON)).when(
        c.isin(*post_codes), F.lit(POST_SEASON)
    )


def previous_game_day(run_date: Column | str) -> Column:
    """A daily run loads the games of the day before its run date."""
    return F.date_sub(F.to_date(_col(run_date)), 1)


def week_dates(start: Column | str) -> Column:
    """Array of the start date and the six days after it."""
    s = F.to_date(_col(start))
    return F.sequence(s, F.date_add(s, 6))


def parse_game_date(text: Column | str) -> Column:
    """``YYYY-MM-DD`` text to a date, NULL when the text has another shape."""
    t = _col(text)
    return F.when(
        t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd")
    )
