"""Play-level expressions: clock parts, repaired action types, points, elapsed time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Description fragments (case-sensitive) that mark a blank action type as a block or a steal.
BLOCK_MARKERS = ("BLOCK", "Block", "BLK")
STEAL_MARKERS = ("STEAL", "Steal", "STL")

REGULATION_PERIOD_SECONDS = 720
OVERTIME_PERIOD_SECONDS = 300
REGULATION_SECONDS = 4 * REGULATION_PERIOD_SECONDS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_part(clock: Column | str, start: int) -> Column:
    """Two clock characters from ``start`` (1-based) as an integer.

    ``PT11M43.50S`` gives 11 at 3, 43 at 6 and 50 at 9.  A NULL clock gives
    NULL; a malformed clock fails the cast, as a broken feed should.
    """
    return F.substring(_col(clock), start, 2).cast("int")


def minutes_left(clock: Column | str) -> Column:
    return clock_part(clock, 3)


def seconds_left(clock: Column | str) -> Column:
    return clock_part(clock, 6)


def hundredths_left(clock: Column | str) -> Column:
    return clock_part(clock, 9)


def _contains_any(text: Column, needles: tuple[str, ...]) -> Column:
    cond = text.contains(needles[0])
    for n in needles[1:]:
        cond = cond | text.contains(n)
    return cond


def repaired_action_type(action_type: Column | str, description: Column | str) -> Column:
    """Blocks and steals arrive with a blank type; recover them from the text.

    Only a blank ('') type is repaired; NULL and other types pass through.
    """
    t, d = _col(action_type), _col(description)
    return F.when(
        t == "",
        F.when(_contains_any(d, BLOCK_MARKERS), F.lit("Block"))
        .when(_contains_any(d, STEAL_MARKERS), F.lit("Steal"))
        .otherwise(F.lit("")),
    ).otherwise(t)


def is_made_free_throw(action_type: Column | str, description: Column | str) -> Column:
    """A free throw whose text lacks ``MISS`` (case-sensitive) scored a point."""
    return (_col(action_type) == "Free Throw") & ~_col(description).contains("MISS")


def play_points(
    action_type: Column | str, description: Column | str, shot_value: Column | str
) -> Column:
    """Points a play scored: shot value of a made shot, 1 for a made free throw."""
    t = _col(action_type)
    return (
        F.when(t == "Made Shot", _col(shot_value))
        .when(is_made_free_throw(t, description), F.lit(1))
        .otherwise(F.lit(0))
        .cast("long")
    )


def score_value(score: Column | str) -> Column:
    """Running score text as an integer; NULL for '' or NULL."""
    s = _col(score)
    return F.when(s != "", s.cast("int"))


def is_scored_row(score_home: Column | str, score_away: Column | str) -> Column:
    """Both running scores are shown on the row."""
    h, a = _col(score_home), _col(score_away)
    return h.isNotNull() & (h != "") & a.isNotNull() & (a != "")


def elapsed_seconds(
    quarter: Column | str,
    minutes: Column | str,
    seconds: Column | str,
    hundredths: Column | str,
) -> Column:
    """Seconds of play elapsed at a row: 12-minute quarters, 5-minute overtimes."""
    q = _col(quarter)
    left = _col(minutes) * 60 + _col(seconds) + _col(hundredths) / 100.0
    regulation = (q - 1) * REGULATION_PERIOD_SECONDS + REGULATION_PERIOD_SECONDS - left
    overtime = (
        REGULATION_SECONDS
        + (q - 5) * OVERTIME_PERIOD_SECONDS
        + OVERTIME_PERIOD_SECONDS
        - left
    )
    return F.when(q <= 4, regulation).otherwise(overtime)
