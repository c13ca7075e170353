"""Explicit schemas for raw feeds, landed files and staged tables.

Schemas are never inferred: CSV inference turns ``0042`` into ``42`` and
partition inference turns ``001`` into ``1``, which would break game ids.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS, DT = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.TimestampType(),
    T.DateType(),
)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# Box-score values, in feed order.
BOX_SCORE_FIELDS: list[tuple[str, T.DataType]] = [
    ("min", I),
    ("pts", I),
    ("fgm", I),
    ("fga", I),
    ("fg_pct", D),
    ("fg3m", I),
    ("fg3a", I),
    ("fg3_pct", D),
    ("ftm", I),
    ("fta", I),
    ("ft_pct", D),
    ("oreb", I),
    ("dreb", I),
    ("reb", I),
    ("ast", I),
    ("stl", I),
    ("blk", I),
    ("tov", I),
    ("pf", I),
    ("plus_minus", D),
]

# Team box scores as the stats feed returns them (one row per team, game, fetch).
GAME_FEED_FIELDS: list[tuple[str, T.DataType]] = (
    [
        ("season_id", S),
        ("team_id", L),
        ("team_abbreviation", S),
        ("team_name", S),
        ("game_id", S),
        ("game_date", S),
        ("matchup", S),
        ("wl", S),
    ]
    + BOX_SCORE_FIELDS
    + [("league_id", S), ("fetched_at", TS)]
)
GAME_FEED = _struct(GAME_FEED_FIELDS)

# Columns that a landed gamelog file holds: the feed minus league and fetch time.
LANDED_GAMELOG_COLUMNS = [
    n for n, _ in GAME_FEED_FIELDS if n not in ("league_id", "fetched_at")
]
LANDED_GAMELOG = _struct(
    [(n, k) for n, k in GAME_FEED_FIELDS if n in LANDED_GAMELOG_COLUMNS]
)
# How landed CSV files tell NULL from an empty text; both sides need it.
CSV_TEXT = {"nullValue": r"\N"}
GAMELOG_PATH_COLUMNS = ["partition_0", "partition_1", "partition_2"]

# Play-by-play events as the feed returns them (one row per event, game, fetch).
PLAY_FEED_FIELDS: list[tuple[str, T.DataType]] = [
    ("gameid", S),
    ("actionnumber", L),
    ("actionid", L),
    ("clock", S),
    ("period", L),
    ("teamid", L),
    ("teamtricode", S),
    ("personid", L),
    ("playernamei", S),
    ("xlegacy", L),
    ("ylegacy", L),
    ("shotdistance", L),
    ("shotresult", S),
    ("isfieldgoal", L),
    ("scorehome", S),
    ("scoreaway", S),
    ("location", S),
    ("description", S),
    ("actiontype", S),
    ("subtype", S),
    ("shotvalue", L),
    ("fetched_at", TS),
]
PLAY_FEED = _struct(PLAY_FEED_FIELDS)
LANDED_PLAY_COLUMNS = [n for n, _ in PLAY_FEED_FIELDS if n != "fetched_at"]
LANDED_PLAY = _struct([(n, k) for n, k in PLAY_FEED_FIELDS if n != "fetched_at"])
PLAY_PATH_COLUMNS = ["partition_0", "partition_1", "partition_2"]
# Landed plays read back with their folder keys as typed string columns.
LANDED_PLAY_WITH_PATH = _struct(
    [(n, k) for n, k in PLAY_FEED_FIELDS if n != "fetched_at"]
    + [(c, S) for c in PLAY_PATH_COLUMNS]
)

# Players entering and leaving the court (one row per player, change and fetch).
LINEUP_FEED = _struct(
    [
        ("gameid", S),
        ("actionid", L),
        ("teamid", L),
        ("location", S),
        ("personid", L),
        ("change", S),
        ("fetched_at", TS),
    ]
)

TRANSACTIONS = _struct(
    [
        ("user_id", S),
        ("transaction_id", S),
        ("payment_method", S),
        ("payment_amount", I),
    ]
)

# Staged gamelogs: team x game, partitioned by season label, type and date.
STG_GAMELOGS_FIELDS: list[tuple[str, T.DataType]] = (
    [
        ("team_id", L),
        ("orig_season_id", S),
        ("game_id", S),
        ("team_abbreviation", S),
        ("team_name", S),
        ("matchup", S),
        ("wl", S),
    ]
    + [(name, kind) for name, kind in BOX_SCORE_FIELDS if name != "fg3_pct"]
    + [("season_id", S), ("season_type", S), ("game_date", DT)]
)
STG_GAMELOGS = _struct(STG_GAMELOGS_FIELDS)
STG_GAMELOGS_COLUMNS = [n for n, _ in STG_GAMELOGS_FIELDS]

# Staged plays: one row per event of a landed game.
STG_PLAYS_FIELDS: list[tuple[str, T.DataType]] = [
    ("game_id", S),
    ("game_date", DT),
    ("action_number", L),
    ("minutes_left", I),
    ("seconds_left", I),
    ("miliseconds_left", I),
    ("quarter", L),
    ("team_id", L),
    ("team_tricode", S),
    ("player_id", L),
    ("player_name_shortened", S),
    ("xlegacy", L),
    ("ylegacy", L),
    ("shot_distance", L),
    ("shot_result", S),
    ("is_fg", L),
    ("score_home", S),
    ("score_away", S),
    ("location", S),
    ("description", S),
    ("action_type", S),
    ("subtype", S),
    ("shot_value", L),
    ("action_id", L),
    ("season_id", S),
    ("season_type", S),
]
STG_PLAYS = _struct(STG_PLAYS_FIELDS)
STG_PLAYS_COLUMNS = [n for n, _ in STG_PLAYS_FIELDS]

INT_POSSESSIONS_COLUMNS = [
    "game_id",
    "action_number",
    "action_id",
    "home_team_id",
    "away_team_id",
    "team_id",
    "team_tricode",
    "location",
    "action_type",
    "description",
    "is_home_team",
    "is_clutch",
    "is_possession_end",
    "game_date",
    "season_id",
    "season_type",
]

SEASON_OVERVIEW_COLUMNS = [
    "rnk",
    "team_name",
    "team_abbreviation",
    "season_id",
    "season_type",
    "wl_record",
]
