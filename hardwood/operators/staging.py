"""Staging: rename, type and clean landed feed rows.

Both stagings are narrow transformations (no shuffle): a chain of filters and
projections that Catalyst fuses into one code-generated stage and whose
filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hardwood import schemas
from hardwood.functions.plays import (
    hundredths_left,
    minutes_left,
    repaired_action_type,
    seconds_left,
)
from hardwood.functions.seasons import STAGED_GAMELOG_CODES, season_code
from hardwood.operators.ingest import LANDED_GAMELOGS_CTES, LANDED_PLAYS_CTES


def competitive_games(landed: DataFrame, codes=STAGED_GAMELOG_CODES) -> DataFrame:
    """Regular season, playoff and play-in rows, tested on the feed's own code.

    Applied before renaming: the season label ``2024-25`` also starts with 2.
    """
    return landed.where(season_code("season_id").isin(*codes))


def high_water_filter(df: DataFrame, mark, column: str = "game_date") -> DataFrame:
    """Rows on or after the mark; no mark means a full load."""
    if mark is None:
        return df
    return df.where(F.col(column) >= F.lit(str(mark)))


def stage_gamelogs(landed: DataFrame, mark=None) -> DataFrame:
    """Landed gamelog rows -> staged gamelogs (29 columns).

    The feed code is kept as ``orig_season_id``; ``season_id`` becomes the
    season label and ``season_type`` the routed type, both from the folders.
    The mark is compared with the date folder, so older folders are not read.
    """
    kept = high_water_filter(competitive_games(landed), mark, "partition_2")
    renamed = {
        "orig_season_id": F.col("season_id"),
        "season_id": F.col("partition_0").cast("string"),
        "season_type": F.col("partition_1").cast("string"),
        "game_date": F.col("game_date").cast("date"),
    }
    cols = [
        renamed[c].alias(c) if c in renamed else F.col(c)
        for c in schemas.STG_GAMELOGS_COLUMNS
    ]
    return kept.select(*cols)


def stage_plays(landed: DataFrame, mark=None, also: tuple[str, ...] = ()) -> DataFrame:
    """Landed play rows -> staged plays (26 columns).

    Splits the clock into minutes, seconds and hundredths (the last keeps its
    historical name ``miliseconds_left``), repairs blank block and steal types
    and keeps '' distinct from NULL.  ``also`` names further columns to keep as they are.
    """
    kept = high_water_filter(landed, mark, "partition_2")
    return kept.select(
        F.col("gameid").alias("game_id"),
        F.col("partition_2").cast("date").alias("game_date"),
        F.col("actionnumber").alias("action_number"),
        minutes_left("clock").alias("minutes_left"),
        seconds_left("clock").alias("seconds_left"),
        hundredths_left("clock").alias("miliseconds_left"),
        F.col("period").alias("quarter"),
        F.col("teamid").alias("team_id"),
        F.col("teamtricode").alias("team_tricode"),
        F.col("personid").alias("player_id"),
        F.col("playernamei").alias("player_name_shortened"),
        "xlegacy",
        "ylegacy",
        F.col("shotdistance").alias("shot_distance"),
        F.col("shotresult").alias("shot_result"),
        F.col("isfieldgoal").alias("is_fg"),
        F.col("scorehome").alias("score_home"),
        F.col("scoreaway").alias("score_away"),
        "location",
        "description",
        repaired_action_type("actiontype", "description").alias("action_type"),
        "subtype",
        F.col("shotvalue").alias("shot_value"),
        F.col("actionid").alias("action_id"),
        F.col("partition_0").alias("season_id"),
        F.col("partition_1").alias("season_type"),
        *also,
    )


# Expected results as independent DuckDB SQL (over views game_feed and play_feed) for staging.

STG_GAMELOGS_CTE = """stg_gamelogs AS (
    SELECT team_id, season_id AS orig_season_id, game_id, team_abbreviation, team_name,
        matchup, wl, "min", pts, fgm, fga, fg_pct, fg3m, fg3a, ftm, fta, ft_pct, oreb, dreb,
        reb, ast, stl, blk, tov, pf, plus_minus, partition_0 AS season_id,
        partition_1 AS season_type, CAST(game_date AS DATE) AS game_date
    FROM landed_gamelogs
    WHERE substr(season_id, 1, 1) IN ('2', '4', '5'))"""

STAGED_GAMELOGS_CTES = LANDED_GAMELOGS_CTES + ",\n" + STG_GAMELOGS_CTE

STAGED_PLAYS_CTES = LANDED_PLAYS_CTES + """,
stg_plays AS (
    SELECT gameid AS game_id, CAST(partition_2 AS DATE) AS game_date,
        actionnumber AS action_number,
        CAST(substr(clock, 3, 2) AS INTEGER) AS minutes_left,
        CAST(substr(clock, 6, 2) AS INTEGER) AS seconds_left,
        CAST(substr(clock, 9, 2) AS INTEGER) AS miliseconds_left,
        period AS quarter, teamid AS team_id, teamtricode AS team_tricode,
        personid AS player_id, playernamei AS player_name_shortened, xlegacy, ylegacy,
        shotdistance AS shot_distance, shotresult AS shot_result, isfieldgoal AS is_fg,
        scorehome AS score_home, scoreaway AS score_away, location, description,
        CASE WHEN actiontype = '' THEN
            CASE WHEN description LIKE '%BLOCK%' OR description LIKE '%Block%'
                      OR description LIKE '%BLK%' THEN 'Block'
                 WHEN description LIKE '%STEAL%' OR description LIKE '%Steal%'
                      OR description LIKE '%STL%' THEN 'Steal'
                 ELSE '' END
            ELSE actiontype END AS action_type,
        subtype, shotvalue AS shot_value, actionid AS action_id,
        partition_0 AS season_id, partition_1 AS season_type
    FROM landed_plays)"""

STG_GAMELOGS_SQL = "WITH " + STAGED_GAMELOGS_CTES + "\nSELECT * FROM stg_gamelogs"
STG_PLAYS_SQL = "WITH " + STAGED_PLAYS_CTES + "\nSELECT * FROM stg_plays"

# Both staged tables, for queries that compare gamelogs with plays.
STAGED_BOTH_CTES = STAGED_PLAYS_CTES + ",\n" + STG_GAMELOGS_CTE

HIGH_WATER_MARK_SQL = "WITH " + STAGED_GAMELOGS_CTES + """
SELECT max(game_date) AS max_game_date FROM stg_gamelogs"""
