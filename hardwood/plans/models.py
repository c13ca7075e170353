"""Jobs for the core models: staging, possessions and standings.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the raw
``game_feed``, ``play_feed`` and ``transactions`` tables, and returns a
DataFrame.  Jobs whose result is a stored table write it under a fresh
folder of the shared checkpoint root and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hardwood import schemas
from hardwood.functions.seasons import REGULAR_SEASON
from hardwood.operators.ingest import kept_games, land_plays, write_landed_gamelogs
from hardwood.operators.possessions import int_possessions
from hardwood.operators.staging import stage_gamelogs, stage_plays
from hardwood.operators.standings import season_overview, season_overview_lookup
from hardwood.plans import frames
from hardwood.session import fresh_workspace
from hardwood.sinks.tables import (
    high_water_value,
    incremental_append,
    partition_overwrite,
    table_refresh,
)
from hardwood.sources.feeds import play_feed
from hardwood.sources.landed import gamelogs_csv_scan, plays_parquet_scan

STG_GAMELOGS_PARTITIONS = ["season_id", "season_type", "game_date"]
SEASON_PARTITIONS = ["season_id", "season_type"]

STORED_PLAY_COLUMNS = [*frames.FLAG_COLUMNS, "description", "game_date"]

LOOKUP_SEASON = "2024-25"
LOOKUP_SEASON_TYPE = REGULAR_SEASON


def store_stg_gamelogs(spark: SparkSession, landed_root: str, target: str) -> None:
    """Stage landed gamelog CSV into ``target``, replacing the touched dates.

    The mark is the latest staged date; no table (or an empty one) means a
    full load.  Rows on the mark's date are restaged, replacing that date.
    """
    mark = high_water_value(spark, target, "game_date", schemas.STG_GAMELOGS)
    staged = stage_gamelogs(gamelogs_csv_scan(spark, landed_root), mark)
    partition_overwrite(staged, target, STG_GAMELOGS_PARTITIONS)


def store_stg_plays(spark: SparkSession, landed_root: str, target: str) -> None:
    """Stage landed play files into ``target``, appending only new games."""
    staged = stage_plays(plays_parquet_scan(spark, landed_root))
    incremental_append(
        spark, staged, target, SEASON_PARTITIONS, "game_id", schemas.STG_PLAYS, ["game_id"]
    )


def read_stg_gamelogs(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(schemas.STG_GAMELOGS).parquet(target).select(
        *schemas.STG_GAMELOGS_COLUMNS
    )


def read_stg_plays(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(schemas.STG_PLAYS).parquet(target).select(
        *schemas.STG_PLAYS_COLUMNS
    )


def stg_gamelogs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every day's gamelogs as CSV, stage them and store by date partitions."""
    work = fresh_workspace(spark, "stg_gamelogs")
    landed_root, target = f"{work}/raw/gamelogs", f"{work}/silver/stg_gamelogs"
    write_landed_gamelogs(frames.landed_gamelogs(spark, data_dir), landed_root)
    store_stg_gamelogs(spark, landed_root, target)
    return read_stg_gamelogs(spark, target)


def stg_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every kept game's plays, stage them and append new games."""
    work = fresh_workspace(spark, "stg_plays")
    landed_root, target = f"{work}/raw/plays", f"{work}/silver/stg_plays"
    land_plays(play_feed(spark, data_dir), kept_games(frames.current_games(spark, data_dir)), landed_root)
    store_stg_plays(spark, landed_root, target)
    return read_stg_plays(spark, target)


def store_int_possessions(stg_plays: DataFrame, target: str) -> None:
    """Flag staged plays and append the games not yet stored."""
    store_possession_flags(int_possessions(stg_plays), target)


def _int_possessions_schema() -> T.StructType:
    types = dict(schemas.STG_PLAYS_FIELDS)
    fields = []
    for name in schemas.INT_POSSESSIONS_COLUMNS:
        if name in ("home_team_id", "away_team_id"):
            kind = T.LongType()
        elif name.startswith("is_"):
            kind = T.IntegerType()
        else:
            kind = types[name]
        fields.append(T.StructField(name, kind, True))
    return T.StructType(fields)


def store_possession_flags(flags: DataFrame, target: str) -> None:
    """Append the possession flags of games not yet stored, whole games at a time."""
    incremental_append(
        flags.sparkSession,
        flags.select(*schemas.INT_POSSESSIONS_COLUMNS),
        target,
        SEASON_PARTITIONS,
        "game_id",
        _int_possessions_schema(),
        in_order=True,
    )


def read_int_possessions(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(_int_possessions_schema()).parquet(target).select(
        *schemas.INT_POSSESSIONS_COLUMNS
    )


def int_possessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possession flags of every staged play, stored by season and type.

    Games already stored are skipped, so a rerun appends nothing.
    """
    target = f"{fresh_workspace(spark, 'int_possessions')}/silver/int_possessions"
    store_possession_flags(frames.flagged_plays(spark, data_dir, STORED_PLAY_COLUMNS), target)
    return read_int_possessions(spark, target)


STANDINGS_SCHEMA = (
    "rnk int, team_name string, team_abbreviation string, season_id string, "
    "season_type string, wl_record string"
)


def fct_season_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season standings from the staged gamelogs; the stored table is rebuilt in full."""
    target = f"{fresh_workspace(spark, 'fct_season_overview')}/gold/fct_season_overview"
    refresh_season_overview(frames.staged_gamelogs(spark, data_dir), target)
    return spark.read.schema(STANDINGS_SCHEMA).parquet(target).orderBy(
        "season_id", "rnk", "season_type"
    )


def refresh_season_overview(stg_gamelogs: DataFrame, target: str) -> None:
    """Rebuild the stored standings table in full."""
    table_refresh(season_overview(stg_gamelogs), target)


def season_overview_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings of the 2024-25 regular season, ordered by rank."""
    overview = season_overview(frames.staged_gamelogs(spark, data_dir), ordered=False)
    return season_overview_lookup(overview, LOOKUP_SEASON, LOOKUP_SEASON_TYPE)
