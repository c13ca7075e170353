"""Landing jobs over a whole catch-up range, and the incremental-load helpers.

The run-date range of each job is derived from the feed itself (every game
date it holds), with Spark aggregates; nothing but two scalar bounds ever
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood import schemas
from hardwood.operators.ingest import (
    backfill_calendar_from_bounds,
    kept_games,
    land_plays,
    landed_gamelog_rows,
    last_ingested_date,
    run_date_range_games,
    week_worklist,
    weekly_catchup_plan,
    weekly_kept_games,
    write_landed_gamelogs,
)
from hardwood.plans import frames
from hardwood.plans.models import store_stg_gamelogs
from hardwood.session import fresh_workspace
from hardwood.sinks.compaction import compact_landed_plays, compaction_summary
from hardwood.sinks.tables import high_water_mark, publish_landed_seasons
from hardwood.sources.feeds import current_game_rows, game_feed, league_rows, play_feed
from hardwood.sources.landed import (
    gamelogs_csv_scan,
    plays_parquet_scan,
    season_partition_values,
)

LAST_INGESTED_AS_OF = "2026-03-01"

LANDED_GAMELOG_OUTPUT = [
    c for c in schemas.LANDED_GAMELOG_COLUMNS
] + ["partition_0", "partition_1"]
LANDED_PLAY_OUTPUT = schemas.LANDED_PLAY_COLUMNS + schemas.PLAY_PATH_COLUMNS


def run_date_bounds(feed: DataFrame) -> tuple:
    """(first, last) run dates covering every game date of the feed's rows."""
    row = feed.agg(
        F.date_add(F.min(F.to_date("game_date")), 1).alias("first"),
        F.date_add(F.max(F.to_date("game_date")), 1).alias("last"),
    ).first()
    return row["first"], row["last"]


def week_starts_covering(current_rows: DataFrame) -> DataFrame:
    """Mondays from the one on or before the earliest game date through the latest."""
    bounds = current_rows.agg(
        F.min(F.to_date("game_date")).alias("first"), F.max(F.to_date("game_date")).alias("last")
    )
    monday = F.to_date(F.date_trunc("week", F.col("first")))
    return bounds.where(F.col("first").isNotNull()).select(
        F.explode(
            F.sequence(monday, F.col("last"), F.expr("INTERVAL 7 DAYS"))
        ).alias("week_start")
    )


def daily_gamelog_load(spark: SparkSession, feed: DataFrame, first_run, last_run, root: str) -> None:
    """Land the team box scores of a range of daily runs as CSV."""
    rows = landed_gamelog_rows(run_date_range_games(feed, first_run, last_run))
    write_landed_gamelogs(rows, root)


def daily_play_load(
    spark: SparkSession, feed: DataFrame, plays: DataFrame, first_run, last_run, root: str
) -> None:
    """Land the plays of every kept game of a range of daily runs, one file per game."""
    games = kept_games(run_date_range_games(feed, first_run, last_run))
    land_plays(plays, games, root)


def historical_play_load(
    spark: SparkSession, feed: DataFrame, plays: DataFrame, week_starts: DataFrame, root: str
) -> None:
    """Land the plays of weekly catch-up runs (play-in games excluded).

    The feed scan is bounded by the requested weeks (first start through the
    last start plus six days; two scalars from the small week list), so a
    run over a few weeks does not read the whole history.
    """
    bounds = week_starts.agg(
        F.min("week_start").alias("first"), F.date_add(F.max("week_start"), 6).alias("last")
    ).first()
    if bounds["first"] is None:
        return
    in_range = feed.where(
        F.col("game_date").between(bounds["first"].isoformat(), bounds["last"].isoformat())
    )
    games = weekly_kept_games(current_game_rows(in_range), week_starts)
    land_plays(plays, games, root)


def daily_gamelog_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every game date of the feed as gamelog CSV and read the landing back."""
    feed = game_feed(spark, data_dir)
    first, last = run_date_bounds(league_rows(feed))
    root = f"{fresh_workspace(spark, 'daily_gamelog_load')}/raw/gamelogs"
    daily_gamelog_load(spark, feed, first, last, root)
    return gamelogs_csv_scan(spark, root).select(*LANDED_GAMELOG_OUTPUT)


def daily_play_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the plays of every kept game and read the landing back."""
    feed = game_feed(spark, data_dir)
    first, last = run_date_bounds(league_rows(feed))
    root = f"{fresh_workspace(spark, 'daily_play_load')}/raw/plays"
    daily_play_load(spark, feed, play_feed(spark, data_dir), first, last, root)
    return plays_parquet_scan(spark, root).select(*LANDED_PLAY_OUTPUT)


def historical_play_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly catch-up over weeks covering every game date; read the landing back."""
    feed = game_feed(spark, data_dir)
    weeks = week_starts_covering(frames.current_games(spark, data_dir))
    root = f"{fresh_workspace(spark, 'historical_play_load')}/raw/plays"
    historical_play_load(spark, feed, play_feed(spark, data_dir), weeks, root)
    return plays_parquet_scan(spark, root).select(*LANDED_PLAY_OUTPUT)


def backfill_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily catch-up calendar from the day after the first to the day after the last game."""
    bounds = game_feed(spark, data_dir).agg(
        F.date_add(F.min(F.to_date("game_date")), 1).alias("first"),
        F.date_add(F.max(F.to_date("game_date")), 1).alias("last"),
    )
    return backfill_calendar_from_bounds(bounds.where(F.col("first").isNotNull()))


def week_worklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    current = frames.current_games(spark, data_dir)
    return week_worklist(current, week_starts_covering(current))


def weekly_catchup_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly runs over every game date of the feed, and which of them still lack plays."""
    current = frames.current_games(spark, data_dir)
    bounds = week_starts_covering(current).agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    return weekly_catchup_plan(current, play_feed(spark, data_dir), bounds.where("first is not null"))


def landed_play_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands the plays one file per game, rewrites them into large files and counts both."""
    work = fresh_workspace(spark, "landed_play_compaction")
    landed, compacted = f"{work}/raw/plays", f"{work}/compacted/plays"
    land_plays(play_feed(spark, data_dir), kept_games(frames.current_games(spark, data_dir)), landed)
    compact_landed_plays(spark, landed, compacted)
    return compaction_summary(spark, landed, compacted)


def last_ingested_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest landed play day of the 2025-26 season and the next day to load."""
    games = kept_games(frames.current_games(spark, data_dir))
    with_plays = games.join(play_feed(spark, data_dir).select("gameid"), "gameid", "left_semi")
    return last_ingested_date(with_plays, LAST_INGESTED_AS_OF)


def high_water_mark_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark of a staged gamelog table after a full load."""
    work = fresh_workspace(spark, "high_water_mark")
    landed, target = f"{work}/raw/gamelogs", f"{work}/silver/stg_gamelogs"
    write_landed_gamelogs(frames.landed_gamelogs(spark, data_dir), landed)
    store_stg_gamelogs(spark, landed, target)
    return high_water_mark(spark, target, "game_date", schemas.STG_GAMELOGS)


def season_partition_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season label of every landed gamelog row, duplicates kept."""
    return season_partition_values(frames.landed_gamelogs(spark, data_dir))


def landed_season_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each season label in a view that was published before most of them landed."""
    root = f"{fresh_workspace(spark, 'landed_season_view')}/raw/gamelogs"
    rows = frames.landed_gamelogs(spark, data_dir)
    first = rows.agg(F.min("partition_0")).first()[0]
    write_landed_gamelogs(rows.where(F.col("partition_0") == first), root)
    publish_landed_seasons(spark, root, "landed_seasons")
    write_landed_gamelogs(rows.where(F.col("partition_0") != first), root)
    return spark.sql("SELECT partition_0, count(*) AS landed_rows FROM landed_seasons GROUP BY partition_0")
