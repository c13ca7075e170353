"""Alerts on games whose box score has landed, but whose plays have not followed in time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood import schemas
from hardwood.functions.seasons import POST_SEASON_CODES, REGULAR_SEASON_CODES, season_code
from hardwood.sources.feeds import league_rows
from hardwood.streaming.common import batch_log_write, read_parquet_stream, run_until_caught_up

DELAY = dt.timedelta(hours=24)


def missing_plays(
    landed: DataFrame, delay: dt.timedelta = DELAY, after: dt.datetime | None = None, upto: dt.datetime | None = None
) -> DataFrame:
    """Games whose plays did not land within ``delay`` of their box score: game_id and box_landed_at.

    ``landed`` is the log that ``watch_landings`` keeps; a game's last entry holds, so
    rows that arrived late can withdraw an alert.  With ``after`` and ``upto``, only
    games whose time ran out between these moments.
    """
    due = F.col("now.box_at") + F.lit(delay)
    latest = landed.groupBy("game_id").agg(F.max_by(F.struct("box_at", "plays_at"), "batch_id").alias("now"))
    missing = latest.where(F.col("now.box_at").isNotNull() & (F.col("now.plays_at").isNull() | (F.col("now.plays_at") > due)))
    if after is not None:
        missing = missing.where(due > F.lit(after))
    if upto is not None:
        missing = missing.where(due <= F.lit(upto))
    return missing.select("game_id", F.col("now.box_at").alias("box_landed_at"))


def watch_landings(
    spark: SparkSession,
    game_path: str,
    play_path: str,
    log: str,
    alerts: str,
    checkpoint: str,
    delay: dt.timedelta = DELAY,
    files_per_batch: int | None = None,
) -> None:
    """Log when each league game's box score and plays first landed, and raise alerts on the way.

    Both feeds are streams; the state holds one small row per game, and every row
    counts by its own fetch time, whenever it arrives.  After each batch the newest
    fetch time is taken for the present: games whose time has run out since the last
    batch are written to ``alerts``, in a folder of that batch.
    """
    codes = season_code("season_id").isin(*REGULAR_SEASON_CODES, *POST_SEASON_CODES)
    none = F.lit(None).cast("timestamp")
    games = league_rows(read_parquet_stream(spark, game_path, schemas.GAME_FEED, files_per_batch)).where(codes)
    plays = read_parquet_stream(spark, play_path, schemas.PLAY_FEED, files_per_batch)
    landed = (
        games.select("game_id", F.col("fetched_at").alias("box_at"), none.alias("plays_at"))
        .unionByName(plays.select(F.col("gameid").alias("game_id"), none.alias("box_at"), F.col("fetched_at").alias("plays_at")))
        .groupBy("game_id")
        .agg(
            F.min("box_at").alias("box_at"),
            F.min("plays_at").alias("plays_at"),
            F.max(F.greatest("box_at", "plays_at")).alias("seen_at"),
        )
    )

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        batch_log_write(batch, log, batch_id)
        entries = spark.read.parquet(log)
        seen = F.col("seen_at")
        before, now = entries.agg(F.max(F.when(F.col("batch_id") < batch_id, seen)), F.max(seen)).first()
        if now is not None:
            batch_log_write(missing_plays(entries, delay, before, now), alerts, batch_id)

    run_until_caught_up(landed.writeStream.outputMode("update").foreachBatch(log_batch), checkpoint)
