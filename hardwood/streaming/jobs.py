"""Structured Streaming jobs over landed files and raw feed tables.

Every job reads files as a stream with an explicit schema, keeps its
progress in a checkpoint folder, runs until the available input is
processed (``availableNow``) and can be restarted with the same checkpoint
without duplicating output.  Exactly-once output comes from one of three
patterns:

- the file sink's own commit log (append-only outputs);
- idempotent ``foreachBatch`` writes keyed by what the batch touches
  (a replayed batch rewrites the same partitions or skips stored games);
- a per-batch log folder ``batch_id=<n>`` that a replay overwrites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood import schemas
from hardwood.functions.plays import is_scored_row, score_value
from hardwood.operators.quality import late_feed_rows
from hardwood.operators.staging import stage_plays
from hardwood.operators.standings import season_overview
from hardwood.plans.models import SEASON_PARTITIONS
from hardwood.sinks.files import write_group_files
from hardwood.sinks.tables import (
    cut_lineage,
    incremental_append,
    partition_overwrite,
    read_table_or_none,
)
from hardwood.sources.feeds import current_plays
from hardwood.sources.landed import list_in_few_tasks
from hardwood.streaming.common import (
    batch_log_write,
    pending_path,
    pending_rows,
    read_parquet_stream,
    run_until_caught_up,
)
from hardwood.streaming.merge import (
    merge_gamelog_batch,
    read_merged_gamelogs,
)

# Play files per micro-batch when staging landed plays (one file per game).
PLAY_FILES_PER_BATCH = 20_000


def ingest_landed_plays(
    spark: SparkSession,
    landed_root: str,
    target: str,
    checkpoint: str,
    files_per_batch: int = PLAY_FILES_PER_BATCH,
) -> None:
    """Stage newly landed play files into ``target`` exactly once.

    Each micro-batch holds whole games (one file per game); games already in
    the target are skipped by an anti-join, so a replayed batch or a rerun
    adds nothing.  No high-water mark applies: late files for old dates are
    staged as they appear.
    """
    list_in_few_tasks(spark)
    stream = read_parquet_stream(
        spark, landed_root, schemas.LANDED_PLAY_WITH_PATH, files_per_batch
    )

    def stage_batch(batch: DataFrame, batch_id: int) -> None:
        incremental_append(
            spark, stage_plays(batch), target, SEASON_PARTITIONS, "game_id", schemas.STG_PLAYS, ["game_id"]
        )

    run_until_caught_up(stream.writeStream.foreachBatch(stage_batch), checkpoint)


def ingest_gamelog_feed(
    spark: SparkSession,
    feed_path: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Merge game-feed files into the staged gamelog table as they land.

    Each batch rewrites the date partitions it touches with the newest
    version of every team game (see ``streaming.merge``).
    """
    stream = read_parquet_stream(spark, feed_path, schemas.GAME_FEED, files_per_batch)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge_gamelog_batch(spark, batch, target, pending_path(checkpoint, batch_id))

    run_until_caught_up(stream.writeStream.foreachBatch(merge_batch), checkpoint)


STANDINGS_PARTITIONS = ["season_id"]


def live_standings(
    spark: SparkSession,
    feed_path: str,
    state: str,
    standings: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep standings current as box scores land, corrections included.

    Each batch is merged into the staged state table; then only the seasons
    whose rows changed, also by games that moved elsewhere, are re-ranked from the state and their standings
    partitions replaced.
    """
    stream = read_parquet_stream(spark, feed_path, schemas.GAME_FEED, files_per_batch)

    def update(batch: DataFrame, batch_id: int) -> None:
        seasons = merge_gamelog_batch(spark, batch, state, pending_path(checkpoint, batch_id))
        touched = spark.createDataFrame([(s,) for s in seasons], "season_id string")
        staged = read_merged_gamelogs(spark, state).join(touched, "season_id", "left_semi")
        ranked = season_overview(staged, ordered=False)
        # One marker row per touched season, so that a season whose rows were
        # all deleted is still rewritten; readers skip the markers.
        markers = touched.select(
            F.lit(None).cast("int").alias("rnk"),
            F.lit(None).cast("string").alias("team_name"),
            F.lit(None).cast("string").alias("team_abbreviation"),
            "season_id",
            F.lit(None).cast("string").alias("season_type"),
            F.lit(None).cast("string").alias("wl_record"),
        )
        fresh = cut_lineage(ranked.unionByName(markers))
        partition_overwrite(fresh, standings, STANDINGS_PARTITIONS)

    run_until_caught_up(stream.writeStream.foreachBatch(update), checkpoint)


def read_standings(spark: SparkSession, standings: str) -> DataFrame:
    stored = read_table_or_none(spark, standings, _standings_schema())
    if stored is None:
        return spark.createDataFrame([], _standings_schema())
    return stored.where(F.col("rnk").isNotNull()).select(*schemas.SEASON_OVERVIEW_COLUMNS).orderBy(
        F.col("season_id").asc_nulls_last(),
        F.col("rnk").asc_nulls_last(),
        F.col("season_type").asc_nulls_last(),
    )


def _standings_schema():
    return (
        "rnk int, team_name string, team_abbreviation string, "
        "season_type string, wl_record string, season_id string"
    )


def live_game_scores(
    spark: SparkSession,
    play_path: str,
    log: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Latest known score per game, as a stateful streaming aggregation.

    The state store keeps one row per game: of the newest fetch, the last scored
    row or, if it has none, any row.  Rows of older fetches never count, so a game
    whose newest fetch shows no score has none.  Update mode emits the games a
    batch changed; they are logged per batch id.
    """
    plays = read_parquet_stream(spark, play_path, schemas.PLAY_FEED, files_per_batch)
    newest = F.struct(
        F.col("fetched_at"),
        F.coalesce(is_scored_row("scorehome", "scoreaway"), F.lit(False)).alias("scored"),
        F.col("actionnumber"),
        F.col("actionid"),
        score_value("scorehome").alias("home"),
        score_value("scoreaway").alias("away"),
    )
    per_game = plays.groupBy("gameid").agg(F.max(newest).alias("last"))

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        batch_log_write(batch, log, batch_id)

    run_until_caught_up(
        per_game.writeStream.outputMode("update").foreachBatch(log_batch), checkpoint
    )


def read_game_scores(spark: SparkSession, log: str) -> DataFrame:
    """Resolve the score log: each game's newest logged value."""
    entries = spark.read.parquet(log)
    latest = entries.groupBy("gameid").agg(
        F.max_by("last", "batch_id").alias("last")
    )
    return latest.where("last.scored").select(
        "gameid",
        F.col("last.home").cast("int").alias("home_score"),
        F.col("last.away").cast("int").alias("away_score"),
        F.col("last.actionnumber").alias("last_action_number"),
        F.col("last.fetched_at").alias("fetched_at"),
    )


def dedup_play_feed(
    spark: SparkSession,
    play_path: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Keep only each game's newest fetch as fetches stream in.

    A batch reads the stored rows of the games it touches (folder pruning on
    ``game_folder``), keeps the rows of the newest fetch per game, drops exact
    repeats and replaces those games' files.  Replays rewrite the same rows.
    Folders are named by the game id after a letter, as a blank id can't name one.
    """
    plays = read_parquet_stream(spark, play_path, schemas.PLAY_FEED, files_per_batch)
    folder = F.concat(F.lit("g"), F.coalesce("gameid", F.lit(""))).alias("game_folder")

    def replace_games(batch: DataFrame, batch_id: int) -> None:
        stored = read_table_or_none(spark, target, schemas.PLAY_FEED)
        combined = batch.select(*schemas.PLAY_FEED.fieldNames())
        if stored is not None:
            touched = batch.select(folder).distinct()
            kept = stored.join(touched, "game_folder", "left_semi").select(*combined.columns)
            combined = kept.unionByName(combined)
        newest = current_plays(combined).withColumn("game_folder", folder)
        with pending_rows(newest, pending_path(checkpoint, batch_id)) as rows:
            write_group_files(rows, target, ["game_folder"], "gameid")

    run_until_caught_up(plays.writeStream.foreachBatch(replace_games), checkpoint)


def read_deduped_plays(spark: SparkSession, target: str) -> DataFrame:
    list_in_few_tasks(spark)
    return spark.read.schema(schemas.PLAY_FEED).parquet(target).select(
        *schemas.PLAY_FEED.fieldNames()
    )


def landing_volume_by_hour(
    spark: SparkSession,
    play_path: str,
    log: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> None:
    """Rows and games landed per one-hour fetch-time window.

    A streaming aggregation keyed by (window, game) counts rows; no
    watermark is set, because late rows must still count in their window.
    """
    plays = read_parquet_stream(spark, play_path, schemas.PLAY_FEED, files_per_batch)
    counts = plays.groupBy(F.window("fetched_at", "1 hour"), "gameid").agg(
        F.count(F.lit(1)).alias("rows")
    ).select(F.col("window.start").alias("window_start"), "gameid", "rows")

    def log_batch(batch: DataFrame, batch_id: int) -> None:
        batch_log_write(batch, log, batch_id)

    run_until_caught_up(
        counts.writeStream.outputMode("update").foreachBatch(log_batch), checkpoint
    )


def read_landing_volume(spark: SparkSession, log: str) -> DataFrame:
    entries = spark.read.parquet(log)
    latest = entries.groupBy("window_start", "gameid").agg(
        F.max_by("rows", "batch_id").alias("rows")
    )
    return latest.groupBy("window_start").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.lit(1)).alias("games")
    )


def quarantine_late_feed(
    spark: SparkSession,
    feed_path: str,
    onward: str,
    quarantine: str,
    checkpoint: str,
    max_days: int = 7,
    files_per_batch: int | None = None,
) -> None:
    """Route box-score rows landing more than ``max_days`` late to quarantine.

    Two file-sink queries over the same source: the sinks' commit logs make
    both outputs exactly-once across restarts.
    """
    feed = read_parquet_stream(spark, feed_path, schemas.GAME_FEED, files_per_batch)
    on_time, late = late_feed_rows(feed, max_days)
    run_until_caught_up(
        on_time.writeStream.format("parquet").option("path", onward), f"{checkpoint}/onward"
    )
    run_until_caught_up(
        late.writeStream.format("parquet").option("path", quarantine), f"{checkpoint}/quarantine"
    )


def read_stream_output(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)

