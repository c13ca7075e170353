"""Upsert of staged gamelogs by (game_id, team_id) on plain Parquet.

Without a transactional table format, a merge is written as: read the
stored partitions the batch touches, union the batch, keep the newest
version of every key, and dynamically overwrite exactly those partitions.

Rows are versioned by ``fetched_at``.  A newer fetch whose game kind is not
staged (anything but 2, 4, 5) deletes the key; the deletion is kept as a
tombstone row (``is_current = 0``) so that the partition is still rewritten
when it holds no live rows, and so that an older fetch arriving later cannot
bring the key back.  Readers see only ``is_current = 1``.

The table is partitioned by season label and game date (the label follows
from the date, so this is one folder per date); a batch touching a date
rewrites that date only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hardwood import schemas
from hardwood.functions.seasons import (
    STAGED_GAMELOG_CODES,
    season_code,
    season_label,
    season_type_for_code,
)
from hardwood.session import fresh_workspace
from hardwood.sinks.tables import partition_overwrite, read_table_or_none
from hardwood.sources.feeds import current_game_rows
from hardwood.streaming.common import pending_rows

STATE_PARTITIONS = ["season_id", "game_date"]
VERSION_COLUMNS = ["fetched_at", "is_current"]

MERGE_STATE = T.StructType(
    list(schemas.STG_GAMELOGS.fields)
    + [
        T.StructField("fetched_at", T.TimestampType(), True),
        T.StructField("is_current", T.IntegerType(), True),
    ]
)
MERGE_STATE_COLUMNS = MERGE_STATE.fieldNames()


def staged_versions(feed_rows: DataFrame) -> DataFrame:
    """Latest league fetch per key in a batch, staged, with its version columns."""
    current = current_game_rows(feed_rows)
    code = season_code("season_id")
    date = F.col("game_date").cast("date")
    renamed = {
        "orig_season_id": F.col("season_id"),
        "season_id": season_label(date),
        "season_type": season_type_for_code(code, ("2",), ("4", "5")),
        "game_date": date,
        "fetched_at": F.col("fetched_at"),
        "is_current": F.when(code.isin(*STAGED_GAMELOG_CODES), 1).otherwise(0),
    }
    return current.select(
        *[
            (renamed[c] if c in renamed else F.col(c)).alias(c)
            for c in MERGE_STATE_COLUMNS
        ]
    )


def newest_versions(rows: DataFrame) -> DataFrame:
    """Keep the newest version of each (game_id, team_id); equal versions are copies."""
    w = Window.partitionBy("game_id", "team_id").orderBy(
        F.col("fetched_at").desc(), F.col("is_current").desc()
    )
    return (
        rows.withColumn("_v", F.row_number().over(w))
        .where(F.col("_v") == 1)
        .drop("_v")
    )


def _folder_markers(folders: DataFrame) -> DataFrame:
    """One marker row (no key, not current) per folder, so every folder a batch
    touches is rewritten even when none of its rows stay live."""
    return folders.select(
        *[
            (F.col(c) if c in STATE_PARTITIONS else F.lit(None).cast(MERGE_STATE[c].dataType)).alias(c)
            for c in MERGE_STATE_COLUMNS
        ]
    ).withColumn("is_current", F.lit(0))


def merge_gamelog_batch(
    spark: SparkSession, feed_rows: DataFrame, target: str, pending: str | None = None
) -> list[str]:
    """Merge one batch of raw feed rows into the staged table at ``target``.

    Touched folders are the batch's own dates plus the dates where older
    versions of the batch's keys are stored (found from the key columns
    only), so a key whose date changed leaves its old folder.  Returns the
    seasons of all rewritten folders, which include those that a game has left.
    Re-merging a batch rewrites the same rows.
    A stream gives each batch its own ``pending`` folder, which makes the merge
    safe to repeat after a stop (see ``common.replace_folders``).
    """
    updates = staged_versions(feed_rows)
    stored = read_table_or_none(spark, target, MERGE_STATE)
    if stored is None:
        touched = updates.select(*STATE_PARTITIONS).distinct()
        combined = updates
    else:
        live = stored.where(F.col("game_id").isNotNull())
        keys = updates.select("game_id", "team_id").distinct()
        moved = live.select("game_id", "team_id", *STATE_PARTITIONS).join(
            keys, ["game_id", "team_id"], "left_semi"
        )
        touched = (
            updates.select(*STATE_PARTITIONS)
            .unionByName(moved.select(*STATE_PARTITIONS))
            .distinct()
        )
        # Semi-join on the folder columns: only touched folders are read.
        combined = live.join(touched, STATE_PARTITIONS, "left_semi").unionByName(updates)
    merged = newest_versions(combined).unionByName(_folder_markers(touched))
    with pending_rows(merged, pending or f"{fresh_workspace(spark, 'merge')}/rows") as rows:
        partition_overwrite(rows, target, STATE_PARTITIONS)
        return [r[0] for r in rows.select("season_id").distinct().collect()]  # one row for each season


def read_merged_gamelogs(spark: SparkSession, target: str) -> DataFrame:
    """The live staged rows of a merged table (tombstones hidden)."""
    stored = read_table_or_none(spark, target, MERGE_STATE)
    if stored is None:
        return spark.createDataFrame([], schemas.STG_GAMELOGS)
    return stored.where((F.col("is_current") == 1) & F.col("game_id").isNotNull()).select(
        *schemas.STG_GAMELOGS_COLUMNS
    )
