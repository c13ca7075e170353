"""Readers for the raw stats feeds and the payment source, plus fetch de-duplication.

A feed table holds every fetch of a game: in-progress snapshots, later
corrections and exact repeats.  ``current_game_rows`` and ``current_plays``
reduce it to the latest fetch of each game, which is what every load uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hardwood import schemas

LEAGUE_ID = "00"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def game_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team box scores as fetched: one row per team, game and fetch."""
    return read_table(spark, data_dir, "game_feed", schemas.GAME_FEED)


def play_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play-by-play events as fetched: one row per event, game and fetch."""
    return read_table(spark, data_dir, "play_feed", schemas.PLAY_FEED)


def lineup_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line-up changes as fetched: one row per player, change, game and fetch."""
    return read_table(spark, data_dir, "lineup_feed", schemas.LINEUP_FEED)


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions", schemas.TRANSACTIONS)


def league_rows(feed: DataFrame, league_id: str = LEAGUE_ID) -> DataFrame:
    """Rows of one league; the filter is pushed into the Parquet scan."""
    return feed.where(F.col("league_id") == league_id)


def game_feed_scan(
    feed: DataFrame, first_date, last_date, league_id: str = LEAGUE_ID
) -> DataFrame:
    """Games of one league dated within an inclusive range (dates or ``YYYY-MM-DD``)."""
    return league_rows(feed, league_id).where(
        F.col("game_date").between(str(first_date), str(last_date))
    )


def latest_fetch(feed: DataFrame, keys: list[str]) -> DataFrame:
    """Keep, per key, only the row of the latest ``fetched_at``.

    Rows that share the key and the fetch time are copies, so they are
    removed first with ``dropDuplicates`` on those columns: an aggregate whose
    partial step collapses copies on each map task, so even a group of copies
    holding a large share of all rows never reaches a single task.  Columns
    that later steps do not use are pruned through it down to the scan.  The
    window that follows then sees one row per distinct fetch of a key.
    """
    distinct_fetches = feed.dropDuplicates([*keys, "fetched_at"])
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc())
    return (
        distinct_fetches.withColumn("_fetch_rank", F.row_number().over(w))
        .where(F.col("_fetch_rank") == 1)
        .drop("_fetch_rank")
    )


def current_game_rows(feed: DataFrame, league_id: str = LEAGUE_ID) -> DataFrame:
    """League rows, reduced to the latest fetch per (game_id, team_id)."""
    return latest_fetch(league_rows(feed, league_id), ["game_id", "team_id"])


def latest_play_fetches(plays: DataFrame) -> DataFrame:
    """(gameid, fetched_at) of each game's latest play fetch: one row per game.

    A partial aggregate: each map task ships one row per game it saw.
    """
    return plays.groupBy("gameid").agg(F.max("fetched_at").alias("fetched_at"))


def current_plays(plays: DataFrame, games: DataFrame | None = None, copies: bool = False) -> DataFrame:
    """Plays of each game's latest fetch only, exact repeats once.

    With ``copies`` repeats stay; a caller that needs few columns drops them more
    cheaply with ``distinct`` after choosing these.

    ``games`` optionally restricts the result to a work list (a frame with a
    ``gameid`` column and any extra columns to attach).  The work list and the
    latest fetch times are one row per game; adaptive execution broadcasts
    them when their runtime size allows, so the plays are filtered where they
    are read, and falls back to a sort-merge join (with skew splitting)
    otherwise.  Exact repeats (rows equal in game, action id and fetch time
    are copies) are then dropped by an aggregate whose partial step collapses
    copies before the shuffle; unused columns are pruned through it.
    """
    latest = latest_play_fetches(plays)
    if games is not None:
        latest = latest.join(games, "gameid", "inner")
    current = plays.join(latest, ["gameid", "fetched_at"], "inner")
    return current if copies else current.dropDuplicates(["gameid", "actionid", "fetched_at"])


def gathered_plays(plays: DataFrame, games: DataFrame) -> DataFrame:
    """As ``current_plays`` for a work list, with the plays of a game in one place and exact repeats kept.

    Only the list of games is held in memory; the plays pass by it unsorted.  No
    fetch is later than the latest, so comparing by order says the same as equality
    and leaves the game as the only key by which the plays are dealt out.  Spark
    never splits the partitions of a named number, so no game is in two of them.
    """
    tasks = int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    latest = latest_play_fetches(plays).withColumnRenamed("fetched_at", "latest").join(games, "gameid")
    return plays.repartition(tasks, "gameid").join(latest.hint("shuffle_hash"), "gameid").where("fetched_at >= latest").drop("latest")
