"""Landing jobs: route feed rows to season folders and build game work lists.

A scheduler would run one task per day and one HTTP call per game; here a
whole catch-up is one Spark job: calendar -> feed scan -> distinct games ->
route -> join plays -> partitioned write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hardwood import schemas
from hardwood.functions.seasons import (
    POST_SEASON_CODES,
    REGULAR_SEASON_CODES,
    WEEKLY_POST_SEASON_CODES,
    season_code,
    season_label,
    season_type_for_code,
)
from hardwood.sinks.files import write_group_files
from hardwood.sinks.tables import partition_overwrite
from hardwood.sources.feeds import current_game_rows, current_plays, gathered_plays

DAILY = "daily"
WEEKLY = "weekly"


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def route_to_folders(
    df: DataFrame,
    season_id: str = "season_id",
    game_date: str = "game_date",
    regular_codes: tuple[str, ...] = REGULAR_SEASON_CODES,
    post_codes: tuple[str, ...] = POST_SEASON_CODES,
) -> DataFrame:
    """Add season label, season type and date folders; drop kinds not loaded.

    Each row is routed on its own game-kind digit.  The label comes from the
    game date, so an October playoff game falls into the next season's label.
    """
    return (
        df.withColumn(
            "partition_1",
            season_type_for_code(season_code(season_id), regular_codes, post_codes),
        )
        .where(F.col("partition_1").isNotNull())
        .withColumn("partition_0", season_label(F.to_date(F.col(game_date))))
        .withColumn("partition_2", F.col(game_date))
    )


def run_date_range_games(
    feed: DataFrame, first_run_date, last_run_date
) -> DataFrame:
    """Current league rows of the games that a range of daily runs loads.

    A run date loads the games dated the day before it.  The date filter is
    applied to the scan (pushed into Parquet), then fetches are reduced to the
    latest one per team and game.
    """
    first_game = _as_date(first_run_date) - dt.timedelta(days=1)
    last_game = _as_date(last_run_date) - dt.timedelta(days=1)
    in_range = feed.where(
        F.col("game_date").between(first_game.isoformat(), last_game.isoformat())
    )
    return current_game_rows(in_range)


def landed_gamelog_rows(current_rows: DataFrame) -> DataFrame:
    """Rows a gamelog load writes: feed columns plus season and type folders."""
    routed = route_to_folders(current_rows)
    return routed.select(*schemas.LANDED_GAMELOG_COLUMNS, *schemas.GAMELOG_PATH_COLUMNS)


def write_landed_gamelogs(rows: DataFrame, root: str) -> None:
    """CSV with a header under season / type / date folders.

    A rerun replaces only the days it loads; a day with no games writes nothing.
    """
    partition_overwrite(
        rows,
        root,
        schemas.GAMELOG_PATH_COLUMNS,
        fmt="csv",
        options={"header": "true", **schemas.CSV_TEXT, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"},
    )


def game_worklist(current_rows: DataFrame) -> DataFrame:
    """One row per distinct (season code, game id, date), ordered by game id."""
    return (
        current_rows.select("season_id", "game_id", "game_date")
        .distinct()
        .orderBy(F.col("game_id").asc_nulls_last())
    )


def kept_games(
    current_rows: DataFrame,
    regular_codes: tuple[str, ...] = REGULAR_SEASON_CODES,
    post_codes: tuple[str, ...] = POST_SEASON_CODES,
) -> DataFrame:
    """Routed work list: one row per kept game with its three folder values."""
    worklist = current_rows.select("season_id", "game_id", "game_date").distinct()
    return route_to_folders(
        worklist, regular_codes=regular_codes, post_codes=post_codes
    ).select(
        F.col("game_id").alias("gameid"), "partition_0", "partition_1", "partition_2"
    ).distinct()


def plays_for_worklist(plays: DataFrame, games: DataFrame, copies: bool = False, also: tuple[str, ...] = ()) -> DataFrame:
    """Latest-fetch plays of each listed game, with its folder columns.

    Plays of games not in the work list are not landed; listed games without
    plays give no rows.  Columns are cast to one fixed schema first, so every
    game's file agrees on types.  ``copies`` keeps exact repeats, and
    ``also`` names further columns of either table to keep.
    """
    return _landed_columns(current_plays(plays, games, copies), also)


def plays_by_game(plays: DataFrame, games: DataFrame) -> DataFrame:
    """As ``plays_for_worklist``, with the plays of each game in one place and exact repeats kept."""
    return _landed_columns(gathered_plays(plays, games))


def _landed_columns(selected: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.LANDED_PLAY]
    return selected.select(*cols, *schemas.PLAY_PATH_COLUMNS, *also)


def write_landed_plays(rows: DataFrame, root: str) -> None:
    """One Parquet file per game under season / type / date folders.

    A rerun replaces only the games it loads.
    """
    write_group_files(rows, root, schemas.PLAY_PATH_COLUMNS, "gameid")


def land_plays(plays: DataFrame, games: DataFrame, root: str) -> None:
    """Lands the latest-fetch plays of each listed game as ``write_landed_plays`` does, exact repeats once.

    Plays are dealt out and sorted once: the task that gets a game drops its repeats
    while it writes the file.  A game listed with several dates lands under the first.
    """
    folders = F.min(F.struct(*schemas.PLAY_PATH_COLUMNS)).alias("folders")
    listed = games.groupBy("gameid").agg(folders).select("gameid", "folders.*")
    write_group_files(plays_by_game(plays, listed), root, schemas.PLAY_PATH_COLUMNS, "gameid", once="actionid")


def week_starts_frame(spark: SparkSession, starts) -> DataFrame:
    return spark.createDataFrame([(_as_date(s),) for s in starts], "week_start date")


def week_worklist(current_rows: DataFrame, week_starts: DataFrame) -> DataFrame:
    """Games in the seven days from each week start, tagged with the week.

    The range condition is turned into an equi-join: a game dated ``d`` lies
    in the weeks starting ``d-6`` .. ``d``, so each game is expanded to those
    seven candidate starts and joined on equality with the requested starts.
    """
    games = current_rows.select("season_id", "game_id", "game_date").distinct()
    candidates = games.withColumn(
        "week_start",
        F.explode(
            F.sequence(
                F.date_sub(F.to_date("game_date"), 6), F.to_date("game_date")
            )
        ),
    )
    return candidates.join(week_starts.distinct(), "week_start", "inner").select(
        "week_start", "season_id", "game_id", "game_date"
    )


def backfill_calendar(
    spark: SparkSession, first_run_date, last_run_date, mode: str = DAILY
) -> DataFrame:
    """Every run date a catch-up covers and the game dates each run loads.

    Daily: one row per run date, loading the day before.  Weekly: each Monday
    run date loads itself and the six days after.  A first date after the
    last gives no rows.
    """
    bounds = spark.createDataFrame(
        [(_as_date(first_run_date), _as_date(last_run_date))], "first date, last date"
    )
    return backfill_calendar_from_bounds(bounds, mode)


def backfill_calendar_from_bounds(bounds: DataFrame, mode: str = DAILY) -> DataFrame:
    """As ``backfill_calendar`` over a frame of (first, last) run-date bounds."""
    valid = bounds.where(F.col("first") <= F.col("last"))
    runs = valid.select(
        F.explode(F.sequence(F.col("first"), F.col("last"))).alias("run_date")
    )
    if mode == DAILY:
        return runs.select("run_date", F.date_sub("run_date", 1).alias("game_date"))
    if mode == WEEKLY:
        mondays = runs.where(F.dayofweek("run_date") == 2)
        return mondays.select(
            "run_date",
            F.explode(
                F.sequence(F.col("run_date"), F.date_add("run_date", 6))
            ).alias("game_date"),
        )
    raise ValueError(f"unknown mode {mode!r}")


def weekly_catchup_plan(current_rows: DataFrame, plays: DataFrame, bounds: DataFrame) -> DataFrame:
    """The seven game days of every Monday run, their games, and how many of these have no plays yet.

    ``bounds`` holds the (first, last) run dates.  ``run_needed`` is 1 on all days
    of a run in which any game lacks its plays.
    """
    loaded = season_code("season_id").isin(*REGULAR_SEASON_CODES, *WEEKLY_POST_SEASON_CODES)
    games = current_rows.where(loaded).select(F.to_date("game_date").alias("game_date"), F.col("game_id").alias("gameid"))
    landed = plays.select("gameid").distinct().withColumn("landed", F.lit(1))
    days = games.distinct().join(landed, "gameid", "left").groupBy("game_date").agg(
        F.count(F.lit(1)).alias("games"), F.count(F.when(F.col("landed").isNull(), 1)).alias("missing_games")
    )
    missing = F.max("missing_games").over(Window.partitionBy("run_date"))
    return (
        backfill_calendar_from_bounds(bounds, WEEKLY)
        .join(days, "game_date", "left")
        .fillna(0, ["games", "missing_games"])
        .select("run_date", "game_date", "games", "missing_games", (missing > 0).cast("int").alias("run_needed"))
    )


def season_label_of(day) -> str:
    """Season label of one date, for parameters chosen on the driver."""
    d = _as_date(day)
    start = d.year if d.month >= 10 else d.year - 1
    return f"{start}-{(start + 1) % 100:02d}"


def last_ingested_date(landed: DataFrame, as_of) -> DataFrame:
    """Latest landed play day of the as-of date's season, both types, and the next day.

    ``landed`` has the folder columns, from landed plays or from a list of the games
    that have any.  One row; both dates are NULL when the season has nothing landed.
    The season filter hits a folder column, so only that season's folders are read.
    """
    label = season_label_of(as_of)
    last = landed.where(F.col("partition_0") == label).agg(
        F.max(F.to_date("partition_2")).alias("last_date")
    )
    return last.select(
        F.lit(label).alias("season_id"),
        "last_date",
        F.date_add("last_date", 1).alias("next_date"),
    )


def weekly_kept_games(current_rows: DataFrame, week_starts: DataFrame) -> DataFrame:
    """Kept games of weekly runs: kinds 2 and 6 regular, 4 post; play-in skipped.

    Overlapping weeks list a game more than once; it is loaded once.
    """
    weeks = week_worklist(current_rows, week_starts)
    games = weeks.select("season_id", "game_id", "game_date").distinct()
    return route_to_folders(
        games, regular_codes=REGULAR_SEASON_CODES, post_codes=WEEKLY_POST_SEASON_CODES
    ).select(
        F.col("game_id").alias("gameid"), "partition_0", "partition_1", "partition_2"
    ).distinct()


# Expected results as independent DuckDB SQL (over views game_feed and play_feed) for the landing
# steps.  Each constant is a list of CTEs that later queries extend.

CURRENT_GAMES_CTE = """current_games AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY game_id, team_id ORDER BY fetched_at DESC) AS _rn
        FROM game_feed WHERE league_id = '00')
    WHERE _rn = 1)"""

LANDED_GAMELOGS_CTES = CURRENT_GAMES_CTE + """,
routed_games AS (
    SELECT *,
        substr(season_id, 1, 1) AS _code,
        CASE WHEN month(CAST(game_date AS DATE)) >= 10 THEN year(CAST(game_date AS DATE))
             ELSE year(CAST(game_date AS DATE)) - 1 END AS _start
    FROM current_games),
landed_gamelogs AS (
    SELECT * EXCLUDE (league_id, fetched_at, _code, _start),
        printf('%d-%02d', _start, (_start + 1) % 100) AS partition_0,
        CASE WHEN _code IN ('2', '6') THEN 'regular_season' ELSE 'post_season' END AS partition_1,
        game_date AS partition_2
    FROM routed_games
    WHERE _code IN ('2', '4', '5', '6'))"""

LANDED_PLAYS_CTES = LANDED_GAMELOGS_CTES + """,
kept_games AS (
    SELECT DISTINCT game_id AS gameid, partition_0, partition_1, partition_2
    FROM landed_gamelogs),
latest_plays AS (
    SELECT *,
        max(fetched_at) OVER (PARTITION BY gameid) AS _latest,
        row_number() OVER (PARTITION BY gameid, actionid, fetched_at) AS _copy
    FROM play_feed),
landed_plays AS (
    SELECT p.* EXCLUDE (fetched_at, _latest, _copy), k.partition_0, k.partition_1, k.partition_2
    FROM latest_plays p JOIN kept_games k ON p.gameid = k.gameid
    WHERE p.fetched_at = p._latest AND p._copy = 1)"""

DAILY_GAMELOG_LOAD_SQL = "WITH " + LANDED_GAMELOGS_CTES + """
SELECT * EXCLUDE (partition_2) FROM landed_gamelogs"""

DAILY_PLAY_LOAD_SQL = "WITH " + LANDED_PLAYS_CTES + """
SELECT * FROM landed_plays"""

GAME_WORKLIST_SQL = "WITH " + CURRENT_GAMES_CTE + """
SELECT DISTINCT season_id, game_id, game_date FROM current_games ORDER BY game_id"""

SEASON_PARTITION_VALUES_SQL = "WITH " + LANDED_GAMELOGS_CTES + """
SELECT partition_0 FROM landed_gamelogs"""

BACKFILL_CALENDAR_SQL = """
WITH bounds AS (
    SELECT min(CAST(game_date AS DATE)) + 1 AS first_run,
           max(CAST(game_date AS DATE)) + 1 AS last_run
    FROM game_feed)
SELECT CAST(d AS DATE) AS run_date, CAST(d AS DATE) - 1 AS game_date
FROM bounds, generate_series(CAST(first_run AS TIMESTAMP), CAST(last_run AS TIMESTAMP), INTERVAL 1 DAY) AS t(d)"""

WEEK_WORKLIST_SQL = "WITH " + CURRENT_GAMES_CTE + """,
games AS (SELECT DISTINCT season_id, game_id, game_date FROM current_games),
bounds AS (
    SELECT min(CAST(game_date AS DATE)) AS first_day, max(CAST(game_date AS DATE)) AS last_day
    FROM current_games),
weeks AS (
    SELECT CAST(w AS DATE) AS week_start
    FROM bounds, generate_series(
        CAST(first_day - CAST(isodow(first_day) - 1 AS INTEGER) AS TIMESTAMP),
        CAST(last_day AS TIMESTAMP), INTERVAL 7 DAY) AS t(w))
SELECT w.week_start, g.season_id, g.game_id, g.game_date
FROM weeks w JOIN games g
    ON CAST(g.game_date AS DATE) BETWEEN w.week_start AND w.week_start + 6"""

HISTORICAL_PLAY_LOAD_SQL = "WITH " + LANDED_PLAYS_CTES + """,
weekly_games AS (
    SELECT DISTINCT game_id AS gameid,
        printf('%d-%02d', _start, (_start + 1) % 100) AS partition_0,
        CASE WHEN _code = '4' THEN 'post_season' ELSE 'regular_season' END AS partition_1,
        game_date AS partition_2
    FROM routed_games WHERE _code IN ('2', '4', '6'))
SELECT p.* EXCLUDE (fetched_at, _latest, _copy), k.partition_0, k.partition_1, k.partition_2
FROM latest_plays p JOIN weekly_games k ON p.gameid = k.gameid
WHERE p.fetched_at = p._latest AND p._copy = 1"""

LAST_INGESTED_DATE_SQL = "WITH " + LANDED_PLAYS_CTES + """
SELECT '2025-26' AS season_id, max(CAST(partition_2 AS DATE)) AS last_date,
    max(CAST(partition_2 AS DATE)) + 1 AS next_date
FROM landed_plays WHERE partition_0 = '2025-26'"""
