"""Season standings and the standings lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hardwood.functions.seasons import STAGED_GAMELOG_CODES, season_code, season_label, season_type_for_code
from hardwood.sources.feeds import league_rows

STANDINGS_KEYS = ["season_id", "season_type", "team_name", "team_abbreviation"]


def win_loss_counts(stg_gamelogs: DataFrame) -> DataFrame:
    """Wins and losses per season, type, team name and abbreviation.

    Any ``wl`` other than 'W' or 'L' (NULL included) counts as neither.  The
    aggregate is partial: each map task sends one row per team-season.
    """
    return stg_gamelogs.groupBy(*STANDINGS_KEYS).agg(
        F.sum(F.when(F.col("wl") == "W", 1).otherwise(0)).alias("no_wins"),
        F.sum(F.when(F.col("wl") == "L", 1).otherwise(0)).alias("no_losses"),
    )


def season_overview(stg_gamelogs: DataFrame, ordered: bool = True) -> DataFrame:
    """Standings: dense rank by wins (losses do not break ties) and a W-L record.

    Names are compared exactly, so a renamed team appears once per name.
    Rows are ordered by season, rank, then season type.
    """
    counts = win_loss_counts(stg_gamelogs)
    rank_window = Window.partitionBy("season_id", "season_type").orderBy(
        F.col("no_wins").desc()
    )
    ranked = counts.select(
        F.dense_rank().over(rank_window).cast("int").alias("rnk"),
        "team_name",
        "team_abbreviation",
        "season_id",
        "season_type",
        F.concat(
            F.col("no_wins").cast("string"), F.lit("-"), F.col("no_losses").cast("string")
        ).alias("wl_record"),
    )
    if not ordered:
        return ranked
    return ranked.orderBy(
        F.col("season_id").asc_nulls_last(),
        F.col("rnk").asc_nulls_last(),
        F.col("season_type").asc_nulls_last(),
    )


def season_overview_lookup(overview: DataFrame, season_id: str, season_type: str) -> DataFrame:
    """Standings of one season and type, ordered by rank.

    The arguments are bound as literal values, never pasted into query text,
    and the columns keep their types.  Empty when nothing matches.
    """
    return overview.where(
        (F.col("season_id") == F.lit(season_id))
        & (F.col("season_type") == F.lit(season_type))
    ).orderBy(F.col("rnk").asc_nulls_last())


def month_end_views(game_rows: DataFrame, days_later: tuple[int, ...] = (2, 60)) -> DataFrame:
    """Every month end from the first game's month to the last one's, as known some days later.

    Rows (as_of_date, known_at); ``known_at`` is midnight UTC.
    """
    day = F.to_date("game_date")
    bounds = game_rows.agg(F.trunc(F.min(day), "month").alias("first"), F.trunc(F.max(day), "month").alias("last"))
    starts = F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))
    months = bounds.where("first is not null").select(F.explode(F.transform(starts, F.last_day)).alias("as_of_date"))
    later = F.explode(F.array(*map(F.lit, days_later)))
    return months.withColumn("_days", later).select(
        "as_of_date", F.timestamp_seconds((F.unix_date("as_of_date") + F.col("_days")) * 86_400).alias("known_at")
    )


def standings_as_known(feed: DataFrame, views: DataFrame) -> DataFrame:
    """Past standings as they were known at a given moment: one row per view, season type and team.

    ``views`` lists pairs (as_of_date, known_at): games up to the date count as the
    fetches up to that moment show them.  Each fetch of a team's game is the known
    one from its own time until the next fetch.  That makes a time span, so one pass
    over the fetches answers all views.  A fetch only meets the views of its own
    season.  Rows fetched after ``known_at`` never change its answer.
    """
    game = Window.partitionBy("game_id", "team_id").orderBy("fetched_at")
    date, code = F.to_date("game_date"), season_code("season_id")
    versions = (
        league_rows(feed)
        .select("game_id", "team_id", "fetched_at", "game_date", "season_id", "wl")
        .dropDuplicates(["game_id", "team_id", "fetched_at"])
        .withColumn("replaced_at", F.lead("fetched_at").over(game))
        .where(code.isin(*STAGED_GAMELOG_CODES))
        .select(
            "team_id",
            "wl",
            "fetched_at",
            "replaced_at",
            date.alias("game_date"),
            season_label(date).alias("season_id"),
            season_type_for_code(code).alias("season_type"),
        )
    )
    known = (F.col("fetched_at") <= F.col("known_at")) & (
        F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("known_at"))
    )
    counts = (
        versions.join(views.withColumn("season_id", season_label("as_of_date")), "season_id")
        .where(known & (F.col("game_date") <= F.col("as_of_date")))
        .groupBy("as_of_date", "known_at", "season_id", "season_type", "team_id")
        .agg(F.count_if(F.col("wl") == "W").alias("wins"), F.count_if(F.col("wl") == "L").alias("losses"))
    )
    by_wins = Window.partitionBy("as_of_date", "known_at", "season_type").orderBy(F.desc("wins"))
    return counts.withColumn("rnk", F.dense_rank().over(by_wins).cast("int"))


# Expected result as independent DuckDB SQL over the view game_feed.
STANDINGS_AS_KNOWN_SQL = """
WITH games AS (SELECT DISTINCT * FROM game_feed WHERE league_id = '00'),
ends AS (
    SELECT last_day(CAST(m AS DATE)) AS as_of_date
    FROM (SELECT date_trunc('month', min(CAST(game_date AS DATE))) AS a, date_trunc('month', max(CAST(game_date AS DATE))) AS b FROM games),
        generate_series(CAST(a AS TIMESTAMP), CAST(b AS TIMESTAMP), INTERVAL 1 MONTH) AS t(m)),
views AS (
    SELECT as_of_date, CAST(as_of_date + d AS TIMESTAMP) AT TIME ZONE 'UTC' AS known_at
    FROM ends, (VALUES (2), (60)) AS v(d)),
seen AS (
    SELECT v.as_of_date, v.known_at, g.*, row_number() OVER (
        PARTITION BY v.as_of_date, v.known_at, g.game_id, g.team_id ORDER BY g.fetched_at DESC) AS n
    FROM views v JOIN games g ON g.fetched_at <= v.known_at),
kept AS (
    SELECT *, CAST(game_date AS DATE) - INTERVAL 9 MONTH AS s, CAST(as_of_date AS DATE) - INTERVAL 9 MONTH AS t
    FROM seen WHERE n = 1 AND substr(season_id, 1, 1) IN ('2', '4', '5') AND CAST(game_date AS DATE) <= as_of_date),
counted AS (
    SELECT as_of_date, known_at, printf('%d-%02d', year(t), (year(t) + 1) % 100) AS season_id,
        CASE WHEN substr(season_id, 1, 1) = '2' THEN 'regular_season' ELSE 'post_season' END AS season_type,
        team_id, count(*) FILTER (wl = 'W') AS wins, count(*) FILTER (wl = 'L') AS losses
    FROM kept WHERE year(s) = year(t) GROUP BY ALL)
SELECT *, dense_rank() OVER (PARTITION BY as_of_date, known_at, season_type ORDER BY wins DESC) AS rnk FROM counted"""
