"""Scoring and game-flow analytics over staged plays.

Per-game flow (runs, lead changes, leads, minute timeline) is computed with
windows keyed by ``game_id``; they share one exchange of the plays.  Player
and team totals are grouped aggregates with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hardwood.functions.plays import (
    REGULATION_SECONDS,
    elapsed_seconds,
    is_made_free_throw,
    is_scored_row,
    play_points,
    score_value,
)
from hardwood.operators.ordered import last_before, lag, ordered_scan, sum_upto
from hardwood.operators.sequence import global_positions
from hardwood.operators.staging import STAGED_PLAYS_CTES

ORDER_KEYS = ["action_number", "action_id"]
SHOT_TYPES = ("Made Shot", "Missed Shot")

# Shot distance bands in feet (inclusive bounds) and their labels.
DISTANCE_BANDS = [(0, 3, "0-3"), (4, 9, "4-9"), (10, 15, "10-15"), (16, 21, "16-21")]
LONG_RANGE_FROM, LONG_RANGE_LABEL = 22, "22+"


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def with_points(stg_plays: DataFrame) -> DataFrame:
    return stg_plays.withColumn(
        "points", play_points("action_type", "description", "shot_value")
    )


def _player_rows(stg_plays: DataFrame) -> DataFrame:
    return stg_plays.where(F.col("player_id").isNotNull() & (F.col("player_id") != 0))


def period_scores(stg_plays: DataFrame) -> DataFrame:
    """Points per game, period and (staged) team, for teams that scored."""
    agg = (
        with_points(stg_plays)
        .groupBy("game_id", "quarter", "team_id")
        .agg(
            F.max("season_id").alias("season_id"),
            F.max("season_type").alias("season_type"),
            F.sum("points").cast("long").alias("points"),
            F.max("points").alias("_best"),
        )
    )
    return agg.where(F.col("_best") > 0).select(
        "game_id", "quarter", "team_id", "season_id", "season_type", "points"
    )


def player_game_points(stg_plays: DataFrame) -> DataFrame:
    """Points, field goals and free throws made per player and game."""
    rows = with_points(_player_rows(stg_plays))
    return rows.groupBy("game_id", "player_id").agg(
        F.min_by("team_id", F.struct(*ORDER_KEYS)).alias("team_id"),
        F.sum("points").cast("long").alias("points"),
        _count_if(F.col("action_type") == "Made Shot").alias("fgm"),
        _count_if(is_made_free_throw("action_type", "description")).alias("ftm"),
    )


def player_shooting_totals(stg_plays: DataFrame) -> DataFrame:
    """Attempts, makes and points per player, season and type."""
    t = F.col("action_type")
    three = F.col("shot_value") == 3
    agg = (
        _player_rows(stg_plays)
        .groupBy("season_id", "season_type", "player_id")
        .agg(
            F.countDistinct("game_id").alias("games"),
            _count_if(t.isin(*SHOT_TYPES)).alias("fga"),
            _count_if(t == "Made Shot").alias("fgm"),
            _count_if(t.isin(*SHOT_TYPES) & three).alias("fg3a"),
            _count_if((t == "Made Shot") & three).alias("fg3m"),
            _count_if(t == "Free Throw").alias("fta"),
            _count_if(is_made_free_throw("action_type", "description")).alias("ftm"),
        )
    )
    return agg.withColumn(
        "points",
        2 * (F.col("fgm") - F.col("fg3m")) + 3 * F.col("fg3m") + F.col("ftm"),
    )


def top_scorers_by_season(stg_plays: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest-scoring players of each season (both types together).

    Points are aggregated per (season, player) first, so the ranking window
    sees one row per player-season.
    """
    totals = (
        with_points(_player_rows(stg_plays))
        .groupBy("season_id", "player_id")
        .agg(F.sum("points").cast("long").alias("points"))
    )
    rank = Window.partitionBy("season_id").orderBy(
        F.col("points").desc_nulls_last(), F.col("player_id").asc()
    )
    return (
        totals.withColumn("scorer_rank", F.row_number().over(rank))
        .where(F.col("scorer_rank") <= top)
        .select("season_id", "scorer_rank", "player_id", "points")
    )


def player_expected_points(stg_plays: DataFrame) -> DataFrame:
    """Points of each player from field goals, and what the league scores from the same shots.

    Shots are alike when season, value and distance are equal (no distance is one
    more).  They are summed by player and kind of shot first, so the league's means
    and the players' sums come from a small table.
    """
    kind = ["season_id", "shot_value", "shot_distance"]
    made = F.when(F.col("action_type") == "Made Shot", F.col("shot_value")).otherwise(0)
    by_kind = (
        stg_plays.where(F.col("action_type").isin(*SHOT_TYPES) & F.col("shot_value").isNotNull())
        .groupBy(*kind, "player_id")
        .agg(F.count(F.lit(1)).alias("shots"), F.sum(made).alias("points"))
    )
    alike = Window.partitionBy(*kind)
    expected = F.col("shots") * F.sum("points").over(alike) / F.sum("shots").over(alike)
    return _player_rows(by_kind.withColumn("expected", expected)).groupBy("season_id", "player_id").agg(
        F.sum("shots").alias("shots"), F.sum("points").alias("points"), F.sum("expected").alias("expected_points")
    )


def distance_band(distance: Column | str) -> Column:
    d = F.col(distance) if isinstance(distance, str) else distance
    expr = None
    for low, high, label in DISTANCE_BANDS:
        cond = d.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(d >= LONG_RANGE_FROM, F.lit(LONG_RANGE_LABEL))


def shot_zone_profile(stg_plays: DataFrame) -> DataFrame:
    """Shot attempts, makes and accuracy by distance band per team and season."""
    shots = stg_plays.where(
        F.col("action_type").isin(*SHOT_TYPES)
        & F.col("team_id").isNotNull()
        & (F.col("team_id") != 0)
    ).withColumn("band", distance_band("shot_distance"))
    agg = shots.groupBy("season_id", "team_id", "band").agg(
        F.count(F.lit(1)).alias("attempts"),
        _count_if(F.col("action_type") == "Made Shot").alias("makes"),
    )
    return agg.withColumn("fg_pct", F.col("makes") / F.col("attempts"))


def scored_rows(stg_plays: DataFrame) -> DataFrame:
    """Rows showing both running scores, with the scores as integers."""
    return stg_plays.where(is_scored_row("score_home", "score_away")).select(
        "game_id",
        *ORDER_KEYS,
        "quarter",
        "minutes_left",
        "seconds_left",
        "miliseconds_left",
        score_value("score_home").alias("home"),
        score_value("score_away").alias("away"),
    )


def scoring_runs(stg_plays: DataFrame) -> DataFrame:
    """Longest run of points by one side while the other did not score, per game.

    Changes between consecutive scored rows (the first against 0-0) are labelled
    by the side whose score rises.  A change in which both rise, or in which none
    rises and one falls, ends a run and counts for none; rows that change neither
    score are skipped.  Ties go to the earliest run.
    """
    rows = global_positions(scored_rows(stg_plays), ["game_id", *ORDER_KEYS])
    before = ordered_scan(rows, "game_id", ORDER_KEYS, [lag("_ph", F.col("home")), lag("_pa", F.col("away"))])
    home = F.col("home") - F.coalesce(F.col("_ph"), F.lit(0))
    away = F.col("away") - F.coalesce(F.col("_pa"), F.lit(0))
    changes = before.withColumns({"dh": home, "da": away}).withColumn(
        "side",
        F.when((F.col("dh") > 0) & (F.col("da") > 0), "none")
        .when(F.col("dh") > 0, "home")
        .when(F.col("da") > 0, "away")
        .when((F.col("dh") < 0) | (F.col("da") < 0), "none"),
    )
    starts = ordered_scan(changes, "game_id", ORDER_KEYS, [last_before("_prev_side", F.col("side"))]).withColumn(
        "_new",
        F.when((F.col("side") == "none") | ~F.col("side").eqNullSafe(F.col("_prev_side")), 1).otherwise(0)
        * F.col("side").isNotNull().cast("int"),
    )
    labelled = ordered_scan(starts, "game_id", ORDER_KEYS, [sum_upto("run_id", F.col("_new"))])
    scoring = F.col("side").isin("home", "away")
    runs = labelled.groupBy("game_id", "run_id").agg(
        F.max(F.when(scoring, F.col("side"))).alias("side"),
        F.sum(F.when(scoring, F.when(F.col("side") == "home", F.col("dh")).otherwise(F.col("da")))).alias("pts"),
    )
    earliest_best = F.when(F.col("side").isNotNull(), F.struct(F.col("pts"), -F.col("run_id")))
    return runs.groupBy("game_id").agg(F.max_by(F.struct("pts", "side"), earliest_best).alias("b")).select(
        "game_id",
        F.coalesce(F.col("b.pts"), F.lit(0)).cast("int").alias("run_points"),
        F.col("b.side").alias("run_side"),
    )


def lead_changes(stg_plays: DataFrame) -> DataFrame:
    """Lead changes and ties per game from the running score."""
    rows = scored_rows(stg_plays).withColumn("margin", F.col("home") - F.col("away"))
    sign = F.signum("margin")
    flagged = ordered_scan(
        rows,
        "game_id",
        ORDER_KEYS,
        [lag("prev_margin", F.col("margin")), last_before("prev_sign", F.when(sign != 0, sign))],
    ).withColumn("sign", sign)
    return flagged.groupBy("game_id").agg(
        F.sum(
            F.when(
                (F.col("sign") != 0) & (F.col("sign") != F.col("prev_sign")), 1
            ).otherwise(0)
        ).cast("int").alias("lead_changes"),
        F.sum(
            F.when((F.col("margin") == 0) & (F.col("prev_margin") != 0), 1).otherwise(0)
        ).cast("int").alias("times_tied"),
    )


def largest_leads(stg_plays: DataFrame) -> DataFrame:
    """Largest lead each side held in each game (at least 0)."""
    rows = scored_rows(stg_plays)
    return rows.groupBy("game_id").agg(
        F.greatest(F.max(F.col("home") - F.col("away")), F.lit(0)).cast("int").alias("home_largest_lead"),
        F.greatest(F.max(F.col("away") - F.col("home")), F.lit(0)).cast("int").alias("away_largest_lead"),
    )


def margin_timeline(stg_plays: DataFrame) -> DataFrame:
    """Score at the end of every game minute (an as-of join done with windows).

    Each scored row falls in the first minute whose end is at or after it;
    per minute the last row in event order wins, and a running maximum over
    the minutes carries the score forward to minutes without scoring.  The
    minute grid of a game is 48 minutes plus 5 per overtime period seen.
    """
    elapsed = elapsed_seconds("quarter", "minutes_left", "seconds_left", "miliseconds_left")
    shown = is_scored_row("score_home", "score_away") & elapsed.isNotNull()
    place = F.struct(*ORDER_KEYS, score_value("score_home").alias("home"), score_value("score_away").alias("away"))
    bucketed = (
        stg_plays.withColumn("minute", F.when(shown, F.greatest(F.ceil(elapsed / 60.0), F.lit(1)).cast("int")))
        .groupBy("game_id", "minute")
        .agg(F.max(F.when(shown, place)).alias("last"), F.max("quarter").alias("_q"))
    )
    # One row per game, with an entry for each minute that has scored rows.
    games = bucketed.groupBy("game_id").agg(
        F.max("_q").alias("_q"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("minute").isNotNull(), F.struct("minute", "last")))
        ).alias("_scores"),
    )
    length = F.lit(REGULATION_SECONDS // 60) + 5 * F.greatest(F.coalesce(F.col("_q"), F.lit(4)) - 4, F.lit(0))
    upto = Window.partitionBy("game_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    carried = games.withColumn("minute", F.explode(F.sequence(F.lit(1), length.cast("int")))).withColumn(
        "_asof", F.max(F.try_element_at("_scores", F.col("minute"))).over(upto)
    )
    home = F.coalesce(F.col("_asof.home"), F.lit(0))
    away = F.coalesce(F.col("_asof.away"), F.lit(0))
    return carried.select(
        "game_id",
        "minute",
        home.cast("int").alias("home_score"),
        away.cast("int").alias("away_score"),
        (home - away).cast("int").alias("margin"),
    )


# Expected results as independent DuckDB SQL (over the raw views) for the scoring analytics.

SCORED_PLAYS_CTES = STAGED_PLAYS_CTES + """,
pointed AS (
    SELECT *, CASE WHEN action_type = 'Made Shot' THEN shot_value
                   WHEN action_type = 'Free Throw' AND description NOT LIKE '%MISS%' THEN 1
                   ELSE 0 END AS points
    FROM stg_plays),
scored AS (
    SELECT game_id, action_number, action_id, quarter, minutes_left, seconds_left,
        miliseconds_left, CAST(score_home AS INTEGER) AS home, CAST(score_away AS INTEGER) AS away
    FROM stg_plays
    WHERE score_home IS NOT NULL AND score_home != '' AND score_away IS NOT NULL AND score_away != '')"""

PERIOD_SCORES_SQL = "WITH " + SCORED_PLAYS_CTES + """
SELECT game_id, quarter, team_id, max(season_id) AS season_id, max(season_type) AS season_type,
    CAST(sum(points) AS BIGINT) AS points
FROM pointed GROUP BY game_id, quarter, team_id HAVING max(points) > 0"""

PLAYER_GAME_POINTS_SQL = "WITH " + SCORED_PLAYS_CTES + """
SELECT game_id, player_id,
    first(team_id ORDER BY action_number, action_id) AS team_id,
    CAST(sum(points) AS BIGINT) AS points,
    count(*) FILTER (WHERE action_type = 'Made Shot') AS fgm,
    count(*) FILTER (WHERE action_type = 'Free Throw' AND description NOT LIKE '%MISS%') AS ftm
FROM pointed WHERE player_id IS NOT NULL AND player_id != 0 GROUP BY 1, 2"""

PLAYER_SHOOTING_TOTALS_SQL = "WITH " + SCORED_PLAYS_CTES + """,
totals AS (
    SELECT season_id, season_type, player_id, count(DISTINCT game_id) AS games,
        count(*) FILTER (WHERE action_type IN ('Made Shot', 'Missed Shot')) AS fga,
        count(*) FILTER (WHERE action_type = 'Made Shot') AS fgm,
        count(*) FILTER (WHERE action_type IN ('Made Shot', 'Missed Shot') AND shot_value = 3) AS fg3a,
        count(*) FILTER (WHERE action_type = 'Made Shot' AND shot_value = 3) AS fg3m,
        count(*) FILTER (WHERE action_type = 'Free Throw') AS fta,
        count(*) FILTER (WHERE action_type = 'Free Throw' AND description NOT LIKE '%MISS%') AS ftm
    FROM stg_plays WHERE player_id IS NOT NULL AND player_id != 0 GROUP BY 1, 2, 3)
SELECT *, 2 * (fgm - fg3m) + 3 * fg3m + ftm AS points FROM totals"""

TOP_SCORERS_BY_SEASON_SQL = "WITH " + SCORED_PLAYS_CTES + """,
totals AS (
    SELECT season_id, player_id, CAST(sum(points) AS BIGINT) AS points
    FROM pointed WHERE player_id IS NOT NULL AND player_id != 0 GROUP BY 1, 2),
ranked AS (
    SELECT season_id, CAST(row_number() OVER (
        PARTITION BY season_id ORDER BY points DESC NULLS LAST, player_id) AS INTEGER) AS scorer_rank,
        player_id, points
    FROM totals)
SELECT * FROM ranked WHERE scorer_rank <= 10"""

SHOT_ZONE_PROFILE_SQL = "WITH " + SCORED_PLAYS_CTES + """,
shots AS (
    SELECT season_id, team_id, action_type,
        CASE WHEN shot_distance BETWEEN 0 AND 3 THEN '0-3'
             WHEN shot_distance BETWEEN 4 AND 9 THEN '4-9'
             WHEN shot_distance BETWEEN 10 AND 15 THEN '10-15'
             WHEN shot_distance BETWEEN 16 AND 21 THEN '16-21'
             WHEN shot_distance >= 22 THEN '22+' END AS band
    FROM stg_plays
    WHERE action_type IN ('Made Shot', 'Missed Shot') AND team_id IS NOT NULL AND team_id != 0)
SELECT season_id, team_id, band, count(*) AS attempts,
    count(*) FILTER (WHERE action_type = 'Made Shot') AS makes,
    count(*) FILTER (WHERE action_type = 'Made Shot') / count(*) AS fg_pct
FROM shots GROUP BY 1, 2, 3"""

LARGEST_LEADS_SQL = "WITH " + SCORED_PLAYS_CTES + """
SELECT game_id, CAST(greatest(max(home - away), 0) AS INTEGER) AS home_largest_lead,
    CAST(greatest(max(away - home), 0) AS INTEGER) AS away_largest_lead
FROM scored GROUP BY game_id"""

LEAD_CHANGES_SQL = "WITH " + SCORED_PLAYS_CTES + """,
signed AS (
    SELECT game_id, action_number, action_id, home - away AS margin, sign(home - away) AS sgn,
        lag(home - away) OVER (PARTITION BY game_id ORDER BY action_number, action_id) AS prev_margin
    FROM scored),
carried AS (
    SELECT *, last_value(CASE WHEN sgn != 0 THEN sgn END IGNORE NULLS) OVER (
        PARTITION BY game_id ORDER BY action_number, action_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_sgn
    FROM signed)
SELECT game_id,
    CAST(count(*) FILTER (WHERE sgn != 0 AND sgn != prev_sgn) AS INTEGER) AS lead_changes,
    CAST(count(*) FILTER (WHERE margin = 0 AND prev_margin != 0) AS INTEGER) AS times_tied
FROM carried GROUP BY game_id"""


MARGIN_TIMELINE_SQL = "WITH " + SCORED_PLAYS_CTES + """,
timed AS (
    SELECT game_id, action_number, action_id, home, away,
        CASE WHEN quarter <= 4
             THEN (quarter - 1) * 720 + 720 - (minutes_left * 60 + seconds_left + miliseconds_left / 100.0)
             ELSE 2880 + (quarter - 5) * 300 + 300 - (minutes_left * 60 + seconds_left + miliseconds_left / 100.0)
        END AS elapsed
    FROM scored
    WHERE quarter IS NOT NULL AND minutes_left IS NOT NULL AND seconds_left IS NOT NULL
        AND miliseconds_left IS NOT NULL),
lengths AS (
    SELECT game_id, 48 + 5 * greatest(coalesce(max(quarter), 4) - 4, 0) AS len
    FROM stg_plays GROUP BY game_id),
grid AS (
    SELECT game_id, CAST(m AS INTEGER) AS minute
    FROM lengths, generate_series(1, len) AS t(m)),
carried AS (
    SELECT g.game_id, g.minute,
        arg_max(t.home, t.action_number * 1000000000 + t.action_id) AS home_score,
        arg_max(t.away, t.action_number * 1000000000 + t.action_id) AS away_score
    FROM grid g LEFT JOIN timed t ON g.game_id = t.game_id AND t.elapsed <= 60 * g.minute
    GROUP BY 1, 2)
SELECT game_id, minute, CAST(coalesce(home_score, 0) AS INTEGER) AS home_score,
    CAST(coalesce(away_score, 0) AS INTEGER) AS away_score,
    CAST(coalesce(home_score, 0) - coalesce(away_score, 0) AS INTEGER) AS margin
FROM carried"""
