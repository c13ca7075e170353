"""Game- and team-level analytics over staged gamelogs.

Every function takes staged gamelog rows (team x game).  Per-game work is
grouped or windowed by ``game_id`` (two rows per game); per-team work by
(season, type, team), where a team plays a bounded number of games.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hardwood.operators.ordered import lag, ordered_scan, sum_upto
from hardwood.operators.sequence import global_positions
from hardwood.operators.staging import STAGED_GAMELOGS_CTES

TEAM_SEASON = ["season_id", "season_type", "team_id"]


def is_home_row(matchup: Column | str = "matchup") -> Column:
    m = F.col(matchup) if isinstance(matchup, str) else matchup
    return m.contains(" vs. ")


def is_away_row(matchup: Column | str = "matchup") -> Column:
    m = F.col(matchup) if isinstance(matchup, str) else matchup
    return m.contains(" @ ")


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def game_results(stg_gamelogs: DataFrame) -> DataFrame:
    """One row per game: home and away team and points, winner, margin, overtime."""
    home, away, won = is_home_row(), is_away_row(), F.col("wl") == "W"
    per_game = stg_gamelogs.groupBy("game_id").agg(
        F.max("season_id").alias("season_id"),
        F.max("season_type").alias("season_type"),
        F.max("game_date").alias("game_date"),
        F.max(F.when(home, F.col("team_id"))).alias("home_team_id"),
        F.max(F.when(away, F.col("team_id"))).alias("away_team_id"),
        F.max(F.when(home, F.col("pts"))).alias("home_pts"),
        F.max(F.when(away, F.col("pts"))).alias("away_pts"),
        F.max(F.when(home, F.col("min"))).alias("_home_min"),
        _count_if(won).alias("_wins"),
        F.max(F.when(won, F.col("team_id"))).alias("_winner"),
    )
    return per_game.select(
        "game_id",
        "season_id",
        "season_type",
        "game_date",
        "home_team_id",
        "away_team_id",
        "home_pts",
        "away_pts",
        F.when(F.col("_wins") == 1, F.col("_winner")).alias("winner_team_id"),
        (F.col("home_pts") - F.col("away_pts")).cast("int").alias("margin"),
        F.when(F.col("_home_min") > 240, 1).otherwise(0).alias("overtime"),
    )


def team_season_kpis(stg_gamelogs: DataFrame) -> DataFrame:
    """Per team, season and type: record, scoring, true shooting and pace.

    The opponent of a row is the other row of its game; a row counts for the
    opponent means only when its game has exactly one other row.  Computed
    with a per-game window (no self-join), so a game never fans out.
    """
    game = Window.partitionBy("game_id")
    own_known = F.when(F.col("pts").isNotNull(), 1).otherwise(0)
    with_opp = stg_gamelogs.withColumns(
        {
            "_rows": F.count(F.lit(1)).over(game),
            "_pts_sum": F.sum("pts").over(game),
            "_pts_known": F.count("pts").over(game),
        }
    ).withColumn(
        "opp_pts",
        F.when(
            (F.col("_rows") == 2) & (F.col("_pts_known") - own_known == 1),
            F.col("_pts_sum") - F.coalesce(F.col("pts"), F.lit(0)),
        ),
    )
    agg = with_opp.groupBy(*TEAM_SEASON).agg(
        F.count(F.lit(1)).alias("games"),
        _count_if(F.col("wl") == "W").alias("wins"),
        _count_if(F.col("wl") == "L").alias("losses"),
        F.avg("pts").alias("pts_per_game"),
        F.avg("opp_pts").alias("opp_pts_per_game"),
        F.avg(F.col("pts") - F.col("opp_pts")).alias("net_per_game"),
        F.sum("pts").alias("_pts"),
        F.sum("fga").alias("_fga"),
        F.sum("fta").alias("_fta"),
        F.avg(
            F.col("fga") - F.col("oreb") + F.col("tov") + 0.44 * F.col("fta")
        ).alias("poss_per_game"),
    )
    divisor = 2 * (F.col("_fga") + 0.44 * F.col("_fta"))
    return agg.select(
        *TEAM_SEASON,
        "games",
        "wins",
        "losses",
        "pts_per_game",
        "opp_pts_per_game",
        "net_per_game",
        F.when(divisor != 0, F.col("_pts") / divisor).alias("ts_pct"),
        "poss_per_game",
    )


def home_away_records(stg_gamelogs: DataFrame) -> DataFrame:
    """Home and away win-loss splits per team, season and type."""
    home, away = is_home_row(), is_away_row()
    won, lost = F.col("wl") == "W", F.col("wl") == "L"
    return stg_gamelogs.groupBy(*TEAM_SEASON).agg(
        _count_if(home & won).alias("home_wins"),
        _count_if(home & lost).alias("home_losses"),
        _count_if(away & won).alias("away_wins"),
        _count_if(away & lost).alias("away_losses"),
    )


def head_to_head(stg_gamelogs: DataFrame) -> DataFrame:
    """Season series per pair of teams (lower id first): games and wins of each."""
    per_game = stg_gamelogs.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.countDistinct("team_id").alias("_teams"),
        F.max("season_id").alias("season_id"),
        F.max("season_type").alias("season_type"),
        F.min("team_id").alias("team_a"),
        F.max("team_id").alias("team_b"),
        F.min_by("wl", "team_id").alias("_wl_a"),
        F.max_by("wl", "team_id").alias("_wl_b"),
    )
    paired = per_game.where((F.col("_rows") == 2) & (F.col("_teams") == 2))
    return paired.groupBy("season_id", "season_type", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        _count_if(F.col("_wl_a") == "W").alias("team_a_wins"),
        _count_if(F.col("_wl_b") == "W").alias("team_b_wins"),
    )


def _team_game_order() -> Window:
    return Window.partitionBy(*TEAM_SEASON).orderBy("game_date", "game_id")


def longest_win_streaks(stg_gamelogs: DataFrame) -> DataFrame:
    """Longest run of consecutive wins per team, season and type, with its end date.

    Gaps and islands: the running count of non-wins labels each run; the
    run length so far is a running sum inside a label.  The earliest row
    reaching the longest length ends the earliest longest run.
    """
    ordered = _team_game_order()
    won = F.when(F.col("wl") == "W", 1).otherwise(0)
    labelled = stg_gamelogs.withColumn(
        "_breaks",
        F.sum(1 - won).over(ordered.rowsBetween(Window.unboundedPreceding, 0)),
    )
    run = Window.partitionBy(*TEAM_SEASON, "_breaks").orderBy("game_date", "game_id")
    scored = labelled.withColumn(
        "_run", F.sum(won).over(run.rowsBetween(Window.unboundedPreceding, 0))
    )
    best = scored.groupBy(*TEAM_SEASON).agg(
        F.max("_run").cast("int").alias("longest_win_streak"),
        F.min_by(
            "game_date", F.struct(-F.col("_run"), F.col("game_date"), F.col("game_id"))
        ).alias("_end"),
    )
    return best.select(
        *TEAM_SEASON,
        "longest_win_streak",
        F.when(F.col("longest_win_streak") > 0, F.col("_end")).alias("streak_end_date"),
    )


def running_records(stg_gamelogs: DataFrame) -> DataFrame:
    """Wins and losses to date after every team game."""
    ordered = _team_game_order()
    to_date = ordered.rowsBetween(Window.unboundedPreceding, 0)
    return stg_gamelogs.select(
        *TEAM_SEASON,
        "game_id",
        "game_date",
        F.row_number().over(ordered).alias("game_number"),
        F.sum(F.when(F.col("wl") == "W", 1).otherwise(0)).over(to_date).cast("int").alias("wins_to_date"),
        F.sum(F.when(F.col("wl") == "L", 1).otherwise(0)).over(to_date).cast("int").alias("losses_to_date"),
    )


def team_rest_days(stg_gamelogs: DataFrame) -> DataFrame:
    """Win share by days of rest before a game, per season (both types together)."""
    ordered = Window.partitionBy("team_id", "season_id").orderBy("game_date", "game_id")
    rested = stg_gamelogs.withColumn(
        "rest_days",
        (F.datediff("game_date", F.lag("game_date").over(ordered)) - 1).cast("int"),
    )
    agg = rested.groupBy("season_id", "rest_days").agg(
        F.count(F.lit(1)).alias("games"),
        _count_if(F.col("wl") == "W").alias("wins"),
        _count_if(F.col("wl").isin("W", "L")).alias("_decided"),
    )
    return agg.select(
        "season_id",
        "rest_days",
        "games",
        "wins",
        F.when(F.col("_decided") > 0, F.col("wins") / F.col("_decided")).alias("win_share"),
    )


def team_name_history(stg_gamelogs: DataFrame) -> DataFrame:
    """Versions of each team's name and abbreviation with the dates from which and until which they hold.

    A version lasts as long as both stay exactly the same from game to game; a
    name that returns starts a new one.  The latest has no end.
    """
    order = ["game_date", "game_id"]
    rows = global_positions(stg_gamelogs.select("team_id", *order, "team_name", "team_abbreviation"), ["team_id", *order])
    names = F.struct("team_name", "team_abbreviation")
    changed = (~names.eqNullSafe(F.col("before"))).cast("int")
    seen = ordered_scan(rows, "team_id", order, [lag("before", names)])
    versions = (
        ordered_scan(seen, "team_id", order, [sum_upto("version", changed)])
        .groupBy("team_id", F.col("version").cast("int").alias("version"), "team_name", "team_abbreviation")
        .agg(F.min("game_date").alias("valid_from"), F.count(F.lit(1)).alias("games"))
    )
    later = F.lead("valid_from").over(Window.partitionBy("team_id").orderBy("version"))
    return versions.withColumn("valid_to", later).select(
        "team_id", "version", "team_name", "team_abbreviation", "valid_from", "valid_to", "games"
    )


# Expected results as independent DuckDB SQL (over the raw views) for the game analytics.

GAME_RESULTS_CTES = STAGED_GAMELOGS_CTES + """,
game_results AS (
    SELECT game_id, max(season_id) AS season_id, max(season_type) AS season_type,
        max(game_date) AS game_date,
        max(CASE WHEN matchup LIKE '% vs. %' THEN team_id END) AS home_team_id,
        max(CASE WHEN matchup LIKE '% @ %' THEN team_id END) AS away_team_id,
        max(CASE WHEN matchup LIKE '% vs. %' THEN pts END) AS home_pts,
        max(CASE WHEN matchup LIKE '% @ %' THEN pts END) AS away_pts,
        CASE WHEN count(*) FILTER (WHERE wl = 'W') = 1
             THEN max(CASE WHEN wl = 'W' THEN team_id END) END AS winner_team_id,
        max(CASE WHEN matchup LIKE '% vs. %' THEN pts END)
            - max(CASE WHEN matchup LIKE '% @ %' THEN pts END) AS margin,
        CASE WHEN max(CASE WHEN matchup LIKE '% vs. %' THEN "min" END) > 240 THEN 1 ELSE 0 END AS overtime
    FROM stg_gamelogs GROUP BY game_id)"""

GAME_RESULTS_SQL = "WITH " + GAME_RESULTS_CTES + "\nSELECT * FROM game_results"

TEAM_SEASON_KPIS_SQL = "WITH " + STAGED_GAMELOGS_CTES + """,
opp AS (
    SELECT g.game_id, g.team_id,
        CASE WHEN count(o.team_id) = 1 THEN max(o.pts) END AS opp_pts
    FROM stg_gamelogs g LEFT JOIN stg_gamelogs o
        ON g.game_id = o.game_id AND g.team_id != o.team_id
    GROUP BY g.game_id, g.team_id)
SELECT season_id, season_type, g.team_id, count(*) AS games,
    count(*) FILTER (WHERE wl = 'W') AS wins, count(*) FILTER (WHERE wl = 'L') AS losses,
    avg(pts) AS pts_per_game, avg(opp_pts) AS opp_pts_per_game,
    avg(pts - opp_pts) AS net_per_game,
    CASE WHEN 2 * (sum(fga) + 0.44 * sum(fta)) != 0
         THEN sum(pts) / (2 * (sum(fga) + 0.44 * sum(fta))) END AS ts_pct,
    avg(fga - oreb + tov + 0.44 * fta) AS poss_per_game
FROM stg_gamelogs g JOIN opp USING (game_id, team_id)
GROUP BY season_id, season_type, g.team_id"""

HOME_AWAY_RECORDS_SQL = "WITH " + STAGED_GAMELOGS_CTES + """
SELECT season_id, season_type, team_id,
    count(*) FILTER (WHERE matchup LIKE '% vs. %' AND wl = 'W') AS home_wins,
    count(*) FILTER (WHERE matchup LIKE '% vs. %' AND wl = 'L') AS home_losses,
    count(*) FILTER (WHERE matchup LIKE '% @ %' AND wl = 'W') AS away_wins,
    count(*) FILTER (WHERE matchup LIKE '% @ %' AND wl = 'L') AS away_losses
FROM stg_gamelogs GROUP BY 1, 2, 3"""

HEAD_TO_HEAD_SQL = "WITH " + STAGED_GAMELOGS_CTES + """,
pairs AS (
    SELECT a.season_id, a.season_type, a.team_id AS team_a, b.team_id AS team_b,
        a.wl AS wl_a, b.wl AS wl_b
    FROM stg_gamelogs a JOIN stg_gamelogs b
        ON a.game_id = b.game_id AND a.team_id < b.team_id
    WHERE a.game_id IN (SELECT game_id FROM stg_gamelogs GROUP BY game_id
                        HAVING count(*) = 2 AND count(DISTINCT team_id) = 2))
SELECT season_id, season_type, team_a, team_b, count(*) AS games,
    count(*) FILTER (WHERE wl_a = 'W') AS team_a_wins,
    count(*) FILTER (WHERE wl_b = 'W') AS team_b_wins
FROM pairs GROUP BY 1, 2, 3, 4"""

RUNNING_RECORDS_SQL = "WITH " + STAGED_GAMELOGS_CTES + """
SELECT season_id, season_type, team_id, game_id, game_date,
    CAST(row_number() OVER w AS INTEGER) AS game_number,
    CAST(sum(CASE WHEN wl = 'W' THEN 1 ELSE 0 END) OVER w AS INTEGER) AS wins_to_date,
    CAST(sum(CASE WHEN wl = 'L' THEN 1 ELSE 0 END) OVER w AS INTEGER) AS losses_to_date
FROM stg_gamelogs
WINDOW w AS (PARTITION BY season_id, season_type, team_id ORDER BY game_date, game_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

TEAM_REST_DAYS_SQL = "WITH " + STAGED_GAMELOGS_CTES + """,
rested AS (
    SELECT season_id, wl,
        CAST(game_date - lag(game_date) OVER (
            PARTITION BY team_id, season_id ORDER BY game_date, game_id) - 1 AS INTEGER) AS rest_days
    FROM stg_gamelogs)
SELECT season_id, rest_days, count(*) AS games, count(*) FILTER (WHERE wl = 'W') AS wins,
    CASE WHEN count(*) FILTER (WHERE wl IN ('W', 'L')) > 0
         THEN count(*) FILTER (WHERE wl = 'W') / count(*) FILTER (WHERE wl IN ('W', 'L')) END AS win_share
FROM rested GROUP BY 1, 2"""

LONGEST_WIN_STREAKS_SQL = "WITH " + STAGED_GAMELOGS_CTES + """,
numbered AS (
    SELECT season_id, season_type, team_id, game_date, game_id, wl,
        row_number() OVER (PARTITION BY season_id, season_type, team_id ORDER BY game_date, game_id) AS rn
    FROM stg_gamelogs),
islands AS (
    SELECT *, rn - row_number() OVER (
        PARTITION BY season_id, season_type, team_id ORDER BY game_date, game_id) AS grp
    FROM numbered WHERE wl = 'W'),
runs AS (
    SELECT season_id, season_type, team_id, grp, count(*) AS len, max(rn) AS last_rn,
        arg_max(game_date, rn) AS end_date
    FROM islands GROUP BY 1, 2, 3, 4),
best AS (
    SELECT season_id, season_type, team_id, CAST(len AS INTEGER) AS longest_win_streak,
        end_date AS streak_end_date,
        row_number() OVER (PARTITION BY season_id, season_type, team_id ORDER BY len DESC, last_rn) AS pick
    FROM runs),
teams AS (SELECT DISTINCT season_id, season_type, team_id FROM stg_gamelogs)
SELECT t.season_id, t.season_type, t.team_id,
    coalesce(b.longest_win_streak, 0) AS longest_win_streak, b.streak_end_date
FROM teams t LEFT JOIN best b
    ON t.season_id = b.season_id AND t.season_type = b.season_type AND t.team_id = b.team_id
    AND b.pick = 1"""
