"""Staged frames derived from the raw tables, shared by the jobs.

These compute, in memory, exactly what the landing and staging jobs would
store: the landed rows (latest fetch, routed) staged with the same
operators.  Analytics jobs start from them so they need no prior writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.functions.plays import play_points
from hardwood.operators.ingest import kept_games, landed_gamelog_rows, plays_by_game, plays_for_worklist
from hardwood.operators.possessions import home_away_teams, possession_flags
from hardwood.operators.staging import stage_gamelogs, stage_plays
from hardwood.sources.feeds import current_game_rows, game_feed, latest_play_fetches, play_feed

#: Staged columns that the play flags are made from.
FLAG_COLUMNS = [
    "game_id",
    "season_id",
    "season_type",
    "action_number",
    "action_id",
    "quarter",
    "minutes_left",
    "team_id",
    "team_tricode",
    "location",
    "action_type",
]
SIDES = ("home_team_id", "away_team_id")

#: Staged columns that come with the flags unless a job names its own.
FLAGGED_COLUMNS = [
    "game_id",
    "game_date",
    "season_id",
    "season_type",
    "action_number",
    "action_id",
    "quarter",
    "minutes_left",
    "seconds_left",
    "miliseconds_left",
    "team_id",
    "team_tricode",
    "location",
    "action_type",
    "description",
    "shot_value",
    "score_home",
    "score_away",
]


def current_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest fetch of each league team-game row."""
    return current_game_rows(game_feed(spark, data_dir))


def landed_gamelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a gamelog load over every date lands (feed columns + folders)."""
    return landed_gamelog_rows(current_games(spark, data_dir))


def landed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a play load over every date lands (feed columns + folders)."""
    games = kept_games(current_games(spark, data_dir))
    return plays_for_worklist(play_feed(spark, data_dir), games)


def staged_gamelogs(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_gamelogs(landed_gamelogs(spark, data_dir))


def staged_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_plays(landed_plays(spark, data_dir))


def narrow_plays(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Some columns of the staged plays, which must include game_id and action_id.

    Exact repeats are dropped after choosing the columns, which lets Spark hash the
    rows instead of sorting them.
    """
    games = kept_games(current_games(spark, data_dir))
    return stage_plays(plays_for_worklist(play_feed(spark, data_dir), games, copies=True)).select(*columns).distinct()


def repeated_plays(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Some columns of the staged plays with exact repeats, for results that these do not change."""
    games = kept_games(current_games(spark, data_dir))
    return stage_plays(plays_by_game(play_feed(spark, data_dir), games)).select(*columns)


def game_sides(plays: DataFrame) -> DataFrame:
    """Home and away team of each game, from the plays of its latest fetch."""
    scores = [F.coalesce(F.col(c), F.lit("")) for c in ("scorehome", "scoreaway")]
    shown = plays.where(~scores[0].isin("", "0") | ~scores[1].isin("", "0")).select(
        "gameid",
        "fetched_at",
        F.col("teamid").alias("team_id"),
        F.col("scorehome").alias("score_home"),
        F.col("scoreaway").alias("score_away"),
        F.col("actionnumber").alias("action_number"),
        F.col("actionid").alias("action_id"),
    )
    sides = home_away_teams(shown, ("gameid", "fetched_at"))
    return latest_play_fetches(plays).join(sides, ["gameid", "fetched_at"], "left").select("gameid", *SIDES)


def flagged_plays(spark: SparkSession, data_dir: str, columns: list[str] = FLAGGED_COLUMNS) -> DataFrame:
    """Staged plays with possession flags and the backfilled team.

    ``columns`` must include FLAG_COLUMNS; ``points`` can be one of them.  The plays
    are shuffled several times, so each job names only what it uses.  For the same
    reason both teams come with the list of games and not by a join of their own,
    and repeats are dropped where that join has brought each fetch together.  Should
    one game be much larger than others, Spark splits it and shuffles once more.
    """
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", True)
    plays = play_feed(spark, data_dir)
    games = kept_games(current_games(spark, data_dir)).join(game_sides(plays), "gameid")
    kept = ("fetched_at", *SIDES)
    staged = stage_plays(plays_for_worklist(plays, games, copies=True, also=kept), also=kept)
    points = play_points("action_type", "description", "shot_value")
    return possession_flags(staged.withColumn("points", points).select(*columns, *kept).distinct().drop("fetched_at"))
