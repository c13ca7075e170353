"""Jobs for the game, play, quality, rating and payment analytics.

Each takes ``(spark, data_dir)`` and returns a DataFrame computed from the
raw tables in ``data_dir`` (through the staged frames of ``plans.frames``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.functions.seasons import season_code
from hardwood.operators import (
    activity,
    games,
    lineups,
    patterns,
    payments,
    possessions,
    quality,
    ratings,
    scoring,
    shots,
    sketches,
    standings,
    winprob,
)
from hardwood.operators.ingest import game_worklist
from hardwood.plans import frames
from hardwood.session import fresh_workspace
from hardwood.sources.feeds import game_feed, league_rows, lineup_feed, play_feed, transactions

LOADED_CODES = ("2", "4", "5", "6")
POSSESSION_COLUMNS = [*frames.FLAG_COLUMNS, "points"]
LINEUP_COLUMNS = [*frames.FLAG_COLUMNS, "score_home", "score_away"]
GAME_STATE_COLUMNS = [*LINEUP_COLUMNS, "seconds_left", "miliseconds_left"]
COURT_TIME_COLUMNS = ["game_id", "action_id", "season_id", "quarter", "minutes_left", "seconds_left", "miliseconds_left"]


# Game-level analytics over staged gamelogs.

def game_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per staged game: teams, points, winner, margin, overtime."""
    return games.game_results(frames.staged_gamelogs(spark, data_dir))


def team_season_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.team_season_kpis(frames.staged_gamelogs(spark, data_dir))


def home_away_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.home_away_records(frames.staged_gamelogs(spark, data_dir))


def head_to_head_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.head_to_head(frames.staged_gamelogs(spark, data_dir))


def longest_win_streaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.longest_win_streaks(frames.staged_gamelogs(spark, data_dir))


def running_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.running_records(frames.staged_gamelogs(spark, data_dir))


def team_rest_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.team_rest_days(frames.staged_gamelogs(spark, data_dir))


def team_name_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.team_name_history(frames.staged_gamelogs(spark, data_dir))


# Data quality.

def _quarantine(spark: SparkSession, flagged: DataFrame, label: str) -> DataFrame:
    """Store flagged rows in a quarantine table and return the table."""
    path = f"{fresh_workspace(spark, label)}/quarantine/{label}"
    flagged.write.mode("overwrite").parquet(path)
    return spark.read.schema(flagged.schema).parquet(path)


def gamelog_consistency_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report of staged games whose two team rows disagree."""
    flagged = quality.gamelog_consistency_check(frames.staged_gamelogs(spark, data_dir))
    return _quarantine(spark, flagged, "gamelog_consistency")


def box_score_corrections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.box_score_corrections(game_feed(spark, data_dir))


def late_landings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_landings(game_feed(spark, data_dir))


def games_without_plays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept league games (kinds 2, 4, 5, 6) with no play-by-play rows."""
    kept = frames.current_games(spark, data_dir).where(
        season_code("season_id").isin(*LOADED_CODES)
    )
    return quality.games_without_plays(kept, play_feed(spark, data_dir))


def season_id_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed season ids with an unknown game-kind digit (every row, all leagues).

    The number of violations is logged as a warning; nothing stops the load.
    """
    violations = quality.season_id_check(game_feed(spark, data_dir))
    quality.warn_on_violations(violations, "season_id_check")
    return violations


def play_feed_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine raw play rows that fail a format check; pass the others on unchanged."""
    onward, flagged = quality.validate_play_feed(play_feed(spark, data_dir))
    checked = f"{fresh_workspace(spark, 'play_feed_checked')}/bronze/play_feed"
    onward.write.mode("overwrite").parquet(checked)
    return _quarantine(spark, flagged, "play_feed_validation")


def play_sequence_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = quality.play_sequence_check(
        frames.staged_plays(spark, data_dir)
    )
    return _quarantine(spark, flagged, "play_sequence")


def score_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-score against play-by-play points; games with a difference are stored for review."""
    compared = _quarantine(
        spark,
        quality.score_reconciliation(
            frames.staged_gamelogs(spark, data_dir), frames.staged_plays(spark, data_dir)
        ),
        "score_reconciliation",
    )
    review = f"{fresh_workspace(spark, 'score_review')}/review/score_differences"
    compared.where("diff != 0").write.mode("overwrite").parquet(review)
    return compared


# Work lists.

def game_worklist_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return game_worklist(frames.current_games(spark, data_dir))


# Possession-based analytics.

def game_home_away_teams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return possessions.home_away_teams(frames.staged_plays(spark, data_dir))


def possession_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return possessions.possession_table(frames.flagged_plays(spark, data_dir, POSSESSION_COLUMNS))


def possession_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Possessions, plays and points per possession per team, season and type."""
    return possessions.possession_summary(frames.flagged_plays(spark, data_dir, POSSESSION_COLUMNS))


def pace_by_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """League possessions per team per 48 minutes, per season and type."""
    return possessions.pace_by_season(frames.flagged_plays(spark, data_dir, POSSESSION_COLUMNS))


def team_game_possessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return possessions.team_game_possessions(frames.flagged_plays(spark, data_dir, POSSESSION_COLUMNS))


def team_offensive_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return possessions.team_offensive_ratings(frames.flagged_plays(spark, data_dir, POSSESSION_COLUMNS))


def clutch_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return possessions.clutch_scoring(frames.flagged_plays(spark, data_dir, POSSESSION_COLUMNS))


def offensive_rebound_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return possessions.offensive_rebound_rate(frames.flagged_plays(spark, data_dir, POSSESSION_COLUMNS))


def possession_end_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return possessions.possession_end_reasons(frames.flagged_plays(spark, data_dir, POSSESSION_COLUMNS))


# Scoring and flow.

def player_shooting_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.player_shooting_totals(frames.staged_plays(spark, data_dir))


def shot_zone_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.shot_zone_profile(frames.staged_plays(spark, data_dir))


def top_scorers_by_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.top_scorers_by_season(frames.staged_plays(spark, data_dir))


def period_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.period_scores(frames.staged_plays(spark, data_dir))


def player_game_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.player_game_points(frames.staged_plays(spark, data_dir))


def scoring_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.scoring_runs(
        frames.staged_plays(spark, data_dir)
    )


def lead_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.lead_changes(
        frames.staged_plays(spark, data_dir)
    )


def largest_leads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.largest_leads(frames.staged_plays(spark, data_dir))


def margin_timeline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.margin_timeline(frames.staged_plays(spark, data_dir))


def player_expected_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.player_expected_points(frames.staged_plays(spark, data_dir))


# Line-ups.

def player_plus_minus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineups.player_plus_minus(frames.staged_plays(spark, data_dir), lineup_feed(spark, data_dir))


def lineup_performance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineups.lineup_performance(frames.flagged_plays(spark, data_dir, LINEUP_COLUMNS), lineup_feed(spark, data_dir))


def adjusted_plus_minus_job(spark: SparkSession, data_dir: str) -> DataFrame:
    owned = possessions.seasoned_possessions(frames.flagged_plays(spark, data_dir, POSSESSION_COLUMNS))
    return lineups.adjusted_plus_minus(owned, lineup_feed(spark, data_dir))


def shared_court_time_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineups.shared_court_time(frames.repeated_plays(spark, data_dir, COURT_TIME_COLUMNS), lineup_feed(spark, data_dir))


# Standings as they were known, shots and patterns of plays.

def standings_as_known_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings at every month end, as known two and sixty days later."""
    feed = game_feed(spark, data_dir)
    return standings.standings_as_known(feed, standings.month_end_views(league_rows(feed)))


def shooting_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = frames.narrow_plays(spark, data_dir, ["game_id", "action_id", "action_type", "player_id", *shots.CUBE])
    return shots.shooting_cube(plays)


def shot_hot_spots_job(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["game_id", "action_id", "action_type", "season_id", "team_id", "xlegacy", "ylegacy"]
    return shots.shot_hot_spots(frames.narrow_plays(spark, data_dir, columns))


def frequent_play_patterns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.frequent_play_patterns(frames.flagged_plays(spark, data_dir, POSSESSION_COLUMNS))


def active_players_in_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players active in the 30 days up to each game date, from summaries that are stored first."""
    summaries = f"{fresh_workspace(spark, 'active_players')}/gold/daily_players"
    activity.store_daily_players(frames.narrow_plays(spark, data_dir, ["game_id", "action_id", "game_date", "player_id"]), summaries)
    days = spark.read.schema(activity.SUMMARY).parquet(summaries).select(F.col("game_date").alias("last_date"))
    return activity.active_players(spark, summaries, days.withColumn("first_date", F.date_sub("last_date", 29)))


# Sketches.

def approx_distinct_players_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_players(frames.staged_plays(spark, data_dir))


def shot_distance_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.shot_distance_quantiles(frames.staged_plays(spark, data_dir))


def frequent_play_descriptions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.frequent_play_descriptions(frames.staged_plays(spark, data_dir))


# Ratings and win probability.

def elo_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.elo_ratings(game_results_job(spark, data_dir))


def simple_rating_system_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.simple_rating_system(game_results_job(spark, data_dir))


def win_pagerank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.win_pagerank(game_results_job(spark, data_dir))


def empirical_win_probability_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return winprob.empirical_win_probability(
        margin_timeline_job(spark, data_dir), game_results_job(spark, data_dir)
    )


def win_probability_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return winprob.win_probability_model(frames.flagged_plays(spark, data_dir, GAME_STATE_COLUMNS))


# Payments.

def distinct_payment_methods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.distinct_payment_methods(transactions(spark, data_dir))


def payment_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_totals(transactions(spark, data_dir))


def payment_pivot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per method with one diagonal cell column per method value."""
    return payments.payment_pivot(transactions(spark, data_dir))

