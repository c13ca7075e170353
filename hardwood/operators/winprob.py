"""Win probability: an empirical table and a learned model over game state.

Game state per play: elapsed minute, score margin (home minus away, carried
forward from the last scored row) and whether the home team has the ball.
The model is Spark ML logistic regression, trained on the plays of games
whose hashed id falls outside a held-out slice, and it scores every play.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hardwood.functions.plays import REGULATION_SECONDS, elapsed_seconds, score_value
from hardwood.operators.ordered import last_upto, ordered_scan
from hardwood.sinks.tables import cut_lineage

MARGIN_CLIP = 20
# One game in HOLDOUT_BUCKETS is held out of training (by hashed game id).
HOLDOUT_BUCKETS = 5

FEATURES = ["margin", "time_frac", "margin_x_time", "margin_per_root_left", "home_possession"]


def empirical_win_probability(margin_timeline: DataFrame, game_results: DataFrame) -> DataFrame:
    """Share of games the home team won, by minute and margin (clipped to +-20)."""
    decided = game_results.where(
        (F.col("winner_team_id") == F.col("home_team_id"))
        | (F.col("winner_team_id") == F.col("away_team_id"))
    ).select(
        "game_id",
        (F.col("winner_team_id") == F.col("home_team_id")).cast("int").alias("home_won"),
    )
    rows = margin_timeline.join(decided, "game_id", "inner").withColumn(
        "margin_bucket",
        F.least(F.greatest(F.col("margin"), F.lit(-MARGIN_CLIP)), F.lit(MARGIN_CLIP)).cast("int"),
    )
    agg = rows.groupBy("minute", "margin_bucket").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("home_won").cast("long").alias("home_wins"),
    )
    return agg.withColumn("home_win_share", F.col("home_wins") / F.col("games"))


def game_states(flags: DataFrame) -> DataFrame:
    """Per play: elapsed seconds, carried-forward margin and home possession.

    ``flags`` are possession-flagged staged plays (backfilled ``team_id`` and
    ``home_team_id``).  NULL clocks take the last known elapsed time.
    """
    elapsed = elapsed_seconds("quarter", "minutes_left", "seconds_left", "miliseconds_left")
    base = flags.select(
        *[c for c in ("_pos", "_block") if c in flags.columns],
        "game_id",
        "action_number",
        "action_id",
        "season_id",
        "home_team_id",
        "away_team_id",
        "quarter",
        "minutes_left",
        "seconds_left",
        "miliseconds_left",
        "score_home",
        "score_away",
        F.when(F.col("team_id") == F.col("home_team_id"), 1.0).otherwise(0.0).alias("home_possession"),
    )
    states = ordered_scan(
        base,
        "game_id",
        ["action_number", "action_id"],
        [
            last_upto("elapsed", elapsed),
            last_upto("_home", score_value("score_home")),
            last_upto("_away", score_value("score_away")),
        ],
    )
    elapsed_now = F.coalesce(F.col("elapsed"), F.lit(0.0))
    minutes_left = F.greatest(F.lit(REGULATION_SECONDS) - elapsed_now, F.lit(0.0)) / 60.0
    margin = (F.coalesce(F.col("_home"), F.lit(0)) - F.coalesce(F.col("_away"), F.lit(0))).cast("double")
    return states.select(
        "game_id",
        "action_number",
        "action_id",
        "season_id",
        "home_team_id",
        "away_team_id",
        F.floor(elapsed_now / 60.0).cast("int").alias("minute"),
        margin.alias("margin"),
        F.least(elapsed_now / REGULATION_SECONDS, F.lit(1.0)).alias("time_frac"),
        (margin * F.least(elapsed_now / REGULATION_SECONDS, F.lit(1.0))).alias("margin_x_time"),
        (margin / F.sqrt(minutes_left + 1.0)).alias("margin_per_root_left"),
        "home_possession",
    )


def final_margins(states: DataFrame) -> DataFrame:
    """Final play-by-play margin of each game: the carried margin on its last row."""
    return states.groupBy("game_id").agg(
        F.max_by("margin", F.struct("action_number", "action_id")).alias("final_margin")
    )


def labelled_states(states: DataFrame) -> DataFrame:
    """Game states of decided games with the label (home won) and the split.

    The outcome is the game's final play-by-play margin, so the label and
    the in-game margins describe the same scoring; tied finals are left out.
    """
    outcome = final_margins(states).where(F.col("final_margin") != 0).select(
        "game_id", (F.col("final_margin") > 0).cast("double").alias("home_won")
    )
    bucket = F.pmod(F.xxhash64("game_id"), F.lit(HOLDOUT_BUCKETS))
    return states.join(outcome, "game_id", "inner").withColumn(
        "held_out", (bucket == 0).cast("int")
    )


def fit_win_probability(labelled: DataFrame, max_iter: int = 50):
    """Fit logistic regression on the training slice (distributed L-BFGS)."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(labelled.where(F.col("held_out") == 0))
    model = LogisticRegression(
        featuresCol="features", labelCol="home_won", maxIter=max_iter, regParam=1e-4
    ).fit(train)
    return assembler, model


def score_win_probability(states: DataFrame, assembler, model) -> DataFrame:
    """Home win probability for every play."""
    scored = model.transform(assembler.transform(states))
    return scored.select(
        *[c for c in states.columns if c not in FEATURES or c in ("margin", "home_possession")],
        vector_to_array("probability")[1].alias("home_win_probability"),
    ).drop("time_frac", "margin_x_time", "margin_per_root_left")


def win_probability_model(flags: DataFrame) -> DataFrame:
    """Train on decided games (minus the held-out slice) and score every play.

    The feature table is materialised once in the shared checkpoint folder:
    training reads it repeatedly and scoring reads it again, and the cut
    lineage keeps a lost executor from recomputing the play pipeline.
    """
    states = cut_lineage(game_states(flags))
    assembler, model = fit_win_probability(labelled_states(states))
    return score_win_probability(states, assembler, model)
