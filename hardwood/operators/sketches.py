"""Approximate summaries: distinct players, shot-distance quantiles, frequent texts.

All run as ordinary grouped aggregates: each map task builds a partial sketch
(HyperLogLog++, Greenwald-Khanna) and only the sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (1% -> 5% is 5 sigma).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_players(stg_plays: DataFrame) -> DataFrame:
    """Estimated distinct players per season and type (HyperLogLog++)."""
    players = stg_plays.where(F.col("player_id").isNotNull() & (F.col("player_id") != 0))
    return players.groupBy("season_id", "season_type").agg(
        F.approx_count_distinct("player_id", rsd=DISTINCT_RSD).alias("players_estimate")
    )


def shot_distance_quantiles(stg_plays: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of shot distance per season and type."""
    shots = stg_plays.where(
        F.col("action_type").isin("Made Shot", "Missed Shot")
        & F.col("shot_distance").isNotNull()
    )
    agg = shots.groupBy("season_id", "season_type").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.percentile_approx("shot_distance", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "season_id",
        "season_type",
        "attempts",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"),
    )


def frequent_play_descriptions(stg_plays: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent descriptions with their counts.

    Counts are exact: a partial count per map task, one shuffle of distinct
    texts, then a per-partition top-k merged on the driver (``limit`` after
    ``orderBy`` plans as a take-ordered, never a full sort).
    """
    counts = (
        stg_plays.where(F.col("description").isNotNull())
        .groupBy("description")
        .agg(F.count(F.lit(1)).alias("count_estimate"))
    )
    return counts.orderBy(
        F.col("count_estimate").desc(), F.col("description").asc()
    ).limit(top)
