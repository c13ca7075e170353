"""Active players of any range of days, from small stored summaries of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.sinks.tables import partition_overwrite

#: Logarithm of a sketch's number of registers: at most 64 KB a day, with a standard error of 0.4%.
SKETCH_SIZE = 16
SUMMARY = "players binary, game_date date"


def store_daily_players(stg_plays: DataFrame, target: str) -> None:
    """Store a sketch of the players of each game date in ``stg_plays``; other dates stay as they are.

    Each date's summary must come from all of its plays.
    """
    days = stg_plays.where("player_id <> 0").groupBy("game_date").agg(
        F.hll_sketch_agg("player_id", F.lit(SKETCH_SIZE)).alias("players")
    )
    partition_overwrite(days, target, ["game_date"])


def active_players(spark: SparkSession, summaries: str, ranges: DataFrame) -> DataFrame:
    """Distinct players of each range (first_date, last_date), both days inclusive, from the stored summaries alone.

    Sketches of different days merge without counting a player twice.  A range
    without any games has no row.
    """
    days = ranges.select("first_date", "last_date", F.explode(F.sequence("first_date", "last_date")).alias("game_date"))
    return (
        days.join(spark.read.schema(SUMMARY).parquet(summaries), "game_date")
        .groupBy("first_date", "last_date")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players_estimate"))
    )
