"""Sequences of plays that recur within possessions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hardwood.operators.possessions import ORDER_KEYS, numbered_plays, summed_possessions
from hardwood.sinks.tables import cut_lineage


def possession_sequences(flags: DataFrame) -> DataFrame:
    """How many possessions consist of the same action types in order, and the points of all of them.

    Rows (types, possessions, points); NULL types are left out.  There are far fewer
    different sequences than possessions.
    """
    numbered = numbered_plays(flags)
    play = F.when(F.col("action_type").isNotNull(), F.struct(*ORDER_KEYS, "action_type"))
    types = numbered.groupBy("game_id", "possession_number").agg(
        F.transform(F.sort_array(F.collect_list(play)), lambda p: p["action_type"]).alias("types")
    )
    return (
        summed_possessions(numbered)
        .select("game_id", "possession_number", F.coalesce("points", F.lit(0)).alias("points"))
        .join(types, ["game_id", "possession_number"])
        .groupBy("types")
        .agg(F.count(F.lit(1)).alias("possessions"), F.sum("points").alias("points"))
    )


def frequent_play_patterns(flags: DataFrame, min_share: float = 0.01, longest: int = 5) -> DataFrame:
    """Patterns of up to ``longest`` action types that at least ``min_share`` of all possessions contain.

    A possession contains a pattern if its plays show the types in that order, with
    any others between.  Patterns grow by one type at a time.  For each sequence only
    the first place where a pattern ends is kept: every longer match can start there.
    Patterns that are too rare are dropped before they grow, as a longer pattern is
    never more frequent.
    """
    sequences = cut_lineage(possession_sequences(flags))
    total = sequences.agg(F.coalesce(F.sum("possessions"), F.lit(0))).first()[0]
    found = sequences.withColumns({"pattern": F.array().cast("array<string>"), "after": F.lit(0)})
    levels = []
    for length in range(1, longest + 1):
        rest = F.slice("types", F.col("after") + 1, F.greatest(F.size("types") - F.col("after"), F.lit(0)))
        grown = (
            found.withColumn("rest", rest)
            .withColumn("next", F.explode(F.array_distinct("rest")))
            .select(
                "types",
                "possessions",
                "points",
                F.array_append("pattern", F.col("next")).alias("pattern"),
                (F.col("after") + F.array_position("rest", F.col("next"))).cast("int").alias("after"),
            )
        )
        frequent = (
            grown.groupBy("pattern")
            .agg(F.sum("possessions").alias("_possessions"), F.sum("points").alias("_points"))
            .where(F.col("_possessions") >= min_share * total)
        )
        frequent = cut_lineage(frequent)
        levels.append(
            frequent.select(
                F.array_join("pattern", " > ").alias("pattern"),
                F.lit(length).alias("length"),
                F.col("_possessions").alias("possessions"),
                (F.col("_points") / F.col("_possessions")).alias("mean_points"),
            )
        )
        found = grown.join(frequent.select("pattern"), "pattern", "left_semi")
    return reduce(DataFrame.unionByName, levels)
