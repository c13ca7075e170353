"""Shot analytics: totals at every level of detail, and the areas that teams shoot from."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hardwood.operators.staging import STAGED_PLAYS_CTES

MADE = "Made Shot"
SHOT_TYPES = (MADE, "Missed Shot")
CUBE = ["season_id", "season_type", "team_id", "quarter", "shot_value"]

#: Shots this close to a location count for it, and dense locations this close belong together.
RADIUS = 15
#: A dense location has this many shots within the radius, and this share of the team's.
DENSE_SHOTS, DENSE_SHARE = 5, 0.01
#: Steps from a location to all others within the radius.
NEAR = np.array([(x, y) for x in range(-RADIUS, RADIUS + 1) for y in range(-RADIUS, RADIUS + 1) if x * x + y * y <= RADIUS**2])


def shots_of(stg_plays: DataFrame) -> DataFrame:
    return stg_plays.where(F.col("action_type").isin(*SHOT_TYPES))


def shooting_cube(stg_plays: DataFrame) -> DataFrame:
    """Attempts, makes, points, accuracy and players for every subset of the CUBE dimensions.

    ``level`` names the dimensions of a row; the others are NULL.  Plays are counted
    per player and combination of all dimensions first, so that only these few rows
    are repeated for each level.
    """
    made = F.col("action_type") == MADE
    player = F.when(F.col("player_id") != 0, F.col("player_id"))
    counts = shots_of(stg_plays).groupBy(*CUBE, player.alias("player_id")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(made).alias("makes"),
        F.coalesce(F.sum(F.when(made, F.col("shot_value"))), F.lit(0)).alias("points"),
    )
    totals = counts.cube(*CUBE).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("makes").alias("makes"),
        F.sum("points").alias("points"),
        F.count_distinct("player_id").alias("players"),
        F.grouping_id().alias("_without"),
    )
    named = [F.when(F.getbit("_without", F.lit(len(CUBE) - 1 - i)) == 0, name) for i, name in enumerate(CUBE)]
    return totals.select(
        F.concat_ws(",", *named).alias("level"),
        *CUBE,
        "attempts",
        "makes",
        "points",
        (F.col("makes") / F.col("attempts")).alias("fg_pct"),
        "players",
    )


def hot_spots(places: pd.DataFrame) -> pd.DataFrame:
    """The hot spots among one team's distinct shot locations: x, y, shots and makes.

    Adds ``spot`` to dense locations, a number that all locations of a spot share,
    and leaves the others out.  Work and memory follow the number of locations, which
    the size of the floor bounds, however many shots there are.
    """
    x, y, shots = (places[c].to_numpy(np.int64) for c in ("x", "y", "shots"))
    width = 2 * (int(np.abs(y).max()) + RADIUS + 1)
    order = np.argsort(x * width + y)
    code, shots = (x * width + y)[order], shots[order]

    def at(step: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For one step, which locations have another one there, and which one it is."""
        wanted = codes + step[0] * width + step[1]
        found = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
        hit = codes[found] == wanted
        return hit, found

    close = np.zeros(len(code), np.int64)
    for step in NEAR:
        hit, found = at(step, code)
        close += np.where(hit, shots[found], 0)
    dense = (close >= DENSE_SHOTS) & (close >= DENSE_SHARE * shots.sum())
    order, code = order[dense], code[dense]
    if not len(code):
        return places.iloc[:0].assign(spot=0)
    links = [np.column_stack([np.flatnonzero(hit), found[hit]]) for hit, found in (at(s, code) for s in NEAR)]
    one, other = np.concatenate(links).T
    spot, before = np.arange(len(code)), None
    while before is None or (spot != before).any():
        before = spot.copy()
        np.minimum.at(spot, one, before[other])
        spot = spot[spot]
    return places.iloc[order].assign(spot=spot)


def shot_hot_spots(stg_plays: DataFrame) -> DataFrame:
    """Areas of any shape from which each team shoots most, per season, with their shots and centre.

    A location is dense if enough of the team's shots fall within RADIUS of it;
    dense locations that close together form one hot spot, also through chains.
    Shots are counted per location first, and a task gets one team's locations.
    """
    team = ["season_id", "team_id"]
    places = (
        shots_of(stg_plays)
        .where("xlegacy is not null and ylegacy is not null and team_id <> 0")
        .groupBy(*team, F.col("xlegacy").alias("x"), F.col("ylegacy").alias("y"))
        .agg(F.count(F.lit(1)).alias("shots"), F.count_if(F.col("action_type") == MADE).alias("makes"))
    )
    columns = [*team, "x", "y", "shots", "makes", "spot"]
    dense = places.groupBy(*team).applyInPandas(
        lambda rows: hot_spots(rows)[columns],
        "season_id string, team_id long, x long, y long, shots long, makes long, spot long",
    )
    spots = dense.groupBy(*team, "spot").agg(
        F.count(F.lit(1)).alias("locations"),
        F.sum("shots").alias("shots"),
        F.sum("makes").alias("makes"),
        F.sum(F.col("x") * F.col("shots")).alias("_x"),
        F.sum(F.col("y") * F.col("shots")).alias("_y"),
        F.min(F.struct("x", "y")).alias("_first"),
    )
    by_shots = Window.partitionBy(*team).orderBy(F.desc("shots"), "_first")
    return spots.select(
        *team,
        F.row_number().over(by_shots).alias("hot_spot"),
        "locations",
        "shots",
        "makes",
        (F.col("_x") / F.col("shots")).alias("x"),
        (F.col("_y") / F.col("shots")).alias("y"),
    )


# Expected result as independent DuckDB SQL over the raw views.
SHOOTING_CUBE_SQL = "WITH " + STAGED_PLAYS_CTES + """
SELECT concat_ws(',',
        CASE WHEN grouping(season_id) = 0 THEN 'season_id' END,
        CASE WHEN grouping(season_type) = 0 THEN 'season_type' END,
        CASE WHEN grouping(team_id) = 0 THEN 'team_id' END,
        CASE WHEN grouping(quarter) = 0 THEN 'quarter' END,
        CASE WHEN grouping(shot_value) = 0 THEN 'shot_value' END) AS level,
    season_id, season_type, team_id, quarter, shot_value, count(*) AS attempts,
    count(*) FILTER (action_type = 'Made Shot') AS makes,
    coalesce(sum(shot_value) FILTER (action_type = 'Made Shot'), 0) AS points,
    count(*) FILTER (action_type = 'Made Shot') / count(*) AS fg_pct,
    count(DISTINCT nullif(player_id, 0)) AS players
FROM stg_plays WHERE action_type IN ('Made Shot', 'Missed Shot')
GROUP BY CUBE (season_id, season_type, team_id, quarter, shot_value)"""
