"""Team ratings: Elo, the simple rating system and win PageRank, per season.

Spark reduces the games to compact per-season inputs first (one row per
game for Elo, one row per team pair for the other two), then each season is
solved as one pandas group with numpy.  A season's size is fixed by its
schedule (teams and games), not by the volume of the feeds, so no group grows
with the data; seasons are spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0
DAMPING = 0.85

ELO_SCHEMA = "season_id string, team_id long, rating double, games long"
SRS_SCHEMA = "season_id string, team_id long, rating double, mov double, sos double"
RANK_SCHEMA = "season_id string, team_id long, rank_score double"


def _elo_season(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["game_date", "game_id"], kind="mergesort")
    ratings: dict[int, float] = {}
    games: dict[int, int] = {}
    for a, b, w in zip(pdf["home_team_id"], pdf["away_team_id"], pdf["winner_team_id"]):
        ra, rb = ratings.get(a, ELO_START), ratings.get(b, ELO_START)
        expected = 1.0 / (1.0 + 10.0 ** ((rb - ra) / ELO_SCALE))
        delta = ELO_K * ((1.0 if w == a else 0.0) - expected)
        ratings[a], ratings[b] = ra + delta, rb - delta
        games[a] = games.get(a, 0) + 1
        games[b] = games.get(b, 0) + 1
    season = pdf["season_id"].iloc[0]
    return pd.DataFrame(
        {
            "season_id": season,
            "team_id": list(ratings.keys()),
            "rating": list(ratings.values()),
            "games": [games[t] for t in ratings],
        }
    )


def elo_ratings(game_results: DataFrame) -> DataFrame:
    """End-of-season Elo per team, games applied in date order (K=20, no home edge)."""
    rated = game_results.where(
        F.col("home_team_id").isNotNull()
        & F.col("away_team_id").isNotNull()
        & F.col("winner_team_id").isNotNull()
    ).select("season_id", "game_date", "game_id", "home_team_id", "away_team_id", "winner_team_id")
    return rated.groupBy("season_id").applyInPandas(_elo_season, ELO_SCHEMA)


def _components(teams: list[int], pairs: pd.DataFrame) -> list[list[int]]:
    parent = {t: t for t in teams}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(pairs["team_id"], pairs["opp_id"]):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups: dict[int, list[int]] = {}
    for t in teams:
        groups.setdefault(find(t), []).append(t)
    return list(groups.values())


def _srs_season(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = sorted(set(pdf["team_id"]) | set(pdf["opp_id"]))
    index = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    laplacian = np.zeros((n, n))
    margins = np.zeros(n)
    games = np.zeros(n)
    for t, o, g, m in zip(pdf["team_id"], pdf["opp_id"], pdf["games"], pdf["margin"]):
        i, j = index[t], index[o]
        laplacian[i, i] += g
        laplacian[i, j] -= g
        margins[i] += m
        games[i] += g
    # r_t * n_t - sum of opponent ratings = sum of margins, plus mean 0 per component.
    constraints = []
    for group in _components(teams, pdf):
        row = np.zeros(n)
        row[[index[t] for t in group]] = 1.0
        constraints.append(row)
    system = np.vstack([laplacian, np.array(constraints)])
    target = np.concatenate([margins, np.zeros(len(constraints))])
    rating = np.linalg.lstsq(system, target, rcond=None)[0]
    mov = np.divide(margins, games, out=np.zeros(n), where=games > 0)
    return pd.DataFrame(
        {
            "season_id": pdf["season_id"].iloc[0],
            "team_id": teams,
            "rating": rating,
            "mov": mov,
            "sos": rating - mov,
        }
    )


def simple_rating_system(game_results: DataFrame) -> DataFrame:
    """Margin-of-victory rating adjusted for schedule, per regular season.

    Solves r_t = mean(margin + r_opponent) with mean 0 per connected group of
    teams.  Spark first sums games and margins per (team, opponent).
    """
    games = game_results.where(
        (F.col("season_type") == "regular_season")
        & F.col("home_team_id").isNotNull()
        & F.col("away_team_id").isNotNull()
        & F.col("home_pts").isNotNull()
        & F.col("away_pts").isNotNull()
    )
    margin = (F.col("home_pts") - F.col("away_pts")).cast("double")
    sides = games.select(
        "season_id",
        F.explode(
            F.array(
                F.struct(F.col("home_team_id").alias("team_id"), F.col("away_team_id").alias("opp_id"), margin.alias("margin")),
                F.struct(F.col("away_team_id").alias("team_id"), F.col("home_team_id").alias("opp_id"), (-margin).alias("margin")),
            )
        ).alias("s"),
    ).select("season_id", "s.*")
    pairs = sides.groupBy("season_id", "team_id", "opp_id").agg(
        F.count(F.lit(1)).alias("games"), F.sum("margin").alias("margin")
    )
    return pairs.groupBy("season_id").applyInPandas(_srs_season, SRS_SCHEMA)


def _pagerank_season(pdf: pd.DataFrame) -> pd.DataFrame:
    teams = sorted(set(pdf["loser_id"]) | set(pdf["winner_id"]))
    index = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    weights = np.zeros((n, n))
    for u, v, w in zip(pdf["loser_id"], pdf["winner_id"], pdf["weight"]):
        weights[index[u], index[v]] += w
    out = weights.sum(axis=1)
    transition = np.where(
        out[:, None] > 0, weights / np.where(out > 0, out, 1.0)[:, None], 1.0 / n
    )
    # r = (1-d)/N + d * T^T r  with dangling rows spread uniformly; solve directly.
    system = np.eye(n) - DAMPING * transition.T
    rank = np.linalg.solve(system, np.full(n, (1.0 - DAMPING) / n))
    rank = rank / rank.sum()
    return pd.DataFrame(
        {"season_id": pdf["season_id"].iloc[0], "team_id": teams, "rank_score": rank}
    )


def win_pagerank(game_results: DataFrame) -> DataFrame:
    """Stationary rank of the loser -> winner graph per regular season."""
    games = game_results.where(
        (F.col("season_type") == "regular_season")
        & F.col("winner_team_id").isNotNull()
        & F.col("home_team_id").isNotNull()
        & F.col("away_team_id").isNotNull()
    )
    edges = games.select(
        "season_id",
        F.when(F.col("winner_team_id") == F.col("home_team_id"), F.col("away_team_id"))
        .otherwise(F.col("home_team_id"))
        .alias("loser_id"),
        F.col("winner_team_id").alias("winner_id"),
    )
    weighted = edges.groupBy("season_id", "loser_id", "winner_id").agg(
        F.count(F.lit(1)).cast("double").alias("weight")
    )
    ranks = weighted.groupBy("season_id").applyInPandas(_pagerank_season, RANK_SCHEMA)
    order = Window.partitionBy("season_id").orderBy(
        F.col("rank_score").desc(), F.col("team_id").asc()
    )
    return ranks.withColumn("position", F.row_number().over(order))
