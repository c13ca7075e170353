"""Approximate and learned outputs, checked against brute force and their own equations."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from hardwood.operators import ratings, sketches, winprob
from hardwood.plans import analytics, frames


def test_approx_distinct_players_within_five_percent(spark, data_root):
    staged = frames.staged_plays(spark, f"{data_root}/sf0.01")
    est = {(r[0], r[1]): r[2] for r in sketches.approx_distinct_players(staged).collect()}
    truth = {
        (r["season_id"], r["season_type"]): r["n"]
        for r in staged.where("player_id IS NOT NULL AND player_id != 0")
        .groupBy("season_id", "season_type")
        .agg(F.countDistinct("player_id").alias("n"))
        .collect()
    }
    assert len(truth) == len(est)
    for key, n in truth.items():
        assert abs(est[key] - n) <= 0.05 * n


def test_shot_distance_quantiles_rank_bounds(spark, data_root):
    staged = frames.staged_plays(spark, f"{data_root}/sf0.01")
    shots = (
        staged.where("action_type IN ('Made Shot', 'Missed Shot') AND shot_distance IS NOT NULL")
        .select("season_id", "season_type", "shot_distance")
        .toPandas()
    )
    for r in sketches.shot_distance_quantiles(staged).collect():
        values = np.sort(
            shots[(shots.season_id == r["season_id"]) & (shots.season_type == r["season_type"])].shot_distance.values
        )
        n = len(values)
        assert r["attempts"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_frequent_descriptions_against_exact_counts(spark, data_root):
    staged = frames.staged_plays(spark, f"{data_root}/odd")
    texts = [r[0] for r in staged.select("description").collect() if r[0] is not None]
    counts = Counter(texts)
    n = len(texts)
    top = sketches.frequent_play_descriptions(staged).collect()
    assert len(top) == min(20, len(counts))
    twentieth = sorted(counts.values(), reverse=True)[min(20, len(counts)) - 1]
    for r in top:
        assert abs(r["count_estimate"] - counts[r["description"]]) <= 0.001 * n
    chosen = {r["description"] for r in top}
    for text, c in counts.items():
        if c > twentieth + 0.002 * n:
            assert text in chosen


def test_elo_against_sequential_python(spark, data_root):
    results = analytics.game_results_job(spark, f"{data_root}/sf0.01")
    games = results.where("home_team_id IS NOT NULL AND away_team_id IS NOT NULL AND winner_team_id IS NOT NULL").toPandas()
    expected = {}
    for season, g in games.sort_values(["game_date", "game_id"]).groupby("season_id"):
        r, played = {}, Counter()
        for a, b, w in zip(g.home_team_id, g.away_team_id, g.winner_team_id):
            ra, rb = r.get(a, 1500.0), r.get(b, 1500.0)
            e = 1 / (1 + 10 ** ((rb - ra) / 400))
            d = 20 * ((1.0 if w == a else 0.0) - e)
            r[a], r[b] = ra + d, rb - d
            played[a] += 1
            played[b] += 1
        for t in r:
            expected[(season, t)] = (r[t], played[t])
    got = {(x["season_id"], x["team_id"]): (x["rating"], x["games"]) for x in ratings.elo_ratings(results).collect()}
    assert got.keys() == expected.keys()
    for k, (rating, n) in expected.items():
        assert math.isclose(got[k][0], rating, rel_tol=1e-9) and got[k][1] == n


def test_simple_rating_system_is_a_fixed_point(spark, data_root):
    results = analytics.game_results_job(spark, f"{data_root}/sf0.1")
    games = results.where(
        "season_type = 'regular_season' AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL "
        "AND home_pts IS NOT NULL AND away_pts IS NOT NULL"
    ).toPandas()
    srs = {(r["season_id"], r["team_id"]): r for r in ratings.simple_rating_system(results).collect()}
    for season, g in games.groupby("season_id"):
        per_team = {}
        for h, a, m in zip(g.home_team_id, g.away_team_id, g.home_pts - g.away_pts):
            per_team.setdefault(h, []).append((m, a))
            per_team.setdefault(a, []).append((-m, h))
        for t, rows in per_team.items():
            rhs = np.mean([m + srs[(season, o)]["rating"] for m, o in rows])
            assert abs(srs[(season, t)]["rating"] - rhs) <= 1e-6 * max(1.0, abs(rhs))
            assert math.isclose(srs[(season, t)]["mov"], np.mean([m for m, _ in rows]), abs_tol=1e-9)


def test_pagerank_solves_its_equation(spark, data_root):
    results = analytics.game_results_job(spark, f"{data_root}/sf0.1")
    ranks = ratings.win_pagerank(results).toPandas()
    games = results.where(
        "season_type = 'regular_season' AND winner_team_id IS NOT NULL "
        "AND home_team_id IS NOT NULL AND away_team_id IS NOT NULL"
    ).toPandas()
    for season, g in games.groupby("season_id"):
        r = ranks[ranks.season_id == season].set_index("team_id")["rank_score"].to_dict()
        n = len(r)
        assert math.isclose(sum(r.values()), 1.0, rel_tol=1e-9)
        out = Counter()
        edges = Counter()
        for h, a, w in zip(g.home_team_id, g.away_team_id, g.winner_team_id):
            loser = a if w == h else h
            edges[(loser, w)] += 1
            out[loser] += 1
        dangling = sum(r[u] for u in r if out[u] == 0)
        for v in r:
            inflow = sum(r[u] * c / out[u] for (u, x), c in edges.items() if x == v)
            assert math.isclose(r[v], 0.15 / n + 0.85 * (inflow + dangling / n), rel_tol=1e-9)
        positions = ranks[ranks.season_id == season].sort_values("position")
        assert list(positions.rank_score) == sorted(positions.rank_score, reverse=True)


def test_win_probability_beats_base_rate_on_held_out_games(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    states = winprob.game_states(frames.flagged_plays(spark, data_dir))
    labelled = winprob.labelled_states(states).cache()
    assembler, model = winprob.fit_win_probability(labelled)
    held = winprob.score_win_probability(labelled.where("held_out = 1"), assembler, model).select(
        "home_won", "home_win_probability"
    ).toPandas()
    train_rate = labelled.where("held_out = 0").agg({"home_won": "avg"}).first()[0]
    y, p = held.home_won.values, np.clip(held.home_win_probability.values, 1e-9, 1 - 1e-9)
    model_loss = -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))
    base_loss = -np.mean(y * np.log(train_rate) + (1 - y) * np.log(1 - train_rate))
    assert len(held) > 0 and model_loss < base_loss
    assert ((p > 0.5) == (y == 1)).mean() > max(train_rate, 1 - train_rate)
