"""Centroid clustering against a plain version that compares every vector with every centroid."""

import hashlib

import numpy as np

from hardwood.llm import clustering


def _plain(rows, clusters, rounds):
    """Clusters, distances and centroids by the definition; rows are (id, whole components)."""
    start = sorted(rows, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]
    centres, x = np.array([r[1] for r in start]), np.array([r[1] for r in rows])
    for turn in range(rounds + 1):
        squares = ((x[:, None] - centres[None]) ** 2).sum(axis=2)
        chosen = squares.argmin(axis=1)
        if turn < rounds:
            centres = np.array([x[chosen == c].sum(axis=0) // (chosen == c).sum() if (chosen == c).any() else centres[c] for c in range(len(centres))])
    return {r[0]: (int(c), int(s.min())) for r, c, s in zip(rows, chosen, squares, strict=True)}, centres


def _table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int, cluster string")


def test_clusters_equal_a_plain_version(spark):
    draw = np.random.default_rng(7)
    middles = draw.normal(0, 1, (9, 6))
    x = np.concatenate([middles[draw.integers(0, 9, 3000)] + draw.normal(0, 0.4, (3000, 6)), np.repeat(draw.normal(0, 1, (3, 6)), 60, axis=0)])
    rows = [(i, v.tolist(), 0, "a") for i, v in enumerate(x)]
    odd = [(9001, None, 0, "a"), (9002, [1.0] * 5, 0, "a"), (9003, [1.0, None] * 3, 0, "a"), (9004, [float("nan")] + [0.0] * 5, 0, "a"), (9005, [float("-inf")] + [0.0] * 5, 0, "a")]
    for rounds in (1, 3, 10):
        got, centres = clustering.cluster_vectors(_table(spark, rows + odd), clusters=8, rounds=rounds, size=6)
        expected, final = _plain([(r[0], np.floor(np.array(r[1]) * 1024).astype(int)) for r in rows], 8, rounds)
        assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in got.collect()} == expected
        assert (centres == final).all()


def test_few_equal_or_no_vectors(spark):
    same = [(i, [0.5, -0.001], 0, "a") for i in range(5)]
    got, centres = clustering.cluster_vectors(_table(spark, same), size=2)
    assert {(r["cluster"], r["distance"]) for r in got.collect()} == {(0, 0)} and centres.tolist() == [[512, -2]] * 5
    none, centres = clustering.cluster_vectors(_table(spark, same).limit(0), size=2)
    assert none.columns == ["vec_id", "cluster", "distance"] and none.count() == 0 and len(centres) == 0


def test_loosening_holds_for_every_point_and_is_below_the_full_move():
    draw = np.random.default_rng(2)
    saved = 0
    for _ in range(60):
        centres = draw.normal(0, 100, (4, 5))
        moved = centres + draw.normal(0, draw.choice([1, 20, 200]), (4, 5))
        radii = draw.uniform(0, 80, 4)
        bound = clustering.loosening(centres, radii, moved)
        inside = draw.normal(0, 1, (4000, 5))
        inside *= (draw.uniform(0, 1, 4000) ** 0.2 / np.linalg.norm(inside, axis=1))[:, None]
        for g in range(4):
            x = centres[g] + radii[g] * inside
            gain = np.linalg.norm(x[:, None] - centres, axis=2) - np.linalg.norm(x[:, None] - moved, axis=2)
            assert (gain.max(axis=0) <= bound[g]).all()
        full = np.linalg.norm(moved - centres, axis=1)
        assert (bound <= full * (1 + 1e-6) + 1e-6).all()
        saved += (bound < 0.7 * full).mean()
    assert saved / 60 > 0.4


def test_only_vectors_in_doubt_are_scanned():
    draw = np.random.default_rng(4)
    centres = draw.integers(-1000, 1000, (5, 8))
    x = centres[draw.integers(0, 5, 500)] + draw.integers(-200, 200, (500, 8))
    squares = clustering.squared_distances(x, centres)
    for slack in (1, 150):
        chosen, least, scan = clustering.nearest(x, np.sqrt(squares) - slack, centres)
        assert (chosen == squares.argmin(axis=1)).all() and (least == squares.min(axis=1)).all()
        assert len(scan) < 250
