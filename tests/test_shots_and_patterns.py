"""Hot spots, patterns of plays and daily player summaries against plain versions."""

import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from hardwood.operators import activity, patterns, shots
from hardwood.plans import frames


def _plain_spots(places):
    """Hot spots by comparing all pairs of locations; places maps (x, y) to (shots, makes)."""
    total = sum(n for n, _ in places.values())
    near = {p: [q for q in places if (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2 <= 225] for p in places}
    close = {p: sum(places[q][0] for q in near[p]) for p in places}
    left = {p for p, n in close.items() if n >= 5 and n >= 0.01 * total}
    spots = []
    while left:
        spot, waiting = [], [left.pop()]
        while waiting:
            spot.append(waiting.pop())
            found = left & set(near[spot[-1]])
            left -= found
            waiting += found
        n = sum(places[p][0] for p in spot)
        middle = [sum(p[i] * places[p][0] for p in spot) / n for i in (0, 1)]
        spots.append((-n, min(spot), len(spot), n, sum(places[p][1] for p in spot), *middle))
    return [(i, *s[2:]) for i, s in enumerate(sorted(spots), 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hot_spots_equal_a_plain_version(spark, data_root, folder):
    plays = frames.staged_plays(spark, f"{data_root}/{folder}").cache()
    places = defaultdict(lambda: defaultdict(lambda: [0, 0]))
    for r in plays.where("action_type in ('Made Shot', 'Missed Shot')").collect():
        if r["xlegacy"] is not None and r["ylegacy"] is not None and r["team_id"]:
            place = places[r["season_id"], r["team_id"]][r["xlegacy"], r["ylegacy"]]
            place[0] += 1
            place[1] += r["action_type"] == "Made Shot"
    expected = {(*team, *spot) for team, found in places.items() for spot in _plain_spots(found)}
    got = {tuple(r) for r in shots.shot_hot_spots(plays).collect()}
    rounded = lambda rows: {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows}
    assert rounded(got) == rounded(expected) and got
    assert shots.shot_hot_spots(plays.limit(0)).count() == 0


def test_player_summaries_answer_any_range(spark, data_root):
    plays = frames.staged_plays(spark, f"{data_root}/sf0.01").select("game_date", "player_id").cache()
    active = defaultdict(set)
    for day, player in plays.where("player_id <> 0").distinct().collect():
        active[day].add(player)
    days = sorted(active)
    target = f"{tempfile.mkdtemp(prefix='hardwood-test-')}/players"
    activity.store_daily_players(plays.where(F.col("game_date") < days[50]), target)
    files = set(spark.read.parquet(target).inputFiles())
    activity.store_daily_players(plays.where(F.col("game_date") >= days[50]), target)  # new days leave the others alone
    assert files < set(spark.read.parquet(target).inputFiles())
    ranges = [(days[i], days[j]) for i in range(0, len(days), 9) for j in range(i, len(days), 17)]
    got = activity.active_players(spark, target, spark.createDataFrame(ranges, "first_date date, last_date date")).collect()
    assert len(got) == len(ranges)
    for first, last, estimate in got:
        exact = len(set().union(*(active[d] for d in days if first <= d <= last)))
        assert abs(estimate - exact) <= 0.02 * exact
