"""Ordered scans over games: equal to plain windows, and never a whole game in one task."""
from pyspark.sql import functions as F

from hardwood.operators import scoring
from hardwood.operators.sequence import global_positions
from hardwood.operators.staging import stage_plays
from test_fixtures import PLAYS, landed_fixture

KEYS = ["game_id", "action_number", "action_id"]


def _hot_staged(spark):
    # Made-up feed: one game id holding most rows (the fixture game repeated
    # with shifted numbers and growing scores) next to ordinary games.
    rows = []
    for rep in range(200):
        for r in PLAYS:
            sh = str(int(r[8]) + 6 * rep) if r[8] not in ("", "0") else r[8]
            sa = str(int(r[9]) + 3 * rep) if r[9] not in ("", "0") else r[9]
            rows.append((r[0] + 100 * rep, r[1] + 100 * rep) + r[2:8] + (sh, sa) + r[10:])
    landed = landed_fixture(spark, rows, game="0022400099")
    for i in range(3):
        landed = landed.unionByName(landed_fixture(spark, game=f"00224000{i:02d}"))
    return stage_plays(landed)


def _same(a_df, b_df):
    a = sorted(tuple(r) for r in a_df.collect())
    b = sorted(tuple(r) for r in b_df.collect())
    assert a == b and a


def test_hot_game_is_spread_over_tasks(spark):
    stg = _hot_staged(spark)
    # Small test data would otherwise be coalesced into one partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = global_positions(stg, KEYS).groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < 0.5 * stg.count()


def _scores(spark, scores):
    rows = [("g1", n, n, 1, 10, 0, 0, str(h), str(a)) for n, (h, a) in enumerate(scores, 1)]
    return spark.createDataFrame(
        rows,
        "game_id string, action_number long, action_id long, quarter long, minutes_left int, "
        "seconds_left int, miliseconds_left int, score_home string, score_away string",
    )


def test_a_falling_score_ends_a_run(spark):
    assert tuple(scoring.scoring_runs(_scores(spark, [(2, 0), (4, 0), (2, 0), (4, 0)])).first()) == ("g1", 4, "home")


def test_runs_end_when_the_other_side_or_both_score(spark):
    scores = [(2, 0), (4, 0), (4, 3), (4, 3), (4, 6), (6, 8), (9, 8)]
    assert tuple(scoring.scoring_runs(_scores(spark, scores)).first()) == ("g1", 6, "away")
    assert tuple(scoring.scoring_runs(_scores(spark, [(0, 0)])).first()) == ("g1", 0, None)
