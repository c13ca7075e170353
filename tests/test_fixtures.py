"""Hand-built fixtures with hand-derived expected values (all rows made up for the tests)."""

import datetime as dt

import pytest

from hardwood import schemas
from hardwood.functions.plays import minutes_left, repaired_action_type
from hardwood.functions.seasons import season_label
from hardwood.operators.ingest import landed_gamelog_rows
from hardwood.operators.payments import payment_columns, payment_totals
from hardwood.operators.staging import stage_gamelogs, stage_plays
from hardwood.operators.standings import season_overview, season_overview_lookup
from hardwood.sources.feeds import current_game_rows

FETCH = dt.datetime(2024, 11, 1, 7, 0, 0)

# One game: team 10 (HOM) at home, team 20 (AWY) away, team 0 has tricode ''.
# Columns: id, number, period, clock, team, location, type, description,
# score home, score away -> expected team, oreb, home, clutch, end.
PLAYS = [
    (1, 1, 1, "12:00", 0, "", "period", "Start", "0", "0", None, 0, 0, 0, 0),
    (2, 2, 1, "11:43", 10, "h", "Made Shot", "Layup", "2", "0", 10, 0, 1, 0, 1),
    (3, 3, 1, "11:20", 20, "v", "Missed Shot", "MISS Jumper", "", "", 20, 0, 0, 0, 0),
    (4, 4, 1, "11:18", 20, "v", "Rebound", "Rebound", "", "", 20, 1, 0, 0, 0),
    (5, 5, 1, "11:10", 20, "v", "Made Shot", "Dunk", "2", "2", 20, 0, 0, 0, 0),
    (6, 6, 1, "11:10", 10, "h", "Foul", "Shooting", "", "", 10, 0, 1, 0, 0),
    (7, 7, 1, "11:10", 20, "v", "Free Throw", "1 of 1", "2", "3", 20, 0, 0, 0, 1),
    (8, 8, 1, "10:50", 10, "h", "Missed Shot", "MISS Layup", "", "", 10, 0, 1, 0, 1),
    (9, 8, 1, "10:50", 20, "v", "", "BLOCK", "", "", 20, 0, 0, 0, 0),
    (10, 9, 1, "10:48", 10, "h", "Rebound", "Rebound", "", "", 10, 0, 1, 0, 0),
    (11, 10, 1, "10:40", 10, "h", "Free Throw", "MISS 1 of 2", "", "", 10, 0, 1, 0, 0),
    (12, 11, 1, "10:40", 0, "h", "Rebound", "Team", "", "", 10, 1, 1, 0, 0),
    (13, 12, 1, "10:40", 10, "h", "Free Throw", "2 of 2", "3", "3", 10, 0, 1, 0, 0),
    (14, 13, 1, "10:40", 20, "v", "Substitution", "SUB", "", "", 20, 0, 0, 0, 0),
    (15, 14, 4, "05:00", 20, "v", "Turnover", "Bad Pass", "", "", 20, 0, 0, 0, 1),
    (16, 14, 4, "05:00", 10, "h", "", "STEAL", "", "", 10, 0, 1, 0, 0),
    (17, 15, 4, "04:59", 10, "h", "Made Shot", "Layup", "5", "3", 10, 0, 1, 1, 1),
    (18, 16, 4, "04:50", 20, "v", "Foul", "Offensive", "", "", 20, 0, 0, 1, 0),
    (19, 17, 4, "04:50", 20, "v", "Turnover", "Foul", "", "", 20, 0, 0, 1, 1),
    (20, 18, 4, "00:30", 10, "h", "Free Throw", "Technical", "6", "3", 10, 0, 1, 1, 0),
    (21, 19, 4, "00:10", 10, "h", "Missed Shot", "MISS Jumper", "", "", 10, 0, 1, 1, 1),
    (22, 20, 4, "00:08", 0, "v", "Rebound", "Team", "", "", 20, 0, 0, 1, 0),
    (23, 21, 5, "00:01", 20, "v", "Missed Shot", "MISS Jumper", "", "", 20, 0, 0, 0, 0),
]
TRICODE = {0: "", 10: "HOM", 20: "AWY"}


def landed_fixture(spark, rows=PLAYS, game="0022400001"):
    data = []
    for (aid, num, period, clock, team, loc, typ, desc, sh, sa, *_rest) in rows:
        mm, ss = clock.split(":")
        data.append(
            (game, num, aid, f"PT{mm}M{ss}.00S", period, team, TRICODE[team], 0, "",
             0, 0, 0, "", 0, sh, sa, loc, desc, typ, "", 2 if typ == "Made Shot" else 0,
             "2024-25", "regular_season", "2024-11-01")
        )
    return spark.createDataFrame(data, schemas.LANDED_PLAY_WITH_PATH)


def test_block_and_steal_repair(spark):
    staged = {r["action_id"]: r["action_type"] for r in stage_plays(landed_fixture(spark)).collect()}
    assert staged[9] == "Block" and staged[16] == "Steal"


def _game_rows(code, date, winner, loser, game):
    def row(team, wl, home):
        name = f"Team {team}"
        matchup = f"{team} vs. {winner if team == loser else loser}" if home else f"{team} @ {winner if team == loser else loser}"
        return (f"{code}2024", 100 + ord(team), team * 3, name, game, date, matchup, wl,
                240, 100, 40, 80, 0.5, 10, 30, 0.33, 10, 12, 0.8, 10, 30, 40, 20, 5, 5, 12, 18,
                0.0, "00", FETCH)
    if winner is None:
        return [row("A", None, True), row("D", None, False)]
    return [row(winner, "W", True), row(loser, "L", False)]


def test_standings_ranks_and_records(spark):
    games = [
        ("1", "2024-10-05", "D", "A"), ("2", "2024-10-22", "A", "B"), ("2", "2024-10-23", "A", "C"),
        ("2", "2024-10-24", "B", "C"), ("2", "2024-10-25", "C", "D"), ("2", "2024-10-26", None, None),
        ("6", "2024-12-17", "D", "A"), ("5", "2025-04-15", "B", "C"), ("4", "2025-04-20", "A", "B"),
    ]
    rows = []
    for i, (code, date, w, lo) in enumerate(games):
        rows += _game_rows(code, date, w, lo, f"00{code}2400{i:03d}")
    feed = spark.createDataFrame(rows, schemas.GAME_FEED)
    staged = stage_gamelogs(landed_gamelog_rows(current_game_rows(feed)))
    got = {
        (r["season_type"], r["team_name"]): (r["rnk"], r["wl_record"])
        for r in season_overview(staged).collect()
    }
    assert got == {
        ("regular_season", "Team A"): (1, "2-0"),
        ("regular_season", "Team B"): (2, "1-1"),
        ("regular_season", "Team C"): (2, "1-2"),
        ("regular_season", "Team D"): (3, "0-1"),
        ("post_season", "Team A"): (1, "1-0"),
        ("post_season", "Team B"): (1, "1-1"),
        ("post_season", "Team C"): (2, "0-1"),
    }
    lookup = season_overview_lookup(season_overview(staged), "2024-25", "regular_season").collect()
    assert [r["rnk"] for r in lookup] == sorted(r["rnk"] for r in lookup)
    assert season_overview_lookup(season_overview(staged), "2024-25", "REGULAR_SEASON").count() == 0


def test_latest_fetch_wins_and_repeats_count_once(spark):
    early = _game_rows("2", "2024-10-22", "A", "B", "0022400001")
    late = [r[:-1] + (FETCH + dt.timedelta(days=1),) for r in early]
    in_progress = [r[:7] + (None,) + r[8:-1] + (FETCH - dt.timedelta(hours=2),) for r in early]
    feed = spark.createDataFrame(early + early + late + in_progress, schemas.GAME_FEED)
    rows = current_game_rows(feed).collect()
    assert len(rows) == 2 and {r["fetched_at"] for r in rows} == {FETCH + dt.timedelta(days=1)}


def test_payment_pivot_is_diagonal(spark):
    rows = [
        ("user1", "id1", "visa", 27),
        ("user2", "id2", "visa", 54),
        ("user3", "id3", "paypal", 12),
        ("user1", "id4", "paypal", 99),
        ("user4", "id5", "mastercard", 45),
        ("user2", "id6", "mastercard", 18),
    ]
    tx = spark.createDataFrame(rows, schemas.TRANSACTIONS)
    pivot = payment_columns(tx, ["visa", "paypal", "mastercard"])
    got = {r["payment_method"]: r.asDict() for r in pivot.collect()}
    assert got["mastercard"]["total_payment"] == 63 and got["paypal"]["total_payment"] == 111
    assert got["visa"]["total_payment"] == 81
    assert got["visa"]["visa_payment_method"] == 81 and got["visa"]["paypal_payment_method"] is None
    for method, row in got.items():
        cells = [v for k, v in row.items() if k.endswith("_payment_method") and v is not None]
        assert cells == [row["total_payment"]]


def test_payment_totals_null_group_and_repeats(spark):
    tx = spark.createDataFrame(
        [("u1", "id1", None, 5), ("u1", "id1", None, 5), ("u2", "id2", None, None), ("u3", "id3", "x", None)],
        schemas.TRANSACTIONS,
    )
    got = {r["payment_method"]: r["total_payment"] for r in payment_totals(tx).collect()}
    assert got == {None: 5, "x": None}


@pytest.mark.parametrize(
    "day,label",
    [("2024-09-30", "2023-24"), ("2024-10-01", "2024-25"), ("1999-10-01", "1999-00"), ("2000-01-15", "1999-00")],
)
def test_season_label(spark, day, label):
    row = spark.createDataFrame([(dt.date.fromisoformat(day),)], "d date").select(season_label("d")).first()
    assert row[0] == label


def test_clock_parts_and_failure(spark):
    df = spark.createDataFrame([("PT11M43.50S",), (None,)], "clock string")
    assert [r[0] for r in df.select(minutes_left("clock")).collect()] == [11, None]
    with pytest.raises(Exception):
        spark.createDataFrame([("",)], "clock string").select(minutes_left("clock")).collect()


@pytest.mark.parametrize(
    "typ,desc,expected",
    [("", "BLK STL", "Block"), ("", "block", ""), (None, "BLOCK", None), ("Foul", "BLOCK", "Foul"), ("", "Steal", "Steal")],
)
def test_action_type_repair(spark, typ, desc, expected):
    df = spark.createDataFrame([(typ, desc)], "t string, d string")
    assert df.select(repaired_action_type("t", "d")).first()[0] == expected
