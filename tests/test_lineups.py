"""Line-up analytics against a plain-Python replay of every game, and the jobs on landed files."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from hardwood.operators.games import team_name_history
from hardwood.operators.ingest import weekly_catchup_plan, write_landed_gamelogs, write_landed_plays
from hardwood.plans import frames
from hardwood.schemas import LANDED_PLAY_COLUMNS, PLAY_PATH_COLUMNS
from hardwood.sinks.compaction import compact_landed_plays, compaction_summary
from hardwood.sinks.tables import publish_landed_seasons
from hardwood.sources.feeds import lineup_feed
from hardwood.sources.landed import plays_parquet_scan


class Replay:
    def __init__(self, feed):
        latest, changes = {}, defaultdict(set)
        for r in feed:
            latest[r.gameid] = max(r.fetched_at, latest.get(r.gameid, r.fetched_at))
        for r in feed:
            if r.fetched_at == latest[r.gameid]:
                changes[r.gameid].add((r.actionid, r.teamid, r.personid, r.location, r.change))
        self.changes = {game: sorted(rows) for game, rows in changes.items()}

    def on_court(self, game, action):
        """Location of each (team, player) on court at a play."""
        last = {}
        for at, team, player, location, change in self.changes.get(game, []):
            if at < action:
                last[team, player] = (location, change)
        return {who: location for who, (location, change) in last.items() if change == "in"}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def league(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    flags = frames.flagged_plays(spark, data_dir).checkpoint()
    feed = lineup_feed(spark, data_dir)
    plays = sorted(flags.collect(), key=lambda r: (r.game_id, r.action_id))
    return flags, feed, plays, Replay(feed.collect())


def _swings(plays):
    """Each play with how it moved both scores."""
    before = {}
    for r in plays:
        home, away = before.get(r.game_id, (0, 0))
        if r.score_home and r.score_away:
            before[r.game_id] = now = (int(r.score_home), int(r.score_away))
            yield r, now[0] - home, now[1] - away
        else:
            yield r, 0, 0


def test_a_name_that_returns_starts_a_new_version(spark):
    names = ["Gulls", "Gulls", "gulls", "Gulls"]
    rows = [(1, f"2024-01-0{day}", f"g{day}", name, "GUL") for day, name in enumerate(names, 1)]
    staged = spark.createDataFrame(rows, "team_id long, game_date string, game_id string, team_name string, team_abbreviation string")
    found = team_name_history(staged.withColumn("game_date", F.to_date("game_date"))).orderBy("version").collect()
    assert [(r.version, r.team_name, str(r.valid_from), str(r.valid_to), r.games) for r in found] == [
        (1, "Gulls", "2024-01-01", "2024-01-03", 2),
        (2, "gulls", "2024-01-03", "2024-01-04", 1),
        (3, "Gulls", "2024-01-04", "None", 1),
    ]


def test_weekly_plan_marks_runs_that_lack_plays(spark):
    games = [("22024", "a", "2024-12-31"), ("22024", "b", "2025-01-05"), ("52024", "c", "2025-01-07")]
    current = spark.createDataFrame(games, "season_id string, game_id string, game_date string")
    plays = spark.createDataFrame([("a",)], "gameid string")
    bounds = "select date'{}' first, date'{}' last"
    found = weekly_catchup_plan(current, plays, spark.sql(bounds.format("2024-12-30", "2025-01-07"))).orderBy("game_date").collect()
    assert [str(r.game_date) for r in found][::13] == ["2024-12-30", "2025-01-12"] and len(found) == 14
    assert [r.games for r in found] == [0, 1, 0, 0, 0, 0, 1] + 7 * [0]
    assert [r.missing_games for r in found] == [0, 0, 0, 0, 0, 0, 1] + 7 * [0]
    assert [r.run_needed for r in found] == 7 * [1] + 7 * [0]
    assert weekly_catchup_plan(current, plays, spark.sql(bounds.format("2025-01-07", "2024-12-30"))).isEmpty()


def test_season_view_shows_later_landings(spark, data_root, tmp_path):
    rows = frames.landed_gamelogs(spark, f"{data_root}/odd").checkpoint()
    first = rows.agg(F.min("partition_0")).first()[0]
    write_landed_gamelogs(rows.where(F.col("partition_0") == first), str(tmp_path / "logs"))
    publish_landed_seasons(spark, str(tmp_path / "logs"), "seasons_seen")
    assert {r[0] for r in spark.table("seasons_seen").collect()} == {first}
    write_landed_gamelogs(rows.where(F.col("partition_0") != first), str(tmp_path / "logs"))
    assert sorted(spark.table("seasons_seen").collect()) == sorted(rows.select("partition_0").collect())


def test_compaction_keeps_every_row(spark, data_root, tmp_path):
    landed, whole, parts = (str(tmp_path / name) for name in ("landed", "whole", "parts"))
    write_landed_plays(frames.landed_plays(spark, f"{data_root}/odd"), landed)
    compact_landed_plays(spark, landed, whole)
    compact_landed_plays(spark, whole, parts, target_bytes=20_000)
    columns = LANDED_PLAY_COLUMNS + PLAY_PATH_COLUMNS
    before = plays_parquet_scan(spark, landed).select(*columns)
    for target in (whole, parts):
        after = plays_parquet_scan(spark, target).select(*columns)
        assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()
    assert {r.files_after for r in compaction_summary(spark, landed, whole).collect()} == {1}
    assert max(r.files_after for r in compaction_summary(spark, whole, parts).collect()) > 1
