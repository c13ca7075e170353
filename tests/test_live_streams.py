"""Streams over games that are still being landed: any batch split, restarts and late rows."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from hardwood.streaming.missing_plays import missing_plays, watch_landings


def _scratch():
    return tempfile.mkdtemp(prefix="hardwood-live-")


def _land_in_order(plays, folder, parts):
    """The feed in files of equal size, in order of fetch, game and action; a file may end inside a game."""
    order = Window.orderBy("fetched_at", "gameid", "actionid")
    rows = plays.withColumn("part", F.ntile(parts).over(order)).cache()
    for part in range(1, parts + 1):
        rows.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{folder}/{part:02}")
        for file in os.listdir(f"{folder}/{part:02}"):  # the stream takes files by age
            os.utime(f"{folder}/{part:02}/{file}", (part, part))


def test_alerts_come_in_time_and_late_rows_withdraw_them(spark):
    # Made-up landings: hours after the start at which each game's box scores and plays were fetched.
    start, work = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc), _scratch()
    box = {"in time": [0, 50], "exactly": [1], "late": [2], "never": [3, 1], "before": [9], "withdrawn": [0], "other": [0], "recent": [90]}
    plays = {"in time": [20], "exactly": [25], "late": [26.1, 40], "before": [0], "recent": [200], "unknown": [5]}

    def land(part, boxes, played):
        at = lambda hours: start + dt.timedelta(hours=hours)
        rows = [(g, "10" if g == "other" else "00", "22024", at(h)) for g, hours in boxes.items() for h in hours]
        games = spark.createDataFrame(rows, "game_id string, league_id string, season_id string, fetched_at timestamp")
        found = spark.createDataFrame([(g, at(h)) for g, hours in played.items() for h in hours], "gameid string, fetched_at timestamp")
        for name, table in (("games", games), ("plays", found)):
            table.coalesce(1).write.parquet(f"{work}/{name}/{part}")

    def run():
        watch_landings(spark, f"{work}/games/*", f"{work}/plays/*", f"{work}/log", f"{work}/alerts", f"{work}/ck")
        return {r["game_id"] for r in missing_plays(spark.read.parquet(f"{work}/log")).collect()}

    land(1, {g: h for g, h in box.items() if g != "recent"}, {"in time": [20], "before": [0], "unknown": [5]})
    assert run() == {"exactly", "late", "never", "withdrawn"}
    raised = {r["game_id"]: r["box_landed_at"] for r in spark.read.parquet(f"{work}/alerts").collect()}
    assert set(raised) == {"exactly", "late", "never", "withdrawn"}  # the newest fetch is 50 hours old
    land(2, {"recent": [90]}, plays | {"withdrawn": [23]})
    assert run() == {"late", "never", "recent"} == run()
    assert "recent" in {r["game_id"] for r in spark.read.parquet(f"{work}/alerts").where("batch_id > 0").collect()}
