"""Landed text stays unchanged, streams survive a stop, and payments pivot by any spelling."""

import datetime as dt
import os
import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from hardwood import schemas
from hardwood.operators import payments
from hardwood.operators.ingest import land_plays, plays_by_game, week_starts_frame, write_landed_gamelogs, write_landed_plays
from hardwood.plans.loads import historical_play_load
from hardwood.sinks import compaction
from hardwood.sinks.tables import _clustered, view_publish
from hardwood.sources.landed import LISTING_TASKS, gamelogs_csv_scan, plays_parquet_scan
from hardwood.streaming import jobs

FETCH = dt.datetime(2024, 11, 1, 12)


def _scratch():
    return tempfile.mkdtemp(prefix="hardwood-landing-")


def test_landed_text_is_unchanged(spark):
    # Made-up team names with everything that a CSV file could lose.
    names = ["", None, "  padded ", 'say "hi"', "two\nlines", "a,b", "back\\slash", "\\N x", "tab\t"]
    columns = [*schemas.LANDED_GAMELOG_COLUMNS, *schemas.GAMELOG_PATH_COLUMNS]
    rows = [
        {"team_id": n, "team_name": name, "partition_0": "2024-25", "partition_1": "regular_season", "partition_2": "2024-11-01"}
        for n, name in enumerate(names)
    ]
    fields = {f.name: f for f in [*schemas.LANDED_GAMELOG.fields]}
    kinds = ", ".join(f"{c} {fields[c].dataType.simpleString() if c in fields else 'string'}" for c in columns)
    root = f"{_scratch()}/gamelogs"
    write_landed_gamelogs(spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], kinds), root)
    got = {r["team_id"]: r["team_name"] for r in gamelogs_csv_scan(spark, root).collect()}
    assert got == dict(enumerate(names))


def _plays(spark, path, rows):
    names = schemas.PLAY_FEED.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    spark.createDataFrame(full, schemas.PLAY_FEED).coalesce(1).write.parquet(path)


def test_blank_game_id_survives_two_batches(spark):
    work = _scratch()
    for n in (1, 2):
        _plays(spark, f"{work}/feed/{n}", [{"gameid": "", "actionnumber": n, "actionid": n, "fetched_at": FETCH}])
    jobs.dedup_play_feed(spark, f"{work}/feed/*", f"{work}/out", f"{work}/ck", files_per_batch=1)
    got = {(r["gameid"], r["actionid"]) for r in jobs.read_deduped_plays(spark, f"{work}/out").collect()}
    assert got == {("", 1), ("", 2)}


def test_newest_fetch_without_scores_hides_older_ones(spark):
    work = _scratch()
    old = {"gameid": "a", "actionnumber": 5, "actionid": 5, "scorehome": "2", "scoreaway": "0", "fetched_at": FETCH}
    new = old | {"scorehome": "", "scoreaway": "", "fetched_at": FETCH + dt.timedelta(hours=1)}
    _plays(spark, f"{work}/feed/1", [old, old | {"gameid": "b"}])
    _plays(spark, f"{work}/feed/2", [new])
    jobs.live_game_scores(spark, f"{work}/feed/*", f"{work}/log", f"{work}/ck", files_per_batch=1)
    assert [(r["gameid"], r["home_score"]) for r in jobs.read_game_scores(spark, f"{work}/log").collect()] == [("b", 2)]


def test_pivot_keeps_spellings_apart(spark):
    rows = [("u", "1", "Visa", 5), ("u", "2", "visa", 7), ("u", "2", "visa", 7), ("u", "3", None, 1)]
    paid = spark.createDataFrame(rows, schemas.TRANSACTIONS)
    out = f"{_scratch()}/pivot"
    payments.payment_pivot(paid).write.parquet(out)
    got = {r["payment_method"]: (r["total_payment"], r["payment_by_method"]) for r in spark.read.parquet(out).collect()}
    assert got == {"Visa": (5, {"Visa": 5}), "visa": (7, {"visa": 7}), None: (1, {})}
    wide = payments.payment_columns(paid, ["Visa", "visa"])
    assert wide.columns[2:] == ["Visa_payment_method", "visa_payment_method_2"]
    assert {tuple(r)[2:] for r in wide.collect()} == {(5, None), (None, 7), (None, None)}


def test_published_view_follows_its_table(spark):
    view_publish(spark.range(3).toDF("n"), "numbers_view")
    assert spark.sql("select count(*) from numbers_view").first()[0] == 3
    view_publish(spark.range(5).toDF("n"), "numbers_view")
    assert spark.sql("select count(*) from numbers_view").first()[0] == 5


def _landed(spark, root, rows):
    days = {"partition_0": "2024-25", "partition_1": "regular_season"}
    names = schemas.LANDED_PLAY_WITH_PATH.fieldNames()
    full = [tuple((days | r).get(n) for n in names) for r in rows]
    write_landed_plays(spark.createDataFrame(full, schemas.LANDED_PLAY_WITH_PATH), root)


def _files(root):
    return {str(p.relative_to(root)): p.stat().st_mtime_ns for p in Path(root).rglob("*.parquet")}


def test_games_land_as_files_of_their_day_and_reruns_replace_only_theirs(spark):
    root = f"{_scratch()}/plays"
    _landed(spark, root, [{"gameid": g, "actionid": n, "partition_2": "2024-11-01"} for g in ("001", "0/2 %") for n in (1, 2)])
    day = "partition_0=2024-25/partition_1=regular_season/partition_2=2024-11-01"
    before = _files(root)
    assert set(before) == {f"{day}/gameid-001.parquet", f"{day}/gameid-0%2F2%20%25.parquet"}
    _landed(spark, root, [{"gameid": "001", "actionid": 3, "partition_2": "2024-11-01"}])
    assert {f for f, t in _files(root).items() if before[f] != t} == {f"{day}/gameid-001.parquet"}
    got = {(r["gameid"], r["actionid"], r["partition_2"]) for r in plays_parquet_scan(spark, root).collect()}
    assert got == {("001", 3, "2024-11-01"), ("0/2 %", 1, "2024-11-01"), ("0/2 %", 2, "2024-11-01")}


def test_many_day_folders_are_listed_in_few_tasks(spark):
    root = f"{_scratch()}/plays"
    _landed(spark, root, [{"gameid": str(n), "actionid": n, "partition_2": f"day {n}"} for n in range(60)])
    spark.sparkContext.setJobGroup("listing", "")
    plays_parquet_scan(spark, root)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    status = spark.sparkContext.statusTracker()
    stages = [s for job in status.getJobIdsForGroup("listing") for s in status.getJobInfo(job).stageIds]
    assert stages and all(status.getStageInfo(s).numTasks <= LISTING_TASKS for s in stages)


def test_stored_games_are_spread_without_sampling(spark):
    rows = spark.range(1000).selectExpr("'2024-25' as season_id", "cast(id as string) as game_id")
    placed = _clustered(rows, ["season_id"], ["game_id"])
    assert "rangepartitioning" not in placed._jdf.queryExecution().toString().lower()
    assert placed.select(F.spark_partition_id()).distinct().count() > 1


def test_newer_fetch_replaces_the_file_of_its_game(spark):
    work = _scratch()
    old = [{"gameid": g, "actionnumber": 1, "actionid": 1, "fetched_at": FETCH} for g in ("a", "b")]
    _plays(spark, f"{work}/feed/1", old)
    jobs.dedup_play_feed(spark, f"{work}/feed/*", f"{work}/out", f"{work}/ck")
    before = _files(f"{work}/out")
    _plays(spark, f"{work}/feed/2", [old[0] | {"actionid": 2, "fetched_at": FETCH + dt.timedelta(hours=1)}])
    jobs.dedup_play_feed(spark, f"{work}/feed/*", f"{work}/out", f"{work}/ck")
    after = _files(f"{work}/out")
    assert set(before) == set(after) == {"game_folder=ga/gameid-a.parquet", "game_folder=gb/gameid-b.parquet"}
    assert {f for f in after if before[f] != after[f]} == {"game_folder=ga/gameid-a.parquet"}
    assert {(r["gameid"], r["actionid"]) for r in jobs.read_deduped_plays(spark, f"{work}/out").collect()} == {("a", 2), ("b", 1)}


def test_compaction_reads_each_side_once_to_compare_them(spark, monkeypatch):
    work, sums = _scratch(), []
    _landed(spark, f"{work}/raw", [{"gameid": "a", "actionid": n, "partition_2": "2024-11-01"} for n in range(9)])
    checksum = compaction._checksum
    monkeypatch.setattr(compaction, "_checksum", lambda df: sums.append(df) or checksum(df))
    compaction.compact_landed_plays(spark, f"{work}/raw", f"{work}/large")
    assert len(sums) == 2
    assert plays_parquet_scan(spark, f"{work}/large").count() == 9


def test_overlapping_weeks_land_one_file_per_game(spark):
    root = f"{_scratch()}/plays"
    kinds = {"a": "22024", "b": "42024", "c": "52024"}
    names = schemas.GAME_FEED.fieldNames()
    games = [
        {"game_id": g, "season_id": code, "team_id": 1, "league_id": "00", "game_date": "2024-11-05", "fetched_at": FETCH}
        for g, code in kinds.items()
    ]
    feed = spark.createDataFrame([tuple(r.get(n) for n in names) for r in games], schemas.GAME_FEED)
    _plays(spark, f"{root}-feed", [{"gameid": g, "actionnumber": 1, "actionid": 1, "fetched_at": FETCH} for g in kinds])
    weeks = week_starts_frame(spark, ["2024-11-04", "2024-11-05"])
    historical_play_load(spark, feed, spark.read.schema(schemas.PLAY_FEED).parquet(f"{root}-feed"), weeks, root)
    day = "partition_2=2024-11-05"
    assert set(_files(root)) == {
        f"partition_0=2024-25/partition_1=regular_season/{day}/gameid-a.parquet",
        f"partition_0=2024-25/partition_1=post_season/{day}/gameid-b.parquet",
    }


def test_plays_are_dealt_out_once_and_a_large_game_stays_whole(spark):
    root = f"{_scratch()}/plays"
    late = FETCH + dt.timedelta(hours=1)
    rows = [{"gameid": "large", "actionid": n % 15_000, "fetched_at": late} for n in range(30_000)]
    rows += [{"gameid": "large", "actionid": -1, "fetched_at": FETCH}, {"gameid": "other", "actionid": 1, "fetched_at": FETCH}]
    rows += [{"gameid": f"small {n}", "actionid": 1, "fetched_at": FETCH} for n in range(50)]
    _plays(spark, f"{root}-feed", [{"actionnumber": 1} | r for r in rows])
    plays = spark.read.schema(schemas.PLAY_FEED).parquet(f"{root}-feed")
    days = [(g, "2024-25", "regular_season", day) for g, day in [("large", "b"), ("large", "a"), *((f"small {n}", "a") for n in range(50))]]
    games = spark.createDataFrame(days, "gameid string, partition_0 string, partition_1 string, partition_2 string")
    # Settings under which Spark splits every partition that it may split.
    split = {
        "forceOptimizeSkewedJoin": "true",
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "skewJoin.skewedPartitionFactor": "1.1",
        "advisoryPartitionSizeInBytes": "1k",
    }
    before = {key: spark.conf.get(f"spark.sql.adaptive.{key}") for key in split}
    try:
        for key, value in split.items():
            spark.conf.set(f"spark.sql.adaptive.{key}", value)
        land_plays(plays, games, root)
        dealt = plays_by_game(plays, games.where("partition_2 = 'a'"))._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(f"spark.sql.adaptive.{key}", value)
    assert len(_files(root)) == 51
    landed = plays_parquet_scan(spark, root)
    assert landed.count() == 15_050 and landed.where("partition_2 <> 'a' or actionid < 0").isEmpty()
    assert landed.where("gameid = 'large'").distinct().count() == 15_000
    assert "SortMergeJoin" not in dealt.split("HashAggregate")[0] and dealt.count("REPARTITION_BY_NUM") == 1
