"""Sinks, incremental loads and streams: reruns, restarts and batch splits."""

import os
import tempfile

from pyspark.sql import functions as F

from hardwood import schemas
from hardwood.operators.ingest import write_landed_gamelogs
from hardwood.plans import frames, loads, models
from hardwood.plans.models import read_stg_plays, store_stg_gamelogs, store_stg_plays
from hardwood.sinks.tables import high_water_mark, partition_overwrite
from hardwood.sources.feeds import game_feed
from hardwood.sources.landed import gamelogs_csv_scan
from hardwood.streaming import jobs
from hardwood.streaming.merge import merge_gamelog_batch, read_merged_gamelogs


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _scratch():
    return tempfile.mkdtemp(prefix="hardwood-test-")


def test_dynamic_overwrite_keeps_untouched_partitions(spark):
    target = f"{_scratch()}/t"
    day1 = spark.createDataFrame([("d1", 1), ("d2", 2)], "day string, v int")
    partition_overwrite(day1, target, ["day"])
    partition_overwrite(spark.createDataFrame([("d2", 20), ("d3", 3)], "day string, v int"), target, ["day"])
    partition_overwrite(spark.createDataFrame([], "day string, v int"), target, ["day"])
    got = {(r["day"], r["v"]) for r in spark.read.parquet(target).collect()}
    assert got == {("d1", 1), ("d2", 20), ("d3", 3)}


def test_high_water_mark_missing_and_empty(spark):
    missing = high_water_mark(spark, f"{_scratch()}/none", "game_date", schemas.STG_GAMELOGS)
    assert missing.first()[0] is None
    empty = f"{_scratch()}/empty"
    spark.createDataFrame([], schemas.STG_GAMELOGS).write.parquet(empty)
    assert high_water_mark(spark, empty, "game_date", schemas.STG_GAMELOGS).first()[0] is None


def test_landed_csv_keeps_leading_zeros_and_types(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    root = f"{_scratch()}/raw"
    expected = frames.landed_gamelogs(spark, data_dir)
    write_landed_gamelogs(expected, root)
    got = gamelogs_csv_scan(spark, root).select(*expected.columns)
    assert _rows(got) == _rows(expected)
    assert all(r["game_id"].startswith("00") for r in got.collect())


def test_gamelog_staging_rerun_and_incremental_equal_full(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    work = _scratch()
    landed, target = f"{work}/raw", f"{work}/stg"
    write_landed_gamelogs(frames.landed_gamelogs(spark, data_dir), landed)
    store_stg_gamelogs(spark, landed, target)
    first = _rows(models.read_stg_gamelogs(spark, target))
    store_stg_gamelogs(spark, landed, target)
    assert _rows(models.read_stg_gamelogs(spark, target)) == first
    assert first == _rows(frames.staged_gamelogs(spark, data_dir).select(*schemas.STG_GAMELOGS_COLUMNS))


def test_play_staging_rerun_adds_nothing(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    work = _scratch()
    landed, target = f"{work}/raw", f"{work}/stg"
    feed = game_feed(spark, data_dir)
    first, last = loads.run_date_bounds(feed.where(F.col("league_id") == "00"))
    loads.daily_play_load(spark, feed, spark.read.parquet(f"{data_dir}/play_feed.parquet"), first, last, landed)
    store_stg_plays(spark, landed, target)
    n = read_stg_plays(spark, target).count()
    store_stg_plays(spark, landed, target)
    assert read_stg_plays(spark, target).count() == n
    assert n == frames.staged_plays(spark, data_dir).count()


def test_play_stream_in_small_batches_and_restart(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    work = _scratch()
    landed, target, ckpt = f"{work}/raw", f"{work}/stg", f"{work}/ckpt"
    feed = game_feed(spark, data_dir)
    first, last = loads.run_date_bounds(feed.where(F.col("league_id") == "00"))
    loads.daily_play_load(spark, feed, spark.read.parquet(f"{data_dir}/play_feed.parquet"), first, last, landed)
    jobs.ingest_landed_plays(spark, landed, target, ckpt, files_per_batch=2)
    expected = _rows(frames.staged_plays(spark, data_dir).select(*schemas.STG_PLAYS_COLUMNS))
    assert _rows(read_stg_plays(spark, target)) == expected
    # Restart with the same checkpoint, and a fresh checkpoint over the same target.
    jobs.ingest_landed_plays(spark, landed, target, ckpt, files_per_batch=2)
    jobs.ingest_landed_plays(spark, landed, target, f"{work}/ckpt2", files_per_batch=3)
    assert _rows(read_stg_plays(spark, target)) == expected


def test_merge_any_split_equals_full_staging(spark, data_root):
    data_dir = f"{data_root}/odd"
    feed = game_feed(spark, data_dir)
    expected = _rows(frames.staged_gamelogs(spark, data_dir).select(*schemas.STG_GAMELOGS_COLUMNS))
    times = sorted({r[0] for r in feed.select("fetched_at").distinct().collect()})
    for cuts in ([], [times[len(times) // 2]], [times[len(times) // 4], times[len(times) // 2], times[-2]]):
        target = f"{_scratch()}/merged"
        bounds = [None] + cuts + [None]
        batches = []
        for low, high in zip(bounds, bounds[1:]):
            cond = F.lit(True)
            if low is not None:
                cond &= F.col("fetched_at") > F.lit(low)
            if high is not None:
                cond &= F.col("fetched_at") <= F.lit(high)
            batches.append(feed.where(cond))
        for b in batches:
            merge_gamelog_batch(spark, b, target)
        merge_gamelog_batch(spark, batches[0], target)
        assert _rows(read_merged_gamelogs(spark, target)) == expected, cuts


def test_possession_store_rerun_adds_nothing(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    target = f"{_scratch()}/int_possessions"
    flags = frames.flagged_plays(spark, data_dir)
    models.store_possession_flags(flags, target)
    first = _rows(models.read_int_possessions(spark, target))
    models.store_possession_flags(flags, target)
    assert _rows(models.read_int_possessions(spark, target)) == first
    assert len(first) == frames.staged_plays(spark, data_dir).count()


def test_overlapping_weeks_load_each_game_once(spark, data_root):
    from hardwood.operators.ingest import week_starts_frame, weekly_kept_games
    from hardwood.sources.feeds import current_game_rows

    feed = game_feed(spark, f"{data_root}/sf0.01")
    current = current_game_rows(feed)
    days = sorted({r[0] for r in current.select("game_date").distinct().collect()})[:20]
    starts = week_starts_frame(spark, days)
    kept = weekly_kept_games(current, starts)
    assert kept.count() == kept.select("gameid").distinct().count() > 0
    codes = {r[0] for r in kept.join(
        current.select(F.col("game_id").alias("gameid"), F.substring("season_id", 1, 1).alias("c")),
        "gameid").select("c").distinct().collect()}
    assert "5" not in codes


def test_bare_folder_layouts_give_path_columns(spark):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from hardwood.sources.landed import plays_parquet_scan

    from test_fixtures import landed_fixture

    root = _scratch()
    rows = landed_fixture(spark).drop(*schemas.PLAY_PATH_COLUMNS).toPandas()
    folder = os.path.join(root, "plays", "2024-25", "regular_season", "2024-11-01")
    os.makedirs(folder)
    pq.write_table(
        pa.Table.from_pandas(rows, schema=schemas_to_arrow(schemas.LANDED_PLAY), preserve_index=False),
        os.path.join(folder, "0022400001.parquet"),
    )
    got = plays_parquet_scan(spark, os.path.join(root, "plays"), bare_layout=True)
    parts = {tuple(r) for r in got.select(*schemas.PLAY_PATH_COLUMNS).distinct().collect()}
    assert parts == {("2024-25", "regular_season", "2024-11-01")}
    assert got.count() == len(rows) and got.where("gameid = '0022400001'").count() == len(rows)

    csv_folder = os.path.join(root, "gamelogs", "2024-25", "post_season")
    os.makedirs(csv_folder)
    header = ",".join(schemas.LANDED_GAMELOG_COLUMNS)
    values = ["42024", "7", "AAA", "A Team", "0042400001", "2025-04-20", "AAA vs. BBB", "W"]
    values += ["240"] * 4 + ["0.5"] + ["10", "30", "0.33", "10", "12", "0.8"] + ["1"] * 8 + ["5.0"]
    with open(os.path.join(csv_folder, "2025-04-20.csv"), "w") as f:
        f.write(header + "\n" + ",".join(values) + "\n")
    logs = gamelogs_csv_scan(spark, os.path.join(root, "gamelogs"), bare_layout=True).collect()
    assert len(logs) == 1 and logs[0]["game_id"] == "0042400001"
    assert (logs[0]["partition_0"], logs[0]["partition_1"], logs[0]["partition_2"]) == (
        "2024-25", "post_season", "2025-04-20"
    )


def schemas_to_arrow(struct):
    import pyarrow as pa

    kinds = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}
    return pa.schema([(f.name, kinds[f.dataType.simpleString()]) for f in struct.fields])


def test_possession_store_in_two_batches_equals_full(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    staged = frames.staged_plays(spark, data_dir)
    games = sorted(r[0] for r in staged.select("game_id").distinct().collect())
    first_half = games[: len(games) // 2]
    target = f"{_scratch()}/int_possessions"
    models.store_int_possessions(staged.where(F.col("game_id").isin(first_half)), target)
    models.store_int_possessions(staged, target)
    full = frames.flagged_plays(spark, data_dir).select(*schemas.INT_POSSESSIONS_COLUMNS)
    assert _rows(models.read_int_possessions(spark, target)) == _rows(full)


def test_live_standings_drop_a_season_whose_rows_are_deleted(spark):
    import datetime as dt

    from test_fixtures import FETCH, _game_rows

    # Made-up feed: a regular-season game, then a newer fetch re-coding it as
    # preseason (kind 1), which removes it from the staged rows.
    first = _game_rows("2", "2024-10-22", "A", "B", "0022400001")
    later = [("12024",) + r[1:-1] + (FETCH + dt.timedelta(days=1),) for r in first]
    work = _scratch()
    for i, rows in enumerate([first, later]):
        spark.createDataFrame(rows, schemas.GAME_FEED).coalesce(1).write.parquet(f"{work}/feed/part{i}")
    standings = f"{work}/standings"
    jobs.live_standings(
        spark, f"{work}/feed/*", f"{work}/state", standings, f"{work}/ck", files_per_batch=1
    )
    assert jobs.read_standings(spark, standings).count() == 0
    assert read_merged_gamelogs(spark, f"{work}/state").count() == 0


def test_merge_moves_a_key_whose_date_changed(spark):
    import datetime as dt

    from test_fixtures import FETCH, _game_rows

    # Made-up fetches: the same game landed first on one date, then corrected
    # to the next day; the old date folder must not keep a live copy.
    first = _game_rows("2", "2024-10-22", "A", "B", "0022400001")
    moved = [r[:5] + ("2024-10-23",) + r[6:-1] + (FETCH + dt.timedelta(days=2),) for r in first]
    target = f"{_scratch()}/merged"
    merge_gamelog_batch(spark, spark.createDataFrame(first, schemas.GAME_FEED), target)
    merge_gamelog_batch(spark, spark.createDataFrame(moved, schemas.GAME_FEED), target)
    rows = read_merged_gamelogs(spark, target).collect()
    assert len(rows) == 2 and {str(r["game_date"]) for r in rows} == {"2024-10-23"}


def test_live_standings_rank_the_season_that_a_game_has_left(spark):
    import datetime as dt

    from test_fixtures import FETCH, _game_rows

    # Made-up fetches: a game first landed on 1 October, then corrected to 30 September,
    # which belongs to the season before.
    first = _game_rows("2", "2024-10-01", "A", "B", "0022400001")
    moved = [r[:5] + ("2024-09-30",) + r[6:-1] + (FETCH + dt.timedelta(days=2),) for r in first]
    other = _game_rows("2", "2024-10-22", "C", "D", "0022400002")
    work = _scratch()
    for i, rows in enumerate([first + other, moved]):
        spark.createDataFrame(rows, schemas.GAME_FEED).coalesce(1).write.parquet(f"{work}/feed/part{i}")
    jobs.live_standings(spark, f"{work}/feed/*", f"{work}/state", f"{work}/standings", f"{work}/ck", files_per_batch=1)
    got = jobs.read_standings(spark, f"{work}/standings").collect()
    assert {(r["team_abbreviation"], r["season_id"]) for r in got} == {(r[2], "2023-24") for r in first} | {
        (r[2], "2024-25") for r in other
    }
