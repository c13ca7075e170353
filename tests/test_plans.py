"""Physical-plan checks: exchanges, partition pruning, pushed filters, no Python."""

import re
import tempfile

from hardwood.operators.ingest import write_landed_gamelogs, write_landed_plays
from hardwood.operators.scoring import margin_timeline
from hardwood.operators.staging import stage_gamelogs, stage_plays
from hardwood.plans import analytics, frames, loads, models
from hardwood.sources.landed import gamelogs_csv_scan, plays_parquet_scan


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _landed_and_staged(spark, data_root):
    work = tempfile.mkdtemp(prefix="hardwood-plan-")
    write_landed_plays(frames.landed_plays(spark, f"{data_root}/sf0.001"), f"{work}/raw")
    models.store_stg_plays(spark, f"{work}/raw", f"{work}/stg")
    return work


def test_incremental_reads_prune_folders(spark, data_root):
    work = _landed_and_staged(spark, data_root)
    staged = stage_plays(plays_parquet_scan(spark, f"{work}/raw"), mark="2021-01-01")
    plan = _plan(staged.select("game_id"))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "PartitionFilters: [" in scan and "partition_2" in scan.split("PartitionFilters: [")[1]


def test_feed_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(frames.current_games(spark, f"{data_root}/sf0.01").select("game_id"))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "EqualTo(league_id,00)" in scan
    assert "team_name" not in scan.split("ReadSchema")[1]


def test_core_plans_have_no_python(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    for df in (
        frames.flagged_plays(spark, data_dir),
        models.fct_season_overview_job(spark, data_dir),
        frames.staged_gamelogs(spark, data_dir),
    ):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_marked_gamelogs_prune_date_folders(spark, data_root):
    root = tempfile.mkdtemp(prefix="hardwood-plan-")
    write_landed_gamelogs(frames.landed_gamelogs(spark, f"{data_root}/sf0.001"), root)
    plan = _plan(stage_gamelogs(gamelogs_csv_scan(spark, root), mark="2021-01-01").select("game_id"))
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "partition_2" in scan.split("PartitionFilters: [")[1].split("]")[0]


def test_last_ingested_date_reads_game_ids_only(spark, data_root):
    plan = _plan(loads.last_ingested_date_job(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "play_feed" in line]
    assert scans and all("ReadSchema: struct<gameid:string>" in line for line in scans)


def test_margin_timeline_reads_the_plays_once(spark, data_root):
    frames.staged_plays(spark, f"{data_root}/sf0.001").write.parquet(path := f"{tempfile.mkdtemp(prefix='hardwood-plan-')}/plays")
    plan = _plan(margin_timeline(spark.read.parquet(path)))
    assert plan.split("Initial Plan")[0].count("FileScan") == 1


def test_shared_court_time_neither_sorts_nor_stores_plays(spark, data_root):
    plan = _plan(analytics.shared_court_time_job(spark, f"{data_root}/sf0.001"))
    assert "ExistingRDD" not in plan and "rangepartitioning" not in plan
    assert plan.count("ShuffledHashJoin [") >= 2
    assert not [line for line in plan.splitlines() if "Sort [" in line and "reached" in line]
