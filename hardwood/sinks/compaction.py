"""Rewrites many small landed play files into few large ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood import schemas
from hardwood.sources.landed import plays_parquet_scan

FOLDERS = ["partition_0", "partition_1"]
TARGET_BYTES = 128 << 20


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes of each season and type folder, from the file listing alone."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", True).load(root)
    folder = {name: F.regexp_extract("path", f"/{name}=([^/]*)/", 1) for name in FOLDERS}
    return files.select("path", "length").withColumns(folder).groupBy(*FOLDERS).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
    )


def _checksum(df: DataFrame) -> DataFrame:
    """Rows of each folder and a sum of their hashes, which does not depend on their order."""
    columns = schemas.LANDED_PLAY_COLUMNS + ["partition_2"]
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in columns])
    row: Column = F.xxhash64(nulls, *columns).cast("decimal(38,0)")
    return df.groupBy(*FOLDERS).agg(F.count(F.lit(1)).alias("plays"), F.sum(row).alias("hashes"))


def compact_landed_plays(spark: SparkSession, root: str, target: str, target_bytes: int = TARGET_BYTES) -> None:
    """Writes the plays landed under ``root`` to the new folder ``target`` in files of about ``target_bytes``.

    Nothing under ``root`` is changed, so a stop at any point loses no row, and a
    run that failed is repeated with another new folder.  Readers move to
    ``target`` once this function returns: by then its rows were read back and
    compared with the landed ones.  The old files can then be retired.
    """
    plays = plays_parquet_scan(spark, root)
    parts = landed_files(spark, root).select(*FOLDERS, F.ceil(F.col("bytes") / target_bytes).alias("parts"))
    placed = plays.join(F.broadcast(parts), FOLDERS).withColumn(
        "part", F.pmod(F.xxhash64("gameid", "actionid"), F.col("parts"))
    )
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed.repartition(tasks, *FOLDERS, "part").drop("part", "parts").write.partitionBy(*FOLDERS).parquet(target)

    sums = _checksum(plays).withColumn("n", F.lit(1)).union(_checksum(plays_parquet_scan(spark, target)).withColumn("n", F.lit(-1)))
    if not sums.groupBy(*FOLDERS, "plays", "hashes").agg(F.sum("n").alias("n")).where("n <> 0").isEmpty():
        raise RuntimeError(f"the rows in {target} differ from the landed ones; keep {root}")


def compaction_summary(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Games, plays and numbers of files of each folder before and after a compaction."""
    rows = plays_parquet_scan(spark, target).groupBy(*FOLDERS).agg(
        F.countDistinct("gameid").alias("games"), F.count(F.lit(1)).alias("plays")
    )
    before = landed_files(spark, root).select(*FOLDERS, F.col("files").alias("files_before"))
    after = landed_files(spark, target).select(*FOLDERS, F.col("files").alias("files_after"))
    return rows.join(before, FOLDERS).join(after, FOLDERS)
