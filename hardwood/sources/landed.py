"""Readers for the landed raw layouts (gamelog CSV and per-game play Parquet).

Landed folders are Hive-style (``partition_0=2024-25/partition_1=regular_season/...``),
so Spark turns folder names into columns and prunes folders from filters.
Folder values are read as strings through the explicit schema: partition
type inference would turn a date folder or a zero-padded id into a number.
Feeds landed by other tools into bare folders (``2024-25/regular_season/...``)
are read with ``bare_layout=True``; the folder names then come from each
file's path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hardwood import schemas

LISTING_TASKS = 32


def _with_string_columns(schema: T.StructType, names: list[str]) -> T.StructType:
    present = set(schema.fieldNames())
    extra = [T.StructField(n, T.StringType(), True) for n in names if n not in present]
    return T.StructType(list(schema.fields) + extra)


def path_partition_columns(
    df: DataFrame, names: list[str], date_in_file_name: bool = False
) -> DataFrame:
    """Folder names of a bare layout as columns, innermost folder last.

    Plays sit in ``season/type/date/<game>.parquet``: the three folders give
    the three names.  Gamelogs sit in ``season/type/<date>.csv``: the two
    folders give the first names and the file name (without extension) the
    last one.
    """
    parts = F.split(F.col("_metadata.file_path"), "/")
    folders = names[:-1] if date_in_file_name else names
    cols = {n: F.element_at(parts, -(len(folders) - i) - 1) for i, n in enumerate(folders)}
    if date_in_file_name:
        cols[names[-1]] = F.regexp_extract(F.element_at(parts, -1), r"^(.*?)(\.[^.]*)?$", 1)
    return df.withColumns(cols)


def gamelogs_csv_scan(
    spark: SparkSession, root: str, bare_layout: bool = False
) -> DataFrame:
    """Landed gamelog CSV files (with a header) as one table.

    The header is checked against the schema (``enforceSchema=False``), so a
    file whose columns are reordered or renamed fails instead of silently
    binding values to the wrong columns.  Game ids keep their leading zeros, and
    texts their white space, line breaks and the difference between empty and
    NULL.  In files of a bare layout, which other tools write, empty means NULL.
    """
    reader = (
        spark.read.option("header", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
    )
    if bare_layout:
        df = (
            reader.schema(schemas.LANDED_GAMELOG)
            .option("recursiveFileLookup", True)
            .csv(root)
        )
        return path_partition_columns(
            df, ["partition_0", "partition_1", "partition_2"], date_in_file_name=True
        )
    schema = _with_string_columns(schemas.LANDED_GAMELOG, schemas.GAMELOG_PATH_COLUMNS)
    return reader.schema(schema).options(**schemas.CSV_TEXT).option("multiLine", True).csv(root)


def list_in_few_tasks(spark: SparkSession) -> None:
    """Makes Spark list many folders or files in a few tasks.

    It would start a task for nearly each of them, and the reports of these tasks to
    the driver are larger than the lists.
    """
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", LISTING_TASKS)


def plays_parquet_scan(
    spark: SparkSession, root: str, bare_layout: bool = False
) -> DataFrame:
    """Landed per-game play Parquet files as one table with path columns."""
    list_in_few_tasks(spark)
    if bare_layout:
        df = (
            spark.read.schema(schemas.LANDED_PLAY)
            .option("recursiveFileLookup", True)
            .parquet(root)
        )
        return path_partition_columns(df, ["partition_0", "partition_1", "partition_2"])
    return spark.read.schema(schemas.LANDED_PLAY_WITH_PATH).parquet(root)


def season_partition_values(landed_gamelogs: DataFrame) -> DataFrame:
    """Season label of every landed gamelog row, duplicates kept (smoke query)."""
    return landed_gamelogs.select("partition_0")
