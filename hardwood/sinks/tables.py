"""Writers for partitioned Parquet/CSV tables and incremental-load helpers.

Every overwrite is *dynamic*: only the partitions present in the batch are
replaced, and an empty batch leaves the table untouched.  Spark's default
(static) overwrite would delete every other partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from hardwood import schemas
from hardwood.session import shared_root

#: Files into which a write splits a large folder.
FOLDER_PARTS = 16


def _clustered(
    df: DataFrame, partition_cols: list[str], spread_by: list[str] | None = None
) -> DataFrame:
    """Arrange rows so that each task writes few folders.

    Without ``spread_by`` rows are hashed on the folder columns: one task per
    folder, hence one file per folder (right for folders of bounded size,
    such as one game or one date of box scores).  The number of write tasks
    is pinned to ``spark.sql.shuffle.partitions`` so that adaptive execution
    does not merge many small folders into one task that writes them one
    after another.  With ``spread_by`` each folder is split by a hash of those
    columns into a few parts, so that a large folder is written by several tasks.
    Ranges would be more even, but sampling their bounds reads the input twice.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if spread_by:
        return df.repartition(tasks, *partition_cols, F.pmod(F.hash(*spread_by), F.lit(FOLDER_PARTS)))
    return df.repartition(tasks, *[F.col(c) for c in partition_cols])


def partition_overwrite(
    df: DataFrame,
    target: str,
    partition_cols: list[str],
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    spread_by: list[str] | None = None,
) -> None:
    """Replace the partitions present in ``df`` and keep all others."""
    writer = (
        _clustered(df, partition_cols, spread_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .format(fmt)
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(target)


def read_table_or_none(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None when it does not exist yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.limit(0).collect()
        return df
    except AnalysisException:
        return None


def incremental_append(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    partition_cols: list[str],
    key: str,
    schema,
    spread_by: list[str] | None = None,
    in_order: bool = False,
) -> None:
    """Append rows of games not yet in ``target``; the first run is a full load.

    Whole games are skipped by a left anti-join on ``key`` against the
    distinct keys already stored (a partial aggregate, one row per game), so
    a rerun appends nothing.  Rows that are ``in_order`` already, so that a task
    holds few folders, are written where they are.
    """
    existing = read_table_or_none(spark, target, schema)
    batch = df
    if existing is not None:
        loaded = existing.select(key).distinct()
        batch = df.join(loaded, key, "left_anti")
    (
        (batch if in_order else _clustered(batch, partition_cols, spread_by))
        .write.mode("append")
        .partitionBy(*partition_cols)
        .parquet(target)
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable checkpoint).

    Used where a frame holds non-deterministic values (row numbering) that
    several consumers must see identically, before a batch rewrites
    partitions it has read, and so that a lost executor recomputes from the
    checkpoint instead of the whole lineage.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def table_refresh(df: DataFrame, target: str) -> None:
    """Rebuild a Parquet table in full."""
    df.write.mode("overwrite").parquet(target)


def view_publish(df: DataFrame, name: str) -> DataFrame:
    """Expose a frame to SQL as a temporary view without storing it."""
    df.createOrReplaceTempView(name)
    return df


def publish_landed_seasons(spark: SparkSession, root: str, name: str) -> None:
    """Publish the season label of every landed gamelog row as a SQL view, replacing one of that name.

    The view stores its query and not its rows or files, so each use lists the
    folders anew and shows what has landed since.
    """
    options = {"header": "true", "multiLine": "true", **schemas.CSV_TEXT}
    given = ", ".join(f"'{key}' = r'{value}'" for key, value in options.items())
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT partition_0 FROM csv.`{root}` WITH ({given})")


def high_water_mark(
    spark: SparkSession, target: str, column: str, schema
) -> DataFrame:
    """One-row frame with the largest ``column`` of a stored table.

    NULL for an empty or missing table.  The result stays a DataFrame so the
    caller decides whether to collect the single scalar.
    """
    existing = read_table_or_none(spark, target, schema)
    if existing is None:
        field = schema[column]
        return spark.createDataFrame([(None,)], f"max_{column} {field.dataType.simpleString()}")
    return existing.agg(F.max(column).alias(f"max_{column}"))


def high_water_value(spark: SparkSession, target: str, column: str, schema):
    """The mark as a Python value (one scalar through the driver), or None."""
    return high_water_mark(spark, target, column, schema).first()[0]
