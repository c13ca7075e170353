"""Neighbours in a global order without putting a whole group in one task.

A window ``partitionBy(game).orderBy(...)`` sends every row of a game to one
task.  Games are bounded by the sport, but a broken feed (say a constant or
blank game id) can make one key hold a large share of all rows.  The
functions here compute lag/lead-style neighbours so that no task ever holds
more than its share:

1. ``global_positions`` range-partitions and sorts the rows by the order keys
   (range bounds come from a sample, so a hot key is split over many tasks),
   numbers them, materialises that numbering once in the shared checkpoint
   folder and makes it dense.  The per-partition counts that turn local
   numbers into global ones form a table with one row per partition: a
   proven size bound, so it is broadcast.
2. ``with_neighbours`` takes lags and leads inside blocks of positions, to
   which the few rows just beyond their edges are copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hardwood.sinks.tables import cut_lineage

PARTITION_SHIFT = 33
# Rows per block of positions: a block is one window partition.
BLOCK_ROWS = 100_000


def global_positions(df: DataFrame, order_keys: list[str], position: str = "_pos") -> DataFrame:
    """``df`` with a dense 0-based position in the order of ``order_keys``.

    The keys must identify rows uniquely (ties would be numbered arbitrarily).
    """
    keys = [F.col(k).asc_nulls_first() for k in order_keys]
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The numbering depends on how the sampled range bounds split the rows, so
    # it is materialised once: the counts and the rows must agree exactly.
    numbered = cut_lineage(ranged.withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), PARTITION_SHIFT)
    sizes = numbered.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    # One row per partition: a running total over at most a few thousand rows.
    offsets = sizes.select(
        "_part",
        "_first",
        (
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
            - F.col("_n")
        ).alias("_offset"),
    )
    return (
        numbered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(position, F.col("_offset") + F.col("_mid") - F.col("_first"))
        .drop("_mid", "_part", "_first", "_offset")
    )


def with_neighbours(
    df: DataFrame,
    position: str,
    columns: list[str],
    offsets: dict[str, int],
) -> DataFrame:
    """Attach, for each named offset, a struct of ``columns`` from that position.

    ``offsets`` maps an output struct name to a relative position, e.g.
    ``{"prev": -1, "next": 1, "next2": 2}``; a missing neighbour is NULL.
    Rows meet in blocks of positions, which are equally large whatever the keys
    are.  Only the rows at a block's edges are copied to the block next to it.
    The number of each row's block stays as ``_block``: windows inside blocks that
    follow need no shuffle of their own.
    """
    block = F.floor(F.col(position) / BLOCK_ROWS)
    needed = [F.floor((F.col(position) - off) / BLOCK_ROWS) for off in offsets.values()]
    copies = df.withColumn("_block", F.explode(F.array_distinct(F.array(block, *needed))))
    ordered = Window.partitionBy("_block").orderBy(position)
    payload = F.struct(*[F.col(c) for c in columns])
    near = {name: F.lead(payload, off).over(ordered) for name, off in offsets.items()}
    return copies.withColumns(near).where(F.col("_block") == block)


def same_group(neighbour: str, key: str) -> Column:
    """True when the neighbour struct exists and belongs to the row's group."""
    return F.col(f"{neighbour}.{key}") == F.col(key)
