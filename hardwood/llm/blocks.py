"""Deals groups of candidate sets over tasks, so that no task holds a whole group."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hardwood.llm.components import EDGES, connected_components, forest
from hardwood.llm.text import mix

#: Sizes that differ by less than this factor are in the same range.
RANGE = 1.05
#: Rows that leave a task together.
ROWS = 10_000
#: Bytes of the sketches in one block; every sketch counts SKETCH_ROW bytes more.
SKETCH_BLOCK, SKETCH_ROW = 1 << 19, 64


def combine_keys(keys: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (key, class) that connect the same classes, with each given key once.

    Of the classes that share a key, the least one keeps it.  Each of the others
    gets a key that it shares with that one only.  A key that very many sets have
    thus leaves a batch as one row.
    """
    order = np.lexsort((classes, keys))
    keys, classes = keys[order], classes[order]
    first = np.r_[True, keys[1:] != keys[:-1]][: len(keys)]
    least = classes[np.flatnonzero(first)[np.cumsum(first) - 1]]
    other = classes != least
    pairs = np.unique(np.column_stack([least[other], classes[other]]), axis=0)
    own = mix(pairs[:, 0].view(np.uint64) ^ mix(pairs[:, 1].view(np.uint64) + np.uint64(1)))
    return np.concatenate([keys[first], own, own]), np.concatenate([classes[first], pairs[:, 0], pairs[:, 1]])


def key_links(keys: DataFrame) -> DataFrame:
    """Distinct rows (class, least): for each key, its classes with the least of them.  Expects (key, class)."""
    least = F.min("class").over(Window.partitionBy("key"))
    return keys.withColumn("least", least).where("class <> least").select("class", "least").distinct()


def grouped(links: DataFrame) -> DataFrame:
    """Rows (class, group) for all classes that links connect with others."""
    chains = connected_components(links).select(F.col("node").alias("class"), F.col("root").alias("group"))
    return chains.union(chains.select("group", "group").distinct())


def per_group(keys: list[str], make: Callable[[pa.Table], np.ndarray], schema: pa.Schema) -> Callable:
    """For mapInArrow over rows sorted by ``keys``: the rows of integers that ``make`` finds for each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        name: tuple = ()
        found, count = [], 0
        for batch in batches:
            values = np.column_stack([batch.column(k).to_numpy() for k in keys])
            edges = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]
            for start, end in pairwise(edges):
                if start == end:
                    continue
                if held and tuple(values[start]) != name:
                    found.append(make(pa.Table.from_batches(held)))
                    count += len(found[-1])
                    held = []
                name = tuple(values[start])
                held.append(batch.slice(start, end - start))
            if count > ROWS:
                yield _rows(found, schema)
                found, count = [], 0
        if held:
            found.append(make(pa.Table.from_batches(held)))
        if found:
            yield _rows(found, schema)

    return run


def _rows(found: list[np.ndarray], schema: pa.Schema) -> pa.RecordBatch:
    every = np.concatenate(found)
    return pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in every.T], schema=schema)


def deal_blocks(members: DataFrame, block_weight: int, threshold: Fraction) -> DataFrame:
    """Where each set is compared: ``members`` with columns one, other and block.

    Expects the columns group, class, size and weight.  A group's sets are dealt to
    blocks of about ``block_weight`` in order of size.  Blocks meet in pairs (one,
    other), also with themselves, if their sizes allow a similarity of ``threshold``;
    a set has a row for each pair that its block takes part in.

    Weights are summed by range of sizes first; a range too heavy for one block is
    dealt over several by a hash.  So a group of any size is never in one task.
    """
    ranged = members.withColumn("range", F.floor(F.log(F.col("size").cast("double")) / float(np.log(RANGE))))
    before = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (
        ranged.groupBy("group", "range")
        .agg(F.sum("weight").alias("held"), F.min("size").alias("low"), F.max("size").alias("high"))
        .withColumn("first", F.floor(F.coalesce(F.sum("held").over(before), F.lit(0)) / block_weight))
        .withColumn("parts", F.ceil(F.col("held") / block_weight))
    )
    blocks = (
        ranges.withColumn("block", F.explode(F.sequence("first", F.col("first") + F.col("parts") - 1)))
        .groupBy("group", "block")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    after = blocks.select(F.col("group").alias("in"), F.col("block").alias("other"), F.col("low").alias("other_low"))
    sides = blocks.join(
        after,
        (F.col("group") == F.col("in"))
        & (F.col("other") >= F.col("block"))
        & (F.col("other_low") * threshold.numerator <= F.col("high") * threshold.denominator),
    ).select(
        "group",
        F.col("block").alias("one"),
        "other",
        F.explode(F.array_distinct(F.array("block", "other"))).alias("block"),
    )
    part = F.pmod(F.xxhash64("class"), F.col("parts"))
    return (
        ranged.join(ranges.select("group", "range", "first", "parts"), ["group", "range"])
        .select(*members.columns, (F.col("first") + part).alias("block"))
        .join(sides, ["group", "block"])
    )


def reach(count: int, close: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Pairs (i, j) that connect all of ``count`` items which ``close`` links, directly or through others.

    ``close(i, left)`` tells which of the items in ``left`` are close to i.  From each
    item in turn, only those are compared that no link has reached yet, so a large
    group of copies takes about one comparison for each of them.
    """
    left, found = np.arange(count), [np.empty((0, 2), np.int64)]
    waiting: list[int] = []
    while len(left):
        if not waiting:
            waiting, left = [int(left[0])], left[1:]
        one = waiting.pop()
        near = close(one, left)
        reached = left[near]
        found.append(np.column_stack([np.full(len(reached), one), reached]))
        waiting += reached.tolist()
        left = left[~near]
    return np.concatenate(found)


def sketch_groups(
    candidates: DataFrame,
    sized: DataFrame,
    sketches: DataFrame,
    link: Callable[[np.ndarray, list[bytes]], np.ndarray],
    threshold: Fraction,
) -> DataFrame:
    """Splits groups of candidates into those that sketches still connect: rows (class, group).

    ``candidates`` has class and group, ``sized`` class and size, ``sketches`` class
    and sketch.  ``link`` gets the sizes and sketches of one block and returns pairs of
    their places.  Only sketches move.
    """

    def compare(block: pa.Table) -> np.ndarray:
        pairs = link(block["size"].to_numpy(), block["sketch"].to_pylist())
        return forest(block["class"].to_numpy()[pairs])

    pair = ["group", "one", "other"]
    members = candidates.join(sized.select("class", "size"), "class").join(sketches, "class")
    placed = members.select("group", "class", "size", (F.octet_length("sketch") + SKETCH_ROW).alias("weight"))
    likely = (
        deal_blocks(placed, SKETCH_BLOCK, threshold)
        .join(sketches, "class")
        .select(*pair, "class", "size", "sketch")
        .repartition(*pair)
        .sortWithinPartitions(*pair)
        .mapInArrow(per_group(pair, compare, EDGES), "node long, root long")
    )
    return grouped(likely.toDF("class", "least"))
