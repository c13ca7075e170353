"""Connected components of graphs too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hardwood.session import fresh_workspace

EDGES = pa.schema([("node", pa.int64()), ("root", pa.int64())])


def forest(pairs: np.ndarray) -> np.ndarray:
    """For rows of linked nodes, each node that has a smaller one in its component, with the smallest."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        top = x
        while (up := parent.get(top, top)) != top:
            top = up
        while x != top:
            parent[x], x = top, parent.get(x, top)
        return top

    for a, b in pairs.tolist():
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    return np.array([(x, root(x)) for x in list(parent) if root(x) != x], np.int64).reshape(-1, 2)


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = [np.column_stack([b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in batches if b.num_rows]
    if rows:
        found = forest(np.concatenate(rows))
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], schema=EDGES)


def _towards_least(edges: DataFrame) -> DataFrame:
    """Links the larger neighbours of each node, then the smaller ones, to its least neighbour."""
    both = edges.union(edges.select("root", "node")).distinct()
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    least = least.select(F.col("node").alias("at"), F.least("node", "least").alias("least"))
    large = both.join(least, both["node"] == least["at"]).where("root > node")
    large = large.select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
    least = large.groupBy(F.col("node").alias("at")).agg(F.min("root").alias("least"))
    small = large.join(least, large["node"] == least["at"]).where("root > least")
    small = small.select(F.col("root").alias("node"), F.col("least").alias("root"))
    return small.union(least.select("at", "least")).distinct()


def connected_components(edges: DataFrame, task_edges: int = 1_000_000) -> DataFrame:
    """Rows (node, root) for every node that is linked with a smaller one; root is the smallest reachable.

    ``edges`` has two columns of linked nodes (long, not null), in any order and
    with any repeats.  Each task joins up to ``task_edges`` edges by itself; as long
    as these need several tasks, every node is then linked to its least neighbour
    and the rest is joined again, until nothing changes.  Each step is written to
    the shared folder.
    """
    spark = edges.sparkSession
    path = fresh_workspace(spark, "components")
    edges.toDF("node", "root").where("node <> root").write.parquet(f"{path}/0")
    state, step = None, 0
    while True:
        now = spark.read.parquet(f"{path}/{step}")
        count, check = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        tasks = -(-count // task_edges)
        if (count, check) == state or not count:
            return now
        state = count, check
        joined = now.repartition(max(tasks, 1)).mapInArrow(_contract, "node long, root long")
        step += 1
        (joined if tasks <= 1 else _towards_least(joined)).write.parquet(f"{path}/{step}")
        if tasks <= 1:
            return spark.read.parquet(f"{path}/{step}")
