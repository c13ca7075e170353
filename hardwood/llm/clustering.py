"""Clusters vectors around centroids, exactly, and compares only vectors whose cluster may have changed."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.session import fresh_workspace

#: Vectors held as numbers at once in a task.
ROWS = 2000
#: Components below this size have squared distances that fit 64 bits.
LARGEST = 1 << 27
#: Pieces of the arc on which the loosening is bounded; more make the bound tighter.
ARCS = 32
#: Allowance for rounding, relative to the lengths involved.
ROUNDING = 1e-9

ANCHORS = "id long, x array<int>, cluster int, own long, near array<float>"


def loosening(centres: np.ndarray, radii: np.ndarray, moved: np.ndarray) -> np.ndarray:
    """How much closer to each moved centroid a vector of each cluster can have come at most.

    Row g and column j hold for the sphere around ``centres[g]`` with ``radii[g]``
    and the move of centroid j.  In the plane of the move and the sphere's centre,
    the gain of a point is its distance to the old place less that to the new one.
    It grows along the move and shrinks with the distance from its line (beyond the
    middle; it grows with it before that).  So the largest gain lies on a quarter of
    the sphere's edge, and is bounded there piece by piece.  It is never above the
    length of the move, and it is negative for spheres that the centroid leaves.
    """
    angle = np.linspace(0, np.pi / 2, ARCS + 1)
    ahead, aside = np.cos(angle[:-1]), np.sin(angle[1:])
    out = np.zeros((len(centres), len(moved)))
    for j, (old, new) in enumerate(zip(centres.astype(float), moved.astype(float), strict=True)):
        length = float(np.linalg.norm(new - old))
        if not length:
            continue
        from_middle = centres - (old + new) / 2
        along = from_middle @ ((new - old) / length)
        off = np.sqrt(np.maximum((from_middle**2).sum(axis=1) - along**2, 0))
        t = along[:, None] + radii[:, None] * ahead
        passed = (along + radii > 0)[:, None]
        reach = radii[:, None] * aside
        y = np.where(passed, np.maximum(off[:, None] - reach, 0), off[:, None] + reach)
        gain = np.hypot(t + length / 2, y) - np.hypot(t - length / 2, y)
        out[:, j] = np.minimum(gain.max(axis=1), length) + ROUNDING * (length + np.abs(along) + off + radii)
    return out


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(-1, size).astype(np.int64)


def _lists(values: np.ndarray) -> pa.Array:
    """A matrix as a column of lists."""
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.array(values.ravel()))


def squared_distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.stack([((x - c) ** 2).sum(axis=1) for c in centres], axis=1)


def _by_slice(make: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                yield make(whole.slice(at, ROWS))

    return run


def _anchored(table: DataFrame, centres: np.ndarray) -> DataFrame:
    """Vectors with their cluster, the squared distance to it, and lower bounds of the distances to all centroids."""

    def measure(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = _vectors(batch.column("x"), centres.shape[1])
        if np.abs(x).max() >= LARGEST:
            raise OverflowError(f"components from {LARGEST} on are too large for exact distances")
        squares = squared_distances(x, centres)
        near = np.nextafter(np.sqrt(squares).astype(np.float32), np.float32(-1))
        return pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                _lists(x.astype(np.int32)),
                pa.array(squares.argmin(axis=1).astype(np.int32)),
                pa.array(squares.min(axis=1)),
                _lists(near),
            ],
            ["id", "x", "cluster", "own", "near"],
        )

    return table.select("id", "x").mapInArrow(_by_slice(measure), ANCHORS)


def nearest(x: np.ndarray, lower: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid, and which vectors had to be scanned.

    ``lower`` has lower bounds of the distances.  The centroid with the least bound
    is measured.  Only where the bound of another one isn't above that distance are
    all centroids measured; of equal distances the smaller number wins.
    """
    every = np.arange(len(x))
    chosen = lower.argmin(axis=1)
    squares = ((x - centres[chosen]) ** 2).sum(axis=1)
    close = lower <= np.sqrt(squares)[:, None] * (1 + ROUNDING)
    close[every, chosen] = False
    scan = np.flatnonzero(close.any(axis=1))
    exact = squared_distances(x[scan], centres)
    chosen[scan], squares[scan] = exact.argmin(axis=1), exact.min(axis=1)
    return chosen, squares, scan


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    size: int = 64,
    scale: int = 1024,
    seed: int = 3,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> tuple[DataFrame, np.ndarray]:
    """The id of every usable vector with cluster and squared distance, and the final centroids.

    Usable vectors have exactly ``size`` components, none null or non-finite; others
    are left out.  Components are multiplied by ``scale`` and rounded down, and all
    results are exact in these integers.  The first centroids are the vectors whose
    hash of ``seed:id`` is smallest.  Each round assigns every vector to its nearest
    centroid, ties to the smaller number, and moves each centroid to the mean of its
    vectors, rounded down; one without vectors stays.

    In the rounds 1, 2, 4, 8 and so on, distances to all centroids are stored with
    the vectors.  In between, these bound the distances to the moved centroids: a
    bound is lowered by what a vector in the sphere of its cluster can have gained
    (see ``loosening``).  Only vectors that the bounds leave in doubt are compared
    with all centroids.

    Repeated rows count as often as they occur.  With fewer vectors than
    ``clusters`` each vector starts a centroid; an empty table gives an empty result.
    Components of 2**27 or more after scaling raise an error.  The driver receives a
    row per cluster and round.
    """
    spark = vectors.sparkSession
    path = fresh_workspace(spark, "clustering")
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    table = vectors.where((F.size(vector) == size) & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector, lambda v: F.floor(v.cast("double") * scale)).alias("x"),
    )
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = table.orderBy(order.asc_nulls_last(), "x").limit(clusters).collect()
    centres = np.array([r["x"] for r in first], np.int64).reshape(-1, size)
    if not len(centres):
        return spark.createDataFrame([], "id long, cluster int, distance long").withColumnRenamed("id", id_col), centres

    def bounded(centres: np.ndarray, loose: np.ndarray) -> Callable[[pa.RecordBatch], tuple]:
        def assign(batch: pa.RecordBatch) -> tuple:
            x = _vectors(batch.column("x"), size)
            near = batch.column("near").flatten().to_numpy().reshape(-1, len(centres))
            return x, *nearest(x, near - loose[batch.column("cluster").to_numpy()], centres)[:2]

        return assign

    def totals(assign: Callable[[pa.RecordBatch], tuple]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        def add(batch: pa.RecordBatch) -> pa.RecordBatch:
            x, chosen, _ = assign(batch)
            found = np.unique(chosen)
            sums = np.stack([x[chosen == c].sum(axis=0) for c in found])
            counts = np.bincount(chosen)[found]
            return pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int32)), pa.array(counts), _lists(sums)], ["cluster", "vectors", "sums"]
            )

        return add

    anchors, radii = centres, np.zeros(len(centres))
    for turn in range(1, rounds + 1):
        if turn & (turn - 1) == 0:
            _anchored(table, centres).write.parquet(f"{path}/{turn}")
            table, anchors = spark.read.parquet(f"{path}/{turn}"), centres
            radii = np.zeros(len(centres))
            for cluster, own in table.groupBy("cluster").agg(F.max("own")).collect():
                radii[cluster] = np.sqrt(own) * (1 + ROUNDING)
        loose = loosening(anchors, radii, centres)
        sums = table.mapInArrow(
            _by_slice(totals(bounded(centres, loose))), "cluster int, vectors long, sums array<long>"
        )
        added = sums.groupBy("cluster").agg(F.sum("vectors"), *[F.sum(F.get("sums", F.lit(i))) for i in range(size)])
        moved = centres.copy()
        for cluster, count, *total in added.collect():
            moved[cluster] = [t // count for t in total]
        if (moved == centres).all():
            break
        centres = moved

    assign = bounded(centres, loosening(anchors, radii, centres))

    def result(batch: pa.RecordBatch) -> pa.RecordBatch:
        _, chosen, squares = assign(batch)
        return pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(chosen.astype(np.int32)), pa.array(squares)], ["id", "cluster", "distance"]
        )

    table.mapInArrow(_by_slice(result), "id long, cluster int, distance long").write.parquet(f"{path}/assigned")
    return spark.read.parquet(f"{path}/assigned").withColumnRenamed("id", id_col), centres


def clustering_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and distance of every vector, how tight the clusters are, and a digest of each centroid."""
    assigned, centres = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # one row for each cluster
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    known = [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()]
    about = spark.createDataFrame(known, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
