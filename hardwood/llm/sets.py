"""Compares sets of shingles exactly, in blocks, and names the groups that similar ones form."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hardwood.llm.blocks import deal_blocks, per_group
from hardwood.llm.components import EDGES, connected_components, forest
from hardwood.llm.idfilter import mark_listed
from hardwood.llm.text import as_bytes, mix, shingle_set

#: Elements of the sets in one block; every set counts BLOCK_ROW elements more.
BLOCK, BLOCK_ROW = 1 << 20, 1 << 10
#: Columns of the table of common elements that is multiplied at once.
COLUMNS = 1 << 11
IN_BLOCKS = pa.schema([(c, pa.int64()) for c in ("group", "one", "other", "block", "class")] + [("elements", pa.binary())])


def class_of(elements: np.ndarray) -> int | None:
    """A number that stands for a whole set; None for the empty set."""
    if not len(elements):
        return None
    return int(mix(np.bitwise_xor.reduce(mix(elements))[None] + np.uint64(len(elements))).view(np.int64)[0])


def pack_elements(elements: np.ndarray) -> bytes:
    """The upper five bytes of each hash, which tell the elements of two sets apart just as well."""
    return elements.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes()


def unpack_elements(data: bytes) -> np.ndarray:
    packed = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return np.pad(packed, ((0, 0), (0, 3))).view("<u8").ravel()


def similar_pairs(sets: list[np.ndarray], threshold: Fraction, split: int | None = None) -> np.ndarray:
    """Rows (i, j) of sets whose Jaccard similarity is at least the threshold; exact.

    With ``split``, only pairs with one set before and one from that position on.
    """
    sizes = np.array([len(s) for s in sets])
    elements, owner = np.concatenate(sets), np.repeat(np.arange(len(sets), dtype=np.int32), sizes)
    order = np.argsort(elements, kind="stable")
    elements, owner = elements[order], owner[order]
    first = np.flatnonzero(np.r_[True, elements[1:] != elements[:-1]])
    times = np.diff(first, append=len(elements))
    owner, column = owner[np.repeat(times > 1, times)], np.repeat(np.arange((times > 1).sum(), dtype=np.int32), times[times > 1])
    a, b = (slice(None), slice(None)) if split is None else (slice(None, split), slice(split, None))
    common = np.zeros((len(sizes[a]), len(sizes[b])), np.float32)
    edges = np.searchsorted(column, np.arange(0, (column[-1] + 1 if len(column) else 0) + COLUMNS, COLUMNS))
    for at, (start, end) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[owner[start:end], column[start:end] - at * COLUMNS] = 1
        common += has[a] @ has[b].T
    # Similar sets have at least n / (n + d) of their summed sizes in common.
    n, d = threshold.numerator, threshold.denominator
    i, j = np.nonzero(common)
    shared = common[i, j].astype(np.int64)
    similar = shared * (n + d) >= (sizes[a][i] + sizes[b][j]) * n
    i, j = i[similar], j[similar]
    j = j + (split or 0)
    return np.column_stack([i, j])[i < j]


def confirmed_links(texts: DataFrame, members: DataFrame, width: int, threshold: Fraction, path: str) -> DataFrame:
    """Rows (node, root) that connect the classes of each group whose sets are at least ``threshold`` alike.

    ``texts`` has id and text; ``members`` has group, class, size and the id of a text
    with that set.  Sets are made from the texts again and meet in blocks.  Only the
    links that hold a group together leave a block.  A list of places is written to
    ``path``.
    """
    (
        deal_blocks(members.withColumn("weight", F.col("size") + BLOCK_ROW), BLOCK, threshold)
        .groupBy("id", "class")
        .agg(F.collect_list(F.struct("group", "one", "other", "block")).alias("places"))
        .write.parquet(path)
    )
    places = texts.sparkSession.read.parquet(path)

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 100):
                rows = []
                batch = whole.slice(at, 100)
                texts = as_bytes(batch.column("text"))
                for text, name, where in zip(texts, batch.column("class"), batch.column("places"), strict=True):
                    elements = shingle_set(text.lower(), width)
                    if class_of(elements) == name.as_py():  # another text may have the same id
                        packed = pack_elements(elements)
                        rows += [{"class": name.as_py(), "elements": packed, **p} for p in where.as_py()]
                yield pa.RecordBatch.from_pylist(rows, schema=IN_BLOCKS)

    def compare(block: pa.Table) -> np.ndarray:
        numbers = block["block"].to_numpy()
        order = np.argsort(numbers, kind="stable")
        one = int((numbers == block["one"][0].as_py()).sum())
        held = [unpack_elements(x) for x in block["elements"].take(order).to_pylist()]
        found = similar_pairs(held, threshold, one if one < len(order) else None)
        return forest(block["class"].to_numpy()[order][found])

    pair = ["group", "one", "other"]
    return (
        mark_listed(texts, places.select("id"), "id")
        .where("maybe")
        .select("row.*")
        .join(places, "id")
        .select("text", "class", "places")
        .mapInArrow(sets, "`group` long, one long, other long, block long, class long, elements binary")
        .repartition(*pair)
        .sortWithinPartitions(*pair)
        .mapInArrow(per_group(pair, compare, EDGES), "node long, root long")
    )


def component_rows(rows: DataFrame, sized: DataFrame, links: DataFrame, id_col: str) -> DataFrame:
    """The id of every row with n_shingles and component_id, the smallest id that links of its class lead to.

    ``rows`` has id, n_shingles and class; ``sized`` has the smallest id of each class.
    """
    linked = connected_components(links)
    named = sized.join(linked, F.col("class") == F.col("node"), "left").select(
        "class", F.coalesce("root", "class").alias("root"), "id"
    )
    least = named.groupBy(F.col("root").alias("top")).agg(F.min("id").alias("component_id"))
    component = named.join(least, F.col("root") == F.col("top")).select(F.col("class").alias("of"), "component_id")
    own = F.coalesce("component_id", "id")
    return rows.join(component, F.col("class") == F.col("of"), "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), own).alias("component_id")
    )
