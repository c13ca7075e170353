"""Finds groups of near-duplicate texts by an exact similarity join on word shingles."""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.blocks import combine_keys, grouped, key_links, sketch_groups
from hardwood.llm.sets import class_of, component_rows, confirmed_links
from hardwood.llm.sketches import parity_bits, parity_keys, parity_links
from hardwood.llm.text import as_bytes, limit_batches, shingle_set
from hardwood.session import fresh_workspace

#: Sets that a task remembers, so that copies of a text send their keys once from each task.
REMEMBERED = 100_000


def near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id of every row with n_shingles and component_id, the smallest id reachable by links.

    A text's set has its distinct shingles of ``width`` words, A-Z in lower case;
    a text with fewer words has its whole sequence as one.  Texts are linked when
    the Jaccard similarity of their sets is at least ``threshold``.

    Each set is reduced to parity-sketch keys for its band of sizes.  Linked sets
    share a key or are equal, so only sets that share one are compared: first by
    their parity bitmaps, which never differ in more bits than the sets in elements,
    and what these leave by the elements.  Texts with equal sets count as one from
    the start.  Sets meet in blocks, in order of size, and only blocks whose sizes
    allow a link.  No pair within a group of copies is ever written out, only the
    links that hold it together.

    Null and blank texts have no shingles and are linked with nothing; their
    component is their own id.  Repeated ids are kept as rows.  Rows with a null id
    belong to no component, and nothing is linked through them.  Sets are known by
    64-bit hashes.
    """
    limit_batches(docs.sparkSession)
    spark = docs.sparkSession
    path = fresh_workspace(spark, "near-duplicates")
    limit = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int | None] = {None}
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                rows = []
                for text in as_bytes(batch.column("text")):
                    elements = shingle_set(text.lower(), width)
                    name = class_of(elements)
                    rows.append((len(elements), name, None if name in sent else parity_bits(elements)))
                    sent.add(name)
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int64(), pa.binary()), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_shingles", "class", "sketch"])

    texts.mapInArrow(classes, "id long, n_shingles long, class long, sketch binary").write.parquet(f"{path}/classes")
    rows = spark.read.parquet(f"{path}/classes")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: OrderedDict[int | None, None] = OrderedDict({None: None})
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                found, of = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
                for text in as_bytes(whole.column("text").slice(at, 500)):
                    elements = shingle_set(text.lower(), width)
                    if (name := class_of(elements)) in sent:
                        continue
                    sent[name] = None
                    if len(sent) > REMEMBERED:
                        sent.popitem()
                    found.append(parity_keys(elements, limit))
                    of.append(np.full(len(found[-1]), name))
                every, classes = combine_keys(np.concatenate(found), np.concatenate(of))
                yield pa.record_batch({"key": pa.array(every.view(np.int64)), "class": pa.array(classes)})

    candidates = grouped(key_links(texts.select("text").mapInArrow(keys, "key long, class long")))
    known = rows.where("class is not null and id is not null")
    sized = known.groupBy("class").agg(F.min("id").alias("id"), F.first("n_shingles").alias("size"))
    sketches = rows.where("sketch is not null").groupBy("class").agg(F.first("sketch").alias("sketch"))
    groups = sketch_groups(candidates, sized, sketches, lambda sizes, bits: parity_links(sizes, bits, limit), limit)
    links = confirmed_links(texts, groups.join(sized, "class"), width, limit, f"{path}/places")
    return component_rows(rows, sized, links, id_col)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingles and component of every document, linked at 85 of 100 common four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=4, threshold=0.85)
