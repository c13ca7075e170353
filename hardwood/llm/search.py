"""Ranks documents for many queries by lists of terms that are read from their highest impact down."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hardwood.llm.text import as_bytes, limit_batches, word_hashes
from hardwood.session import fresh_workspace

#: Bytes that separate terms: ASCII characters other than letters and digits.
SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: Queries, and terms of queries, that are answered in one pass over the documents.
QUERIES, QUERY_TERMS = 5_000, 500_000
#: Occurrences of terms whose lists a task holds at once.
POSTINGS = 4_000_000
#: Entries that are read from each list at first; every further read takes twice as many.
FIRST_READ = 64

LISTED = "id long, n long, terms array<int>, times array<int>"


def terms_of(data: bytes) -> np.ndarray:
    """A hash for each term of a text, in order; only A-Z are lower-cased."""
    return word_hashes(data.lower(), SEPARATORS)


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of all documents that can be among the ``top`` by summed impact, ties included.

    Each list has the documents and impacts of one term, highest impact first.  The
    lists are only ever read on from where they are.  What was read of a document is
    its lower bound; the next entries of the lists in which it was not seen yet bound
    what it may still get.  Documents that can't reach the ``top`` any more are
    forgotten.  Reading goes on until the score of every other one is final.
    """
    lower = np.zeros(documents, np.int64)
    seen = np.zeros((len(lists), documents), bool)
    lost = np.zeros(documents, bool)
    found, closed, start, size = np.empty(0, np.int64), False, 0, FIRST_READ
    while True:
        heads, new = np.zeros(len(lists), np.int64), [found]
        for number, (docs, impacts) in enumerate(lists):
            docs, read = docs[start : start + size], impacts[start : start + size]
            usable = ~lost[docs] & (lower[docs] > 0) if closed else ~lost[docs]
            docs = docs[usable]
            lower[docs] += read[usable]
            seen[number, docs] = True
            heads[number] = impacts[start + size] if start + size < len(impacts) else 0
            if not closed:
                new.append(docs)
        found = np.unique(np.concatenate(new))
        scores = lower[found]
        missing = heads.sum() - heads @ seen[:, found]
        least = np.partition(scores, -top)[-top] if len(scores) >= top else 0
        possible = scores + missing >= least
        lost[found[~possible]] = True
        found, missing = found[possible], missing[possible]
        closed = closed or heads.sum() < max(least, 1)
        if closed and not missing.any():
            return found, lower[found]
        start, size = start + size, size * 2


def _search(
    queries: list[tuple[int, np.ndarray]], weights: np.ndarray, documents: int, words: int, top: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow over listed documents: the best of each task for every query."""

    def answer(held: list[tuple]) -> pa.RecordBatch:
        ids, lengths, sizes, terms, times = (np.concatenate(c) for c in zip(*held, strict=True))
        normal = 10 + 90 * lengths * documents // words
        doc = np.repeat(np.arange(len(ids)), sizes)
        times = times.astype(np.int64)
        impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * normal[doc]))
        order = np.lexsort((-impacts, terms))[: len(terms)]
        order = order[impacts[order] > 0]
        terms, doc, impacts = terms[order], doc[order], impacts[order]
        edges = np.searchsorted(terms, np.arange(len(weights) + 1))
        rows = [[np.empty(0, np.int64)] * 3]
        for number, wanted in queries:
            lists = [(doc[a:b], impacts[a:b]) for a, b in zip(edges[wanted], edges[wanted + 1], strict=True) if a < b]
            if lists:
                found, scores = best_documents(lists, len(ids), top)
                best = np.lexsort((ids[found], -scores))[:top]
                rows.append([np.full(len(best), number), ids[found[best]], scores[best]])
        columns = [np.concatenate(c) for c in zip(*rows, strict=True)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                lists = batch.column("terms")
                sizes = np.diff(lists.offsets.to_numpy())
                held.append(
                    (
                        batch.column("id").to_numpy(),
                        batch.column("n").to_numpy(),
                        sizes,
                        lists.flatten().to_numpy(),
                        batch.column("times").flatten().to_numpy(),
                    )
                )
                count += int(sizes.sum())
                if count >= POSTINGS:
                    yield answer(held)
                    held, count = [], 0
        if held:
            yield answer(held)

    return run


def _query_blocks(queries: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple]]:
    """Queries with their distinct terms, as many at once as one pass can answer."""
    block, held = [], 0
    for item, text in queries.select(item_col, text_col).toLocalIterator():
        terms = np.unique(terms_of((text or "").encode()))
        if block and (len(block) == QUERIES or held + len(terms) > QUERY_TERMS):
            yield block
            block, held = [], 0
        block.append((item, terms))
        held += len(terms)
    yield block


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    top: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    query_col: str = "text",
) -> DataFrame:
    """The ``top`` documents of each query: item, rank from 1, id and score.

    A document scores for each distinct term of a query that it holds: more for rare
    terms and repeated ones, less in documents longer than the average.  All values
    are whole numbers, so ranks don't depend on how the table is split.  Documents
    without a common term are never listed; equal scores rank by ascending id.

    Queries are taken in blocks, each with one pass over all documents.  The terms of
    a block are listed for each document once.  Each task then sorts its lists by
    impact and reads them from the top until its best documents are certain, and only
    these meet by query.

    Null and empty texts have no terms.  Every row is a document of its own, and every
    row of ``queries`` a query, also when ids repeat.  Rows with a null id count for
    the frequencies, but are not ranked.  Terms are compared by 64-bit hashes.
    """
    limit_batches(docs.sparkSession)
    spark = docs.sparkSession
    path = fresh_workspace(spark, "search")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    answers = []
    for turn, block in enumerate(_query_blocks(queries, item_col, query_col)):
        vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *[terms for _, terms in block]]))
        texts.mapInArrow(_listing(vocabulary), LISTED).write.parquet(f"{path}/{turn}")
        listed = spark.read.parquet(f"{path}/{turn}")
        documents, words = listed.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = np.zeros(len(vocabulary), np.int64)
        for term, count in listed.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            holders[term] = count  # one row for each term of the queries
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1))) for h in holders.tolist()], np.int64)
        wanted = [(number, np.searchsorted(vocabulary, terms)) for number, (_, terms) in enumerate(block)]
        found = listed.where("id is not null and size(terms) > 0").mapInArrow(
            _search(wanted, weights, documents, words, top), "query long, id long, score long"
        )
        names = spark.createDataFrame(
            [(number, item) for number, (item, _) in enumerate(block)],
            f"number long, item {queries.schema[item_col].dataType.simpleString()}",
        )
        by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
        answers.append(
            found.withColumn("rank", F.row_number().over(by_score))
            .where(F.col("rank") <= top)
            .join(F.broadcast(names), F.col("query") == F.col("number"))
            .select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")
        )
    return reduce(DataFrame.union, answers)


def _listing(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: the number of terms of each text, and how often it has those of the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                lengths, found, times = [], [], []
                for text in as_bytes(batch.column("text")):
                    terms = terms_of(text)
                    lengths.append(len(terms))
                    at_term = np.searchsorted(vocabulary, terms)
                    known = at_term < len(vocabulary)
                    known[known] = vocabulary[at_term[known]] == terms[known]
                    own, count = np.unique(at_term[known], return_counts=True)
                    found.append(own.astype(np.int32))
                    times.append(count.astype(np.int32))
                offsets = np.cumsum([0, *map(len, found)], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id"),
                        pa.array(lengths, pa.int64()),
                        pa.ListArray.from_arrays(offsets, np.concatenate(found)),
                        pa.ListArray.from_arrays(offsets, np.concatenate(times)),
                    ],
                    ["id", "n", "terms", "times"],
                )

    return run


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each passage of the benchmark, which shows where it may have leaked into the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return rank_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
