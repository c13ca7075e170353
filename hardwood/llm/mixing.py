"""Mixes the sources of a corpus to target weights, block by block."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hardwood.llm.text import limit_batches, mix
from hardwood.session import fresh_workspace

WORD = r"[^\x20\x09-\x0D]+"
#: Documents that are laid end to end by one task.
GROUP_DOCUMENTS = 10_000


def share_out(weights: list[float], sizes: list[int], max_repeats: float) -> list[float]:
    """Targets that share the sum of all sizes by weight, none above ``max_repeats`` times its size.

    What a source can't take is shared again among the others by weight.
    """
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        unit = left / sum(weights[i] for i in free)
        full = {i for i in free if unit * weights[i] >= max_repeats * sizes[i]}
        if not full:
            for i in free:
                targets[i] = unit * weights[i]
            break
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
            left -= targets[i]
        free -= full
    return targets


def permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where each index below its count goes in a pseudorandom permutation chosen by the key.

    Four Feistel rounds permute the next power of four; what lands beyond the
    count is permuted again until it falls below.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(count, 2))).astype(np.uint64) + np.uint64(1)) >> np.uint64(1))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        h, m, k = half[todo], mask[todo], key[todo]
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(4):
            left, right = right, left ^ (mix(right + mix(k + np.uint64(turn))) & m)
        out[todo] = (left << h) | right
        todo = todo[out[todo] >= count[todo]]
    return out


def _plan(spark: SparkSession, blocks: np.ndarray, draws: np.ndarray, shard_blocks: int, seed: int) -> DataFrame:
    """Which block each slot of each output shard takes: rows (shard, source_no, block).

    Each shard draws its number of blocks per source from a multinomial
    distribution with the mix's shares.  Counted over all shards, the draws of a
    source number its slots.  Chance leaves some sources above their share and
    others below; surplus slots are handed over, so that the totals are exact.
    """
    slots = int(draws.sum())
    if not slots:
        return spark.createDataFrame([], "shard long, source_no int, block long")
    shares = draws / slots
    shards = -(-slots // shard_blocks)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                size = min(shard_blocks, slots - shard * shard_blocks)
                drawn = np.random.default_rng([seed, shard]).multinomial(size, shares)
                yield pa.record_batch(
                    {
                        "shard": pa.array(np.full(len(drawn), shard)),
                        "source_no": pa.array(np.arange(len(drawn), dtype=np.int32)),
                        "drawn": pa.array(drawn),
                    }
                )

    drawn = spark.range(shards).mapInArrow(draw, "shard long, source_no int, drawn long")
    totals = np.zeros(len(draws), np.int64)
    for row in drawn.groupBy("source_no").agg(F.sum("drawn")).collect():  # one row per source
        totals[row[0]] = row[1]
    surplus, missing = np.maximum(totals - draws, 0), np.maximum(draws - totals, 0)
    surplus_from = np.cumsum(surplus) - surplus
    missing_to = np.cumsum(missing)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, source, count, before in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                number = np.arange(before, before + count)
                of = np.full(count, source)
                over = number >= draws[source]
                rank = surplus_from[source] + number[over] - draws[source]
                taker = np.searchsorted(missing_to, rank, side="right")
                number[over] = totals[taker] + rank - (missing_to - missing)[taker]
                of[over] = taker
                epoch = number // blocks[of]
                key = mix((of * 1_000_003 + epoch + seed * 7_919).astype(np.uint64))
                block = permuted(number % blocks[of], blocks[of].astype(np.uint64), key)
                yield pa.record_batch(
                    {
                        "shard": pa.array(np.full(count, shard)),
                        "source_no": pa.array(of.astype(np.int32)),
                        "block": pa.array(block.astype(np.int64)),
                    }
                )

    earlier = Window.partitionBy("source_no").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    numbered = drawn.withColumn("before", F.coalesce(F.sum("drawn").over(earlier), F.lit(0)))
    # The window leaves each source in one task; its slots are dealt out again.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = numbered.where("drawn > 0").repartition(tasks, "shard", "source_no")
    return dealt.mapInArrow(assign, "shard long, source_no int, block long")


def mix_sources(
    docs: DataFrame,
    weights: Column | None = None,
    max_repeats: int = 3,
    block_words: int = 128,
    shard_blocks: int = 4096,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> tuple[DataFrame, DataFrame]:
    """Plans a mix as large as the corpus in which each source has its target share of the words.

    Returns two tables.  *Documents* has one row per document: id, version (a hash
    of the text), size in words, source_size and target (both of its source).
    *Passages* has one row per stretch of a document in a slot of the mix: id,
    version, shard, first_word and words.

    Sources weigh 5, 2, 1 and so on in the order of their names, null last, unless
    ``weights`` maps the source column to a weight.  A target stops at
    ``max_repeats`` times its source's size and the rest is shared again.  The
    documents of a source are laid end to end and cut into blocks of
    ``block_words`` words.  Each pass over a source takes its blocks in a new
    pseudorandom order, and no block is taken twice before all others were taken;
    so no document exceeds ``max_repeats`` times its size.  Equal input gives the
    same mix again.

    Null and empty texts have size 0 and no passages.  Rows that repeat both id
    and text count once, for the first of their sources by name.  Only one row per
    source is brought to the driver.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    path = f"{fresh_workspace(spark, 'mixing')}/sizes"
    docs.select(
        F.col(id_col).alias("id"),
        F.xxhash64(text).alias("version"),
        F.col(source_col).cast("string").alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        (F.lit(None) if weights is None else weights).cast("double").alias("weight"),
    ).groupBy("id", "version").agg(
        F.min("source").alias("source"), F.first("size").alias("size"), F.max("weight").alias("weight")
    ).write.parquet(path)
    sizes = spark.read.parquet(path)
    found = sizes.groupBy("source").agg(F.sum("size"), F.count("*"), F.max("weight")).collect()
    found.sort(key=lambda r: (r[0] is None, r[0] or ""))
    weigh = [r[3] if weights is not None else (5, 2, 1)[i % 3] for i, r in enumerate(found)]
    targets = share_out(weigh, [r[1] for r in found], max_repeats)
    rows = [(r[0], i, r[1], t, -(-r[2] // GROUP_DOCUMENTS)) for i, (r, t) in enumerate(zip(found, targets, strict=True))]
    sources = spark.createDataFrame(rows, "of string, source_no int, source_size long, target double, parts long")
    placed = sizes.join(sources, F.col("source").eqNullSafe(F.col("of"))).withColumn(
        "part", F.pmod(F.xxhash64("id", "version"), "parts")
    )
    documents = placed.select("id", "version", "size", "source_size", "target")

    in_part = Window.partitionBy("source_no", "part").orderBy("id", "version")
    laid = placed.where("size > 0").withColumn("end", F.sum("size").over(in_part.rowsBetween(Window.unboundedPreceding, 0)))
    parts = placed.groupBy("source_no", "part").agg(F.ceil(F.sum("size") / block_words).alias("blocks"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("first_block", F.coalesce(F.sum("blocks").over(before), F.lit(0)))
    start = F.col("end") - F.col("size")
    cut = F.greatest(start, F.col("local") * block_words)
    pieces = (
        laid.join(parts, ["source_no", "part"])
        .withColumn(
            "local",
            F.explode(F.sequence(F.floor(start / block_words), F.floor((F.col("end") - 1) / block_words))),
        )
        .select(
            "source_no",
            (F.col("first_block") + F.col("local")).alias("block"),
            "id",
            "version",
            (cut - start).alias("first_word"),
            (F.least("end", (F.col("local") + 1) * block_words) - cut).alias("words"),
        )
    )
    blocks = np.zeros(len(rows), np.int64)
    for row in parts.groupBy("source_no").agg(F.sum("blocks")).collect():  # one row per source
        blocks[row[0]] = row[1]
    totals = np.array([max(r[2], 1) for r in rows])
    draws = np.rint(np.array(targets) * blocks / totals).astype(np.int64)
    plan = _plan(spark, np.maximum(blocks, 1), draws, shard_blocks, seed)
    # Both sides grow with the corpus, but Spark takes the plan for as small as the
    # few rows that it is made from, and would broadcast it.
    passages = plan.hint("merge").join(pieces, ["source_no", "block"]).select("id", "version", "shard", "first_word", "words")
    return documents, passages


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix as documents: the input's columns, one row for each document and pass that took words of it.

    The text of a row holds what that pass took, in the document's order, with
    single spaces where passages that were not taken are missing.  ``n_chars``,
    if present, is set to the new length.  Rows that repeat both id and text count
    once, as in the plan.  Options are those of mix_sources.
    """
    limit_batches(docs.sparkSession)
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    _, passages = mix_sources(docs, **options)
    times = passages.groupBy("id", "version", "first_word", "words").agg(F.count("*").alias("times"))
    spans = (
        times.select(
            "id", "version", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))).alias("turn"), "first_word", "words"
        )
        .groupBy("id", "version", "turn")
        .agg(F.array_sort(F.collect_list(F.struct("first_word", "words"))).alias("spans"))
    )
    rest = [c for c in docs.columns if c not in (text_col, "n_chars")]
    rows = docs.select(
        F.struct(*rest).alias("row"),
        F.col(text_col).alias("text"),
        F.col(id_col).alias("of_id"),
        F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("of_version"),
    )
    joined = rows.join(spans, F.col("of_id").eqNullSafe(F.col("id")) & (F.col("of_version") == F.col("version")))
    joined = joined.dropDuplicates(["id", "version", "turn"])
    new = _take_words("text", F.col("spans"))
    out = joined.select("row", new.alias("text"))
    columns = {text_col: F.col("text"), "n_chars": F.char_length("text").cast(dict(docs.dtypes).get("n_chars", "long"))}
    return out.select(*[columns.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def _take_words(text: str, spans: Column) -> Column:
    word = re.compile(WORD)

    @F.pandas_udf("string")
    def take(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        def one(value: str, parts: np.ndarray) -> str:
            at = [m.span() for m in word.finditer(value)]
            joined: list[list[int]] = []
            for part in parts:
                first, last = part["first_word"], part["first_word"] + part["words"]
                if joined and joined[-1][1] == first:
                    joined[-1][1] = last
                else:
                    joined.append([first, last])
            return " ".join(value[at[a][0] : at[b - 1][1]] for a, b in joined)

        return pd.Series([one(t, s) for t, s in zip(texts, wanted, strict=True)])

    return take(F.col(text), spans)


def mixing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of every document, target of its source, and the words of it that the mix takes."""
    documents, passages = mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
    taken = passages.groupBy(F.col("id").alias("of_id"), F.col("version").alias("of_version")).agg(F.sum("words").alias("taken"))
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("version") == F.col("of_version"))
    return documents.join(taken, same, "left").select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )
