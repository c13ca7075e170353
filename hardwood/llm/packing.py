"""Packs tokenized examples into training sequences of a fixed length."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.text import limit_batches

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = "<|endoftext|>"
#: How the vocabulary's texts are split before merging; repeats never give characters back, which saves time.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Tokens held by a task at once, as long as no single example has more.
POOL_TOKENS = 1 << 21
#: Examples among which a sequence chooses.
POOL_EXAMPLES = 2048
#: A gap at least this long is filled with the start of another example.
LEAST_CUT = 16


@cache
def encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, RANKS_FILE), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def place(sizes: np.ndarray, limits: np.ndarray) -> Iterator[list[tuple[int, int, int]]]:
    """Fills sequences from examples; yields each as a list of (example, first token, tokens).

    ``sizes`` has a row (tokens, tokens without loss at the start) per example.
    ``limits`` are those of a sequence: tokens, segments and loss-bearing tokens.
    An open sequence takes, of the examples that fit, the one whose needs have the
    largest dot product with the room left, both as shares of the limits.  If
    none fits, a gap of LEAST_CUT tokens or more is filled with the start of the
    longest one, whose rest stays in the pool.
    """
    tokens, loss_from = sizes[:, 0].astype(np.int64), sizes[:, 1].astype(np.int64)
    start = np.zeros(len(tokens), np.int64)
    left = tokens.copy()
    loss = np.maximum(tokens - loss_from, 0)
    while left.any():
        room, sequence = limits.astype(np.int64).copy(), []
        while room[0] > 0 and room[1] > 0:
            fits = (left > 0) & (left <= room[0]) & (loss <= room[2])
            gain = left * (room[0] / limits[0] ** 2) + loss * (room[2] / limits[2] ** 2)
            gain[~fits] = -1
            best = int(gain.argmax())
            take = int(left[best])
            if not fits[best]:
                best = int(left.argmax())
                silent = max(0, int(loss_from[best] - start[best]))
                take = int(min(left[best], room[0], silent + room[2]))
                if take < min(LEAST_CUT, limits[0]) and sequence or take <= 0:
                    break
            sequence.append((best, int(start[best]), take))
            start[best] += take
            left[best] -= take
            bears = loss[best]
            loss[best] = max(0, int(tokens[best] - max(loss_from[best], start[best])))
            room -= (take, 1, bears - loss[best])
        yield sequence


def pack_texts(
    examples: DataFrame,
    tokenizer_dir: str | None = None,
    max_tokens: int = 1024,
    max_segments: int = 64,
    max_loss_tokens: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Tokenizes examples and places them in sequences of at most ``max_tokens`` tokens.

    Returns one row per piece of an example: the id column, start (its example's
    tokens before it), length, token_ids (little-endian unsigned 32-bit integers),
    example_tokens, loss_tokens, sequence_id and offset.  Pieces follow each other
    in a sequence without gaps, from offset 0.

    An example is the text's tokens and a final 0.  With ``prompt_col``, that text
    comes first and bears no loss.  A sequence stays within its limits on tokens,
    segments and loss-bearing tokens at the same time.  Each example is cut where a
    sequence has room; every token lies in exactly one piece.

    Null texts are empty and give the final 0 alone.  Repeated rows are packed each
    for itself.  Examples are packed where they are read, so nothing is shuffled,
    in pools, and only the last sequence of each pool may stay partly empty.  Every executor
    needs the vocabulary in ``tokenizer_dir`` (by default $TOKENIZER_DIR).
    """
    limit_batches(examples.sparkSession)
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    limits = np.array([max_tokens, max_segments, max_loss_tokens or max_tokens])
    schema = pa.schema(
        [
            ("id", pa.int64()),
            ("start", pa.int64()),
            ("length", pa.int64()),
            ("token_ids", pa.binary()),
            ("example_tokens", pa.int64()),
            ("loss_tokens", pa.int64()),
            ("sequence_id", pa.int64()),
            ("offset", pa.int64()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(folder).encode_to_numpy
        sequence_id = TaskContext.get().partitionId() << 33

        def packed(pool: list[tuple[int, np.ndarray, int]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence_id
            rows = []
            for sequence in place(np.array([(len(ids), silent) for _, ids, silent in pool]), limits):
                offset = 0
                for at, start, length in sequence:
                    key, ids, silent = pool[at]
                    loss = max(0, start + length - max(silent, start))
                    piece = ids[start : start + length].tobytes()
                    rows.append((key, start, length, piece, len(ids), loss, sequence_id, offset))
                    offset += length
                sequence_id += 1
            columns = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
            )

        pool, held = [], 0
        for batch in batches:
            for key, prompt, text in zip(*batch.columns, strict=True):
                before = encode(prompt.as_py() or "", allowed_special="all")
                ids = np.concatenate([before, encode(text.as_py() or "", allowed_special="all"), [0]]).astype("<u4")
                pool.append((key.as_py(), ids, len(before)))
                held += len(ids)
                if held >= POOL_TOKENS or len(pool) >= POOL_EXAMPLES:
                    yield from packed(pool)
                    pool, held = [], 0
        if pool:
            yield from packed(pool)

    prompt = F.col(prompt_col) if prompt_col else F.lit(None).cast("string")
    return examples.select(
        F.col(id_col).cast("long").alias("id"), prompt.alias("prompt"), F.col(text_col).alias("text")
    ).mapInArrow(
        run,
        "id long, start long, length long, token_ids binary, example_tokens long, loss_tokens long, "
        "sequence_id long, `offset` long",
    ).withColumnRenamed("id", id_col)


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its tokens."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_texts(docs).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )
