"""Vectorised text helpers that run inside Spark tasks.

Texts are handled as UTF-8 bytes.  A word is a maximal run of characters
other than the ASCII white space ``[\\x20\\x09-\\x0D]``, which is exactly what
``bytes.split()`` cuts at.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Bytes of text hashed at once; keeps the arrays of a task small for any text length.
SLICE_BYTES = 1 << 18
#: Texts that pass between Spark and Python together.
BATCH_ROWS = 1000

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def limit_batches(spark: SparkSession) -> None:
    """Lets Spark hand at most BATCH_ROWS rows at once to Python.

    Its default of 10,000 texts can take hundreds of megabytes, on both sides.
    """
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, BATCH_ROWS)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


def _slices(data: bytes, space: np.ndarray) -> Iterator[bytes]:
    """Cuts a text into pieces of about SLICE_BYTES that never split a word."""
    start = 0
    while len(data) - start > SLICE_BYTES:
        end = start + SLICE_BYTES
        while end < len(data) and not space[data[end]]:
            end += 1
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(data: bytes, space: np.ndarray = _SPACE) -> np.ndarray:
    """A 64-bit hash for each word of a text, in order.  ``space`` tells for each byte whether it separates words."""
    found = []
    for part in _slices(data, space):
        raw = np.frombuffer(part, np.uint8)
        inside = ~space[raw]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        first = np.flatnonzero(starts[inside])
        if not len(first):
            continue
        letters = raw[inside]
        lengths = np.diff(first, append=len(letters))
        offsets = np.arange(len(letters)) - np.repeat(first, lengths)
        values = _BYTE_VALUES[letters] * _powers(int(lengths.max()))[offsets]
        found.append(mix(np.add.reduceat(values, first) + lengths.astype(np.uint64)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words; fewer words make one run."""
    width = min(width, len(words))
    if not width:
        return np.empty(0, np.uint64)
    count = len(words) - width + 1
    out = np.full(count, width, np.uint64)
    for i in range(width):
        out = mix(out * _BASE + words[i : i + count])
    return out


def shingle_set(data: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word shingles; empty without words."""
    return np.unique(window_hashes(word_hashes(data), width))


def as_bytes(column: pa.Array) -> Iterator[bytes]:
    """A string column's values as UTF-8, one at a time; null becomes empty."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def per_row(
    schema: pa.Schema, function: Callable[[bytes], tuple], keep: tuple[str, ...] = ("id",), text: str = "text"
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For mapInArrow: keeps some columns and adds the values that ``function`` makes of the text.

    Results leave the task in small batches, so its memory follows the rows in
    hand and not the partition.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                rows = [function(x) for x in as_bytes(batch.column(text))]
                made = zip(*rows, strict=True) if rows else [[] for _ in schema.names[len(keep) :]]
                columns = [batch.column(k) for k in keep]
                types = [schema.field(n).type for n in schema.names[len(keep) :]]
                columns += [pa.array(c, t) for c, t in zip(made, types, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [c.cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema
                )

    return run
