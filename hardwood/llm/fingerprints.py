"""Fingerprints of texts whose agreement estimates how much weighted vocabulary two texts share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from hardwood.llm.text import as_bytes, limit_batches, mix, word_hashes

SAMPLES = 128
#: Rows whose fingerprints leave a task together.
ROWS = 500
#: One seed for each sample, then five more for its draws of additional weights.
_SEEDS = (mix(np.arange(1, 6 * SAMPLES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _hashes(terms: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """A 32-bit hash for each seed and term; for one seed, different terms have different hashes."""
    bits = terms ^ seeds[:, None]
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        bits ^= bits >> np.uint32(shift)
        bits *= np.uint32(factor)
    bits ^= bits >> np.uint32(16)
    return bits


def _draws(terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """r and c from Gamma(2, 1) and b from the unit interval, for each sample and term."""
    unit = (_hashes(terms, _SEEDS[SAMPLES:]) >> np.uint32(9)).astype(np.float32)
    unit += np.float32(0.5)  # 24 bits are exact, so no draw is rounded to 0 or 1
    unit *= np.float32(2**-23)
    unit = unit.reshape(5, SAMPLES, len(terms))
    r, c = -np.log(unit[:2] * unit[2:4])
    return r, c, unit[4]


def weighted_samples(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One 16-bit sample per seed; two weighted sets agree in a sample with their generalised Jaccard similarity.

    Weights are at least 1.  Every term enters with weight 1, ranked by a hash, and
    what it weighs beyond that enters as a second element.  For these, r and c are
    drawn from Gamma(2, 1) and b from the unit interval, all fixed by the term.  The
    logarithm of the additional weight is rounded down on a grid of step r shifted
    by b, and the rank is log c - r * (t - b) - r for step t.  Both kinds of rank are
    logarithms of exponential draws with the weight as rate, so the least one
    chooses an element in proportion to its weight.
    """
    every = np.arange(SAMPLES)
    short = (terms >> np.uint64(32)).astype(np.uint32)
    least = np.full(SAMPLES, 2**32 - 1, np.uint32)
    out = np.full(SAMPLES, terms[0])
    for at in range(0, len(terms), 512):
        bits = _hashes(short[at : at + 512], _SEEDS[:SAMPLES])
        first = bits.argmin(axis=1)
        rank = bits[every, first]
        out = np.where(rank < least, terms[at + first], out)
        least = np.minimum(rank, least)
    best = np.log(-np.log1p((least + 0.5) * -(2**-32)))

    heavy = np.flatnonzero(weights > 1)
    logs = np.log(weights[heavy] - 1).astype(np.float32)
    for at in range(0, len(heavy), 128):
        part = heavy[at : at + 128]
        r, c, b = _draws(short[part])
        step = np.floor(logs[at : at + 128] / r + b)
        ranks = np.log(c) - r * (step - b + 1)
        first = ranks.argmin(axis=1)
        rank = ranks[every, first]
        steps = step[every, first].astype(np.int64).astype(np.uint64)
        out = np.where(rank < best, ~terms[part[first]] + steps * np.uint64(0x9E3779B97F4A7C15), out)
        best = np.minimum(rank, best)
    return (mix(out) >> np.uint64(48)).astype(">u2")


def fingerprint_text(data: bytes) -> str:
    """SAMPLES samples of four hexadecimal digits each; empty for a text without words."""
    terms, times = np.unique(word_hashes(data), return_counts=True)
    return weighted_samples(terms, 1 + np.log(times)).tobytes().hex() if len(terms) else ""


def likeness(one: str, other: str) -> float:
    """Share of equal samples of two fingerprints: 1 for equal texts, about 0 for texts without common words.

    Two texts without words are alike; one without words is like no other.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    return float((np.frombuffer(one.encode(), "<u4") == np.frombuffer(other.encode(), "<u4")).mean())


def add_fingerprints(docs: DataFrame, text_col: str = "text", compare: Sequence[str] = ()) -> DataFrame:
    """Replaces a text column by its ``fingerprint``, and others by theirs and their likeness to the first.

    Words are weighted by one plus the logarithm of their count.  Each column c in
    ``compare`` becomes ``c_fingerprint`` and ``near_c``, from 0 to 1.  New columns
    follow the remaining ones and replace those of the same names.

    A null text is treated as empty.  Equal texts, and texts with the same words in
    another order, have equal fingerprints.  Rows are independent of each other:
    nothing is shuffled, and repeated rows have equal results.
    """
    limit_batches(docs.sparkSession)
    texts = [text_col, *compare]
    made = ["fingerprint", *[n for c in compare for n in (f"{c}_fingerprint", f"near_{c}")]]
    rest = [c for c in docs.columns if c not in (*texts, *made)]
    types = [pa.float64() if n.startswith("near_") else pa.string() for n in made]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lru_cache(maxsize=8)(fingerprint_text)  # neighbouring rows may share texts
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                rows = []
                for first, *others in zip(*[as_bytes(batch.column(c)) for c in texts], strict=True):
                    one = known(first)
                    prints = [known(x) for x in others]
                    rows.append([one, *[v for p in prints for v in (p, likeness(one, p))]])
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], *columns], [*rest, *made])

    fields = [docs.schema[c] for c in rest]
    fields += [StructField(n, DoubleType() if n.startswith("near_") else StringType()) for n in made]
    return docs.select(*rest, *texts).mapInArrow(run, StructType(fields))
