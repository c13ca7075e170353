"""Finds near-duplicate texts by MinHash bands, whose candidates are checked by odd sketches and then by full sets."""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.blocks import combine_keys, grouped, key_links, reach, sketch_groups
from hardwood.llm.sets import class_of, component_rows, confirmed_links
from hardwood.llm.text import as_bytes, limit_batches, mix, shingle_set
from hardwood.session import fresh_workspace

#: Bands of MinHash samples.  Two sets with a similarity of 0.8 have no band in common
#: in one of 200 million cases.
BANDS, BAND_SAMPLES = 48, 5
SAMPLES = BANDS * BAND_SAMPLES
#: Bits of an odd sketch.
SKETCH_BITS = 512
#: Standard deviations by which a sketch may miss; more would cost more full comparisons.
DEVIATIONS = 6
#: Texts whose samples are worked out together.
ROWS = 500

_SEEDS = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _SHIFTS = _SEEDS[:SAMPLES, None] | np.uint32(1), _SEEDS[SAMPLES:, None]
_SAMPLE_BITS = np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32)
SKETCHED = "id long, n_shingles long, class long, sketch binary, keys array<long>"


def minhash(elements: np.ndarray) -> np.ndarray:
    """SAMPLES samples of a set of hashes; two sets agree in each with their Jaccard similarity."""
    short = (elements >> np.uint64(32)).astype(np.uint32)
    out = np.full(SAMPLES, 2**32 - 1, np.uint32)
    for at in range(0, len(short), 512):
        np.minimum(out, (short[at : at + 512] * _FACTORS + _SHIFTS).min(axis=1), out=out)
    return out


def band_keys(samples: np.ndarray) -> np.ndarray:
    """A key for each band of each row of samples."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(samples), BANDS))
    for column in np.moveaxis(samples.reshape(-1, BANDS, BAND_SAMPLES), 2, 0):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """For each row of samples, a bitmap of the places that an odd number of its samples fall on."""
    place = mix(samples + _SAMPLE_BITS) % np.uint64(SKETCH_BITS)
    place += np.arange(len(samples), dtype=np.uint64)[:, None] * np.uint64(SKETCH_BITS)
    odd = np.bincount(place.ravel().astype(np.int64), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool).reshape(-1, SKETCH_BITS), axis=1)


def similarity(different_bits: np.ndarray | int) -> np.ndarray:
    """Jaccard similarity of two sets, estimated from the bits in which their odd sketches differ."""
    share = np.minimum(2 * np.asarray(different_bits) / SKETCH_BITS, 1 - 1 / SKETCH_BITS)
    return 1 + SKETCH_BITS / (4 * SAMPLES) * np.log1p(-share)


def most_different_bits(threshold: float) -> int:
    """Bits in which the sketches of sets at least ``threshold`` alike may differ.

    Samples that differ fall on two places each.  Their number and the places both
    vary by chance; DEVIATIONS standard deviations of the two are allowed.
    """
    places = 2 * SAMPLES * (1 - threshold)
    expected = SKETCH_BITS / 2 * -math.expm1(-2 * places / SKETCH_BITS)
    by_samples = 2 * math.exp(-2 * places / SKETCH_BITS) * math.sqrt(SAMPLES * threshold * (1 - threshold))
    by_places = math.sqrt(SKETCH_BITS / 4 * -math.expm1(-4 * places / SKETCH_BITS))
    return int(expected + DEVIATIONS * math.hypot(by_samples, by_places)) + 1


def sketch_links(sizes: np.ndarray, sketches: list[bytes], threshold: Fraction) -> np.ndarray:
    """Pairs that connect the sets whose sketches and sizes allow a similarity of ``threshold``."""
    least = similarity(most_different_bits(float(threshold)))
    bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sizes), -1)

    def close(one: int, left: np.ndarray) -> np.ndarray:
        near = similarity(np.bitwise_count(bits[left] ^ bits[one]).sum(axis=1, dtype=np.int64)) >= least
        low, high = np.minimum(sizes[left], sizes[one]), np.maximum(sizes[left], sizes[one])
        return near & (low * threshold.denominator >= high * threshold.numerator)

    return reach(len(sizes), close)


def _sketched(width: int):
    """For mapInArrow: class and size of each text's set, and once per task and set its sketch and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int | None] = {None}
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                sizes, classes, new, samples = [], [], [], []
                for row, text in enumerate(as_bytes(batch.column("text"))):
                    elements = shingle_set(text.lower(), width)
                    sizes.append(len(elements))
                    classes.append(class_of(elements))
                    if classes[-1] not in sent:
                        sent.add(classes[-1])
                        new.append(row)
                        samples.append(minhash(elements))
                sketches: list[bytes | None] = [None] * len(sizes)
                keys: list[np.ndarray | None] = [None] * len(sizes)
                if new:
                    every = np.stack(samples)
                    names = np.array([classes[row] for row in new])
                    key, of = combine_keys(band_keys(every).ravel(), np.repeat(names, BANDS))
                    order = np.argsort(of, kind="stable")
                    edges = np.searchsorted(of[order], np.column_stack([names, names + 1]))
                    for row, sketch, (start, end) in zip(new, odd_sketches(every), edges, strict=True):
                        sketches[row], keys[row] = sketch.tobytes(), key[order[start:end]].view(np.int64)
                columns = [pa.array(sizes, pa.int64()), pa.array(classes, pa.int64())]
                columns += [pa.array(sketches, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_shingles", "class", "sketch", "keys"])

    return run


def minhash_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id of every row with n_shingles, component_id and ``kept``, which is true for one row id of each group.

    A text's set has its distinct shingles of ``width`` words, A-Z in lower case; a
    text with fewer words has its whole sequence as one.  Texts are linked when the
    Jaccard similarity of their sets is at least ``threshold`` (0.8 or more, for
    which the bands are laid out).  A component has all texts that links connect; its
    id is the smallest one in it, and the row with that id is kept.

    Each different set is reduced to MinHash samples.  Sets that agree in a band of
    samples are candidates.  All samples are also folded into an odd sketch, a bitmap
    whose difference from another one tells their similarity; by it, most chance
    candidates go before any full set moves.  The others are confirmed on full sets.
    Groups meet in blocks, and only links that hold a group together are written.

    Null and blank texts have no shingles and are linked with nothing; their
    component is their own id.  Repeated ids are kept as rows.  Rows with a null id
    belong to no component, and are kept.  Sets are known by 64-bit hashes.
    """
    limit_batches(docs.sparkSession)
    spark = docs.sparkSession
    path = fresh_workspace(spark, "minhash-duplicates")
    limit = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts.mapInArrow(_sketched(width), SKETCHED).write.parquet(f"{path}/sketches")
    rows = spark.read.parquet(f"{path}/sketches")

    candidates = grouped(key_links(rows.select(F.explode("keys").alias("key"), "class")))
    known = rows.where("class is not null")
    sized = known.where("id is not null").groupBy("class").agg(F.min("id").alias("id"), F.first("n_shingles").alias("size"))
    sketches = known.where("sketch is not null").groupBy("class").agg(F.first("sketch").alias("sketch"))

    groups = sketch_groups(candidates, sized, sketches, lambda sizes, bits: sketch_links(sizes, bits, limit), limit)
    links = confirmed_links(texts, groups.join(sized, "class"), width, limit, f"{path}/places")
    own = F.col(id_col) == F.col("component_id")
    return component_rows(rows, sized, links, id_col).withColumn("kept", F.coalesce(own, F.lit(True)))


def minhash_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document, linked at 80 of 100 common four-word shingles, and which one of each is kept."""
    return minhash_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), width=4, threshold=0.8)
