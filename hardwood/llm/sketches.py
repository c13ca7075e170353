"""Parity sketches: keys that two similar sets are certain to share."""

from __future__ import annotations

from fractions import Fraction
from functools import cache

import numpy as np

from hardwood.llm.blocks import reach
from hardwood.llm.text import mix

#: New random splits that a set gets while some part of it is empty.
MAX_SPLITS = 12
#: With more parts than this, a few empty ones do no harm: that a difference within
#: the threshold changes all the others has a chance of under one in a million.
MANY_PARTS = 24
#: Bits of the shortest bitmap.
LEAST_BITS = 256


@cache
def size_bands(threshold: Fraction, upto: int) -> list[tuple[int, int]]:
    """Bands of set sizes, as (largest size, parts), until one holds ``upto``.

    Of two sets with the similarity ``threshold`` or more, the smaller one having
    at most s elements, at most s * (1 - threshold) / threshold elements lie in only
    one of them.  A band has one part more than that, so that one part at least is
    the same in both.
    """
    bands, largest = [], 0
    while largest < upto:
        largest = max(largest + 1, int((largest + 1) * max(Fraction(3, 2), 1 / threshold)) - 1)
        bands.append((largest, int(largest * (1 - threshold) / threshold) + 1))
    return bands


def parity_keys(elements: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Keys of a set of sorted 64-bit hashes; sets at least ``threshold`` alike share one unless they are equal.

    For each size band in which the set may have a partner, its elements are dealt
    over the band's parts by their hash and each part is reduced to the exclusive
    or of its elements.  A difference of d elements changes d parts at most.  Empty
    parts would be shared by unrelated sets and give no key; a set with an empty
    part is split again by another hash, which a partner with the same part empty
    does as well.
    """
    size, found = len(elements), []
    for band, (largest, parts) in enumerate(size_bands(threshold, max(1, size))):
        if largest < size * threshold or parts == 1:
            continue
        for split in range(MAX_SPLITS):
            dealt = elements if not split else np.sort(mix(elements + np.uint64(split)))
            step = (1 << 64) // parts
            edges = np.searchsorted(dealt, np.arange(1, parts, dtype=np.uint64) * np.uint64(step))
            edges = np.concatenate([[0], edges, [size]])
            parity = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(mix(dealt ^ np.uint64(0x5DEECE66D)))])
            full = edges[1:] > edges[:-1]
            place = mix(np.arange(parts, dtype=np.uint64) + np.uint64((band * MAX_SPLITS + split) << 40))
            found.append(mix((parity[edges[1:]] ^ parity[edges[:-1]]) + place)[full])
            if full.all() or parts > MANY_PARTS:
                break
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def parity_bits(elements: np.ndarray) -> bytes:
    """A bitmap of the places that an odd number of a set's elements fall on, with about a bit for each element.

    Two such bitmaps never differ in more bits than the sets differ in elements.
    """
    size = max(LEAST_BITS, 1 << max(len(elements) - 1, 0).bit_length())
    place = (mix(elements ^ np.uint64(0x2545F4914F6CDD1D)) & np.uint64(size - 1)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=size) & 1).astype(bool)).tobytes()


def parity_links(sizes: np.ndarray, sketches: list[bytes], threshold: Fraction) -> np.ndarray:
    """Pairs that connect all sets whose bitmaps and sizes allow a similarity of ``threshold``; none is missed.

    Sets with that similarity differ in a known part of their summed sizes at most.
    Bitmaps of neighbouring lengths are compared after folding the longer one.
    """
    n, d = threshold.numerator, threshold.denominator
    lengths, found = np.array([len(s) for s in sketches]), []
    for length in np.unique(lengths):
        same, double = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        bits = np.frombuffer(b"".join(sketches[i] for i in same), np.uint64).reshape(len(same), -1)
        if len(double):
            halves = np.frombuffer(b"".join(sketches[i] for i in double), np.uint64).reshape(len(double), 2, -1)
            bits = np.concatenate([bits, halves[:, 0] ^ halves[:, 1]])
        every = np.concatenate([same, double])
        size = sizes[every]

        def close(one: int, left: np.ndarray, bits: np.ndarray = bits, size: np.ndarray = size) -> np.ndarray:
            different = np.bitwise_count(bits[left] ^ bits[one]).sum(axis=1, dtype=np.int64)
            return different * (d + n) <= (size[left] + size[one]) * (d - n)

        found.append(every[reach(len(every), close)])
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)
