"""Line dedup, near duplicates and components against brute force on rows made up here."""

import random
from fractions import Fraction

import numpy as np
import pytest

from hardwood.llm import blocks, neardup, oddsketch, sets
from hardwood.llm.components import connected_components
from hardwood.llm.lines import drop_shared_lines
from hardwood.llm.sketches import parity_bits, parity_keys, parity_links

LONG = "a line that many documents hold"


def test_shared_lines_stay_in_the_last_document_only(docs):
    got = drop_shared_lines(docs(f"one\n  {LONG.upper()} \nend", LONG, f"{LONG}\n{LONG}", None, "", "short\nshort"))
    rows = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()}
    assert rows == {
        0: ("one\nend", 3, 1),
        1: ("", 1, 1),
        2: (f"{LONG}\n{LONG}", 2, 0),
        3: ("", 1, 0),
        4: ("", 1, 0),
        5: ("short\nshort", 2, 0),
    }
    assert got.columns == ["doc_id", "text", "source", "id", "lines", "n_lines", "n_dropped"]


def test_two_documents_are_too_few_and_accents_keep_their_case(docs):
    line = "ÉTÉ comme hiver, la même ligne"
    got = drop_shared_lines(docs(line, line, line.replace("É", "é"), line.lower()[::-1]))
    assert {r["n_dropped"] for r in got.collect()} == {0}
    assert drop_shared_lines(docs("x").limit(0)).count() == 0


def _shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _components(texts, width, threshold):
    own, parent = [_shingles(t, width) for t in texts], list(range(len(texts)))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for j, b in enumerate(own):
        for i, a in enumerate(own[:j]):
            if a and b and len(a & b) >= threshold * len(a | b):
                x, y = root(i), root(j)
                parent[max(x, y)] = min(x, y)
    return {i: (len(s), root(i)) for i, s in enumerate(own)}


@pytest.mark.parametrize("find", [neardup.near_duplicates, oddsketch.minhash_duplicates])
@pytest.mark.parametrize("small_blocks", [False, True])
def test_components_match_brute_force(docs, monkeypatch, find, small_blocks):
    if small_blocks:  # every block holds a few sets
        monkeypatch.setattr(sets, "BLOCK", 1 << 13)
        monkeypatch.setattr(blocks, "SKETCH_BLOCK", 700)
    draw = random.Random(5)
    texts = [None, "", " \n", "one", "One", "one two three", "one two three"]
    for _ in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([6, 12, 40, 150]))]
        texts.append(" ".join(base))
        for _ in range(8):
            edited = list(base)
            for _ in range(draw.randrange(1, max(2, len(base) // 20 + 2))):
                edited[draw.randrange(len(edited))] = f"n{draw.randrange(10**6)}"
            texts.append(" ".join(edited[: draw.choice([len(edited), len(edited) - 1])]))
    got = find(docs(*texts), width=3, threshold=0.8)
    expected = _components(texts, 3, Fraction(8, 10))
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got.collect()} == expected
    assert len({c for _, c in expected.values()}) < len(texts) - 20


def test_similar_sets_share_a_key():
    draw = np.random.default_rng(3)
    for size in (2, 5, 7, 11, 30, 200, 900):
        for _ in range(60):
            whole = np.unique(draw.integers(0, 1 << 64, size, np.uint64))
            lost = int(len(whole) * 0.2)
            part = np.sort(draw.permutation(whole)[lost:])
            if len(part) < len(whole):
                keys = [parity_keys(x, Fraction(4, 5)) for x in (whole, part)]
                assert len(np.intersect1d(*keys))


def test_parity_bitmaps_miss_no_similar_set_and_drop_most_others():
    draw, limit, kept = np.random.default_rng(9), Fraction(4, 5), 0
    for size in [2, 5, 30, 250, 257, 270, 500, 520, 3000]:
        for _ in range(20):
            whole = draw.integers(0, 1 << 64, size, np.uint64)
            part = whole[: max(1, int(np.ceil(size * 0.8)))]
            other = np.r_[whole[: size // 2], draw.integers(0, 1 << 64, size - size // 2, np.uint64)]
            sizes, bits = np.array([len(whole), len(part), len(other)]), [parity_bits(x) for x in (whole, part, other)]
            pairs = parity_links(sizes, bits, limit)
            assert len(part) < size * 0.8 or {0, 1} <= set(pairs.ravel())
            kept += size > 10 and 2 in pairs
    assert kept < 10


def test_odd_sketches_tell_high_similarities():
    draw = np.random.default_rng(6)
    wrong, limit = [], oddsketch.most_different_bits(0.8)
    for same in (1.0, 0.95, 0.9, 0.8, 0.3):
        for _ in range(40):
            whole = draw.integers(0, 1 << 64, 1200, np.uint64)
            common = round(len(whole) * same)  # of the union of both
            one, other = whole[: (common + 1200) // 2], np.r_[whole[:common], whole[(common + 1200) // 2 :]]
            samples = np.stack([oddsketch.minhash(one), oddsketch.minhash(other)])
            bits = oddsketch.odd_sketches(samples)
            different = int(np.bitwise_count(bits[0] ^ bits[1]).sum())
            assert (different <= limit) == (same > 0.5)
            if same > 0.5:
                wrong.append(abs(oddsketch.similarity(different) - same))
                assert len(np.intersect1d(*oddsketch.band_keys(samples)))
    assert np.mean(wrong) < 0.02


def test_kept_rows_of_groups(docs):
    text = " ".join(f"w{i}" for i in range(60))
    got = {r["doc_id"]: r["kept"] for r in oddsketch.minhash_duplicates(docs("other", text, text, text + " x", None, "", None)).collect()}
    assert got == {0: True, 1: True, 2: False, 3: False, 4: True, 5: True, 6: True}
    assert oddsketch.minhash_duplicates(docs("x").limit(0)).count() == 0


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7)]
    edges = spark.createDataFrame(chain, "a long, b long")
    for task_edges in (1000, 9):
        got = {r["node"]: r["root"] for r in connected_components(edges, task_edges).collect()}
        assert got == {i: 1 for i in range(2, 61)} | {101: 100}
    assert connected_components(edges.limit(0)).count() == 0
