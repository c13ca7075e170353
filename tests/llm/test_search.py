"""Ranked search against a plain version that scores every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from hardwood.llm import search

TERM = re.compile(r"[0-9A-Za-z\x80-\U0010ffff]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _plain(texts, queries, top):
    counts = [Counter(_terms(t)) for t in texts]
    lengths = [sum(c.values()) for c in counts]
    number, words = sum(n > 0 for n in lengths), sum(lengths)
    holders = Counter(t for c in counts for t in c)
    rows = set()
    for item, query in enumerate(queries):
        scored = []
        for doc, (count, n) in enumerate(zip(counts, lengths, strict=True)):
            score = 0
            for term in set(_terms(query)) & set(count):
                weight = math.floor(1000 * math.log((2 * number + 2) / (2 * holders[term] + 1)))
                score += weight * (1_000_000_000 * count[term] // (1000 * count[term] + 8 * (10 + 90 * n * number // words)))
            if score:
                scored.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top], 1)}
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_ranks_equal_a_plain_version(docs, spark, monkeypatch, small):
    if small:  # several passes, and several sets of lists in each task
        monkeypatch.setattr(search, "QUERIES", 4)
        monkeypatch.setattr(search, "POSTINGS", 1500)
        monkeypatch.setattr(search, "FIRST_READ", 2)
    draw = random.Random(8)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(4000)]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 8, 60, 400]))) for _ in range(400)]
    texts += [texts[3], texts[3], None, "", " .,- ", "Été W1 été-w2_w3", "long " * 30_000]
    queries = [" ".join(draw.choices(words, k=draw.choice([1, 5, 40]))) for _ in range(12)]
    queries += [texts[3], "ÉTÉ w1", None, "", "unheard", "LONG"]
    table = spark.createDataFrame([(i, q, 5) for i, q in enumerate(queries)], "item_id long, text string, score int")
    got = search.rank_documents(docs(*texts), table).collect()
    assert {tuple(r) for r in got} == _plain(texts, queries, 10) and len(got) == len({tuple(r)[:2] for r in got})


def test_search_without_documents_or_queries(docs, spark):
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.rank_documents(docs("a").limit(0), queries).count() == 0
    assert search.rank_documents(docs("a"), queries.limit(0)).count() == 0


def test_reading_ends_before_the_lists_do():
    docs = np.arange(5000)
    impacts = np.r_[np.full(3, 900), np.full(4997, 5)]
    read = []

    class Watched(np.ndarray):
        def __getitem__(self, at):
            if isinstance(at, slice):
                read.append(at.stop)
            return np.asarray(super().__getitem__(at))

    found, scores = search.best_documents([(docs.view(Watched), impacts)] * 2, 5000, 3)
    assert sorted(found) == [0, 1, 2] and set(scores) == {1800} and max(read) < 200
