"""Scores how toxic texts are, from a learned lexicon that also catches misspelled terms."""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.text import limit_batches, per_row
from hardwood.session import fresh_workspace

WORD = re.compile(r"[^\W_]+")
#: Terms are whole words, or word beginnings of these lengths.
STEMS = range(4, 9)
#: Terms shorter than this must match exactly.
FUZZY_FROM = 5
#: Quotation marks that can open, each with those that can close it in some language.
CLOSING = {'"': '"', "'": "'", "«": "»", "»": "«»", "“": "”", "”": "”", "„": "“”\"", "‘": "’", "’": "’", "‚": "‘’"}
#: A quotation mark, or the empty line that ends a paragraph.
MARK = re.compile(rf"[{''.join(CLOSING)}]|\n\s*\n")
#: Words whose matches a task remembers, as texts share most of their words.
REMEMBERED = 1 << 16
FEATURES = ("exact", "misspelled", "quoted", "words")


def terms_of(text: str) -> set[str]:
    """The distinct words of a text, each with an end mark, and their beginnings."""
    words = set(WORD.findall(text.lower()))
    return {w + "$" for w in words} | {w[:n] for w in words for n in STEMS if len(w) >= n}


def choose_lexicon(counts: Iterable[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Terms with their weights, the log odds of standing in a toxic text.

    ``counts`` has (term, toxic texts, clean texts).  A term must be backed by
    several toxic texts and be far more frequent there.  Of terms that cover each
    other, the one that tells most stays.
    """
    rated = []
    for term, bad, good in counts:
        weight = math.log((bad + 0.5) / (toxic + 1)) - math.log((good + 0.5) / (clean + 1))
        if bad >= 4 and weight >= 2.5:
            rated.append((bad * weight, len(term), term, weight))
    lexicon: dict[str, float] = {}
    chosen, beginnings = set(), set()
    for _, _, term, weight in sorted(rated, reverse=True):
        bare = term.rstrip("$")
        if bare not in beginnings and not any(bare[:n] in chosen for n in range(1, len(bare))):
            lexicon[term] = weight
            chosen.add(bare)
            beginnings |= {bare[:n] for n in range(1, len(bare) + 1)}
    return lexicon


class FuzzyTrie:
    """A trie of terms run together with an automaton that accepts up to one edit.

    A state is the set of (trie node, edits so far) that the letters read can
    have led to.  States and their moves are worked out when first needed and
    kept, so that most words end after a few steps in the empty state.
    """

    def __init__(self, terms: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.ends: list[str | None] = [None]
        self.fuzzy: list[bool] = [False]
        for term in sorted(terms):
            node = 0
            for letter in term:
                node = self.children[node].setdefault(letter, len(self.children))
                if node == len(self.children):
                    self.children.append({})
                    self.ends.append(None)
                    self.fuzzy.append(False)
                self.fuzzy[node] |= len(term.rstrip("$")) >= FUZZY_FROM
            self.ends[node] = term
        self.fuzzy[0] = any(self.fuzzy)
        self.start = self._closed({(0, 0)})
        self.moves: dict[frozenset, dict[str, frozenset]] = {}
        self.known: dict[str, tuple[str, int] | None] = {}

    def _closed(self, state: set[tuple[int, int]]) -> frozenset:
        """Adds the nodes reached by leaving out a letter, and drops what a cheaper path reaches too."""
        for node, edits in list(state):
            if not edits:
                state |= {(n, 1) for c, n in self.children[node].items() if self.fuzzy[n] and c != "$"}
        return frozenset(s for s in state if not s[1] or (s[0], 0) not in state)

    def _step(self, state: frozenset, letter: str) -> frozenset:
        after = set()
        for node, edits in state:
            if (n := self.children[node].get(letter)) is not None and (not edits or self.fuzzy[n]):
                after.add((n, edits))
            if not edits and letter != "$":
                after |= {(n, 1) for c, n in self.children[node].items() if self.fuzzy[n] and c != "$"}
                if self.fuzzy[node]:
                    after.add((node, 1))
        return self._closed(after)

    def find(self, word: str) -> tuple[str, int] | None:
        """The term that a word, or for stems its beginning, is within one edit of, and the edits."""
        if word not in self.known:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = self._search(word)
        return self.known[word]

    def _search(self, word: str) -> tuple[str, int] | None:
        state, best = self.start, None
        for letter in word + "$":
            moves = self.moves.setdefault(state, {})
            if (after := moves.get(letter)) is None:
                after = moves[letter] = self._step(state, letter)
            state = after
            if not state:
                break
            for node, edits in state:
                term = self.ends[node]
                if term and (not edits or len(term.rstrip("$")) >= FUZZY_FROM) and (not best or edits < best[1]):
                    best = (term, edits)
        return best


def quotations(text: str) -> tuple[list[int], list[int]]:
    """Starts and ends of the outermost quotations of a text, each within one paragraph.

    An apostrophe between two letters is no mark, and a mark without its partner
    quotes nothing.
    """
    starts, ends, waiting, awaited = [], [], [], Counter()
    for m in MARK.finditer(text):
        mark, at = m[0], m.start()
        before, after = text[at - 1 : at], text[at + 1 : at + 2]
        if mark not in CLOSING:
            waiting, awaited = [], Counter()
        elif mark in "'’" and before.isalnum() and after.isalnum():
            continue
        elif awaited[mark] and (mark == "»" or before.strip()):
            closed = ""
            while mark not in closed:
                start, closed = waiting.pop()
                awaited.subtract(closed)
            while starts and starts[-1] > start:
                starts.pop()
                ends.pop()
            starts.append(start)
            ends.append(at)
        elif mark == "«" or after.strip() and (after.isalnum() or not before.isalnum()):
            waiting.append((at, CLOSING[mark]))
            awaited.update(CLOSING[mark])
    return starts, ends


def evidence(text: str, trie: FuzzyTrie, lexicon: dict[str, float], common: frozenset[str]) -> tuple[float, ...]:
    """FEATURES of a text: the weights of exact, misspelled and quoted terms, and the number of words.

    ``common`` words, known from clean texts, are no misspellings.
    """
    sums = [0.0, 0.0, 0.0]
    lower = text.lower()
    starts, ends = quotations(lower)
    words = Counter(WORD.findall(lower))
    found = {w: hit for w in words if (hit := trie.find(w)) and not (hit[1] and w in common)}
    for word, (term, edits) in found.items():
        quoted = 0
        if starts:
            places = re.finditer(rf"(?<![^\W_]){word}(?![^\W_])", lower)
            before = [(m.start(), bisect(starts, m.start())) for m in places]
            quoted = sum(n > 0 and at < ends[n - 1] for at, n in before)
        sums[2] += quoted * lexicon[term]
        sums[1 if edits else 0] += (words[word] - quoted) * lexicon[term]
    return (*sums, float(sum(words.values())))


def inputs(features: np.ndarray) -> np.ndarray:
    """What the classifier sees: saturated evidence, its density, and the text's length.

    A misspelled term counts 0.7 and a quoted one 0.3 of one used plainly.
    """
    exact, misspelled, quoted, words = features.T
    total = exact + 0.7 * misspelled + 0.3 * quoted
    long = np.log1p(words)
    return np.stack([np.ones(len(total)), np.log1p(total), total / np.sqrt(words + 10), (total > 0) * 1.0, long * (total > 0)], axis=1)


def fit_classifier(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - y) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights


class ToxicityModel:
    """A lexicon, the words common in clean texts, and the classifier's weights."""

    def __init__(self, lexicon: dict[str, float], common: frozenset[str], weights: np.ndarray):
        self.lexicon, self.common, self.weights = lexicon, common, weights

    def score(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """The id of every row with ``score``, the probability from 0 to 1 that its text is toxic.

        Null and empty texts have no terms and get the score of such texts.
        Repeated rows are scored alike, each on its own.
        """
        lexicon, common, weights = self.lexicon, self.common, self.weights
        trie = FuzzyTrie(lexicon)

        def one(data: bytes) -> tuple[float]:
            x = inputs(np.array([evidence(data.decode(), trie, lexicon, common)]))
            return (float(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))[0]),)

        rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        schema = pa.schema([("id", pa.int64()), ("score", pa.float64())])
        return rows.mapInArrow(per_row(schema, one), "id long, score double").withColumnRenamed("id", id_col)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> ToxicityModel:
    """Learns lexicon and classifier from labelled texts.

    ``labels`` has the id column and ``toxic`` (1 or 0; null rows are ignored, and
    of repeated ids the highest label holds).  At most ``max_rows`` labelled rows
    are used, chosen by a hash of the id; that bounds the list of labels that is
    broadcast and the sample of texts, which is stored once.  Terms are counted by
    Spark; the driver receives those that stand in several toxic texts, and four
    numbers for each row.  A repeated row counts as often as it occurs.  Without
    toxic or clean examples every text gets the same score.
    """
    limit_batches(docs.sparkSession)
    known = labels.where("toxic is not null").groupBy(F.col(id_col).alias("id")).agg(F.max("toxic").alias("toxic"))
    sample = known.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    path = f"{fresh_workspace(docs.sparkSession, 'toxicity')}/sample"
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    texts.join(F.broadcast(sample), "id").select(F.col("toxic").cast("long").alias("id"), "text").write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)

    schema = pa.schema([("toxic", pa.int64()), ("terms", pa.list_(pa.string()))])
    terms = rows.mapInArrow(
        per_row(schema, lambda data: (sorted(terms_of(data.decode())),)), "toxic long, terms array<string>"
    )
    by_label = {r[0]: r[1] for r in rows.groupBy("id").count().collect()}
    toxic, clean = by_label.get(1, 0), by_label.get(0, 0)
    counted = (
        terms.select("toxic", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
        .where("bad >= 4 or (good >= 20 and term like '%$')")
        .collect()
    )
    lexicon = choose_lexicon([tuple(r) for r in counted], toxic, clean)
    common = frozenset(r[0][:-1] for r in counted if r[2] >= 3 and r[0].endswith("$") and r[0] not in lexicon)
    trie = FuzzyTrie(lexicon)
    schema = pa.schema([("toxic", pa.int64()), *[(f, pa.float64()) for f in FEATURES]])
    measured = (
        rows.mapInArrow(
            per_row(schema, lambda data: evidence(data.decode(), trie, lexicon, common)),
            ", ".join(["toxic long", *[f"{f} double" for f in FEATURES]]),
        )
        .toPandas()
        .to_numpy(float)
    )
    weights = fit_classifier(inputs(measured[:, 1:]), measured[:, 0]) if len(measured) else np.zeros(5)
    return ToxicityModel(lexicon, common, weights)


def held_out(id_column: Column) -> Column:
    """Whether a row is kept from learning: a third of all rows, chosen by a checksum of the id."""
    return F.crc32(id_column.cast("string")) % 3 == 1


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and verdict for every document, by a model that never saw the labels of the held-out third."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = fit_toxicity(docs, labels).score(docs)
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"),
    )
