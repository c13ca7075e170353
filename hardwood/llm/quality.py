"""Judges the quality of texts by rules whose accuracy is estimated without labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.text import limit_batches, per_row, window_hashes, word_hashes
from hardwood.session import fresh_workspace

SYMBOLS = b"#*$%&|<>"
MARKS = tuple(bytes([b]) for b in SYMBOLS + b"!")
WINDOW = 8
MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct",
    "n_stutters",
    "n_capitals",
    "n_shouts",
    "n_marked",
)


def measure(data: bytes) -> tuple[int, ...]:
    """MEASURES of one text, from all of its words and lines.

    n_repeat_words counts the words inside 8-word windows that occur twice or
    more; n_stutters words equal to the one before; n_capitals the letters A-Z;
    n_shouts words that end in an exclamation mark; n_marked words that end in one
    or in a symbol.
    """
    found = data.split()
    letters = len(b"".join(found))
    words = word_hashes(data)
    repeated = 0
    if len(words) >= WINDOW:
        _, which, times = np.unique(window_hashes(words, WINDOW), return_inverse=True, return_counts=True)
        at = np.flatnonzero(times[which] > 1)
        edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + WINDOW, minlength=len(words) + 1)
        repeated = int((np.cumsum(edges) > 0).sum())
    lines = [x for x in data.split(b"\n") if x.strip()]
    continued = len(data) - len(data.decode())
    return (
        len(found),
        letters - continued,
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        len(np.unique(words)),
        int((words[1:] == words[:-1]).sum()),
        len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        sum(w.endswith(b"!") for w in found),
        sum(w.endswith(MARKS) for w in found),
    )


#: Each rule compares a share (numerator, denominator) with two limits: up to the
#: first it votes good, from the second on bad, and between them it abstains.
RULES: dict[str, tuple[str, str, float, float]] = {
    "symbols": ("n_symbols", "n_words", 0.02, 0.1),
    "repeated_passages": ("n_repeat_words", "n_words", 0.1, 0.3),
    "repeated_words": ("n_words - n_distinct", "n_words", 0.5, 0.8),
    "stutters": ("n_stutters", "n_words", 0.03, 0.15),
    "capitals": ("n_capitals", "word_chars", 0.1, 0.4),
    "shouting": ("n_shouts", "n_words", 0.02, 0.2),
    "marked_words": ("n_marked", "n_words", 0.05, 0.3),
    "repeated_lines": ("n_dup_lines", "n_words", 0.005, 0.05),
}


def votes() -> Column:
    """The votes of all RULES on a text as one string of g (good), b (bad) and - (abstains)."""

    def vote(part: str, whole: str, good: float, bad: float) -> Column:
        share = F.try_divide(F.expr(part), F.col(whole))
        return F.when(share >= bad, "b").when(share <= good, "g").otherwise("-")

    return F.concat(*[vote(*rule) for rule in RULES.values()])


def fit_label_model(patterns: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """Probability that a text is good for each pattern of votes, from how often the patterns occur.

    Texts are good or have one of several kinds of fault, one for each rule, as a
    rule sees its own kind and often votes good on others.  Expectation-
    maximisation estimates how often each rule votes either way on texts of each
    kind, which is its accuracy, and from that the probability of each kind.  It
    starts from rules that are usually right; abstentions tell nothing.  Where no other rule ever supports
    a rule's bad votes and they are common, they are taken for a fault of its own.
    """
    if not patterns:
        return {}
    names, counts = list(patterns), np.array(list(patterns.values()), float)
    cast = np.array([[[v == "g", v == "b"] for v in p] for p in names], float)
    against = cast[:, :, 1]
    faults = against / np.maximum(against.sum(axis=1, keepdims=True), 1)
    good = np.where(against.any(axis=1), 0.1, 0.98)
    kinds = np.column_stack([good, (1 - good)[:, None] * np.where(against.any(axis=1)[:, None], faults, 1 / len(RULES))])
    for _ in range(rounds):
        weight = kinds * counts[:, None]
        seen = np.einsum("pk,prv->krv", weight, cast) + 0.1
        rates = np.log(seen / seen.sum(axis=2, keepdims=True))
        share = np.log((weight.sum(axis=0) + 0.1) / (counts.sum() + 0.1 * kinds.shape[1]))
        odds = np.einsum("prv,krv->pk", cast, rates) + share
        kinds = np.exp(odds - odds.max(axis=1, keepdims=True))
        kinds /= kinds.sum(axis=1, keepdims=True)
    return dict(zip(names, kinds[:, 0].tolist(), strict=True))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row with its MEASURES, its ``votes`` and ``p_good``, the probability of good quality.

    The rules' accuracies are estimated from how often each pattern of votes
    occurs in the whole corpus; there are at most three to the power of the number
    of rules such patterns.  A null or empty text has no words, all rules abstain
    on it, and it gets the probability of that pattern.  Repeated rows are judged
    alike.  Measures are stored in the shared folder, so texts are read once.
    """
    limit_batches(docs.sparkSession)
    schema = pa.schema([("id", pa.int64()), *[(m, pa.int64()) for m in MEASURES]])
    path = f"{fresh_workspace(docs.sparkSession, 'quality')}/measures"
    docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        per_row(schema, measure), ", ".join(["id long", *[f"{m} long" for m in MEASURES]])
    ).withColumn("votes", votes()).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    model = fit_label_model({r[0]: r[1] for r in measured.groupBy("votes").count().collect()})
    known = docs.sparkSession.createDataFrame(list(model.items()), "votes string, p_good double")
    return measured.join(F.broadcast(known), "votes").withColumnRenamed("id", id_col)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document: too short or repetitive ones fail, the rest is judged by the votes."""
    judged = judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select(
        "doc_id",
        *MEASURES[:5],
        failed.alias("base_failed"),
        (~failed & (F.col("p_good") >= 0.5)).alias("kept"),
        "p_good",
        "votes",
    )
