"""Finds licence notices in texts and evaluates licence expressions."""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.text import per_row

#: Phrases of lower-case words that name a licence outright.
NAMED = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further phrases from the usual notices, in lower-case words without punctuation.
NOTICES = {
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license": "apache",
    "gnu affero general public license": "agpl",
    "gnu lesser general public license": "lgpl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "all rights reserved": "proprietary",
}
#: How freely a text under each licence may be reused: 1 with a notice at most, 0 not at all.
FREEDOM = {
    "0bsd": 1.0,
    "afl": 0.9,
    "agpl": 0.2,
    "apache": 0.9,
    "artistic": 0.8,
    "blueoak": 1.0,
    "bsd": 1.0,
    "bsl": 1.0,
    "cc-by": 0.9,
    "cc-by-nc": 0.2,
    "cc-by-nd": 0.2,
    "cc-by-sa": 0.6,
    "cc0": 1.0,
    "cddl": 0.6,
    "cecill": 0.4,
    "ecl": 0.9,
    "epl": 0.6,
    "eupl": 0.4,
    "gfdl": 0.3,
    "gpl": 0.3,
    "isc": 1.0,
    "lgpl": 0.5,
    "mit": 1.0,
    "mpl": 0.6,
    "ms-pl": 0.8,
    "ncsa": 1.0,
    "odbl": 0.5,
    "ofl": 0.8,
    "osl": 0.3,
    "pddl": 1.0,
    "postgresql": 1.0,
    "proprietary": 0.0,
    "python": 0.9,
    "unlicense": 1.0,
    "upl": 1.0,
    "wtfpl": 1.0,
    "x11": 1.0,
    "zlib": 1.0,
}
#: How an exception eases a licence that it is added to.
EXCEPTION_EASES = 0.2

TAG = "spdx license identifier"
_TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)")
#: Brackets and identifiers, which end in a letter, digit or plus sign.
_PART = re.compile(r"[()]|[a-z0-9](?:[a-z0-9.+-]*[a-z0-9+])?")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
#: Everything but digits, lower-case letters and characters beyond ASCII separates words.
_SEPARATORS = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else 32 for b in range(256))


def family(name: str) -> str | None:
    """The licence family of an identifier such as apache-2.0 or gpl-3.0-or-later; None if it is unknown."""
    return max((f for f in FREEDOM if name == f or name.startswith(f + "-")), key=len, default=None)


def evaluate(expression: str) -> tuple[set[str], float | None] | None:
    """Families and freedom of a lower-case licence expression; None if it is malformed.

    ``or`` leaves the choice and takes the freer side, ``and`` binds to both and
    takes the stricter one, and ``with`` eases a licence by an exception.  *With*
    binds before *and*, and that before *or*.  Unknown identifiers add no family and
    tell nothing about freedom; if all are unknown, so is the freedom (None).  The
    expression ends at a closing bracket that it did not open.
    """
    values: list[tuple[set[str], float | None]] = []
    operators: list[str] = []

    def reduce_top() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append((left[0], left[1] and min(1.0, left[1] + EXCEPTION_EASES)))
        else:
            known = [v for v in (left[1], right[1]) if v is not None]
            values.append((left[0] | right[0], (max if operator == "or" else min)(known, default=None)))

    operand_due = True
    try:
        for part in _PART.findall(expression):
            if part == "(" or part not in _PRECEDENCE and part != ")":
                if not operand_due:
                    break  # the expression has ended and other text follows
                if part == "(":
                    operators.append(part)
                    continue
                known = family(part)
                values.append(({known} if known else set(), FREEDOM.get(known)))
                operand_due = False
            elif operand_due:
                return None
            elif part == ")":
                if "(" not in operators:
                    break
                while operators[-1] != "(":
                    reduce_top()
                operators.pop()
            else:
                while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[part]:
                    reduce_top()
                operators.append(part)
                operand_due = True
        while operators:
            reduce_top()
    except IndexError:
        return None
    return values[0] if len(values) == 1 and not operand_due else None


@cache
def _automaton() -> ahocorasick.Automaton:
    built = ahocorasick.Automaton()
    for phrase in {**NAMED, **NOTICES, TAG: None}:
        built.add_word(f" {phrase} ", phrase)
    built.make_automaton()
    return built


def find_notices(data: bytes) -> tuple[int, list[dict], list[str], float]:
    """Number of words, notices, families and freedom of one text."""
    lower = data.lower()
    parts = lower.translate(_SEPARATORS).split()
    line = f" {b' '.join(parts).decode()} "
    notices, labels, freedom, tagged = [], set(), [], False
    at = word = 0
    for end, phrase in _automaton().iter(line):
        start = end - len(phrase) - 1
        # Matches come by their end; a longer phrase may start before the last one.
        word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
        at = start
        if phrase == TAG:
            tagged = True
            continue
        label = NAMED.get(phrase) or NOTICES[phrase]
        notices.append({"phrase": phrase, "label": label, "word": word})
        labels.add(label)
        freedom.append(FREEDOM[label])
    for expression in _TAG.findall(lower.decode()) if tagged else ():
        if found := evaluate(expression):
            labels |= found[0]
            freedom += [found[1]] if found[1] is not None else []
    return len(parts), notices, sorted(labels), min(freedom, default=0.0)


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row with n_words, notices, labels and score.

    ``notices`` lists each place where a known phrase stands, as (phrase, label,
    word), with words counted from 0.  ``labels`` are the licence families found
    by phrases or by SPDX tags, whose expressions are evaluated.  ``score`` is how
    freely the text may be reused, from 0 to 1; of several notices the strictest
    holds, and a text without any gets 0.

    Null and empty texts have no words and no notices; malformed expressions are
    passed over.  Repeated rows are scanned alike, each on its own.
    """
    notice = [("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())]
    schema = pa.schema(
        [
            ("id", pa.int64()),
            ("n_words", pa.int64()),
            ("notices", pa.list_(pa.struct(notice))),
            ("labels", pa.list_(pa.string())),
            ("score", pa.float64()),
        ]
    )
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(
        per_row(schema, find_notices),
        "id long, n_words long, notices array<struct<phrase:string,label:string,word:long>>, "
        "labels array<string>, score double",
    ).withColumnRenamed("id", id_col)


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names, their places and the labels of every document."""
    found = scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"))
    named = F.filter("notices", lambda x: x["phrase"].isin(*NAMED))
    places = F.transform(named, lambda x: x["word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size(named).cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"),
        F.array_max(places).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform(named, lambda x: x["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )
