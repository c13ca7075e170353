"""Finds credentials in texts: known forms by pattern, unknown ones by tests of randomness."""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hardwood.llm.text import per_row
from hardwood.session import fresh_workspace

#: Kinds of findings, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{20,}")

#: Encodings without digits, then those with digits, each from the smallest alphabet to the largest.
#: A token belongs to the first that holds it, so that long words are in classes of their own.
ENCODINGS = {
    "lower": "abcdefghijklmnopqrstuvwxyz",
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "letters_and_signs": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_",
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper_base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/-_",
}
_SYMBOLS = {name: {c: i for i, c in enumerate(letters)} for name, letters in ENCODINGS.items()}
#: Lower ends of the length classes within which false discoveries are controlled.
LENGTHS = (20, 28, 40, 64, 128)
BINS = 20


def _tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def randomness(token: str) -> tuple[str, float] | None:
    """Encoding and p-value of a token under the hypothesis that its symbols are drawn at random.

    Three tests are joined: chi-squared against a uniform use of the alphabet,
    the number of runs above and below the alphabet's middle, and the correlation
    of neighbouring symbols.  The smallest of the three p-values is corrected for
    being the smallest, so that random tokens have uniform p-values.  Tokens
    without letters are numbers or rules and give None.
    """
    if not re.search("[A-Za-z]", token):
        return None
    used = set(token)
    name = next(n for n, symbols in _SYMBOLS.items() if used <= symbols.keys())
    size, n = len(_SYMBOLS[name]), len(token)
    x = np.array([_SYMBOLS[name][c] for c in token])
    free = size - 1
    chi = size / n * float((np.bincount(x) ** 2).sum()) - n
    uniform = _tail(((chi / free) ** (1 / 3) - 1 + 2 / (9 * free)) / math.sqrt(2 / (9 * free))) if chi > 0 else 1.0
    high = x >= size / 2
    above = int(high.sum())
    below = n - above
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean = 2 * above * below / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 0))
    run = 2 * _tail(abs(runs - mean) / spread) if spread else 0.0
    centred = x - x.mean()
    power = float((centred**2).sum())
    serial = 2 * _tail(abs(float((centred[1:] * centred[:-1]).sum()) / power + 1 / n) * math.sqrt(n)) if power else 0.0
    return name, 1 - (1 - min(uniform, run, serial, 1.0)) ** 3


def find_candidates(data: bytes) -> tuple[list[tuple]]:
    """Spans (start, rank of the kind, end, class, p-value bin) of a text, in code points."""
    text = data.decode()
    spans = [(m.start(), 0, m.end(), -1, 0) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end(), -1, 0) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end(), -1, 0) for m in HEX.finditer(text)]
    known = sorted((s[0], s[2]) for s in spans)
    starts, reach = [s[0] for s in known], list(accumulate((s[1] for s in known), max))

    def is_known(start: int, end: int) -> bool:
        before = bisect_left(starts, end)
        return before > 0 and reach[before - 1] > start

    for m in TOKEN.finditer(text):
        if (found := randomness(m[0])) and not is_known(m.start(), m.end()):
            length = sum(len(m[0]) >= x for x in LENGTHS) - 1
            group = list(ENCODINGS).index(found[0]) * len(LENGTHS) + length
            spans.append((m.start(), 3, m.end(), group, min(int(found[1] * BINS), BINS - 1)))
    return (sorted(spans),)


def accepted_bins(counts: dict[tuple[int, int], int], share: float) -> dict[int, int]:
    """For each class the lowest p-value bin that is accepted.

    Random tokens fill the bins of a class evenly and other tokens crowd into the
    low ones.  The upper half of the bins therefore tells how many tokens are
    random, and from that follows which part of all tokens above a bin is not.
    """
    lowest = {}
    for group in {g for g, _ in counts}:
        seen = np.array([counts.get((group, b), 0) for b in range(BINS)])
        random = min(seen.sum(), 2 * (seen[BINS // 2 :].sum() + 1))
        for low in range(BINS):
            if low and seen[low:].sum() * (1 - share) <= random * (1 - low / BINS):
                lowest[group] = low
                break
    return lowest


def scan_secrets(
    docs: DataFrame, false_share: float = 0.1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The id of every row with ``findings``, an array of (start, kind, end) sorted by start and kind.

    ``assign`` is a value given to a name such as *password* or *api_key*,
    ``access`` an access key id and ``hex`` a long run of hexadecimal digits.
    ``random`` are further tokens of 20 or more characters that look drawn at
    random.  For each inferred encoding and length class the acceptance limit is
    set, over the whole corpus, so that about ``false_share`` of the accepted
    tokens at most are not random; short tokens, on which the tests are weak, so
    get a stricter limit by themselves.

    Positions are code points with an exclusive end.  Null and empty texts have
    no findings; repeated rows are scanned like any other.  Candidates are stored
    in the shared folder so that texts are scanned once.
    """
    schema = pa.schema(
        [
            ("id", pa.from_numpy_dtype("int64")),
            (
                "spans",
                pa.list_(pa.struct([(n, pa.int32()) for n in ("start", "rank", "end", "group", "bin")])),
            ),
        ]
    )

    def spans(data: bytes) -> tuple:
        names = ("start", "rank", "end", "group", "bin")
        return ([dict(zip(names, s, strict=True)) for s in find_candidates(data)[0]],)

    path = f"{fresh_workspace(docs.sparkSession, 'secrets')}/candidates"
    docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        per_row(schema, spans),
        "id long, spans array<struct<start:int,rank:int,end:int,`group`:int,bin:int>>",
    ).write.parquet(path)
    found = docs.sparkSession.read.parquet(path)
    counts = (
        found.select(F.explode("spans").alias("s"))
        .where("s.rank = 3")
        .groupBy("s.group", "s.bin")
        .count()
        .collect()  # at most one row for each encoding, length class and bin
    )
    lowest = accepted_bins({(r[0], r[1]): r[2] for r in counts}, false_share)
    limits = F.array(*[F.lit(lowest.get(g, BINS)) for g in range(len(ENCODINGS) * len(LENGTHS))])
    kinds = F.array(*map(F.lit, KINDS))
    kept = F.filter("spans", lambda s: (s["rank"] < 3) | (s["bin"] >= F.get(limits, s["group"])))
    return found.select(
        F.col("id").alias(id_col),
        F.transform(
            kept, lambda s: F.struct(s["start"].alias("start"), kinds[s["rank"]].alias("kind"), s["end"].alias("end"))
        ).alias("findings"),
    )


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, digest and list of the credentials found in every document."""
    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    base = F.filter("findings", lambda s: s["kind"] != "random")

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, KINDS[:3]),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("findings")).alias("spans"),
    )
