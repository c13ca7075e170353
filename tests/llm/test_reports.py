"""Reports over whole tables, held against plain Python versions; all texts are made up here."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from hardwood.llm import licences, lines, mixing, quality, secrets, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BANNER = "Please accept our cookies to go on"
PIECES = [
    *["a", "b", "c", "été", " ", "x#y", "$5", "<b>", "\x0b", "\r", "\t ", "\n", "\n\n", " ", " ", " ", ""],
    *[BANNER, f"\n{BANNER}\n", f"\n\t{BANNER.upper()} \r\n", "\nÉcole de musique municipale\n", "\nécole de musique municipale\n"],
    *["MIT License", "mit\nlicense", "Apache--License", "GENERAL public license", "summit license", "mit license mit license"],
    # Made-up credentials.
    *['Password: "hunter.22"', "api_key=abc", "APIKEY = 'Zm9v/YmFy+A=='", "token=secret:passwd=abcdef", "ſecret=abcdefg"],
    *["AKIA" + "Z9" * 8, "AKIA" + "Z9" * 7, "0123456789abcdef" * 2, "0123456789abcdeF0123456"],
    "one two three four five six seven eight nine ",
]


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    texts = ["".join(draw.choices(PIECES, k=draw.randrange(1, 60))) for _ in range(150)]
    texts += [None, "", " \n ", "".join(draw.choices(PIECES, k=30_000)), "plain words only " * 3]
    sources = [draw.choice(["web", "web", "web", "books", "Zines", None]) for _ in texts]
    table = [(3 * i, t, s) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    return table + table[:5]  # repeated rows


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("empty"))
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def same_rows(frame, columns, expected):
    got = Counter(tuple(r) for r in frame.select(*columns).collect())
    assert got == Counter(expected)


def plain_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_line_report(spark, folder, rows):
    def key(line):
        return plain_lower(line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(list)
    for doc, text, _ in rows:
        for name in {key(x) for x in (text or "").split("\n")}:
            holders[name].append(doc)
    expected = []
    for doc, text, _ in rows:
        every = (text or "").split("\n")
        kept = [x for x in every if len(key(x)) < 20 or len(holders[key(x)]) < 3 or doc == max(holders[key(x)])]
        expected.append((doc, len(every), len(every) - len(kept), sha256("\n".join(kept))))
    assert sum(r[2] for r in expected) > 100
    same_rows(lines.line_dedup_report(spark, folder), ["doc_id", "n_lines", "n_dropped", "kept_sha256"], expected)


def test_secret_report(spark, folder, rows):
    names = r"(password|passwd|secret|token|api_?key)"
    kinds = {
        "assign": (re.compile(names + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
        "hex": (re.compile("[0-9a-f]+"), 0, 24),
    }
    expected = []
    for doc, text, _ in rows:
        found = {
            kind: [(m.start(), rank, m.end()) for m in pattern.finditer(text or "") if len(m[group]) >= least]
            for rank, (kind, (pattern, group, least)) in enumerate(kinds.items())
        }
        listed = [f"{list(kinds)[rank]}:{start}:{end}" for start, rank, end in sorted(sum(found.values(), []))]
        expected.append((doc, *map(len, found.values()), sha256(",".join(listed))))
    assert all(sum(r[i] for r in expected) > 50 for i in (1, 2, 3))
    same_rows(secrets.secret_report(spark, folder), ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256"], expected)


def test_quality_report(spark, folder, rows):
    expected = []
    for doc, text, _ in rows:
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        times = Counter(windows)
        repeated = len({i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(8)})
        filled = [x for x in (text or "").split("\n") if WORD.search(x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 20 or 100 * repeated > 30 * len(words)
        expected.append((doc, len(words), sum(map(len, words)), symbols, len(filled) - len(set(filled)), repeated, failed))
    report = quality.quality_report(spark, folder)
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    same_rows(report, ["doc_id", *measures, "base_failed"], expected)
    assert report.where("base_failed and kept or kept is null").count() == 0


def test_licence_report(spark, folder, rows):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    expected = []
    for doc, text, _ in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", plain_lower(text or ""))
        places = [
            (i, label)
            for phrase, label in phrases.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        at = [i for i, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        expected.append((doc, len(words), len(places), min(at, default=None), max(at, default=None), labels))
    report = licences.licence_report(spark, folder)
    same_rows(report, ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"], expected)
    for r in report.collect():
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_archive_report(spark, tmp_path):
    draw = random.Random(4)
    bodies = [None, "", "é" * 499 + "x", "é" * 500, "<p>\r\n\r\nWARC/1.1\r\n" * 90, "long page " * 200_000]
    pages = [(i, draw.choice(["http://a", None]), draw.choice(bodies)) for i in range(80)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    last = {html or "": i for i, _, html in pages}
    expected = []
    for page, _, html in pages:
        payload = (html or "").encode()
        of = last[html or ""] if len(payload) >= 1000 and last[html or ""] != page else None
        expected.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "response" if of is None else "revisit", of))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    same_rows(warc.archive_report(spark, str(tmp_path)), columns, expected)


def test_mixing_report(spark, folder, rows):
    report = [r.asDict() for r in mixing.mixing_report(spark, folder).collect()]
    sizes = {doc: len(WORD.findall(text or "")) for doc, text, _ in rows}
    assert len(report) == len(sizes) and {r["doc_id"]: r["size"] for r in report} == sizes
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in report)
    source = {doc: s for doc, _, s in rows}
    held, taken, target = Counter(), Counter(), {}
    for r in report:
        name = source[r["doc_id"]]
        held[name] += r["size"]
        taken[name] += r["taken"]
        target[name] = r["target"]
    assert all(r["source_size"] == held[source[r["doc_id"]]] for r in report)
    names = [*sorted(n for n in held if n is not None), None]
    weights = dict(zip(names, [5, 2, 1, 5], strict=True))
    expected, free, left = {}, set(names), sum(held.values())
    while full := [n for n in free if left * weights[n] / sum(weights[m] for m in free) > 3 * held[n]]:
        expected |= {n: 3 * held[n] for n in full}
        free -= set(full)
        left = sum(held.values()) - sum(expected.values())
    expected |= {n: left * weights[n] / sum(weights[m] for m in free) for n in free}
    assert target == pytest.approx(expected)
    assert all(abs(taken[n] - target[n]) <= 2 * 128 for n in names)
    again = mixing.mixing_report(spark, folder).collect()
    assert sorted(map(str, report)) == sorted(str(r.asDict()) for r in again)

    mix, text = Counter(), {doc: t for doc, t, _ in rows}
    for r in mixing.mixed_texts(spark.read.parquet(f"{folder}/documents.parquet")).collect():
        words = WORD.findall(r["text"])
        assert not Counter(words) - Counter(WORD.findall(text[r["doc_id"]]))
        mix[r["doc_id"]] += len(words)
    assert mix == {r["doc_id"]: r["taken"] for r in report if r["taken"]}


@pytest.mark.parametrize(
    "report",
    [
        lines.line_dedup_report,
        secrets.secret_report,
        quality.quality_report,
        licences.licence_report,
        warc.archive_report,
        mixing.mixing_report,
    ],
)
def test_reports_of_empty_tables(spark, empty, report):
    assert report(spark, empty).count() == 0
