"""Every stage of the corpus pipeline on documents made up here, each on what the one before it kept."""

import random
from collections import Counter

import pytest

import corpus_pipeline

BANNER = "Subscribe to our newsletter for more stories"
SCHEMA = "doc_id long, text string, source string, lang string, n_chars int"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(12)

    def words(n):
        return " ".join(f"word{draw.randrange(10**6)}" for _ in range(n))

    clean = [words(120) + (f"\n{BANNER}" if i % 4 == 0 else "") for i in range(60)]
    copies = [clean[i] + f"\nedit{i}" for i in (1, 2, 3)]  # lines of three would be dropped before
    faulty = [words(60).replace(" ", " %%% $$$ ") for _ in range(6)]
    texts = clean + copies + faulty + [None, "", words(40_000)]
    table = [(i, t, ("a", "b", None)[i % 3], "en", len(t or "")) for i, t in enumerate(texts)]
    return [*table, table[5], table[5], (None, words(90), "a", None, None)]


def test_stages_in_order(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append(docs.collect())
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")], name
            assert all(r["n_chars"] in (None, len(r["text"] or "")) for r in kept[-1]) or name == "quality rules"
    good, lines, unique, mix, packed = kept

    ids = Counter(r["doc_id"] for r in good)
    assert set(range(63)) <= set(ids) and not set(range(63, 69)) & set(ids) and ids[5] == 3 and ids[None] == 1
    assert Counter(r["doc_id"] for r in lines) == ids
    assert [r["doc_id"] for r in lines if BANNER in (r["text"] or "")] == [56]
    assert {r["doc_id"] for r in unique} == set(ids) - {60, 61, 62}

    size = sum({r["doc_id"]: len((r["text"] or "").split()) for r in unique}.values())
    taken = sum(len(r["text"].split()) for r in mix)
    assert abs(taken - size) <= 3 * 128
    lengths = Counter()
    for r in packed:
        lengths[r["sequence_id"]] += r["length"]
    assert max(lengths.values()) <= 1024 and {r["doc_id"] for r in packed} == {r["doc_id"] for r in mix}


def test_pipeline_of_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
