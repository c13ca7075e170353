"""Archives, mixing, packing and fingerprints: exact round trips on rows made up here."""

import os
import tempfile
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from hardwood.llm import fingerprints, mixing, packing, warc


def test_archives_round_trip(spark):
    big = "é<p>\r\n\r\nWARC/1.1\r\n" * 80
    rows = [(1, "http://a", big, 0), (2, None, big, 0), (3, "http://c\nx", "small", 0), (4, "d", "small", 0), (5, "e", None, 0)]
    path = f"{tempfile.mkdtemp(prefix='hardwood-warc-')}/warc"
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest int")
    warc.write_archives(pages, path, records_per_archive=2)
    got = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(got) == 5 and got[1]["record_type"] == "revisit" and got[1]["refers_to"] == 2 and got[1]["payload"] is None
    assert got[1]["payload_digest"] == got[2]["payload_digest"] and got[1]["payload_bytes"] == len(big.encode())
    for page in (2, 3, 4, 5):
        assert got[page]["payload"].decode() == (dict((r[0], r[2]) for r in rows)[page] or "")
        assert got[page]["record_type"] == "response" and got[page]["refers_to"] is None


def test_targets_share_what_others_cannot_take():
    assert mixing.share_out([5, 2, 1], [10, 100, 100], 3) == pytest.approx([30, 120, 60])
    assert mixing.share_out([5], [7], 3) == [7] and mixing.share_out([], [], 3) == []


def test_permutation_takes_every_index_once():
    for count in (1, 2, 5, 64, 1000):
        index, sizes = np.arange(count), np.full(count, count, np.uint64)
        orders = [mixing.permuted(index, sizes, np.full(count, key, np.uint64)) for key in (1, 2)]
        assert all(sorted(o.tolist()) == list(range(count)) for o in orders)
    assert (orders[0] != orders[1]).any()


def test_mix_reaches_its_targets_and_repeats(docs):
    texts = [" ".join(f"w{i}.{j}" for j in range(40 + i)) for i in range(90)] + [None, ""]
    table = docs(*texts, sources=[("a", "b", None)[i % 3] if i < 80 else "tiny" for i in range(92)])
    documents, passages = mixing.mix_sources(table, block_words=16, shard_blocks=20)
    rows = {r["id"]: r for r in documents.collect()}
    taken = defaultdict(int)
    for r in passages.collect():
        taken[r["id"]] += r["words"]
    assert len(rows) == 92 and all(taken[i] <= 3 * r["size"] for i, r in rows.items())
    by_source = defaultdict(list)
    for i, r in rows.items():
        by_source[r["target"], r["source_size"]].append(taken[i])
    assert len(by_source) == 4 and all(abs(sum(words) - target) <= 32 for (target, _), words in by_source.items())
    mixed = [sorted(map(tuple, mixing.mixed_texts(table, block_words=16, shard_blocks=20).collect())) for _ in range(2)]
    assert mixed[0] == mixed[1] and sum(len(r[1].split()) for r in mixed[0]) == sum(taken.values())
    assert all(set(r[1].split()) <= set(texts[r[0]].split()) for r in mixed[0])


def test_slots_of_the_mix_are_not_broadcast(docs):
    _, passages = mixing.mix_sources(docs("a b c d", "e f g"))
    plan = passages._jdf.queryExecution().sparkPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [" in line and "block" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_packed_pieces_hold_every_token_once(docs):
    texts = ["It's  a\n\n test ", None, "", "long words " * 900, "<|endoftext|> été 1234"] + [f"text {i} " * i for i in range(60)]
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    pieces = packing.pack_texts(docs(*texts).coalesce(1), max_tokens=256, max_segments=6, max_loss_tokens=200).collect()
    held, filled = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(held[p["doc_id"]])
        held[p["doc_id"]] += np.frombuffer(p["token_ids"], "<u4").tolist()
    assert [held[i] for i in range(len(texts))] == expected
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == sum(filled[p["sequence_id"]])
        filled[p["sequence_id"]].append(p["length"])
    assert all(sum(s) <= 200 and len(s) <= 6 for s in filled.values())
    assert sum(map(sum, filled.values())) > 0.9 * 200 * len(filled)


def test_likeness_estimates_weighted_similarity(spark):
    base = [f"w{i}" for i in range(300)]
    whole, half = " ".join(base), " ".join(base[:150] + [f"n{i}" for i in range(150)])
    pairs = [(whole, half), (whole, " ".join(reversed(base))), (None, ""), (whole, "other"), (whole, None)]
    rows = spark.createDataFrame([(i, 7, *p) for i, p in enumerate(pairs)], "id int, fingerprint int, text string, b string")
    table = fingerprints.add_fingerprints(rows, compare=["b"])
    assert table.columns == ["id", "fingerprint", "b_fingerprint", "near_b"]
    got = table.orderBy("id").collect()
    near, same, empty, other, none = [r["near_b"] for r in got]
    assert abs(near - 1 / 3) < 0.15 and same == empty == 1 and other < 0.05 and none == 0
    assert got[0]["fingerprint"] == fingerprints.fingerprint_text(whole.encode()) and got[2]["fingerprint"] == ""
    assert fingerprints.add_fingerprints(rows.limit(0)).count() == 0


def test_samples_agree_as_often_as_very_long_texts_are_alike():
    draw = np.random.default_rng(4)
    agree = []
    for _ in range(12):
        words = draw.integers(0, 2**64, 95_000, np.uint64, endpoint=False)
        one, other = words[:50_000], np.r_[words[:5_000], words[50_000:]]
        weights = np.r_[np.full(5_000, 1 + np.log(50)), np.ones(45_000)]  # only the frequent words are common
        agree.append((fingerprints.weighted_samples(one, weights) == fingerprints.weighted_samples(other, weights)).mean())
    common = 5_000 * (1 + np.log(50))
    assert abs(np.mean(agree) - common / (common + 90_000)) < 0.04
