"""Mixes of sources and draws towards a target, against plain computations of small tables.

All texts and tables here are made up for the tests.
"""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import product

import pytest

from shelfwatch.llm import mixing, resampling

DOCS = "doc_id long, text string, label string, rank long, score string, size string"
TEXTS = ["", None, "One", "one two  THREE-four", "Ünï cöde ÄB ß " * 3, "x" * 70 + " y" + "z" * 100 + " end", "a\r\nb\tc", "!!! ...", "中文字" * 40 + " ok",
         *(" ".join(f"w{(i * j) % 17}" for j in range(1, 15 + i)) for i in range(1, 40)), *["same words again and again " * 5] * 8]


def _words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _buckets(text):
    words = _words(text)
    return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2) for i in range(len(words) - n + 1)]


def _resampled(docs, target):
    s, t = (Counter(b for text in side for b in _buckets(text)) for side in ([d[1] for d in docs], target))
    s_all, t_all = sum(s.values()), sum(t.values())
    out, scores = {}, []
    for doc_id, text in docs:
        found = _buckets(text)
        gain = [math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000)))) for b in found]
        weight = sum(gain) // len(gain) if gain else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(found), weight, score, None]
        if len(_words(text)) >= 20:
            scores.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(scores)[: 25 * len(scores) // 100], 1):
        out[doc_id][3] = rank
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("chunk", [1, 50, 1 << 19])
def test_features_are_crc_buckets(chunk, monkeypatch):
    monkeypatch.setattr(resampling, "CHUNK_BYTES", chunk)
    from shelfwatch.llm.text import texts
    import pyarrow as pa
    found, words = resampling._features(texts(pa.array(TEXTS, pa.string())))
    ends = [0]
    for n in words:
        ends.append(ends[-1] + max(0, 2 * n - 1))
    assert [sorted(found[a:b]) for a, b in zip(ends, ends[1:])] == [sorted(_buckets(t)) for t in TEXTS]


def test_draw_equals_plain_computation(spark):
    docs = [(i * 3, text) for i, text in enumerate(TEXTS * 3)]
    target = ["w1 w2 w3 w4 w5", None, "", "same words"]
    rows = spark.createDataFrame([(i, t, "x", 1, "y", "z") for i, t in docs], DOCS).repartition(5)
    found = resampling.resample(rows, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == _resampled(docs, target)


def test_draw_of_nothing_and_repeated_rows(spark):
    empty = spark.createDataFrame([], DOCS)
    assert resampling.resample(empty, empty).count() == 0
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(1, text, None, None, None, None)] * 6 + [(None, text, None, None, None, None)] * 2, DOCS)
    found = resampling.resample(rows, empty, share=50).collect()
    assert len(found) == 8 and sorted(r.rank for r in found if r.rank) == [1, 2, 3, 4]


def test_shares_stop_at_repeats():
    assert mixing.shares({"a": 100, "b": 100}, {"a": 3, "b": 1}) == {"a": 150, "b": 50}
    assert mixing.shares({"a": 10, "b": 290, "c": 0}, {"a": 5, "b": 2, "c": 1}) == {"a": 30, "b": 270, "c": 0}
    assert mixing.shares({}, {}) == {} and mixing.shares({"a": 0}, {"a": 5}) == {"a": 0}


def _cheapest(patterns, targets, repeats):
    """The least cost of a fullest flow, by trying every way to send whole words."""
    best = None
    ways = [(p, s) for p in patterns for s in p]
    for amounts in product(*(range(repeats * patterns[p] + 1) for p, _ in ways)):
        sent, got = defaultdict(int), defaultdict(int)
        for (p, s), n in zip(ways, amounts):
            sent[p] += n
            got[s] += n
        if all(sent[p] <= repeats * patterns[p] for p in patterns) and all(got[s] <= targets[s] for s in targets):
            cost = sum(sum(i // patterns[p] for i in range(sent[p])) for p in patterns if patterns[p])
            best = min(best or (0, 0), (-sum(amounts), cost))
    return best or (0, 0)


@pytest.mark.parametrize("patterns, targets", [
    ({("a",): 2, ("b",): 2, ("a", "b"): 1}, {"a": 3, "b": 4}),
    ({("a",): 1, ("a", "b"): 2}, {"a": 5, "b": 2}),
    ({("a", "b"): 1, ("b", "c"): 2, ("c",): 1}, {"a": 2, "b": 1, "c": 5}),
    ({("a",): 0, ("b",): 3}, {"a": 2, "b": 20}),
])
def test_flow_is_fullest_and_cheapest(patterns, targets):
    sent = mixing.flow(patterns, targets, 2)
    cost = sum(sum(i // patterns[p] for i in range(n)) for p, n in sent.items() if patterns[p])
    assert (-sum(sent.values()), cost) == _cheapest(patterns, targets, 2)


def test_mix_meets_targets_of_overlapping_sources(spark):
    schema = "doc_id long, size long, sources array<string>, part string, times string, pattern string"
    kinds = [["a"], ["b"], ["b", "a"], ["a", "b", "b"], [None], ["unwanted"], [], None]
    rows = [(i, None if i % 50 == 0 else (i * 37) % 200, kinds[i % 8], None, None, None) for i in range(4000)] + [(5000, 20_000, ["a"], None, None, None)]
    docs = spark.createDataFrame(rows, schema)
    of = {r[0]: r for r in rows}
    targets = {"a": 250_000.0, "b": 20_000.0, None: 120_000.0}
    found = mixing.mix(docs, targets).collect()
    assert len(found) == len(rows) and {r.times for r in found} <= {0, 1, 2, 3}
    got = Counter()
    for r in found:
        got[frozenset(of[r.doc_id][2] or ())] += r.size * r.times
    assert got[frozenset(["unwanted"])] == got[frozenset()] == 0
    assert got[frozenset([None])] == pytest.approx(120_000, abs=20)
    assert sum(got.values()) == pytest.approx(390_000, abs=60)
    assert sorted(map(tuple, ((r.doc_id, r.times) for r in found))) == sorted((r.doc_id, r.times) for r in mixing.mix(docs.repartition(7), targets).collect())
    assert mixing.mix(docs.limit(0), targets).count() == 0
