"""Text operators against brute force, on small invented rows with odd ones among them."""

import collections
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfwatch.llm import chat, components, contamination, language, near_copies, near_vectors, passages, pieces, quality, token_files, toxicity
from shelfwatch.llm.text import Words
from shelfwatch.sources.storage import fresh_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "a", "ß é 日本語 😀", "no break  space ", "x" * 3000, "the the " * 300, "<|endoftext|> <s> ▁x", "line\r\nbreak\n\n end"]


def prose(seed, count, vocabulary=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(count))


@pytest.fixture(scope="module")
def corpus():
    """Documents with copies, edited copies, shared passages and odd texts."""
    found = [prose(i, 60 + i) for i in range(40)]
    found += [found[0], found[0], found[3].replace("w7", "zz"), found[5] + " tail", prose(90, 30) + " " + " ".join(found[6].split()[10:50])]
    found += [" ".join(found[8].split()[:40] * 2), *ODD]
    return list(enumerate(found))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", i) for i, t in rows], "doc_id long, text string, block string, n long")


def test_passages_are_removed_where_they_stand_earlier(spark, corpus, monkeypatch):
    monkeypatch.setattr(passages, "BLOCK", 2000)
    monkeypatch.setattr(passages, "RANGE", 5000)
    seen, expected = set(), {}
    for i, text in corpus:
        words = WORD.findall(text or "")
        gone = set()
        for at in range(len(words) - passages.WINDOW + 1):
            key = tuple(words[at : at + passages.WINDOW])
            if key in seen:
                gone.update(range(at, at + passages.WINDOW))
            seen.add(key)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = passages.remove_repeated(table(spark, corpus)).select("document.doc_id", "n_words", "n_removed", "text").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected
    kept = {r[0]: r[1] for r in passages.remove_repeated(table(spark, corpus), layout=True).where("n_removed = 0").select("document.doc_id", "text").collect()}
    assert all(kept[i] == (text or "") or text is None for i, text in corpus if i in kept)


def test_texts_are_written_in_little_memory():
    words = Words.of(pa.array([prose(1, 50_000), prose(2, 150_000)], pa.large_string()))
    left = np.arange(len(words)) % 50 > 0
    tracemalloc.start()
    try:
        written = passages._written(words, left, True)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20 * len(words.data)
    assert [len(t.split()) for t in written.to_pylist()] == [49_000, 147_000]


def classes_of_all_pairs(corpus):
    """The class of each document, found by comparing all pairs."""
    shingles = {}
    for i, text in corpus:
        words, count = WORD.findall(text or ""), collections.Counter()
        shingles[i] = set()
        for at in range(len(words) - 4):
            key = tuple(words[at : at + 5])
            shingles[i].add((key, count[key]))
            count[key] += 1
    group = {i: i for i, _ in corpus}
    for i, text in corpus:
        for j, other in corpus[:i]:
            common = len(shingles[i] & shingles[j])
            if (common and common >= 0.8 * len(shingles[i] | shingles[j])) or (text == other and WORD.search(text or "")):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if v == old else v for k, v in group.items()}
    return group


def test_near_copies_are_those_of_a_comparison_of_all_pairs(spark, corpus):
    found = near_copies.classes(table(spark, corpus)).collect()
    assert {r.doc_id: r.class_id for r in found} == classes_of_all_pairs(corpus)
    assert all(r.kept == (r.doc_id == r.class_id) for r in found)


@pytest.mark.parametrize("many", [0, 1 << 20])
def test_only_sketches_that_different_groups_share_go_on(spark, monkeypatch, many):
    monkeypatch.setattr(near_copies, "MANY", many)
    sketched = spark.createDataFrame([([10, 11, 12], 1), ([10, 11, 13], 2), ([12, 14], 3), ([15], 4)], "sketches array<long>, id long")
    near = spark.createDataFrame([(1, 1), (2, 1)], "id long, component long")
    assert sorted(map(tuple, near_copies.grouped(sketched, near).select("key", "id", "group").collect())) == [(12, 1, 1), (12, 3, 3)]


def test_rounds_over_few_links_write_few_partitions(spark, monkeypatch):
    parts, keep = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df: parts.append((kept := keep(df)).rdd.getNumPartitions()) or kept)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    try:
        links = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
        found = {r.id: r.component for r in components.components(links).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == dict.fromkeys(range(21), 0)
    assert len(parts) > 2 and max(parts[1:]) <= spark.sparkContext.defaultParallelism


def test_copies_of_copies_in_large_buckets_are_found(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "FEW", 3)
    monkeypatch.setattr(near_copies, "BLOCK", 8)
    monkeypatch.setattr(near_copies, "_COLUMNS", 64)
    source, rows = prose(1, 200).split(), []
    for branch in range(12):
        # Each branch changes more and more places, so its last texts are near each other but far from the source.
        text = list(source)
        for step in range(6):
            for at in random.Random(branch * 10 + step).sample(range(200), 2 if step else branch):
                text[at] = f"new{branch}-{step}-{at}"
            rows.append((len(rows), " ".join(text)))
    expected = classes_of_all_pairs(rows)
    assert 1 < len(set(expected.values())) < len(rows)
    assert {r.doc_id: r.class_id for r in near_copies.classes(table(spark, rows)).collect()} == expected


def test_texts_with_a_repeated_line_are_near_copies_after_an_edit_of_the_first(spark):
    line = "all rights reserved by the owners of this small page"
    blocks = [line + " " + " ".join(f"u{i}-{j}" for j in range(15)) for i in range(20)]
    whole = " ".join(blocks)
    rows = [(0, whole), (1, " ".join(blocks[1:])), (2, prose(1, 100)), (10, whole.replace("u", "v")), (11, whole.replace("u", "v").replace("owners", "makers", 1))]
    assert {r.doc_id: r.class_id for r in near_copies.classes(table(spark, rows)).collect()} == {0: 0, 1: 0, 2: 2, 10: 10, 11: 10}


def test_short_texts_with_one_more_word_are_near_copies(spark):
    rows = []
    for i in range(400):
        words = [f"s{i}-{j}" for j in range(9)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:8]))]
    assert {r.doc_id: r.class_id for r in near_copies.classes(table(spark, rows)).collect()} == {i: i - i % 2 for i in range(800)}


def test_longest_common_run_is_that_of_the_usual_table(monkeypatch):
    monkeypatch.setattr(near_copies, "_BITS", 7)
    draw = np.random.default_rng(4)
    for _ in range(50):
        a, b = (draw.integers(0, 6, draw.integers(0, 40)) for _ in range(2))
        lengths = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                lengths[i + 1, j + 1] = lengths[i, j] + 1 if x == y else max(lengths[i, j + 1], lengths[i + 1, j])
        assert near_copies.longest_common(a, b) == lengths[-1, -1]


def test_reordered_items_leak_and_parts_of_items_dont(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    docs = [(1, prose(1, 50) + " " + item.upper().replace(" ", ", ")), (2, "seven eight nine ten eleven twelve x one two three four five six"),
            (3, "one two three four " + prose(2, 50)), (4, None), (5, "")]
    items = spark.createDataFrame([(10, item), (11, None), (12, "one"), (None, "q r s t u")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.coverage for r in contamination.leaks(table(spark, docs), items).collect()}
    assert found == {(1, 10): 1.0, (2, 10): 1.0}
    assert {r.doc_id for r in contamination.clean(table(spark, docs), items).collect()} == {3, 4, 5}
    assert contamination.leaks(table(spark, docs), items.limit(0)).count() == 0


def test_piece_ids_are_those_of_the_library(spark, corpus):
    from sentencepiece import SentencePieceProcessor

    path = os.environ["TOKENIZER_DIR"] + "/piece_bpe_32k.model"
    model, library = pieces.Pieces.read(path), SentencePieceProcessor(model_file=path)
    rows = table(spark, corpus).withColumn("ids", pieces.encode(F.col("text"), model)).withColumn("back", pieces.decode(F.col("ids"), model)).collect()
    for r in rows:
        assert r.ids == library.encode(r.text or "")
        assert r.back == (r.text or "").replace("▁", " ")


def test_ids_and_their_texts_come_from_one_worker(spark, corpus):
    model = pieces.Pieces.read(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    docs = table(spark, corpus)
    both = docs.select("doc_id", pieces.encode_and_decode(F.col("text"), model).alias("b")).select("doc_id", "b.ids", "b.text")
    assert both._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    apart = docs.select("doc_id", pieces.encode(F.col("text"), model).alias("ids")).select("doc_id", "ids", pieces.decode(F.col("ids"), model).alias("text"))
    assert sorted(both.collect()) == sorted(apart.collect())


def test_token_files_give_back_every_id(spark, corpus, monkeypatch):
    from tokenizers import Tokenizer

    path, folder = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json", fresh_folder(spark, "ids")
    corpus = [*corpus, (10_000, "a <|endoftext|> b  <|endoftext|>c\n <|endoftext|>")]
    library = Tokenizer.from_file(path)
    token_files.write(table(spark, corpus), folder, path, end=2)
    start, expected = 0, []
    for i, text in corpus:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read(spark, folder).collect())) == expected


def test_ranks_of_every_size_are_read_back():
    ids = np.concatenate([np.arange(70_000), np.zeros(5, int)]).astype(np.uint32)
    docs, counts, back = token_files.unpack(token_files.pack(np.array([4, 9]), np.array([5, 70_000]), ids))
    assert docs.tolist() == [4, 9] and counts.tolist() == [5, 70_000] and (back == ids).all()


def test_vectors_link_as_in_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "SHARD", 40)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(30, 8))
    rows = [(i, (base[i % 30] + draw.normal(size=8) * 0.08).astype(np.float32).tolist(), i % 2) for i in range(200)]
    rows += [(200, rows[0][1], 0), (201, rows[0][1], 1), (202, None, 0), (203, [0.0] * 8, 0), (204, [float("nan")] * 8, 0), (205, [None] * 8, 0), (206, rows[0][1], None), (207, [1.0], 0), (208, [], 0)]
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    sound = [r for r in rows if r[0] <= 201]
    unit = np.array([r[1] for r in sound])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = (unit @ unit.T >= near_vectors.COSINE) & np.equal.outer([r[2] for r in sound], [r[2] for r in sound])
    lowest = np.arange(len(sound))
    for _ in sound:
        lowest = np.where(linked, lowest, 999).min(1)
    expected = {i: (int(linked[i].sum()) - 1, int(lowest[i])) for i in range(len(sound))} | {i: (0, i) for i in range(202, 209)}
    assert found == expected


def test_chats_are_folded_from_their_events_and_read_back(spark):
    # An invented chat: an answer is streamed, the question edited, and the new answer regenerated.
    rows = [(1, 0, 0, "message", "user", "hi"), (1, 1, 1, "delta", "assistant", "he"), (1, 2, 1, "delta", "assistant", "llo"), (1, 3, 0, "edit", "user", "bye [/INST]"),
            (1, 4, 1, "message", "assistant", "x"), (1, 5, 1, "regenerate", "assistant", None), (1, 6, 1, "delta", "assistant", "</s> <\\/s>"), (2, None, None, None, None, None)]
    found = {r.conv_id: r for r in chat.chats(spark.createDataFrame(rows, "conv_id long, seq long, turn long, kind string, role string, text string")).collect()}
    assert chat.parse(found[1].chat) == [("user", "bye [/INST]"), ("assistant", "</s> <\\/s>")]
    assert [chat.unescape(found[1].chat[s.start : s.start + s.length]) for s in found[1].learnt] == ["</s> <\\/s>"]
    assert chat.parse(found[2].chat) == [("", "")]


def test_rare_languages_are_learnt_from_large_tables(spark):
    docs = (spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("some words "), "id").alias("text"), F.lit("aa").alias("lang"))
            .union(spark.createDataFrame([(20_000 + i, "ganz andere Worte", "bb") for i in range(3)], "doc_id long, text string, lang string")))
    learnt = language.model(docs, limit=50)
    assert learnt["names"].tolist() == ["aa", "bb"]
    assert spark.createDataFrame([("andere Worte",)], "text string").select(language.predict(F.col("text"), learnt)["lang"]).first()[0] == "bb"


def test_classifiers_learn_and_score_odd_texts(spark, corpus):
    good = [(i, prose(i, 40)) for i in range(60)]
    bad = [(100 + i, prose(i, 40).upper() + "!! nasty thing. Fine.") for i in range(60)]
    docs = table(spark, good + bad).withColumn("lang", F.when(F.col("doc_id") < 100, "aa").otherwise("bb"))
    labels = docs.select("doc_id", (F.col("doc_id") >= 100).cast("int").alias("label"))
    tests = table(spark, [(0, prose(500, 40)), (1, prose(501, 40).upper() + "!! Some nasty thing."), *[(i + 2, t) for i, t in enumerate(ODD)]])
    learnt, harm, tongue = quality.model(docs, labels), toxicity.model(docs, labels), language.model(docs)
    rows = tests.select("doc_id", "text", quality.score(F.col("text"), learnt).alias("q"), toxicity.predict(F.col("text"), harm).alias("t"), language.predict(F.col("text"), tongue).alias("l")).orderBy("doc_id").collect()
    assert rows[0].q < 0.5 < rows[1].q and rows[0].t.score < 0.5 < rows[1].t.score and (rows[0].l.lang, rows[1].l.lang) == ("aa", "bb")
    assert rows[1].t.sentences and not rows[0].t.sentences
    assert all(0 <= r.q <= 1 and 0 <= r.t.score <= 1 and 0 <= r.l.score <= 1 for r in rows)
    assert [r.l.lang for r in rows[2:5]] == ["und"] * 3
    empty = docs.limit(0)
    assert quality.scores(pa.array(["a"], pa.large_string()), quality.model(empty, labels)["weights"]).tolist() == [0.5]
    assert near_copies.classes(empty).count() == 0 and passages.remove_repeated(empty).count() == 0
