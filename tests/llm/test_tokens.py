"""Ids of both tokenizers against their libraries, and their alignment against a plain computation.

All texts here are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shelfwatch.llm import alignment, pieces, text, token_files

DOCS = "doc_id long, text string, label string, pairs string, block string, n string"
BYTES, MODEL = (os.environ["TOKENIZER_DIR"] + name for name in ("/byte_bpe_50k.json", "/piece_bpe_32k.model"))
BITS = [" ", " ", "  ", "\n", "\r\n", "\r", "\t", "\x0b", "\x0c", " ", "　", "\u0085", ".", ");", " {", "}", "*/", "(", '"', "'s", "a", "The", "end", "word", "über",
        "中文", "\U0001f600", "𝔘", "é", "123", "<s>", "</s>", "▁", "\x00", "//", "return", "=="]


def mixtures(count, seed=0):
    draw = random.Random(seed)
    return ["".join(draw.choice(BITS) for _ in range(draw.randint(0, 30))) for _ in range(count)]


@pytest.fixture(scope="module")
def model():
    return pieces.Pieces.read(MODEL)


def parted(ids, counts):
    return [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]


def test_piece_ids_with_all_kinds_of_white_space(model):
    given = ["a.\r", "ends here.\r\nThe second", "x);\r\n", "if {\r\n\r\n}", *mixtures(6000)]
    found = parted(*pieces.token_ids(pieces.spaced(pa.array(given)), model))
    wrong = [(t, a) for t, a, b in zip(given, found, SentencePieceProcessor(model_file=MODEL).encode(given)) if a != b]
    assert not wrong, wrong[:3]


@pytest.mark.parametrize("special", [True, False])
def test_byte_level_ids_are_those_of_the_library(special):
    library = Tokenizer.from_file(BYTES)
    library.encode_special_tokens = not special
    given = [t.replace("<s>", "<|endoftext|>") for t in mixtures(6000, 1)]
    found = parted(*token_files.byte_level(BYTES, special)(text.texts(pa.array(given))))
    wrong = [(t, a) for t, a in zip(given, found) if a != library.encode(t, add_special_tokens=False).ids]
    assert not wrong, wrong[:3]


def test_long_texts_are_encoded_part_by_part(model, monkeypatch):
    given = " ".join(mixtures(300, 2))
    monkeypatch.setattr(text.portions, "__defaults__", (100,))
    column = pieces.spaced(pa.array([given]))
    assert len(list(text.portions(column))) > 10
    assert pieces.token_ids(column, model)[0].tolist() == SentencePieceProcessor(model_file=MODEL).encode(given)
    assert token_files.byte_level(BYTES, True)(column)[0].tolist() == Tokenizer.from_file(BYTES).encode(" " + given).ids


def _plain(given):
    """The alignment by comparing where tokens end, with each document's links as a list."""
    a_side, b_side = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=MODEL)
    a_side.encode_special_tokens = True
    letters = [*range(33, 127), *range(161, 173), *range(174, 256)]  # how a byte-level vocabulary names bytes
    of = {chr(b): b for b in letters} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in letters)}
    as_bytes = lambda piece: bytes([int(piece[1:-1], 16)]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()
    docs = []
    for t in given:
        a = [(i, bytes(of[c] for c in a_side.id_to_token(i))) for i in a_side.encode(" " + t, add_special_tokens=False).ids] if t else []
        b = [(i, as_bytes(b_side.id_to_piece(i))) for i in b_side.encode(t)] if t else []
        if not t or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + t).encode():
            docs.append((0, 0, [], []))
            continue
        groups, at = [([], [])], [0, 0]
        left = [list(a), list(b)]
        while left[0] or left[1]:
            side = 0 if left[0] and (at[0] <= at[1] or not left[1]) else 1
            i, x = left[side].pop(0)
            groups[-1][side].append(i)
            at[side] += len(x)
            if at[0] == at[1] and (left[0] or left[1]):
                groups.append(([], []))
        docs.append((len(a), len(b), groups, [(x, y) for g in groups for x in g[0] for y in g[1]]))
    counts = Counter(p for *_, linked in docs for p in set(linked))
    most = {}
    for (x, _), n in counts.items():
        most[x] = max(most.get(x, 0), n)
    out = []
    for a, b, groups, linked in docs:
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((a, b, len(groups), len(linked), sum(counts[p] == most[p[0]] for p in linked), sum(counts[p] for p in linked),
                    hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    return out


@pytest.mark.parametrize("size", [60, 1 << 20])
def test_alignment_equals_plain_computation(spark, model, monkeypatch, size):
    monkeypatch.setattr(alignment, "LINKS", size)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", size)
    given = [None, "", "▁x", "<|endoftext|> </s>", "same", "same", "unbelievable tokenizations", *mixtures(250, 3)]
    rows = spark.createDataFrame([(i, t, "x", "y", "z", "n") for i, t in enumerate(given)], DOCS).repartition(3)
    found = {r[0]: tuple(r[1:]) for r in alignment.alignment(rows, BYTES, model).collect()}
    expected = _plain(given)
    assert {t: found[i] for i, t in enumerate(given)} == dict(zip(given, expected))
    assert alignment.alignment(rows.limit(0), BYTES, model).count() == 0


def test_a_long_text_is_aligned_part_by_part(model, monkeypatch):
    given = pieces.spaced(pa.array(["a b c. " * 50 + "".join(mixtures(40, 5)).replace("▁", "")]))
    whole = alignment._aligned(given, BYTES, model)
    monkeypatch.setattr(text.portions, "__defaults__", (50,))
    parts = alignment._aligned(given, BYTES, model)
    assert all((np.asarray(x) == np.asarray(y)).all() for x, y in zip(whole, parts)) and whole.counts[0, 0] > 100
