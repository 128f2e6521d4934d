"""Removal of passages that were written before, found by difference-cover anchors.

A passage of WINDOW words counts as repeated if it stands in an earlier document too, or
earlier in the same one. Hashing the passage at every word of a corpus would move too much.
Of the positions modulo PERIOD, COVER holds a few, such that any two positions reach members
of it by the same step below PERIOD. So two equal passages always share an anchor: ANCHOR
words at a covered position of both. Only anchors are compared over the whole corpus, and only
passages around anchors that occur twice are then extended to their full length and compared.

Documents are dealt into blocks of some megabytes. Blocks and ranges of hashes send each other
packed arrays of distinct hashes, so a passage that stands in every document costs one entry
for each block, and no task holds more than its own block or range.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.text import Words, texts, whole, windows

#: Words in a passage.
WINDOW = 20
#: A perfect difference set: every number below 13 is a difference of two members, modulo 13.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Words in an anchor: an aligned one begins less than PERIOD words into a passage and must end in it.
ANCHOR = WINDOW - PERIOD + 1
#: Characters of text in a block, and for each range of hashes.
BLOCK, RANGE = 2_000_000, 16_000_000

_WORDS = pa.schema([("to", pa.int64()), ("block", pa.int64()), ("first", pa.binary()), ("second", pa.binary()), ("doc", pa.binary())])
_MESSAGE = "to long, block long, first binary, second binary, doc binary"


def _arrays(table: pa.Table, kind: type, name: str) -> list[np.ndarray]:
    return [np.frombuffer(x, kind) for x in table[name].to_pylist()]


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts])


def _sent(block: int, ranges: int, first: np.ndarray, second: np.ndarray, doc: np.ndarray) -> pa.Table:
    """One row for each range of hashes; ``first`` is sorted."""
    to = ((first >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(to)) + 1, [len(to)]]) if len(to) else np.zeros(1, int)
    spans = list(zip(cuts[:-1], cuts[1:], strict=True))
    return pa.Table.from_arrays([
        pa.array([int(to[a]) for a, _ in spans], pa.int64()), pa.array([block] * len(spans), pa.int64()),
        *(pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (first, second, doc)),
    ], schema=_WORDS)


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words at which anchors begin, and the anchors' hashes; the lowest bit is free."""
    place = np.arange(len(words)) - np.repeat(words.first[:-1], np.diff(words.first))
    hashes, inside = windows(words.hashes(), ANCHOR), whole(words.first, ANCHOR)
    at = np.flatnonzero(inside & np.isin(np.arange(PERIOD), COVER)[place[: len(inside)] % PERIOD])
    return at, hashes[at] & ~np.uint64(1)


def _passages(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words at which passages begin, and two hashes of each, 96 bits in all."""
    at = np.flatnonzero(whole(words.first, WINDOW))
    first, second = (windows(words.hashes(seed), WINDOW, seed)[at] for seed in (0, 1))
    return at, first, (second >> np.uint64(32)).astype(np.uint32)


def _repeats(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal pairs together, earlier ones first, and which in it have an equal one before."""
    order = np.lexsort((second, first))
    again = np.zeros(len(order), bool)
    again[1:] = (first[order[1:]] == first[order[:-1]]) & (second[order[1:]] == second[order[:-1]])
    return order, again


def _sorted(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The block's documents by id, and their ids; a null id counts as the smallest."""
    ids = table["doc_id"].combine_chunks().fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return table.take(pa.array(order)), ids[order]


def _written(words: Words, left: np.ndarray, layout: bool) -> pa.Array:
    """The texts of the words that are left, parted by one space, or by the white space before each."""
    counts = np.concatenate([[0], np.cumsum(left)])[words.first]
    some = np.diff(counts) > 0
    before = np.concatenate([[0], words.ends[:-1]]) if layout and len(words) else words.starts - 1
    starts = before[left]
    starts[counts[:-1][some]] = words.starts[left][counts[:-1][some]]  # nothing goes before a text's first word
    ends = words.ends[left]
    steps = np.zeros(len(words.data) + 1, np.int8)  # one byte for each of the text, where a list of places takes eight
    steps[starts] += 1
    steps[ends] -= 1
    written = np.cumsum(steps[:-1], dtype=np.int8).astype(bool)
    data, sizes = words.data[written], ends - starts
    if not layout:
        data[words.gap[written]] = 32
    offsets = np.concatenate([[0], np.cumsum(sizes)])[counts].astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(some), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data.tobytes())])


def remove_repeated(docs: DataFrame, layout: bool = False) -> DataFrame:
    """``docs`` (doc_id, text, and any others) without the words of passages that stand earlier.

    Words are parted by ASCII white space. Passages are judged on the input, not on what is left
    of it. Returns a row for each document: ``document``, a struct of its columns other than the
    text; ``text``, the words that are kept, joined by single spaces; ``n_words`` and
    ``n_removed``. With ``layout``, words keep the white space before them, and texts that lose
    nothing stay as they are. Null texts have no words. Rows that share a doc_id keep what only they repeat
    at the same place in no earlier row: they are taken in the order in which they come.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, ranges = size // BLOCK + 1, size // RANGE + 1
    others = [c for c in docs.columns if c != "text"]
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"), F.col("doc_id").cast("long").alias("doc_id"),
                        "text", F.struct(*others).alias("document"))

    def anchors(table: pa.Table) -> pa.Table:
        _, found = _anchors(Words.of(texts(table["text"])))
        found, count = np.unique(found, return_counts=True)
        empty = np.zeros(0, np.uint8)
        return _sent(table["block"][0].as_py(), ranges, found | (count > 1).astype(np.uint64), empty, empty)

    def known_anchors(table: pa.Table) -> pa.Table:
        parts = _arrays(table, np.uint64, "first")
        every = _joined(parts, np.uint64)
        order = np.argsort(every, kind="stable")
        anchor = every[order] >> np.uint64(1)
        same = np.concatenate([[False], anchor[1:] == anchor[:-1], [False]])
        twice = np.zeros(len(every), bool)
        twice[order] = same[1:] | same[:-1] | (every[order] & np.uint64(1) == 1)
        rows = np.split(twice, np.cumsum([len(p) for p in parts])[:-1])
        nothing = pa.array([b""] * len(parts), pa.binary())
        return pa.Table.from_arrays([table["to"], table["block"], pa.array([p[r].tobytes() for p, r in zip(parts, rows, strict=True)], pa.binary()), nothing, nothing], schema=_WORDS)

    def candidates(table: pa.Table, replies: pa.Table) -> pa.Table:
        table, ids = _sorted(table)
        words = Words.of(texts(table["text"]))
        at, anchor = _anchors(words)
        at = at[np.isin(anchor, _joined(_arrays(replies, np.uint64, "first"), np.uint64) & ~np.uint64(1))]
        near = np.zeros(len(words) + 1, np.int32)  # passages that begin up to PERIOD - 1 words before such an anchor
        near[at + 1] -= 1
        begins, times = np.unique(np.maximum(0, at - PERIOD + 1), return_counts=True)
        near[begins] += times.astype(np.int32)
        start, first, second = _passages(words)
        chosen = np.cumsum(near)[start] > 0
        start, first, second = start[chosen], first[chosen], second[chosen]
        order, again = _repeats(first, second)
        order = order[~again]
        return _sent(table["block"][0].as_py() if len(table) else 0, ranges, first[order], second[order], ids[words.text[start[order]]])

    def later_ones(table: pa.Table) -> pa.Table:
        parts = [_arrays(table, kind, name) for kind, name in ((np.uint64, "first"), (np.uint32, "second"), (np.int64, "doc"))]
        first, second, doc = (_joined(p, kind) for p, kind in zip(parts, (np.uint64, np.uint32, np.int64), strict=True))
        by_doc = np.argsort(doc, kind="stable")
        order, again = _repeats(first[by_doc], second[by_doc])
        later = np.zeros(len(first), bool)
        later[by_doc[order]] = again
        rows = np.split(later, np.cumsum([len(p) for p in parts[0]])[:-1])
        return pa.Table.from_arrays([
            table["to"], table["block"], *(pa.array([p[r].tobytes() for p, r in zip(x, rows, strict=True)], pa.binary()) for x in parts[:2]),
            pa.array([b""] * len(rows), pa.binary())], schema=_WORDS)

    def kept(table: pa.Table, replies: pa.Table) -> pa.Table:
        table, _ = _sorted(table)
        words = Words.of(texts(table["text"]))
        start, first, second = _passages(words)
        earlier = [_joined(_arrays(replies, kind, name), kind) for kind, name in ((np.uint64, "first"), (np.uint32, "second"))]
        order, again = _repeats(np.concatenate([earlier[0], first]), np.concatenate([earlier[1], second]))
        gone = order[again] - len(earlier[0])
        gone = start[gone[gone >= 0]]
        cover = np.zeros(len(words) + WINDOW + 1, np.int32)
        cover[gone] += 1
        cover[gone + WINDOW] -= 1
        left = np.cumsum(cover)[: len(words)] == 0
        text = _written(words, left, layout)
        total = np.diff(words.first)
        removed = total - np.diff(np.concatenate([[0], np.cumsum(left)])[words.first])
        if layout:
            text = pc.if_else(pa.array(removed == 0), table["text"].combine_chunks().cast(pa.large_string()), text)
        return pa.table({"document": table["document"], "text": text.cast(pa.string()), "n_words": total.astype(np.int64), "n_removed": removed.astype(np.int64)})

    def answered(messages: DataFrame, answer) -> DataFrame:
        return messages.groupBy("to").applyInArrow(answer, _MESSAGE)

    by_block = dealt.groupBy("block")
    repeated = answered(by_block.applyInArrow(anchors, _MESSAGE), known_anchors)
    later = answered(by_block.cogroup(repeated.groupBy("block")).applyInArrow(candidates, _MESSAGE), later_ones)
    kind = dealt.schema["document"].dataType.simpleString()
    return by_block.cogroup(later.groupBy("block")).applyInArrow(kept, f"document {kind}, text string, n_words long, n_removed long")
