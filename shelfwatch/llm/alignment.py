"""Alignment of the tokens that two tokenizers make of the same texts.

Tokens are ranges of bytes. Put in order by start, the tokens of both sides fall into groups: a
new one begins where a start reaches the furthest end so far, for there both sides end a token.
Tokens of a group are linked. How many documents link two ids says which counterpart an id mostly has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm import pieces, token_files
from shelfwatch.llm.components import stored
from shelfwatch.llm.text import portions, slices, stretches, sums

#: Bytes of text whose links are looked up together.
BLOCK_BYTES = 16 << 20
#: Links that are written out at once.
LINKS = 1 << 22
#: More ids than either vocabulary has; a pair of ids is one number.
_IDS = 1 << 20


class Aligned(NamedTuple):
    """For each text its numbers of tokens, groups and links and its groups in writing; then all its pairs of ids, and their links."""

    counts: np.ndarray
    groups: list[bytes]
    text: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


def grouped(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of the group that each range is in. Ranges that overlap, also by others between them, share one."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    new = np.ones(len(order), bool)
    new[1:] = starts[order[1:]] >= reach[:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new) - 1
    return out


def _unique(text: np.ndarray, pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct pairs, with their times added up."""
    order = np.lexsort((pairs, text))
    text, pairs = text[order], pairs[order]
    new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (pairs[1:] != pairs[:-1])))[: len(order)]
    return text[new], pairs[new], sums(times[order], np.append(new, len(order)))


def align(a: np.ndarray, a_counts: np.ndarray, a_sizes: np.ndarray, b: np.ndarray, b_counts: np.ndarray, b_sizes: np.ndarray) -> Aligned:
    """Align the ids of both sides, of which each text has some. sizes: the bytes of every id. Both cover the same bytes."""
    texts, ids = len(a_counts), np.concatenate([a, b]).astype(np.int64)
    size = np.concatenate([a_sizes[a], b_sizes[b]]).astype(np.int64)
    ends = np.concatenate([np.cumsum(size[: len(a)]), np.cumsum(size[len(a) :])])
    group = grouped(ends - size, ends)
    groups = int(group.max()) + 1 if len(group) else 0
    text_of = np.zeros(groups, np.int64)
    text_of[group[: len(a)]] = np.repeat(np.arange(texts), a_counts)
    # A group's distinct ids on each side, and how often it has them.
    sides = [np.unique(g * _IDS + i, return_counts=True) for g, i in ((group[: len(a)], ids[: len(a)]), (group[len(a) :], ids[len(a) :]))]
    (left, left_times), (right, right_times) = sides
    first = np.searchsorted(right // _IDS, np.arange(groups + 1))
    partners = np.diff(first)[left // _IDS]
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(np.cumsum(partners) // LINKS)) + 1, [len(left)]])
    found = []
    for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
        of = np.repeat(np.arange(start, stop), partners[start:stop])
        to = stretches(first[left[start:stop] // _IDS], partners[start:stop])
        found.append(_unique(text_of[left[of] // _IDS], left[of] % _IDS * _IDS + right[to] % _IDS, left_times[of] * right_times[to]))
    text, pairs, times = found[0] if len(found) == 1 else _unique(*(np.concatenate(x) for x in zip(*found, strict=True)))
    counts = np.stack([a_counts, b_counts, np.bincount(text_of, minlength=texts), np.bincount(text, times, minlength=texts).astype(np.int64)], 1)
    # In writing: each group's ids of one side, then of the other. What follows an id depends on the next.
    side = group * 2 + (np.arange(len(ids)) >= len(a))
    order = np.argsort(side, kind="stable")
    side = side[order]
    after = np.full(len(order), 2)
    after[:-1] = np.where(side[1:] == side[:-1], 0, np.where(side[1:] // 2 == side[:-1] // 2, 1, 2))
    named = _names()[after, ids[order]].tolist()
    bounds = np.concatenate([[0], np.cumsum(a_counts + b_counts)]).tolist()
    return Aligned(counts, ["".join(named[x:y]).encode() for x, y in zip(bounds[:-1], bounds[1:], strict=True)], text, pairs, times)


@cache
def _names() -> np.ndarray:
    """Every id in decimals, with a comma, a bar and a semicolon after it."""
    return np.array([[f"{i}{mark}" for i in range(1 << 17)] for mark in ",|;"], object)


@cache
def _byte_sizes(path: str) -> np.ndarray:
    """How many bytes each id of a byte-level tokenizer stands for: its name has a letter for each."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return np.array([len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())])


def _aligned(text: pa.Array, tokenizer: str, model: pieces.Pieces) -> Aligned:
    """Align some texts, or a long one part by part."""
    a_sizes, b_sizes = _byte_sizes(tokenizer), np.array([len(p) for p in model.pieces])
    encode, whole = token_files.byte_level(tokenizer, special=False), []
    for part in portions(text):
        a, a_counts = encode(part)
        b, b_counts = pieces.token_ids(part, model)
        # Where the model changes a text, its ids have other bytes.
        size = [sums(s[i].astype(np.int64), np.concatenate([[0], np.cumsum(n)])) for s, i, n in ((a_sizes, a, a_counts), (b_sizes, b, b_counts))]
        same = size[0] == size[1]
        if not same.all():
            a, b = a[np.repeat(same, a_counts)], b[np.repeat(same, b_counts)]
            a_counts, b_counts = a_counts * same, b_counts * same
            if len(text) == 1:
                return align(a[:0], np.zeros(1, np.int64), a_sizes, b[:0], np.zeros(1, np.int64), b_sizes)
        whole.append(align(a, a_counts, a_sizes, b, b_counts, b_sizes))
    if len(whole) == 1:
        return whole[0]
    links = _unique(*(np.concatenate([getattr(x, name) for x in whole]) for name in ("text", "pairs", "times")))
    return Aligned(sum(x.counts for x in whole), [b"".join(x.groups[0] for x in whole)], *links)


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def links(docs: DataFrame, tokenizer: str, model: pieces.Pieces) -> DataFrame:
    """Each document's alignment: COUNTS, groups_sha256, its distinct ``pairs`` of linked ids and how many links each has.

    block: documents that were read one after the other, about BLOCK_BYTES of text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for start, stop in slices(batch.column("text"), 1 << 20):
                text = pieces.spaced(batch.column("text").slice(start, stop - start))
                found = _aligned(text, tokenizer, model)
                ends = np.searchsorted(found.text, np.arange(stop - start + 1)).astype(np.int32)
                hashes = [hashlib.sha256(g[:-1]).hexdigest() if g else "" for g in found.groups]
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (found.pairs, found.times.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(stop - start, block)), batch.column("doc_id").slice(start, stop - start), *map(pa.array, found.counts.T), pa.array(hashes), *lists],
                    ["block", "doc_id", *COUNTS, "groups_sha256", "pairs", "times"])
                held += pc.sum(pc.binary_length(text)).as_py() or 0
                if held > BLOCK_BYTES:
                    block, held = block + 1, 0

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, f"block long, doc_id long, {', '.join(f'{c} long' for c in COUNTS)}, groups_sha256 string, pairs array<long>, times array<int>")


def pair_counts(found: DataFrame) -> DataFrame:
    """How many documents link each pair of ids (``pair``, ``n``), and whether no other pair of its first id has more (``best``)."""
    counts = found.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).withColumn("a", F.shiftright("pair", 20))
    return counts.join(counts.groupBy("a").agg(F.max("n").alias("most")), "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def _summed(docs: pa.Table, known: pa.Table) -> pa.Table:
    """Look up the counts of a block's pairs."""
    order = pc.sort_indices(known["pair"])
    pair, n, best = (known[c].combine_chunks().take(order).to_numpy(zero_copy_only=False) for c in ("pair", "n", "best"))
    sizes = pc.list_value_length(docs["pairs"]).to_numpy()
    at = np.searchsorted(pair, pc.list_flatten(docs["pairs"]).to_numpy())
    times, first = pc.list_flatten(docs["times"]).to_numpy().astype(np.int64), np.concatenate([[0], np.cumsum(sizes)])
    return (docs.select(["doc_id", *COUNTS, "groups_sha256"]).append_column("n_best", pa.array(sums(times * best[at], first)))
            .append_column("count_sum", pa.array(sums(times * n[at], first))))


def alignment(docs: DataFrame, tokenizer: str, model: pieces.Pieces) -> DataFrame:
    """Align the ids of a byte-level tokenizer (A) and of a SentencePiece model (B) over ``docs`` (doc_id, text).

    Both read a space before each text. Returns for every document doc_id, n_a, n_b (ids), n_groups,
    n_links (pairs of occurrences that share a group), groups_sha256 (of ``a1,a2|b1;a3|b2``),
    n_best (links whose pair of ids is linked in no fewer documents than any other of its A id)
    and count_sum (over all links, in how many documents their pair is linked). Null and empty
    texts and those that the model changes have no tokens: zeros and ''. Each row counts as a
    document, also where doc_ids repeat.

    Counts go back only to the blocks of documents that have the pair, so no task needs all of them.
    """
    found = stored(links(docs, tokenizer, model))
    held = found.select(F.col("block").alias("of"), F.explode("pairs").alias("pair")).distinct()
    known = held.join(pair_counts(found), "pair")
    kinds = ", ".join(f"{c} long" for c in COUNTS)
    return (found.groupBy("block").cogroup(known.groupBy("of"))
            .applyInArrow(_summed, f"doc_id long, {kinds}, groups_sha256 string, n_best long, count_sum long")
            .select("doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"))
