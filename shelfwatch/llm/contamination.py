"""Benchmark items inside training documents, found by greedy string tiling.

Items and documents that share a seed of SEED successive words are joined. If an item's seeds
could cover enough of it, the document is tiled: the longest run of words that both have and
that no tile covers yet becomes a tile, again and again, until no run of SEED words is left.
Runs are found by Karp-Rabin hashes of the seeds on each diagonal. A document leaks an item
if tiles cover at least COVERAGE of the item's words, in whatever order it has them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.text import PUNCTUATION, Words, slices, stretches, texts, whole, windows

#: Words in a seed, and in the smallest tile.
SEED = 3
COVERAGE = 0.6
#: Bytes of items that are sent to every task at once. More items take more passes over the documents.
ITEM_BYTES = 16 << 20
_LEAKS = "doc_id long, item_id long, coverage double, tiles array<struct<item_word long, doc_word long, words long>>"


def _seeds(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of each seed, the seeds' hashes, and where each text's words start. Case and punctuation don't count."""
    words = Words.of(pc.utf8_lower(column), PUNCTUATION)
    at = np.flatnonzero(whole(words.first, SEED))
    return at, windows(words.hashes(), SEED)[at], words.first


def tile(item: np.ndarray, doc: np.ndarray) -> list[tuple[int, int, int]]:
    """Tiles (item's word, document's word, number of words), from the places of all seeds that both have."""
    order = np.lexsort((item, doc - item))
    item, doc = item[order], doc[order]
    new = np.flatnonzero(np.append(True, (np.diff(item) != 1) | (np.diff(doc) != 1)))
    sizes = np.diff(np.append(new, len(item))) + SEED - 1
    runs = [(-n, i, d) for n, i, d in zip(sizes.tolist(), item[new].tolist(), doc[new].tolist(), strict=True)]
    heapq.heapify(runs)
    in_item, in_doc, tiles = set(), set(), []
    while runs:
        size, i, d = heapq.heappop(runs)
        free = [k for k in range(-size) if i + k not in in_item and d + k not in in_doc]
        if len(free) == -size:
            tiles.append((i, d, -size))
            in_item.update(range(i, i - size))
            in_doc.update(range(d, d - size))
            continue
        start = 0  # what tiles have left of the run goes back, if it is long enough
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= SEED:
                    heapq.heappush(runs, (start - k, i + free[start], d + free[start]))
                start = k
    return tiles


class Items:
    """Benchmark items with an index of their seeds."""

    def __init__(self, ids: list[int], column: pa.Array):
        at, hashes, first = _seeds(column)
        order = np.argsort(hashes, kind="stable")
        self.ids, self.sizes = pa.array(ids, pa.int64()), np.diff(first)
        self.hashes = hashes[order]
        self.item = np.repeat(np.arange(len(ids)), self.sizes)[at[order]]
        self.word = at[order] - first[self.item]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(self.hashes & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def leaks(self, column: pa.Array) -> Iterator[tuple[int, int, float, list[tuple[int, int, int]]]]:
        """The text's number, the item's number, the coverage and the tiles of each leak."""
        at, hashes, first = _seeds(column)
        near = np.flatnonzero(self.maybe[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)])
        at, hashes = at[near], hashes[near]
        low = np.searchsorted(self.hashes, hashes)
        count = np.searchsorted(self.hashes, hashes, "right") - low
        hit, at = stretches(low, count), np.repeat(at, count)
        text = np.searchsorted(first, at, "right") - 1
        pair = text * len(self.ids) + self.item[hit]
        # An item's seeds cover SEED words each at most.
        seeds, _ = np.divmod(np.unique(pair * (1 << 24) + self.word[hit]), 1 << 24)
        pairs, seen = np.unique(seeds, return_counts=True)
        pairs = pairs[seen * SEED >= COVERAGE * self.sizes[pairs % len(self.ids)]]
        chosen = np.flatnonzero(np.isin(pair, pairs))
        chosen = chosen[np.argsort(pair[chosen], kind="stable")]
        for rows in np.split(chosen, np.flatnonzero(np.diff(pair[chosen])) + 1):
            if len(rows):
                t, i = divmod(int(pair[rows[0]]), len(self.ids))
                tiles = tile(self.word[hit[rows]], at[rows] - first[t])
                coverage = sum(n for _, _, n in tiles) / self.sizes[i]
                if coverage >= COVERAGE:
                    yield t, i, float(coverage), tiles


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items in blocks of at most ITEM_BYTES, or of one item."""
    ids, held, size = [], [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        length = len(row.text.encode())
        if held and size + length > ITEM_BYTES:
            yield Items(ids, texts(pa.array(held, pa.string())))
            ids, held, size = [], [], 0
        ids.append(row.item_id)
        held.append(row.text)
        size += length
    if held:
        yield Items(ids, texts(pa.array(held, pa.string())))


def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``text`` leaks no item of ``benchmark`` (item_id, text)."""
    for items in _blocks(benchmark):
        docs = docs.where(~_leaky(F.col("text"), items))
    return docs


def _leaky(text: Column, items: Items) -> Column:
    @F.arrow_udf("boolean")
    def leaky(column: pa.Array) -> pa.Array:
        column, found = texts(column), np.zeros(len(column), bool)
        for start, stop in slices(column):
            found[[start + text for text, *_ in items.leaks(column.slice(start, stop - start))]] = True
        return pa.array(found)

    return leaky(text)


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """A row for each document (doc_id, text) and benchmark item (item_id, text) that it leaks.

    Returns doc_id, item_id, coverage (the share of the item's words in tiles) and the tiles.
    Null texts and items of fewer than SEED words match nothing. Equal items each have a row.
    """

    def against(items: Items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                column, ids = texts(batch.column("text")), batch.column("doc_id")
                for start, stop in slices(column):
                    if found := list(items.leaks(column.slice(start, stop - start))):
                        text, item, coverage, tiles = zip(*found, strict=True)
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": ids.take(pa.array(np.array(text) + start)), "item_id": items.ids.take(pa.array(item)), "coverage": list(coverage),
                            "tiles": pa.array([[{"item_word": i, "doc_word": d, "words": n} for i, d, n in t] for t in tiles]),
                        })

        return docs.select("doc_id", "text").mapInArrow(run, _LEAKS)

    parts = [against(items) for items in _blocks(benchmark)]
    return reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], _LEAKS)
