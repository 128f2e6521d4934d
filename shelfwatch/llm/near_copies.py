"""Near-duplicate documents by order MinHash.

A document is the sequence of its K-word shingles. For the sketches each is labelled with how
often it occurred before, so that all are distinct. For each of some hash functions the PICKED
shingles with the smallest hashes are taken and hashed together in the order in which the text has
them. Two texts that differ by few edits agree in most sketches; texts with the same shingles in
another order don't.

Documents that share a sketch are candidates. A few sketches of each bring large groups together
first. After that only sketches that different groups share are looked at, so a group of many
copies doesn't come again with every sketch that all of them have. Candidates are verified by an alignment of their shingles
without labels: the longest run of common shingles in the same order, as a share of all shingles
of both, must be at least SIMILARITY.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.components import components, stored, tied
from shelfwatch.llm.text import Words, mixed, slices, stretches, texts, whole, windows

#: Words in a shingle, and the similarity from which on two texts are near copies.
K, SIMILARITY = 5, 0.8
#: Texts with a common sketch whose pairs are all compared.
FEW = 32
#: Sketches that bring the first groups together.
FIRST = 4
#: Ids that are sent to every executor at most: 8 MB of them.
MANY = 1 << 20
#: Places that the pairs of one text are dealt to.
PLACES = 64
#: Texts and shingles in a block, about, when the rest of a large bucket is compared.
BLOCK, BLOCK_WORDS = 512, 1 << 19
#: Shingles that are counted at once.
_COLUMNS = 4096
#: Shingles of one text that are aligned at once with all of another.
_BITS = 1 << 14
#: Pairs at the least similarity share none of the sketches about once in 5,000 times.
SKETCHES, PICKED = 16, 4
#: Texts of at most so many shingles agree in fewer sketches, so they get more for the same chance.
SHORT, SHORT_SKETCHES = 50, 40


class Shingles(NamedTuple):
    """The shingles of some texts in order, the same labelled with their occurrence, and where each text's start."""

    plain: np.ndarray
    labelled: np.ndarray
    first: np.ndarray

    def of(self, chosen: np.ndarray) -> "Shingles":
        """Those of the chosen texts, in that order."""
        sizes = np.diff(self.first)[chosen]
        at = stretches(self.first[chosen], sizes)
        return Shingles(self.plain[at], self.labelled[at], np.concatenate([[0], np.cumsum(sizes)]))


def labelled(values: np.ndarray, first: np.ndarray) -> Shingles:
    """Label each shingle with how often its text had it before."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.argsort(mixed(values + text.astype(np.uint64)), kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = (values[order[1:]] != values[order[:-1]]) | (text[order[1:]] != text[order[:-1]])
    starts = np.flatnonzero(new)
    before = np.zeros(len(order), np.uint64)
    before[order] = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    return Shingles(values, mixed(values + before * np.uint64(0x9E3779B97F4A7C15)), first)


def shingles(words: Words) -> Shingles:
    """The shingles of all texts."""
    inside = whole(words.first, K)
    first = np.concatenate([[0], np.cumsum(inside)])[np.minimum(words.first, len(inside))]
    return labelled(windows(words.hashes(), K)[inside], first)


def sketches(values: np.ndarray, first: np.ndarray, numbers: range) -> np.ndarray:
    """A row of hashes for each text that has shingles, one for each number, which is hashed too."""
    sizes = np.diff(first)
    text = np.repeat(np.arange(len(sizes)), sizes)
    # Only hashes below a bound can be among the smallest, unless a text has too few of those.
    bound = np.minimum(6.0 * PICKED / np.maximum(1, sizes), 1.0) * 2.0**63
    bounds = np.repeat(bound.astype(np.uint64), sizes)
    out = np.zeros((len(sizes), len(numbers)), np.uint64)
    wanted = np.minimum(sizes, PICKED)
    for column, i in enumerate(numbers):
        hashes = mixed(values ^ np.uint64(0x632BE59BD9B4E019 * (i + 1) % 2**64)) >> np.uint64(1)
        at = np.flatnonzero(hashes <= bounds)
        few = np.bincount(text[at], minlength=len(sizes)) < wanted
        if few.any():
            at = np.union1d(at, np.flatnonzero(few[text]))
        order = at[np.lexsort((hashes[at], text[at]))]
        begins = np.searchsorted(text[order], np.arange(len(sizes)))
        place = np.arange(len(order)) - begins[text[order]]
        chosen = np.sort(order[place < PICKED])  # back in the order of the texts
        total = np.full(len(sizes), i + 1, np.uint64)
        begins = np.searchsorted(text[chosen], np.arange(len(sizes)))
        for step in range(PICKED):
            has = np.flatnonzero(wanted > step)
            total[has] = mixed(total[has] * np.uint64(0xD6E8FEB86659FD93) + values[chosen[begins[has] + step]])
        out[:, column] = total
    return out


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = texts(batch.column("text"))
        for start, stop in slices(column):
            every = shingles(Words.of(column.slice(start, stop - start)))
            size = np.diff(every.first)
            short = np.flatnonzero((size > 0) & (size <= SHORT))
            found = np.zeros((len(size), SHORT_SKETCHES), np.uint64)
            found[:, :SKETCHES] = sketches(every.labelled, every.first, range(SKETCHES))
            if len(short):
                few = every.of(short)
                found[short, SKETCHES:] = sketches(few.labelled, few.first, range(SKETCHES, SHORT_SKETCHES))
            counts = np.where(size > SHORT, SKETCHES, np.where(size > 0, SHORT_SKETCHES, 0))
            flat = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)),
                                            pa.array(found[np.arange(SHORT_SKETCHES) < counts[:, None]].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, stop - start), batch.column("same").slice(start, stop - start), flat], ["doc_id", "same", "sketches"])


def longest_rise(values: list[int]) -> int:
    """The length of the longest rising subsequence."""
    ends: list[int] = []
    for v in values:
        at = bisect_left(ends, v)
        ends[at : at + 1] = [v]
    return len(ends)


def longest_common(a: np.ndarray, b: np.ndarray) -> int:
    """The length of the longest common subsequence.

    Each bit of a number stands for a place in ``a``; it is cleared where the length grows. One
    addition for each value of ``b`` brings all bits up to date.
    """
    a, b = a[np.isin(a, b)].tolist(), b[np.isin(b, a)].tolist()
    total, carried = 0, [0] * len(b)
    for start in range(0, len(a), _BITS):
        part = a[start : start + _BITS]
        places: dict[int, int] = {}
        for i, value in enumerate(part):
            places[value] = places.get(value, 0) | 1 << i
        every = bits = (1 << len(part)) - 1
        for j, value in enumerate(b):
            equal = bits & places.get(value, 0)
            grown = bits + equal + carried[j]
            carried[j] = grown >> len(part)
            bits = grown & every | bits - equal
        total += len(part) - bits.bit_count()
    return total


def alike(a: Shingles, b: Shingles) -> np.ndarray:
    """For each pair of texts, the share of their shingles that an alignment matches.

    The alignment is the longest one wherever that decides whether the share reaches SIMILARITY.
    """
    pair = np.concatenate([np.repeat(np.arange(len(s.first) - 1), np.diff(s.first)) for s in (a, b)])
    pairs, size = len(a.first) - 1, len(a.plain)
    place = np.concatenate([np.arange(size), np.arange(len(b.plain))]) - np.concatenate([a.first[:-1], b.first[:-1]])[pair + (np.arange(len(pair)) >= size) * pairs]
    key = mixed(np.concatenate([a.labelled, b.labelled]) + mixed(pair.astype(np.uint64)))
    order = np.argsort(key, kind="stable")
    both = np.flatnonzero(key[order[1:]] == key[order[:-1]])
    x, y = order[both], order[both + 1]
    by_place = np.argsort(x, kind="stable")
    x, y = x[by_place], y[by_place]
    total = np.diff(a.first) + np.diff(b.first)
    # No alignment matches more than the common labelled shingles, and all of them if they are in the same order.
    aligned = np.bincount(pair[x], minlength=pairs)
    enough = aligned >= SIMILARITY * (total - aligned)
    falls = np.flatnonzero((pair[x[1:]] == pair[x[:-1]]) & (place[y[1:]] < place[y[:-1]]))
    starts = np.searchsorted(pair[x], np.arange(pairs + 1))
    for i in np.unique(pair[x[falls]]):
        if enough[i]:
            aligned[i] = longest_rise(place[y[starts[i] : starts[i + 1]]].tolist())
            if aligned[i] < SIMILARITY * (total[i] - aligned[i]):
                # After an edit a repeated shingle can match another occurrence than the one with its label.
                aligned[i] = longest_common(a.plain[a.first[i] : a.first[i + 1]], b.plain[b.first[i] : b.first[i + 1]])
    return aligned / np.maximum(1, total - aligned)


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = texts(batch.column("left")), texts(batch.column("right"))
        for start, stop in slices(left):
            both = [shingles(Words.of(side.slice(start, stop - start))) for side in (left, right)]
            linked = np.flatnonzero(alike(*both) >= SIMILARITY)
            yield batch.select(["a", "b"]).take(pa.array(linked + start))


def chosen(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of the documents whose id is in the first column of ``ids``, which can repeat.

    Up to MANY ids go to the texts; only beyond that are all texts shuffled to meet them.
    """
    ids = stored(ids.toDF("doc_id").distinct())
    return docs.select("doc_id", "text").join(F.broadcast(ids) if ids.count() <= MANY else ids, "doc_id")


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) whose texts are near copies. ``a`` can be in any number of pairs.

    The text of ``a`` goes to as many places as its pairs are dealt to, so none of them has all.
    """
    pairs = stored(pairs.distinct().withColumn("place", F.pmod(F.xxhash64("b"), F.lit(PLACES))))
    texts_of = stored(chosen(docs, pairs.select(F.explode(F.array("a", "b")))))
    left = texts_of.toDF("a", "left").join(pairs.select("a", "place").distinct(), "a")
    return (pairs.join(texts_of.toDF("b", "right"), "b").join(left, ["a", "place"])
            .select("a", "b", "left", "right").mapInArrow(_verified, "a long, b long"))


def first_links(sketched: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between texts and the first one that shares one of their FIRST sketches.

    They bring most members of a large group together, whose other sketches then say nothing new.
    """
    few = sketched.select(F.explode(F.slice("sketches", 1, FIRST)).alias("key"), "id")
    first = few.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return verified(few.join(first, "key").where("id != first").select(F.col("first").alias("a"), F.col("id").alias("b")), docs)


def grouped(sketched: DataFrame, near: DataFrame) -> DataFrame:
    """The sketches (key) of every text (id) that different groups share, with the text's group in ``near`` (id, component).

    Most sketches stay within one group. Only the others go on; up to MANY of them are sent to all texts.
    """
    every = (sketched.join(near, "id", "left")
             .select(F.explode("sketches").alias("key"), "id", F.coalesce("component", "id").alias("group")))
    keys = stored(every.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key"))
    return stored(every.join(F.broadcast(keys) if keys.count() <= MANY else keys, "key"))


def meetings(sides: DataFrame) -> DataFrame:
    """The sketches that several groups share, from each group's number of texts (key, group, n, one).

    Adds ``total``, the sketch's number of texts, and ``main``, its largest group, and that one's text ``main_one``.
    """
    keys = (sides.groupBy("key").agg(F.count("*").alias("groups"), F.sum("n").alias("total"), F.max(F.struct("n", "group", "one")).alias("m"))
            .where("groups > 1").select("key", "total", F.col("m.group").alias("main"), F.col("m.one").alias("main_one")))
    return sides.join(keys, "key")


def group_links(spread: DataFrame, met: DataFrame, docs: DataFrame) -> DataFrame:
    """Links between texts of different groups that share a sketch.

    Where at most FEW texts share it, all of their pairs are compared. Of more, one text of each
    group is compared with one of the largest.
    """
    small = spread.join(met.where(F.col("total") <= FEW).select("key").distinct(), "key")
    other = small.toDF("key", "b", "other")
    pairs = small.join(other, "key").where("group != other and id < b").select(F.col("id").alias("a"), "b")
    large = met.where((F.col("total") > FEW) & (F.col("group") != F.col("main"))).select(F.col("main_one").alias("a"), F.col("one").alias("b"))
    return verified(pairs.union(large), docs)


def shared(a: Shingles, b: Shingles) -> np.ndarray:
    """How many labelled shingles each text of one side shares with each text of the other."""
    known, sides = np.intersect1d(a.labelled, b.labelled), []
    for _, values, first in (a, b):
        text, inside = np.repeat(np.arange(len(first) - 1), np.diff(first)), np.isin(values, known)
        place = np.searchsorted(known, values[inside])
        order = np.argsort(place, kind="stable")
        sides.append((len(first) - 1, text[inside][order], place[order]))
    counts = np.zeros((sides[0][0], sides[1][0]), np.float32)
    for start in range(0, len(known), _COLUMNS):
        held = []
        for size, text, place in sides:
            here = slice(*np.searchsorted(place, [start, start + _COLUMNS]))
            held.append(np.zeros((size, _COLUMNS), np.float32))
            held[-1][text[here], place[here] - start] = 1
        counts += held[0] @ held[1].T
    return counts


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = texts(batch.column("text"))
        for start, stop in slices(column):
            values, _, first = shingles(Words.of(column.slice(start, stop - start)))
            lists = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values.astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, stop - start), lists], ["id", "shingles"])


def _met(table: pa.Table) -> pa.Table:
    """Compare a block of strays with a block of those that share their sketches; tie each text to the smallest id that new links lead to."""
    ids, groups, sides = [], [], []
    for stray in (True, False):
        side = table.filter(pa.compute.equal(table["stray"], stray))
        first = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(side["shingles"]).to_numpy())]).astype(np.int64)
        sides.append(labelled(pa.compute.list_flatten(side["shingles"]).to_numpy().astype(np.uint64), first))
        ids.append(side["id"].to_numpy())
        groups.append(side["group"].to_numpy())
    a, b = sides
    a_size, b_size = np.diff(a.first), np.diff(b.first)
    # An alignment matches at most the common shingles.
    enough = shared(a, b) * (1 + SIMILARITY) >= SIMILARITY * (a_size[:, None] + b_size) - 0.01
    one, other = np.nonzero(enough & (groups[0][:, None] != groups[1]))
    linked = np.zeros(len(one), bool)
    part = np.cumsum(a_size[one] + b_size[other]) >> 19
    for i in np.unique(part):
        here = np.flatnonzero(part == i)
        linked[here] = alike(a.of(one[here]), b.of(other[here])) >= SIMILARITY
    every = np.concatenate(ids)
    lowest = tied(one[linked], other[linked] + len(ids[0]), every)
    some = np.flatnonzero(lowest != every)
    return pa.table({"a": every[some], "b": lowest[some]})


def stray_links(spread: DataFrame, met: DataFrame, near: DataFrame, docs: DataFrame) -> DataFrame:
    """Ties (a, b) between texts that share a sketch with more than FEW others and are still in different groups.

    Such a text, if it is outside the largest group of its sketch, is compared with all others of
    the sketch, block by block. A group that meets strays in many sketches would come once for
    each of them; it comes once as a whole instead where that is fewer rows.
    """
    sides = (met.where(F.col("total") > FEW).select("key", F.col("group").alias("id"), "n", "one").join(near, "id", "left")
             .groupBy("key", F.coalesce("component", "id").alias("group")).agg(F.sum("n").alias("n"), F.min("one").alias("one")))
    left = stored(meetings(sides).select("key", "group", "total", "main"))
    size = near.groupBy(F.col("component").alias("main")).agg(F.count("*").alias("size"))
    cost = left.where("group = main").groupBy("main").agg(F.sum("total").alias("rows")).join(size, "main", "left")
    whole = cost.where(F.col("rows") > F.col("size")).select("main", F.lit(True).alias("whole"))
    whole_too = F.coalesce("whole", F.lit(False))
    unit = F.struct(whole_too.alias("whole"), F.when(whole_too, F.col("main")).otherwise(F.col("key")).alias("of"))
    met_again = stored(left.join(whole, "main", "left").select("key", "group", "main", whole_too.alias("whole"), unit.alias("unit")))
    now = spread.select("key", "id", F.col("group").alias("was")).join(near.toDF("id", "component"), "id", "left").select("key", "id", F.coalesce("component", "was").alias("group"))
    # The largest group of a sketch comes by the sketch or as a whole, all others by the sketch.
    by_key = now.join(met_again.where("group != main or not whole"), ["key", "group"]).select("unit", "id", "group", (F.col("group") != F.col("main")).alias("astray"))
    as_whole = near.toDF("id", "group").join(met_again.where("whole").select("unit", F.col("main").alias("group")).distinct(), "group").select("unit", "id", "group", F.lit(False))
    mixed_up = stored(by_key.union(as_whole).groupBy("unit", "id", "group").agg(F.max("astray").alias("astray")))
    held = stored(chosen(docs, mixed_up.select("id")).mapInArrow(_shingled, "id long, shingles array<long>"))
    sized = mixed_up.join(held.select("id", F.size("shingles").alias("size")).distinct(), "id")
    blocks = lambda rows, words: F.ceil(F.greatest(rows / BLOCK, words / BLOCK_WORDS))
    dealt = sized.groupBy("unit").agg(
        blocks(F.count_if("astray"), F.sum(F.when(F.col("astray"), F.col("size")))).alias("stray_blocks"),
        blocks(F.count("*"), F.sum("size")).alias("blocks"))
    rows = mixed_up.join(dealt, "unit")
    all_of = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    strays = rows.where("astray").select("unit", "id", "group", F.lit(True).alias("stray"), own("stray_blocks").alias("i"), all_of("blocks").alias("j"))
    others = rows.select("unit", "id", "group", F.lit(False).alias("stray"), all_of("stray_blocks").alias("i"), own("blocks").alias("j"))
    return strays.union(others).join(held, "id").groupBy("unit", "i", "j").applyInArrow(_met, "a long, b long")


def classes(docs: DataFrame) -> DataFrame:
    """The class of near copies that each document of ``docs`` (doc_id, text) is in.

    Returns doc_id, class_id (the smallest doc_id of the class) and kept (whether it is that
    one). Equal texts are in one class. Texts of fewer than K words have no shingles, so only
    equal ones are copies. Null texts and those without words are alone. Rows with the same
    doc_id count as one document and are returned as often as they come.
    """
    wordy = docs.where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    rows = stored(wordy.select("doc_id", "text", F.md5(F.col("text").cast("binary")).alias("same")).mapInArrow(_sketched, "doc_id long, same string, sketches array<long>"))
    # Of equal texts one goes on for all.
    firsts = stored(rows.groupBy("same").agg(F.min("doc_id").alias("id"), F.first("sketches").alias("sketches")))
    sketched = firsts.select("id", "sketches")
    near = stored(components(first_links(sketched, docs)))
    spread = grouped(sketched, near)
    met = stored(meetings(spread.groupBy("key", "group").agg(F.count("*").alias("n"), F.min("id").alias("one"))))
    near = stored(components(near.toDF("a", "b").union(group_links(spread, met, docs))))
    near = components(near.toDF("a", "b").union(stray_links(spread, met, near, docs)))
    of = firsts.join(near, "id", "left").select("same", F.coalesce("component", "id").alias("class_id"))
    found = rows.select("doc_id", "same").join(of, "same").select("doc_id", "class_id")
    alone = docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))).select("doc_id", F.col("doc_id").alias("class_id"))
    return found.union(alone).withColumn("kept", F.col("doc_id") == F.col("class_id"))
