"""Importance resampling: draw the documents whose words look most like those of a target.

Words and pairs of neighbouring words are counted in hashed buckets, over all documents and over
the target. A bucket's gain says how much more common it is in the target. A document's weight is
the mean gain of its features; with Gumbel noise added, the highest scores are a sample without
replacement in which a document's chance grows with the exponential of its weight.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwatch.llm.components import stored
from shelfwatch.llm.text import slices, stretches, sums, texts

#: Words are the longest runs of ASCII digits, small letters and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BUCKETS = 10_000
#: Gains, weights and scores are whole thousandths.
UNIT = 1000
#: Bytes that are split at a time. A longer word has its own turn.
CHUNK_BYTES = 1 << 19

_GAP = np.array([b < 128 and not (48 <= b <= 57 or 97 <= b <= 122) for b in range(256)])
#: Words of more bytes get their checksum one by one.
_LONG = 64


@cache
def _shifts() -> np.ndarray:
    """What each value of each of a checksum's four bytes becomes after 0 to _LONG further zero bytes."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, np.uint32(0xEDB88320), np.uint32(0)) ^ (one >> np.uint32(1))
    steps = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(_LONG):
        steps.append(one[steps[-1] & np.uint32(255)] ^ (steps[-1] >> np.uint32(8)))
    return np.array(steps)


def _shifted(sums_: np.ndarray, by: np.ndarray | int) -> np.ndarray:
    table = _shifts()
    return np.bitwise_xor.reduce([table[by, k, sums_ >> np.uint32(8 * k) & np.uint32(255)] for k in range(4)])


def checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The crc32 of each word, all bytes at once: it is a sum, without carrying, of what each byte adds from its place."""
    sizes = np.minimum(ends - starts, _LONG)
    at = stretches(starts, sizes)
    parts = _shifts()[np.repeat(starts + sizes, sizes) - at, 0, data[at]]
    blank = np.array([zlib.crc32(bytes(n)) for n in range(_LONG + 1)], np.uint32)
    out = np.bitwise_xor.reduceat(parts, np.cumsum(sizes) - sizes) ^ blank[sizes] if len(sizes) else np.zeros(0, np.uint32)
    for i in np.flatnonzero(ends - starts > _LONG):
        out[i] = zlib.crc32(data[starts[i] : ends[i]])
    return out


def paired(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, own: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The crc32 of each word with a space and the word before it in front, given both words' own."""
    spaced = _shifted(before, 1) ^ np.uint32(zlib.crc32(b" "))
    sizes = ends - starts
    out = _shifted(spaced, np.minimum(sizes, _LONG)) ^ own
    for i in np.flatnonzero(sizes > _LONG):
        out[i] = zlib.crc32(data[starts[i] : ends[i]], int(spaced[i]))
    return out


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all features of the texts, and how many words each text has."""
    from tokenizers import PreTokenizedString, Regex, pre_tokenizers

    split = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)
    lined = pc.binary_join_element_wise(pc.ascii_lower(column), pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    _, offsets, raw = lined.buffers()
    bounds = np.frombuffer(offsets, np.int64)[lined.offset : lined.offset + len(lined) + 1]
    data = np.frombuffer(raw, np.uint8)[: bounds[-1]]
    gaps = np.flatnonzero(_GAP[data])
    counts, found = np.zeros(len(column), np.int64), []
    start, last, last_text = 0, np.zeros(1, np.uint32), -1
    while start < len(data):
        # Chunks end with a gap, so that no word is cut. The last byte is one.
        stop = int(gaps[min(np.searchsorted(gaps, start + CHUNK_BYTES), len(gaps) - 1)]) + 1
        whole = PreTokenizedString(data[start:stop].tobytes().decode())
        split.pre_tokenize(whole)
        spans = whole.get_splits("original", "byte")
        if spans:
            at = np.fromiter(chain.from_iterable(map(itemgetter(1), spans)), np.int64, 2 * len(spans)) + start
            starts, ends = at[::2], at[1::2]
            text = np.searchsorted(bounds, starts, "right") - 1
            own = checksums(data, starts, ends)
            pairs = paired(data, starts, ends, own, np.concatenate([last, own[:-1]]))
            both = np.stack([pairs, own], 1) % BUCKETS
            has = np.ones(both.shape, bool)
            has[:, 0] = np.concatenate([[last_text], text[:-1]]) == text
            found.append(both[has].astype(np.int16))
            counts += np.bincount(text, minlength=len(counts))
            last, last_text = own[-1:], text[-1]
        start = stop
    return np.concatenate(found) if found else np.zeros(0, np.int16), counts


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        column = texts(batch.column("text"))
        for start, stop in slices(column):
            buckets, words = _features(column.slice(start, stop - start))
            ends = np.concatenate([[0], np.cumsum(words + np.maximum(0, words - 1))])
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(buckets))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, stop - start), pa.array(words), lists], ["doc_id", "n_words", "buckets"])


def features(docs: DataFrame) -> DataFrame:
    """Of each document (doc_id, text): n_words, and ``buckets``, one for each word and each pair of neighbours.

    ASCII letters are lower-cased. Null texts and those without words have no features.
    """
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(_featured, "doc_id long, n_words long, buckets array<short>"))


def gains(documents: DataFrame, target: DataFrame) -> np.ndarray:
    """How much more common each bucket is in ``target`` than in ``documents``, both from ``features``."""
    counts = []
    for rows in (documents, target):
        found = dict(rows.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect())  # at most BUCKETS rows
        counts.append([found.get(b, 0) for b in range(BUCKETS)])
    (s_all, t_all) = map(sum, counts)
    return np.array([math.floor(UNIT * math.log((t + 1) * (s_all + BUCKETS) / ((s + 1) * (t_all + BUCKETS)))) for s, t in zip(*counts, strict=True)], np.int64)


def mean_gain(buckets: Column, gain: np.ndarray) -> Column:
    """The mean gain of each row's buckets, rounded down; 0 where it has none."""

    @F.arrow_udf("long")
    def mean(column: pa.Array) -> pa.Array:
        sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
        total = sums(gain[column.flatten().to_numpy(zero_copy_only=False)], np.concatenate([[0], np.cumsum(sizes)]))
        return pa.array(total // np.maximum(1, sizes))

    return mean(buckets)


def ranked(scored: DataFrame, share: int) -> DataFrame:
    """Add ``rank``: 1, 2, 3... for the ``share`` per cent of the eligible rows with the highest ``score``, null for all others.

    Ties go to the smaller doc_id. Scores are whole numbers within some ten thousands, so the
    rows above each are counted first. Rows are then put in order only among those of the same
    score, which noise keeps few.
    """
    counts = scored.where("eligible").groupBy("score").agg(F.count("*").alias("n"))
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("score", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("before"))
    wanted = scored.where("eligible").count() * share // 100
    place = F.col("before") + F.row_number().over(Window.partitionBy("score", "eligible").orderBy("doc_id", "weight", "n_features"))
    return scored.join(before, "score", "left").withColumn("place", place).withColumn("rank", F.when(F.col("eligible") & (F.col("place") <= wanted), F.col("place")))


def resample(docs: DataFrame, target: DataFrame, share: int = 25, least_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``share`` per cent of the documents (doc_id, text) of at least ``least_words`` words, towards ``target`` (text).

    Returns for every document doc_id, n_features, weight, score and rank, which counts from 1 and
    is null for documents that aren't drawn. The noise depends on ``seed`` and doc_id alone, so
    reruns agree. Rows with the same doc_id are ranked one by one; a null id counts as an empty one.
    """
    found = stored(features(docs))
    gain = gains(found, features(target.select(F.lit(0).alias("doc_id"), "text")))
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(key.cast("binary"), 256), 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    weight = mean_gain(F.col("buckets"), gain)
    scored = stored(found.select("doc_id", F.size("buckets").cast("long").alias("n_features"), weight.alias("weight"), (F.col("n_words") >= least_words).alias("eligible"))
                    .withColumn("score", F.col("weight") + F.floor(-UNIT * F.log(-F.log(uniform)))))
    return ranked(scored, share).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long"))
