"""Toxicity by multiple-instance learning.

Only whole documents are labelled. Every sentence has a probability of its own from the words
in it and how they begin; a document is toxic unless all of its sentences are harmless
(noisy-or). Training through that rule finds which sentences gave a document its label, so the
model can point at them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.samples import fitted, labelled
from shelfwatch.llm.text import PUNCTUATION, Words, slices, sums, texts

#: Hash buckets of words and of their first bytes.
SIZE = 1 << 20
#: A word counts as a whole and by its first so many bytes, so that inflected forms are known.
PREFIXES = (4, 5, 6, None)
#: About so many labelled documents are learnt from.
SAMPLE = 12000
#: Documents and sentences that score at least this are toxic.
THRESHOLD = 0.7

_ENDS = np.isin(np.arange(256), list(b".!?\n"))


def sentences(words: Words) -> np.ndarray:
    """The first word of each sentence, and the number of words. A sentence lies within one text."""
    stops = np.concatenate([[0], np.cumsum(_ENDS[words.data])])[words.starts]
    new = np.ones(len(words) + 1, bool)
    new[1:-1] = stops[1:] != stops[:-1]
    new[words.first] = True
    return np.flatnonzero(new)


def features(words: Words) -> np.ndarray:
    """Buckets of every word: a column for each of PREFIXES."""
    return np.stack([((words.hashes(longest=n) + np.uint64(i)) % np.uint64(SIZE)).astype(np.int32) for i, n in enumerate(PREFIXES)], 1)


def fit(column: pa.Array, labels: np.ndarray, steps: int = 200, least: int = 4, lift: float = 3.0) -> dict[str, np.ndarray]:
    """Weights of the buckets, and the bias of a sentence.

    Only buckets that occur in at least ``least`` toxic documents, and there ``lift`` times as
    often as elsewhere, can have a weight: others don't tell documents apart.
    """
    toxic = labels.astype(np.float64) > 0
    seen = np.zeros((2, SIZE))
    parts = []
    for start, stop in slices(column):
        words = Words.of(column.slice(start, stop - start), PUNCTUATION)
        buckets, opens = features(words), sentences(words)
        for i in range(stop - start):
            seen[int(toxic[start + i])][np.unique(buckets[words.first[i] : words.first[i + 1]])] += 1
        parts.append((buckets, opens, start + words.text))
    counts = np.maximum(1, [(~toxic).sum(), toxic.sum()])
    useful = (seen[1] >= least) & (seen[1] / counts[1] > lift * (seen[0] + 0.5) / counts[0])
    # What is left of every sentence: a row for each sentence and useful bucket in it.
    at, sentence, document, total = [], [], [], 0
    for buckets, opens, text in parts:
        number = np.searchsorted(opens, np.arange(len(buckets)), "right") - 1
        word, kind = np.nonzero(useful[buckets])
        at.append(buckets[word, kind])
        sentence.append(number[word] + total)
        document.append(text[opens[:-1]])
        total += len(opens) - 1
    at, sentence, document = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64) for x in (at, sentence, document))
    names, at = np.unique(at, return_inverse=True)
    w, bias = np.zeros(len(names)), -6.0
    squares, square = np.full(len(names), 1e-8), 1e-8
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(sentence, w[at], total), -30, 30)))
        none = np.bincount(document, np.log1p(-np.minimum(p, 1 - 1e-12)), len(column))
        some = np.maximum(-np.expm1(none), 1e-12)
        # The slope of the log-likelihood in each sentence's logit.
        slope = p * np.where(toxic, np.exp(none) / some, -1.0)[document]
        g = np.bincount(at, slope[sentence], len(names)) - 0.01 * w
        squares += g * g
        w += 0.5 * g / np.sqrt(squares)
        step = slope.sum()
        square += step * step
        bias += 0.5 * step / np.sqrt(square)
    weights = np.zeros(SIZE, np.float32)
    weights[names] = w
    return {"weights": weights, "bias": np.array([bias])}


def sentence_scores(words: Words, model: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each sentence, as ``sentences`` has it, and the sentences' probabilities."""
    opens, total = sentences(words), np.zeros(len(words), np.float32)
    for i, n in enumerate(PREFIXES):
        total += model["weights"][((words.hashes(longest=n) + np.uint64(i)) % np.uint64(SIZE)).astype(np.int32)]
    return opens, 1 / (1 + np.exp(-np.clip(model["bias"][0] + sums(total.astype(np.float64), opens), -30, 30)))


def model(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> dict[str, np.ndarray]:
    """Learn from the texts of ``docs`` and labels 0 or 1 (columns doc_id and label).

    About ``limit`` labelled documents are used. Without toxic ones, nothing scores high.
    """
    return fitted(labelled(docs, labels, limit), fit)


def predict(text: Column, model: dict[str, np.ndarray]) -> Column:
    """A struct of score (0 to 1) and the offending sentences, for each text.

    Each of the ``sentences`` has start and length in bytes of UTF-8, and its score; those of
    at least THRESHOLD are given. Null and empty texts score 0.
    """

    @F.arrow_udf("score double, sentences array<struct<start long, length long, score double>>")
    def toxicity(column: pa.Array) -> pa.Array:
        column, out = texts(column), []
        for start, stop in slices(column):
            words = Words.of(column.slice(start, stop - start), PUNCTUATION)
            opens, p = sentence_scores(words, model)
            text = words.text[opens[:-1]]
            score = -np.expm1(np.bincount(text, np.log1p(-np.minimum(p, 1 - 1e-12)), stop - start))
            bad = np.flatnonzero(p >= THRESHOLD)
            begins = words.starts[opens[:-1][bad]]
            ends = words.ends[opens[1:][bad] - 1]
            spans = pa.StructArray.from_arrays([pa.array(begins - words.bounds[text[bad]]), pa.array(ends - begins), pa.array(p[bad])], ["start", "length", "score"])
            first = np.searchsorted(text[bad], np.arange(stop - start + 1)).astype(np.int32)
            out.append(pa.StructArray.from_arrays([pa.array(np.abs(score)), pa.ListArray.from_arrays(pa.array(first), spans)], ["score", "sentences"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("score", pa.float64())])))]))

    return toxicity(text)
