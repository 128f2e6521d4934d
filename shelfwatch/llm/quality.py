"""Quality classifier: logistic regression over hashed word n-grams.

It is trained with follow-the-regularised-leader updates, one document after the other, and
scores a document by the sparse dot product of its n-gram shares with the weights. N-grams are
taken of the words and of their forms: how a word begins and ends (capitals, small letters,
digits, which punctuation) and whether it repeats the word before. Forms let the model judge
words that it never saw.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.samples import fitted, labelled
from shelfwatch.llm.text import Words, mixed, slices, sums, texts, whole, windows

#: Hash buckets.
SIZE = 1 << 18
#: About so many labelled documents are learnt from.
SAMPLE = 6000
#: Documents that score less are rejected.
THRESHOLD = 0.3

#: Small letters and other scripts are 1, capitals 2, digits 3; punctuation stands for itself.
_CLASS = np.array([b if b < 128 and not chr(b).isalnum() else 3 if chr(b).isdigit() and b < 128 else 2 if chr(b).isupper() and b < 128 else 1 for b in range(256)], dtype=np.uint64)


def ngrams(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of the words' n-grams, and where those of each text start, for each kind of n-gram."""
    hashes = words.hashes()
    same = np.zeros(len(words), np.uint64)
    same[1:] = hashes[1:] == hashes[:-1]
    letters = [_CLASS[words.data[at]] for at in (words.starts, np.minimum(words.starts + 1, words.ends - 1), np.maximum(words.ends - 2, words.starts), words.ends - 1)]
    forms = mixed(same + sum(x << np.uint64(8 * i + 8) for i, x in enumerate(letters)))
    found = []
    for kind, values in enumerate((hashes, forms)):
        for size in (1, 2):
            grams, inside = windows(values, size), whole(words.first, size)
            kept = np.concatenate([[0], np.cumsum(inside)])
            found.append((((grams[inside] + np.uint64(kind)) % np.uint64(SIZE)).astype(np.int32), kept[np.minimum(words.first, len(inside))]))
    return found


def fit(column: pa.Array, labels: np.ndarray, epochs: int = 3, alpha: float = 0.3, beta: float = 0.1, l1: float = 0.02, l2: float = 0.01) -> dict[str, np.ndarray]:
    """Weights by follow-the-regularised-leader; the last one is the bias."""
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for start, stop in slices(column):
        kinds = ngrams(Words.of(column.slice(start, stop - start)))
        for i in range(stop - start):
            parts = [(b[f[i] : f[i + 1]], max(1, f[i + 1] - f[i])) for b, f in kinds]
            buckets, at = np.unique(np.concatenate([b for b, _ in parts]), return_inverse=True)
            shares = np.bincount(at, np.concatenate([np.full(len(b), 1 / n) for b, n in parts]), len(buckets))
            rows.append((np.append(buckets, SIZE), np.append(shares, 1.0)))
    good = labels.astype(np.float64)
    z, n = np.zeros(SIZE + 1), np.zeros(SIZE + 1)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(1)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = weights(z[at], n[at])
            g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - good[i]) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return {"weights": weights(z, n).astype(np.float32)}


def scores(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The probability of label 1 for each text."""
    out = [np.zeros(0)]
    for start, stop in slices(column):
        total = np.full(stop - start, float(weights[-1]))
        for buckets, first in ngrams(Words.of(column.slice(start, stop - start))):
            total += sums(weights[buckets], first) / np.maximum(1, np.diff(first))
        out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
    return np.concatenate(out)


def model(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE) -> dict[str, np.ndarray]:
    """Learn from the texts of ``docs`` and labels 0 or 1 (columns doc_id and label).

    About ``limit`` labelled documents are used. Without any, every score is 0.5.
    """
    return fitted(labelled(docs, labels, limit), fit)


def score(text: Column, model: dict[str, np.ndarray]) -> Column:
    """How likely a text is of label 1, from 0 to 1. Empty and null texts get the score of no words."""
    weights = model["weights"]

    @F.arrow_udf("double")
    def quality(column: pa.Array) -> pa.Array:
        return pa.array(scores(texts(column), weights))

    return quality(text)
