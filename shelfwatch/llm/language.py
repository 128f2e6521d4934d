"""Language identification with error-correcting output codes.

Each language has a codeword of bits. One binary classifier for each bit, over hashed byte
n-grams, says how surely a text has that bit. The language whose codeword costs the least,
summed over bits and weighted by how well each bit's classifier learnt, is chosen. Where the
next language costs hardly more, the answer is marked as ambiguous.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.samples import fitted, labelled
from shelfwatch.llm.text import slices, sums, texts

#: Hash buckets of the n-grams.
SIZE = 1 << 12
#: About so many documents with a known language are learnt from.
SAMPLE = 4000
#: Of each language about so many are learnt from at least, or all that it has.
EACH = 100
#: An answer is ambiguous if the next language is at least this probable beside it.
AMBIGUOUS = 0.25
#: The answer for texts without a letter.
UNKNOWN = "und"


def shares(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all three-byte n-grams within the texts, in small letters, and where each text's start."""
    column = pc.utf8_lower(column)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].astype(np.uint32)
    bounds = bounds - bounds[0]
    data[data < 65] = 32  # white space, digits and most punctuation only part words
    codes = np.concatenate([(data[:-2] << 16 | data[1:-1] << 8 | data[2:]), np.zeros(min(2, len(data)), np.uint32)])
    return (codes * np.uint32(2654435761) >> np.uint32(20)).astype(np.int32), bounds


def codewords(count: int) -> np.ndarray:
    """A row of 0 and 1 for each language: every way to part a few languages, or random ones for many."""
    if count < 6:
        bits = np.array([[(way >> i) & 1 for way in range(1, 1 << max(1, count - 1))] for i in range(count)])
        return bits.reshape(count, -1)
    return np.random.default_rng(5).permuted(np.tile(np.arange(count)[:, None] % 2, 10 * int(np.ceil(np.log2(count)))), axis=0)


def fit(column: pa.Array, labels: np.ndarray, steps: int = 150) -> dict[str, np.ndarray]:
    """Languages, codewords, weights for each bit, and how much each bit counts."""
    names, of = np.unique(labels.astype(str), return_inverse=True)
    if not len(names):
        return {"names": names}
    x = np.zeros((len(column), SIZE), np.float32)
    for start, stop in slices(column):
        buckets, bounds = shares(column.slice(start, stop - start))
        for i in range(stop - start):
            own = buckets[bounds[i] : bounds[i + 1]]
            x[start + i] = np.bincount(own, minlength=SIZE) / max(1, len(own))
    codes = codewords(len(names))
    target = codes[of].astype(np.float32)
    # Each language weighs the same, however many documents it has.
    weigh = (1 / np.bincount(of)[of] / len(names))[:, None].astype(np.float32)
    scale = np.sqrt((x * x).mean(0)) + 1e-4
    x /= scale
    w, step, squares = np.zeros((SIZE, codes.shape[1]), np.float32), 0.02, 0.0
    speed = np.zeros_like(w)
    for i in range(1, steps + 1):
        g = x.T @ ((1 / (1 + np.exp(-np.clip(x @ w, -30, 30))) - target) * weigh) + 1e-5 * w
        speed, squares = 0.9 * speed + 0.1 * g, 0.99 * squares + 0.01 * g * g
        w -= step * (speed / (1 - 0.9**i)) / (np.sqrt(squares / (1 - 0.99**i)) + 1e-6)
    right = (((x @ w > 0) == target) * weigh).sum(0)
    return {"names": names, "codes": codes.astype(np.float64), "weights": (w / scale[:, None]).astype(np.float32), "trust": np.maximum(0.01, 2 * right - 1).astype(np.float64)}


def decode(column: pa.Array, model: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best language of each text, its probability, and that of the next."""
    found = [(np.zeros(0, model["names"].dtype), np.zeros(0), np.zeros(0))]
    signs = 2 * model["codes"] - 1
    for start, stop in slices(column):
        buckets, bounds = shares(column.slice(start, stop - start))
        size = np.maximum(1, np.diff(bounds))
        bits = np.stack([sums(w[buckets], bounds) / size for w in np.ascontiguousarray(model["weights"].T)], 1)
        loss = (np.logaddexp(0, -bits[:, None, :] * signs) * model["trust"]).sum(2)
        likely = np.exp(loss.min(1, keepdims=True) - loss)
        likely /= likely.sum(1, keepdims=True)
        order = np.sort(likely, axis=1)
        found.append((model["names"][likely.argmax(1)], order[:, -1], order[:, -2] if order.shape[1] > 1 else np.zeros(stop - start)))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def model(docs: DataFrame, limit: int = SAMPLE) -> dict[str, np.ndarray]:
    """Learn from documents (doc_id, text, lang) whose lang isn't null.

    About ``limit`` are used, and more of languages that would have fewer than EACH among them.
    """
    return fitted(labelled(docs, docs.select("doc_id", F.col("lang").alias("label")), limit, EACH), fit)


def predict(text: Column, model: dict[str, np.ndarray]) -> Column:
    """A struct of lang, score (0 to 1) and ambiguous for each text.

    Texts that are null or have no letter get ``und`` with score 0; so does every text if the
    model has learnt no language.
    """

    @F.arrow_udf("lang string, score double, ambiguous boolean")
    def language(column: pa.Array) -> pa.Array:
        column = texts(column)
        known = pc.match_substring_regex(column, r"\p{L}").to_numpy(zero_copy_only=False)
        if len(model["names"]):
            names, best, second = decode(column, model)
        else:
            names, best, second, known = np.full(len(column), UNKNOWN), np.zeros(len(column)), np.zeros(len(column)), known & False
        return pa.StructArray.from_arrays([
            pa.array(np.where(known, names, UNKNOWN).tolist(), pa.string()), pa.array(np.where(known, best, 0.0)),
            pa.array(known & (second >= AMBIGUOUS * best)),
        ], ["lang", "score", "ambiguous"])

    return language(text)
