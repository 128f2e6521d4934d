"""Bounded samples of labelled documents, and models that are fitted to them in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, parts: int) -> Column:
    """crc32 of the id as text, modulo ``parts``: which fold a document is in. 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts, F.lit(0))


def labelled(docs: DataFrame, labels: DataFrame, limit: int, each: int = 0) -> DataFrame:
    """The texts (``text``) of about ``limit`` labelled documents, with their ``label``.

    labels has the columns doc_id and label, and at most some rows for each document. Rows are
    chosen by a hash of their id, so that the same ones are taken each time. Where there are
    no more than ``limit``, all are taken. Of each label about ``each`` are taken at least, or
    all if it has no more, so that rare labels are in the sample of a large table too.
    """
    labels = labels.where("label is not null and doc_id is not null")
    share = F.lit(limit / max(1, labels.count()))
    if each:
        # One row for each label; the model holds as many.
        labels = labels.join(F.broadcast(labels.groupBy("label").agg(F.count("*").alias("n"))), "label")
        share = F.greatest(share, each / F.col("n"))
    chosen = labels.where((F.xxhash64("doc_id", F.lit("sample")) % 1_000_000 + 1_000_000) % 1_000_000 < share * 1_000_000)
    # At most about `limit` rows, and `each` for each label, of an id and a label.
    return docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").select("text", "label")


def fitted(sample: DataFrame, fit: Callable[[pa.Array, np.ndarray], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """The arrays that ``fit`` makes of a bounded sample's texts and labels, in one task.

    Rows are put in order first: the model doesn't depend on how the table is divided.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from shelfwatch.llm.text import texts

        rows = list(batches)
        table = pa.Table.from_batches(rows, rows[0].schema if rows else pa.schema([("text", pa.string()), ("label", pa.string())]))
        model = fit(texts(table["text"]), table["label"].to_numpy())
        yield pa.RecordBatch.from_pydict({
            "name": list(model), "kind": [a.dtype.str for a in model.values()],
            "shape": [list(a.shape) for a in model.values()], "data": [a.tobytes() for a in model.values()],
        })

    rows = (sample.select("text", F.col("label").cast("string")).repartition(1).sortWithinPartitions("label", F.xxhash64("text"))
            .mapInArrow(run, "name string, kind string, shape array<long>, data binary").collect())
    if not rows:  # an empty sample reaches no task
        return fit(pa.array([], pa.large_string()), np.array([], str))
    return {r["name"]: np.frombuffer(r["data"], r["kind"]).reshape(r["shape"]) for r in rows}
