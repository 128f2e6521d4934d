"""Near-duplicate embeddings, searched with hierarchical navigable small-world graphs.

The vectors of a label are dealt into shards, and each shard gets a graph: every vector is tied
to the nearest ones of those that came before it. The first vectors are the upper layers, with
ties that reach far. A search goes down the layers and on the last one follows the ties of the
best vectors found so far, and of all that are near enough. Every shard's vectors are looked up
in every shard of the label. In each search some vectors are compared with all others; while
the graph has missed links of theirs, the beam is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.components import components, stored, tied
from shelfwatch.llm.text import stretches

#: The least cosine of a link.
COSINE = 0.98
#: Vectors in a shard, about; ties of a vector when it is added; vectors in the beam at first.
SHARD, TIES, BEAM = 2048, 12, 32
#: Vectors of each search that are compared with the whole shard, and the share of their links to find.
AUDITED, RECALL = 64, 0.999
#: Vectors that are looked up at once.
_BATCH = 512


def graph(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each vector's ties start, and the tied vectors, both ways. Vectors are added in their order."""
    pairs = []
    for start in range(0, len(vectors), _BATCH):
        rows = np.arange(start, min(start + _BATCH, len(vectors)))
        near = vectors[rows] @ vectors[: rows[-1] + 1].T
        near[np.arange(near.shape[1]) >= rows[:, None]] = -np.inf
        ties = min(TIES, near.shape[1])
        best = np.argpartition(-near, ties - 1, axis=1)[:, :ties]
        row, column = np.nonzero(np.take_along_axis(near, best, 1) > -np.inf)
        pairs.append(np.stack([rows[row], best[row, column]]))
    one, other = np.concatenate(pairs, 1)
    one, other = np.concatenate([one, other]), np.concatenate([other, one])
    order = np.argsort(one, kind="stable")
    return np.searchsorted(one[order], np.arange(len(vectors) + 1)), other[order]


def search(sought: np.ndarray, vectors: np.ndarray, first: np.ndarray, ties: np.ndarray, beam: int) -> np.ndarray:
    """The cosine of each sought vector with each one that the search came by; -2 for others."""
    found = np.full((len(sought), len(vectors)), -2.0)
    found[:, 0] = sought @ vectors[0]
    for share in (256, 16, 1):
        layer, width = -(-len(vectors) // share), beam if share == 1 else 4
        followed = np.zeros((len(sought), layer), bool)
        while True:
            here = found[:, :layer]
            least = -np.partition(-here, min(width, layer) - 1, axis=1)[:, min(width, layer) - 1]
            go = (here > -2) & ~followed & ((here >= least[:, None]) | ((here >= COSINE) & (share == 1)))
            row, node = np.nonzero(go)
            if not len(row):
                break
            followed |= go
            counts = first[node + 1] - first[node]
            to = ties[stretches(first[node], counts)]
            new = np.zeros(here.shape, bool)
            inside = to < layer
            new[np.repeat(row, counts)[inside], to[inside]] = True
            row, node = np.nonzero(new & (here == -2))
            for start in range(0, len(row), 1 << 16):
                r, n = row[start : start + (1 << 16)], node[start : start + (1 << 16)]
                found[r, n] = np.einsum("ij,ij->i", sought[r], vectors[n])
    return found


def linked(sought: np.ndarray, vectors: np.ndarray, first: np.ndarray, ties: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (sought vector, vector) whose cosine is at least COSINE, as far as an audited search finds them."""
    sample = np.unique(np.linspace(0, len(sought) - 1, AUDITED).astype(int))
    real = sought[sample] @ vectors.T >= COSINE
    beam = BEAM
    while beam < len(vectors):
        if (search(sought[sample], vectors, first, ties, beam) >= COSINE)[real].sum() >= RECALL * real.sum():
            break
        beam *= 2
    pairs = [np.nonzero(search(sought[i : i + _BATCH], vectors, first, ties, beam) >= COSINE) for i in range(0, len(sought), _BATCH)]
    return np.concatenate([row + i * _BATCH for i, (row, _) in enumerate(pairs)]), np.concatenate([node for _, node in pairs])


def _indexed(table: pa.Table) -> pa.Table:
    """One row for a shard: its vectors, at length 1 and in a random order, and their graph."""
    table = table.sort_by("id")
    table = table.take(pa.array(np.random.default_rng(7).permutation(len(table))))
    vectors = np.stack(table["embedding"].to_numpy()).astype(np.float64)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    first, ties = graph(vectors)
    return pa.table({
        **{c: [table[c][0].as_py()] for c in ("label", "size", "shard")}, "ids": [table["id"].to_numpy().tobytes()], "copies": [table["copies"].to_numpy().tobytes()],
        "vectors": [vectors.tobytes()], "first": [first.astype(np.int64).tobytes()], "ties": [ties.astype(np.int64).tobytes()],
    }).cast(pa.schema([("label", pa.int64()), ("size", pa.int32()), ("shard", pa.int64()), *((c, pa.binary()) for c in ("ids", "copies", "vectors", "first", "ties"))]))


def _met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the vectors of one shard in another, for each row."""
    for batch in batches:
        for i in range(len(batch)):
            row = {c: batch.column(c)[i] for c in batch.schema.names}
            size = row["size"].as_py()
            read = lambda c, kind=np.int64: np.frombuffer(row[c].as_buffer(), kind)
            ids, copies, vectors = read("ids"), read("copies"), read("vectors", np.float64).reshape(-1, size)
            own = row["shard"].as_py() == row["other_shard"].as_py()
            one, other = linked(read("other_vectors", np.float64).reshape(-1, size), vectors, read("first"), read("ties"))
            if own:
                # Either of two vectors may have found the other.
                pairs = np.unique(np.concatenate([one * len(ids) + other, other * len(ids) + one]))
                one, other = np.divmod(pairs, len(ids))
                one, other = one[one != other], other[one != other]
                every, counts = ids, np.bincount(one, copies[other], len(ids))
                lowest = tied(one, other, ids)
            else:
                every = np.concatenate([read("other_ids"), ids])
                shift = len(every) - len(ids)
                counts = np.concatenate([np.bincount(one, copies[other], shift), np.bincount(other, read("other_copies")[one], len(ids))])
                lowest = tied(one, other + shift, every)
            some = counts > 0
            yield pa.RecordBatch.from_pydict({"id": every[some], "links": counts[some].astype(np.int64), "tied": lowest[some]})


def near_vectors(embeddings: DataFrame) -> DataFrame:
    """Links between vectors (vec_id, embedding, label) of the same label with a cosine of at least COSINE.

    Returns a row for each vector: vec_id, n_links (other vectors that it is linked with),
    component_id (the smallest vec_id that links lead to) and kept (whether it is that one).
    Vectors without a label, of length 0, or that are null or hold a null or infinite number
    or none, have no links. Vectors with different numbers of entries aren't linked.
    """
    sound = (F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    rows = stored(embeddings.select("vec_id", F.col("label").cast("long").alias("label"), "embedding", F.coalesce(sound, F.lit(False)).alias("sound"))
                  .withColumn("same", F.when(F.col("sound"), F.struct("label", F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding")))))
    # Equal vectors are one, with so many copies.
    distinct = (rows.where("sound").groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
                .select("same.label", F.size("embedding").alias("size"), "id", "copies", "embedding"))
    shards = distinct.groupBy("label", "size").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    dealt = distinct.join(shards, ["label", "size"]).withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards"))).drop("shards")
    indexed = stored(dealt.groupBy("label", "size", "shard").applyInArrow(
        _indexed, "label long, size int, shard long, ids binary, copies binary, vectors binary, first binary, ties binary"))
    others = indexed.select("label", "size", *(F.col(c).alias(f"other_{c}") for c in ("shard", "ids", "copies", "vectors")))
    pairs = indexed.join(others, ["label", "size"]).where("other_shard <= shard").repartition("label", "size", "shard", "other_shard")
    met = stored(pairs.mapInArrow(_met, "id long, links long, tied long"))
    group = components(met.select(F.col("id").alias("a"), F.col("tied").alias("b")))
    counted = met.groupBy("id").agg(F.sum("links").alias("links"))
    found = (rows.where("sound").groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
             .join(counted, "id", "left").join(group, "id", "left")
             .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (rows.select("vec_id", "same").join(found, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
