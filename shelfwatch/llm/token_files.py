"""Token ids in compact binary files.

A file holds the ids of successive documents. Its ids are ranked by how often they occur in
it, so that common ones have small ranks; each rank takes one to four bytes. How many is told
by two bits in a separate run of control bytes, so that a reader finds all ranks by looking up
whole control bytes in a table, without a loop over ids.

Layout, little-endian: the mark ``FRQIDS01``; four 64-bit counts (documents, distinct ids, ids,
bytes of ranks); 64-bit document ids; 64-bit numbers of ids of each document; 32-bit distinct
ids, the most frequent first; control bytes, four ranks in each, the lowest bits first; ranks.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwatch.llm.text import LOOKUP_BYTES, Lexicon, Words, portions, slices, stretches, texts, units

MARK = b"FRQIDS01"
#: A file is closed once it has so many ids: what a task holds in memory at most, but for a longer document.
FILE_IDS = 1 << 23

#: How many bytes each of a control byte's four ranks takes.
_SIZES = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def pack(docs: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    """A file's bytes."""
    seen = np.bincount(ids)
    table = np.flatnonzero(seen)
    table = table[np.argsort(-seen[table], kind="stable")]
    rank = np.zeros(len(seen), np.uint32)
    rank[table] = np.arange(len(table))
    ranks = rank[ids]
    sizes = (1 + (ranks >= 1 << 8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)).astype(np.uint8)
    codes = np.zeros(-(-len(ids) // 4) * 4, np.uint8)
    codes[: len(ids)] = sizes - 1
    control = (codes.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(1, dtype=np.uint8)
    four = ranks.astype("<u4").view(np.uint8).reshape(-1, 4)
    data = four[np.arange(4) < sizes[:, None]]
    head = np.array([len(docs), len(table), len(ids), len(data)], "<i8")
    return b"".join([MARK, *(x.tobytes() for x in (head, docs.astype("<i8"), counts.astype("<i8"), table.astype("<u4"), control, data))])


def unpack(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The document ids, their numbers of ids, and the ids, of a file's bytes."""
    if data[:8] != MARK:
        raise ValueError("not a file of token ids")
    docs, distinct, count, size = np.frombuffer(data, "<i8", 4, 8).tolist()
    at, parts = 40, []
    for kind, n in (("<i8", docs), ("<i8", docs), ("<u4", distinct), ("u1", -(-count // 4)), ("u1", size)):
        parts.append(np.frombuffer(data, kind, n, at))
        at += parts[-1].nbytes
    ids, counts, table, control, ranks = parts
    sizes = _SIZES[control].reshape(-1)[:count]
    begins = np.cumsum(sizes) - sizes
    total = np.zeros(count, np.uint32)
    for i in range(4):
        has = slice(None) if i == 0 else np.flatnonzero(sizes > i)
        total[has] |= ranks[begins[has] + i].astype(np.uint32) << np.uint32(8 * i)
    return ids, counts, table[total]


def _store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


#: White space beyond ASCII's. Texts that hold any are encoded in one piece.
_RARE_WHITE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


@cache
def byte_level(path: str, special: bool) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """An encoder of texts with a byte-level tokenizer file of the tokenizers library.

    Its split rule never joins a word with the white space after it. So each distinct word is
    encoded once, together with the white space before it, and the ids are put together. Texts
    with rare white space, where the rule looks further, are encoded whole. special: whether the
    string of a special token in a text stands for that token, as the library has it by default,
    or is ordinary text. A worker keeps the encoder and the words it knows from task to task.
    """
    import os
    import re

    import pyarrow.compute as pc

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = not special
    marks = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()] if special else []
    apart = "|".join([_RARE_WHITE, *marks])
    spaced = np.array([(tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(tokenizer.get_vocab_size())])

    def plainly(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in tokenizer.encode_batch_fast(strings, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)

    def encode(words: Words) -> tuple[np.ndarray, np.ndarray]:
        sizes = words.ends - words.starts
        # Words after one space can be encoded in a row: each starts with the next id that has a space.
        second = words.data[np.minimum(words.starts + 1, words.ends - 1)]
        easy = (words.data[words.starts] == 32) & (sizes > 1) & ~words.gap[np.minimum(words.starts + 1, words.ends - 1)] & (second != 32)
        counts, parts = np.zeros(len(sizes), np.int64), []
        rows, others = np.flatnonzero(easy), np.flatnonzero(~easy)
        if len(rows):
            joined = words.data[stretches(words.starts[rows], sizes[rows])].tobytes().decode()
            ids, _ = plainly([joined])
            begins = np.flatnonzero(spaced[ids])
            counts[rows] = np.diff(np.append(begins, len(ids)))
            parts.append((rows, ids))
        if len(others):
            raw = words.data.tobytes()
            ids, counts[others] = plainly([raw[a:b].decode() for a, b in zip(words.starts[others].tolist(), words.ends[others].tolist(), strict=True)])
            parts.append((others, ids))
        out, at = np.zeros(counts.sum(), np.uint32), np.cumsum(counts) - counts
        for rows, ids in parts:
            out[stretches(at[rows], counts[rows])] = ids
        return out, counts

    lexicon = Lexicon(encode)

    def some(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        rare = pc.match_substring_regex(column, apart).to_numpy(zero_copy_only=False)
        parts = units(Words.of(column))
        ids, sizes = lexicon.lookup(parts)
        bounds = np.concatenate([[0], np.cumsum(sizes)])[parts.first]
        if not rare.any():
            return ids, np.diff(bounds)
        split = np.split(ids, bounds[1:-1])
        for i in np.flatnonzero(rare):
            split[i] = plainly([column[int(i)].as_py()])[0]
        return np.concatenate(split), np.array([len(x) for x in split])

    def ids_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [some(part) for part in portions(column)]
        return found[0] if len(found) == 1 else (np.concatenate([ids for ids, _ in found]), sum(counts for _, counts in found))

    return ids_of


def write(docs: DataFrame, folder: str, tokenizer: str, end: int, special: bool = True) -> DataFrame:
    """Encode ``docs`` (doc_id, text) into files under ``folder``, in ascending order of doc_id.

    tokenizer: the path of a byte-level tokenizer file, which every machine has. end: the id
    that is appended to each document. special: whether strings of special tokens in texts stand
    for those tokens; without it they are ordinary text. A null text is an empty one. Rows with
    the same doc_id come in the order of their texts. Returns one row for each file: path,
    first_doc, n_docs and n_ids. It is stored in ``folder`` too and alone says which files count,
    as a task that is run again leaves files of its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, (store, root) = byte_level(tokenizer, special), _store(folder)
        store.create_dir(root)
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            ids, counts, values = (np.concatenate(x) for x in zip(*held, strict=True))
            held.clear()
            name = f"{uuid.uuid4().hex}.ids"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(pack(ids, counts, values))
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "first_doc": [int(ids[0])], "n_docs": [len(ids)], "n_ids": [len(values)]})

        for batch in batches:
            column, ids = texts(batch.column("text")), batch.column("doc_id").to_numpy(zero_copy_only=False)
            for start, stop in slices(column, LOOKUP_BYTES):
                values, counts = encode(column.slice(start, stop - start))
                ends = np.cumsum(counts)
                held.append((ids[start:stop], counts + 1, np.insert(values, ends, end)))
                if sum(len(x[2]) for x in held) >= FILE_IDS:
                    yield close()
        if held:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = rows.mapInArrow(run, "path string, first_doc long, n_docs long, n_ids long")
    files.write.parquet(f"{folder}/files.parquet")
    return docs.sparkSession.read.parquet(f"{folder}/files.parquet")


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder that ``write`` filled: doc_id, start, n_tokens and ids_crc32.

    start: how many ids all documents before it have. n_tokens: its ids, with the end id.
    ids_crc32: the checksum of its ids as little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                store, name = _store(path)
                with store.open_input_file(name) as file:
                    docs, counts, ids = unpack(file.read())
                ends = np.cumsum(counts)
                raw = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict({"doc_id": docs, "start": start + ends - counts, "n_tokens": counts, "ids_crc32": pa.array(sums, pa.int64())})

    # A row for each file: few, whatever they hold.
    order = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    files = spark.read.parquet(f"{folder}/files.parquet").withColumn("start", F.coalesce(F.sum("n_ids").over(order), F.lit(0)))
    return (files.select("path", "start").repartition(spark.sparkContext.defaultParallelism * 4, "path")
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"))
