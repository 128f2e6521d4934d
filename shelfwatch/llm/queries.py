"""The text operators over a folder's tables, each over all rows with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import alignment, chat, contamination, language, mixing, near_copies, near_vectors, passages, pieces, quality, resampling, token_files, toxicity
from shelfwatch.llm.components import stored
from shelfwatch.llm.samples import remainder
from shelfwatch.sources.storage import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document. One fifth of the labels is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    learnt = labels.where(remainder(F.col("doc_id"), 5) != 0).select("doc_id", F.col("quality").alias("label"))
    score = quality.score(F.col("text"), quality.model(docs, learnt))
    return (docs.select("doc_id", (remainder(F.col("doc_id"), 5) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int")))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document. One third of the documents is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = remainder(F.col("doc_id"), 3) == 1
    found = language.predict(F.col("text"), language.model(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the sentences at fault. One third of the labels is held out from learning."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    held_out = remainder(F.col("doc_id"), 3) == 1
    learnt = labels.where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    found = toxicity.predict(F.col("text"), toxicity.model(docs, learnt))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "found.sentences"))


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, written to binary files and read back from them."""
    to = fresh_folder(spark, "token-ids")
    token_files.write(_table(spark, folder, "documents"), to, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end=2)
    return token_files.read(spark, to)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SentencePiece ids, and whether they decode to its text."""
    model = pieces.Pieces.read(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    found = _table(spark, folder, "documents").select("doc_id", "text", pieces.encode_and_decode(F.col("text"), model).alias("found"))
    return found.select("doc_id", F.size("found.ids").alias("n_tokens"), "found.ids",
                        (F.col("found.text") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def first_written_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that stand in earlier ones."""
    left = passages.remove_repeated(_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("document.doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document, and the one of each class to keep."""
    return near_copies.classes(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it."""
    return contamination.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many near-duplicates every embedding has, and the group that they form."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def formatted_chats(events: DataFrame) -> DataFrame:
    """Every conversation of a log (conv_id, seq, turn, kind, role, text) as training text, with digests of what is read back from it."""
    found = chat.chats(events)
    return found.select("conv_id", chat.digests(F.col("chat"), F.col("learnt")).alias("found")).select("conv_id", "found.*")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """A mix as large as the corpus, to which the sources give words 5 to 2 to 1 in the order of their names.

    A source can give three times its words at most; the others make up for it.
    """
    docs = _table(spark, folder, "documents").select(
        "doc_id", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"), "source")
    docs = stored(docs)
    sizes = {row.source: row.size for row in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}  # a row for each source
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = mixing.shares(sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)})
    found = mixing.mix(docs.select("doc_id", "size", F.array("source").alias("sources")), targets)
    known = spark.createDataFrame([(s, sizes[s], targets[s]) for s in order], "source string, source_size long, target double")
    return (found.withColumn("source", F.col("sources")[0]).join(known.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"), "source"))


def drawn_towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The quarter of the documents that a draw towards the benchmark's words takes, with every document's weight."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual its matches are in the corpus."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    model = pieces.Pieces.read(f"{tokenizers}/piece_bpe_32k.model")
    return alignment.alignment(_table(spark, folder, "documents"), f"{tokenizers}/byte_bpe_50k.json", model)
