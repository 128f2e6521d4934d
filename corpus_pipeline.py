"""From raw documents to token ids for training, in stages that each write and reread a table.

Documents of low quality go, then all but one of each class of near copies, then passages that
stand in earlier documents, then documents that hold benchmark items. What is left is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm import contamination, near_copies, passages, pieces, quality
from shelfwatch.sources.storage import fresh_folder


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject, taught by the folder's labels."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return docs.where(quality.score(F.col("text"), quality.model(docs, labels)) >= quality.THRESHOLD)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near copies."""
    return docs.join(near_copies.classes(docs).where("not kept").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def first_written(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand in earlier ones. Those of which nothing is left go."""
    left = passages.remove_repeated(docs, layout=True).where("n_words = 0 or n_removed < n_words")
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("document.n_chars"))} if "n_chars" in docs.columns else {"text": F.col("text")}
    return left.select(*(changed.get(c, F.col("document").getField(c)).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return contamination.clean(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its text."""
    model = pieces.Pieces.read(f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model")
    found = docs.select("doc_id", "lang", "source", "text", pieces.encode_and_decode(F.col("text"), model).alias("found"))
    return found.select("doc_id", "lang", "source", "found.ids", F.size("found.ids").alias("n_tokens"),
                        (F.col("found.text") == F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality", good_quality),
    ("near copies", one_of_each),
    ("repeated passages", first_written),
    ("benchmark items", without_benchmarks),
    ("token ids", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
