"""Prepare a document corpus for training: drop poor texts, texts without a language and near copies, then pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before kept and
``sf_dir`` holds the corpus tables.  ``run`` writes each stage's result as Parquet and reads it
back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.llm import languages, near_texts, packing, quality
from filingspark.llm.pieces import small_batches
from filingspark.llm.queries import END_ID, GOOD_SCORE, SEQUENCE_TOKENS, table
from filingspark.llm.tokens import tokenizer_file
from filingspark.operators.joins import small_side
from filingspark.session import work_dir

# A text whose words spread over the languages more evenly than this has none of them.
CLEAR_SHARE = 0.35
# Ids up to this number may be broadcast to drop documents; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, fitted on the labelled ones, rejects."""
    labels = table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return docs.where(quality.quality_scorer(docs, labels)("text") >= GOOD_SCORE)


def keep_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language stands out."""
    found = languages.language_scorer(docs, docs.select("doc_id", F.col("lang").alias("label")))("text")
    # A text without letters has a share of 0.
    return docs.where(found["score"] >= CLEAR_SHARE)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    path = work_dir(spark, "near_copies")
    near_texts.near_text_components(docs).write.parquet(path)
    copies = spark.read.parquet(path).where("NOT kept").select("doc_id")
    return docs.join(small_side(copies, BROADCAST_IDS), "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the token ids of all documents that are left in training sequences."""
    path = work_dir(spark, "sequences")
    with small_batches(spark):
        packing.token_pieces(docs, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS).write.parquet(path)
    return packing.pack(spark.read.parquet(path), ["doc_id", "piece", "ids_crc32"], SEQUENCE_TOKENS)


STAGES = [("quality", keep_good), ("language", keep_language), ("near_copies", keep_one_of_each), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the placed pieces."""
    docs, folder = table(spark, sf_dir, "documents"), work_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
