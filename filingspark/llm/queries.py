"""Queries over a folder of corpus tables; each takes ``(spark, root)`` and returns one row per item."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingspark.llm import (byte_bpe, exact_copies, languages, near_texts, near_vectors, packing, quality, sharding, token_counts,
                             token_store, top_products)
from filingspark.llm.tokens import tokenizer_file
from filingspark.session import work_dir

END_ID = 2
SEQUENCE_TOKENS = 1024
SHARDS = 40
GOOD_SCORE = 0.3


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids as ORC, read them back, and give each document's place and checksum."""
    path = work_dir(spark, "token_files")
    token_store.write_token_store(table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), END_ID)

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, ids = batch.column(3).offsets.to_pylist(), batch.column(3).values.to_numpy()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array([zlib.crc32(ids[a:b]) for a, b in zip(at, at[1:])], pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_store.read_token_store(spark, path).mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents to forty shards of near equal bytes, in the order of their ids."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"))
    # Sharding passes over its rows several times; stored, the texts are read only once.
    path = work_dir(spark, "shards")
    rows.write.parquet(path)
    dealt = sharding.shard_by_size(spark.read.parquet(path), "doc_id", "doc_id", "size", SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to byte-level BPE ids, decode them, and give the digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    return byte_bpe.round_trip_digests(byte_bpe.encode_documents(table(spark, root, "documents"), ranks), ranks)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack the token ids of all documents into as few sequences of 1024 tokens as best fit finds."""
    path = work_dir(spark, "packed_sequences")
    packing.token_pieces(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_TOKENS).write.parquet(path)
    placed = packing.pack(spark.read.parquet(path), ["doc_id", "piece", "ids_crc32"], SEQUENCE_TOKENS)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count every document's tokens under a unigram vocabulary."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def text_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose five-word shingles are at least 75 % the same."""
    return near_texts.near_text_components(table(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents whose texts are the same but for white space."""
    return exact_copies.exact_copies(table(spark, root, "documents"))


def vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all embeddings of equal label whose cosine is at least 0.93."""
    return near_vectors.near_vector_components(table(spark, root, "embeddings"), 0.93)


def largest_products(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest inner product."""
    return top_products.top_products(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, 5, 256)


def _held_out(folds: int, fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predict every document's language from its words, having learnt from two thirds of the documents."""
    documents = table(spark, root, "documents")
    known = documents.where(~_held_out(3, 1)).select("doc_id", F.col("lang").alias("label"))
    return languages.languages(documents, known).select("doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score every document's quality, having learnt from four fifths of the labels."""
    known = table(spark, root, "labels").where(~_held_out(5, 0)).select("doc_id", F.col("quality").alias("label"))
    scored = quality.quality_scores(table(spark, root, "documents"), known)
    return scored.select("doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
