"""Exact copies of texts by a Bloom filter in two passes.

The first pass sets a few bits for every text and notes which bits were set more than once.  In the
second, a text whose bits were all set more than once may have a copy; only such texts are grouped
by their digests.  All others are known to be unique and stay where they are.

The filter is a table of 64-bit words.  All bits of a text lie in one word, so a text meets its part
of the filter in one lookup, and words without a repeated bit aren't stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark.operators.joins import BROADCAST_ROW_LIMIT, small_side
from filingspark.session import work_dir

TEXTS_PER_WORD = 4
BITS = 3
# Words of the filter up to this number may be broadcast; more are joined by a shuffle of the digests.
BROADCAST_WORDS = 1_000_000
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of a text in which every run of white space is one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def _bits(digest: str) -> list[Column]:
    drawn = F.xxhash64(F.lit("bits"), digest)
    return [F.shiftrightunsigned(drawn, 6 * i).bitwiseAND(F.lit(63)).cast("int") for i in range(BITS)]


def repeated_bits(digests: DataFrame, words: int) -> DataFrame:
    """(word, bits): the bits of the filter that more than one row of ``digests`` (digest) sets.

    ``digests`` has its ``word``.  Only bit numbers are shuffled, after adding them up within each task.
    """
    hits = digests.select("word", F.explode(F.array_distinct(F.array(*_bits("digest")))).alias("bit"))
    again = hits.groupBy("word", "bit").agg(F.count("*").alias("n")).where("n > 1")
    return again.groupBy("word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))


def exact_copies(documents: DataFrame) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``documents`` (doc_id, text).

    Texts are equal if they are so with every run of ASCII white space as one space; a null text
    counts as empty.  ``keep_id`` is the smallest doc_id with that text and ``kept`` marks its row.
    Rows that share both doc_id and text are marked alike, and each counts in ``group_size``.  A
    null doc_id stays only if its text has no other.  Other columns of ``documents`` are ignored.
    """
    spark, folder = documents.sparkSession, work_dir(documents.sparkSession, "exact_copies")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    digests = stored(documents.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    rows = digests.count()
    words = 1 + rows // TEXTS_PER_WORD
    digests = digests.withColumn("word", F.pmod(F.xxhash64("digest"), F.lit(words)))
    filter_words = small_side(stored(repeated_bits(digests, words), "filter"), BROADCAST_WORDS)
    own = F.lit(0).cast("long")
    for bit in _bits("digest"):
        own = own.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
    met = digests.join(filter_words, "word", "left").select(
        "doc_id", "digest", (F.coalesce("bits", F.lit(0)).bitwiseAND(own) == own).alias("maybe"))
    maybe = stored(met.where("maybe").select("doc_id", "digest"), "maybe_repeated")
    groups = stored(maybe.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    # No more groups than the limit can have such a share of all rows, so these may always be broadcast.
    large = F.col("group_size") * BROADCAST_ROW_LIMIT > rows
    hot = F.broadcast(groups.where(large))
    found = maybe.join(hot, "digest").unionByName(
        maybe.join(hot.select("digest"), "digest", "left_anti").join(groups.where(~large), "digest"))
    alone = met.where("NOT maybe").select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return alone.unionByName(found).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))
