"""Near-duplicate texts by an inverted join over the coordinates of MinHash signatures.

A text's set is its distinct word shingles.  Two signatures agree in a coordinate with a chance
equal to the sets' similarity, so similar texts agree in many coordinates.  Texts are posted under
their (coordinate, value) pairs, the rarest first: texts that agree in ``MATCHES`` coordinates
must meet within the rarest ``COORDINATES - MATCHES + 1`` values that each has, so its most common values
are skipped and only looked up when the agreements of a pair are counted.  Pairs with enough
agreements are confirmed on their full sets.

Many unlinked pairs in a group of near copies are almost similar enough and agree as often as linked
ones.  A bitmap in which every shingle flips one bit tells them apart: two bitmaps differ in no more
bits than there are shingles in one set only, so pairs that differ in too many cannot be linked.

Equal sets are handled as one.  In a group of near copies most pairs say nothing new, so every text
is first compared with the most similar of a few pivots that stand for the lists it is in.  Afterwards only
pairs that are still in different components are formed, each at the first value they share, and
all of those are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark.llm.links import components
from filingspark.llm.pieces import LOWER, mixed, piece_hashes, small_batches, text_buffer, text_slices
from filingspark.operators.joins import small_side
from filingspark.session import work_dir

COORDINATES = 128
# Texts of similarity 0.75 agree in 96 coordinates on average; 99.98 % of them in at least 78.
MATCHES = 78
SHINGLE_WORDS = 5
PARITY_BITS = 512
PIVOT_ROUNDS = 3
PIVOTS = 8
# Bytes of text whose sets are made at once.
SLICE_BYTES = 1 << 20
# Ids up to this number may be broadcast to pick texts; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

_rng = np.random.default_rng(5_75)
_FACTORS = _rng.integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDER = _rng.integers(1, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in lower-cased A-Z, split at ASCII white space, and the offsets of each text's words."""
    data = LOWER[data]
    blank = _BLANK[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    inner = offsets[:-1][np.diff(offsets) > 0]
    begins[inner] = ~blank[inner]
    starts = np.flatnonzero(begins)
    return piece_hashes(data, starts, _BLANK), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``words`` words has its whole sequence as one shingle, one without words
    has none.
    """
    hashes, at = word_hashes(data, offsets)
    n = np.diff(at)
    end, first, place = np.repeat(at[1:], n), np.repeat(at[:-1], n), np.arange(len(hashes))
    padded = np.concatenate((hashes, np.zeros(words, np.uint64)))
    total = np.zeros(len(hashes), np.uint64)
    with np.errstate(over="ignore"):
        for j in range(words):
            total += np.where(place + j < end, padded[j:j + len(hashes)] * _ORDER[j % 64] + np.uint64(j), np.uint64(0))
    total = mixed(total)
    whole = (place + words <= end) | (place == first)
    return [np.unique(total[a:b][whole[a:b]]) for a, b in zip(at.tolist(), at[1:].tolist())]


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least hash of the set under each of ``COORDINATES`` orders."""
    least = np.full(COORDINATES, np.uint64(0xFFFFFFFFFFFFFFFF))
    with np.errstate(over="ignore"):
        for i in range(0, len(shingles), 2048):
            np.minimum(least, (shingles[i:i + 2048, None] * _FACTORS).min(axis=0), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def parity(shingles: np.ndarray) -> np.ndarray:
    """Bitmap of ``PARITY_BITS`` bits, each set if an odd number of shingles falls on it."""
    counts = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", SLICE_BYTES):
        sets = shingle_sets(*text_buffer(batch.column(1)))
        with np.errstate(over="ignore"):
            prints = np.array([(x.sum(), mixed(x ^ _FACTORS[0]).sum()) for x in sets], np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.record_batch({
            "doc_id": batch.column(0), "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
            "print_a": pa.array(prints[:, 0]), "print_b": pa.array(prints[:, 1]),
            "parity": pa.array([parity(x) if len(x) else None for x in sets], pa.list_(pa.int64())),
            "signature": pa.array([signature(x) if len(x) else None for x in sets], pa.list_(pa.int32()))})


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text", SLICE_BYTES):
        sets = shingle_sets(*text_buffer(batch.column(1)))
        yield pa.record_batch({"doc_id": batch.column(0), "shingles": pa.array([x.view(np.int64) for x in sets], pa.list_(pa.int64()))})


def _postings(signatures: DataFrame) -> DataFrame:
    """(key, doc_id): texts under their rarest coordinate values, those that any partner must share."""
    every = signatures.select("doc_id", F.posexplode("signature")).select(
        "doc_id", (F.shiftleft(F.col("pos").cast("long"), 32) + F.col("col")).alias("key"))
    met = every.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    rare = every.join(met, "key").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
    kept = F.slice("keys", 1, F.size("keys") - (MATCHES - 1))
    return rare.where(F.size("keys") >= MATCHES).select("doc_id", F.explode(kept).alias("k")).select("doc_id", "k.key")


def _agreement(a: str, b: str) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)


def _linkable(a: str, b: str, percent: int) -> Column:
    """False only for sketches of sets that differ in too many shingles to be linked."""
    differing = F.aggregate(F.zip_with(f"{a}.parity", f"{b}.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)
    return (100 + percent) * differing <= (100 - percent) * (F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles"))


def _pivot_pairs(members: DataFrame, sketches: DataFrame, turn: int, percent: int) -> DataFrame:
    """(a, b): every text with the one that agrees with it most, of the ``PIVOTS`` it meets in most lists.

    Each list has one pivot in a turn, and pivots of the text's own component don't count.
    """
    drawn = F.min(F.struct(F.xxhash64(F.lit(turn), "doc_id"), "doc_id", "component"))
    pivots = members.groupBy("key").agg(drawn.alias("p")).select("key", F.col("p.doc_id").alias("b"), F.col("p.component").alias("_other"))
    shared = (members.join(pivots, "key").where(F.col("component") != F.col("_other"))
              .groupBy("doc_id", "b").agg(F.count("*").alias("n")))
    most = F.slice(F.sort_array(F.collect_list(F.struct("n", "b")), asc=False), 1, PIVOTS)
    met = (shared.groupBy("doc_id").agg(most.alias("pivots"))
           .select(F.col("doc_id").alias("a"), F.explode("pivots.b").alias("b")))
    both = met.join(sketches.toDF("b", "_b"), "b").join(sketches.toDF("a", "_a"), "a").where(_linkable("_a", "_b", percent))
    best = both.select("a", F.struct(_agreement("_a.signature", "_b.signature").alias("n"), "b").alias("best")).groupBy("a").agg(F.max("best").alias("best"))
    return best.where(F.col("best.n") >= MATCHES).select("a", "best.b")


def _open_pairs(members: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """(a, b): all pairs of different components that share a list, can be linked and agree often enough."""
    several = members.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low < _high")
    still = members.join(several.select("key"), "key", "left_semi")
    keys = still.groupBy("doc_id").agg(F.sort_array(F.collect_list("key")).alias("keys"))
    side = still.join(keys, "doc_id").join(sketches, "doc_id").select("key", "component", "doc_id", "keys", "sketch")
    a, b = (side.toDF("key", *(f"{c}_{x}" for c in ("component", "doc_id", "keys", "sketch"))) for x in "ab")
    return a.join(b, (a["key"] == b["key"]) & (F.col("component_a") < F.col("component_b")) & _linkable("sketch_a", "sketch_b", percent) & (
        F.element_at(F.array_intersect("keys_a", "keys_b"), 1) == a["key"]) & (
        _agreement("sketch_a.signature", "sketch_b.signature") >= MATCHES)).select(
        F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))


def near_text_components(documents: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents`` (doc_id, text).

    Texts are linked if 100 * intersection >= ``percent`` * union of their shingle sets.
    ``component_id`` is the smallest doc_id that can be reached by links, ``kept`` marks that one.
    Texts that are null or without words have an empty set and are linked with nothing.  Rows that
    share a doc_id are taken as copies of one document.  ``percent`` should be 75 or more, for which
    the signatures' match threshold is set.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "near_texts")
    texts = documents.select("doc_id", "text")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        with small_batches(spark):
            frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    profiles = stored(texts.mapInArrow(_profiles, "doc_id long, n_shingles long, print_a long, print_b long, parity array<long>, signature array<int>"), "profiles")
    alike = ["n_shingles", "print_a", "print_b"]
    classes = profiles.where("n_shingles > 0").groupBy(*alike).agg(F.min("doc_id").alias("first_id"))
    firsts = classes.select(F.col("first_id").alias("doc_id"))
    sketches = profiles.join(firsts, "doc_id", "left_semi").select("doc_id", "n_shingles", "parity", "signature").dropDuplicates(["doc_id"])
    postings = stored(_postings(sketches), "postings")
    wanted = postings.select("doc_id").distinct()
    # One byte of each coordinate is enough to count agreements: unequal values that share it only let
    # a few more pairs through to the full check.
    low_bytes = F.transform("signature", lambda x: (x.bitwiseAND(F.lit(255)) - 128).cast("tinyint"))
    sketch = F.struct("n_shingles", "parity", low_bytes.alias("signature")).alias("sketch")
    sketches = stored(sketches.join(wanted, "doc_id", "left_semi").select("doc_id", sketch), "sketches")
    sets = stored(texts.join(small_side(sketches.select("doc_id"), BROADCAST_IDS), "doc_id", "left_semi")
                  .mapInArrow(_sets, "doc_id long, shingles array<long>").dropDuplicates(["doc_id"]), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets are similar enough."""
        both = pairs.join(sets.toDF("a", "_a"), "a").join(sets.toDF("b", "_b"), "b")
        common = F.size(F.array_intersect("_a", "_b"))
        return both.where(100 * common >= percent * (F.size("_a") + F.size("_b") - common)).select("a", "b")

    links, found, members = None, None, postings.withColumn("component", F.col("doc_id"))
    for turn in range(PIVOT_ROUNDS + 1):
        pairs = _pivot_pairs(members, sketches, turn, percent) if turn < PIVOT_ROUNDS else _open_pairs(members, sketches, percent)
        new = stored(confirmed(pairs), f"links_{turn}")
        links = new if links is None else links.unionByName(new)
        # Between pivot turns one round of joining will do.  All pairs between the parts of a component that
        # isn't joined yet would be formed in the last turn, so it needs whole ones.
        found = stored(components(links, 1 if turn < PIVOT_ROUNDS - 1 else None), f"components_{turn}")
        members = postings.join(found.toDF("doc_id", "component"), "doc_id", "left").select(
            "doc_id", "key", F.coalesce("component", "doc_id").alias("component"))
    placed = classes.join(found.toDF("first_id", "component"), "first_id", "left").select(
        *alike, F.coalesce("component", "first_id").alias("_component"))
    component = F.coalesce("_component", "doc_id")
    return profiles.join(placed, alike, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
