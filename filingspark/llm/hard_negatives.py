"""Hard negatives: rows of another label that score almost as high with an anchor as its positives do.

Anchors are taken in blocks of bounded size that every task holds, so the other rows are scored where
they are read and never copied.  A tile of scores is one integer matrix product by Strassen's
recursion.  From its tiles a task keeps, for every anchor, a heap of the best positives; merged heaps
give each positive's score and so the window for its negatives, which a second pass fills likewise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark.llm.strassen import product
from filingspark.session import work_dir

# Components of all anchors in a block, at most about this many: 16 MB.
BLOCK_CELLS = 1 << 21
TILE_ANCHORS, TILE_ROWS = 512, 2048
NONE = np.iinfo(np.int64).min


def whole_vectors(column: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and integer vectors floor(``scale`` * x) of the usable rows, for each length of vector.

    Null vectors and those with null or non-finite components are left out.  Components must be small
    enough for products to fit in 64 bits with room to spare.
    """
    x = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    at = column.offsets.to_numpy().astype(np.int64)
    unsound = np.concatenate(([0], np.cumsum(~np.isfinite(x))))
    sound = (unsound[at[1:]] == unsound[at[:-1]]) & column.is_valid().to_numpy(zero_copy_only=False)
    for length in np.unique(np.diff(at)[sound]).tolist():
        rows = np.flatnonzero(sound & (np.diff(at) == length))
        scaled = np.floor(x[at[rows][:, None] + np.arange(length)] * scale)
        if length and float(np.abs(scaled).max()) ** 2 * length >= 1 << 56:
            raise OverflowError("components are too large for exact products in 64 bits")
        yield rows, scaled.astype(np.int64)


class Heaps:
    """The ``k`` best (score, id) of each of ``n`` groups; of equal scores the smaller ids."""

    def __init__(self, n: int, k: int):
        self.k, self.least = k, np.full(n, NONE)
        self.group, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def offer(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a tile: one row of ``scores`` for each of ``groups``, one column for each of ``ids``.

        Places that hold ``NONE`` are not on offer.
        """
        least = self.least[groups]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        i, j = np.nonzero((scores >= least[:, None]) & (scores > NONE))
        group, score, own = (np.concatenate(x) for x in ((self.group, groups[i]), (self.score, scores[i, j]), (self.id, ids[j])))
        order = np.lexsort((own, -score, group))
        group = group[order]
        rank = np.arange(len(group)) - np.searchsorted(group, group)
        best = order[rank < self.k]
        self.group, self.score, self.id = group[rank < self.k], score[best], own[best]
        last = rank[rank < self.k] == self.k - 1
        self.least[self.group[last]] = self.score[last]


class Anchors:
    """A block of anchors, by length of vector: their places in the block and their vectors."""

    def __init__(self, block: pa.Table, scale: int):
        block = block.combine_chunks()
        self.ids, self.labels = (block[c].to_numpy() for c in ("vec_id", "label"))
        vectors = block["embedding"].chunk(0) if len(block) else pa.array([], block.schema.field("embedding").type)
        self.by_length = {v.shape[1]: (rows, v) for rows, v in whole_vectors(vectors, scale)}

    def tiles(self, batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """(anchors' places, other rows' ids, scores, whether the labels are equal); an anchor's own row has ``NONE``."""
        for batch in batches:
            for low in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(low, TILE_ROWS)
                all_ids, all_labels = (part.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
                for rows, v in whole_vectors(part.column(2), scale):
                    ids, labels = all_ids[rows], all_labels[rows]
                    places, anchors = self.by_length.get(v.shape[1], (np.zeros(0, np.int64), v[:0]))
                    for at in range(0, len(places), TILE_ANCHORS):
                        asked = places[at:at + TILE_ANCHORS]
                        scores = product(anchors[at:at + TILE_ANCHORS], v.T)
                        scores[self.ids[asked][:, None] == ids] = NONE
                        yield asked, ids, scores, self.labels[asked][:, None] == labels


def _merged(heaps: DataFrame, group: list[str], k: int) -> DataFrame:
    """The ``k`` best of the tasks' heaps for each group, with their ``rank`` from 1."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id"))
    return heaps.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: Column, scale: int, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that meet ``anchors``.

    ``vectors`` has (vec_id, embedding, label); components x become floor(``scale`` * x) and scores
    are integer inner products with the anchor.  Its positives are the ``positives`` best other rows
    of its label.  Each takes the ``negatives`` best rows of other labels that score no higher than
    the positive and at least ``least_percent`` % of it.  Ties go to the smaller vec_id; where fewer
    exist, all are given.  Rows without vec_id or label, and vectors that are null or hold null or
    non-finite components, take no part; nor do vectors of another length than the anchor's.
    Values of vec_id should be unique: an anchor that occurs repeatedly is asked once, other
    repeated rows each take a place.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "hard_negatives")
    rows = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").select("vec_id", "label", "embedding")
    asked = rows.where(anchors).dropDuplicates(["vec_id"])
    count, longest = asked.agg(F.count("*"), F.max(F.size("embedding"))).first()
    blocks = 1 + count * (longest or 0) // BLOCK_CELLS
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for number in range(blocks):
        own = Anchors(asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).toArrow(), scale)
        block = spark.sparkContext.broadcast(own)

        def best(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            heaps = Heaps(len(block.value.ids), positives)
            for asked, ids, scores, alike in block.value.tiles(batches, scale):
                heaps.offer(asked, np.where(alike, scores, NONE), ids)
            yield pa.record_batch({"anchor": pa.array(heaps.group), "vec_id": pa.array(heaps.id), "score": pa.array(heaps.score)})

        found = _merged(rows.mapInArrow(best, "anchor long, vec_id long, score long"), ["anchor"], positives).toArrow()
        anchor, positive, score, rank = (found[c].to_numpy() for c in ("anchor", "vec_id", "score", "rank"))
        # The window of each anchor's positive of each rank; without one nothing fits.
        low, high = np.full((positives, len(own.ids)), 1), np.full((positives, len(own.ids)), 0)
        low[rank - 1, anchor], high[rank - 1, anchor] = -(-least_percent * score // 100), score
        windows = spark.sparkContext.broadcast((low, high))

        def within(batches: Iterator[pa.RecordBatch], block=block, windows=windows) -> Iterator[pa.RecordBatch]:
            low, high = windows.value
            n = len(block.value.ids)
            heaps = Heaps(n * positives, negatives)
            for asked, ids, scores, alike in block.value.tiles(batches, scale):
                for place in range(positives):
                    fits = ~alike & (scores >= low[place, asked][:, None]) & (scores <= high[place, asked][:, None])
                    heaps.offer(place * n + asked, np.where(fits, scores, NONE), ids)
            yield pa.record_batch({"window": pa.array(heaps.group), "vec_id": pa.array(heaps.id), "score": pa.array(heaps.score)})

        names = pa.table({"window": (rank - 1) * len(own.ids) + anchor, "anchor_id": own.ids[anchor], "positive_id": positive, "positive_score": score})
        merged = _merged(rows.mapInArrow(within, "window long, vec_id long, score long"), ["window"], negatives)
        merged.join(F.broadcast(spark.createDataFrame(names)), "window").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.parquet(f"{folder}/block={number}")
        block.unpersist()
        windows.unpersist()
    return spark.read.schema(result).parquet(*[f"{folder}/block={number}" for number in range(blocks)])
