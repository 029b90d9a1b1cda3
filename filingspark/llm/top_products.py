"""Exact largest inner products by the threshold algorithm over sorted lists.

The vectors are dealt to blocks of bounded size, and each block sorts its vectors once along every
dimension.  A query reads all lists from the end that suits the sign of its own component, scores
the vectors it meets, and stops when no vector further down can reach its k-th best score: the best
that is left is the sum over the lists of the last component read times the query's own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 16_384
QUERY_ROWS = 2_048
FIRST_DEPTH = 16


class SortedLists:
    """One sorted list per dimension over integer vectors with ascending, unique ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self._order = np.argsort(vectors, axis=0, kind="stable").T.copy()

    def top(self, query: np.ndarray, k: int, skip: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the ``k`` best vectors but the one with id ``skip``; ties go to smaller ids."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        lists = [self._order[j][::-1] if query[j] > 0 else self._order[j] for j in used]
        scores, rows, depth, read = np.zeros(0, np.int64), np.zeros(0, np.int64), FIRST_DEPTH, 0
        seen = np.zeros(n, bool)
        while read < n:
            depth = min(depth, n)
            new = np.zeros(n, bool)
            for order in lists:
                new[order[read:depth]] = True
            if not lists or depth == n:
                new[:] = True
            new &= ~seen
            seen |= new
            fresh = np.flatnonzero(new)
            rows, scores = np.concatenate((rows, fresh)), np.concatenate((scores, self.vectors[fresh] @ query))
            own = self.ids[rows] != skip
            rows, scores = rows[own], scores[own]
            best = np.lexsort((self.ids[rows], -scores))[:k]
            rows, scores = rows[best], scores[best]
            bound = sum(int(self.vectors[order[depth - 1], j]) * int(query[j]) for order, j in zip(lists, used))
            if len(rows) == k and scores[-1] > bound:
                break
            read, depth = depth, depth * 4
        return rows, scores


def top_products(vectors: DataFrame, queries: Column, k: int, scale: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` largest products of each query with all other rows.

    ``vectors`` has (vec_id, embedding); components x become floor(``scale`` * x) and scores are
    integer inner products.  ``queries`` is a condition on the rows.  Ties go to the smaller vec_id,
    and fewer than ``k`` candidates give as many rows.  Vectors that are null or hold null or
    non-finite components take no part; products need vectors of equal length.  Values of vec_id
    should be unique.
    """
    x = F.col("embedding")
    sound = x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(sound).select("vec_id", F.size(x).alias("size"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("v"))
    asked = vectors.where(sound & queries).select("vec_id", F.size(x).alias("size"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("v"))
    counts = rows.agg(F.count("*")).first()[0], asked.agg(F.count("*")).first()[0]
    blocks, parts = (1 + n // size for n, size in zip(counts, (BLOCK_ROWS, QUERY_ROWS)))
    key = ["size", "block", "part"]
    held = rows.withColumns({"block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"), "part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))})
    put = asked.withColumns({"part": F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
    put = put.select("vec_id", "v", *key).toDF("query_id", "v", *(f"{c}_q" for c in key))

    def search(data: pa.Table, questions: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(data) and len(questions):
            data = data.sort_by("vec_id")
            ids, v, q = data["vec_id"].to_numpy(), _matrix(data), _matrix(questions)
            lists = SortedLists(ids, v)
            for query_id, query in zip(questions["query_id"].to_pylist(), q):
                best, scores = lists.top(query, k, query_id)
                found.append((np.full(len(best), query_id), ids[best], scores))
        columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))

    best = held.groupBy(*key).cogroup(put.groupBy(*(f"{c}_q" for c in key))).applyInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(rows: pa.Table) -> np.ndarray:
    return rows["v"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
