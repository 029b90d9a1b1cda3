"""Near-duplicate vectors by counting collisions of one-dimensional projections.

All vectors are projected on the same random lines.  Around each query's value on a line lies a
window; vectors whose sorted values fall into it collide with the query there.  Close vectors
collide on most lines, so a pair is verified only if it collides often enough.  Window and count
are set so that 99.99 % of the pairs at the threshold pass, which follows from the normal spread
of projected differences.

Vectors with one label are dealt to tiles of bounded size along the first line, and only tiles
that lie within a wide window of each other are compared.  A tile comparison gives the number of
links of each vector and a forest that keeps its linked vectors together, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, erf, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingspark.llm.links import components
from filingspark.session import work_dir

LINES = 32
RECALL = 0.9999
TILE_ROWS = 4096
QUERY_ROWS = 512


def calibrated(threshold: float) -> tuple[float, int, float]:
    """(window half-width, least collisions, half-width that no close pair exceeds on one line) for a cosine."""
    spread = sqrt(2 - 2 * threshold)  # deviation of the projected difference of unit vectors at the threshold
    width = 1.5
    hit = erf(width / sqrt(2))
    passing, least = 0.0, LINES + 1
    while passing < RECALL:
        least -= 1
        passing += comb(LINES, least) * hit**least * (1 - hit) ** (LINES - least)
    return width * spread, least, 5 * spread


def _lines(dimension: int) -> np.ndarray:
    return np.random.default_rng(93).normal(size=(dimension, LINES))


def _unit_rows(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Place and unit vector of every usable row: not null, finite throughout and not zero."""
    for i, x in enumerate(column):
        values = None if x.as_py() is None else np.array(x.as_py(), float)
        if values is not None and len(values) and np.isfinite(values).all() and (top := np.abs(values).max()) > 0:
            values = values / top
            yield i, values / np.linalg.norm(values)


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of pairs with at least ``threshold`` cosine, for unit vectors, a block of queries at a time."""
    width, least, _ = calibrated(threshold)
    lines = _lines(left.shape[1])
    seen, asked = right @ lines, left @ lines
    order = np.argsort(seen, axis=0)
    rank = np.empty(order.shape, np.uint16)
    np.put_along_axis(rank, order, np.arange(len(right), dtype=np.uint16)[:, None], axis=0)
    ordered = np.take_along_axis(seen, order, axis=0)
    low, high = (np.stack([np.searchsorted(ordered[:, j], asked[:, j] + side * width, "left" if side < 0 else "right")
                           for j in range(LINES)], axis=1) for side in (-1, 1))
    low, size = low.astype(np.uint16), (high - low).astype(np.uint16)
    rank = np.ascontiguousarray(rank.T)
    for at in range(0, len(left), QUERY_ROWS):
        rows = slice(at, at + QUERY_ROWS)
        count = np.zeros((len(left[rows]), len(right)), np.uint8)
        for j in range(LINES):
            count += (rank[j][None, :] - low[rows, j][:, None]) < size[rows, j][:, None]  # wraps below the window
        a, b = np.nonzero(count >= least)
        a += at
        near = np.concatenate([np.einsum("ij,ij->i", left[a[i:i + 65536]], right[b[i:i + 65536]]) for i in range(0, len(a), 65536)] or [np.zeros(0)])
        yield a[near >= threshold], b[near >= threshold]


def _forest(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Join ``root`` (the smallest row known to be reachable) along the links until nothing changes."""
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
        if (before == root).all() and (root[a] == root[b]).all():
            return root


def near_vector_components(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors with equal labels are linked if their cosine in double precision is at least
    ``threshold``.  ``component_id`` is the smallest vec_id that can be reached, ``kept`` marks that
    one.  A vector that is null, zero, or holds null or non-finite components links with nothing, nor
    does one without a label or of another length.  Values of vec_id should be unique.
    """
    spark, folder = vectors.sparkSession, work_dir(vectors.sparkSession, "near_vectors")
    widest = calibrated(threshold)[2]

    def unit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_unit_rows(batch.column(1)))
            at = pa.array([i for i, _ in rows], pa.int64())
            slab = [int(np.floor(x @ _lines(len(x))[:, 0] / widest)) for _, x in rows]
            yield pa.record_batch({"vec_id": batch.column(0).take(at), "place": pa.StructArray.from_arrays(
                [batch.column(2).take(at), pa.array([len(x) for _, x in rows], pa.int32())], ["label", "size"]),
                "slab": pa.array(slab, pa.int32()), "unit": pa.array([x.tobytes() for _, x in rows], pa.binary())})

    label = vectors.schema["label"].dataType.simpleString()
    rows = vectors.where("label IS NOT NULL").select("vec_id", "embedding", "label").mapInArrow(
        unit, f"vec_id long, place struct<label:{label},size:int>, slab int, unit binary")
    rows.write.parquet(f"{folder}/units")
    rows = spark.read.parquet(f"{folder}/units")
    slabs = rows.groupBy("place", "slab").agg(F.count("*").alias("n")).withColumn("tiles", F.ceil(F.col("n") / (TILE_ROWS * 0.75)).cast("int"))
    rows = rows.join(slabs.drop("n"), ["place", "slab"]).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("int"))
    tiles = slabs.select("place", "slab", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("part"))
    other = tiles.select("place", F.col("slab").alias("slab_b"), F.col("part").alias("part_b"))
    near = tiles.withColumn("slab_b", F.explode(F.array("slab", F.col("slab") + 1))).join(other, ["place", "slab_b"]).where(
        "slab < slab_b OR part <= part_b")
    key = ["place", "slab", "part", "slab_b", "part_b"]
    left = rows.join(near, ["place", "slab", "part"]).select(*key, "vec_id", "unit")
    right = rows.select("place", F.col("slab").alias("slab_b"), F.col("part").alias("part_b"), "vec_id", "unit").join(
        near, ["place", "slab_b", "part_b"]).select(*key, "vec_id", "unit").toDF(*(f"{c}_r" for c in key), "vec_id_r", "unit_r")

    def compare(a: pa.Table, b: pa.Table) -> pa.Table:
        if not len(a) or not len(b):
            return pa.table({c: pa.array([], pa.int64()) for c in ("vec_id", "n_links", "root")})
        sides = [(t["vec_id"].to_numpy(), np.frombuffer(b"".join(t["unit"].to_pylist()), float).reshape(len(t), -1))
                 for t in (a, b.rename_columns(a.column_names))]
        (ids_a, x), (ids_b, y) = sides
        ids, where = np.unique(np.concatenate((ids_a, ids_b)), return_inverse=True)
        at_a, at_b = where[:len(ids_a)], where[len(ids_a):]
        same = a["slab"][0].as_py() == a["slab_b"][0].as_py() and a["part"][0].as_py() == a["part_b"][0].as_py()
        links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i, j in close_pairs(x, y, threshold):
            i, j = at_a[i], at_b[j]
            i, j = i[i != j], j[i != j]
            links += np.bincount(i, minlength=len(ids))
            if not same:
                links += np.bincount(j, minlength=len(ids))
            root = _forest(len(ids), i, j, root)
        some = links > 0
        return pa.table({"vec_id": ids[some], "n_links": links[some], "root": ids[root[some]]})

    found = left.groupBy(*key).cogroup(right.groupBy(*(f"{c}_r" for c in key))).applyInArrow(compare, "vec_id long, n_links long, root long")
    found.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    counts = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).toDF("vec_id", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"))
