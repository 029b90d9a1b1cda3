"""A Merkle manifest of a dataset: one root digest for all rows, and proofs that single rows belong to it.

Rows are leaves of one tree for each group, in the order of their ids; the trees' roots are the
leaves of a last tree.  Two neighbours become the digest of their digests, a node without a
neighbour the digest of its own.  Trees are built in blocks of consecutive leaves, whose tops are
the leaves of the next round, so no task holds more than one block.

Proofs are worked out for a whole block of leaves at once.  Most of what their proofs hold follows
from the leaves themselves; the least set of nodes that doesn't is listed, fetched once, and used to
derive all the nodes in between and from them every leaf's own proof.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingspark.operators.joins import small_side
from filingspark.session import work_dir

BLOCK_LEVELS = 12
# Nodes to fetch up to this number are broadcast to the stored trees; more are joined by a shuffle.
BROADCAST_NODES = 1_000_000
NODE = "tree string, size long, level int, place long, digest string"


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 (lower-case hex) of a row's fields: ``-`` for null, else its UTF-8 length, ``:`` and its text."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts)), 256)


def joined(*digests: str) -> str:
    """The digest of digests given as hex text, one after another."""
    return sha256("".join(digests).encode()).hexdigest()


def height(size: int) -> int:
    """Levels above the leaves of a tree with ``size`` leaves."""
    return max(size - 1, 0).bit_length()


def lacking(places: np.ndarray, size: int) -> list[tuple[int, np.ndarray]]:
    """The nodes (level, places) needed to prove the leaves at ``places`` that don't follow from these leaves."""
    found, places = [], np.unique(places)
    for level in range(height(size)):
        others = places ^ 1
        found.append((level, np.setdiff1d(others[others < size], places)))
        places, size = np.unique(places >> 1), (size + 1) >> 1
    return found


def _placed(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """Add each row's ``place`` in its ``tree``, from 0 along ``order``, and the tree's ``size``.

    Rows are sorted by ranges, so a large tree is spread over many tasks.
    """
    (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("_line", F.monotonically_increasing_id()).withColumn("_part", F.spark_partition_id()).write.parquet(path))
    rows = rows.sparkSession.read.parquet(path)
    whole = Window.partitionBy("tree")
    runs = rows.groupBy("tree", "_part").agg(F.min("_line").alias("_first"), F.count("*").alias("_n")).select(
        "tree", "_part", "_first", F.sum("_n").over(whole).alias("size"),
        F.coalesce(F.sum("_n").over(whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_line") - F.col("_first")
    return rows.join(small_side(runs), ["tree", "_part"]).withColumn("place", place).drop("_part", "_line", "_first", "_before")


def _subtree(leaves: pa.Table, levels_up: int) -> pa.Table:
    """All nodes above the leaves of one block, up to the block's top or the root of its tree."""
    leaves = leaves.sort_by("place")
    tree, size, base, place = (leaves[c][0].as_py() for c in ("tree", "size", "level", "place"))
    digests, levels, places, found = leaves["digest"].to_pylist(), [], [], []
    for level in range(base + 1, min(base + levels_up, height(size)) + 1):
        digests = [joined(*digests[i:i + 2]) for i in range(0, len(digests), 2)]
        place >>= 1
        levels += [level] * len(digests)
        places += range(place, place + len(digests))
        found += digests
    return pa.table({"tree": pa.array([tree] * len(found), pa.string()), "size": pa.array([size] * len(found), pa.int64()),
                     "level": pa.array(levels, pa.int32()), "place": pa.array(places, pa.int64()), "digest": pa.array(found, pa.string())})


def _grown(leaves: DataFrame, path: str, block_levels: int) -> DataFrame:
    """All nodes of the trees over ``leaves`` (tree, size, place, digest), leaves included."""
    spark = leaves.sparkSession
    bottom = leaves.select("tree", "size", F.lit(0).alias("level"), "place", "digest")
    nodes, below = bottom, bottom
    for base in range(0, height(leaves.agg(F.max("size")).first()[0] or 0), block_levels):
        # Trees with a single node at this level are complete.
        open_nodes = below.where((F.col("level") == base) & (F.col("size") > F.lit(1 << base)))
        open_nodes.withColumn("_block", F.shiftright("place", block_levels)).groupBy("tree", "_block").applyInArrow(
            lambda _, rows: _subtree(rows, block_levels), NODE).write.parquet(f"{path}/from_level={base}")
        below = spark.read.schema(NODE).parquet(f"{path}/from_level={base}")
        nodes = nodes.unionByName(below)
    return nodes


def _fetched(rows: DataFrame, by: list[str], nodes: DataFrame, path: str) -> DataFrame:
    """(``by``, level, place, digest): the nodes that the rows (tree, size, place) of each group lack for their proofs."""
    keys = rows.select(*by).schema

    def list_lacking(key: tuple, part: pa.Table) -> pa.Table:
        found = lacking(part["place"].to_numpy(), part["size"][0].as_py())
        level = np.concatenate([np.full(len(p), n, np.int32) for n, p in found] or [np.zeros(0, np.int32)])
        place = np.concatenate([p for _, p in found] or [np.zeros(0, np.int64)])
        own = {name: pa.array([value.as_py()] * len(place), value.type) for name, value in zip(by, key)}
        return pa.table({**own, "_tree": pa.array([part["tree"][0].as_py()] * len(place), pa.string()), "level": level, "place": place})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keys)
    rows.select(*dict.fromkeys([*by, "tree", "size", "place"])).groupBy(*by).applyInArrow(
        list_lacking, f"{schema}, _tree string, level int, place long").write.parquet(path)
    wanted = small_side(rows.sparkSession.read.parquet(path), BROADCAST_NODES)
    return nodes.select(F.col("tree").alias("_tree"), "level", "place", "digest").join(wanted, ["_tree", "level", "place"]).select(
        *by, "level", "place", "digest")


class Block:
    """The nodes around the paths from some leaves to the root, derived from the leaves and what they lack."""

    def __init__(self, leaves: Iterable[tuple[int, str]], size: int, fetched: dict[tuple[int, int], str], above: list[tuple[int, str]]):
        """``above`` goes on from the tree's root to the last one: (place, digest) of the neighbour on each
        level, or (-1, "") without one."""
        known, self.levels = dict(leaves), []
        for level in range(height(size)):
            paths = sorted({p >> 1 for p in known})
            known |= {p: fetched[level, p] for q in paths for p in (2 * q, 2 * q + 1) if p < size and p not in known}
            self.levels.append(known)
            known, size = {q: joined(*(known[p] for p in (2 * q, 2 * q + 1) if p in known)) for q in paths}, (size + 1) >> 1
        self.above = above
        self.root = self._up(known[0])
        # From the top down, each node's proof is its neighbour's digest and its parent's proof.
        proofs = {0: "".join(digest for _, digest in above)}
        for known in reversed(self.levels):
            proofs = {p: known.get(p ^ 1, "") + proofs[p >> 1] for p in known if p >> 1 in proofs}
        self.proofs = proofs

    def _up(self, digest: str) -> str:
        for place, other in self.above:
            digest = joined(digest, other) if place % 2 else joined(other, digest)
        return digest

    def folded(self, place: int, leaf: str) -> str:
        """The root that follows from ``leaf`` at ``place`` and the other leaves' digests."""
        for known in self.levels:
            other = known.get(place ^ 1, "")
            leaf = joined(other, leaf) if place % 2 else joined(leaf, other)
            place >>= 1
        return self._up(leaf)


def proven(rows: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row of ``rows``.

    ``rows`` has (doc_id, lang, leaf, shown): the digest of each document when the manifest was made
    and of the document as it is shown now.  There is one tree for each lang, null being one too.
    Leaves ascend by doc_id, null first; rows that share one are ordered by their digests.
    ``folded_root`` follows from the shown document and its proof, and a row is verified if that is
    the ``root``.  Other columns are ignored; an empty table has no root and gives no rows.  A task
    works on 2**``block_levels`` leaves at a time.
    """
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "manifest")
    # Names of trees sort like lang, null first, and can be joined on.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit(""))
    leaves = _placed(rows.select("doc_id", tree.alias("tree"), F.col("leaf").alias("digest"),
                                 F.when(F.col("shown") != F.col("leaf"), F.col("shown")).alias("shown")), ["doc_id", "digest"], f"{folder}/leaves")
    nodes = _grown(leaves, f"{folder}/nodes", block_levels)
    width = F.expr("shiftleft(1L, level)")
    subroots = nodes.where((F.col("place") == 0) & (F.col("size") <= width) & ((F.col("level") == 0) | (2 * F.col("size") > width)))
    tops = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("lang_tree"), F.col("size").alias("leaves"), "digest"),
                   ["lang_tree"], f"{folder}/subroots")
    top_nodes = _grown(tops, f"{folder}/top_nodes", block_levels)
    root, top_levels = top_nodes.where("place = 0").agg(F.max_by("digest", "level"), F.max("level")).first()
    whole = F.lit(root).cast("string")

    leaves = leaves.withColumn("block", F.shiftright("place", block_levels))
    fetched = _fetched(leaves, ["tree", "block"], nodes, f"{folder}/lacking")
    # The neighbours on the way from each tree's root to the last one, for every block of the tree; their levels count from -1 down.
    above = _fetched(tops, ["lang_tree", "leaves"], top_nodes, f"{folder}/top_lacking").select(
        F.col("lang_tree").alias("tree"), F.explode(F.sequence(F.lit(0).cast("long"), F.shiftright(F.col("leaves") - 1, block_levels))).alias("block"),
        (-1 - F.col("level")).alias("level"), "place", "digest")

    def expand(part: pa.Table, others: pa.Table) -> pa.Table:
        places, digests, shown = (part[c].to_pylist() for c in ("place", "digest", "shown"))
        levels, coordinates, needed = (others[c].to_pylist() for c in ("at_level", "at_place", "needed"))
        known = dict(zip(zip(levels, coordinates), needed))
        neighbours = {-1 - level: (place, known[level, place]) for level, place in zip(levels, coordinates) if level < 0}
        block = Block(zip(places, digests), part["size"][0].as_py(), known, [neighbours.get(level, (-1, "")) for level in range(top_levels)])
        return pa.table({
            "doc_id": part["doc_id"], "tree": part["tree"], "leaf": part["digest"],
            "proof_sha256": pa.array([joined(block.proofs[p]) for p in places], pa.string()),
            "folded_root": pa.array([block.root if s is None else block.folded(p, s) for p, s in zip(places, shown)], pa.string())})

    needed = fetched.unionByName(above).toDF("of_tree", "of_block", "at_level", "at_place", "needed")
    found = leaves.groupBy("tree", "block").cogroup(needed.groupBy("of_tree", "of_block")).applyInArrow(
        expand, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, tree string, leaf string, proof_sha256 string, folded_root string")
    return found.join(small_side(tops.select(F.col("lang_tree").alias("tree"), F.col("digest").alias("subroot"))), "tree").select(
        "doc_id", "leaf", "subroot", whole.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == whole).alias("verified"))
