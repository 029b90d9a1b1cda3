"""Exact copies, hard negatives and the manifest against brute force on rows built here."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from filingspark.llm import manifest
from filingspark.llm.exact_copies import exact_copies
from filingspark.llm.hard_negatives import hard_negatives
from filingspark.llm.strassen import product


def test_exact_copies(spark):
    draw = random.Random(4)
    texts: list[str | None] = [None, "", " ", "\t\n", "a b", "a \r\n b", "a b", "A b", " a b", "long " * 60_000, "long  " * 60_000]
    texts += [f"text {draw.randint(0, 900)}" for _ in range(1500)] + ["copied text"] * 800
    rows = [(5000 - i, t, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in exact_copies(spark.createDataFrame(rows, "doc_id long, text string, digest string").repartition(5)).collect()}
    same: dict[str, list[int]] = {}
    for i, t, _ in rows:
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    assert len(found) == len(rows)
    for text, ids in same.items():
        for i in ids:
            r = found[i]
            assert (r.keep_id, r.group_size, r.kept) == (min(ids), len(ids), i == min(ids))
            assert r.text_sha256 == sha256(text.encode()).hexdigest()


def test_exact_copies_of_odd_ids(spark):
    rows = [(None, "a"), (3, "a"), (None, "b"), (7, "c"), (7, "c"), (8, "c")]
    found = sorted((r.keep_id or 0, r.group_size, r.kept) for r in exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == [(0, 1, True), (3, 2, False), (3, 2, True), (7, 3, False), (7, 3, True), (7, 3, True)]


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 65), (100, 63, 77), (300, 130, 201), (0, 64, 50), (40, 0, 40)])
def test_strassen_is_exact(shape):
    draw = np.random.default_rng(1)
    rows, inner, columns = shape
    for size in (300, 1 << 27):  # the larger ones don't fit in double precision
        a, b = draw.integers(-size, size, (rows, inner)), draw.integers(-size, size, (inner, columns))
        assert (product(a, b) == a @ b).all()


def mined(rows: list[tuple], anchors: int) -> list[tuple]:
    """Hard negatives by sorting all other rows for every anchor."""
    whole = [(i, np.floor(np.array(v, float) * 8).astype(int), label) for i, v, label in rows
             if v is not None and None not in v and np.isfinite(v).all() and label is not None]
    out = []
    for anchor, own, kind in whole:
        if anchor % anchors:
            continue
        others = sorted((-int(own @ v), i, label) for i, v, label in whole if i != anchor and len(v) == len(own))
        for s, positive, _ in [x for x in others if x[2] == kind][:5]:
            fits = [(n, i) for n, i, label in others if label != kind and 80 * -s <= 100 * -n <= 100 * -s][:5]
            out += [(anchor, positive, r + 1, i, -s, -n) for r, (n, i) in enumerate(fits)]
    return sorted(out)


def test_hard_negatives(spark, monkeypatch):
    draw = np.random.default_rng(6)
    rows: list[tuple] = [(i, [float(x) for x in draw.integers(-4, 5, 40) / 8 + (i % 3 == 0)], int(i % 4 > 1)) for i in range(600)]  # many ties
    rows += [(1000, None, 1), (1010, [float("nan")] * 40, 1), (1020, [None] + [1.0] * 39, 0), (1030, [1.0] * 40, None), (1040, [0.0] * 40, 1),
             (1050, [1.0, 2.0], 0), (1051, [1.0, 2.0], 1), (1052, [1.0, 2.0], 0), (1060, [], 0)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3).withColumn("score", F.lit("x"))
    wanted = mined(rows, 10)
    assert len(wanted) > 300
    assert sorted(map(tuple, hard_negatives(data, F.col("vec_id") % 10 == 0, 8).collect())) == wanted
    monkeypatch.setattr("filingspark.llm.hard_negatives.BLOCK_CELLS", 1000)  # several blocks of anchors
    assert sorted(map(tuple, hard_negatives(data, F.col("vec_id") % 10 == 0, 8).collect())) == wanted


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def levels(nodes: list[str]) -> list[list[str]]:
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i:i + 2]) for i in range(0, len(out[-1]), 2)])
    return out


def neighbours(tree: list[list[str]], place: int) -> list[tuple[int, str]]:
    return [(place >> n & 1, "".join(level[(place >> n) ^ 1:][:1])) for n, level in enumerate(tree[:-1])]


@pytest.mark.parametrize("block_levels", [2, 12])
def test_manifest(spark, block_levels):
    draw = random.Random(8)
    rows = [(i, draw.choice([None, "", "é", "a", "a", "a", "a"]), digest(str(i)), digest(str(i), "x" * (i % 5 == 0))) for i in range(300)]
    rows += [(900, "alone", digest("900"), digest("901"))]
    found = {r.doc_id: r for r in manifest.proven(
        spark.createDataFrame(rows, "doc_id long, lang string, leaf string, shown string").withColumn("place", F.lit("x")).repartition(4),
        block_levels).collect()}
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: levels([r[2] for r in rows if r[1] == lang]) for lang in langs}
    top = levels([trees[lang][-1][0] for lang in langs])
    assert len(found) == len(rows)
    for number, lang in enumerate(langs):
        for place, (i, _, leaf, shown) in enumerate(r for r in rows if r[1] == lang):
            proof, folded = neighbours(trees[lang], place) + neighbours(top, number), shown
            for right, other in proof:
                folded = digest(other, folded) if right else digest(folded, other)
            r = found[i]
            assert (r.leaf, r.subroot, r.root) == (leaf, trees[lang][-1][0], top[-1][0])
            assert (r.proof_sha256, r.folded_root, r.verified) == (digest(*(x for _, x in proof)), folded, leaf == shown)


def test_lacking_nodes_are_the_fewest_that_suffice():
    draw = random.Random(9)
    for size in (1, 2, 5, 13, 64):
        tree = levels([digest(str(i)) for i in range(size)])
        for share in (0.1, 0.5, 1.0):
            places = sorted({0, *(i for i in range(size) if draw.random() < share)})
            needed = {(level, int(p)): tree[level][p] for level, some in manifest.lacking(np.array(places), size) for p in some}
            block = manifest.Block([(p, tree[0][p]) for p in places], size, needed, [])
            assert block.root == tree[-1][0]
            assert all(block.proofs[p] == "".join(x for _, x in neighbours(tree, p)) for p in places)
            # none of them covers a leaf that is there
            assert not {(level, p >> level) for p in places for level in range(len(tree))} & set(needed)


def test_leaf_digest(spark):
    row = spark.createDataFrame([(7, None, "é")], "a long, b string, c string").select(manifest.leaf_digest(F.col("a"), F.col("b"), F.col("c"))).first()
    assert row[0] == digest("1:7", "-", "2:é")


def test_empty_tables(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), F.lit(True), 8).count() == 0
    assert manifest.proven(spark.createDataFrame([], "doc_id long, lang string, leaf string, shown string")).count() == 0
