"""Near-duplicate operators, top products and shards against brute force on rows built here."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from filingspark.llm.links import components
from filingspark.llm.near_texts import near_text_components, parity
from filingspark.llm.near_vectors import near_vector_components
from filingspark.llm.sharding import shard_by_size
from filingspark.llm.top_products import top_products


def reachable(ids: list[int], linked) -> dict[int, int]:
    """Smallest id reachable from each, by trying all pairs."""
    least = {i: i for i in ids}
    while True:
        new = {i: min([least[i], *(least[j] for j in ids if j != i and linked(i, j))]) for i in ids}
        if new == least:
            return least
        least = new


def shingles(text: str | None) -> set:
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_texts(spark):
    # Made-up texts: families of edited copies, a passage that many share, exact copies, odd ones.
    draw = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    passage = draw.choices(words, k=60)
    texts: list[str | None] = [None, "", "  \n", "one two", "ONE\ttwo", "one two three four five", "é É", "é é", "a b c d"]
    for edits in (2, 5, 9):
        base = draw.choices(words, k=150)
        for _ in range(25):
            copy = list(base)
            for at in draw.sample(range(150), draw.randint(0, edits)):
                copy[at] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(draw.choices(words, k=40) + passage) for _ in range(40)]
    texts += [texts[20]] * 5
    texts += ["".join(letters[i.bit_count() % 2] for i in range(1024)) for letters in ("ab", "ba")]  # different words, made up to look alike to weak hashes
    rows = [(1000 - i, t, t) for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in near_text_components(
        spark.createDataFrame(rows, "doc_id long, text string, signature string").repartition(3)).collect()}
    sets = {i: shingles(t) for i, t, _ in rows}
    least = reachable(list(sets), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]))
    assert len(found) == len(rows)
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i: r.component_id for i, r in found.items()} == least
    assert all(r.kept == (i == r.component_id) for i, r in found.items())


def test_parity_never_exceeds_the_sets_difference():
    draw = np.random.default_rng(3)
    for size in (1, 40, 150, 3000):
        pool = np.unique(draw.integers(0, 1 << 63, 2 * size, dtype=np.uint64))
        for share in (0.5, 0.8, 0.95, 1.0):
            a, b = (pool[draw.random(len(pool)) < share] for _ in "ab")
            bits = sum(int(x).bit_count() for x in (parity(a) ^ parity(b)).view(np.uint64))
            assert bits <= len(np.setxor1d(a, b))
            assert (bits - len(np.setxor1d(a, b))) % 2 == 0


def test_near_vectors(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(12, 16))
    rows: list[tuple] = []
    for i in range(240):
        near = centres[i % 12] + draw.normal(size=16) * draw.choice([0.05, 0.2, 0.3])
        rows.append((i, [float(x) for x in near], int(i % 12 == 0) if i % 31 else None))
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, []]
    rows += [(900 + i, v, 1) for i, v in enumerate(odd)] + [(950, rows[0][1], 1), (951, rows[0][1], 0), (952, rows[0][1], 0)]
    found = {r.vec_id: r for r in near_vector_components(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(2)).collect()}
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and not 900 <= i < 950}
    label = {i: x for i, _, x in rows}
    linked = lambda a, b: a in unit and b in unit and label[a] == label[b] and unit[a] @ unit[b] >= 0.93
    ids = [r[0] for r in rows]
    assert {i: r.n_links for i, r in found.items()} == {i: sum(linked(i, j) for j in ids if j != i) for i in ids}
    assert {i: r.component_id for i, r in found.items()} == reachable(ids, linked)


def test_top_products(spark):
    draw = np.random.default_rng(4)
    rows = [(i, [float(x) for x in draw.integers(-3, 4, 6) / 4]) for i in range(300)]  # many ties
    rows += [(400, None), (450, [float("nan")] * 6), (500, [0.0] * 6)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit("x"))
    found = [tuple(r) for r in top_products(data, F.col("vec_id") % 50 == 0, 5, 256).orderBy("query_id", "rank").collect()]
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows if i not in (400, 450)}
    wanted = []
    for q in sorted(i for i in whole if i % 50 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        wanted += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert found == wanted


def test_fewer_candidates_than_asked(spark):
    data = spark.createDataFrame([(0, [1.0]), (50, [2.0])], "vec_id long, embedding array<float>")
    assert sorted(map(tuple, top_products(data, F.col("vec_id") % 50 == 0, 5, 1).collect())) == [(0, 1, 50, 2), (50, 1, 0, 2)]


@pytest.mark.parametrize("one_key", [False, True])
def test_shards(spark, one_key):
    draw = random.Random(3)
    rows = [(7 if one_key or i % 3 == 0 else i, i, draw.randint(16, 400)) for i in range(4000)] + [(None, 5000, 40)]
    found = shard_by_size(spark.createDataFrame(rows, "key long, id long, size long"), "key", "id", "size", 12).collect()
    assert sorted((r.id, r.size) for r in found) == sorted((i, s) for _, i, s in rows)
    by: dict[int, list] = {n: [] for n in range(12)}
    for r in found:
        by[r.shard].append(r)
    sizes = [sum(r.size for r in x) for x in by.values()]
    assert max(sizes) - min(sizes) <= 800
    assert all(sorted(r.slot for r in x) == list(range(len(x))) for x in by.values())


def test_components_of_a_long_chain(spark):
    order = random.Random(5).sample(range(200), 200)
    links = spark.createDataFrame([*zip(order, order[1:]), (300, 301), (301, 300), (302, 302)], "a long, b long")
    found = {r.vertex: r.component for r in components(links).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 300: 300, 301: 300}


def test_empty_tables(spark):
    texts = spark.createDataFrame([], "doc_id long, text string")
    assert near_text_components(texts).count() == 0
    assert near_vector_components(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
    assert top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True), 5, 1).count() == 0
    assert shard_by_size(spark.createDataFrame([], "key long, id long, size long"), "key", "id", "size", 4).count() == 0
