"""Held-out accuracy of the classifiers, and what they return for odd texts."""

from __future__ import annotations

import os
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from filingspark.llm import queries
from filingspark.llm.languages import RandomField, fitted, language_of, languages
from filingspark.llm.pieces import text_parts
from filingspark.llm.quality import quality_scores

ROOT = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
ODD = [(1, None), (2, ""), (3, "12 — 3…"), (4, "日"), (5, "and the of " * 3000), (5, "and the of")]


def test_language_held_out(spark):
    found = queries.document_languages(spark, ROOT)
    documents = queries.table(spark, ROOT, "documents").select("doc_id", "lang").where("lang IS NOT NULL")
    right = found.where("held_out").join(documents, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_quality_held_out(spark):
    found = queries.document_quality(spark, ROOT)
    labels = queries.table(spark, ROOT, "labels").where("quality IS NOT NULL")
    rows = found.where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    assert sum(r.quality == r.predicted for r in rows) / len(rows) > 0.93


def test_odd_texts(spark):
    texts = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", F.lit("x"))
    known = spark.createDataFrame([(5, "en")], "doc_id long, label string")
    found = sorted((r.doc_id, r.lang_pred) for r in languages(texts, known).collect())
    assert found == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "en"), (5, "en")]
    marks = spark.createDataFrame([(2, 0), (5, 1), (4, None)], "doc_id long, label int")
    scores = [r.score for r in quality_scores(texts, marks).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)


def test_empty_tables_and_no_labels(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    texts = spark.createDataFrame(ODD, "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, label int")
    assert languages(empty, none.withColumn("label", F.col("label").cast("string"))).count() == 0
    assert {r.lang_pred for r in languages(texts, none.withColumn("label", F.col("label").cast("string"))).collect()} == {"und"}
    assert {r.score for r in quality_scores(texts, none).collect()} == {0.5}


def test_chances_equal_those_of_all_label_sequences():
    draw, k, n = np.random.default_rng(2), 3, 6
    field = RandomField(list("abc"), np.zeros((1, k)), draw.normal(size=(k, k)))
    emissions, first = draw.random((n, k)) + 0.1, np.array([True, False, False, True, False, False])
    moves, total = np.exp(field.moves) / np.exp(field.moves).sum(), np.zeros((n, k))
    for labels in product(range(k), repeat=n):
        weight = np.prod([emissions[t, x] * (1 if first[t] else moves[labels[t - 1], x]) for t, x in enumerate(labels)])
        total[np.arange(n), labels] += weight
    assert np.allclose(field.messages(emissions, first)[2], total / total.sum(axis=1, keepdims=True))


def test_long_text_is_read_in_parts():
    field = fitted(["the and of " * 20, "casa perro " * 20], ["en", "es"])
    texts = ["the and of " * 150_000 + "casa perro " * 50_000, "x" * 1_500_000 + " casa", "perro casa"]
    found, score = language_of(field, pa.array(texts))
    assert found[0] == "en" and abs(score[0] - 450 / 550) < 0.01 and found[2] == "es"


def test_parts_hold_every_byte_once():
    inner = np.zeros(256, bool)
    inner[ord("a")] = True
    texts = ["aa aaa a", "", "a" * 50, " a a", "", "aaaa"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0, *map(len, texts)])
    for limit in (1, 3, 10, 100):
        found = [""] * len(texts)
        for row, part, at in text_parts(data, offsets, limit, inner):
            for i, (a, b) in enumerate(zip(at, at[1:])):
                found[row + i] += part[a:b].tobytes().decode()
        assert found == texts
