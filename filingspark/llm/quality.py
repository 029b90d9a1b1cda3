"""Text quality by a factorisation machine.

Features are hashed words and the structure of the text: its length, the shares of capitals,
digits and marks, how often words and lines repeat.  Each measure of structure is put into one of a few bins, so
the machine learns from pairs such as "many marks" with "short words".  Each feature has a weight
and a short vector; a pair counts by the product of its vectors, and the sum over all pairs
follows from the sum of the vectors and the sum of their squares in linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from filingspark.llm.near_texts import word_hashes
from filingspark.llm.pieces import NEWLINE, piece_hashes, scored_texts, text_buffer
from filingspark.llm.training import Adam, labelled_sample

WORD_BUCKETS = 1 << 15
BINS = 10
RANK = 6
# Labelled texts that the machine is fitted on, at most.
TRAINING_ROWS = 1500
STEPS = 40
PART_BYTES = 1 << 20

_CLASSES = {"capitals": range(0x41, 0x5B), "small": range(0x61, 0x7B), "digits": range(0x30, 0x3A), "blanks": [0x20, *range(9, 14)],
            "stops": b".,", "marks": [*range(0x21, 0x2C), 0x2D, 0x2F, *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]}
_CLASS = np.full(256, len(_CLASSES), np.uint8)
for _i, _members in enumerate(_CLASSES.values()):
    _CLASS[list(_members)] = _i


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def described(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each text's measures of structure, and its words as (text, bucket, weight) with weights of unit length."""
    n, size = len(offsets) - 1, np.diff(offsets)
    text = np.repeat(np.arange(n), size)
    kinds = np.bincount(text * (len(_CLASSES) + 1) + _CLASS[data], minlength=n * (len(_CLASSES) + 1)).reshape(n, -1)
    hashes, at = word_hashes(data, offsets)
    words = np.diff(at)
    owner = np.repeat(np.arange(n), words)
    again = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    repeats = np.bincount(owner[1:][again], minlength=n)
    with np.errstate(over="ignore"):
        own = hashes + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    _, first, count = np.unique(own, return_index=True, return_counts=True)
    different = np.bincount(owner[first], minlength=n)
    most = np.zeros(n)
    np.maximum.at(most, owner[first], count)
    begins = np.zeros(len(data), bool)
    begins[offsets[:-1][size > 0]] = True
    begins[1:] |= data[:-1] == NEWLINE
    starts = np.flatnonzero(begins)
    line_of = text[starts]
    with np.errstate(over="ignore"):
        lines = np.unique(piece_hashes(data, starts) + line_of.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True)[1]
    n_lines = np.bincount(line_of, minlength=n)
    measures = np.column_stack([
        np.log1p(size), *(_share(kinds[:, i], size) for i in range(kinds.shape[1])), _share(size, words),
        _share(repeats, words), _share(different, words), _share(most, words), _share(np.bincount(line_of[lines], minlength=n), n_lines),
        _share(n_lines, words)])
    weight = np.log1p(count)
    length = np.sqrt(np.bincount(owner[first], weight**2, minlength=n))
    return measures, (owner[first], (hashes[first] % np.uint64(WORD_BUCKETS)).astype(np.int64), weight / length[owner[first]])


@dataclass
class FactorisationMachine:
    """Weights ``w`` and vectors ``v`` of all features; ``edges`` has the bin edges of each measure."""

    edges: np.ndarray
    bias: np.ndarray
    w: np.ndarray
    v: np.ndarray

    def features(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, feature, value): the bin of each measure, and the words."""
        measures, (owner, bucket, weight) = described(data, offsets)
        n, m = measures.shape
        place = np.stack([np.searchsorted(self.edges[j], measures[:, j]) + j * BINS for j in range(m)], axis=1)
        return (np.concatenate((np.repeat(np.arange(n), m), owner)), np.concatenate((place.ravel(), bucket + m * BINS)),
                np.concatenate((np.full(n * m, m**-0.5), weight * 0.5)))

    def margins(self, features: tuple[np.ndarray, np.ndarray, np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
        """The log odds of each of ``n`` texts, and the sums of its vectors."""
        text, feature, x = features
        vx = self.v[feature] * x[:, None]
        sums = np.stack([np.bincount(text, vx[:, f], minlength=n) for f in range(vx.shape[1])], axis=1)
        squares = np.bincount(text, (vx * vx).sum(axis=1), minlength=n)
        return self.bias[0] + np.bincount(text, self.w[feature] * x, minlength=n) + 0.5 * ((sums**2).sum(axis=1) - squares), sums


def fitted(texts: list[str], good: np.ndarray) -> FactorisationMachine:
    """Fit the machine to texts marked good (1) or not (0) by logistic loss; both must occur."""
    data, offsets = text_buffer(pa.array(texts, pa.string()))
    measures = described(data, offsets)[0]
    edges = np.quantile(measures, np.arange(1, BINS) / BINS, axis=0).T
    size = measures.shape[1] * BINS + WORD_BUCKETS
    start = np.random.default_rng(7).normal(0, 0.05, (size, RANK))
    machine = FactorisationMachine(edges, np.zeros(1), np.zeros(size), start)
    text, feature, x = features = machine.features(data, offsets)
    n, adam = len(texts), Adam([machine.bias, machine.w, machine.v], 0.1)
    weight = np.where(good == 1, 0.5 / max(good.sum(), 1), 0.5 / max((1 - good).sum(), 1))
    for _ in range(STEPS):
        margin, sums = machine.margins(features, n)
        error = (1 / (1 + np.exp(-margin)) - good) * weight
        pull = error[text] * x
        towards = pull[:, None] * (sums[text] - machine.v[feature] * x[:, None])
        adam.step([np.array([error.sum()]), np.bincount(feature, pull, minlength=size) + 1e-5 * machine.w,
                   np.stack([np.bincount(feature, towards[:, f], minlength=size) for f in range(RANK)], axis=1) + 1e-4 * machine.v])
    return machine


def quality_scorer(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Callable[[str], Column]:
    """A column function that gives the quality of each text, learnt as for :func:`quality_scores`."""
    sample = labelled_sample(documents, labels, training_rows)
    machine = fitted(sample["text"].tolist(), sample["label"].to_numpy(float)) if sample["label"].nunique() == 2 else None

    def score(texts: pa.Array) -> pa.Array:
        n = len(texts)
        margin = machine.margins(machine.features(*text_buffer(texts)), n)[0] if machine else np.zeros(n)
        return pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))

    return scored_texts("double", score, PART_BYTES)


def quality_scores(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, score) for every row of ``documents``: how likely its text is good, from 0 to 1.

    ``labels`` (doc_id, label 0 or 1) names the documents to learn from; at most ``training_rows``
    of them are used.  Only the text counts.  Null and empty texts are scored like any other, and
    rows that share a doc_id all stay.  Without both labels every score is 0.5.
    """
    return documents.select("doc_id", quality_scorer(documents, labels, training_rows)("text").alias("score"))
