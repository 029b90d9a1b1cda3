"""Bounded samples of labelled texts and the optimiser that the small models share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(texts: DataFrame, labels: DataFrame, rows: int) -> pd.DataFrame:
    """At most ``rows`` pairs (text, label), drawn by a hash of doc_id so that every run draws the same.

    The ids are drawn first, so only the texts of the sample reach the driver.  Rows without a
    label are left out; a null text counts as empty.
    """
    drawn = (labels.where("label IS NOT NULL").select("doc_id", "label")
             .orderBy(F.xxhash64(F.lit("train"), "doc_id"), "doc_id").limit(rows))
    found = texts.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return found.orderBy("doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label").toPandas()


class Adam:
    """Gradient steps with adaptive rates, in place."""

    def __init__(self, weights: list[np.ndarray], rate: float):
        self._weights, self._rate, self._n = weights, rate, 0
        self._mean, self._square = ([np.zeros_like(w) for w in weights] for _ in range(2))

    def step(self, gradients: list[np.ndarray]) -> None:
        self._n += 1
        for w, g, m, s in zip(self._weights, gradients, self._mean, self._square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= self._rate * (m / (1 - 0.9 ** self._n)) / (np.sqrt(s / (1 - 0.99 ** self._n)) + 1e-8)
