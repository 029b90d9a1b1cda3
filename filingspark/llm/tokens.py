"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession

from filingspark.llm.pieces import PieceCodes

# Matches printable ASCII without capitals, with a single space in front at most.
PLAIN = re.compile(r" ?[!-@\[-~]+").fullmatch


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def shipped(spark: SparkSession, path: str):
    """The file's bytes as a broadcast value: a vocabulary of a few MB that executors needn't have on disk."""
    with open(path, "rb") as file:
        return spark.sparkContext.broadcast(file.read())


def keeps_plain(normalizer: dict | None) -> bool:
    """Whether a normalizer, as tokenizer files describe it, is known to leave every text that is ``PLAIN`` as it is."""
    if normalizer is None:
        return False
    if normalizer["type"] == "Sequence":
        return all(map(keeps_plain, normalizer["normalizers"]))
    blanks = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    return normalizer == blanks or normalizer["type"] in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")


@lru_cache(maxsize=2)
def library_codes(definition: bytes) -> PieceCodes:
    """Ids as the ``tokenizers`` library gives them, without special tokens.

    The strings of special tokens count as ordinary text.  One instance serves all tasks of a
    Python worker, so what it has learnt about frequent pieces is kept.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    from tokenizers.normalizers import Sequence as Sequential

    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    normalizer = tokenizer.normalizer
    folds = normalizer is not None and normalizer.normalize_str("AZ") == "az"

    def encode(texts: Sequence[str]) -> list[list[int]]:
        return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_plain_apart(texts: list[str]) -> list[list[int]]:
        """Normalizing takes a good part of the time, so it is left out where it changes nothing."""
        plain = [PLAIN(x) is not None for x in texts]
        others = iter(encode([x for x, p in zip(texts, plain) if not p]))
        tokenizer.normalizer = Sequential([])
        try:
            plains = iter(encode([x for x, p in zip(texts, plain) if p]))
        finally:
            tokenizer.normalizer = normalizer
        return [next(plains if p else others) for p in plain]

    return PieceCodes(encode_plain_apart if keeps_plain(json.loads(definition)["normalizer"]) else encode, folds)


def ended(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to the ids of every text."""
    n = len(offsets) - 1
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(n + 1)
