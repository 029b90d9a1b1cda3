"""Token counts under a unigram vocabulary, without building the tokens.

An Aho-Corasick automaton lists the vocabulary's pieces at every place of a word, and dynamic
programming carries the best score and its number of pieces from end to end.  The rules are those
of the ``tokenizers`` library's unigram model with byte fallback: of equal scores the longer last
piece wins, and a character without a piece of its own may stand for itself at the lowest score
less ten, counting one token for each of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from filingspark.llm.pieces import PieceCodes, text_buffer, text_slices
from filingspark.llm.tokens import shipped

SPACE_MARK = "▁"
# Score that vocabulary files give to pieces no text may use by itself, such as runs of spaces.
UNUSED_SCORE = -1e9


def unigram_vocabulary(model: bytes) -> list[tuple[str, float]]:
    """The text pieces of a sentencepiece file with their scores."""
    from sentencepiece import SentencePieceProcessor

    m = SentencePieceProcessor(model_proto=model)
    return [(m.id_to_piece(i), m.get_score(i)) for i in range(m.get_piece_size())
            if not (m.is_control(i) or m.is_unknown(i) or m.is_unused(i) or m.is_byte(i)) and m.get_score(i) > UNUSED_SCORE]


class UnigramCounter:
    """Counts the pieces of the best segmentation of short texts."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        self._single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self._unknown = min(score for _, score in vocabulary) - 10.0

    def count(self, text: str) -> int:
        text = text.replace(" ", SPACE_MARK)
        ending: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, match in self._pieces.iter(text):
            ending[end].append(match)
        best, number = [0.0], [0]
        for end, matches in enumerate(ending):
            score, size, n = None, 0, 0
            for length, own in matches:
                start = end + 1 - length
                new = best[start] + own
                if score is None or new > score or new == score and length > size:
                    score, size, n = new, length, number[start] + 1
            if text[end] not in self._single:
                new = best[end] + self._unknown
                if score is None or new > score:
                    score, n = new, number[end] + len(text[end].encode("utf-8"))
            best.append(score)
            number.append(n)
        return number[-1]


@lru_cache(maxsize=2)
def _counts(model: bytes) -> PieceCodes:
    counter = UnigramCounter(unigram_vocabulary(model))
    return PieceCodes(lambda texts: [(counter.count(x),) for x in texts])


def count_tokens(documents: DataFrame, model: str) -> DataFrame:
    """(doc_id, n_tokens) of every text in ``documents``, by the sentencepiece file ``model``.

    A text that isn't empty begins with a space of its own, as the vocabulary expects.  Null and
    empty texts have no tokens; rows that share a doc_id all stay.
    """
    content = shipped(documents.sparkSession, model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counts(content.value)
        for batch in text_slices(batches, "text"):
            text = pc.fill_null(batch.column(1), "")
            spaced = pc.if_else(pc.equal(text, ""), "", pc.binary_join_element_wise(" ", text, ""))
            each, at = counts(*text_buffer(spaced))
            total = np.concatenate(([0], np.cumsum(each, dtype=np.int64)))
            yield pa.record_batch({"doc_id": batch.column(0), "n_tokens": pa.array(np.diff(total[at]))})

    return documents.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")
