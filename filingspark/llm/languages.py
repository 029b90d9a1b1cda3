"""Language of texts by a linear-chain conditional random field over their words.

Every word gets a label, so texts that switch between languages are followed from word to word.
A word is known by its parts: byte n-grams, those at its ends (affixes), and the word itself.
Transitions between the labels are learnt as well, from chains in which spans of different texts
follow one another.  Forward and backward messages give each word's chances; the text's language
is the one with the largest sum.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from filingspark.llm.pieces import gathered, mixed, numbered, piece_hashes, scored_texts, text_buffer, text_parts
from filingspark.llm.training import Adam, labelled_sample

BUCKETS = 1 << 16
GRAMS = (2, 3, 4)
# Labelled texts that the field is fitted on, at most.
TRAINING_ROWS = 400
STEPS = 25
SPAN_WORDS = 24
BLOCK = 128
PART_BYTES = 1 << 19
UNKNOWN = "und"

_WORD = np.zeros(256, bool)
_WORD[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_rng = np.random.default_rng(3)
_GRAM = _rng.integers(1, 1 << 63, (max(GRAMS), 256), dtype=np.uint64)


def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all words (letters in a row), the offsets of each text's words, and each distinct word's
    features as two rows, words and buckets."""
    letter = _WORD[data]
    begins = letter.copy()
    begins[1:] &= ~letter[:-1]
    inner = offsets[:-1][np.diff(offsets) > 0]
    begins[inner] = letter[inner]
    ends = letter.copy()
    ends[:-1] &= ~letter[1:]
    ends[inner[inner > 0] - 1] = letter[inner[inner > 0] - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    codes, distinct, first = numbered(piece_hashes(data, starts, ~_WORD))
    size = (stops - starts)[first]
    # the distinct words, one after another, each between two blanks
    spaced = np.full(int((size + 2).sum()), 0x20, np.uint8)
    begin = np.cumsum(size + 2) - size - 2
    spaced[gathered(np.arange(len(spaced)), begin + 1, size)] = gathered(data, starts[first], size)
    word, place = np.repeat(np.arange(len(size)), size + 2), np.arange(len(spaced))
    end = (begin + size + 2)[word]
    parts = [np.stack((np.arange(len(size)), (distinct % np.uint64(BUCKETS)).astype(np.int64)))]
    with np.errstate(over="ignore"):
        for n in GRAMS:
            fits = np.flatnonzero(place + n <= end)
            total = sum((_GRAM[j][spaced[fits + j]] for j in range(n)), np.full(len(fits), n, np.uint64))
            parts.append(np.stack((word[fits], (mixed(total) % np.uint64(BUCKETS)).astype(np.int64))))
    return codes, np.searchsorted(starts, offsets), np.concatenate(parts, axis=1)


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)


def forward(moves: np.ndarray, emissions: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The message after each of n words, each with sum 1: the one before it times ``moves``, weighed by the
    word's ``emissions``.  Words marked ``first`` don't depend on the one before.

    The words are cut into blocks whose products are taken side by side, so the time in Python
    follows the number of blocks even if all words belong to one text.
    """
    n, k = emissions.shape
    blocks = -(-n // BLOCK)
    # Place in the block comes first and the blocks last, so every step runs along all blocks at once.
    seen = np.ones((k, blocks * BLOCK))
    seen[:, :n] = emissions.T
    seen = np.ascontiguousarray(seen.reshape(k, blocks, BLOCK).transpose(2, 0, 1))
    begins = np.flatnonzero(first)
    begins = [begins[begins % BLOCK == t] // BLOCK for t in range(BLOCK)]

    def moved(x: np.ndarray, t: int) -> np.ndarray:
        y = moves.T @ x
        y[..., begins[t]] = x[..., begins[t]].sum(axis=1, keepdims=True) / k
        y *= seen[t]
        y /= y.sum(axis=(0, 1))
        return y

    product = np.repeat(np.eye(k)[..., None], blocks, axis=2)
    for t in range(BLOCK):
        product = moved(product, t)
    message, entering = np.full(k, 1 / k), np.empty((1, k, blocks))
    for b in range(blocks):
        entering[0, :, b] = message
        message = message @ product[..., b]
        message = message / message.sum()
    out = np.empty((BLOCK, k, blocks))
    for t in range(BLOCK):
        entering = moved(entering, t)
        out[t] = entering[0]
    return out.transpose(2, 0, 1).reshape(blocks * BLOCK, k)[:n]


@dataclass
class RandomField:
    """``weights`` of the word features and ``moves`` between labels, both as log weights."""

    labels: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def emissions(self, features: np.ndarray, words: int) -> np.ndarray:
        """Weight of each label for each distinct word."""
        word, bucket = features
        total = np.stack([np.bincount(word, own.take(bucket), minlength=words) for own in np.ascontiguousarray(self.weights.T)], axis=1)
        return np.exp(total - total.max(axis=1, keepdims=True)) + 1e-12

    def messages(self, emissions: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(forward, backward, chances of the labels) of each word in chains; ``first`` marks the words that begin one.

        The backward message includes the word's own emissions, as the forward one does.
        """
        moves = _scaled(np.exp(self.moves)[None])[0]
        before = forward(moves, emissions, first)
        after = forward(moves.T, emissions[::-1], np.append(first[1:], True)[::-1])[::-1]
        return before, after, _scaled(before * after / emissions)


def fitted(texts: list[str], labels: list[str]) -> RandomField:
    """Fit the field to texts of known languages by the likelihood of their words' labels."""
    names = sorted(set(labels))
    codes, at, features = words_of(*text_buffer(pc.utf8_lower(pa.array(texts, pa.string()))))
    gold = np.repeat(np.array([names.index(x) for x in labels], np.int64), np.diff(at))
    spans = -(-len(codes) // SPAN_WORDS)
    order = np.random.default_rng(5).permutation(spans)
    order = (order[:, None] * SPAN_WORDS + np.arange(SPAN_WORDS)).ravel()
    order = order[order < len(codes)]
    codes, gold, n, k = codes[order], gold[order], len(order), len(names)
    first = np.arange(n) % (SPAN_WORDS * 20) == 0
    words = int(features[0].max()) + 1 if features.size else 0
    field = RandomField(names, np.zeros((BUCKETS, k)), np.zeros((k, k)))
    truth, inner = np.eye(k)[gold], ~first[1:]
    went = np.zeros((k, k))
    np.add.at(went, (gold[:-1][inner], gold[1:][inner]), 1)
    adam = Adam([field.weights, field.moves], 0.1)
    for _ in range(STEPS if n else 0):
        before, after, chances = field.messages(field.emissions(features, words)[codes], first)
        error, moves = chances - truth, np.exp(field.moves)
        left, right = before[:-1][inner], after[1:][inner]
        pairs = (left / ((left @ moves) * right).sum(axis=1, keepdims=True)).T @ right * moves
        by_word = [np.bincount(codes, error[:, i], minlength=words) for i in range(k)]
        slope = np.stack([np.bincount(features[1], x.take(features[0]), minlength=BUCKETS) for x in by_word], axis=1)
        adam.step([slope / n + 1e-6 * field.weights, (pairs - went) / n + 1e-6 * field.moves])
    return field


def language_of(field: RandomField, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and its share of the words' chances for each text; ``und`` and 0 where no letter stands.

    A long text is read in parts that begin new chains, and its words' chances are added up over them.
    """
    lower = pc.utf8_lower(pc.fill_null(column, ""))
    n, k = len(lower), len(field.labels)
    total, words, letters = np.zeros((n, k)), np.zeros(n, np.int64), np.zeros(n, np.int64)
    for row, data, offsets in text_parts(*text_buffer(lower), PART_BYTES, _WORD):
        codes, at, features = words_of(data, offsets)
        if not len(codes) or not k:
            continue
        first, rows = np.zeros(len(codes), bool), slice(row, row + len(offsets) - 1)
        first[at[:-1][np.diff(at) > 0]] = True
        chances = field.messages(field.emissions(features, int(codes.max()) + 1)[codes], first)[2]
        sums = np.concatenate((np.zeros((1, k)), np.cumsum(chances, axis=0)))
        total[rows] += sums[at[1:]] - sums[at[:-1]]
        words[rows] += np.diff(at)
        plain = np.concatenate(([0], np.cumsum(_WORD[data] & (data < 0x80))))
        letters[rows] += plain[offsets[1:]] - plain[offsets[:-1]]
    if not k:
        return [UNKNOWN] * n, np.zeros(n)
    some = letters > 0
    for i in np.flatnonzero(~some & (words > 0)).tolist():
        some[i] = any(map(str.isalpha, lower[i].as_py()))
    mean = total / np.maximum(words, 1)[:, None]
    best = mean.argmax(axis=1)
    return [field.labels[b] if s else UNKNOWN for b, s in zip(best.tolist(), some.tolist())], np.where(some, np.clip(mean.max(axis=1), 0, 1), 0.0)


def language_scorer(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Callable[[str], Column]:
    """A column function that gives the struct (lang_pred, score) of each text, learnt as for :func:`languages`."""
    sample = labelled_sample(documents, labels, training_rows)
    field = fitted(sample["text"].tolist(), sample["label"].tolist())

    def score(texts: pa.Array) -> pa.Array:
        found, share = language_of(field, texts)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(share, pa.float64())], ["lang_pred", "score"])

    return scored_texts("lang_pred string, score double", score)


def languages(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``documents``, from its whole text alone.

    ``labels`` (doc_id, label) names the documents to learn from; at most ``training_rows`` of them
    are used.  A text that is null or has no letter gets ``und`` and 0, as does every text if there are no labels.
    Rows that share a doc_id all stay.
    """
    found = language_scorer(documents, labels, training_rows)("text").alias("found")
    return documents.select("doc_id", found).select("doc_id", "found.lang_pred", "found.score")
