"""Texts of an Arrow batch as one byte buffer, cut into pieces that are numbered by content.

Word-like pieces of a corpus repeat a lot, so the text operators do their per-piece work once for
each distinct piece of a slice and spread the result over all its occurrences with array
operations.  Pieces are told apart by a 64-bit hash of their bytes, in which every byte counts by a
number drawn for it and its place, so no regular text can make hashes agree.  Where ids are reused, a
second hash has to agree as well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Bytes of text handled at once; a single longer text is handled whole.
SLICE_BYTES = 2 << 20
STRETCH_BYTES = 1 << 15
BATCH_ROWS = 1000
# Pieces encoded at once: a tokenizer's own record of a piece takes far more memory than its ids.
ENCODED_PIECES = 4096

# A remembered piece: its two hashes, where its ids stand, and when it was last met.
_KNOWN = np.dtype([("hash", np.uint64), ("second", np.uint64), ("start", np.int64), ("size", np.int32), ("turn", np.int32)])
_rng = np.random.default_rng(20_11)
_BYTE = _rng.integers(1, 1 << 63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)

SPACE, NEWLINE = 0x20, 0x0A
# Bytes that begin a character which is certainly not white space: printable ASCII and the
# lead bytes of U+00C0 to U+07FF.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True
_SOLID[0xC3:0xE0] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20
_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!\"#$%&()*+,-./:;<=>?@[]_{|}~")] = True


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the n + 1 offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or not len(at):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


@contextmanager
def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """Jobs run in this block send at most ``rows`` rows to Python at once.

    Spark holds a batch of whole texts several times over, outside its heap and in the Python worker.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches in parts of about ``limit`` bytes of text, so memory doesn't follow the batch size."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0)
        part = np.cumsum(size.to_numpy(zero_copy_only=False).astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)


def text_parts(data: np.ndarray, offsets: np.ndarray, limit: int, inner: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """A text buffer in parts of about ``limit`` bytes: (number of the first text, bytes, offsets of the texts in them).

    Long texts are cut too, before a byte that isn't marked in ``inner`` (a table of 256 flags), and
    then appear in several parts.
    """
    low = 0
    while low < len(data):
        high = min(low + limit, len(data))
        if high < len(data):
            places = np.flatnonzero(~inner[data[low + 1:high + 1]])
            while not len(places) and high < len(data):
                before, high = high, min(high + limit, len(data))
                places = np.flatnonzero(~inner[data[before + 1:high + 1]]) + before - low
            high = low + 1 + int(places[-1]) if len(places) else len(data)
        first, last = np.searchsorted(offsets, low, side="right") - 1, np.searchsorted(offsets, high)
        yield int(first), data[low:high], np.clip(offsets[first:last + 1], low, high) - low
        low = high


def scored_texts(schema: str, score: Callable[[pa.Array], pa.Array], limit: int = SLICE_BYTES) -> Callable[[str], Column]:
    """A column function that applies ``score`` to the texts of a column, about ``limit`` bytes of them at a time.

    Only the texts are sent to Python; the other columns of their rows stay where they are.
    """
    @F.arrow_udf(schema)
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [score(part.column(0)) for part in text_slices(iter([pa.record_batch({"text": column})]), "text", limit)]
            yield pa.concat_arrays(parts or [score(column)])

    return scored


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Cut texts where every supported tokenizer cuts too, keeping a space with what follows it.

    A cut lies before a space that follows another character and precedes a solid one, before a
    punctuation mark that follows an ASCII letter, and on both sides of a lone line break.
    Tokens never cross such a place, so the tokens of a text are those of its pieces in turn.
    """
    begins = np.zeros(len(data), bool)
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    if len(data) > 2:
        before, here, after = data[:-2], data[1:-1], _SOLID[data[2:]]
        begins[1:-1] |= (here == SPACE) & (before != SPACE) & after
        begins[1:] |= _MARK[data[1:]] & _LETTER[data[:-1]]
        lone = np.flatnonzero((here == NEWLINE) & after & (before > SPACE) & (before < 0x7F)) + 1
        begins[lone] = True
        begins[lone + 1] = True
    return np.flatnonzero(begins)


def piece_hashes(data: np.ndarray, starts: np.ndarray, ignore: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit content hash of each piece ``data[starts[i]:starts[i + 1]]``.

    Bytes marked in ``ignore`` (a table of 256 flags) don't count; they must end their piece.
    """
    return piece_prints(data, starts, ignore)[0]


def piece_prints(data: np.ndarray, starts: np.ndarray, ignore: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit hashes of each piece, as for :func:`piece_hashes`."""
    n = len(starts)
    first, second = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    # A stretch of pieces at a time, so the numbers drawn stay in the processor's cache.
    cuts = np.unique(np.append(np.searchsorted(starts, np.arange(0, len(data), STRETCH_BYTES)), n)).tolist()
    for i, j in zip([0, *cuts], cuts):
        if i < j:
            part = data[starts[i]:starts[j] if j < n else len(data)]
            at = starts[i:j] - starts[i]
            begin = np.repeat(at, np.diff(at, append=len(part)))
            with np.errstate(over="ignore"):
                drawn = mixed((np.arange(1, len(part) + 1) - begin).view(np.uint64) * _STEP ^ _BYTE[part])
                if ignore is not None:
                    drawn[ignore[part]] = 0
                first[i:j] = np.add.reduceat(drawn, at)
                drawn *= drawn >> np.uint64(31)
                second[i:j] = np.add.reduceat(drawn, at)
    return mixed(first), second


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a one-to-one mapping)."""
    with np.errstate(over="ignore"):
        x = x ^ (x >> np.uint64(32))
        for _ in range(2):
            x *= np.uint64(0xD6E8FEB86659FD93)
            x ^= x >> np.uint64(32)
        return x


def numbered(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number equal pieces alike: (number of each piece, the distinct hashes, where each first stands)."""
    codes, distinct = pd.factorize(hashes)
    first = np.empty(len(distinct), np.int64)
    first[codes[::-1]] = np.arange(len(codes) - 1, -1, -1)
    return codes, distinct, first


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``values[starts[i]:starts[i] + lengths[i]]`` one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - lengths), lengths)]


class PieceCodes:
    """Applies ``encode`` (texts to lists of ids) once to each distinct piece and remembers the ids.

    Up to ``limit`` pieces are remembered, in arrays sorted by hash that take some 50 bytes for each.
    Beyond that, the half that wasn't met for longest is forgotten, which costs time only.  Set
    ``fold_case`` if A-Z get the same ids as a-z.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]]], fold_case: bool = False, limit: int = 400_000):
        self._encode, self._fold_case, self._limit, self._turn = encode, fold_case, limit, 0
        self._ids = np.zeros(0, np.uint32)
        # The last hash is the largest there is, so a search always ends at a row.
        self._known = np.array([(0xFFFFFFFFFFFFFFFF, 0, 0, 0, 0)], _KNOWN)

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts as uint32, and the n + 1 offsets of each text's ids."""
        if self._fold_case:
            data = LOWER[data]
        starts = piece_starts(data, offsets)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(offsets), np.int64)
        hashes, second = piece_prints(data, starts)
        codes, distinct, first = numbered(hashes)
        unlike = (second != second[first][codes]).any()
        if unlike:  # different pieces share a hash: take each piece by itself
            codes, distinct, first = np.arange(len(starts)), hashes, np.arange(len(starts))
        self._turn += 1
        place = np.searchsorted(self._known["hash"], distinct)
        rows = self._known[place]
        taken = rows["hash"] == distinct
        met = taken & (rows["second"] == second[first])
        self._known["turn"][place[met]] = self._turn
        missing = np.flatnonzero(~met)
        if len(missing):
            low, high = starts[first[missing]], np.append(starts, len(data))[first[missing] + 1]
            raw = data.tobytes()
            parts = [self._encoded(raw, low[i:i + ENCODED_PIECES], high[i:i + ENCODED_PIECES]) for i in range(0, len(missing), ENCODED_PIECES)]
            new, sizes = (np.concatenate(x) for x in zip(*parts))
            rows["hash"][missing], rows["second"][missing], rows["turn"][missing] = distinct[missing], second[first[missing]], self._turn
            rows["start"][missing], rows["size"][missing] = len(self._ids) + np.cumsum(sizes) - sizes, sizes
            self._ids = np.concatenate((self._ids, new))
        each = rows["size"][codes].astype(np.int64)
        ids = gathered(self._ids, rows["start"][codes], each)
        # A piece whose hash is taken by another one is encoded each time.
        new = np.flatnonzero(~taken)
        if len(new) and not unlike:
            self._remember(rows[new], place[new])
        before = np.concatenate(([0], np.cumsum(each)))
        return ids, before[np.searchsorted(starts, offsets)]

    def _encoded(self, raw: bytes, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the pieces ``raw[low[i]:high[i]]`` in turn, and how many each has."""
        found = self._encode([raw[a:b].decode("utf-8") for a, b in zip(low.tolist(), high.tolist())])
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes

    def _remember(self, new: np.ndarray, place: np.ndarray) -> None:
        """Insert rows whose ids stand in ``_ids`` already, each before the row at its ``place``."""
        order = np.argsort(new["hash"])
        known = np.insert(self._known, place[order], new[order])
        if len(known) > self._limit:
            latest = np.argsort(known["turn"][:-1], kind="stable")[-(self._limit // 2):]
            known = known[np.append(np.sort(latest), len(known) - 1)]
        sizes = known["size"].astype(np.int64)
        if 2 * int(sizes.sum()) < len(self._ids):
            self._ids = gathered(self._ids, known["start"], sizes)
            known["start"] = np.cumsum(sizes) - sizes
        self._known = known
