"""Byte-level BPE by longest matches: encoding in linear time, and decoding.

The vocabulary's byte strings, read as Latin-1, form an Aho-Corasick automaton that lists every
token at every place of a word.  Encoding takes the longest token that fits the one before it and
steps back where none does.  Two neighbours fit if merging their bytes alone gives back the same
two tokens; a sequence whose neighbours all fit is the one that the merge order produces.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from filingspark.llm.pieces import PieceCodes, gathered, text_buffer, text_slices
from filingspark.llm.tokens import shipped

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBPE:
    """A vocabulary of byte strings with ranks; all 256 single bytes must be among them."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks, self._split, self._fit = ranks, regex.compile(split), {}
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._all = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._all.add_word(token.decode("latin-1"), (len(token), rank))
        self._all.make_automaton()
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        self._sizes, self._starts = sizes, np.cumsum(sizes) - sizes
        self._bytes = np.frombuffer(b"".join(self._tokens[r] for r in sorted(self._tokens)), np.uint8)

    def _merged(self, text: bytes) -> list[bytes]:
        """The plain merge order on a short text."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, len(self.ranks) * 2), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if parts[i] + parts[i + 1] not in self.ranks:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits(self, left: int, right: int) -> bool:
        known = self._fit.get((left, right))
        if known is None:
            if len(self._fit) > 1_000_000:
                self._fit.clear()
            pair = [self._tokens[left], self._tokens[right]]
            known = self._fit[left, right] = self._merged(pair[0] + pair[1]) == pair
        return known

    def word(self, word: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if word in self.ranks:
            return [self.ranks[word]]
        here: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, (size, rank) in self._all.iter(word.decode("latin-1")):
            here[end + 1 - size].append((size, rank))  # shorter ones first, as ends ascend
        ids: list[int] = []
        taken: list[tuple[int, int]] = []
        dead, at, k = set(), 0, len(here[0])
        while at < len(word):
            k -= 1
            if k < 0:
                dead.add(at)
                at, k = taken.pop()
                ids.pop()
                continue
            size, rank = here[at][k]
            if at + size not in dead and (not ids or self._fits(ids[-1], rank)):
                ids.append(rank)
                taken.append((at, k))
                at += size
                k = len(here[at]) if at < len(word) else 0
        return ids

    def encode(self, text: str) -> list[int]:
        return [i for match in self._split.findall(text) for i in self.word(match.encode("utf-8"))]

    def decode(self, ids: np.ndarray) -> bytes:
        return gathered(self._bytes, self._starts[ids], self._sizes[ids]).tobytes()


@lru_cache(maxsize=2)
def rank_file_codes(content: bytes) -> tuple[ByteBPE, PieceCodes]:
    """The coder of a rank file (a base64 byte string and its rank on each line), kept by each Python worker."""
    coder = ByteBPE({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token})
    return coder, PieceCodes(lambda texts: [coder.encode(x) for x in texts])


def encode_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, ids) of every text in ``documents``, by the rank file ``ranks``.

    A null text counts as empty and gives no ids; rows that share a doc_id all stay.
    """
    content = shipped(documents.sparkSession, ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, codes = rank_file_codes(content.value)
        for batch in text_slices(batches, "text"):
            ids, at = codes(*text_buffer(batch.column(1)))
            yield pa.record_batch({"doc_id": batch.column(0), "ids": pa.ListArray.from_arrays(
                pa.array(at.astype(np.int32)), pa.array(ids.view(np.int32)))})

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def round_trip_digests(encoded: DataFrame, ranks: str) -> DataFrame:
    """Decode (doc_id, ids) and return (doc_id, n_tokens, ids_sha256, decoded_sha256).

    The first digest is of the decimal ids joined by commas, the second of the decoded bytes.
    """
    content = shipped(encoded.sparkSession, ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, _ = rank_file_codes(content.value)
        names = [str(i) for i in range(len(coder._sizes))]
        for batch in batches:
            column = batch.column(1)
            at, ids = column.offsets.to_numpy(), column.values.to_numpy()
            each = [ids[a:b] for a, b in zip(at.tolist(), at[1:].tolist())]
            yield pa.record_batch({
                "doc_id": batch.column(0), "n_tokens": pa.array([len(x) for x in each], pa.int64()),
                "ids_sha256": pa.array([sha256(",".join([names[i] for i in x.tolist()]).encode()).hexdigest() for x in each], pa.string()),
                "decoded_sha256": pa.array([sha256(coder.decode(x)).hexdigest() for x in each], pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
