"""Token operators against the tokenizer libraries themselves."""

from __future__ import annotations

import base64
import json
import os
import tracemalloc
import zlib
from array import array
from hashlib import sha256

import pyarrow as pa
import pytest

from filingspark.llm import byte_bpe, packing, token_counts, token_store
from filingspark.llm.pieces import PieceCodes, text_buffer
from filingspark.llm.tokens import PLAIN, keeps_plain, library_codes, tokenizer_file

# Texts made up to be awkward: blanks of all kinds, contractions, special-token strings, no spaces at all.
TEXTS = [None, "", " ", "  a", "a  b", "a\n\nb\nc", "a \n b", "x y  z  w", "don't we'll 'tis\n's", "Ünïcödé Σίσυφος ΟΔΟΣ",
         "日本 語 です\n次", "<|endoftext|> a", "tab\t x\r\n", "é ́b", "THE the The THE.", "1 22 333\n4 5!!\n?", "a\n", "x" * 3000,
         "the quick brown fox " * 700, "the quick brown fox", "the quick brown fox"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", "other") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start string").repartition(3)


def library_ids(name: str, texts: list = TEXTS) -> list[list[int]]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    tokenizer.encode_special_tokens = True
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]


def test_token_store_round_trip(spark, documents, tmp_path):
    path = str(tmp_path / "ids")
    token_store.write_token_store(documents, path, tokenizer_file("word_bpe_49k.json"), 2)
    found = {r.doc_id: r for r in token_store.read_token_store(spark, path).collect()}
    start = 0
    for i, ids in enumerate(library_ids("word_bpe_49k.json")):
        assert (found[i].start, found[i].n_tokens, found[i].ids) == (start, len(ids), ids)
        start += len(ids)
    plan = token_store.read_token_store(spark, path).where("doc_id = 3")._jdf.queryExecution().toString()
    assert "EqualTo(doc_id,3)" in plan


def test_regular_words_keep_their_own_ids(spark):
    # Two made-up words whose letters follow the parity of one-bits: sums weighted by powers can't tell them apart.
    words = ["".join(letters[i.bit_count() % 2] for i in range(1024)) for letters in ("ab", "ba")]
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        with open(tokenizer_file(name), "rb") as file:
            ids, at = library_codes(file.read())(*text_buffer(pa.array(words)))
        assert [[*ids[a:b].tolist(), 2] for a, b in zip(at, at[1:])] == library_ids(name, words)
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(spark.createDataFrame(list(enumerate(words)), "doc_id long, text string").coalesce(1), path)
    found = {r.doc_id: r.decoded_sha256 for r in byte_bpe.round_trip_digests(encoded, path).collect()}
    assert found == {i: sha256(w.encode()).hexdigest() for i, w in enumerate(words)}


def test_plain_texts_are_not_normalized():
    with open(tokenizer_file("word_bpe_49k.json"), "rb") as file:
        described = json.loads(file.read())["normalizer"]
    assert keeps_plain(described)
    for other in (None, {"type": "Prepend", "prepend": "_"}, {"type": "Replace", "pattern": {"String": " "}, "content": "_"}):
        assert not keeps_plain(other) and not keeps_plain({"type": "Sequence", "normalizers": [described, other]})
    assert all(map(PLAIN, ["a", " a", "it's", "~1!"])) and not any(map(PLAIN, ["", " ", "  a", "a b", "A", "a\n", "\ta", "é", "\x7f"]))


def test_pieces_are_remembered_in_little_memory():
    # Words made up for the test: numbers in letters, all different.
    words = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(250_000)]
    asked = []

    def encode(texts):
        asked.append(len(texts))
        return [[len(x), *x.strip().encode()[:2]] for x in texts]

    codes, (data, offsets) = PieceCodes(encode), text_buffer(pa.array([" ".join(words[i:i + 1000]) for i in range(0, len(words), 1000)]))
    tracemalloc.start()
    first = codes(data, offsets)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(asked) == len(words) and max(asked) <= 5000
    assert held - sum(x.nbytes for x in first) < 100 * len(words)
    again = codes(data, offsets)
    assert sum(asked) == len(words)
    assert all((a == b).all() for a, b in zip(first, again))


def test_forgotten_pieces_are_encoded_again():
    # Words made up for the test.
    texts = [" ".join(f"w{(i * j) % 97}x" for j in range(i)) for i in range(60)]

    def encode(pieces):
        return [list(x.encode()) for x in pieces]

    codes = PieceCodes(encode, limit=20)
    for text in texts + texts[::-1]:
        ids, at = codes(*text_buffer(pa.array([text, None, text])))
        assert bytes(ids.tolist()).decode() == text + text and at.tolist() == [0, len(text), len(text), 2 * len(text)]


def test_byte_bpe_equals_tiktoken(documents):
    import tiktoken

    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode_documents(documents, path)
    found = {r.doc_id: r for r in byte_bpe.round_trip_digests(encoded, path).collect()}
    for i, text in enumerate(TEXTS):
        ids = own.encode_ordinary(text or "")
        assert found[i].n_tokens == len(ids), text
        assert found[i].ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == sha256((text or "").encode()).hexdigest()


def test_unigram_counts_equal_the_library(documents):
    from tokenizers import Tokenizer, models, pre_tokenizers

    path = tokenizer_file("piece_bpe_32k.model")
    with open(path, "rb") as file:
        pieces = token_counts.unigram_vocabulary(file.read())
    vocabulary = [("<unk>", 0.0), *pieces, *((f"<0x{i:02X}>", 0.0) for i in range(256))]
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never", split=False)
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents, path).collect()}
    for i, text in enumerate(TEXTS):
        assert found[i] == len(library.encode(" " + text if text else "", add_special_tokens=False).ids), text


def test_packing(spark, documents, tmp_path):
    path = str(tmp_path / "pieces")
    packing.token_pieces(documents, tokenizer_file("byte_bpe_50k.json"), 2, 1024).write.parquet(path)
    rows = packing.pack(spark.read.parquet(path), ["doc_id", "piece"], 1024).orderBy("doc_id", "piece").collect()
    wanted = []
    for i, ids in enumerate(library_ids("byte_bpe_50k.json")):
        start, size = 0, len(ids) % 1024 or 1024
        while start < len(ids):
            wanted.append((i, start, size, zlib.crc32(array("I", ids[start:start + size]).tobytes())))
            start, size = start + size, 1024
    assert [(r.doc_id, r.start, r.length, r.ids_crc32) for r in rows] == wanted
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024
    assert len(filled) == -(-sum(r.length for r in rows) // 1024)


def test_planned_runs_fill_exactly():
    runs = packing.planned_runs({7: 1000, 3: 1000, 10: 5}, 10).tolist()
    # five full sequences, then a thousand with a seven at 0 and a three at 7
    assert runs == [[3, 0, 5, 1, 7], [7, 0, 5, 1, 0], [10, 0, 0, 1, 0]]


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.encode_documents(empty, tokenizer_file("byte_bpe_multi_50k.tiktoken")).count() == 0
    assert token_counts.count_tokens(empty, tokenizer_file("piece_bpe_32k.model")).count() == 0
    token_store.write_token_store(empty, str(tmp_path / "ids"), tokenizer_file("word_bpe_49k.json"), 2)
    assert token_store.read_token_store(spark, str(tmp_path / "ids")).count() == 0
    pieces = packing.token_pieces(empty, tokenizer_file("byte_bpe_50k.json"), 2, 8)
    assert packing.pack(pieces, ["doc_id", "piece"], 8).count() == 0
    assert os.path.isdir(tmp_path / "ids")
