"""Byte-level BPE against the tiktoken library, and its round trip."""

import hashlib
import random

import numpy as np
import pytest
import tiktoken

from episcope.llm.byte_bpe import Vocabulary, decode_tokens, default_ranks_path, encode_round_trip, encode_texts
from episcope.llm.pretokens import stretches

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["'", "s", "t", "re", "ve", "l", "ll", "m", "d", " ", "  ", "\n", "\t", "a", "é", "1", "٣", "!",
         " ", "　", "😀", "日本", "\x1c", "\x00", "S", "''", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(default_ranks_path())


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_ids_equal_the_library(vocabulary, library):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(30))) for _ in range(4000)]
    texts += ["", "'" * 700, "a" * 3000, "ab" * 2000, " " * 900, "x" * 96 + "y"]
    for text, packed in zip(texts, vocabulary.encode(texts)):
        assert np.frombuffer(packed, np.int32).tolist() == library.encode_ordinary(text), repr(text)


def test_long_texts_are_cut_between_tokens(vocabulary, library, monkeypatch):
    rng = random.Random(6)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(200))) for _ in range(1500)] + ["a" * 50, " " * 50 + "b", "'" * 50 + "s", ""]
    for text in texts:
        parts = list(stretches(text, 7))
        assert "".join(parts) == text
        assert [i for part in parts for i in library.encode_ordinary(part)] == library.encode_ordinary(text), repr(text)
    monkeypatch.setattr("episcope.llm.byte_bpe.STRETCH", 100)
    assert [np.frombuffer(p, np.int32).tolist() for p in vocabulary.encode(texts)] == list(map(library.encode_ordinary, texts))
    assert max(map(len, stretches("日本語。" * 300, 100))) <= 100


def test_offsets_and_round_trip_with_odd_rows(spark, library):
    rows = [(1, "It's  fine,\nno?", "x"), (2, None, None), (3, "", "y"), (None, "日本 é", "z"), (1, "It's  fine,\nno?", "x")]
    # A column with the name of an appended one is replaced.
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    out = decode_tokens(encode_texts(docs, default_ranks_path()), default_ranks_path()).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in out) == sorted((r[0] or 0, r[1] or "") for r in rows)
    for r in out:
        data = (r.text or "").encode()
        assert bytes(r.decoded) == data
        starts = [0, *r.token_ends][:-1]
        assert r.token_ids == library.encode_ordinary(r.text or "")
        assert [data[a:b] for a, b in zip(starts, r.token_ends)] == [
            library.decode_single_token_bytes(i) for i in r.token_ids]


def test_digests_and_empty_table(spark):
    docs = spark.createDataFrame([(7, "a b")], "doc_id long, text string")
    row = encode_round_trip(docs, default_ranks_path()).first()
    ids = encode_texts(docs, default_ranks_path()).first().token_ids
    assert row.n_tokens == len(ids)
    assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert row.decoded_sha256 == hashlib.sha256(b"a b").hexdigest()
    assert encode_round_trip(docs.limit(0), default_ranks_path()).count() == 0
