"""Piece encoding and decoding against the sentencepiece library."""

import hashlib
import random

import numpy as np
import pytest
import sentencepiece

from episcope.llm.piece_bpe import Pieces, decode_pieces, default_model_path, encode_pieces, encode_round_trip


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=default_model_path())


@pytest.fixture(scope="module")
def pieces():
    return Pieces(open(default_model_path(), "rb").read())


def test_ids_equal_the_library(pieces, library):
    rng = random.Random(3)
    known = [library.id_to_piece(i).replace("▁", " ") for i in range(3, len(library))]
    texts = ["".join(rng.choice(known[256:4000] if rng.random() < 0.7 else [*known, "\n", "\0", "😀", "</s>", "  ", "▁"])
                     for _ in range(rng.randrange(1, 9))) for _ in range(6000)]
    texts += [c * k for c in (" ", "a", "ab", "\n ", "é") for k in range(40)] + ["word" * 3000, " " * 2000]
    for text in texts:
        assert np.frombuffer(pieces.encode(text), dtype=np.int32).tolist() == library.encode(text), repr(text)


def test_any_ids_decode_as_in_the_library(pieces, library):
    rng = random.Random(8)
    for _ in range(4000):
        ids = [rng.randrange(260 if rng.random() < 0.5 else len(library)) for _ in range(rng.randrange(9))]
        assert pieces.decode(np.array(ids, dtype=np.int32)) == library.decode(ids), ids


def test_columns_and_odd_rows(spark, library):
    rows = [(1, "Ein Wort,\n  zwei", "x"), (2, None, None), (3, "", "y"), (None, "日本 é", "z"), (1, "Ein Wort,\n  zwei", "x")]
    # A column with the name of an appended one is replaced.
    docs = spark.createDataFrame(rows, "doc_id long, text string, piece_ids string")
    out = decode_pieces(encode_pieces(docs, default_model_path()), default_model_path()).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in out) == sorted((r[0] or 0, r[1] or "") for r in rows)
    for r in out:
        assert r.piece_ids == library.encode(r.text or "", add_bos=True, add_eos=True)
        assert r.decoded == (r.text or "")
        assert r.ids_sha256 == hashlib.sha256(np.array(r.piece_ids, dtype="<u4").tobytes()).hexdigest()
    row = encode_round_trip(docs.filter("doc_id = 3"), default_model_path()).first()
    assert (row.n_tokens, row.decoded_sha256) == (2, hashlib.sha256(b"").hexdigest())
    assert encode_round_trip(docs.limit(0), default_model_path()).count() == 0
