"""Alignment of two tokenizers against a plain count over all pairs of tokens."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
import tokenizers

from episcope.llm.token_alignment import Aligner, align_tokenizers, default_paths

PARTS = ["the", " and", "Zürich", "\n", "  ", "é", "日本", "😀", "1234", "don't", "<|endoftext|>", "</s>", " ", "\t", "ing"]


@pytest.fixture(scope="module")
def libraries():
    a_path, b_path = default_paths()
    a = tokenizers.Tokenizer.from_file(a_path)
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=b_path)


def plain(texts, libraries):
    """The same measures by their definitions, token by token."""
    a_library, b_library = libraries
    aligner = Aligner(*[open(path, "rb").read() for path in default_paths()])
    rows, held = [], Counter()
    for text in texts:
        a = a_library.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_library.encode(text) if text else []
        spans = []
        for ids, data in ((a, aligner.a.data), (b, aligner.b.data)):
            at, found = 0, []
            for i in ids:
                found.append((at, at := at + len(data[i]), i))
            spans.append(found)
            if b"".join(data[i] for i in ids) != f" {text}".encode():
                spans = [[], []]
                break
        ends = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for s, e, i in side if start <= s and e <= end) for side in spans)
                  for start, end in zip([0, *ends], ends)]
        links = [(i, j) for s, e, i in spans[0] for t, u, j in spans[1] if max(s, t) < min(e, u)]
        held.update(set(links))
        rows.append((len(spans[0]), len(spans[1]), groups, links))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return [(n_a, n_b, len(groups), len(links), sum(held[p] == most[p[0]] for p in links), sum(held[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in rows]


def test_equals_plain_count_with_odd_rows(spark, libraries):
    rng = random.Random(4)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(1, 25))) for _ in range(60)]
    texts += texts[:9] * 3 + ["", None, None, "a ▁ b", "word " * 400]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_links string")
    got = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(docs, *default_paths()).collect()}
    assert got == dict(enumerate(plain([t or "" for t in texts], libraries)))
    assert align_tokenizers(docs.limit(0), *default_paths()).count() == 0
