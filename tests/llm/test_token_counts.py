"""Tokens per part of a text against a count over single tokens."""

import tiktoken

from episcope.llm.byte_bpe import Vocabulary, default_ranks_path
from episcope.llm.token_counts import count_section_tokens, line_token_report

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXTS = ["one two\n\nthree 日本語 é\n", "\n\n\n", "no break", None, "", "a\nb", "x" * 3000 + "\n" + "y z " * 900]


def token_starts(text):
    """Code point in which each token starts."""
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=Vocabulary.load(default_ranks_path()).ranks, special_tokens={})
    out, at = [], 0
    for token in library.encode_ordinary(text):
        # A token that starts inside a character belongs to that character.
        before = text.encode()[:at].decode(errors="ignore")
        out.append(len(before))
        at += len(library.decode_single_token_bytes(token))
    return out


def test_lines(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, sections string")
    rows = line_token_report(docs, default_ranks_path()).collect()
    for i, text in enumerate(TEXTS):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.line or 0)
        if not text:
            assert [(r.line, r.document_tokens) for r in mine] == [(None, 0)]
            continue
        assert "".join(text[r.start:r.end] for r in mine) == text
        starts = token_starts(text)
        assert [r.n_tokens for r in mine] == [sum(r.start <= s < r.end for s in starts) for r in mine]
        assert sum(r.n_tokens for r in mine) == len(starts) == mine[0].document_tokens
    assert line_token_report(docs.limit(0), default_ranks_path()).count() == 0


def test_given_sections_may_overlap(spark):
    docs = spark.createDataFrame([(1, "alpha beta gamma", [("head", 0, 8), ("all", 0, 16), ("gap", 20, 30)]), (2, "a", None)],
                                 "doc_id long, text string, fields array<struct<name: string, start: long, end: long>>")
    rows = {r.doc_id: r for r in count_section_tokens(docs, default_ranks_path(), "fields").collect()}
    starts = token_starts("alpha beta gamma")
    assert [(s.name, s.n_tokens) for s in rows[1].sections] == [
        ("head", sum(s < 8 for s in starts)), ("all", len(starts)), ("gap", 0)]
    assert rows[2].sections == [] and rows[2].n_tokens == 1
