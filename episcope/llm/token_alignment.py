"""How the tokens of two tokenizers overlap, text by text and over a whole corpus.

Each distinct text is tokenised and aligned once; its pairs of overlapping
tokens count as often as the text occurs. Both tokenizers read a space and the
text. Every place where a token of either one ends closes exactly one overlap,
so overlaps, and the groups between common ends, follow from sorted ends alone.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.llm.columns import in_small_batches, pieces
from episcope.llm.hot_keys import join_values
from episcope.llm.piece_bpe import PIECE_MODEL, SPACE
from episcope.llm.stored import stored

BYTE_TOKENIZER = "byte_bpe_50k.json"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 1 << 20
ID_BITS = 20
# A pair with more than this share of all links is looked up by broadcast, so there are fewer such pairs than this.
FREQUENT = 1 << 20


def default_paths() -> tuple[str, str]:
    """The byte-level tokenizer and the piece model in the folder that ``TOKENIZER_DIR`` names."""
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_MODEL))


def byte_tokens(tokenizer: dict) -> dict[bytes, int]:
    """The bytes of each ordinary token of a byte-level BPE file.

    The file writes printable bytes as their Latin-1 characters, and the others,
    in order, as the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {token["content"] for token in tokenizer["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in tokenizer["model"]["vocab"].items() if t not in special}


class Tokens:
    """What is needed of a tokenizer's tokens: their bytes, and their ids as text before each kind of separator."""

    def __init__(self, data: dict[int, bytes], separators: str):
        count = max(data) + 1
        if count > 1 << ID_BITS:
            raise ValueError("too many tokens")
        self.data = [data.get(i, b"") for i in range(count)]
        self.sizes = np.array(list(map(len, self.data)))
        self.printed = [f"{i}{separator}".encode() for i in range(count) for separator in separators]

    def spells(self, ids: list[int], data: bytes) -> bool:
        return b"".join(map(self.data.__getitem__, ids)) == data


class Aligner:
    """Two loaded tokenizers: one of byte-level BPE (A), one of pieces (B)."""

    def __init__(self, byte_tokenizer: bytes, piece_model: bytes):
        self.files = byte_tokenizer, piece_model
        ranks = byte_tokens(json.loads(byte_tokenizer))
        self.byte_bpe = tiktoken.Encoding("tokens", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        surfaces = {i: self.pieces.id_to_piece(i) for i in range(len(self.pieces))}
        self.a = Tokens({i: token for token, i in ranks.items()}, ",|")
        self.b = Tokens({i: bytes([int(s[3:5], 16)]) if self.pieces.is_byte(i) else s.replace(SPACE, " ").encode()
                         for i, s in surfaces.items()}, ",;")

    def __reduce__(self):
        return Aligner, self.files

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of each text by both tokenizers; none where the tokens don't spell a space and the text."""
        a_ids = [self.byte_bpe.encode_ordinary(" " + t) if t else [] for t in texts]
        b_ids = self.pieces.encode(texts, num_threads=1)
        for k, text in enumerate(texts):
            data = f" {text}".encode()
            if not (self.a.spells(a_ids[k], data) and self.b.spells(b_ids[k], data)):
                a_ids[k] = b_ids[k] = []
        return a_ids, b_ids

    def align(self, texts: list[str]) -> list:
        """Measures of each text, and its distinct pairs of overlapping tokens with their overlaps."""
        a_lists, b_lists = self.encode(texts)
        a, b = (np.fromiter((i for ids in lists for i in ids), dtype=np.int64) for lists in (a_lists, b_lists))
        a_ends, b_ends = np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b])
        counts = np.array([list(map(len, a_lists)), list(map(len, b_lists))])
        last_a, last_b = np.cumsum(counts, axis=1)
        texts_end = np.concatenate([[0], a_ends])[last_a]

        links, groups = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends, assume_unique=True)
        n_links, n_groups = (np.diff(np.searchsorted(ends, texts_end, "right"), prepend=0) for ends in (links, groups))
        pair = a[np.searchsorted(a_ends, links)] << ID_BITS | b[np.searchsorted(b_ends, links)]
        owner = np.repeat(np.arange(len(texts)), n_links)
        distinct, times = np.unique(owner << 2 * ID_BITS | pair, return_counts=True)
        offsets = pa.array(np.searchsorted(distinct, np.arange(len(texts) + 1) << 2 * ID_BITS).astype(np.int32))
        pairs = [pa.ListArray.from_arrays(offsets, pa.array(values)) for values in (
            distinct & ((1 << 2 * ID_BITS) - 1), times.astype(np.int32))]
        return [*counts, n_groups, n_links, self._digests(a, a_ends, b, b_ends, groups, last_a + last_b), *pairs]

    def _digests(self, a, a_ends, b, b_ends, groups, lasts) -> list[str]:
        """Digest of each text's groups, written as ids of A, a bar, ids of B and a semicolon between groups."""
        a_group, b_group = np.searchsorted(groups, a_ends), np.searchsorted(groups, b_ends)
        closed_a, closed_b = (np.searchsorted(ends, groups, "right") for ends in (a_ends, b_ends))
        order = np.empty(len(a) + len(b), dtype=np.int64)
        # Before a token stand its own side's earlier tokens, and the other side's of earlier groups (B: also of this one).
        order[np.arange(len(a)) + np.concatenate([[0], closed_b])[a_group]] = 2 * a + np.isin(a_ends, groups)
        order[np.arange(len(b)) + closed_a[b_group]] = 2 * (b + len(self.a.data)) + np.isin(b_ends, groups)
        printed = [*self.a.printed, *self.b.printed]
        out, first = [], 0
        for last in lasts.tolist():
            text = b"".join(map(printed.__getitem__, order[first:last].tolist()))[:-1]
            out.append(sha256(text).hexdigest() if text else "")
            first = last
        return out


MEASURES = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


def align_texts(texts: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """Replace ``text`` by the measures of its alignment and its ``pairs`` with their ``times``; other columns stay."""
    files = [Path(path).read_bytes() for path in (byte_tokenizer, piece_model)]
    shared = texts.sparkSession.sparkContext.broadcast(Aligner(*files))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = shared.value
        for batch in batches:
            for piece in pieces(batch, "text", BLOCK_BYTES):
                made = aligner.align([t or "" for t in piece.column("text").to_pylist()])
                kept = piece.drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*kept.columns, *[x if isinstance(x, pa.Array) else pa.array(x) for x in made]],
                                                 names=[*kept.schema.names, *MEASURES, "pairs", "times"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    return in_small_batches(texts).mapInArrow(run, f"{kept}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                 "pairs array<long>, times array<int>")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``documents`` that hold it, and whether no other pair of its token of A has more (``best``)."""
    pair = aligned.select("copies", F.explode("pairs").alias("pair"))
    counts = stored(pair.groupBy("pair").agg(F.sum("copies").alias("documents")), "pair-counts")
    a_id = F.shiftright("pair", ID_BITS)
    most = counts.groupBy(a_id.alias("a_id")).agg(F.max("documents").alias("most"))
    # One row for each token of A at most.
    return (counts.withColumn("a_id", a_id).join(F.broadcast(most), "a_id")
            .select("pair", "documents", (F.col("documents") == F.col("most")).alias("best")))


def _text_key() -> Column:
    return F.sha2(F.col("text").cast("binary"), 256).alias("text_key")


def align_tokenizers(documents: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """How two tokenizers split each document, and how usual the pairs of its overlapping tokens are.

    Per row of ``documents``: ``doc_id``; tokens of A and B (``n_a``, ``n_b``);
    ``n_groups`` between common token ends; ``n_links``, the overlaps of a token
    of A with one of B; ``n_best``, links whose pair is held by as many documents
    as any pair of that token of A; ``count_sum``, over links the documents
    holding the pair; and a digest of the groups. A text that is NULL or empty,
    or that the tokens don't spell exactly, has zeros and an empty digest.
    Repeated rows count as documents of their own.
    """
    texts = documents.groupBy("text").agg(F.count("*").alias("copies")).filter("text is not null")
    aligned = stored(align_texts(texts.select("text", _text_key(), "copies"), byte_tokenizer, piece_model), "aligned-texts")
    counts = stored(pair_counts(aligned), "pair-ranks")
    total = counts.agg(F.sum("documents")).first()[0] or 0
    frequent = F.col("documents") * FREQUENT > total
    links = aligned.select("text_key", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select(
        "text_key", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    usual, seldom = F.broadcast(counts.filter(frequent)), counts.filter(~frequent)
    ranked = links.join(usual, "pair").unionByName(
        links.join(F.broadcast(usual.select("pair")), "pair", "left_anti").join(seldom, "pair"))
    sums = ranked.groupBy("text_key").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("documents")).alias("count_sum"))
    measured = stored(aligned.drop("copies", "pairs", "times").join(sums, "text_key", "left"), "text-measures")
    rows = join_values(stored(documents.select("doc_id", _text_key()), "text-keys"), measured, "text_key")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in (*MEASURES[:4], "n_best", "count_sum")]
    return rows.select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
