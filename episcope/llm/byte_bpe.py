"""Byte-level BPE encoding and decoding of whole texts.

Texts are split by :mod:`episcope.llm.pretokens`; each distinct pre-token is
merged once and cached. Every token keeps the byte offset of its end, which
decoding uses to place its bytes and which maps tokens back to the text.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.llm.columns import append_columns
from episcope.llm.pretokens import END, STRETCH, character_classes, stretches, token_bounds

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
NEVER = 1 << 31


def default_ranks_path() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS)


class Vocabulary:
    """Tokens with their ranks, and the merged pre-tokens met so far in this process."""

    CACHED = 1 << 18
    SHORT = 96  # bytes; longer words are merged with a heap and not cached

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.merged: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """Read a rank file: a base64 token and its rank on each line."""
        lines = Path(path).read_bytes().split(b"\n")
        return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(None, lines))})

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "merged": {}}

    def by_id(self) -> tuple[np.ndarray, np.ndarray]:
        """All tokens' bytes in one array, and where each id's bytes start (one more at the end)."""
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        starts = np.concatenate([[0], np.cumsum([len(t) for t in tokens], dtype=np.int64)]).astype(np.int64)
        return np.frombuffer(b"".join(tokens), dtype=np.uint8), starts

    def encode_word(self, word: str) -> bytes:
        """Ids of one pre-token as packed 32-bit integers."""
        data = word.encode()
        rank = self.ranks.get(data)
        if rank is not None:
            ids = [rank]
        else:
            ids = self._merge(data) if len(data) <= self.SHORT else self._merge_long(data)
        if len(self.merged) >= self.CACHED:
            self.merged.clear()
        packed = array("i", ids).tobytes()
        if len(data) <= self.SHORT:
            self.merged[word] = packed
        return packed

    def _merge(self, data: bytes) -> list[int]:
        """Merge the adjacent pair of lowest rank, leftmost first, until no pair is a token."""
        rank = self.ranks.get
        parts = [data[i:i + 1] for i in range(len(data))]
        pairs = [rank(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while pairs and (lowest := min(pairs)) != NEVER:
            i = pairs.index(lowest)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], NEVER)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], NEVER)
        return [self.ranks[part] for part in parts]

    def _merge_long(self, data: bytes) -> list[int]:
        """The same merges with a heap of pairs, in n log n steps."""
        get, n = self.ranks.get, len(data)
        after, before = list(range(1, n + 2)), list(range(-1, n))  # neighbours of the part at each start
        heap = [(rank, i, i + 2) for i in range(n - 1) if (rank := get(data[i:i + 2])) is not None]
        heapq.heapify(heap)
        alive = bytearray(b"\x01") * n
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = after[i]
            if not alive[i] or middle >= n or after[middle] != end:
                continue  # one of the two parts has changed since
            alive[middle] = 0
            after[i] = end
            if end < n:
                before[end] = i
                if (rank := get(data[i:after[end]])) is not None:
                    heapq.heappush(heap, (rank, i, after[end]))
            if i and (rank := get(data[before[i]:end])) is not None:
                heapq.heappush(heap, (rank, before[i], end))
        return [self.ranks[data[i:after[i]]] for i in range(n) if alive[i]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as packed 32-bit integers."""
        parts = [list(stretches(t)) for t in texts]
        packed, together, size = [], [], 0
        for part in (part for own in parts for part in own):
            if together and size + len(part) > STRETCH:
                packed += self._encode_together(together)
                together, size = [], 0
            together.append(part)
            size += len(part)
        done = iter(packed + self._encode_together(together))
        return [b"".join(islice(done, len(own))) for own in parts]

    def _encode_together(self, texts: list[str]) -> list[bytes]:
        joined = " ".join([*texts, ""])
        classes = character_classes()[np.frombuffer(joined.encode("utf-32-le"), dtype="<u4")]
        ends = np.cumsum([len(t) + 1 for t in texts]) - 1
        classes[ends] = END
        bounds = token_bounds(classes)
        last = np.searchsorted(bounds, ends).tolist()
        bounds, merged, word = bounds.tolist(), self.merged, self.encode_word
        out, first = [], 0
        for end in last:
            words = map(joined.__getitem__, map(slice, bounds[first:end], bounds[first + 1:end + 1]))
            out.append(b"".join([merged.get(w) or word(w) for w in words]))
            first = end + 1
        return out


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def encode_texts(documents: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Append ``token_ids`` and ``token_ends`` (each token's end as a UTF-8 byte offset).

    A NULL or empty text has no tokens. Special-token strings are ordinary text.
    All input columns are kept, except ones named like the appended two.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Vocabulary.load(ranks_path))

    def begin():
        vocabulary = shared.value
        _, starts = vocabulary.by_id()
        lengths = np.diff(starts)

        def compute(texts: pa.Array) -> list:
            packed = vocabulary.encode([t or "" for t in texts.to_pylist()])
            offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int64)
            ids = np.frombuffer(b"".join(packed), dtype=np.int32)
            ends = np.concatenate([[0], np.cumsum(lengths[ids])])
            own = ends[1:] - np.repeat(ends[offsets[:-1]], np.diff(offsets))
            return [_lists(offsets, ids), _lists(offsets, own.astype(np.int32))]
        return compute

    return append_columns(documents, text, "token_ids array<int>, token_ends array<int>", begin)


def decode_tokens(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Append ``decoded``, the bytes that ``token_ids`` stand for, placed by ``token_ends``."""
    shared = encoded.sparkSession.sparkContext.broadcast(Vocabulary.load(ranks_path))

    def begin():
        data, starts = shared.value.by_id()

        def compute(tokens: pa.Array) -> list:
            lists = tokens.field("token_ids"), tokens.field("token_ends")
            ids, ends = (x.flatten().to_numpy(zero_copy_only=False) for x in lists)
            counts = np.asarray(lists[0].value_lengths().fill_null(0))
            last = np.cumsum(counts)
            sizes = np.where(counts > 0, ends[np.maximum(last - 1, 0)], 0) if len(ends) else counts * 0
            rows = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
            lengths = starts[ids + 1] - starts[ids]
            begins = np.repeat(rows[:-1], counts) + ends - lengths
            source = np.repeat(starts[ids] - begins, lengths) + np.arange(rows[-1])
            return [pa.Array.from_buffers(pa.binary(), len(tokens), [
                None, pa.py_buffer(rows.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data[source]))])]
        return compute

    both = encoded.withColumn("_tokens", F.struct("token_ids", "token_ends"))
    return append_columns(both, "_tokens", "decoded binary", begin).drop("_tokens")


def encode_round_trip(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Encode and decode every text; per document its token count and digests of ids and bytes."""
    encoded = encode_texts(documents.select("doc_id", "text"), ranks_path).drop("text")
    return decode_tokens(encoded, ranks_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
