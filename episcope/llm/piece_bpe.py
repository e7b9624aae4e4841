"""Encoding and decoding with the pieces of a SentencePiece BPE model, over whole texts.

Merging pairs one by one can be avoided: a sequence of pieces is what merging
gives exactly when each two neighbours stay apart when they are merged on their
own. So each word starts with the longest piece that fits, found for all places
at once by an Aho-Corasick automaton, and takes a shorter one where neighbours
wouldn't stay apart. Only one sequence can lead to a place in the word, so a
place from which no piece goes on is marked as failed and never tried again.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Callable
from hashlib import sha256
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from episcope.llm.columns import append_columns

PIECE_MODEL = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a space in pieces
UNKNOWN_TEXT = " ⁇ "
PIECE = model_format.ModelProto.SentencePiece

# Each byte that isn't part of a character is decoded to a replacement character of its own.
codecs.register_error("each-byte", lambda error: ("�", error.start + 1))


def default_model_path() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)


class Neighbours(dict):
    """Whether merging the text of two pieces gives these two again, for the pairs met so far."""

    MOST = 1 << 20

    def __init__(self, surfaces: list[str], merge: Callable[[str], list[str]]):
        super().__init__()
        self.surfaces, self.merge = surfaces, merge

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= self.MOST:
            self.clear()
        left, right = (self.surfaces[i] for i in pair)
        apart = self[pair] = self.merge(left + right) == [left, right]
        return apart


class Pieces:
    """The pieces of a model, and the words encoded so far in this process."""

    CACHED = 1 << 19
    SHORT = 64  # characters; longer words are not cached

    def __init__(self, model: bytes):
        parsed = model_format.ModelProto.FromString(model)
        rules = parsed.normalizer_spec
        if (parsed.trainer_spec.model_type != parsed.trainer_spec.BPE or not parsed.trainer_spec.byte_fallback
                or parsed.trainer_spec.treat_whitespace_as_suffix or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces)):
            raise ValueError("only BPE models with byte fallback, a leading space and unchanged text are supported")
        self.model = model
        self.surfaces = [p.piece for p in parsed.pieces]
        kinds = [p.type for p in parsed.pieces]
        self.costs = {p.piece: -p.score for p in parsed.pieces if p.type == PIECE.NORMAL}
        if PIECE.USER_DEFINED in kinds or PIECE.UNUSED in kinds or any(c not in self.costs for s in self.costs for c in s):
            raise ValueError("pieces must be ordinary ones, and their characters pieces as well")
        if any("\n" in s or SPACE in s.lstrip(SPACE) for s in self.costs):
            raise ValueError("pieces must not reach over line breaks or into a second word")
        self.begin, self.end = parsed.trainer_spec.bos_id, parsed.trainer_spec.eos_id
        self.controls = [i for i, kind in enumerate(kinds) if kind == PIECE.CONTROL]
        self.bytes = {int(s[3:5], 16): i for i, s in enumerate(self.surfaces) if kinds[i] == PIECE.BYTE}
        self.data = [bytes([int(s[3:5], 16)]) if kind == PIECE.BYTE else b"" if kind == PIECE.CONTROL else
                     UNKNOWN_TEXT.encode() if kind == PIECE.UNKNOWN else s.replace(SPACE, " ").encode()
                     for s, kind in zip(self.surfaces, kinds)]
        self.automaton = ahocorasick.Automaton()
        for i, piece in enumerate(self.surfaces):
            if piece in self.costs and self.merge(piece) == [piece]:
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.words = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.encoded: dict[str, bytes] = {}
        self.apart = Neighbours(self.surfaces, self.merge)

    def __reduce__(self):
        return Pieces, (self.model,)

    def merge(self, text: str) -> list[str]:
        """Merge the adjacent pair of best score, leftmost first, until no pair is a piece."""
        parts = list(text)
        while True:
            pairs = [(self.costs[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.costs]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def encode_word(self, word: str) -> bytes:
        """Ids of one word as packed 32-bit integers."""
        fitting: list[list] = [[] for _ in word]  # at each place, from the shortest to the longest piece
        for last, found in self.automaton.iter(word):
            fitting[last + 1 - found[0]].append(found)
        if not all(fitting):
            fitting = [pieces or [(1, None)] for pieces in fitting]  # a character without a piece merges with nothing
        failed = bytearray(len(word) // 8 + 1)
        apart, ids, lengths, place, size = self.apart, [], [], 0, len(word)
        while place < size:
            choices, before = fitting[place], ids[-1] if ids else None
            while choices:
                length, piece = choices.pop()
                end = place + length
                if not failed[end >> 3] >> (end & 7) & 1 and (before is None or piece is None or apart[before, piece]):
                    ids.append(piece)
                    lengths.append(length)
                    place = end
                    break
            else:
                failed[place >> 3] |= 1 << (place & 7)
                ids.pop()
                place -= lengths.pop()
        if None in ids:
            starts = np.cumsum([0, *lengths]).tolist()
            ids = [i for piece, a in zip(ids, starts) for i in
                   ([piece] if piece is not None else map(self.bytes.__getitem__, word[a].encode()))]
        packed = array("i", ids).tobytes()
        if len(word) <= self.SHORT:
            if len(self.encoded) >= self.CACHED:
                self.encoded.clear()
            self.encoded[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a text as packed 32-bit integers, without begin and end."""
        if not text:
            return b""
        get, encode_word = self.encoded.get, self.encode_word
        return b"".join([get(w) or encode_word(w) for w in self.words.findall(SPACE + text.replace(" ", SPACE))])

    def decode(self, ids: np.ndarray) -> str:
        """The text that ids stand for, without the space put before it; begin and end have no text."""
        runs = np.split(ids, np.flatnonzero(np.isin(ids, self.controls)))
        text = "".join([b"".join(map(self.data.__getitem__, run.tolist())).decode(errors="each-byte") for run in runs])
        first = next((self.surfaces[i] for i in ids if i not in self.controls), "")
        return text[1:] if first.startswith(SPACE) else text


def encode_pieces(documents: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Append ``piece_ids``, with begin and end, to documents.

    A NULL or empty text has only begin and end. Names of control pieces inside
    texts are ordinary text. An input column named ``piece_ids`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Pieces(Path(model_path).read_bytes()))

    def begin():
        pieces = shared.value
        first, last = (array("i", [i]).tobytes() for i in (pieces.begin, pieces.end))

        def compute(texts: pa.Array) -> list:
            packed = [first + pieces.encode(t) + last for t in texts.to_pylist()]
            offsets = np.cumsum([0, *[len(p) // 4 for p in packed]]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))]
        return compute

    return append_columns(documents, text, "piece_ids array<int>", begin)


def _each(lists: pa.Array) -> list[np.ndarray]:
    """The ids of each row; a NULL list has none."""
    ids = lists.flatten().to_numpy(zero_copy_only=False)
    return np.split(ids, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))[:-1]) if len(lists) else []


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Append ``decoded``, the text of ``piece_ids``, and ``ids_sha256``, a digest of the ids as little-endian integers."""
    shared = encoded.sparkSession.sparkContext.broadcast(Pieces(Path(model_path).read_bytes()))

    def begin():
        pieces = shared.value

        def compute(lists: pa.Array) -> list:
            rows = _each(lists)
            return [[pieces.decode(ids) for ids in rows], [sha256(ids.astype("<u4").tobytes()).hexdigest() for ids in rows]]
        return compute

    return append_columns(encoded, "piece_ids", "decoded string, ids_sha256 string", begin)


def encode_round_trip(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode and decode every text; per document its number of ids and digests of ids and decoded text."""
    encoded = encode_pieces(documents.select("doc_id", "text"), model_path).drop("text")
    return decode_pieces(encoded, model_path).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), "ids_sha256",
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
