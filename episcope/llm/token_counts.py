"""Token counts of the parts of documents, from one encoding of each whole document."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.llm.byte_bpe import Vocabulary
from episcope.llm.columns import append_columns


def line_spans(text: str) -> np.ndarray:
    """Start and end of every line in code points; a line includes its line break."""
    if not text:
        return np.empty((0, 2), dtype=np.int64)
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    spans = np.stack([np.concatenate([[0], ends[:-1]]), ends], axis=1)
    return spans[spans[:, 0] < spans[:, 1]]


def first_characters(text: str, token_ends: np.ndarray) -> np.ndarray:
    """The code point in which each token starts, from the tokens' ends in bytes."""
    starts = np.concatenate([[0], token_ends[:-1]]).astype(np.int64)
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return (np.cumsum((data & 0xC0) != 0x80) - 1)[starts] if len(token_ends) else starts[:0]


def count_section_tokens(documents: DataFrame, ranks_path: str, sections: str | None = None) -> DataFrame:
    """Append ``n_tokens`` and ``sections``, an array of name, start, end and n_tokens, to documents.

    The column named by ``sections`` holds each document's parts as an array of
    name, start and end in code points; parts may overlap or leave gaps. Without
    it the lines of the text are its parts, so that their tokens add up to the
    whole text's. A token that crosses a border counts for the part in which it
    starts. A NULL or empty text has no tokens, and no lines.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Vocabulary.load(ranks_path))
    part = pa.struct([("name", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.int64())])

    def begin():
        vocabulary = shared.value
        lengths = np.diff(vocabulary.by_id()[1])

        def compute(rows: pa.Array) -> list:
            texts = [t or "" for t in rows.field("text").to_pylist()]
            given = rows.field("parts").to_pylist() if sections else [None] * len(texts)
            totals, counted = [], []
            for text, packed, parts in zip(texts, vocabulary.encode(texts), given):
                ids = np.frombuffer(packed, dtype=np.int32)
                starts = first_characters(text, np.cumsum(lengths[ids]))
                if sections:
                    parts = [p for p in parts or [] if p]
                    names = [p["name"] for p in parts]
                    spans = np.array([[p["start"] or 0, p["end"] or 0] for p in parts], dtype=np.int64).reshape(-1, 2)
                else:
                    spans = line_spans(text)
                    names = map(str, range(len(spans)))
                inside = np.maximum(np.diff(np.searchsorted(starts, spans), axis=1)[:, 0], 0) if len(spans) else []
                totals.append(len(ids))
                counted.append([(name, a, b, int(n)) for name, (a, b), n in zip(names, spans.tolist(), inside)])
            return [totals, pa.array(counted, pa.list_(part))]
        return compute

    columns = ["text"] + ([F.col(sections).alias("parts")] if sections else [])
    both = documents.withColumn("_counted", F.struct(*columns))
    return append_columns(both, "_counted", "n_tokens long, "
                          "sections array<struct<name: string, start: long, end: long, n_tokens: long>>", begin).drop("_counted")


def line_token_report(documents: DataFrame, ranks_path: str) -> DataFrame:
    """A row for each line of each document: its number, place and tokens, and those of the whole document.

    A document without text has one row, with a NULL line.
    """
    counted = count_section_tokens(documents.select("doc_id", "text"), ranks_path).drop("text")
    return (counted.select("doc_id", F.col("n_tokens").alias("document_tokens"), F.explode_outer("sections").alias("s"))
            .select("doc_id", F.col("s.name").cast("long").alias("line"), "s.start", "s.end", "s.n_tokens", "document_tokens"))
