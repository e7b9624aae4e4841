"""Finding benchmark passages in documents with a prefix-filtered join.

A window is a run of consecutive words of a benchmark item. A document holds a
window only if it holds the window's rarest word, so that word alone (the
prefix that exact containment needs) selects candidates; the word's place in
the window then fixes where the window would lie, and the words there are
compared. Rarity comes from counts over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.llm.columns import append_columns, in_small_batches, pieces
from episcope.llm.row_keys import leave_out
from episcope.llm.stored import stored
from episcope.llm.words import alphanumeric_words, word_slots

WINDOW_WORDS = 10
# Words are first compared by this many bits of their hash: a filter of fixed size for any benchmark.
SLOT_BITS = 22


def _slot(word: str) -> Column:
    return F.crc32(F.col(word).cast("binary")).bitwiseAND(F.lit((1 << SLOT_BITS) - 1)).cast("int")


def _slot_filter(words: DataFrame) -> np.ndarray:
    """Which slots the words of the column ``word`` fall into; at most 2^22 numbers reach the driver."""
    chosen = np.zeros(1 << SLOT_BITS, dtype=bool)
    chosen[words.select(_slot("word").alias("slot")).distinct().toArrow().column("slot").to_numpy()] = True
    return chosen


def benchmark_windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct ``item_id``, ``window`` rows; an item of fewer words is one window, one without words none."""
    def begin():
        return lambda texts: [[[w.decode() for w in alphanumeric_words(t)] for t in texts.to_pylist()]]

    worded = append_columns(benchmark.select("item_id", "text"), "text", "words array<string>", begin)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    return (worded.filter(F.size("words") > 0)
            .select("item_id", "words", F.explode(starts).alias("start"))
            .select("item_id", F.slice("words", F.col("start") + 1, size).alias("window")).distinct())


def _slot_counts(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """How often words of each vocabulary slot occur in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(vocabulary))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(shared.value).astype(bool)
        chosen = np.flatnonzero(wanted).astype(np.int32)
        counts = np.zeros(len(chosen), dtype=np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                for text in piece.column("text").to_pylist():
                    slots = word_slots(alphanumeric_words(text), SLOT_BITS)
                    np.add.at(counts, np.searchsorted(chosen, slots[wanted[slots]]), 1)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(chosen[seen]), pa.array(counts[seen])], names=["slot", "n"])

    return in_small_batches(documents).select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))


def _with_rarest_word(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to each window its rarest ``word`` and that word's first place ``at`` in it."""
    words = windows.select(F.explode(F.array_distinct("window")).alias("word")).distinct()
    ranked = (words.withColumn("slot", _slot("word")).join(counts, "slot", "left")
              .select("word", F.coalesce("n", F.lit(0)).alias("n")))
    rarest = (windows.select("item_id", "window", F.explode(F.array_distinct("window")).alias("word"))
              .join(ranked, "word").groupBy("item_id", "window")
              .agg(F.min(F.struct("n", "word")).getField("word").alias("word")))
    return rarest.withColumn("at", F.array_position("window", F.col("word")).cast("int") - 1)


def _candidates(documents: DataFrame, rarest: np.ndarray, size: int) -> DataFrame:
    """Add ``n_words`` and, for each word that may be the rarest of a window, its place and neighbours."""
    shared = documents.sparkSession.sparkContext.broadcast(np.packbits(rarest))

    def begin():
        wanted = np.unpackbits(shared.value).astype(bool)

        def compute(texts: pa.Array) -> list:
            lengths, found = [], []
            for text in texts.to_pylist():
                words = alphanumeric_words(text)
                lengths.append(len(words))
                places = np.flatnonzero(wanted[word_slots(words, SLOT_BITS)]).tolist()
                found.append([{"word": words[i].decode(), "place": i, "first": (a := max(0, i - size + 1)),
                               "near": [w.decode() for w in words[a:i + size]]} for i in places])
            return [lengths, found]
        return compute

    added = "n_words long, candidates array<struct<word: string, place: int, first: int, near: array<string>>>"
    return append_columns(documents, "text", added, begin)


def _covered(spans: str) -> Column:
    """Number of places that an array of start, end structs covers, overlaps once."""
    grown = F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            (acc["n"] + F.greatest(s["end"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("n")))
    return grown["n"].cast("long")


def find_contamination(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window and
    ``item_ids`` are the items, as sorted strings, with a window that occurs. A
    NULL text has no words. A NULL item_id still marks words but isn't listed.
    """
    windows = benchmark_windows(benchmark, size)
    vocabulary = _slot_filter(windows.select(F.explode("window").alias("word")))
    texts = documents.select("doc_id", "text").withColumn("row", F.monotonically_increasing_id())
    indexed = stored(_with_rarest_word(windows, _slot_counts(texts, vocabulary)), "benchmark-index")
    scanned = _candidates(texts, _slot_filter(indexed), size).drop("text")
    placed = (scanned.select("row", "doc_id", "n_words", F.explode_outer("candidates").alias("c"))
              .select("row", "doc_id", "n_words", "c.place", "c.first", "c.near",
                      # A document without candidates gets a key of its own that is no word.
                      F.coalesce("c.word", F.concat(F.lit(" "), F.col("row").cast("string"))).alias("word")))
    start = F.col("place") - F.col("at")
    here = F.slice("near", F.greatest(start - F.col("first") + 1, F.lit(1)), F.size("window"))
    fits = (start >= F.col("first")) & (here == F.col("window"))
    return (placed.join(indexed, "word", "left")
            .select("row", "doc_id", "n_words", F.when(fits, F.col("item_id").cast("string")).alias("item_id"),
                    F.when(fits, F.struct(start.alias("start"), (start + F.size("window")).alias("end"))).alias("span"))
            .groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
                                F.collect_set("span").alias("spans"),
                                F.array_sort(F.collect_set("item_id")).alias("item_ids"))
            .select("doc_id", "n_words", _covered("spans").alias("n_hit"), "item_ids",
                    (F.size("spans") > 0).alias("contaminated")))


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words in benchmark windows, and the items found with a digest of their ids."""
    return find_contamination(documents, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def remove_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark window, with their columns.

    Rows count by themselves: ids may be NULL or repeated, and are kept as they are.
    """
    return leave_out(documents, ["text"], lambda rows: find_contamination(rows, benchmark).filter("contaminated"))
