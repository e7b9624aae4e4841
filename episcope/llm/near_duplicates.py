"""Groups of documents whose word shingles nearly agree.

Documents with the same shingle set are one vertex. Each set has a MinHash
signature of 64 values, kept to 16 bits each. The values are dealt into
chunks; by the pigeonhole principle two signatures that differ in fewer than
two values a chunk differ in at most one value of some chunk. So each chunk is
indexed once per value left out, and every pair within that distance shares a
key. With 13 chunks that are 25 values: two sets at a similarity of 0.85 differ
in 9.6 values on average, and in more than 25 about once in a million. A lower
least similarity needs more chunks: 16, for 31 values, at 0.8.

Keys only propose pairs: links are confirmed on the full sets. A key may hold
many sets that are all alike, so its sets are first compared with one or two of
its members. Sets that are still apart are then compared with each other, but
for pairs that differ in too many bits of a sketch to be similar.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.llm.columns import append_columns
from episcope.llm.components import connected_components
from episcope.llm.hot_keys import join_values
from episcope.llm.membership import rows_with
from episcope.llm.row_keys import leave_out
from episcope.llm.stored import stored
from episcope.llm.words import spaced_words

SHINGLE_WORDS = 3
LEAST_PERCENT = 85
VALUES, CHUNKS = 64, 13
SKETCH_WORDS = 16
BLOCK = 1 << 14

_ODD = np.random.default_rng(20).integers(0, 1 << 62, (VALUES + SHINGLE_WORDS, 3), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TIMES, _PLUS = (_ODD[:VALUES, k, None].astype(np.uint32) for k in (0, 1))
_KEY_MARK = _ODD[:VALUES, 2]


def shingles(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of runs of ``size`` words; of the whole text if it has fewer words."""
    words = spaced_words(text, lower=True)
    if not words:
        return np.empty(0, dtype=np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    runs = len(words) - size + 1
    mixed = hashes[:runs].copy()
    for k in range(1, size):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _ODD[VALUES, 0] + hashes[k:k + runs]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _ODD[VALUES, 1]
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """The low 16 bits of the least value of each hash function over a set."""
    least = np.full(VALUES, (1 << 32) - 1, dtype=np.uint32)
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(high), BLOCK):
        least = np.minimum(least, (high[None, i:i + BLOCK] * _TIMES + _PLUS).min(axis=1))
    return least.astype(np.uint64) & np.uint64(0xFFFF)


def index_keys(signatures: np.ndarray, chunks: int = CHUNKS) -> np.ndarray:
    """For each value of a signature, a key of the other values in its chunk."""
    keys = np.zeros_like(signatures)
    for chunk in np.array_split(np.arange(VALUES), chunks):
        for left_out in chunk:
            for value in chunk[chunk != left_out]:
                keys[:, left_out] = keys[:, left_out] << np.uint64(16) | signatures[:, value]
    return keys * _ODD[VALUES, 2] ^ _KEY_MARK


def _signed(documents: DataFrame, size: int, chunks: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_id`` (NULL without words) and the index keys of each document."""
    def begin():
        def compute(texts: pa.Array) -> list:
            sets = [shingles(t, size) for t in texts.to_pylist()]
            keys = index_keys(np.array([signature(s) for s in sets]), chunks).astype(np.int64)
            ids = [np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).astype(np.int64) if len(s) else None for s in sets]
            offsets = pa.array(np.arange(0, keys.size + 1, VALUES, dtype=np.int32))
            return [list(map(len, sets)), ids, pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))]
        return compute

    return append_columns(documents, "text", "n_shingles long, set_id long, keys array<long>", begin).drop("text")


def sketch(hashes: np.ndarray) -> np.ndarray:
    """1024 bits in 16 words; a bit is set if an odd number of hashes falls on it.

    Two sets' sketches differ in at most as many bits as the sets in members.
    """
    odd = np.bincount((hashes & np.uint64(64 * SKETCH_WORDS - 1)).astype(np.intp), minlength=64 * SKETCH_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _full_sets(documents: DataFrame, size: int) -> DataFrame:
    """``set_id``, size ``n``, ``sketch`` and the ``hashes`` of each document's set."""
    words = [f"w{i}" for i in range(SKETCH_WORDS)]

    def begin():
        def compute(texts: pa.Array) -> list:
            sets = [shingles(t, size) for t in texts.to_pylist()]
            ids = [np.uint64(xxhash.xxh3_64_intdigest(s.tobytes())).astype(np.int64) for s in sets]
            sketches = np.array([sketch(s) for s in sets])
            return [ids, list(map(len, sets)), [s.view(np.int64) for s in sets],
                    pa.StructArray.from_arrays([pa.array(column.copy()) for column in sketches.T], names=words)]
        return compute

    bits = ", ".join(f"{w}: long" for w in words)
    made = append_columns(documents.select("text"), "text",
                          f"set_id long, n long, hashes array<long>, sketch struct<{bits}>", begin)
    return made.drop("text").dropDuplicates(["set_id"])


def _alike(shared: Column, n: Column, m: Column, least_percent: int) -> Column:
    return 100 * shared >= least_percent * (n + m - shared)


def _confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("n").alias(f"n_{name}"), F.col("hashes").alias(f"of_{name}"))

    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter(_alike(shared, F.col("n_a"), F.col("n_b"), least_percent)).select("a", "b"))


def _apart(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Members of keys that still hold several components, with their ``root``."""
    rooted = (members.join(roots.withColumnRenamed("vertex", "set_id"), "set_id", "left")
              .withColumn("root", F.coalesce("root", "set_id")))
    several = rooted.groupBy("key").agg(F.min("root").alias("_a"), F.max("root").alias("_b")).filter("_a != _b")
    return rooted.join(several.select("key"), "key", "left_semi")


def _differing_bits() -> Column:
    return reduce(Column.__add__, [F.bit_count(F.col(f"l.sketch.w{i}").bitwiseXOR(F.col(f"r.sketch.w{i}")))
                                   for i in range(SKETCH_WORDS)])


def _pairs(left: DataFrame, right: DataFrame, apart: Column, least_percent: int) -> DataFrame:
    """Pairs of a left and a right set that share a key and, by their sketches, can be similar."""
    # The similarity limit, with the shared members written as half of what the sizes leave over the difference.
    can_be_alike = ((200 - (100 - least_percent)) * _differing_bits()
                    <= (100 - least_percent) * (F.col("l.n") + F.col("r.n")))
    return (left.alias("l").join(right.alias("r"), (F.col("l.key") == F.col("r.key")) & apart & can_be_alike)
            .select(F.col("l.set_id").alias("a"), F.col("r.set_id").alias("b"), _differing_bits().alias("bits")))


def _components(documents: DataFrame, signed: DataFrame, size: int, least_percent: int) -> DataFrame:
    """``vertex`` and ``root`` of every set that is linked to another."""
    keyed = stored(signed.filter("set_id is not null").groupBy("set_id")
                   .agg(F.first("keys").alias("keys"), F.min("doc_id").alias("doc_id")), "set-keys")
    keys = keyed.select("set_id", F.explode("keys").alias("key"))
    hubs = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).filter("low != high")
    members = stored(keys.join(hubs, "key").drop("high"), "shared-keys")
    owners = stored(keyed.select("set_id", "doc_id").join(members.select("set_id").distinct(), "set_id", "left_semi")
                    .select("doc_id").distinct(), "set-owners")
    sets = stored(_full_sets(rows_with(documents.select("doc_id", "text"), owners, "doc_id"), size), "shingle-sets")

    # First each set against the lowest member of its keys that most of them name.
    pairs = (members.filter("set_id != low").groupBy(F.col("set_id").alias("a"), F.col("low").alias("b"))
             .agg(F.count("*").alias("n")).groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b")))
    roots = stored(connected_components(_confirmed(pairs, sets, least_percent)), "components")

    # Then, where a key still holds several components, against a member that differs from key to key.
    sketches = stored(sets.select("set_id", "n", "sketch"), "sketches")
    rows = _apart(members, roots).join(sketches, "set_id").select("key", "set_id", "root", "n", "sketch")
    chosen = (rows.groupBy("key").agg(F.min_by("set_id", F.xxhash64("set_id", "key")).alias("set_id"))
              .join(rows, ["key", "set_id"]))
    near = (_pairs(rows, chosen, F.col("l.root") != F.col("r.root"), least_percent)
            .groupBy("a").agg(F.min_by("b", F.struct("bits", "b")).alias("b")))
    roots = stored(connected_components(_edges(roots).unionByName(_confirmed(near, sets, least_percent))), "components")

    # Last, all pairs of sets that share a key, can be similar and are still apart.
    rows = _apart(members, roots).join(sketches, "set_id").select("key", "set_id", "root", "n", "sketch")
    rest = _pairs(rows, rows, F.col("l.root") < F.col("r.root"), least_percent).select("a", "b").distinct()
    return stored(connected_components(_edges(roots).unionByName(_confirmed(rest, sets, least_percent))), "components")


def _edges(roots: DataFrame) -> DataFrame:
    return roots.select(F.col("vertex").alias("a"), F.col("root").alias("b"))


def group_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT,
                     chunks: int = CHUNKS) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked when at least ``least_percent`` of their joint shingles
    of ``shingle_words`` words are shared; ``chunks`` must suit that limit, see
    above. ``component_id`` is the smallest id reachable over links, and
    only that document is kept. A document without words is linked with none.
    Rows that repeat a doc_id stay separate rows. A NULL doc_id is never the id
    of a group, and is kept only if no row of its group has an id.
    """
    signed = stored(_signed(documents.select("doc_id", "text"), shingle_words, chunks), "signatures")
    roots = _components(documents, signed, shingle_words, least_percent).withColumnRenamed("vertex", "set_id")
    rows = join_values(signed.drop("keys"), roots, "set_id").withColumn("root", F.coalesce("root", "set_id"))
    rows = stored(rows.select("doc_id", "n_shingles", "root"), "document-sets")
    least = rows.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (join_values(rows, least, "root").select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def keep_one_of_each(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT,
                     chunks: int = CHUNKS) -> DataFrame:
    """The documents without near copies of an earlier row, with their columns.

    Rows count by themselves: ids may be NULL or repeated, and are kept as they
    are. Documents without words stay.
    """
    return leave_out(documents, ["text"], lambda rows: group_duplicates(rows, shingle_words, least_percent, chunks).filter("not kept"))
