"""From raw documents to tokenised training data.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the input tables. Its result is written as Parquet and read again
for the next stage, so a stage is never computed twice.

A document is a row: missing and repeated ids are kept as they are, columns of any
name pass through, and a NULL text is an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from episcope.llm import byte_bpe, decontamination, near_duplicates, quality, secret_scan
from episcope.llm.stored import stored
from episcope.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the word rules and whose perplexity is usual for their language."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies.

    Near copies share at least 80 % of their joint five-word shingles.
    """
    return near_duplicates.keep_one_of_each(docs, shingle_words=5, least_percent=80, chunks=16)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents without passages of the benchmark items."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep all documents, with credentials in their texts masked."""
    return secret_scan.mask_secrets(docs)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of each text and the byte offsets where the tokens end."""
    return byte_bpe.encode_texts(docs, byte_bpe.default_ranks_path())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_credentials),
    ("byte-level BPE", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
