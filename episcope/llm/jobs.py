"""Runnable jobs over the corpus tables: each takes a session and the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from episcope.llm import (byte_bpe, decontamination, license_scan, near_duplicates, personal_data, piece_bpe, quality,
                          secret_scan, token_alignment, token_counts, warc)
from episcope.session import new_run_dir
from episcope.sources.tables import read_table


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages as WARC files in the shared folder, and list what the archives hold."""
    path = new_run_dir(spark, "page-archive")
    warc.archive_pages(read_table(spark, data_dir, "pages"), path)
    return warc.archived_pages(spark, path)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in all documents."""
    return license_scan.license_report(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, perplexity and quality verdict of all documents."""
    return quality.quality_report(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and which one is kept."""
    return near_duplicates.group_duplicates(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents, by kind and position."""
    return personal_data.personal_data_report(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in passages of benchmark items, and the items found."""
    return decontamination.contamination_report(read_table(spark, data_dir, "documents"),
                                                read_table(spark, data_dir, "benchmark"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in all documents, by kind and position."""
    return secret_scan.secrets_report(read_table(spark, data_dir, "documents"))


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of all documents."""
    return token_counts.line_token_report(read_table(spark, data_dir, "documents"), byte_bpe.default_ranks_path())


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the token ids and of the text decoded from them."""
    return byte_bpe.encode_round_trip(read_table(spark, data_dir, "documents"), byte_bpe.default_ranks_path())


def piece_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts of all documents, with digests of the ids and of the text decoded from them."""
    return piece_bpe.encode_round_trip(read_table(spark, data_dir, "documents"), piece_bpe.default_model_path())


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How byte-level tokens and pieces overlap in all documents, and how usual their pairs are."""
    return token_alignment.align_tokenizers(read_table(spark, data_dir, "documents"), *token_alignment.default_paths())
