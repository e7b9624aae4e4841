"""Persistent tables fed by the feed: current series, quarantine and district table.

The series table and the quarantine grow by batches and are merged on read
(see ``episcope.sources.batches``). The district table is small and kept in
versions: a merge reads the latest committed version and commits the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from episcope.plans.feed import latest_cells, refresh_districts
from episcope.schemas import DISTRICTS
from episcope.sources import feed as feed_source
from episcope.sources.batches import BatchTable
from episcope.sources.sinks import commit_version, latest_version, read_version

# One row per cell: the value of its latest fetch.
CURRENT = BatchTable(T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("doc_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
]), latest_cells)

# Each unusable document once, however often it is seen.
QUARANTINE = BatchTable(T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("reason", T.StringType()),
]), DataFrame.distinct)


def current_series(spark: SparkSession, root: str) -> DataFrame:
    return CURRENT.read(spark, f"{root}/current")


def quarantined(spark: SparkSession, root: str) -> DataFrame:
    return QUARANTINE.read(spark, f"{root}/quarantine")


def upsert_feed_documents(spark: SparkSession, raw: DataFrame, root: str, batch: int | None = None,
                          known_counts_only: bool = False) -> DataFrame:
    """Merge the series documents of a batch into the tables under ``root``; returns the current series.

    With a ``batch`` number, such as a stream's batch id, merging that batch
    again replaces it. ``known_counts_only`` leaves out cells fetched as null.
    """
    if batch is None:
        batch = CURRENT.next_batch(spark, f"{root}/current")
    triaged = feed_source.triage_series(raw).persist()
    try:
        QUARANTINE.add(feed_source.quarantine_of(triaged), f"{root}/quarantine", batch)
        cells = feed_source.series_cells(triaged)
        if known_counts_only:
            cells = cells.where("count IS NOT NULL")
        CURRENT.add(cells, f"{root}/current", batch)
    finally:
        triaged.unpersist()
    return current_series(spark, root)


def refresh_district_table(spark: SparkSession, districts: DataFrame, raw: DataFrame,
                           root: str) -> DataFrame:
    """Upsert the district table under ``root`` with the latest snapshot pages.

    The first run seeds the table from ``districts`` (exact repeats once).
    """
    d_root = f"{root}/districts"
    last = latest_version(spark, d_root)
    old = districts if last is None else read_version(spark, d_root, last, DISTRICTS)
    new = 0 if last is None else last + 1
    triaged = feed_source.triage_snapshots(raw).persist()
    try:
        QUARANTINE.add(feed_source.quarantine_of(triaged), f"{root}/quarantine", new)
        commit_version(refresh_districts(old, feed_source.district_snapshot_rows(triaged)), d_root, new)
    finally:
        triaged.unpersist()
    return read_version(spark, d_root, new, DISTRICTS)
