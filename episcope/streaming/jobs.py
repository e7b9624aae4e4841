"""The streaming jobs: start, run until caught up, and read their result tables.

Every job merges each batch's rows with each other, writes only that result
under the batch's number, and merges the batches on reading. No streaming state
is kept, no row is too late, and a replayed batch counts once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from episcope import schemas
from episcope.operators.series import calendar_window
from episcope.plans.feed_tables import upsert_feed_documents
from episcope.sources.batches import BatchTable
from episcope.streaming.common import start, stream_source

DISTRICT = ["state", "district"]


# Feed ingest -------------------------------------------------------------------------

def start_feed_ingest(spark: SparkSession, source: str, root: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True, known_counts_only: bool = False) -> StreamingQuery:
    """Stream fetched documents into the current series table under ``root``.

    The latest fetch of a cell wins, so a late document with an older fetch
    time never overwrites a newer value.
    """
    docs = stream_source(spark, source, schemas.RAW_FEED, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_feed_documents(spark, batch, root, batch_id, known_counts_only)

    return start(docs, root, handle, available_now)


# State daily totals --------------------------------------------------------------------

def _summed(rows: DataFrame) -> DataFrame:
    return rows.groupBy("state", "date", "type", "status").agg(
        F.sum("count").alias("count"), F.sum("rows").alias("rows"))


STATE_DAILY = BatchTable(T.StructType([
    T.StructField("state", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("type", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("count", T.LongType()), T.StructField("rows", T.LongType()),
]), _summed)


def start_state_daily_totals(spark: SparkSession, source: str, root: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True) -> StreamingQuery:
    """Maintain state daily sums of the district series, late rows included."""
    rows = stream_source(spark, source, schemas.DISTRICT_SERIES, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        STATE_DAILY.add(batch.withColumn("rows", F.lit(1).cast("long")), f"{root}/totals", batch_id)

    return start(rows, root, handle, available_now)


def state_daily_totals_table(spark: SparkSession, root: str) -> DataFrame:
    return STATE_DAILY.read(spark, f"{root}/totals")


# Latest district totals ------------------------------------------------------------------

def _latest(rows: DataFrame) -> DataFrame:
    return (rows.groupBy(*DISTRICT, "status")
            .agg(F.max(F.struct("latest_date", "value")).alias("_m"))
            .select(*DISTRICT, "status", "_m.*"))


LATEST_TOTALS = BatchTable(T.StructType([
    T.StructField("state", T.StringType()), T.StructField("district", T.StringType()),
    T.StructField("status", T.StringType()), T.StructField("latest_date", T.DateType()),
    T.StructField("value", T.LongType()),
]), _latest)


def start_latest_district_totals(spark: SparkSession, source: str, root: str,
                                 max_files_per_trigger: int | None = None,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep per district and metric the running total of the most recent reported day.

    A later date always wins, so a late row for an older date never replaces it.
    """
    rows = stream_source(spark, source, schemas.DISTRICT_SERIES, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        totals = batch.where((F.col("type") == "Total") & F.col("count").isNotNull())
        LATEST_TOTALS.add(totals.withColumnsRenamed({"date": "latest_date", "count": "value"}),
                          f"{root}/latest", batch_id)

    return start(rows, root, handle, available_now)


def latest_district_totals_table(spark: SparkSession, root: str) -> DataFrame:
    return LATEST_TOTALS.read(spark, f"{root}/latest")


# Outbreak alerts ---------------------------------------------------------------------------

def _summed_days(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DISTRICT, "date").agg(F.sum("confirmed").alias("confirmed"))


# New cases of every district day with a Delta row.
DAYS = BatchTable(T.StructType([
    T.StructField("state", T.StringType()), T.StructField("district", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("confirmed", T.LongType()),
]), _summed_days)


def _of_last_batch(rows: DataFrame) -> DataFrame:
    last = F.max("batch").over(Window.partitionBy(*DISTRICT))
    return rows.withColumn("_last", last).where(F.col("batch") == F.col("_last"))


# A batch holds all alerts of the districts it touched, and one row that is no alert for each of them.
ALERTS = BatchTable(T.StructType([
    T.StructField("state", T.StringType()), T.StructField("district", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("confirmed", T.LongType()),
    T.StructField("baseline", T.DoubleType()), T.StructField("is_alert", T.BooleanType()),
    T.StructField("batch", T.LongType()),
]), _of_last_batch)


def outbreak_alerts(days: DataFrame, min_cases: int = 20, factor: float = 3.0) -> DataFrame:
    """Alerts from district days: new cases at least ``min_cases`` and above factor x baseline.

    The baseline is the mean over the 7 calendar days before, missing days 0.
    """
    week_before = calendar_window(DISTRICT, "date", -7, -1)
    baseline = F.coalesce(F.sum("confirmed").over(week_before), F.lit(0)) / F.lit(7.0)
    return days.withColumn("baseline", baseline).where(
        (F.col("confirmed") >= min_cases) & (F.col("confirmed") > F.lit(factor) * F.col("baseline")))


def start_outbreak_alerts(spark: SparkSession, source: str, root: str,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Flag district days whose new cases jump above the previous week's mean.

    Each batch adds its cases to the district days and recomputes the alerts of
    the districts it touched, so a late row adds or withdraws the alerts of the
    days it affects.
    """
    rows = stream_source(spark, source, schemas.DISTRICT_SERIES, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        cases = F.when(F.col("status") == "Confirmed", F.col("count"))
        days = batch.where(F.col("type") == "Delta").withColumn("confirmed", F.coalesce(cases, F.lit(0)))
        DAYS.add(days, f"{root}/days", batch_id)
        touched = spark.read.schema(DAYS.schema).parquet(f"{root}/days/batch={batch_id}").select(*DISTRICT).distinct()
        parts = DAYS.parts(spark, f"{root}/days", batch_id)
        same = reduce(lambda a, b: a & b, [parts[k].eqNullSafe(touched[k]) for k in DISTRICT])
        alerts = outbreak_alerts(DAYS.merge(parts.join(touched, same, "left_semi")))
        found = alerts.withColumn("is_alert", F.lit(True)).unionByName(
            touched.withColumn("is_alert", F.lit(False)), allowMissingColumns=True)
        ALERTS.add(found.withColumn("batch", F.lit(batch_id).cast("long")), f"{root}/alerts", batch_id)

    return start(rows, root, handle, available_now)


def outbreak_alerts_table(spark: SparkSession, root: str) -> DataFrame:
    alerts = ALERTS.read(spark, f"{root}/alerts").where("is_alert")
    return alerts.drop("is_alert", "batch")
