"""Reports and merges over the fetched feed documents.

A feed cell is (state, district, date, type, status); district is NULL for
state documents and NULL districts match each other. The current value of a
cell is the one from the latest fetch, ties broken by the larger doc_id. The
merge is a max over (fetched_at, doc_id, value), so it gives the same table
whatever the order, batching or repetition of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.operators.merge import latest_wins
from episcope.schemas import DISTRICT_COUNTS
from episcope.sources.feed import series_cells, triage_series, valid_json

CELL = ["state", "district", "date", "type", "status"]
CURRENT_COLUMNS = [*CELL, "count", "doc_id", "fetched_at"]


def latest_cells(cells: DataFrame) -> DataFrame:
    """The current series table: one row per cell from its latest fetch."""
    merged = latest_wins(cells, CELL, ["fetched_at", "doc_id"], ["count"])
    return merged.select(*CURRENT_COLUMNS)


def feed_revisions(cells: DataFrame) -> DataFrame:
    """Cells whose value differs between fetches, with the first and the latest value.

    The sets of a cell hold one entry per fetch at most; counting them in one
    aggregation avoids the copy of every row that two distinct counts need.
    """
    fetch = F.struct("fetched_at", "doc_id", "count")
    agg = cells.groupBy(*CELL).agg(
        F.min("count").alias("_least"), F.max("count").alias("_most"),
        F.collect_set("doc_id").alias("_documents"), F.collect_set("count").alias("_values"),
        F.min(fetch).alias("_first"), F.max(fetch).alias("_last"))
    return (agg.where(F.col("_least") < F.col("_most"))
            .withColumns({"documents": F.size("_documents").cast("long"),
                          "distinct_values": F.size("_values").cast("long")})
            .select(*CELL, "documents", "distinct_values",
                    F.col("_first.count").alias("first_count"),
                    F.col("_last.count").alias("latest_count")))


def feed_fetch_health(raw: DataFrame) -> DataFrame:
    """Per endpoint: fetched, failed and unparseable documents, distinct bodies, time range.

    Bodies are compared by their SHA-256 digest, so only 64 hex characters per
    document are shuffled for the distinct count instead of the bodies.
    """
    ok = F.col("http_status") == 200
    unparseable = ok & (F.col("body").isNull() | ~valid_json("body"))
    return raw.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(~ok, F.lit(1))).alias("failed"),
        F.count(F.when(unparseable, F.lit(1))).alias("unparseable"),
        F.count_distinct(F.sha2("body", 256)).alias("distinct_bodies"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"))


def latest_district_entries(district_rows: DataFrame) -> DataFrame:
    """Per (state, district), the entry of the latest fetched page."""
    return latest_wins(district_rows, ["state", "district"], ["fetched_at", "doc_id"],
                       list(DISTRICT_COUNTS))


def refresh_districts(old: DataFrame, district_rows: DataFrame) -> DataFrame:
    """Upsert the district snapshot with the latest entries from snapshot pages.

    A value of the winning entry replaces the old one when it is not NULL;
    pairs only in the old table are unchanged. Applying the same pages again
    leaves the table as it is.
    """
    keys = ["state", "district"]
    o = old.select(*keys, *DISTRICT_COUNTS).dropDuplicates().alias("o")
    n = latest_district_entries(district_rows).alias("n")
    joined = o.join(n, (F.col("o.state") == F.col("n.state")) &
                    (F.col("o.district") == F.col("n.district")), "full_outer")
    return joined.select(
        F.coalesce("n.state", "o.state").alias("state"),
        F.coalesce("n.district", "o.district").alias("district"),
        *[F.coalesce(f"n.{c}", f"o.{c}").alias(c) for c in DISTRICT_COUNTS])


def feed_cell_lateness(raw: DataFrame) -> DataFrame:
    """Per endpoint, how many days each fetch lags the dates of the cells it carries.

    lag_days is the fetch date (UTC) minus the cell's date; the minimum shows
    how fresh an endpoint's newest cells are, the maximum how far back it
    reaches. One grouped aggregation over the flattened cells.
    """
    cells = series_cells(triage_series(raw), carry=("endpoint",))
    lag = F.datediff(F.to_date("fetched_at"), F.col("date"))
    return (cells.where(F.col("date").isNotNull())
            .groupBy("endpoint")
            .agg(F.count_distinct("doc_id").alias("documents"),
                 F.count(F.lit(1)).alias("cells"),
                 F.min(lag).cast("long").alias("min_lag_days"),
                 F.avg(lag).alias("mean_lag_days"),
                 F.max(lag).cast("long").alias("max_lag_days")))
