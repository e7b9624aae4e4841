"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads the tables it needs with their declared schemas, builds the
report's plan and returns the result DataFrame without collecting it. Jobs
that persist tables write in the shared checkpoint location and return the
table as read back from storage. Loads and exports write a fresh folder per
run; upserts and streams keep one folder per source and go on from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.plans import (
    approx, as_of, district_series as ds, district_snapshot as dsn, drilldown, feed, history, inventory, models, outcomes,
    periods, phases, quality, reconcile, release, state_series as ss,
)
from episcope.plans.export import export_dashboard
from episcope.plans.feed_tables import CURRENT, current_series, refresh_district_table
from episcope.plans import views
from episcope.session import new_run_dir, table_root
from episcope.sources import feed as feed_source
from episcope.sources.snapshot import clean_snapshot, read_snapshot_csv
from episcope.sources.parts import is_stored
from episcope.sources.sinks import commit_version, latest_version, read_parquet, read_version, write_parquet, write_unsorted
from episcope.sources.tables import read_table, table_path
from episcope.streaming import jobs as sj
from episcope.streaming.common import kept_root, run_until_caught_up


def _ts(spark, d):
    return read_table(spark, d, "timeseries")


def _daily(spark, d):
    return ss.daily_wide(_ts(spark, d))


def _districts(spark, d):
    return read_table(spark, d, "districts")


def _dseries(spark, d):
    return read_table(spark, d, "district_series")


def _dwide(spark, d):
    return ds.district_daily_wide(_dseries(spark, d))


# State series -----------------------------------------------------------------

def daily_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return _daily(spark, data_dir)


def latest_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.latest_per_state(_daily(spark, data_dir))


def state_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.state_scorecard(_daily(spark, data_dir), read_table(spark, data_dir, "population"))


def national_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.national_totals(_daily(spark, data_dir))


def state_active_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.state_active_cases(_daily(spark, data_dir))


def national_rates_before(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.national_rates_before(_daily(spark, data_dir))


def national_rates_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.national_rates_after(_daily(spark, data_dir))


def monthly_rates_before(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.monthly_rates_before(_daily(spark, data_dir))


def monthly_rates_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.monthly_rates_after(_daily(spark, data_dir))


def state_yearly_rates_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.state_yearly_rates_after(_daily(spark, data_dir))


def state_yearly_rates_before(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.state_yearly_rates_before(_daily(spark, data_dir))


def state_rates_after(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.state_rates_after(_daily(spark, data_dir))


def weekly_national_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.weekly_national_trend(_daily(spark, data_dir))


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.peak_month(_daily(spark, data_dir))


def trailing_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.trailing_7day(_ts(spark, data_dir))


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.running_total(_ts(spark, data_dir))


def national_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.national_rollup(_ts(spark, data_dir))


def rolling_case_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.rolling_case_fatality(_daily(spark, data_dir))


def doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.doubling_time(_ts(spark, data_dir))


def death_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.death_lag_regression(_daily(spark, data_dir))


def vaccination_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.vaccination_milestones(_ts(spark, data_dir), read_table(spark, data_dir, "population"))


def vaccination_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.vaccination_pace(_ts(spark, data_dir), read_table(spark, data_dir, "population"))


def population_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.population_dim(read_table(spark, data_dir, "state_snapshot"))


def population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ss.population_coverage(_ts(spark, data_dir), read_table(spark, data_dir, "population"))


def state_snapshot_vs_series(spark: SparkSession, data_dir: str) -> DataFrame:
    typed, _ = clean_snapshot(read_table(spark, data_dir, "state_snapshot"))
    return ss.state_snapshot_vs_series(typed, _daily(spark, data_dir))


# District snapshot --------------------------------------------------------------

def deaths_by_testing_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.deaths_by_testing_band(_districts(spark, data_dir))


def districts_by_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.districts_by_testing(_districts(spark, data_dir))


def top_districts_death_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.top_districts_death_rate(_districts(spark, data_dir))


def top_districts_testing(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.top_districts_testing(_districts(spark, data_dir))


def top_districts_case_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.top_districts_case_rate(_districts(spark, data_dir))


def top_districts_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.top_districts_recovery(_districts(spark, data_dir))


def top_states_vaccination(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.top_states_vaccination(_districts(spark, data_dir))


def top_districts_vaccination(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.top_districts_vaccination(_districts(spark, data_dir))


def bottom_districts_vaccination(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.bottom_districts_vaccination(_districts(spark, data_dir))


def district_vs_state_death_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.district_vs_state_death_rate(_districts(spark, data_dir))


def district_vs_state_case_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.district_vs_state_case_rate(_districts(spark, data_dir))


def national_vaccination(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.national_vaccination(_districts(spark, data_dir))


def testing_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.testing_band_summary(_districts(spark, data_dir))


def testing_band_death_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.testing_band_death_rate(_districts(spark, data_dir))


def district_share_of_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.district_share_of_state(_districts(spark, data_dir))


def district_case_rate_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.district_case_rate_percentile(_districts(spark, data_dir))


def testing_bands_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.testing_bands_by_state(_districts(spark, data_dir))


def district_active_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.district_active_cases(_districts(spark, data_dir))


def district_vaccination_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return dsn.district_vaccination_gap(_districts(spark, data_dir))


# District series ----------------------------------------------------------------

def district_daily_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return _dwide(spark, data_dir)


def district_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.district_latest_snapshot(_dseries(spark, data_dir))


def district_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.district_weekly_trend(_dseries(spark, data_dir))


def district_monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.district_monthly_rates(_dseries(spark, data_dir))


def district_phase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.district_phase_rates(_dwide(spark, data_dir))


def district_peak_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.district_peak_day(_dwide(spark, data_dir))


def top_rising_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    series = _dseries(spark, data_dir)
    return ds.top_rising_districts(series)


def weekly_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.weekly_positivity(_dseries(spark, data_dir))


def state_testing_positivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.state_testing_positivity(_ts(spark, data_dir), _dseries(spark, data_dir))


def district_dose_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.district_dose_completion(_dseries(spark, data_dir))


def stale_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.stale_districts(_ts(spark, data_dir), _dseries(spark, data_dir))


def district_doubling_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.district_doubling_time(_dseries(spark, data_dir))


def district_positivity_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.district_positivity_hotspots(_dseries(spark, data_dir))


def district_reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.district_reporting_completeness(_dseries(spark, data_dir))


def state_rollup_from_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.state_rollup_from_districts(_dseries(spark, data_dir))


def district_state_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.district_state_reconciliation(_ts(spark, data_dir), _dseries(spark, data_dir))


def district_snapshot_vs_series(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = ds.district_latest_snapshot(_dseries(spark, data_dir))
    return ds.district_snapshot_vs_series(_districts(spark, data_dir), latest)


def district_rolling_case_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.district_rolling_case_fatality(_dwide(spark, data_dir))


def negative_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.negative_corrections(_dseries(spark, data_dir))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.duplicate_rows_report(_dseries(spark, data_dir))


def total_delta_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.total_delta_consistency(_dseries(spark, data_dir))


def delta7_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.delta7_consistency(_dseries(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.reporting_gaps(_dseries(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.dashboard_cube(_dseries(spark, data_dir))


def vaccination_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.vaccination_effect(_dseries(spark, data_dir), _districts(spark, data_dir))


def district_lead_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return drilldown.district_lead_lag(_dseries(spark, data_dir), _ts(spark, data_dir))


# Approximate summaries --------------------------------------------------------------

def approx_reporting_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_reporting_districts(_dseries(spark, data_dir))


def approx_case_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_case_quantiles(_dwide(spark, data_dir))


def approx_heavy_hitter_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_hitter_districts(_dseries(spark, data_dir))


def case_load_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of each state's day, and answer every range of months from the summaries."""
    run = new_run_dir(spark, "case_load_any_period")
    write_parquet(periods.daily_summaries(_dwide(spark, data_dir)), f"{run}/summaries")
    return periods.case_load_of_ranges(read_parquet(spark, f"{run}/summaries"))


def reconciled_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.reconciled_counts(_ts(spark, data_dir), _dseries(spark, data_dir))


def district_growth_phases(spark: SparkSession, data_dir: str) -> DataFrame:
    return phases.district_growth_phases(_dwide(spark, data_dir))


def time_to_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.time_to_coverage(history.repaired_daily_series(_dseries(spark, data_dir)), _districts(spark, data_dir))


def death_rate_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes.death_rate_drivers(_dwide(spark, data_dir))


# Feed ----------------------------------------------------------------------------------

def _raw(spark, d):
    return read_table(spark, d, "raw_feed")


def _persist_with_quarantine(spark, job, rows, quarantine, columns, partition_by=()):
    run = new_run_dir(spark, job)
    write_parquet(rows, f"{run}/table", partition_by)
    write_parquet(quarantine, f"{run}/quarantine")
    return read_parquet(spark, f"{run}/table", columns, rows.schema)


def _flatten_job(spark, data_dir, job, triage, to_rows, columns, partition_by=()):
    """Parse the documents once, write the rows and the quarantine, return the rows."""
    triaged = triage(_raw(spark, data_dir)).persist()
    try:
        return _persist_with_quarantine(spark, job, to_rows(triaged), feed_source.quarantine_of(triaged),
                                        columns, partition_by)
    finally:
        triaged.unpersist()


def feed_flatten_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten series documents; long rows written partitioned by type, quarantine beside."""
    return _flatten_job(spark, data_dir, "feed_flatten_series", feed_source.triage_series,
                        feed_source.series_cells, feed_source.SERIES_COLUMNS, ("type",))


def feed_flatten_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten state snapshot documents into typed wide rows; quarantine beside."""
    return _flatten_job(spark, data_dir, "feed_flatten_states", feed_source.triage_snapshots,
                        feed_source.state_snapshot_rows, feed_source.STATE_SNAPSHOT_COLUMNS)


def feed_flatten_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten district entries of snapshot pages into wide rows; quarantine beside."""
    return _flatten_job(spark, data_dir, "feed_flatten_districts", feed_source.triage_snapshots,
                        feed_source.district_snapshot_rows, feed_source.DISTRICT_SNAPSHOT_COLUMNS)


def feed_csv_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the fetched documents into CSV tables of states, districts and daily series.

    Unusable documents are listed in a quarantine beside them. Returns the state
    table as read back from its CSV files.
    """
    run, raw = new_run_dir(spark, "feed_csv_release"), _raw(spark, data_dir)
    series, snapshots = feed_source.triage_series(raw).persist(), feed_source.triage_snapshots(raw).persist()
    try:
        unusable = feed_source.quarantine_of(series).unionByName(feed_source.quarantine_of(snapshots)).distinct()
        write_parquet(unusable, f"{run}/quarantine")
        release.write_release(release.state_data(feed_source.state_snapshot_rows(snapshots)), run, "state_data")
        release.write_release(release.districts_data(feed_source.district_snapshot_rows(snapshots)), run, "districts_data")
        write_parquet(feed.latest_cells(feed_source.series_cells(series)), f"{run}/cells")
    finally:
        series.unpersist()
        snapshots.unpersist()
    cells = read_parquet(spark, f"{run}/cells")
    for name, rows in (("timeseries_data", cells.where("district IS NULL")),
                       ("district_series_data", cells.where("district IS NOT NULL"))):
        release.write_release(rows.select(release.TABLES[name][0].names), run, name)
    return release.read_release(spark, run, "state_data").drop("row_index")


def _ingested(spark, data_dir, job):
    """Merge the documents that ``job`` hasn't merged yet; returns its current series table."""
    source = table_path(data_dir, "raw_feed")
    root = kept_root(spark, job, source)
    run_until_caught_up(sj.start_feed_ingest(spark, source, root))
    return current_series(spark, root)


def feed_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fetched series cells into a persistent current table (latest fetch wins).

    Files merged by an earlier run are not read again.
    """
    return _ingested(spark, data_dir, "feed_latest_upsert")


def feed_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every value a series cell has had, with the time it was valid; quarantine beside."""
    columns = [*feed.CELL, "version", "count", "valid_from", "valid_to"]
    return _flatten_job(spark, data_dir, "feed_cell_history", feed_source.triage_series,
                        lambda triaged: history.cell_versions(feed_source.series_cells(triaged)), columns)


def _merged_history(spark, data_dir, job, initial, *tables, states_only=False):
    """Bring the history that ``job`` keeps up to date with the fetched documents.

    Returns its folder, the cells of documents that were new, and the number of
    batches if there were any. These cells are stored, as several steps read them.
    """
    source = table_path(data_dir, "raw_feed")
    root = kept_root(spark, job, source, *[table_path(data_dir, name) for name in tables])
    done = latest_version(spark, f"{root}/merged")
    run_until_caught_up(sj.start_feed_ingest(spark, source, root, known_counts_only=True))
    batches = CURRENT.next_batch(spark, f"{root}/current")
    fetched = current_series(spark, root).select(*history.HISTORY_COLUMNS)
    if done:
        fetched = history.current_cells(fetched, CURRENT.since(spark, f"{root}/current", done))
    if states_only:
        fetched = fetched.where("district IS NULL")
    new = done != batches or not is_stored(spark, f"{root}/history")
    if new:
        path = new_run_dir(spark, f"{job}-fetched")
        write_parquet(fetched, path)
        fetched = read_parquet(spark, path, schema=history.HISTORY)
        history.merge_into_history(initial, fetched, f"{root}/history")
    return root, fetched, batches if new else None


def _note_merged(spark, root, batches):
    """Remember that all batches so far are merged, so that they aren't read again."""
    if batches is not None:
        commit_version(spark.range(1), f"{root}/merged", batches)


def series_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored state and district history, with the latest fetched counts in place.

    A run reads only documents that are new and rewrites only the months in
    which they change a cell; without new documents it writes nothing.
    """
    whole = history.whole_history(_ts(spark, data_dir), _dseries(spark, data_dir))
    root, _, batches = _merged_history(spark, data_dir, "series_history_refresh", whole, "timeseries", "district_series")
    _note_merged(spark, root, batches)
    return history.stored_history(spark, f"{root}/history")


def daily_view_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored daily views up to date, and list the days that documents have changed.

    Old figures are those of the given tables. Only days with a newly fetched
    cell are summed again.
    """
    whole = history.whole_history(_ts(spark, data_dir), _dseries(spark, data_dir))
    root, fetched, batches = _merged_history(spark, data_dir, "daily_view_changes", whole, "timeseries", "district_series")
    listed = f"{root}/changes"
    if batches is not None:
        days = fetched.select(*history.DAY).distinct()
        span = fetched.agg(F.min("date"), F.max("date")).first()
        near = F.col("date").between(*[F.lit(d) for d in span])
        parts = history.merge_into_views(fetched, f"{root}/history", f"{root}/views")
        new = history.only_days(history.stored_views(spark, f"{root}/views", parts), days)
        old = history.daily_views(history.only_days(whole.where(near), days))
        last = latest_version(spark, listed)
        changes = history.changed_days(old, new)
        if last is not None:
            earlier = read_version(spark, listed, last, changes.schema)
            changes = changes.unionByName(history.other_days(earlier, days))
        commit_version(changes, listed, 0 if last is None else last + 1)
        _note_merged(spark, root, batches)
    return spark.read.parquet(f"{listed}/version={latest_version(spark, listed)}")


def dashboard_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refreshed scorecard as it stood after every hour with a fetch."""
    raw = _raw(spark, data_dir)
    return as_of.scorecard_as_of(
        raw, feed_source.series_cells(feed_source.triage_series(raw)),
        feed_source.district_snapshot_rows(feed_source.triage_snapshots(raw)),
        _ts(spark, data_dir), _districts(spark, data_dir), read_table(spark, data_dir, "population"))


def feed_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.feed_field_inventory(_raw(spark, data_dir))


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    cells, _ = feed_source.flatten_series(_raw(spark, data_dir))
    return feed.feed_revisions(cells)


def feed_cell_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_cell_lateness(_raw(spark, data_dir))


def feed_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_fetch_health(read_table(spark, data_dir, "raw_feed"))


def districts_refresh_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a persistent district table with the latest district snapshot pages."""
    root = kept_root(spark, "districts_refresh_from_feed",
                     table_path(data_dir, "districts"), table_path(data_dir, "raw_feed"))
    return refresh_district_table(spark, _districts(spark, data_dir), _raw(spark, data_dir), root)


# Loads and cleaning -------------------------------------------------------------------

def _load(spark, job, series, columns):
    """Write accepted rows, rejected rows and the quality checks of the load side by side.

    The checks tell whether any row is rejected; only then is the series read for them.
    """
    accepted, rejected = quality.accepted_series(series)
    run = new_run_dir(spark, job)
    write_parquet(quality.series_checks(series, job.removesuffix("_load")), f"{run}/checks")
    write_unsorted(accepted, f"{run}/table", "type")
    unknown = read_parquet(spark, f"{run}/checks").where("check IN ('unknown_type', 'unknown_status') AND value > 0")
    write_parquet(rejected.limit(0) if unknown.isEmpty() else rejected, f"{run}/quarantine")
    return read_parquet(spark, f"{run}/table", columns, accepted.schema)


def timeseries_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the state series and persist accepted rows partitioned by type."""
    return _load(spark, "timeseries_load", _ts(spark, data_dir),
                 ["state", "date", "type", "status", "count"])


def district_series_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the district series and persist accepted rows partitioned by type."""
    return _load(spark, "district_series_load", _dseries(spark, data_dir),
                 ["state", "district", "date", "type", "status", "count"])


def state_snapshot_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw snapshot strings; persist the typed table and the cell quarantine."""
    typed, quarantine = clean_snapshot(read_table(spark, data_dir, "state_snapshot"))
    return _persist_with_quarantine(spark, "state_snapshot_clean", typed, quarantine,
                                    list(typed.columns))


def snapshot_csv_import(spark: SparkSession, path: str) -> DataFrame:
    """Import a published snapshot CSV file as the typed table.

    Misshapen records and cells that don't parse are written to quarantines beside it.
    """
    records, misshapen = read_snapshot_csv(spark, path)
    typed, cells = clean_snapshot(records)
    run = new_run_dir(spark, "snapshot_csv_import")
    write_parquet(typed, f"{run}/table")
    write_parquet(cells, f"{run}/quarantine")
    write_parquet(misshapen, f"{run}/misshapen_records")
    return read_parquet(spark, f"{run}/table")


def district_series_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily district values without re-imported rows and negative days."""
    run = new_run_dir(spark, "district_series_repair")
    write_parquet(history.repaired_daily_series(_dseries(spark, data_dir)), f"{run}/table")
    return read_parquet(spark, f"{run}/table")


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dirt counts of the series and district tables, stored in a folder of these very tables."""
    root = table_root(spark, "data_quality_report", *[
        table_path(data_dir, name) for name in ("timeseries", "district_series", "districts")])
    report = quality.data_quality_report(
        _ts(spark, data_dir), _dseries(spark, data_dir), _districts(spark, data_dir))
    write_parquet(report.coalesce(1).withColumn("data_dir", F.lit(data_dir)), f"{root}/report")
    return read_parquet(spark, f"{root}/report", ["table_name", "check", "value"])


def dashboard_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 26 dashboard analyses and write each as a CSV folder; one row per analysis."""
    return export_dashboard(_ts(spark, data_dir), _districts(spark, data_dir),
                            read_table(spark, data_dir, "population"), new_run_dir(spark, "dashboard_export"))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring series and districts up to date from the feed, and export all analyses of them.

    Returns the state scorecard of the refreshed tables, with each state's
    cases summed over its districts beside it.
    """
    run = new_run_dir(spark, "dashboard_refresh")
    states = history.state_history(_ts(spark, data_dir))
    root, _, batches = _merged_history(spark, data_dir, "dashboard_refresh", states, "timeseries", states_only=True)
    _note_merged(spark, root, batches)
    series = history.stored_history(spark, f"{root}/history").drop("district")
    districts = districts_refresh_from_feed(spark, data_dir)
    population = read_table(spark, data_dir, "population")
    export_dashboard(series, districts, population, f"{run}/export")
    cases = districts.groupBy(F.col("state").alias("state_code")).agg(F.sum("total_confirmed").alias("district_confirmed"))
    scored = ss.state_scorecard(ss.daily_wide(series), population).join(cases, "state_code", "left")
    return ss.sort_scorecard(scored)


def named_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the tables and daily views available to SQL in this session, and list them."""
    return views.create_views(spark, data_dir)


# Streaming -----------------------------------------------------------------------------

def feed_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw_feed into the current series table; returns the table once caught up."""
    return _ingested(spark, data_dir, "feed_stream_ingest")


def _caught_up(spark, data_dir, job, start, table):
    """Stream the district series through ``start`` from where an earlier run stopped; returns its table."""
    source = table_path(data_dir, "district_series")
    root = kept_root(spark, job, source)
    run_until_caught_up(start(spark, source, root))
    return table(spark, root)


def stream_state_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _caught_up(spark, data_dir, "stream_state_daily_totals",
                      sj.start_state_daily_totals, sj.state_daily_totals_table)


def stream_latest_district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _caught_up(spark, data_dir, "stream_latest_district_totals",
                      sj.start_latest_district_totals, sj.latest_district_totals_table)


def stream_outbreak_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _caught_up(spark, data_dir, "stream_outbreak_alerts",
                      sj.start_outbreak_alerts, sj.outbreak_alerts_table)


# Models ---------------------------------------------------------------------------------

def case_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.case_forecast(_daily(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.forecast_backtest(_daily(spark, data_dir))


def sir_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.sir_fit(_daily(spark, data_dir), read_table(spark, data_dir, "population"))


def reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.reproduction_number(_daily(spark, data_dir))


def district_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.district_curve_clusters(_dwide(spark, data_dir))
