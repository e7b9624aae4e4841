"""The dashboard export: the 26 analyses written as CSV folders with a header.

The daily wide view, read by twelve of the analyses, is built once and
written as Parquet in the run folder; the analyses read it back instead of
re-pivoting the series each time. Each analysis is written from the
executors into its own folder, in its stated order.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from episcope.plans import district_snapshot as dsn, state_series as ss
from episcope.sources.sinks import CSV_OPTIONS, write_csv_report, write_parquet

# Analyses of the daily view, of the view and the population, and of the district snapshot.
DAILY_ANALYSES = {
    "weekly_national_trend": ss.weekly_national_trend,
    "peak_month": ss.peak_month,
    "national_totals": ss.national_totals,
    "state_active_cases": ss.state_active_cases,
    "national_rates_before": ss.national_rates_before,
    "national_rates_after": ss.national_rates_after,
    "monthly_rates_before": ss.monthly_rates_before,
    "monthly_rates_after": ss.monthly_rates_after,
    "state_yearly_rates_after": ss.state_yearly_rates_after,
    "state_yearly_rates_before": ss.state_yearly_rates_before,
    "state_rates_after": ss.state_rates_after,
}
DISTRICT_ANALYSES = {
    "deaths_by_testing_band": dsn.deaths_by_testing_band,
    "districts_by_testing": dsn.districts_by_testing,
    "top_districts_death_rate": dsn.top_districts_death_rate,
    "top_districts_testing": dsn.top_districts_testing,
    "top_districts_case_rate": dsn.top_districts_case_rate,
    "top_districts_recovery": dsn.top_districts_recovery,
    "top_states_vaccination": dsn.top_states_vaccination,
    "top_districts_vaccination": dsn.top_districts_vaccination,
    "bottom_districts_vaccination": dsn.bottom_districts_vaccination,
    "district_vs_state_death_rate": dsn.district_vs_state_death_rate,
    "district_vs_state_case_rate": dsn.district_vs_state_case_rate,
    "national_vaccination": dsn.national_vaccination,
    "testing_band_summary": dsn.testing_band_summary,
    "testing_band_death_rate": dsn.testing_band_death_rate,
}
# The dashboard's order of its 26 analyses.
ANALYSIS_ORDER = (
    "deaths_by_testing_band", "weekly_national_trend", "peak_month", "state_scorecard",
    "national_totals", "state_active_cases", "national_rates_before", "national_rates_after",
    "monthly_rates_before", "monthly_rates_after", "state_yearly_rates_after",
    "state_yearly_rates_before", "state_rates_after", "districts_by_testing",
    "top_districts_death_rate", "top_districts_testing", "top_districts_case_rate",
    "top_districts_recovery", "top_states_vaccination", "top_districts_vaccination",
    "bottom_districts_vaccination", "district_vs_state_death_rate",
    "district_vs_state_case_rate", "national_vaccination", "testing_band_summary",
    "testing_band_death_rate",
)

REPORT_SCHEMA = T.StructType([
    T.StructField("analysis", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def analyses(daily: DataFrame, districts: DataFrame, population: DataFrame) -> dict[str, DataFrame]:
    """The 26 analyses as DataFrames, in dashboard order."""
    built = {name: f(daily) for name, f in DAILY_ANALYSES.items()}
    built["state_scorecard"] = ss.state_scorecard(daily, population)
    built.update({name: f(districts) for name, f in DISTRICT_ANALYSES.items()})
    return {name: built[name] for name in ANALYSIS_ORDER}


def export_dashboard(timeseries: DataFrame, districts: DataFrame, population: DataFrame, out_dir: str,
                     concurrent_jobs: int = 8) -> DataFrame:
    """Write every analysis under ``out_dir``/<analysis>; one row per analysis with its row count.

    The analyses are small, independent jobs, so up to ``concurrent_jobs`` of
    them are submitted at once and share the executors. Row counts are read
    back from the written folders, so they describe what the dashboard loads.
    """
    spark = timeseries.sparkSession
    write_parquet(ss.daily_wide(timeseries), f"{out_dir}/_daily")
    daily = spark.read.parquet(f"{out_dir}/_daily")

    def export(item):
        name, df = item
        path = f"{out_dir}/{name}"
        write_csv_report(df, path)
        written = spark.read.schema(df.schema).options(multiLine=True, **CSV_OPTIONS).csv(path)
        return name, written.count()

    with ThreadPoolExecutor(max_workers=concurrent_jobs) as pool:
        counts = list(pool.map(export, analyses(daily, districts, population).items()))
    return spark.createDataFrame(counts, REPORT_SCHEMA)
