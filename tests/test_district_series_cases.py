"""Hand-computed cases for the district-series reports on a small invented series."""

import datetime as dt

import pytest

from episcope import schemas
from episcope.plans import district_series as ds

D = dt.date
SAT, FRI, NEXT_SAT = D(2021, 5, 1), D(2021, 5, 7), D(2021, 5, 8)
# Invented cells: d2 has a negative correction the day before its last.
ROWS = [
    ("AA", "d1", SAT, "Delta", {"Tested": 100, "Confirmed": 10, "Recovered": 5, "Deceased": 1}),
    ("AA", "d1", NEXT_SAT, "Delta", {"Tested": 200, "Confirmed": 30, "Recovered": 8, "Deceased": 3, "Vaccinated1": 7}),
    ("AA", "d1", SAT, "Total", {"Confirmed": 10}),
    ("AA", "d1", NEXT_SAT, "Total", {"Confirmed": 45}),
    ("AA", "d2", FRI, "Delta", {"Confirmed": -4}),
    ("AA", "d2", NEXT_SAT, "Delta", {"Tested": 100, "Confirmed": 30}),
]


def cells(rows):
    return [(s, d, date, t, status, n) for s, d, date, t, values in rows for status, n in values.items()]


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame(cells(ROWS), schemas.DISTRICT_SERIES)


def found(df, *columns):
    return {tuple(r[c] for c in columns) for r in df.collect()}


def test_latest_snapshot_has_a_row_per_type_of_the_last_day(series):
    got = found(ds.district_latest_snapshot(series), "district", "type", "last_date", "confirmed", "vaccinated1")
    assert got == {("d1", "Delta", NEXT_SAT, 30, 7), ("d1", "Total", NEXT_SAT, 45, 0), ("d2", "Delta", NEXT_SAT, 30, 0)}


def test_weeks_months_and_phases(series):
    assert found(ds.district_weekly_trend(series), "district", "month", "week", "tested", "confirmed") == {
        ("d1", "May", 1, 100, 10), ("d1", "May", 2, 200, 30), ("d2", "May", 1, 0, -4), ("d2", "May", 2, 100, 30)}
    assert found(ds.district_monthly_rates(series), "district", "confirmed", "death_rate", "recovery_rate") == {
        ("d1", 40, 10.0, 32.5), ("d2", 26, 0.0, 0.0)}
    # d2 has no day with all four counts.
    assert found(ds.district_phase_rates(ds.district_daily_wide(series)), "district", "phase", "confirmed", "death_rate") == {
        ("d1", "before", 10, 10.0), ("d1", "after", 30, 10.0)}


def test_peak_day_is_the_earliest_of_equal_days(spark, series):
    more = series.union(spark.createDataFrame([("AA", "d1", FRI, "Delta", "Confirmed", 30)], schemas.DISTRICT_SERIES))
    got = found(ds.district_peak_day(ds.district_daily_wide(more)), "district", "peak_date", "peak_confirmed", "days")
    assert got == {("d1", FRI, 30, 3), ("d2", NEXT_SAT, 30, 2)}


def test_rising_districts_compare_the_last_two_weeks(series):
    got = found(ds.top_rising_districts(series), "rank", "district", "last7", "prev7", "growth", "pct_change")
    assert got == {(1, "d2", 26, 0, 26, None), (2, "d1", 30, 10, 20, 200.0)}


def test_positivity_by_monday_based_week(series):
    got = {r.week_start: (r.tested, r.confirmed, r.positivity) for r in ds.weekly_positivity(series).collect()}
    assert got == {D(2021, 4, 26): (100, 10, 10.0), D(2021, 5, 3): (300, 56, pytest.approx(56 / 3))}


def test_rollup_and_reconciliation_with_the_state_series(spark, series):
    day = ds.state_rollup_from_districts(series).where("date = '2021-05-08' AND type = 'Delta' AND status = 'Confirmed'")
    assert found(day, "state", "count") == {("AA", 60), ("TT", 60)}
    states = spark.createDataFrame([("AA", NEXT_SAT, "Delta", "Confirmed", 65), ("BB", SAT, "Delta", "Tested", 2)],
                                   schemas.TIMESERIES)
    got = found(ds.district_state_reconciliation(states, series), "state", "date", "status", "reported", "from_districts", "diff")
    assert {("AA", NEXT_SAT, "Confirmed", 65, 60, 5), ("BB", SAT, "Tested", 2, 0, 2), ("AA", SAT, "Tested", 0, 100, -100)} <= got


def test_offending_rows_are_listed(spark, series):
    assert found(ds.negative_corrections(series), "district", "date", "count") == {("d2", FRI, -4)}
    odd = spark.createDataFrame(cells([
        ("AA", "d3", SAT, "Total", {"Confirmed": 10}), ("AA", "d3", D(2021, 5, 2), "Total", {"Confirmed": 15}),
        ("AA", "d3", D(2021, 5, 2), "Delta", {"Confirmed": 4}), ("AA", "d3", FRI, "Delta", {"Confirmed": 3}),
        ("AA", "d3", FRI, "Delta7", {"Confirmed": 8}), ("AA", "d3", FRI, "Delta7", {"Tested": None}),
        ("AA", "d3", FRI, "Delta7", {"Tested": None})]), schemas.DISTRICT_SERIES)
    assert found(ds.total_delta_consistency(odd), "date", "total_change", "delta", "gap") == {(D(2021, 5, 2), 5, 4, 1)}
    assert found(ds.delta7_consistency(odd), "date", "status", "reported", "recomputed") == {(FRI, "Confirmed", 8, 7)}
    assert found(ds.duplicate_rows_report(odd), "date", "type", "status", "count", "copies") == {(FRI, "Delta7", "Tested", None, 2)}


def test_snapshot_beside_the_last_total(spark, series):
    snapshot = spark.createDataFrame([("AA", "d1", 50, 3)] * 2 + [("AA", "d9", 1, 1)],
                                     "state string, district string, total_confirmed long, total_deceased long")
    got = ds.district_snapshot_vs_series(snapshot, ds.district_latest_snapshot(series))
    assert found(got, "district", "snapshot_confirmed", "series_confirmed", "diff_confirmed") == {("d1", 50, 45, 5)}
    assert got.count() == 1
