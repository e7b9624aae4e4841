"""Hand-computed rankings, trends and lateness, with NULLs, ties and repeated rows; all counts are made up."""

import datetime as dt
import math

import pytest

from episcope import schemas
from episcope.plans import district_series as ds
from episcope.plans import district_snapshot as dsn
from episcope.plans import feed, quality
from episcope.plans import state_series as ss

D = dt.date
A = ("AA", "a", 100, 50, 10, 5, 1, 30, 10, 3, 1)
DISTRICTS = [
    A, A, ("AA", "b", 200, 100, 40, None, None, None, None, None, 4), ("BB", "c", None, 90, 9, 9, 0, None, None, 7, 7),
    ("BB", "d", 0, 10, None, None, None, None, None, None, None), ("BB", "e", 100, 50, 10, 10, 2, 10, 10, 5, 9),
]
METRICS = {"t": "Tested", "c": "Confirmed", "d": "Deceased", "v": "Vaccinated1", "w": "Vaccinated2"}


@pytest.fixture(scope="module")
def districts(spark):
    return spark.createDataFrame(DISTRICTS, schemas.DISTRICTS)


def series(spark, rows):
    """Long rows from (state, day of 2021, type, counts by metric letter)."""
    return spark.createDataFrame([(s, D(2021, 1, 1) + dt.timedelta(days=day), kind, METRICS[m], n)
                                  for s, day, kind, counts in rows for m, n in counts.items()], schemas.TIMESERIES)


def approx(*values):
    return tuple(pytest.approx(v) if isinstance(v, float) else v for v in values)


def test_districts_by_testing_keeps_repeats_and_puts_unknown_last(districts):
    got = [(r.district, r.testing_ratio, r.death_ratio) for r in dsn.districts_by_testing(districts).collect()]
    assert got == [("a", 0.5, 0.01), ("a", 0.5, 0.01), ("b", 0.5, None), ("e", 0.5, 0.02), ("c", None, None), ("d", None, None)]


def test_top_lists_of_districts(districts):
    tested = [(r.district, r.death_rate, r.recovery_rate) for r in dsn.top_districts_testing(districts).collect()]
    assert tested == [("a", 10.0, 50.0), ("a", 10.0, 50.0), ("b", None, None), ("e", 20.0, 100.0), ("c", 0.0, 100.0)]
    assert [(r.district, r.case_rate) for r in dsn.top_districts_case_rate(districts).collect()] == [
        ("b", 20.0), ("a", 10.0), ("a", 10.0), ("e", 10.0), ("c", None)]
    beside = [(r.district, r.case_rate, r.avg_case_rate) for r in dsn.district_vs_state_case_rate(districts).collect()]
    assert beside == [approx("b", 20.0, 40 / 3), *[approx("a", 10.0, 40 / 3)] * 2, ("e", 10.0, 10.0)]


def test_top_states_sum_their_districts_first(districts):
    # AA: 6 doses of each kind for 400 people, 1.5 % rounded up; BB: 12 and 16 for 100.
    got = [tuple(r) for r in dsn.top_states_vaccination(districts).collect()]
    assert got == [approx("BB", 12.0, 16.0, 200 / 19), approx("AA", 2.0, 2.0, 200 / 60)]


def test_bands_by_state_count_repeated_rows_once(districts):
    got = {(r.state, r.band): (r.districts, r.population) for r in dsn.testing_bands_by_state(districts).collect()}
    assert got == {("AA", "Category C"): (2, 300), ("BB", "Category C"): (1, 100), ("BB", None): (2, 0)}


def test_population_from_the_raw_snapshot(spark):
    raw = spark.createDataFrame([(" AA ", " 120"), ("TT", "9000000000"), ("BB", ""), ("CC", "1.5"), ("DD", None)],
                                "state string, meta_population string")
    assert [tuple(r) for r in ss.population_dim(raw).collect()] == [
        ("AA", 120), ("TT", 9_000_000_000), ("BB", None), ("CC", None), ("DD", None)]


def test_rolling_case_fatality_leaves_a_day_after_four_weeks(spark):
    rows = [("AA", 0, "Delta", {"c": 10, "d": 5}), ("AA", 27, "Delta", {"c": 10}), ("AA", 28, "Delta", {"d": 1}), ("AA", 60, "Delta", {"d": 2})]
    want = [(5, 10, 50.0), (5, 20, 25.0), (1, 10, 10.0), (2, 0, None)]
    timeseries = series(spark, rows)
    got = ss.rolling_case_fatality(ss.daily_wide(timeseries)).orderBy("date").collect()
    assert [(r.deaths28, r.cases28, r.cfr) for r in got] == want
    of_district = timeseries.selectExpr("state", "'x' AS district", "date", "type", "status", "count")
    got = ds.district_rolling_case_fatality(ds.district_daily_wide(of_district)).orderBy("date").collect()
    assert [(r.deaths28, r.cases28, r.cfr) for r in got] == want


def test_doubling_time_needs_growth_from_a_known_total(spark):
    totals = {0: 10, 7: 40, 8: 41, 14: 40, 21: 30}
    got = ss.doubling_time(series(spark, [("AA", day, "Total", {"c": n}) for day, n in totals.items()])).collect()
    assert [(r.date, r.total_confirmed, r.total_confirmed_7d_ago, r.doubling_days) for r in got] == [approx(D(2021, 1, 8), 40, 10, 3.5)]


def test_deaths_follow_cases_ten_days_later(spark):
    rows = [("AA", 0, "Delta", {"c": 10}), ("AA", 1, "Delta", {"c": 20}), ("AA", 10, "Delta", {"d": 1}), ("AA", 11, "Delta", {"d": 4}),
            ("BB", 0, "Delta", {"t": 1}), ("BB", 10, "Delta", {"d": 3}), ("CC", 0, "Delta", {"c": 1})]
    got = {r.state: (r.pairs, r.coefficient) for r in ss.death_lag_regression(ss.daily_wide(series(spark, rows))).collect()}
    assert got == {"AA": (2, pytest.approx(90 / 500)), "BB": (1, None)}


def test_vaccination_milestones_and_pace(spark):
    people = spark.createDataFrame([("AA", "A", 100), ("BB", "B", 1000), ("QZ", "Q", 5)], schemas.POPULATION)
    rows = [("AA", 0, "Total", {"v": 49}), ("AA", 3, "Total", {"v": 50, "w": 10}), ("AA", 9, "Total", {"v": 56, "w": None}),
            ("AA", 2, "Delta", {"v": 99}), ("AA", 3, "Delta", {"v": 5}), ("AA", 9, "Delta", {"v": 9}),
            ("BB", 0, "Total", {"v": 800}), ("CC", 0, "Total", {"v": 1})]
    timeseries = series(spark, rows)
    got = {tuple(r) for r in ss.vaccination_milestones(timeseries, people).collect()}
    assert got == {("AA", 100, D(2021, 1, 4), None), ("BB", 1000, D(2021, 1, 1), None)}
    pace = {r.state: (r.vaccinated1, r.coverage_percent, r.daily_pace, r.days_to_target) for r in ss.vaccination_pace(timeseries, people).collect()}
    # AA needs 14 more doses at 14 a week.
    assert pace == {"AA": approx(56, 56.0, 2.0, math.ceil(14 / 2)), "BB": approx(800, 80.0, 0.0, 0)}


def test_snapshot_minus_the_latest_total(spark):
    daily = ss.daily_wide(series(spark, [("AA", 1, "Total", {"c": 9}), ("AA", 2, "Total", {"c": 10, "t": 7}), ("BB", 2, "Delta", {"c": 1})]))
    snapshot = spark.createDataFrame([("AA", 12, None, 1, 7), ("BB", 1, 1, 1, 1)], "state string, total_confirmed long, "
                                     "total_recovered long, total_deceased long, total_tested long")
    (r,) = ss.state_snapshot_vs_series(snapshot, daily).collect()
    assert (r.state, r.diff_confirmed, r.diff_recovered, r.diff_deceased, r.diff_tested) == ("AA", 2, None, 1, 0)


def test_reporting_gaps_count_days_without_rows(spark):
    rows = [("AA", "x", D(2021, 1, day), kind, status, None) for day, kind, status in [
        (1, "Delta", "Tested"), (1, "Delta", "Other"), (3, "Delta", "Tested"), (4, "Total", "Tested"), (9, "Delta", "Tested")]]
    (r,) = ds.reporting_gaps(spark.createDataFrame(rows, schemas.DISTRICT_SERIES)).collect()
    assert tuple(r)[2:] == (D(2021, 1, 1), D(2021, 1, 9), 3, 6, 5)


def test_revisions_and_lateness_of_fetched_cells(spark):
    at = [dt.datetime(2021, 1, 5, 23), dt.datetime(2021, 1, 6, 1), dt.datetime(2021, 1, 6, 1)]
    cell, other = ("AA", None, D(2021, 1, 1), "Delta", "Tested"), ("AA", "x", D(2021, 1, 1), "Delta", "Tested")
    rows = [(*cell, 5, 9, at[0]), (*cell, 7, 2, at[1]), (*cell, 5, 3, at[2]), (*other, 1, 9, at[0]), (*other, None, 2, at[1])]
    cells = spark.createDataFrame(rows, "state string, district string, date date, type string, status string, count long, "
                                        "doc_id long, fetched_at timestamp")
    assert [tuple(r) for r in feed.feed_revisions(cells).collect()] == [(*cell, 3, 2, 5, 5)]
    body = '{"AA": {"dates": {"2021-01-01": {"delta": {"tested": 1}}, "2021-01-05": {"delta": {"tested": 1}}}}}'
    raw = spark.createDataFrame([(i, "api/v2/series.json", t, 200, body) for i, t in enumerate(at[:2])], schemas.RAW_FEED)
    assert [tuple(r) for r in feed.feed_cell_lateness(raw).collect()] == [("api/v2/series.json", 2, 4, 0, 2.5, 5)]


def test_data_quality_report_counts_every_copy(spark, districts):
    day = D(2021, 1, 1)
    dirty = [("AA", day, "Delta", "Confirmed", 4)] * 2 + [("AA", day, "Total", None, 1)] * 2 + [
        ("AA", day, "Delta", "Confirmed", None), ("AA", day, "Delta", "Tested", -3), ("AA", day, "delta", "Tested", 1),
        (None, None, "Total", "Other", 0)]
    report = quality.data_quality_report(spark.createDataFrame(dirty, schemas.TIMESERIES),
                                         spark.createDataFrame([], schemas.DISTRICT_SERIES), districts)
    got = {}
    for r in report.collect():
        got.setdefault(r.table_name, {})[r.check] = r.value
    series = {"rows": 8, "null_count": 1, "negative_count": 1, "repeated_rows": 2, "unknown_type": 1, "unknown_status": 2}
    assert got == {
        "timeseries": series, "district_series": dict.fromkeys(series, 0),
        "districts": {"rows": 6, "repeated_rows": 1, "null_population": 1, "zero_population": 1, "tested_over_population": 1}}
