"""Hand-computed cases for the state-series reports on a small invented series."""

import datetime as dt

import pytest

from episcope import schemas
from episcope.plans import state_series as ss

D = dt.date
METRICS = ["Tested", "Confirmed", "Recovered", "Deceased", "Vaccinated1", "Vaccinated2"]
# Invented series, one metric cell per long row; None marks an absent cell.
WIDE = [
    ("TT", D(2020, 12, 31), "Delta", 1000, 100, 50, 4, None, None),
    ("TT", D(2021, 1, 7), "Delta", 1000, 100, 70, 2, None, None),
    ("TT", D(2021, 1, 8), "Delta", 500, 50, 10, None, None, None),
    ("TT", D(2021, 1, 29), "Delta", 2000, 200, 180, 2, 30, None),
    ("TT", D(2021, 1, 30), "Delta", 1000, 50, 40, 4, None, None),
    ("TT", D(2021, 1, 7), "Delta7", 1000, 100, 70, 2, None, None),
    ("TT", D(2021, 1, 8), "Delta7", 1500, 150, 80, 2, None, None),
    ("TT", D(2021, 1, 29), "Delta7", 2000, 200, 180, 2, 30, None),
    ("TT", D(2021, 1, 30), "Delta7", 3000, 250, 220, 6, 30, None),
    ("AA", D(2021, 1, 29), "Delta", 100, 40, 30, 1, 29, None),
    ("AA", D(2021, 1, 29), "Total", 100, 40, 30, 1, 29, None),
    ("BB", D(2021, 1, 29), "Delta", 50, 10, 5, None, None, None),
    ("BB", D(2021, 1, 29), "Total", 50, 10, 5, None, None, None),
    ("BB", D(2021, 1, 30), "Delta", None, None, 8, None, None, None),
]


def long_rows(wide=WIDE):
    return [(s, d, t, m, v) for s, d, t, *vals in wide for m, v in zip(METRICS, vals) if v is not None]


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame(long_rows(), schemas.TIMESERIES)


@pytest.fixture(scope="module")
def daily(series):
    return ss.daily_wide(series)


@pytest.fixture(scope="module")
def population(spark):
    return spark.createDataFrame([("AA", "Aland", 200), ("BB", "Beland", 100)], schemas.POPULATION)


def test_trailing_window_counts_calendar_days(series):
    rows = ss.trailing_7day(series).where("state = 'TT' AND status = 'Confirmed'").orderBy("date").collect()
    assert [r.sum7 for r in rows] == [100, 100, 150, 200, 250]
    assert rows[2].mean7 == pytest.approx(150 / 7)


def test_weekly_national_trend_uses_week_of_month(daily):
    rows = ss.weekly_national_trend(daily).collect()
    assert [(r.year, r.month, r.week, r.confirmed) for r in rows] == [
        (2021, "January", 1, 100), (2021, "January", 2, 150), (2021, "January", 5, 450)]


def test_peak_month_column_order(daily):
    rows = ss.peak_month(daily).collect()
    assert [tuple(r) for r in rows] == [(2021, "January", 4500, 400, 8, 300)]


def test_scorecard_drops_states_without_total_on_last_date(daily, population):
    rows = ss.state_scorecard(daily, population).collect()
    assert [r.state_code for r in rows] == ["AA"]
    r = rows[0]
    assert (r.first_vaccine_percent, r.second_vaccine_percent) == (15.0, 0.0)
    assert r.death_rate == pytest.approx(2.5)
    assert r.recovery_rate == pytest.approx(75.0)


def test_national_totals_counts_incomplete_days(daily):
    assert [tuple(r) for r in ss.national_totals(daily).collect()] == [("TT", 5500, 500, 350, 12)]


def test_active_cases_may_be_negative_and_exclude_nation(daily):
    rows = {r.state: r.active for r in ss.state_active_cases(daily).collect()}
    assert rows == {"AA": 9, "BB": -3}


def test_rates_before_keep_undosed_days_after_rollout(daily):
    assert [tuple(r) for r in ss.national_rates_before(daily).collect()] == [
        ("TT", 3000, 250, 160, 10, 4.0, 64.0)]


def test_rates_after(daily):
    assert [tuple(r) for r in ss.national_rates_after(daily).collect()] == [
        ("TT", 2000, 200, 180, 2, 1.0, 90.0)]


def test_daily_wide_adds_repeats_ignores_unlisted_status_and_keeps_negatives(spark):
    rows = long_rows([("CC", D(2021, 3, 1), "Delta", None, 5, None, None, None, None)])
    rows += [("CC", D(2021, 3, 1), "Delta", "Confirmed", 5),
             ("CC", D(2021, 3, 1), "Delta", "Recovered", -2),
             ("CC", D(2021, 3, 1), "Delta", "Other", 99),
             ("CC", D(2021, 3, 1), "Delta", "Deceased", None),
             ("CC", D(2021, 3, 2), "Delta", "Other", 1)]
    df = ss.daily_wide(spark.createDataFrame(rows, schemas.TIMESERIES))
    got = {r.date: (r.confirmed, r.recovered, r.deceased, r.month, r.month_num) for r in df.collect()}
    assert got == {D(2021, 3, 1): (10, -2, 0, "March", 3), D(2021, 3, 2): (0, 0, 0, "March", 3)}


def test_grouping_ignores_extra_columns(spark, series):
    from pyspark.sql import functions as F
    with_index = series.withColumn("row_index", F.monotonically_increasing_id())
    assert ss.daily_wide(with_index).count() == ss.daily_wide(series).count()


def test_state_without_population_is_dropped(daily, spark):
    only_bb = spark.createDataFrame([("BB", "Beland", 100)], schemas.POPULATION)
    assert ss.state_scorecard(daily, only_bb).count() == 0


def test_empty_series_gives_no_national_row(spark):
    empty = ss.daily_wide(spark.createDataFrame([], schemas.TIMESERIES))
    assert ss.national_totals(empty).count() == 0
    assert ss.peak_month(empty).count() == 0


def test_last_total_equals_sum_of_deltas(series):
    totals = ss.running_total(series).where("state = 'TT' AND status = 'Confirmed'")
    last = totals.orderBy("date", ascending=False).first().total
    assert last == 100 + 100 + 50 + 200 + 50


def test_national_rollup_law(series):
    df = ss.national_rollup(series)
    nation = {(r.date, r.type, r.status): r["count"] for r in df.where("state = 'TT'").collect()}
    states = {}
    for r in df.where("state <> 'TT'").collect():
        k = (r.date, r.type, r.status)
        states[k] = states.get(k, 0) + (r["count"] or 0)
    assert nation == states


def test_before_plus_after_is_all_complete_days(daily):
    from pyspark.sql import functions as F
    before = ss.complete_days(daily, "before").count()
    after = ss.complete_days(daily, "after").count()
    complete = daily.where((F.col("type") == "Delta") & (F.col("tested") != 0) & (F.col("confirmed") != 0)
                           & (F.col("recovered") != 0) & (F.col("deceased") != 0)).count()
    assert before + after == complete


def test_state_testing_positivity_beside_district_sums(spark):
    from episcope.plans import district_series as ds
    # Invented cells: a nation row, a running total, a NULL count, a week only
    # the state reports and a state only the districts report.
    state_rows = [
        ("AA", D(2021, 3, 1), "Delta", "Tested", 100), ("AA", D(2021, 3, 1), "Delta", "Confirmed", 10),
        ("AA", D(2021, 3, 7), "Delta", "Tested", 100), ("AA", D(2021, 3, 8), "Delta", "Tested", 50),
        ("TT", D(2021, 3, 1), "Delta", "Tested", 1000), ("AA", D(2021, 3, 1), "Total", "Tested", 5000),
        ("AA", D(2021, 3, 2), "Delta", "Confirmed", None),
    ]
    district_rows = [
        ("AA", "d1", D(2021, 3, 2), "Delta", "Tested", 80),
        ("AA", "d1", D(2021, 3, 2), "Delta", "Confirmed", 12),
        ("AA", "d2", D(2021, 3, 3), "Delta", "Tested", 20),
        ("BB", "b1", D(2021, 3, 1), "Delta", "Confirmed", 5),
    ]
    got = {(r.state, r.week_start): tuple(r)[2:] for r in ds.state_testing_positivity(
        spark.createDataFrame(state_rows, schemas.TIMESERIES),
        spark.createDataFrame(district_rows, schemas.DISTRICT_SERIES)).collect()}
    assert got == {
        ("AA", D(2021, 3, 1)): (200, 10, 100, 12, 5.0, 12.0, 50.0),
        ("AA", D(2021, 3, 8)): (50, 0, 0, 0, 0.0, None, 0.0),
        ("BB", D(2021, 3, 1)): (0, 0, 0, 5, None, None, None),
    }


def test_district_dose_completion_on_latest_first_dose_date(spark):
    from episcope.plans import district_series as ds
    # Invented cells: a later date with only second doses, a repeated row, a
    # NULL count, a district without second-dose cells, zero first doses,
    # Delta rows that must be ignored and a district without a state.
    rows = [
        ("AA", "d1", D(2021, 6, 1), "Total", "Vaccinated1", 100),
        ("AA", "d1", D(2021, 6, 1), "Total", "Vaccinated2", 10),
        ("AA", "d1", D(2021, 6, 2), "Total", "Vaccinated1", 200),
        ("AA", "d1", D(2021, 6, 2), "Total", "Vaccinated2", 50),
        ("AA", "d1", D(2021, 6, 2), "Total", "Vaccinated2", 50),
        ("AA", "d1", D(2021, 6, 3), "Total", "Vaccinated2", 120),
        ("AA", "d1", D(2021, 6, 4), "Total", "Vaccinated1", None),
        ("AA", "d1", D(2021, 6, 2), "Delta", "Vaccinated1", 999),
        ("AA", "d2", D(2021, 6, 1), "Total", "Vaccinated1", 300),
        ("AA", "d3", D(2021, 6, 1), "Total", "Vaccinated1", 0),
        ("AA", "d3", D(2021, 6, 1), "Total", "Vaccinated2", 0),
        ("AA", "d4", D(2021, 6, 1), "Total", "Confirmed", 7),
        (None, "x1", D(2021, 6, 1), "Total", "Vaccinated1", 40),
        (None, "x1", D(2021, 6, 1), "Total", "Vaccinated2", 10),
    ]
    got = {(r.state, r.district): tuple(r)[2:] for r in ds.district_dose_completion(
        spark.createDataFrame(rows, schemas.DISTRICT_SERIES)).collect()}
    assert got == {
        ("AA", "d1"): (D(2021, 6, 2), 200, 100, 50.0, 20.0),
        ("AA", "d2"): (D(2021, 6, 1), 300, 0, 0.0, 20.0),
        ("AA", "d3"): (D(2021, 6, 1), 0, 0, None, 20.0),
        (None, "x1"): (D(2021, 6, 1), 40, 10, 25.0, 25.0),
    }


def test_stale_districts_lag_behind_peers_and_state(spark):
    from episcope.plans import district_series as ds
    # Invented cells: a district whose feed stops early, a later NULL count
    # and a later Total row that do not count as reports, a state missing
    # from the state series and a district without a state.
    district_rows = [
        ("AA", "d1", D(2021, 6, 10), "Delta", "Confirmed", 5),
        ("AA", "d2", D(2021, 6, 3), "Delta", "Tested", 9),
        ("AA", "d2", D(2021, 6, 9), "Delta", "Tested", None),
        ("AA", "d2", D(2021, 6, 10), "Total", "Tested", 90),
        ("BB", "b1", D(2021, 6, 8), "Delta", "Confirmed", 1),
        (None, "x1", D(2021, 6, 7), "Delta", "Confirmed", 2),
    ]
    state_rows = [
        ("AA", D(2021, 6, 12), "Delta", "Confirmed", 50),
        ("AA", D(2021, 6, 13), "Delta", "Confirmed", None),
        ("TT", D(2021, 6, 12), "Delta", "Confirmed", 500),
    ]
    got = {(r.state, r.district): (r.last_date, r.days_behind_peers, r.days_behind_state)
           for r in ds.stale_districts(spark.createDataFrame(state_rows, schemas.TIMESERIES),
                                       spark.createDataFrame(district_rows, schemas.DISTRICT_SERIES)).collect()}
    assert got == {
        ("AA", "d1"): (D(2021, 6, 10), 0, 2),
        ("AA", "d2"): (D(2021, 6, 3), 7, 9),
        ("BB", "b1"): (D(2021, 6, 8), 0, None),
        (None, "x1"): (D(2021, 6, 7), 0, None),
    }


def test_district_doubling_time_on_last_growing_day(spark):
    import math
    from episcope.plans import district_series as ds
    # Invented cells: a repeated row summed, a later day without a week-old
    # partner, a later day without growth, a zero week-old count, a NULL
    # count and a district without a state.
    rows = [
        ("AA", "d1", D(2021, 5, 1), "Total", "Confirmed", 100),
        ("AA", "d1", D(2021, 5, 8), "Total", "Confirmed", 200),
        ("AA", "d1", D(2021, 5, 2), "Total", "Confirmed", 150),
        ("AA", "d1", D(2021, 5, 9), "Total", "Confirmed", 150),
        ("AA", "d1", D(2021, 5, 10), "Total", "Confirmed", 900),
        ("AA", "d2", D(2021, 5, 1), "Total", "Confirmed", 50),
        ("AA", "d2", D(2021, 5, 1), "Total", "Confirmed", 50),
        ("AA", "d2", D(2021, 5, 8), "Total", "Confirmed", 800),
        ("AA", "d3", D(2021, 5, 1), "Total", "Confirmed", 0),
        ("AA", "d3", D(2021, 5, 8), "Total", "Confirmed", 40),
        ("AA", "d4", D(2021, 5, 1), "Total", "Confirmed", None),
        ("AA", "d4", D(2021, 5, 8), "Total", "Confirmed", 40),
        ("AA", "d1", D(2021, 5, 8), "Delta", "Confirmed", 100),
        (None, "x1", D(2021, 5, 1), "Total", "Confirmed", 10),
        (None, "x1", D(2021, 5, 8), "Total", "Confirmed", 20),
    ]
    got = {(r.state, r.district): (r.date, r.total_confirmed, r.total_confirmed_earlier,
                                   r.doubling_days, r.state_rank)
           for r in ds.district_doubling_time(spark.createDataFrame(rows, schemas.DISTRICT_SERIES)).collect()}
    assert got == {
        ("AA", "d1"): (D(2021, 5, 8), 200, 100, pytest.approx(7.0), 2),
        ("AA", "d2"): (D(2021, 5, 8), 800, 100, pytest.approx(7 * math.log(2) / math.log(8)), 1),
        (None, "x1"): (D(2021, 5, 8), 20, 10, pytest.approx(7.0), 1),
    }


def test_district_positivity_hotspots_above_state(spark):
    from episcope.plans import district_series as ds
    # Invented cells over one Monday-based week: a district without tests, a
    # repeated row, a NULL count, a district below its state and a one-district
    # state that cannot exceed itself.
    rows = [
        ("AA", "d1", D(2021, 3, 1), "Delta", "Tested", 100),
        ("AA", "d1", D(2021, 3, 7), "Delta", "Confirmed", 30),
        ("AA", "d2", D(2021, 3, 2), "Delta", "Tested", 100),
        ("AA", "d2", D(2021, 3, 2), "Delta", "Tested", 100),
        ("AA", "d2", D(2021, 3, 2), "Delta", "Confirmed", 20),
        ("AA", "d3", D(2021, 3, 3), "Delta", "Tested", 200),
        ("AA", "d3", D(2021, 3, 3), "Delta", "Confirmed", None),
        ("AA", "d4", D(2021, 3, 3), "Delta", "Confirmed", 50),
        ("AA", "d1", D(2021, 3, 3), "Total", "Confirmed", 500),
        ("BB", "b1", D(2021, 3, 3), "Delta", "Tested", 10),
        ("BB", "b1", D(2021, 3, 3), "Delta", "Confirmed", 5),
    ]
    got = [(r.state, r.week_start, r["rank"], r.district, r.tested, r.confirmed)
           + (round(r.positivity, 6), round(r.state_positivity, 6), round(r.excess, 6))
           for r in ds.district_positivity_hotspots(
               spark.createDataFrame(rows, schemas.DISTRICT_SERIES)).orderBy("rank").collect()]
    assert got == [("AA", D(2021, 3, 1), 1, "d1", 100, 30, 30.0, 10.0, 20.0)]


def test_reporting_completeness_counts_started_districts(spark):
    from episcope.plans import district_series as ds
    # Invented cells: a district starting later, a missed day, a NULL count
    # that is not a report, Total rows that are not reports, a repeated row
    # and a district without a state.
    rows = [
        ("AA", "d1", D(2021, 4, 1), "Delta", "Confirmed", 3),
        ("AA", "d1", D(2021, 4, 1), "Delta", "Tested", 30),
        ("AA", "d1", D(2021, 4, 1), "Delta", "Tested", 30),
        ("AA", "d2", D(2021, 4, 2), "Delta", "Confirmed", 1),
        ("AA", "d1", D(2021, 4, 3), "Delta", "Confirmed", None),
        ("AA", "d1", D(2021, 4, 3), "Total", "Confirmed", 9),
        ("AA", "d2", D(2021, 4, 3), "Delta", "Tested", 8),
        ("AA", "d3", D(2021, 4, 3), "Total", "Tested", 8),
        (None, "x1", D(2021, 4, 1), "Delta", "Tested", 4),
    ]
    got = {(r.state, r.date): (r.reporting_districts, r.started_districts, r.reporting_percent)
           for r in ds.district_reporting_completeness(
               spark.createDataFrame(rows, schemas.DISTRICT_SERIES)).collect()}
    assert got == {
        ("AA", D(2021, 4, 1)): (1, 1, 100.0),
        ("AA", D(2021, 4, 2)): (1, 2, 50.0),
        ("AA", D(2021, 4, 3)): (1, 2, 50.0),
        (None, D(2021, 4, 1)): (1, 1, 100.0),
    }


def test_phase_rates_by_month_year_and_state(daily):
    def rates(df, *keys):
        return [(*[r[k] for k in keys], r.confirmed, r.deceased, r.death_rate) for r in df.collect()]
    # Equal death rates are listed by time.
    assert rates(ss.monthly_rates_before(daily), "year", "month") == [
        (2020, "December", 100, 4, 4.0), (2021, "January", 150, 6, 4.0)]
    assert rates(ss.monthly_rates_after(daily), "year", "month") == [(2021, "January", 200, 2, 1.0)]
    assert rates(ss.state_yearly_rates_before(daily), "state", "year") == [("TT", 2020, 100, 4, 4.0), ("TT", 2021, 150, 6, 4.0)]
    assert rates(ss.state_yearly_rates_after(daily), "state", "year") == [("AA", 2021, 40, 1, 2.5), ("TT", 2021, 200, 2, 1.0)]
    assert rates(ss.state_rates_after(daily), "state") == [("AA", 40, 1, 2.5), ("TT", 200, 2, 1.0)]


def test_population_coverage_lists_codes_of_one_side(series, spark):
    population = spark.createDataFrame([("AA", "Aland", 1), ("BB", "Beland", 1), ("QQ", "Quland", 1)], schemas.POPULATION)
    got = {(r.state_code, r.side) for r in ss.population_coverage(series, population).collect()}
    assert got == {("TT", "series_only"), ("QQ", "population_only")}
