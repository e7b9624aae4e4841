"""Hand-computed cases of cell versions, refreshed and repaired history, cube, leads and backtest."""

import datetime as dt

import numpy as np
import pytest

from episcope import schemas
from episcope.plans import drilldown, history, models, state_series

D = dt.date
DAY = D(2021, 5, 1)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_versions_follow_fetch_time_and_skip_unchanged_refetches(spark):
    t = [dt.datetime(2021, 5, 2, hour) for hour in range(6)]
    # doc_id, fetch time, count: arrivals are out of order, and two documents share a fetch time.
    fetches = [(9, t[0], 5), (3, t[2], 7), (2, t[1], 5), (4, t[3], 1), (5, t[3], 7), (6, t[4], None), (7, t[5], 5)]
    cells = spark.createDataFrame(
        [("AA", None, DAY, "Delta", "Confirmed", n, doc, at) for doc, at, n in fetches],
        "state string, district string, date date, type string, status string, count long, doc_id long, fetched_at timestamp")
    got = history.cell_versions(cells).orderBy("version").select("version", "count", "valid_from", "valid_to").collect()
    assert [tuple(r) for r in got] == [(1, 5, t[0], t[2]), (2, 7, t[2], t[4]), (3, None, t[4], t[5]), (4, 5, t[5], None)]


def test_fetched_cells_replace_all_their_stored_rows(spark):
    schema = "state string, district string, date date, type string, status string, count long"
    cell = ("AA", None, DAY, "Delta", "Confirmed")
    other = ("AA", "d1", DAY, "Delta", "Confirmed")
    stored = spark.createDataFrame([(*cell, 1), (*cell, 2), (*cell, None), (*other, 4), (*other, 4)], schema)
    fetched = spark.createDataFrame([(*cell, 9), ("BB", None, DAY, "Delta", "Confirmed", 3)], schema)
    got = history.refreshed_history(stored, fetched)
    assert rows_of(got) == sorted([(*cell, 9), (*other, 4), (*other, 4), ("BB", None, DAY, "Delta", "Confirmed", 3)], key=repr)
    assert rows_of(history.refreshed_history(got, fetched)) == rows_of(got)


def test_negative_corrections_lower_the_nearest_earlier_days(spark):
    counts = {1: [5, 5], 2: [3], 3: [-4], 4: [2, None], 6: [-9], 7: [1]}
    rows = [("AA", "d1", D(2021, 5, day), "Delta", "Confirmed", n) for day, ns in counts.items() for n in ns]
    got = history.repaired_daily_series(spark.createDataFrame(rows, schemas.DISTRICT_SERIES)).orderBy("date").collect()
    # Running totals 5, 8, 4, 6, -3, -2: nothing is left after the last correction.
    assert [(r.date.day, r.reported, r.corrected) for r in got] == [
        (1, 5, 0), (2, 3, 0), (3, -4, 0), (4, 2, 0), (6, -9, 0), (7, 1, 0)]
    got = history.repaired_daily_series(spark.createDataFrame(rows[:6], schemas.DISTRICT_SERIES)).orderBy("date").collect()
    assert [r.corrected for r in got] == [4, 0, 0, 2]


def test_cube_counts_districts_at_every_level(spark):
    rows = [("AA", "d1", D(2020, 12, 31), "Delta", "Confirmed", 10), ("AA", "d1", D(2021, 1, 1), "Delta", "Confirmed", 20),
            ("AA", "d2", D(2021, 1, 5), "Delta", "Confirmed", 30), ("AA", "d2", D(2021, 1, 5), "Delta", "Deceased", 3),
            ("BB", "d1", D(2021, 2, 1), "Delta", "Other", 7), ("TT", "x", D(2021, 2, 1), "Delta", "Confirmed", 99),
            ("AA", "d1", D(2021, 1, 1), "Total", "Confirmed", 500)]
    cube = {(r.state, r.district, r.year, r.month_num): r
            for r in drilldown.dashboard_cube(spark.createDataFrame(rows, schemas.DISTRICT_SERIES)).collect()}
    nation = cube[(None, None, None, None)]
    assert (nation.confirmed, nation.districts, nation.death_rate) == (60, 3, pytest.approx(5.0))
    assert (cube[("AA", None, 2021, None)].confirmed, cube[("AA", None, 2021, None)].districts) == (50, 2)
    assert (cube[("AA", "d1", None, None)].confirmed, cube[("AA", "d1", 2020, 12)].confirmed) == (30, 10)
    assert cube[("BB", "d1", 2021, 2)].death_rate is None
    # Months: 4 district, 3 state, 3 nation; years: 4, 3, 2; whole span: 3, 2, 1.
    assert len(cube) == 25


def test_vaccination_effect_compares_districts_with_themselves(spark):
    def month(district, m, cases, deaths, doses):
        return [("AA", district, D(2021, m, 1), "Delta", s, n)
                for s, n in (("Confirmed", cases), ("Deceased", deaths), ("Vaccinated1", doses))]
    # d1: coverage 0, 10, 30 and death rates 4, 3, 1; d2 is never vaccinated; d3 has no population.
    rows = (month("d1", 1, 100, 4, 10) + month("d1", 2, 100, 3, 20) + month("d1", 3, 100, 1, 0)
            + month("d2", 1, 100, 9, 0) + month("d2", 2, 100, 2, 0) + month("d3", 1, 100, 50, 5))
    people = [("AA", "d1", 100), ("AA", "d1", 100), ("AA", "d2", 70), ("AA", "d3", 0)]
    districts = spark.createDataFrame(people, "state string, district string, meta_population long")
    got = {r.state: r for r in drilldown.vaccination_effect(
        spark.createDataFrame(rows, schemas.DISTRICT_SERIES), districts).collect()}
    assert set(got) == {"AA", "TT"}
    for r in got.values():
        assert (r.districts, r.district_months, r.effect) == (2, 5, pytest.approx(-0.1))


def test_best_lead_finds_the_shift_of_a_curve():
    days = np.arange(18000, 18200)
    wave = np.round(1000 * np.exp(-((days - 18100) / 15.0) ** 2)).astype(int)
    lead, r = drilldown.best_lead(days - 5, wave, days, wave)
    assert lead == 5 and r == pytest.approx(1.0, abs=1e-6)
    assert drilldown.best_lead(days, wave * 0, days, wave) is None
    assert drilldown.best_lead(days[:20], wave[:20], days, wave) is None


def test_backtest_uses_only_days_before_the_cutoff(spark):
    start = D(2021, 1, 1)
    counts = [(i * 37) % 50 + i for i in range(80)]
    rows = [("AA", start + dt.timedelta(i), "Delta", "Confirmed", n) for i, n in enumerate(counts) if i != 50]

    def backtest(series):
        daily = state_series.daily_wide(spark.createDataFrame(series, schemas.TIMESERIES))
        return models.forecast_backtest(daily).orderBy("date").collect()
    got = backtest(rows)
    # January has too few days before its end, March too few after: February is the only cutoff.
    assert {r.cutoff for r in got} == {D(2021, 2, 28)} and len(got) == 14
    assert [r.actual for r in got] == counts[59:73]
    assert [r.baseline for r in got] == counts[52:59] * 2
    changed = backtest([(*r[:4], r[4] * 3) if r[1] > D(2021, 2, 28) else r for r in rows])
    assert [r.forecast for r in changed] == [r.forecast for r in got]
