"""Hand-computed cases for the district-snapshot reports on a small invented table."""

import pytest

from episcope import schemas
from episcope.plans import district_snapshot as dsn

# Invented districts; None is a missing value.
ROWS = [
    ("AA", "d1", 1000, 49, 10, 9, 1, 500, 200, 4, 0),
    ("AA", "d2", 1000, 50, 20, 18, 1, 500, 200, 5, 10),
    ("AA", "d3", 1000, 100, 40, 38, 2, 500, 200, 145, 20),
    ("AA", "d4", 1000, 300, 50, 45, 5, 500, 200, 20, None),
    ("BB", "d5", 1000, 500, 100, 98, 2, 500, 200, 20, 10),
    ("BB", "d6", 1000, 750, 200, 199, None, 500, 200, None, 10),
    ("BB", "d7", 1000, 751, 0, 0, 0, 500, 200, 40, 10),
    ("BB", "d8", None, 400, 80, 70, 4, 500, 200, 116, 10),
    ("BB", "d1", 0, 10, None, None, None, None, None, None, None),
]


@pytest.fixture(scope="module")
def districts(spark):
    return spark.createDataFrame(ROWS, schemas.DISTRICTS)


def test_band_limits(districts):
    got = {(r.state, r.district): r.testing_ratio_category
           for r in dsn.district_profile(districts).collect()}
    assert [got[(s, d)] for s, d, *_ in ROWS] == [
        None, "Category A", "Category A", "Category B", "Category C", "Category D",
        "Category E", None, None]


def test_deaths_by_band_order_nulls_first(districts):
    rows = dsn.deaths_by_testing_band(districts).collect()
    assert [(r.testing_ratio_category[-1], r.total_death) for r in rows] == [
        ("D", None), ("E", 0), ("C", 2), ("A", 3), ("B", 5)]
    assert rows[3].death_ratio == pytest.approx(0.15)


def test_top_death_rate_tie_break(districts):
    rows = dsn.top_districts_death_rate(districts).collect()
    assert [(r.state, r.district) for r in rows] == [
        ("AA", "d1"), ("AA", "d4"), ("AA", "d2"), ("AA", "d3"), ("BB", "d8")]


def test_recovery_filters_on_death_rate(districts):
    rows = dsn.top_districts_recovery(districts).collect()
    assert rows[0].district == "d5"
    assert "d6" not in [r.district for r in rows]


def test_top_vaccination_rounds_before_scaling(districts):
    rows = dsn.top_districts_vaccination(districts).collect()
    assert [(r.district, r.first_vaccine_percent) for r in rows] == [
        ("d3", 15.0), ("d7", 4.0), ("d4", 2.0), ("d5", 2.0), ("d2", 1.0)]
    assert {(r.avg_first_vaccine_rate, r.avg_second_vaccine_rate) for r in rows} == {(4.0, 1.0)}


def test_bottom_vaccination(districts):
    rows = dsn.bottom_districts_vaccination(districts).collect()
    assert [r.district for r in rows] == ["d1", "d2", "d4", "d5", "d7"]


def test_state_mean_death_rate(districts):
    rows = dsn.district_vs_state_death_rate(districts).collect()
    assert len(rows) == 6
    means = {r.state: r.avg_death_rate for r in rows}
    assert means["AA"] == pytest.approx(7.5)
    assert means["BB"] == pytest.approx(3.5)


def test_national_vaccination_counts_doses_without_population(districts):
    assert [tuple(r) for r in dsn.national_vaccination(districts).collect()] == [(5.0, 1.0)]


def test_national_vaccination_of_empty_table_is_one_null_row(spark):
    empty = spark.createDataFrame([], schemas.DISTRICTS)
    assert [tuple(r) for r in dsn.national_vaccination(empty).collect()] == [(None, None)]


def test_band_death_rates(districts):
    got = {r.category[-1]: r.death_rate for r in dsn.testing_band_death_rate(districts).collect()}
    assert got["A"] == pytest.approx(5.0)
    assert got["B"] == pytest.approx(10.0)
    assert got["C"] == pytest.approx(2.0)
    assert got["D"] is None and got["E"] is None


def test_band_death_rate_is_a_projection_of_the_summary(districts):
    summary = {r.category: (r.deceased, r.death_rate) for r in dsn.testing_band_summary(districts).collect()}
    short = {r.category: (r.deceased, r.death_rate) for r in dsn.testing_band_death_rate(districts).collect()}
    assert summary == short


def test_share_rank_and_percentile(districts, spark):
    share = {(r.state, r.district): r for r in dsn.district_share_of_state(districts).collect()}
    assert share[("BB", "d6")].rank == 1
    assert share[("BB", "d1")].share is None and share[("BB", "d1")].rank == 5
    pct = {(r.state, r.district): (r.rank, r.percentile)
           for r in dsn.district_case_rate_percentile(districts).collect()}
    assert pct[("AA", "d1")] == (1, 0.0)
    assert pct[("AA", "d4")] == (4, 1.0)


def _dose_row(state, district, population, vaccinated1):
    return (state, district, population, 0, 0, 0, 0, vaccinated1, None, None, None)


def test_vaccination_gap_lists_districts_below_their_state(spark):
    # Invented districts: an exact repeat, a zero population, a missing dose
    # count, a one-district state and districts without a state.
    rows = [
        _dose_row("AA", "a1", 1000, 100), _dose_row("AA", "a2", 1000, 300),
        _dose_row("AA", "a3", 2000, 1400), _dose_row("AA", "a3", 2000, 1400),
        _dose_row("AA", "a4", 0, 50), _dose_row("AA", "a5", 500, None),
        _dose_row("AA", "a6", 1000, 100), _dose_row("BB", "b1", 100, 10),
        _dose_row(None, "x1", 100, 5), _dose_row(None, "x2", 100, 15),
    ]
    got = dsn.district_vaccination_gap(spark.createDataFrame(rows, schemas.DISTRICTS)).collect()
    by_key = {(r.state, r.rank): r for r in got}
    assert sorted(by_key, key=str) == sorted([("AA", 1), ("AA", 2), ("AA", 3), (None, 1)], key=str)
    assert [by_key[("AA", i)].district for i in (1, 2, 3)] == ["a1", "a6", "a2"]
    top = by_key[("AA", 1)]
    assert (top.district_coverage, top.state_coverage) == (pytest.approx(10.0), pytest.approx(38.0))
    assert top.gap == pytest.approx(28.0)
    assert by_key[(None, 1)].district == "x1" and by_key[(None, 1)].gap == pytest.approx(5.0)


def _case_row(state, district, population, confirmed, recovered, deceased):
    return (state, district, population, 0, confirmed, recovered, deceased, None, None, None, None)


def test_active_cases_per_head_share_and_rank(spark):
    # Invented districts: an exact repeat, a missing recovered count, a zero
    # population, a negative count after corrections and a district without
    # a state.
    rows = [
        _case_row("AA", "a1", 1000, 100, 60, 10), _case_row("AA", "a1", 1000, 100, 60, 10),
        _case_row("AA", "a2", 0, 80, 10, 0), _case_row("AA", "a3", 500, 50, None, 1),
        _case_row("AA", "a4", 2000, 10, 12, 0), _case_row(None, "x1", 100, 5, 1, 0),
    ]
    got = {(r.state, r.district): (r.active, r.active_per_100k, r.state_share, r["rank"])
           for r in dsn.district_active_cases(spark.createDataFrame(rows, schemas.DISTRICTS)).collect()}
    assert got == {
        ("AA", "a2"): (70, None, pytest.approx(70 / 98 * 100), 1),
        ("AA", "a1"): (30, pytest.approx(3000.0), pytest.approx(30 / 98 * 100), 2),
        ("AA", "a4"): (-2, pytest.approx(-100.0), pytest.approx(-2 / 98 * 100), 3),
        (None, "x1"): (4, pytest.approx(4000.0), pytest.approx(100.0), 1),
    }
