"""Fitted models on invented series with known parameters, and brute-force versions."""

import datetime as dt
import math

import pytest

from episcope import schemas
from episcope.plans import models
from episcope.plans import state_series as ss

START = dt.date(2021, 1, 1)


def daily_frame(spark, rows):
    """rows: (state, day offset, type, status, count) -> daily wide view."""
    long = [(s, START + dt.timedelta(days=d), t, m, c) for s, d, t, m, c in rows]
    return ss.daily_wide(spark.createDataFrame(long, schemas.TIMESERIES))


def test_forecast_follows_an_exact_exponential_trend(spark):
    # Invented state whose daily cases grow as exp(0.05 t) - 1 from 10 per day.
    a, b = math.log(11), 0.05
    rows = [("AA", t, "Delta", "Confirmed", round(math.expm1(a + b * t))) for t in range(60)]
    out = models.case_forecast(daily_frame(spark, rows)).orderBy("horizon").collect()
    assert [r.horizon for r in out] == list(range(1, 15))
    assert out[0].date == START + dt.timedelta(days=60)
    for r in out:
        truth = math.expm1(a + b * (59 + r.horizon))
        assert r.forecast_confirmed == pytest.approx(truth, rel=0.02)
    assert out[0].daily_growth == pytest.approx(math.exp(b) - 1, rel=0.02)


def test_sir_fit_recovers_simulated_rates(spark):
    n, beta, gamma = 1_000_000, 0.3, 0.1
    s, i, r = n - 100.0, 100.0, 0.0
    rows, total_c = [], 100.0
    for t in range(30):
        new = beta * s * i / n
        removed = gamma * i
        s, i, r, total_c = s - new, i + new - removed, r + removed, total_c + new
        # Totals include the changes of their own day, as the feed reports them.
        rows += [("AA", t, "Total", "Confirmed", round(total_c)), ("AA", t, "Total", "Recovered", round(r)),
                 ("AA", t, "Delta", "Confirmed", round(new)), ("AA", t, "Delta", "Recovered", round(removed))]
    pop = spark.createDataFrame([("AA", "Aland", n)], schemas.POPULATION)
    fit = models.sir_fit(daily_frame(spark, rows), pop).collect()[0]
    assert fit.beta == pytest.approx(beta, rel=0.02)
    assert fit.gamma == pytest.approx(gamma, rel=0.02)
    assert fit.r0 == pytest.approx(3.0, rel=0.04)


def test_reproduction_number_matches_brute_force(spark):
    cases = {t: (t * 7) % 23 + (5 if t % 9 else 0) for t in range(40) if t % 6 != 5}
    rows = [("AA", t, "Delta", "Confirmed", c) for t, c in cases.items()]
    got = {r.date: r for r in models.reproduction_number(daily_frame(spark, rows), serial_interval=5).collect()}
    for t in cases:
        now = sum(cases.get(u, 0) for u in range(t - 6, t + 1))
        before = sum(cases.get(u, 0) for u in range(t - 11, t - 4))
        r = got[START + dt.timedelta(days=t)]
        assert (r.cases_window, r.cases_previous_window) == (now, before)
        assert r.r_t == (pytest.approx(now / before) if before > 0 else None)


def test_curve_clusters_separate_early_and_late_peaks(spark):
    rows = []
    for k in range(6):
        peak = 10 if k < 3 else 60
        for t in range(84):
            rows.append(("AA", f"d{k}", START + dt.timedelta(days=t), "Delta", "Confirmed",
                         int(1000 * math.exp(-((t - peak) / 6.0) ** 2)) + k))
    wide = spark.createDataFrame(rows, schemas.DISTRICT_SERIES)
    from episcope.plans.district_series import district_daily_wide
    got = {r.district: r.cluster for r in models.district_curve_clusters(district_daily_wide(wide), k=2).collect()}
    assert got["d0"] == got["d1"] == got["d2"]
    assert got["d3"] == got["d4"] == got["d5"]
    assert got["d0"] != got["d3"]
