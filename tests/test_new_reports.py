"""Reports over time, levels and ranges against plain versions; all counts are made up."""

import datetime as dt
import random
from collections import defaultdict

import numpy as np
import pytest

from episcope import schemas
from episcope.plans import as_of, feed, history, inventory, outcomes, periods, phases, reconcile, state_series
from episcope.plans.district_series import district_daily_wide

D, T = dt.date, dt.datetime
CELLS = ("state string, district string, date date, type string, status string, count long, doc_id long, fetched_at timestamp")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_each_hour_equals_a_full_run_over_the_documents_until_then(spark):
    rng = random.Random(9)
    states, statuses = ["AA", "BB", "CC", "TT"], ["Tested", "Confirmed", "Deceased", "Vaccinated1", "Other"]
    series = [(s, D(2021, 10, day), kind, status, rng.choice([None, 5, 80])) for s in states[:3] for day in (1, 2)
              for kind in ("Delta", "Total") for status in statuses if rng.random() < 0.7]
    times = [T(2021, 10, 5, rng.randrange(8), rng.choice([0, 30])) for _ in range(30)]
    cells = [(rng.choice(states), rng.choice([None, None, "d"]), D(2021, 10, rng.randrange(1, 5)), rng.choice(["Delta", "Total"]),
              rng.choice(statuses), rng.choice([None, *range(100)]), doc, at) for doc, at in enumerate(times) for _ in range(4)]
    counts = [c for c in schemas.DISTRICTS.fieldNames() if c not in ("state", "district")]
    stored = [("AA", "x", *(7,) * len(counts)), ("AA", "x", *(7,) * len(counts)), ("AA", "y", *(None,) * len(counts)),
              ("BB", "z", *(None,) * len(counts))]
    pages = [(rng.choice(["AA", "BB"]), rng.choice("xyw"), *(rng.choice([None, 3, 40]),) * len(counts), doc, at)
             for doc, at in enumerate(times[::2])]
    timeseries = spark.createDataFrame(series, schemas.TIMESERIES)
    districts = spark.createDataFrame(stored, schemas.DISTRICTS)
    kinds = ", ".join(f"{c} long" for c in counts)
    population = spark.createDataFrame([(s, s, 1000) for s in states if s != "CC"], schemas.POPULATION)
    cell_rows, entries = spark.createDataFrame(cells, CELLS), spark.createDataFrame(
        pages, f"state string, district string, {kinds}, doc_id long, fetched_at timestamp")
    failed = T(2021, 10, 5, 12, 59)
    fetches = spark.createDataFrame([(t,) for t in [*times, failed]], "fetched_at timestamp")
    got = as_of.scorecard_as_of(fetches, cell_rows, entries, timeseries, districts, population)
    by_hour = defaultdict(list)
    for r in got.collect():
        by_hour[r.as_of].append(tuple(r)[1:])
    ends = {t.replace(minute=0) + dt.timedelta(hours=1) for t in [*times, failed]}
    assert set(by_hour) == ends
    for end in sorted(ends)[::3] + [max(ends)]:
        until = cell_rows.where((cell_rows.fetched_at < end) & cell_rows["count"].isNotNull())
        series_then = history.refreshed_history(history.state_history(timeseries), feed.latest_cells(until).where("district IS NULL"))
        cases = feed.refresh_districts(districts, entries.where(entries.fetched_at < end)).groupBy("state").agg({"total_confirmed": "sum"})
        card = state_series.state_scorecard(state_series.daily_wide(series_then.drop("district")), population)
        want = card.join(cases.toDF("state_code", "district_confirmed"), "state_code", "left")
        assert sorted(by_hour[end], key=repr) == rows_of(want.select(got.columns[1:])), end


def test_levels_add_up_with_the_least_change(spark):
    rng = random.Random(1)
    days = [D(2021, 1, d) for d in range(1, 9)]
    upper = [(s, day, "Delta", "Confirmed", rng.choice([None, -3, 0, 5, 900])) for s in ("TT", "AA", "BB", "CC") for day in days
             for _ in range(rng.randrange(3))]
    lower = [(s, d, day, "Delta", "Confirmed", rng.choice([-2, 0, 4, 70])) for s, d in (("AA", "x"), ("AA", "y"), ("DD", "x"), ("TT", "x"))
             for day in days if rng.random() < 0.7]
    out = reconcile.reconciled_counts(spark.createDataFrame(upper, schemas.TIMESERIES),
                                      spark.createDataFrame(lower * 2, schemas.DISTRICT_SERIES)).collect()
    assert len({r[:4] for r in out}) == len(out)
    for day in days:
        reported = defaultdict(int)
        for s, d, *_, n in {(s, None, day, n) for s, at, *_, n in upper if at == day and n is not None} | {
                (s, d, day, n) for s, d, at, *_, n in lower if at == day and s != "TT"}:
            reported[s, d] += n
        parents = {(s, None) for s, d in reported if d} | ({("TT", None)} if any(s != "TT" for s, _ in reported) else set())
        units = sorted({*reported, *parents}, key=repr)
        at = {u: i for i, u in enumerate(units)}
        # Equations of the least weighted change under the sums, with one multiplier for each sum.
        sums = [[u for u in units if (u[1] and u[0] == p[0]) or (p[0] == "TT" and not u[1] and u != p)] for p in sorted(parents, key=repr)]
        size = len(units) + len(sums)
        m, b = np.zeros((size, size)), np.zeros(size)
        for u, n in reported.items():
            m[at[u], at[u]], b[at[u]] = 2 / max(n, 1), 2 * n / max(n, 1)
        for k, (p, parts) in enumerate(zip(sorted(parents, key=repr), sums), len(units)):
            for u, sign in [(p, 1), *[(u, -1) for u in parts]]:
                m[k, at[u]] = m[at[u], k] = sign
        want = np.linalg.solve(m, b) if units else []
        got = {(r.state, r.district): r for r in out if r.date == day}
        assert {*got} == {*units}
        for u in units:
            assert got[u].adjusted == pytest.approx(want[at[u]], abs=1e-6)
            assert got[u].reported == reported.get(u)


def test_ranges_of_months_from_daily_summaries(spark):
    rng = random.Random(5)
    rows = [(s, f"d{d}", D(2020, 11, 1) + dt.timedelta(days=7 * day), "Delta", "Confirmed", rng.choice([-4, 0, int(rng.expovariate(0.01))]))
            for s, n in (("AA", 40), ("BB", 3), ("TT", 2)) for d in range(n) for day in range(0, 20, 1 if s == "AA" else 6)]
    daily = district_daily_wide(spark.createDataFrame(rows, schemas.DISTRICT_SERIES))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in periods.case_load_of_ranges(periods.daily_summaries(daily)).collect()}
    values = defaultdict(list)
    for s, d, day, _, _, n in rows:
        if s != "TT":
            for place in (s, "TT"):
                values[place, day.replace(day=1)].append((n, s, d))
    want = {(s, a, b) for s, a in values for t, b in values if s == t and a <= b}
    assert {*got} == want
    for (s, a, b), (n, *quantiles, districts) in got.items():
        inside = [v for (t, m), vs in values.items() if t == s and a <= m <= b for v in vs]
        assert n == len(inside)
        counts = sorted(v[0] for v in inside)
        for q, found in zip((0.5, 0.9, 0.99), quantiles):
            low, high = np.searchsorted(counts, found, "left") + 1, np.searchsorted(counts, found, "right")
            assert low <= high and low - 0.005 * n - 1 <= q * n <= high + 0.005 * n + 1
        exact = len({v[1:] for v in inside if v[0] > 0})
        assert abs(districts - exact) <= 0.05 * exact


def test_phases_equal_an_exhaustive_search(spark):
    def cuts(n):
        """All ways to cut ``n`` weeks into runs of at least four, the longest first run first."""
        yield from ([[n]] if n >= 4 else [])
        for first in range(n - 4, 3, -1):
            yield from ([first, *rest] for rest in cuts(n - first))

    def deviations(y):
        line = np.polyfit(np.arange(len(y)), y, 1)
        return float(((y - np.polyval(line, np.arange(len(y)))) ** 2).sum())

    rng = random.Random(3)
    curves = [[int(2 ** (w if w < 9 else 18 - w)) for w in range(17)], [0] * 12, [5] * 3]
    curves += [[rng.choice([0, 3, 50, 4000, -7]) for _ in range(rng.randrange(4, 18))] for _ in range(30)]
    for counts in curves:
        counts = np.array(counts)
        y = np.log1p(np.maximum(counts, 0))

        def total(lengths):
            ends = np.cumsum([0, *lengths])
            return sum(deviations(y[a:b]) + 1 for a, b in zip(ends, ends[1:]))

        made = phases.cut_into_phases(counts)
        all_cuts = [(round(total(c), 7), len(c), [-x for x in c]) for c in cuts(len(counts))]
        assert [-(last - first + 1) for _, first, last, *_ in made] == (min(all_cuts)[2] if all_cuts else [])

    # Thursday to Sunday of the seventh week: six whole weeks, each day doubling from week to week.
    start = D(2021, 1, 7)
    rows = [("AA", "d", start + dt.timedelta(days=i), "Delta", "Confirmed", 2 ** ((i + 3) // 7) * 1000) for i in range(46) if i != 9]
    daily = district_daily_wide(spark.createDataFrame(rows, schemas.DISTRICT_SERIES))
    (row,) = phases.district_growth_phases(daily).collect()
    assert (row.phase, row.first_week, row.last_week) == (1, D(2021, 1, 11), D(2021, 2, 15))
    assert row.confirmed == 7000 * sum(2 ** w for w in range(1, 7)) - 2000 and row.weekly_factor == pytest.approx(2, rel=0.03)


def test_time_to_coverage_counts_districts_not_there_yet(spark):
    day = D(2021, 3, 1)

    def doses(state, district, counts):
        return [(state, district, "Vaccinated1", day + dt.timedelta(days=i), n, n) for i, n in counts.items()]

    repaired = [*doses("AA", "a", {0: 0, 2: 50, 5: 20}), *doses("AA", "b", {1: 69, 4: 0}), *doses("AA", "c", {0: 80}),
                *doses("AA", "none", {0: 0}), *doses("AA", "unknown", {0: 99}), *doses("BB", "a", {0: 1, 9: 1}), *doses("TT", "a", {0: 99})]
    people = [(s, d, 100) for s, d in (("AA", "a"), ("AA", "a"), ("AA", "b"), ("AA", "c"), ("AA", "none"), ("BB", "a"), ("TT", "a"))]
    people.append(("AA", "unknown", 0))
    got = outcomes.time_to_coverage(
        spark.createDataFrame(repaired, "state string, district string, status string, date date, reported long, corrected long"),
        spark.createDataFrame(people, "state string, district string, meta_population long")).collect()
    # Observed: c reaches at day 0, a at day 3, b is lost after day 3, BB's district after day 9.
    want = {("AA", 0): (3, 1, 2 / 3), ("AA", 3): (2, 1, 1 / 3), ("BB", 0): (1, 0, 1.0), ("TT", 0): (4, 1, 3 / 4), ("TT", 3): (3, 1, 1 / 2)}
    assert {(r.state, r.days): (r.at_risk, r.reached, pytest.approx(r.not_reached)) for r in got} == want and len(got) == 5


def test_effects_add_up_to_the_change_of_the_death_rate(spark):
    jan, feb, april = D(2021, 1, 9), D(2021, 2, 9), D(2021, 4, 1)
    cases = {("AA", "x", jan): (100, 10), ("AA", "x", feb): (100, 20), ("AA", "y", jan): (100, 0), ("AA", "y", feb): (300, 0),
             ("AA", "new", feb): (0, 4), ("BB", "x", feb): (50, 1), ("BB", "x", april): (50, 1), ("TT", "x", jan): (9, 9)}
    rows = [(s, d, at, "Delta", status, n) for (s, d, at), ns in cases.items() for status, n in zip(("Confirmed", "Deceased"), ns)]
    got = outcomes.death_rate_drivers(district_daily_wide(spark.createDataFrame(rows, schemas.DISTRICT_SERIES))).collect()
    by_state = {r.state: r for r in got}
    assert {r.state for r in got} == {"AA", "TT"} and len(got) == 2
    r = by_state["AA"]
    # x rises from 10 to 20 % at shares of 1/2 and 1/4; its smaller share takes 1/4 of the mean rate of 15 %.
    assert tuple(r)[1:] == (D(2021, 2, 1), *map(pytest.approx, (6.0, 1.0, 3.75, -3.75, 1.0)))
    assert r.within_effect + r.shift_effect + r.other_effect == pytest.approx(r.change)


def test_fields_of_documents(spark):
    at = T(2021, 10, 1)
    bodies = ['{"XX": {"districts": {"A b": {"total": {"tested": 1}, "notes": [null, "x", {"k": true}]}}, "dates": {}}}',
              '{"YY": {"districts": {"C": {"total": {"tested": "1"}}}}, "ZZ": 2.5}', '{"XX": NaN}', "{", None, "[1]"]
    rows = [(i, "e", at + dt.timedelta(days=i), 200, b) for i, b in enumerate(bodies)] + [(9, "e", at, 500, '{"A": 1}')]
    got = {tuple(r)[1:4] for r in inventory.feed_field_inventory(spark.createDataFrame(rows, schemas.RAW_FEED)).collect()}
    district = "*/districts/*"
    assert got == {("*", "object", 2), ("*", "number", 1), ("*/districts", "object", 2), ("*/dates", "object", 1), (district, "object", 2),
                   (f"{district}/total", "object", 2), (f"{district}/total/tested", "number", 1), (f"{district}/total/tested", "string", 1),
                   (f"{district}/notes", "array", 1), (f"{district}/notes/[]", "null", 1), (f"{district}/notes/[]", "string", 1),
                   (f"{district}/notes/[]", "object", 1), (f"{district}/notes/[]/k", "boolean", 1), ("[]", "number", 1)}
