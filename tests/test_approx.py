"""Approximate summaries stay within their stated error of the exact values."""

import os

import duckdb

from episcope import jobs


def _exact(sql, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW district_series AS SELECT * FROM read_parquet('{data_dir}/district_series.parquet')")
    return con.execute(sql).fetchall()


def test_reporting_districts_within_five_percent(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    got = {r.date: r.districts for r in jobs.approx_reporting_districts(spark, data_dir).collect()}
    exact = dict(_exact("""SELECT date, COUNT(DISTINCT (state, district)) FROM district_series
                           WHERE type = 'Delta' AND status = 'Confirmed' GROUP BY date""", data_dir))
    assert set(got) == set(exact)
    within5 = sum(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    assert within5 >= 0.95 * len(exact)
    assert all(abs(got[d] - exact[d]) <= 0.15 * exact[d] for d in exact)


def test_case_quantiles_rank_error(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {r.state: r for r in jobs.approx_case_quantiles(spark, data_dir).collect()}
    values = _exact("""SELECT state, list(confirmed ORDER BY confirmed) FROM (
        SELECT state, district, date, COALESCE(SUM(CASE WHEN status = 'Confirmed' THEN count END), 0) AS confirmed
        FROM district_series WHERE type = 'Delta' GROUP BY state, district, date) GROUP BY state""", data_dir)
    for state, vals in values:
        r = got[state]
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.median_confirmed), (0.9, r.p90_confirmed)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    got = {(r.state, r.district): r.est_confirmed for r in jobs.approx_heavy_hitter_districts(spark, data_dir).collect()}
    s = dict(((a, b), c) for a, b, c in _exact("""SELECT state, district, COALESCE(SUM(count), 0) FROM district_series
        WHERE type = 'Delta' AND status = 'Confirmed' GROUP BY state, district""", data_dir))
    total = sum(s.values())
    assert all(k in got for k, v in s.items() if v >= 0.005 * total)
    assert all(s[k] >= 0.004 * total and abs(got[k] - s[k]) <= 0.001 * total for k in got)
