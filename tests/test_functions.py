"""Column functions against brute-force Python versions."""

import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F

from episcope.functions import (
    parse_feed_count, parse_whole_number, testing_band, week_of_month, week_start, whole_percent,
)


def _half_up_hundredths(n, d):
    q = Fraction(abs(n), abs(d)) * 100
    k = int(q + Fraction(1, 2))
    k = -k if (n < 0) != (d < 0) and n != 0 else k
    return None if abs(k) > 99999 else float(k)


def test_whole_percent_is_exact_half_up(spark):
    pairs = [(n, d) for n in range(-40, 401, 3) for d in range(1, 401, 7)]
    pairs += [(29, 200), (1, 200), (3, 200), (10**7, 1), (0, 5), (5, 0), (None, 5), (5, None)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = {(r.n, r.d): r.p for r in df.select("n", "d", whole_percent("n", "d").alias("p")).collect()}
    for n, d in pairs:
        want = None if n is None or d is None or d == 0 else _half_up_hundredths(n, d)
        assert got[(n, d)] == want, (n, d)


def test_testing_band_boundaries(spark):
    ratios = [None, 0.0499, 0.05, 0.1, 0.1001, 0.3, 0.5, 0.75, 0.7501, 5.0]
    df = spark.createDataFrame([(r,) for r in ratios], "r double")
    got = [row.b for row in df.select(testing_band(F.col("r")).alias("b")).collect()]
    assert got == [None, None, "Category A", "Category A", "Category B", "Category B",
                   "Category C", "Category D", "Category E", "Category E"]


def test_week_of_month_and_week_start(spark):
    days = [dt.date(2021, 1, 1) + dt.timedelta(days=i) for i in range(62)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    rows = df.select("d", week_of_month(F.col("d")).alias("w"), week_start(F.col("d")).alias("m")).collect()
    for r in rows:
        assert r.w == -(-r.d.day // 7)
        assert r.m == r.d - dt.timedelta(days=r.d.weekday())


def test_number_parsing(spark):
    texts = [" 12 ", "-3", "1,234", "", None, "12.0", "1e3", "abc", "99999999999999999999"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_whole_number(F.col("t")).alias("w"), parse_feed_count(F.col("t")).alias("c")).collect()
    assert [r.w for r in rows] == [12, -3, None, None, None, None, None, None, None]
    assert [r.c for r in rows] == [12, -3, None, None, None, 12, None, None, None]
