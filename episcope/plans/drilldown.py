"""Reports over the district series that compare levels: drill-down cube, vaccination effect, lead over the state."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episcope.functions import percent_rate
from episcope.operators.pivot import WIDE_METRICS, pivot_metrics
from episcope.schemas import NATION

DISTRICT = ["state", "district"]
METRICS = [name for name, _ in WIDE_METRICS]
MAX_LEAD_DAYS = 28
MIN_COMMON_DAYS = 28


def _monthly(district_series: DataFrame) -> DataFrame:
    """Daily values summed per district and month; the nation's own rows are left out."""
    rows = district_series.where((F.col("type") == "Delta") & ~F.col("state").eqNullSafe(F.lit(NATION)))
    dated = rows.withColumns({"year": F.year("date"), "month_num": F.month("date")})
    return pivot_metrics(dated, [*DISTRICT, "year", "month_num"])


def dashboard_cube(district_series: DataFrame) -> DataFrame:
    """Sums and rates for nation, state and district by whole span, year and month.

    The long rows are summed once, to district months. Levels of time are
    summed per district first, which leaves one row per district and period,
    so districts are counted, not searched for repeats, at the levels of place.
    """
    months = _monthly(district_series)
    sums = [F.sum(m).alias(m) for m in METRICS]
    place = [months[c] for c in DISTRICT]
    year, month = months["year"], months["month_num"]
    periods = months.groupingSets([[*place, year, month], [*place, year], place], *place, year, month).agg(
        *sums, F.grouping_id().alias("_period"))
    state, district = periods["state"], periods["district"]
    time = [periods[c] for c in ("year", "month_num", "_period")]
    cube = periods.groupingSets([[state, district, *time], [state, *time], time], state, district, *time).agg(
        *sums, F.count(F.lit(1)).alias("districts"))
    return cube.select(*DISTRICT, "year", "month_num", *METRICS, "districts",
                       percent_rate("deceased", "confirmed").alias("death_rate"),
                       percent_rate("recovered", "confirmed").alias("recovery_rate"))


def vaccination_effect(district_series: DataFrame, districts: DataFrame) -> DataFrame:
    """Change of the monthly death rate per point of first-dose coverage, within districts.

    Each district month is set against the district's own means, so lasting
    differences between districts don't count. The slope is fitted per state,
    and over all districts for the nation.
    """
    by_district = Window.partitionBy(*DISTRICT)
    before = by_district.orderBy("year", "month_num").rowsBetween(Window.unboundedPreceding, -1)
    months = (_monthly(district_series.where(F.col("date").isNotNull()))
              .withColumn("doses_before", F.coalesce(F.sum("first_vaccine").over(before), F.lit(0)))
              .where(F.col("confirmed") > 0))
    people = (districts.where(F.col("meta_population") > 0)
              .groupBy(*DISTRICT).agg(F.max("meta_population").alias("population")))
    points = months.join(people, DISTRICT).select(
        *DISTRICT, (F.col("doses_before") / F.col("population") * 100).alias("x"),
        (F.col("deceased") / F.col("confirmed") * 100).alias("y"))
    # The same coverage in all months says nothing; rounding in its mean must not either.
    varies = F.max("x").over(by_district) > F.min("x").over(by_district)
    spread = points.withColumns({
        "dx": F.when(varies, F.col("x") - F.avg("x").over(by_district)).otherwise(0.0),
        "dy": F.col("y") - F.avg("y").over(by_district)})
    per_district = spread.groupBy(*DISTRICT).agg(
        F.count(F.lit(1)).alias("months"), F.sum(F.col("dx") * F.col("dy")).alias("xy"),
        F.sum(F.col("dx") * F.col("dx")).alias("xx"))
    measures = [F.count(F.lit(1)).alias("districts"), F.sum("months").alias("district_months"),
                F.try_divide(F.sum("xy"), F.sum("xx")).alias("effect")]
    nation = per_district.groupBy(F.lit(NATION).alias("state")).agg(*measures)
    return per_district.groupBy("state").agg(*measures).unionByName(nation)


def _curve(series: DataFrame, keys: list[str]) -> DataFrame:
    """New cases of each key's reported days, as arrays of day numbers and counts."""
    cases = F.when(F.col("status") == "Confirmed", F.col("count"))
    days = (series.where((F.col("type") == "Delta") & F.col("date").isNotNull())
            .groupBy(*keys, F.unix_date("date").alias("day"))
            .agg(F.coalesce(F.sum(cases), F.lit(0)).alias("cases")))
    curve = F.sort_array(F.collect_list(F.struct("day", "cases")))
    return days.groupBy(*keys).agg(curve.alias("_c")).select(
        *keys, F.col("_c.day").alias("days"), F.col("_c.cases").alias("cases"))


def _weekly_sums(days, cases, first: int, last: int) -> np.ndarray:
    """Sums over each day from ``first`` to ``last`` and the six days before it."""
    daily = np.zeros(last - first + 7)
    position = np.asarray(days) - first + 6
    used = (position >= 0) & (position < len(daily))
    daily[position[used]] = np.asarray(cases, dtype=float)[used]
    total = np.concatenate([[0.0], np.cumsum(daily)])
    return total[7:] - total[:-7]


def best_lead(days, cases, state_days, state_cases) -> tuple[int, float] | None:
    """The lead in days at which a curve follows its state's best, and the correlation there."""
    first, last = max(days[0], state_days[0]), min(days[-1], state_days[-1])
    if last - first + 1 < MIN_COMMON_DAYS:
        return None
    own = _weekly_sums(days, cases, first, last)
    state = _weekly_sums(state_days, state_cases, first, last)
    best = None
    # From the smallest lead and negative before positive, so that ties keep the first.
    for lead in sorted(range(-MAX_LEAD_DAYS, MAX_LEAD_DAYS + 1), key=lambda n: (abs(n), n)):
        a, b = (own[:len(own) - lead], state[lead:]) if lead >= 0 else (own[-lead:], state[:lead])
        if len(a) < MIN_COMMON_DAYS or np.ptp(a) == 0 or np.ptp(b) == 0:
            continue
        da, db = a - a.mean(), b - b.mean()
        r = float(da @ db / np.sqrt((da @ da) * (db @ db)))
        if best is None or r > best[1] + 1e-12:
            best = lead, r
    return best


def _leads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = [(r.state, r.district, *best) for r in rows.itertuples()
                 if (best := best_lead(r.days, r.cases, r.state_days, r.state_cases))]
        yield pd.DataFrame(found, columns=["state", "district", "lead_days", "correlation"])


def district_lead_lag(district_series: DataFrame, timeseries: DataFrame) -> DataFrame:
    """How many days each district's case curve runs ahead of its state's.

    A district's curve is one row of at most one entry per day; it meets its
    state's curve by a join, and NumPy compares the two at every lead.
    """
    states = _curve(timeseries, ["state"]).withColumnsRenamed({"days": "state_days", "cases": "state_cases"})
    curves = _curve(district_series, DISTRICT).join(states, "state")
    return curves.mapInPandas(_leads, "state string, district string, lead_days int, correlation double")
