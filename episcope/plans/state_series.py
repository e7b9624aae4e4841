"""Reports over the state-level long series (and the population dimension).

``daily_wide`` is the shared view: one row per state, date and series type
with the six metrics as columns. The timeseries table is a fixed-size national
feed, so its windows are partitioned by state and metric; every aggregation
is keyed on the grain of its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.functions import (
    active_cases, percent_rate, week_of_month, whole_percent,
)
from episcope.operators.latest import rows_on_latest_date
from episcope.operators.pivot import wide_daily
from episcope.operators.series import calendar_window, daily_values, running_window
from episcope.schemas import NATION

SUMS = ["tested", "confirmed", "recovered", "deceased"]


def daily_wide(timeseries: DataFrame) -> DataFrame:
    """One row per (state, date, type) with six zero-filled metrics and calendar columns."""
    return wide_daily(timeseries, ["state"])


def latest_per_state(daily: DataFrame) -> DataFrame:
    """Each state's rows on its most recent date, one per series type present."""
    latest = rows_on_latest_date(daily, ["state"])
    return latest.select(
        F.col("state").alias("state_code"), "type", "tested", "confirmed", "recovered",
        "deceased", F.col("first_vaccine").alias("vaccinated1"),
        F.col("second_vaccine").alias("vaccinated2"))


def _rates(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "death_rate": percent_rate("deceased", "confirmed"),
        "recovery_rate": percent_rate("recovered", "confirmed"),
    })


def _sum_metrics(df: DataFrame, keys: list[str], metrics=SUMS) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in metrics])


def sort_scorecard(scored: DataFrame) -> DataFrame:
    """Highest first-dose percent first."""
    return scored.orderBy(F.col("first_vaccine_percent").desc_nulls_last(), "state_code")


def state_scorecard(daily: DataFrame, population: DataFrame) -> DataFrame:
    """Latest Total row of each state with population, whole dose percents and rates.

    A state without a population row is dropped (inner join). The dimension
    has one row per state code; the planner broadcasts it from its measured
    size.
    """
    totals = latest_per_state(daily).where(F.col("type") == "Total")
    return sort_scorecard(scored_totals(totals, population))


def scored_totals(totals: DataFrame, population: DataFrame) -> DataFrame:
    """Totals of states with their population, whole dose percents and rates."""
    joined = totals.join(population.select("state_code", "population"), "state_code", "inner")
    return joined.withColumns({
        "first_vaccine_percent": whole_percent("vaccinated1", "population"),
        "second_vaccine_percent": whole_percent("vaccinated2", "population"),
    }).transform(_rates)


def national_totals(daily: DataFrame, nation: str = NATION) -> DataFrame:
    """Sums of daily tests, cases, recoveries and deaths of the nation over the span."""
    rows = daily.where((F.col("state") == nation) & (F.col("type") == "Delta"))
    return _sum_metrics(rows, ["state"])


def state_active_cases(daily: DataFrame, nation: str = NATION) -> DataFrame:
    """Per-state daily sums and active cases, the national pseudo-state excluded."""
    rows = daily.where((F.col("state") != nation) & (F.col("type") == "Delta"))
    return (_sum_metrics(rows, ["state"])
            .withColumn("active", active_cases("confirmed", "recovered", "deceased"))
            .orderBy(F.col("confirmed").desc(), "state"))


def complete_days(daily: DataFrame, phase: str) -> DataFrame:
    """Delta rows whose four counts are all non-zero, split by vaccine phase.

    'before' keeps days without first doses and 'after' days with them, so a
    day without doses after the rollout counts as before. Negative counts
    pass; days with a zero count are left out.
    """
    complete = (F.col("type") == "Delta")
    for m in SUMS:
        complete = complete & (F.col(m) != 0)
    dosed = F.col("first_vaccine") != 0
    if phase == "before":
        return daily.where(complete & ~dosed)
    if phase == "after":
        return daily.where(complete & dosed)
    raise ValueError(f"phase must be 'before' or 'after', not {phase!r}")


def phase_rates(daily: DataFrame, phase: str, keys: list[str],
                nation_only: bool) -> DataFrame:
    """Sums and death and recovery rates over complete days of one phase."""
    rows = complete_days(daily, phase)
    if nation_only:
        rows = rows.where(F.col("state") == NATION)
    return (_sum_metrics(rows, keys)
            .transform(_rates)
            .orderBy(F.col("death_rate").desc_nulls_last(), *keys))


def national_rates_before(daily: DataFrame) -> DataFrame:
    return phase_rates(daily, "before", ["state"], nation_only=True)


def national_rates_after(daily: DataFrame) -> DataFrame:
    return phase_rates(daily, "after", ["state"], nation_only=True)


def _monthly(daily: DataFrame, phase: str) -> DataFrame:
    rows = complete_days(daily, phase).where(F.col("state") == NATION)
    return (rows.groupBy("state", "year", "month", "month_num")
            .agg(*[F.sum(m).cast("long").alias(m) for m in SUMS])
            .transform(_rates)
            .orderBy(F.col("death_rate").desc_nulls_last(), "year", "month_num")
            .select("state", "year", "month", *SUMS, "death_rate", "recovery_rate"))


def monthly_rates_before(daily: DataFrame) -> DataFrame:
    return _monthly(daily, "before")


def monthly_rates_after(daily: DataFrame) -> DataFrame:
    return _monthly(daily, "after")


def state_yearly_rates_after(daily: DataFrame) -> DataFrame:
    return phase_rates(daily, "after", ["state", "year"], nation_only=False)


def state_yearly_rates_before(daily: DataFrame) -> DataFrame:
    return phase_rates(daily, "before", ["state", "year"], nation_only=False)


def state_rates_after(daily: DataFrame) -> DataFrame:
    return phase_rates(daily, "after", ["state"], nation_only=False)


def weekly_national_trend(daily: DataFrame, nation: str = NATION) -> DataFrame:
    """National Delta7 values summed by year, month and week of the month.

    The 7-day values overlap, so the sums count each day up to seven times;
    they are summed as the feed gives them.
    """
    rows = daily.where((F.col("state") == nation) & (F.col("type") == "Delta7"))
    return (rows.groupBy("year", "month", "month_num", week_of_month(F.col("date")).alias("week"))
            .agg(*[F.sum(m).cast("long").alias(m) for m in ("tested", "confirmed", "deceased", "recovered")])
            .orderBy("year", "month_num", "week")
            .select("year", "month", "week", "tested", "confirmed", "deceased", "recovered"))


def peak_month(daily: DataFrame, nation: str = NATION) -> DataFrame:
    """The month with the most national new cases; a tie goes to the earliest month."""
    rows = daily.where((F.col("state") == nation) & (F.col("type") == "Delta"))
    return (rows.groupBy("year", "month", "month_num")
            .agg(*[F.sum(m).cast("long").alias(m) for m in ("tested", "confirmed", "deceased", "recovered")])
            .orderBy(F.col("confirmed").desc(), "year", "month_num")
            .limit(1)
            .select("year", "month", "tested", "confirmed", "deceased", "recovered"))


def trailing_7day(timeseries: DataFrame) -> DataFrame:
    """7-calendar-day sums of daily values and their daily mean, per state and metric."""
    d = daily_values(timeseries, ["state", "status"])
    w = calendar_window(["state", "status"], "date", -6, 0)
    return d.select("state", "status", "date",
                    F.sum("value").over(w).cast("long").alias("sum7")) \
            .withColumn("mean7", F.col("sum7") / F.lit(7.0))


def running_total(timeseries: DataFrame) -> DataFrame:
    """Cumulative totals of daily values per state and metric."""
    d = daily_values(timeseries, ["state", "status"])
    w = running_window(["state", "status"], "date")
    return d.select("state", "status", "date", F.sum("value").over(w).cast("long").alias("total"))


def national_rollup(timeseries: DataFrame, nation: str = NATION) -> DataFrame:
    """State series with the national rows rebuilt as the sum of all states.

    Stored national rows are dropped. The state level is aggregated first and
    the national level is aggregated from that result, so the second pass
    reads one row per state cell instead of the raw rows.
    """
    states = (timeseries.where(F.col("state") != nation)
              .groupBy("state", "date", "type", "status")
              .agg(F.sum("count").alias("count")))
    national = (states.groupBy("date", "type", "status")
                .agg(F.sum("count").alias("count"))
                .select(F.lit(nation).alias("state"), "date", "type", "status", "count"))
    return states.unionByName(national)


def rolling_case_fatality(daily: DataFrame, days: int = 28) -> DataFrame:
    """Deaths over confirmed cases in the trailing ``days`` calendar days, per state."""
    rows = daily.where(F.col("type") == "Delta")
    w = calendar_window(["state"], "date", -(days - 1), 0)
    out = rows.select(
        "state", "date",
        F.sum("deceased").over(w).cast("long").alias("deaths28"),
        F.sum("confirmed").over(w).cast("long").alias("cases28"))
    return out.withColumn(
        "cfr", F.when(F.col("cases28") > 0, F.col("deaths28") / F.col("cases28") * F.lit(100.0)))


def doubling_time(timeseries: DataFrame, lag_days: int = 7) -> DataFrame:
    """Days for confirmed cases to double at the growth rate of the past week."""
    t = (timeseries.where((F.col("type") == "Total") & (F.col("status") == "Confirmed"))
         .groupBy("state", "date").agg(F.sum("count").alias("t"))
         .where(F.col("t").isNotNull()))
    earlier = t.select("state", F.date_add("date", lag_days).alias("date"), F.col("t").alias("t0"))
    paired = t.join(earlier, ["state", "date"], "inner")
    return (paired.where((F.col("t") > F.col("t0")) & (F.col("t0") > 0))
            .select("state", "date",
                    F.col("t").cast("long").alias("total_confirmed"),
                    F.col("t0").cast("long").alias("total_confirmed_7d_ago"),
                    (F.lit(lag_days) * F.log(F.lit(2.0)) / F.log(F.col("t") / F.col("t0")))
                    .alias("doubling_days")))


def death_lag_regression(daily: DataFrame, lag_days: int = 10) -> DataFrame:
    """Least-squares slope through the origin of deaths on cases ``lag_days`` earlier."""
    rows = daily.where(F.col("type") == "Delta")
    y = rows.select("state", "date", F.col("deceased").alias("y"))
    x = rows.select("state", F.date_add("date", lag_days).alias("date"), F.col("confirmed").alias("x"))
    pairs = y.join(x, ["state", "date"], "inner")
    return (pairs.groupBy("state")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.sum(F.col("x") * F.col("y")).alias("sxy"),
                 F.sum(F.col("x") * F.col("x")).alias("sxx"))
            .select("state", "pairs",
                    F.when(F.col("sxx") != 0, F.col("sxy") / F.col("sxx")).alias("coefficient")))


def vaccination_milestones(timeseries: DataFrame, population: DataFrame) -> DataFrame:
    """First day on which cumulative first and second doses reached half the population."""
    pop = population.select(F.col("state_code").alias("state"), "population")
    reported = timeseries.select("state").distinct().join(pop, "state", "inner")
    doses = (timeseries
             .where((F.col("type") == "Total") & F.col("status").isin("Vaccinated1", "Vaccinated2"))
             .groupBy("state", "date", "status").agg(F.sum("count").alias("v"))
             .join(pop, "state", "inner")
             .where(F.col("v") * 2 >= F.col("population")))
    firsts = doses.groupBy("state").agg(
        F.min(F.when(F.col("status") == "Vaccinated1", F.col("date"))).alias("first_half_date"),
        F.min(F.when(F.col("status") == "Vaccinated2", F.col("date"))).alias("second_half_date"))
    return reported.join(firsts, "state", "left").select(
        "state", "population", "first_half_date", "second_half_date")


def population_dim(snapshot_raw: DataFrame) -> DataFrame:
    """Population per state code from the raw snapshot, the nation included."""
    from episcope.functions.parsing import parse_whole_number
    return snapshot_raw.select(
        F.regexp_replace("state", r"^\s+|\s+$", "").alias("state_code"),
        parse_whole_number(F.col("meta_population")).alias("population"))


def population_coverage(timeseries: DataFrame, population: DataFrame) -> DataFrame:
    """Codes reported in the series without population, and population codes never reported."""
    s = timeseries.select(F.col("state").alias("state_code")).distinct()
    p = population.select("state_code").distinct()
    series_only = s.join(p, "state_code", "left_anti").withColumn("side", F.lit("series_only"))
    population_only = p.join(s, "state_code", "left_anti").withColumn("side", F.lit("population_only"))
    return series_only.unionByName(population_only)


def state_snapshot_vs_series(snapshot: DataFrame, daily: DataFrame) -> DataFrame:
    """Snapshot totals of each state beside the latest Total row of its series."""
    series = latest_per_state(daily).where(F.col("type") == "Total")
    metrics = ["confirmed", "recovered", "deceased", "tested"]
    snap = snapshot.select("state", *[F.col(f"total_{m}").alias(f"snapshot_{m}") for m in metrics])
    ser = series.select(F.col("state_code").alias("state"),
                        *[F.col(m).alias(f"series_{m}") for m in metrics])
    joined = snap.join(ser, "state", "inner")
    cols = ["state"]
    for m in metrics:
        joined = joined.withColumn(f"diff_{m}", F.col(f"snapshot_{m}") - F.col(f"series_{m}"))
        cols += [f"snapshot_{m}", f"series_{m}", f"diff_{m}"]
    return joined.select(*cols)


def vaccination_pace(timeseries: DataFrame, population: DataFrame, target: float = 0.7,
                     window_days: int = 7) -> DataFrame:
    """Days each state needs to reach first-dose coverage ``target`` at its recent pace.

    As of a state's last date with a cumulative first-dose count, the pace is
    the mean of the daily first doses over the ``window_days`` days ending
    then (days without a row add 0). days_to_target is 0 once the target is
    reached and NULL when the pace is not positive. States without a
    population row are dropped.
    """
    doses = timeseries.where(F.col("status") == "Vaccinated1")
    totals = (doses.where(F.col("type") == "Total").groupBy("state", "date")
              .agg(F.sum("count").alias("vaccinated1"))
              .where(F.col("vaccinated1").isNotNull()))
    latest = rows_on_latest_date(totals, ["state"])
    daily = (doses.where(F.col("type") == "Delta").groupBy("state", "date")
             .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("v")))
    recent = (latest.select("state", F.col("date").alias("as_of"))
              .join(daily, "state", "inner")
              .where((F.col("date") <= F.col("as_of"))
                     & (F.col("date") > F.date_sub(F.col("as_of"), window_days)))
              .groupBy("state").agg(F.sum("v").alias("_recent")))
    pop = population.select(F.col("state_code").alias("state"), "population")
    joined = (latest.join(pop, "state", "inner").join(recent, "state", "left")
              .withColumn("daily_pace", F.coalesce(F.col("_recent"), F.lit(0)) / F.lit(float(window_days))))
    remaining = F.lit(target) * F.col("population") - F.col("vaccinated1")
    return joined.select(
        "state", "population", F.col("date").alias("as_of"), F.col("vaccinated1").cast("long").alias("vaccinated1"),
        percent_rate("vaccinated1", "population").alias("coverage_percent"),
        "daily_pace",
        F.when(remaining <= 0, F.lit(0).cast("long"))
         .when(F.col("daily_pace") > 0, F.ceil(remaining / F.col("daily_pace")).cast("long"))
         .alias("days_to_target"))
