"""Fitted models of the series: forecasts, compartment rates, reproduction numbers, clusters.

Fits are closed-form least squares computed with grouped aggregates
(``regr_slope``, sums of products), so each state's fit is a partial
aggregation like any other sum. Clustering uses Spark ML's distributed
k-means on fixed-length weekly curve vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episcope.operators.attach import attach_one_row
from episcope.operators.series import calendar_window
from episcope.session import ensure_checkpoint_dir


def case_forecast(daily: DataFrame, horizon: int = 14, fit_days: int = 28) -> DataFrame:
    """Forecast daily new cases per state for ``horizon`` days after its last date.

    A log-linear trend, log(1 + cases) = a + b * day, is fitted to each
    state's last ``fit_days`` days of Delta rows; the forecast is
    exp(a + b * day) - 1, floored at 0.
    """
    rows = daily.where(F.col("type") == "Delta").select(
        "state", "date", F.unix_date("date").alias("day"),
        F.greatest(F.col("confirmed"), F.lit(0)).alias("cases"))
    last = rows.groupBy("state").agg(F.max("day").alias("last_day"))
    recent = (rows.join(last, "state")
              .where(F.col("day") > F.col("last_day") - fit_days)
              .withColumn("y", F.log1p(F.col("cases").cast("double"))))
    fit = recent.groupBy("state", "last_day").agg(
        F.count(F.lit(1)).alias("fit_days"),
        F.coalesce(F.regr_slope("y", "day"), F.lit(0.0)).alias("slope"),
        F.avg("y").alias("_ybar"), F.avg("day").alias("_xbar"))
    fit = fit.withColumn("intercept", F.col("_ybar") - F.col("slope") * F.col("_xbar"))
    steps = fit.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    day = F.col("last_day") + F.col("horizon")
    return steps.select(
        "state", F.date_from_unix_date(day).alias("date"), F.col("horizon").cast("int").alias("horizon"),
        F.greatest(F.expm1(F.col("intercept") + F.col("slope") * day), F.lit(0.0)).alias("forecast_confirmed"),
        (F.exp(F.col("slope")) - 1).alias("daily_growth"), "fit_days")


def forecast_backtest(daily: DataFrame, horizon: int = 14, min_days: int = 56) -> DataFrame:
    """Forecasts made at the end of past months beside what happened and a weekday baseline.

    The baseline repeats the last week. The forecast is the mean of that week
    and of the same weekday's mean over two weeks, moved by the last weekly
    growth, damped to its square root and kept between a half and one and a half.
    Only days up to the cutoff enter it.
    """
    rows = daily.where((F.col("type") == "Delta") & F.col("date").isNotNull()).select("state", "date", "confirmed")
    span = rows.groupBy("state").agg(F.min("date").alias("_first"), F.max("date").alias("_last"))
    days = (span.select("*", F.explode(F.sequence("_first", "_last")).alias("date"))
            .join(rows, ["state", "date"], "left")
            .withColumn("y", F.coalesce("confirmed", F.lit(0))))
    by_date = Window.partitionBy("state").orderBy("date")
    week = F.sum("y").over(by_date.rowsBetween(-6, 0))
    week_before = F.sum("y").over(by_date.rowsBetween(-13, -7))
    recent = F.collect_list("y").over(by_date.rowsBetween(-13, 0))
    ahead = F.collect_list("y").over(by_date.rowsBetween(1, horizon))
    cutoffs = (days.withColumns({"_week": week, "_before": week_before, "_recent": recent, "_ahead": ahead})
               .where((F.col("date") == F.last_day("date"))
                      & (F.datediff("date", "_first") + 1 >= min_days)
                      & (F.datediff("_last", "date") >= horizon)))
    growth = F.when((F.col("_week") > 0) & (F.col("_before") > 0), F.sqrt(F.col("_week") / F.col("_before")))
    steps = cutoffs.select("state", F.col("date").alias("cutoff"), "_recent",
                           F.least(F.greatest(F.coalesce(growth, F.lit(1.0)), F.lit(0.5)), F.lit(1.5)).alias("_growth"),
                           F.posexplode("_ahead").alias("_step", "actual"))
    same_day = F.get("_recent", F.col("_step") % 7 + 7)
    week_earlier = F.get("_recent", F.col("_step") % 7)
    level = (same_day * 3 + week_earlier) / 4
    return steps.select(
        "state", "cutoff", F.date_add("cutoff", F.col("_step") + 1).alias("date"), "actual",
        same_day.alias("baseline"), F.greatest(level * F.col("_growth"), F.lit(0.0)).alias("forecast"))


def sir_fit(daily: DataFrame, population: DataFrame) -> DataFrame:
    """Transmission and recovery rates of a discrete SIR model per state.

    With N the population, I = confirmed - recovered - deceased (Total rows)
    and S = N - confirmed: new cases = beta * S * I / N and new removals
    (recovered + deceased, Delta rows) = gamma * I. A day's totals include its
    changes, so changes are set against the totals of the day before. Both rates are
    least-squares slopes through the origin over the state's days; R0 is
    beta / gamma.
    """
    totals = daily.where(F.col("type") == "Total").select(
        "state", F.date_add("date", 1).alias("date"), F.col("confirmed").alias("c"),
        (F.col("confirmed") - F.col("recovered") - F.col("deceased")).alias("i"))
    deltas = daily.where(F.col("type") == "Delta").select(
        "state", "date", F.col("confirmed").alias("new_cases"),
        (F.col("recovered") + F.col("deceased")).alias("new_removed"))
    pop = population.select(F.col("state_code").alias("state"), F.col("population").alias("n"))
    days = (totals.join(deltas, ["state", "date"]).join(pop, "state")
            .where((F.col("n") > 0) & (F.col("i") > 0)))
    x = (F.col("n") - F.col("c")).cast("double") * F.col("i") / F.col("n")
    i = F.col("i").cast("double")
    fit = days.groupBy("state", F.col("n").alias("population")).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum(x * F.col("new_cases")).alias("_sxy"), F.sum(x * x).alias("_sxx"),
        F.sum(i * F.col("new_removed")).alias("_siy"), F.sum(i * i).alias("_sii"))
    fit = fit.select(
        "state", "population", "days",
        F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx")).alias("beta"),
        F.when(F.col("_sii") > 0, F.col("_siy") / F.col("_sii")).alias("gamma"))
    return fit.withColumn("r0", F.when(F.col("gamma") > 0, F.col("beta") / F.col("gamma")))


def reproduction_number(daily: DataFrame, serial_interval: int = 5, window_days: int = 7) -> DataFrame:
    """Time-varying reproduction number per state and day.

    R_t is the ratio of new cases in the ``window_days`` ending on the day to
    those in the window ending ``serial_interval`` days earlier: the cases of
    one generation over those of the generation before. Calendar-day frames,
    so missing days add 0; NULL where the earlier window has no cases.
    """
    rows = daily.where(F.col("type") == "Delta").select("state", "date", "confirmed")
    now = calendar_window(["state"], "date", -(window_days - 1), 0)
    before = calendar_window(["state"], "date", -(window_days - 1) - serial_interval, -serial_interval)
    out = rows.select(
        "state", "date",
        F.sum("confirmed").over(now).cast("long").alias("cases_window"),
        F.coalesce(F.sum("confirmed").over(before), F.lit(0)).cast("long").alias("cases_previous_window"))
    return out.withColumn(
        "r_t", F.when(F.col("cases_previous_window") > 0,
                      F.col("cases_window") / F.col("cases_previous_window")))


def district_curve_clusters(wide: DataFrame, k: int = 4, seed: int = 7,
                            max_iter: int = 30) -> DataFrame:
    """Cluster districts by the shape of their weekly new-case curves.

    Each district's Delta cases are summed per week of the span and divided
    by the district's total, giving a fixed-length shape vector; districts
    with no positive total have no shape and are left out. Spark ML k-means
    groups the vectors.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    rows = wide.where(F.col("type") == "Delta").select("state", "district", "date", "confirmed")
    span = rows.agg(F.min("date").alias("_start"), F.max("date").alias("_end"))
    weeks_of = attach_one_row(rows, span)
    week = F.floor(F.datediff("date", "_start") / 7).cast("int")
    weekly = (weeks_of.groupBy("state", "district", week.alias("week"),
                               F.floor(F.datediff("_end", "_start") / 7).cast("int").alias("_last_week"))
              .agg(F.sum("confirmed").cast("double").alias("cases")))
    curves = weekly.groupBy("state", "district", "_last_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "cases"))).alias("_by_week"),
        F.sum("cases").alias("total_confirmed"))
    shaped = (curves.where(F.col("total_confirmed") > 0)
              .withColumn("_curve", F.transform(
                  F.sequence(F.lit(0), F.col("_last_week")),
                  lambda w: F.coalesce(F.col("_by_week")[w], F.lit(0.0)) / F.col("total_confirmed")))
              .withColumn("features", array_to_vector("_curve")))
    # k-means passes over its input once per iteration; a reliable checkpoint
    # in the shared checkpoint folder keeps it from re-running the aggregation
    # each time and cuts the lineage.
    ensure_checkpoint_dir(shaped.sparkSession)
    shaped = shaped.select("state", "district", "total_confirmed", "_curve", "features").checkpoint()
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                   predictionCol="cluster").fit(shaped)
    peak = F.array_position(F.col("_curve"), F.array_max(F.col("_curve"))) - 1
    return model.transform(shaped).select(
        "state", "district", F.col("cluster").cast("int").alias("cluster"),
        F.size("_curve").cast("int").alias("weeks"),
        peak.cast("int").alias("peak_week"),
        F.col("total_confirmed").cast("long").alias("total_confirmed"))
