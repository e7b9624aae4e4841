"""The dashboard's scorecard as it stood at every hour in which documents were fetched.

Nothing is computed hour by hour. A fetched value is valid from the end of its
hour until a later fetch replaces it, so the figures of a day are steps in time:
each hour that brings a change adds one row, filled up with what was known. A
state shows its latest day known by then, which is the greatest row so far.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episcope.operators.attach import attach_one_row
from episcope.operators.pivot import WIDE_METRICS
from episcope.plans.state_series import scored_totals

METRICS = [metric for metric, _ in WIDE_METRICS]
FETCH = ["fetched_at", "doc_id"]


def hour_end() -> Column:
    """The end of the clock hour of ``fetched_at``: from then on the document counts."""
    return F.timestamp_seconds((F.floor(F.unix_seconds("fetched_at") / 3600) + 1) * 3600)


def _latest_days(cells: DataFrame, timeseries: DataFrame) -> DataFrame:
    """The figures of days that may be a state's latest: one row for each hour in which they changed.

    Days before the last stored one can't be the latest at any time. The stored
    figures have a NULL ``as_of``.
    """
    last = timeseries.groupBy("state").agg(F.max("date").alias("last"))
    recent = cells.join(last, "state", "left").where("last IS NULL OR date >= last")
    total = F.col("type") == "Total"

    def value(status: str) -> Column:
        return F.when(total & (F.col("status") == status), F.struct(*FETCH, "count"))

    fetched = recent.groupBy("state", "date", hour_end().alias("as_of")).agg(
        F.bool_or(total).alias("has_total"), *[F.max(value(status))["count"].alias(metric) for metric, status in WIDE_METRICS])
    stored = (timeseries.join(last, "state").where("date = last")
              .groupBy("state", "date").agg(
                  F.bool_or(total).alias("has_total"),
                  *[F.sum(F.when(total & (F.col("status") == status), F.col("count"))).alias(metric) for metric, status in WIDE_METRICS])
              .withColumn("as_of", F.lit(None).cast("timestamp")))
    so_far = Window.partitionBy("state", "date").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    return stored.unionByName(fetched).select(
        "state", "date", "as_of", F.bool_or("has_total").over(so_far).alias("has_total"),
        *[F.last(m, ignorenulls=True).over(so_far).alias(m) for m in METRICS])


def _district_cases(entries: DataFrame, districts: DataFrame) -> DataFrame:
    """By how much each hour changes the cases of a state's districts, and the number of districts with a count.

    A district's latest page counts; where it gives no count, the stored one does.
    """
    stored = districts.groupBy("state", "district").agg(F.max("total_confirmed").alias("stored"))  # repeated rows are copies
    pages = entries.groupBy("state", "district", hour_end().alias("as_of")).agg(
        F.max(F.struct(*FETCH, "total_confirmed"))["total_confirmed"].alias("page"))
    steps = pages.join(stored, ["state", "district"], "left").withColumn("now", F.coalesce("page", "stored"))
    before = F.lag(F.struct("now")).over(Window.partitionBy("state", "district").orderBy("as_of"))
    steps = steps.withColumn("before", F.when(before.isNull(), F.col("stored")).otherwise(before["now"]))
    base = stored.select("state", F.lit(None).cast("timestamp").alias("as_of"), F.col("stored").alias("now"),
                         F.lit(None).cast("long").alias("before"))

    def of(value: str, known: bool) -> Column:
        return F.col(value).isNotNull().cast("long") if known else F.coalesce(value, F.lit(0))

    return steps.select(base.columns).unionByName(base).groupBy("state", "as_of").agg(
        F.sum(of("now", False) - of("before", False)).alias("cases"), F.sum(of("now", True) - of("before", True)).alias("known"))


def scorecard_as_of(fetches: DataFrame, cells: DataFrame, entries: DataFrame, timeseries: DataFrame,
                    districts: DataFrame, population: DataFrame) -> DataFrame:
    """The scorecard after every hour with a fetch, one row per ``as_of`` and state.

    ``fetches`` are all fetched documents, usable or not; ``cells`` and
    ``entries`` are the series cells and district entries of the usable ones.
    """
    known = cells.where("district IS NULL AND count IS NOT NULL")
    days = _latest_days(known, timeseries)
    hours = fetches.where("fetched_at IS NOT NULL").agg(F.array_sort(F.collect_set(hour_end())).alias("hours"))
    states = days.select("state").distinct()
    asked = attach_one_row(states, hours).select("state", F.explode("hours").alias("as_of"), F.lit(True).alias("asked"))

    # Both kinds of steps and the hours asked for, in one pass over each state.
    latest = F.when(F.col("date").isNotNull(), F.struct("date", F.col("as_of").alias("at"), "has_total", *METRICS))
    rows = (days.withColumn("latest", latest).select("state", "as_of", "latest")
            .unionByName(_district_cases(entries, districts), allowMissingColumns=True)
            .unionByName(asked, allowMissingColumns=True))
    so_far = Window.partitionBy("state").orderBy("as_of").rangeBetween(Window.unboundedPreceding, 0)
    filled = rows.select("state", "as_of", "asked", F.max("latest").over(so_far).alias("latest"),
                         F.when(F.sum("known").over(so_far) > 0, F.sum("cases").over(so_far)).alias("district_confirmed"))
    names = {"first_vaccine": "vaccinated1", "second_vaccine": "vaccinated2"}
    totals = filled.where("asked AND latest.has_total").select(
        "as_of", F.col("state").alias("state_code"), F.lit("Total").alias("type"),
        *[F.coalesce(f"latest.{m}", F.lit(0)).alias(names.get(m, m)) for m in METRICS], "district_confirmed")
    scored = scored_totals(totals, population)
    return scored.select("as_of", "state_code", *[c for c in scored.columns if c not in ("as_of", "state_code", "district_confirmed")],
                         "district_confirmed")
