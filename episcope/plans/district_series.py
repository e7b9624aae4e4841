"""Reports over the district-level long series, the largest and growing table.

Grain and partitioning: per-district work is keyed on (state, district[,
status]); one district holds at most a few thousand cells, so windows over
those keys stay small even when one state holds a large share of the rows.
State-level and national results are grouped aggregations, whose map-side
partial sums shrink a hot state before the shuffle. No window is partitioned
by state alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from episcope.functions import percent_rate, week_of_month, week_start
from episcope.functions.calendar import add_calendar
from episcope.operators.attach import attach_group_aggregate, attach_one_row
from episcope.operators.gather import gather
from episcope.operators.latest import rows_on_latest_date, table_rows_on_latest_date
from episcope.operators.pivot import pivot_metrics, wide_daily
from episcope.operators.ranking import rank_within_groups, top_n_per_group
from episcope.operators.series import calendar_window, running_window
from episcope.schemas import NATION

DISTRICT = ["state", "district"]
SUMS = ["tested", "confirmed", "recovered", "deceased"]


def district_daily_wide(district_series: DataFrame) -> DataFrame:
    """One row per (state, district, date, type) with six zero-filled metrics."""
    return wide_daily(district_series, DISTRICT)


def _delta(wide: DataFrame) -> DataFrame:
    return wide.where(F.col("type") == "Delta")


def _sums(df: DataFrame, keys, metrics=SUMS) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in metrics])


def _rates(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "death_rate": percent_rate("deceased", "confirmed"),
        "recovery_rate": percent_rate("recovered", "confirmed"),
    })


def district_latest_snapshot(district_series: DataFrame) -> DataFrame:
    """Each district's metrics on its most recent date, one row per type present.

    Older rows are dropped before they are shuffled, so only the last day of
    each district is pivoted.
    """
    last_day = table_rows_on_latest_date(district_series, DISTRICT)
    wide = pivot_metrics(last_day, [*DISTRICT, "date", "type"])
    return wide.select(
        "state", "district", "type", F.col("date").alias("last_date"), *SUMS,
        F.col("first_vaccine").alias("vaccinated1"), F.col("second_vaccine").alias("vaccinated2"))


def _delta_sums(district_series: DataFrame, keys: list[str]) -> DataFrame:
    """Daily values summed per district and calendar part, in one aggregation of the long rows."""
    days = add_calendar(_delta(district_series)).withColumn("week", week_of_month(F.col("date")))
    return pivot_metrics(days, [*DISTRICT, *keys]).select(*DISTRICT, *keys, *SUMS)


def district_weekly_trend(district_series: DataFrame) -> DataFrame:
    """Daily values per district summed by year, month and week of the month."""
    return _delta_sums(district_series, ["year", "month", "week"])


def district_monthly_rates(district_series: DataFrame) -> DataFrame:
    """Per district and month: summed daily counts with death and recovery rates."""
    return _rates(_delta_sums(district_series, ["year", "month"]))


def district_phase_rates(wide: DataFrame) -> DataFrame:
    """Per district: rates over complete days before and after first doses began there."""
    complete = F.lit(True)
    for m in SUMS:
        complete = complete & (F.col(m) != 0)
    rows = (_delta(wide).where(complete)
            .withColumn("phase", F.when(F.col("first_vaccine") == 0, F.lit("before"))
                        .otherwise(F.lit("after"))))
    return _rates(_sums(rows, [*DISTRICT, "phase"]))


def district_peak_day(wide: DataFrame) -> DataFrame:
    """Each district's day with the most new cases; the earliest day on a tie."""
    rows = _delta(wide)
    best = F.max(F.struct(F.col("confirmed"), (-F.unix_date("date")).alias("neg_day")))
    return (rows.groupBy(*DISTRICT)
            .agg(best.alias("_peak"), F.count(F.lit(1)).alias("days"))
            .select(*DISTRICT,
                    F.date_from_unix_date(-F.col("_peak.neg_day")).alias("peak_date"),
                    F.col("_peak.confirmed").alias("peak_confirmed"),
                    "days"))


def top_rising_districts(district_series: DataFrame, k: int = 3) -> DataFrame:
    """Per state, the k districts whose new cases rose most in the last week.

    The last date is a one-row aggregate attached to every row. Sums over the
    two weeks are one grouped aggregation per district; the per-state top k
    is a window group limit that keeps k rows per state before shuffling.
    """
    end = district_series.agg(F.max("date").alias("_end"))
    cases = F.when(F.col("status") == "Confirmed", F.col("count"))
    rows = attach_one_row(_delta(district_series).select(*DISTRICT, "date", cases.alias("confirmed")), end)
    age = F.datediff(F.col("_end"), F.col("date"))
    sums = rows.groupBy(*DISTRICT).agg(
        F.coalesce(F.sum(F.when((age >= 0) & (age <= 6), F.col("confirmed"))), F.lit(0))
        .cast("long").alias("last7"),
        F.coalesce(F.sum(F.when((age >= 7) & (age <= 13), F.col("confirmed"))), F.lit(0))
        .cast("long").alias("prev7"))
    scored = sums.withColumns({
        "growth": F.col("last7") - F.col("prev7"),
        "pct_change": percent_rate(F.col("last7") - F.col("prev7"), F.col("prev7")),
    })
    top = top_n_per_group(scored, ["state"], [F.col("growth").desc(), F.col("district").asc()], k)
    return top.select("state", F.col("rank").cast("int").alias("rank"), "district",
                      "last7", "prev7", "growth", "pct_change")


def _weekly_tests_and_cases(series: DataFrame, tested: str = "tested",
                            confirmed: str = "confirmed", keys: tuple[str, ...] = ("state",)) -> DataFrame:
    """Daily tests and new cases of a long series summed per key and Monday-based week."""
    rows = series.where(
        (F.col("type") == "Delta") & F.col("status").isin("Tested", "Confirmed"))
    return rows.groupBy(*keys, week_start(F.col("date")).alias("week_start")).agg(
        F.coalesce(F.sum(F.when(F.col("status") == "Tested", F.col("count"))), F.lit(0))
        .cast("long").alias(tested),
        F.coalesce(F.sum(F.when(F.col("status") == "Confirmed", F.col("count"))), F.lit(0))
        .cast("long").alias(confirmed))


def weekly_positivity(district_series: DataFrame) -> DataFrame:
    """Per state and calendar week: positivity from summed district daily counts."""
    sums = _weekly_tests_and_cases(district_series)
    return sums.withColumn("positivity", percent_rate("confirmed", "tested"))


def state_testing_positivity(timeseries: DataFrame, district_series: DataFrame,
                             nation: str = NATION) -> DataFrame:
    """Per state and week: positivity of the state series beside that of its districts.

    A state whose district feed is incomplete shows fewer district tests than
    state tests (``tested_coverage`` below 100) or a different positivity.
    Each side is a grouped aggregation to (state, week) with map-side partial
    sums, so the join is between two tables of states x weeks rows. The full
    outer join keeps weeks that only one source reports, with zero counts on
    the other side.
    """
    no_nation = F.col("state") != F.lit(nation)
    state = _weekly_tests_and_cases(timeseries.where(no_nation), "state_tested", "state_confirmed")
    district = _weekly_tests_and_cases(district_series.where(no_nation),
                                       "district_tested", "district_confirmed")
    counts = ["state_tested", "state_confirmed", "district_tested", "district_confirmed"]
    joined = state.join(district, ["state", "week_start"], "full")
    return (joined.select("state", "week_start",
                          *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts])
            .withColumns({
                "state_positivity": percent_rate("state_confirmed", "state_tested"),
                "district_positivity": percent_rate("district_confirmed", "district_tested"),
                "tested_coverage": percent_rate("district_tested", "state_tested")}))


def district_dose_completion(district_series: DataFrame) -> DataFrame:
    """Per district: how far second doses have caught up with first doses.

    As of the district's last date with a cumulative (Total) first-dose
    count, ``completion_percent`` is cumulative second doses over cumulative
    first doses on that date (a missing second-dose cell counts 0; NULL when
    no first doses). The state's completion over the same districts and
    dates stands beside it. The daily cumulative counts are one grouped
    aggregation keyed on (state, district, date); the latest date is a
    window group limit per district; the state sums are a grouped aggregate
    with map-side partial sums joined back, so a hot state never sorts in
    one task.
    """
    cumulative = district_series.where(
        (F.col("type") == "Total") & F.col("status").isin("Vaccinated1", "Vaccinated2"))
    daily = (cumulative.groupBy(*DISTRICT, "date").agg(
        F.sum(F.when(F.col("status") == "Vaccinated1", F.col("count"))).alias("vaccinated1"),
        F.coalesce(F.sum(F.when(F.col("status") == "Vaccinated2", F.col("count"))), F.lit(0))
        .alias("vaccinated2"))
        .where(F.col("vaccinated1").isNotNull()))
    latest = rows_on_latest_date(daily, DISTRICT)
    with_state = attach_group_aggregate(
        latest, ["state"], [F.sum("vaccinated1").alias("_state_v1"),
                            F.sum("vaccinated2").alias("_state_v2")])
    return with_state.select(
        *DISTRICT, F.col("date").alias("as_of"),
        F.col("vaccinated1").cast("long").alias("vaccinated1"),
        F.col("vaccinated2").cast("long").alias("vaccinated2"),
        percent_rate("vaccinated2", "vaccinated1").alias("completion_percent"),
        percent_rate("_state_v2", "_state_v1").alias("state_completion_percent"))


def district_positivity_hotspots(district_series: DataFrame, k: int = 3) -> DataFrame:
    """Per state and week, the k districts whose test positivity most exceeds the state's.

    Positivity is new cases over tests of the week, in percent, for districts
    that reported tests that week; the state's positivity is taken over the
    same districts. Only districts above their state are listed, ranked by
    the excess. Weekly sums are one grouped aggregation keyed on (state,
    district, week) with map-side partial sums; the state's sums are a
    grouped aggregate joined back; the top k per (state, week) is a window
    group limit that keeps only k rows per group on the map side.
    """
    weekly = (_weekly_tests_and_cases(district_series, keys=tuple(DISTRICT))
              .where(F.col("tested") > 0))
    with_state = attach_group_aggregate(
        weekly, ["state", "week_start"], [F.sum("tested").alias("_state_tested"),
                                          F.sum("confirmed").alias("_state_confirmed")])
    scored = (with_state
              .withColumns({
                  "positivity": percent_rate("confirmed", "tested"),
                  "state_positivity": percent_rate("_state_confirmed", "_state_tested")})
              .withColumn("excess", F.col("positivity") - F.col("state_positivity"))
              .where(F.col("excess") > 0))
    top = top_n_per_group(scored, ["state", "week_start"],
                          [F.col("excess").desc(), F.col("district").asc()], k)
    return top.select("state", "week_start", F.col("rank").cast("int").alias("rank"), "district",
                      "tested", "confirmed", "positivity", "state_positivity", "excess")


def state_rollup_from_districts(district_series: DataFrame, nation: str = NATION) -> DataFrame:
    """State long series summed from the districts, plus national rows.

    The national level is aggregated from the state-level result, a table of
    at most states x dates x types x metrics rows, not from the raw rows.
    """
    states = (district_series.groupBy("state", "date", "type", "status")
              .agg(F.sum("count").alias("count")))
    national = (states.groupBy("date", "type", "status")
                .agg(F.sum("count").alias("count"))
                .select(F.lit(nation).alias("state"), "date", "type", "status", "count"))
    return states.unionByName(national)


def district_state_reconciliation(timeseries: DataFrame, district_series: DataFrame,
                                  nation: str = NATION) -> DataFrame:
    """Each state's reported daily values beside the sum of its districts' values."""
    def daily(df: DataFrame, name: str) -> DataFrame:
        return (df.where((F.col("type") == "Delta") & (F.col("state") != nation))
                .groupBy("state", "date", "status")
                .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias(name)))
    joined = daily(timeseries, "reported").join(
        daily(district_series, "from_districts"), ["state", "date", "status"], "full_outer")
    return joined.select(
        "state", "date", "status",
        F.coalesce("reported", F.lit(0)).alias("reported"),
        F.coalesce("from_districts", F.lit(0)).alias("from_districts"),
    ).withColumn("diff", F.col("reported") - F.col("from_districts"))


def district_snapshot_vs_series(districts: DataFrame, latest: DataFrame) -> DataFrame:
    """Snapshot totals of each district beside the latest Total row of its series."""
    snap = (districts.select("state", "district", "total_confirmed", "total_deceased")
            .dropDuplicates(DISTRICT))
    ser = latest.where(F.col("type") == "Total").select(
        *DISTRICT, F.col("confirmed").alias("series_confirmed"),
        F.col("deceased").alias("series_deceased"))
    joined = snap.join(ser, DISTRICT, "inner")
    return joined.select(
        *DISTRICT,
        F.col("total_confirmed").alias("snapshot_confirmed"), "series_confirmed",
        (F.col("total_confirmed") - F.col("series_confirmed")).alias("diff_confirmed"),
        F.col("total_deceased").alias("snapshot_deceased"), "series_deceased",
        (F.col("total_deceased") - F.col("series_deceased")).alias("diff_deceased"))


def negative_corrections(district_series: DataFrame) -> DataFrame:
    """Daily district values below zero, each occurrence listed."""
    return (district_series.where((F.col("type") == "Delta") & (F.col("count") < 0))
            .select("state", "district", "date", "status", "count"))


def duplicate_rows_report(district_series: DataFrame) -> DataFrame:
    """Rows imported more than once, with their number of copies."""
    cols = ["state", "district", "date", "type", "status", "count"]
    return (gather(district_series, *DISTRICT).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def _per_day(district_series: DataFrame) -> DataFrame:
    """Per district, metric and date: the summed Total, Delta and Delta7 values."""
    def typed(t):
        return F.sum(F.when(F.col("type") == t, F.col("count")))
    return district_series.groupBy(*DISTRICT, "status", "date").agg(
        typed("Total").alias("total"),
        F.coalesce(typed("Delta"), F.lit(0)).cast("long").alias("delta"),
        typed("Delta7").alias("delta7"))


def total_delta_consistency(district_series: DataFrame) -> DataFrame:
    """District days where the change in the running total differs from the day's value."""
    days = _per_day(district_series)
    prev = calendar_window([*DISTRICT, "status"], "date", -1, -1)
    out = days.withColumn("_prev_total", F.sum("total").over(prev))
    out = (out.where(F.col("total").isNotNull() & F.col("_prev_total").isNotNull())
           .withColumn("total_change", (F.col("total") - F.col("_prev_total")).cast("long"))
           .where(F.col("total_change") != F.col("delta")))
    return out.select(*DISTRICT, "status", "date", "total_change", "delta",
                      (F.col("total_change") - F.col("delta")).alias("gap"))


def delta7_consistency(district_series: DataFrame) -> DataFrame:
    """District days where the reported 7-day value differs from the recomputed sum."""
    days = _per_day(district_series)
    w = calendar_window([*DISTRICT, "status"], "date", -6, 0)
    out = days.withColumn("recomputed", F.sum("delta").over(w).cast("long"))
    return (out.where(F.col("delta7").isNotNull() & (F.col("delta7") != F.col("recomputed")))
            .select(*DISTRICT, "status", "date", F.col("delta7").cast("long").alias("reported"),
                    "recomputed"))


def _reported_cells(series: DataFrame) -> DataFrame:
    """Cells that count as a report: Delta cells with a count."""
    return series.where((F.col("type") == "Delta") & F.col("count").isNotNull())


def stale_districts(timeseries: DataFrame, district_series: DataFrame) -> DataFrame:
    """Per district: how many days its last report trails its state's.

    A district reports on a day when it has a Delta cell with a count. Its
    last such day is compared with the freshest district of the same state
    (``days_behind_peers``) and with the state series' last Delta day with a
    count (``days_behind_state``, NULL when the state series lacks the
    state). A feed that stopped for one district shows up as a large lag
    while its peers stay current. Both last days are grouped maxima with
    map-side partial aggregation; the per-state sides hold one row per state.
    """
    last = _reported_cells(district_series).groupBy(*DISTRICT).agg(F.max("date").alias("last_date"))
    with_peers = attach_group_aggregate(last, ["state"], [F.max("last_date").alias("peers_last_date")])
    state_last = (_reported_cells(timeseries).groupBy("state")
                  .agg(F.max("date").alias("state_last_date")))
    joined = with_peers.join(state_last, "state", "left")
    return joined.select(
        *DISTRICT, "last_date", "peers_last_date", "state_last_date",
        F.datediff("peers_last_date", "last_date").alias("days_behind_peers"),
        F.datediff("state_last_date", "last_date").alias("days_behind_state"))


def district_doubling_time(district_series: DataFrame, lag_days: int = 7) -> DataFrame:
    """Per district: days for its confirmed cases to double at the past week's growth.

    On the district's last day whose cumulative confirmed count grew over the
    count ``lag_days`` calendar days earlier (both present, the earlier one
    positive), doubling_days = lag_days * ln 2 / ln(total / earlier total).
    ``state_rank`` orders the districts of a state from the fastest doubling.

    The rows are hash-partitioned once on (state, district): the daily sums,
    the calendar-day frame that looks back ``lag_days`` and the latest-day
    filter all run within that partitioning without another shuffle. The
    rank within a state uses the balanced ranking, so a state holding most
    districts is not sorted in one task.
    """
    totals = (district_series.where((F.col("type") == "Total") & (F.col("status") == "Confirmed"))
              .repartition(*DISTRICT)
              .groupBy(*DISTRICT, "date").agg(F.sum("count").alias("t"))
              .where(F.col("t").isNotNull()))
    earlier = calendar_window(DISTRICT, "date", -lag_days, -lag_days)
    paired = (totals.withColumn("t0", F.first("t").over(earlier))
              .where((F.col("t") > F.col("t0")) & (F.col("t0") > 0)))
    latest = rows_on_latest_date(paired, DISTRICT).select(
        *DISTRICT, "date",
        F.col("t").cast("long").alias("total_confirmed"),
        F.col("t0").cast("long").alias("total_confirmed_earlier"),
        (F.lit(lag_days) * F.log(F.lit(2.0)) / F.log(F.col("t") / F.col("t0"))).alias("doubling_days"))
    ranked = rank_within_groups(latest, ["state"], [F.col("doubling_days").asc(), F.col("district").asc()],
                                rank_col="state_rank", size_col="_districts")
    return ranked.select(*DISTRICT, "date", "total_confirmed", "total_confirmed_earlier",
                         "doubling_days", "state_rank")


def district_reporting_completeness(district_series: DataFrame) -> DataFrame:
    """Per state and day: how many of its started districts reported that day.

    A district reports on a day when it has a Delta cell with a count; it has
    started once it reported for the first time. ``reporting_percent`` is
    reporting over started districts. Both counts come from grouped
    aggregations ending in one row per (state, day); the started count is a
    running sum of first-report days over calendar days per state, so the
    only window holds one row per day of a state, never its districts.
    """
    reports = (_reported_cells(district_series)
               .select(*DISTRICT, "date").distinct())
    reporting = reports.groupBy("state", "date").agg(F.count(F.lit(1)).alias("reporting_districts"))
    starts = (reports.groupBy(*DISTRICT).agg(F.min("date").alias("date"))
              .groupBy("state", "date").agg(F.count(F.lit(1)).alias("_started_today")))
    r, s = reporting.alias("r"), starts.alias("s")
    same_day = F.col("r.state").eqNullSafe(F.col("s.state")) & (F.col("r.date") == F.col("s.date"))
    daily = r.join(s, same_day, "left").select(
        "r.state", "r.date", "r.reporting_districts",
        F.coalesce(F.col("s._started_today"), F.lit(0)).alias("_started_today"))
    started = F.sum("_started_today").over(running_window(["state"], "date"))
    return (daily.withColumn("started_districts", started.cast("long"))
            .select("state", "date", F.col("reporting_districts").cast("long").alias("reporting_districts"),
                    "started_districts",
                    percent_rate("reporting_districts", "started_districts").alias("reporting_percent")))


def reporting_gaps(district_series: DataFrame) -> DataFrame:
    """Per district: first and last reporting day, missing days and the longest gap."""
    days = (district_series.where(F.col("type") == "Delta")
            .select(*DISTRICT, "date").distinct())
    ordered = Window.partitionBy(*DISTRICT).orderBy("date")
    gaps = days.withColumn(
        "_gap", F.coalesce(F.datediff("date", F.lag("date").over(ordered)) - 1, F.lit(0)))
    return (gaps.groupBy(*DISTRICT)
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("reported_days"),
                 F.max("_gap").cast("long").alias("longest_gap"))
            .withColumn("missing_days",
                        (F.datediff("last_date", "first_date") + 1 - F.col("reported_days")).cast("long"))
            .select(*DISTRICT, "first_date", "last_date", "reported_days", "missing_days",
                    "longest_gap"))


def district_rolling_case_fatality(wide: DataFrame, days: int = 28) -> DataFrame:
    """Deaths over confirmed cases in the trailing ``days`` calendar days, per district.

    Local fatality spikes that the state series averages away show up here.
    One row per district day with a Delta row; cfr is NULL unless cases are
    positive.
    """
    rows = _delta(wide)
    w = calendar_window(DISTRICT, "date", -(days - 1), 0)
    out = rows.select(
        *DISTRICT, "date",
        F.sum("deceased").over(w).cast("long").alias("deaths28"),
        F.sum("confirmed").over(w).cast("long").alias("cases28"))
    return out.withColumn(
        "cfr", F.when(F.col("cases28") > 0, F.col("deaths28") / F.col("cases28") * F.lit(100.0)))
