"""Long-to-wide reshape of the series: one column per metric."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.functions.calendar import add_calendar

# Wide metric column for each status of the long series, in report order.
WIDE_METRICS = (
    ("tested", "Tested"),
    ("confirmed", "Confirmed"),
    ("recovered", "Recovered"),
    ("deceased", "Deceased"),
    ("first_vaccine", "Vaccinated1"),
    ("second_vaccine", "Vaccinated2"),
)


def pivot_metrics(long_df: DataFrame, keys: list[str], value: str = "count",
                  name: str = "status", metrics=WIDE_METRICS) -> DataFrame:
    """One row per distinct key, one zero-filled sum per listed metric.

    Written as conditional sums rather than ``pivot`` so that the plan is a
    single hash aggregation with map-side partial sums: one shuffle on the
    keys. Repeated rows add up, NULL values are skipped, statuses outside the
    list add nothing, and a key holding only such statuses still gives zeros.
    """
    aggs = [
        F.coalesce(F.sum(F.when(F.col(name) == F.lit(status), F.col(value))), F.lit(0))
        .cast("long").alias(column)
        for column, status in metrics
    ]
    return long_df.groupBy(*keys).agg(*aggs)


def wide_daily(long_df: DataFrame, keys: list[str]) -> DataFrame:
    """The daily wide view: pivoted metrics plus year, month name and month number.

    ``keys`` is the grain without the date and type, e.g. ``["state"]``.
    """
    wide = pivot_metrics(long_df, keys + ["date", "type"])
    wide = add_calendar(wide)
    return wide.select(
        *keys, "year", "month", "date", "type",
        *[c for c, _ in WIDE_METRICS], "month_num")
