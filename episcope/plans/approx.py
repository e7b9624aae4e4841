"""Approximate summaries of the district series, built from mergeable sketches.

Each is a single grouped aggregation whose partial state (a HyperLogLog++
register set, a quantile summary, a partial sum) is built on the map side and
merged after the shuffle, so a hot state or date never moves whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.operators.attach import attach_one_row


def approx_reporting_districts(district_series: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of districts reporting new confirmed cases each day."""
    rows = district_series.where((F.col("type") == "Delta") & (F.col("status") == "Confirmed"))
    return rows.groupBy("date").agg(
        F.approx_count_distinct(F.struct("state", "district"), rsd).cast("long").alias("districts"))


def approx_case_quantiles(wide: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of daily new cases per district, by state.

    ``accuracy`` bounds the rank error by n / accuracy.
    """
    rows = wide.where(F.col("type") == "Delta")
    q = F.percentile_approx("confirmed", [0.5, 0.9], accuracy)
    return (rows.groupBy("state")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("state", "n",
                    F.col("_q")[0].cast("long").alias("median_confirmed"),
                    F.col("_q")[1].cast("long").alias("p90_confirmed")))


def approx_heavy_hitter_districts(district_series: DataFrame, share: float = 0.005) -> DataFrame:
    """Districts holding at least ``share`` of all confirmed cases.

    District totals are exact partial sums (one row per district after the
    shuffle), which is cheaper than a frequency sketch here and has no error;
    the grand total is a one-row aggregate of those totals.
    """
    rows = district_series.where((F.col("type") == "Delta") & (F.col("status") == "Confirmed"))
    per_district = rows.groupBy("state", "district").agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("est_confirmed"))
    grand = per_district.agg(F.sum("est_confirmed").alias("_grand"))
    return (attach_one_row(per_district, grand)
            .where(F.col("est_confirmed") >= F.lit(share) * F.col("_grand"))
            .select("state", "district", "est_confirmed"))
