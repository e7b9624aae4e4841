"""Data-quality checks of the series and district tables, and validated loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.operators.gather import gather
from episcope.schemas import ACCEPTED_STATUSES, SERIES_TYPES


def _report(table: str, checks: dict[str, object], counted: DataFrame) -> DataFrame:
    """Unpivot one row of check values into (table_name, check, value) rows."""
    row = counted.agg(*[F.coalesce(F.sum(expr), F.lit(0)).cast("long").alias(name)
                        for name, expr in checks.items()])
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("check"),
                 F.col(name).alias("value"))
        for name in checks
    ])).alias("r")).select("r.*")


def _copies(df: DataFrame) -> DataFrame:
    """Distinct rows with their number of copies; NULLs match NULLs.

    Every check below depends only on a row's own values, so they are all
    evaluated on this one aggregation, weighted by the copies.
    """
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def series_checks(series: DataFrame, table: str) -> DataFrame:
    c = _copies(gather(series, "state", "district" if "district" in series.columns else "date"))
    n = F.col("_n")
    checks = {
        "rows": n,
        "null_count": F.when(F.col("count").isNull(), n),
        "negative_count": F.when(F.col("count") < 0, n),
        "repeated_rows": n - 1,
        "unknown_type": F.when(~F.coalesce(F.col("type").isin(*SERIES_TYPES), F.lit(False)), n),
        "unknown_status": F.when(~F.coalesce(F.col("status").isin(*ACCEPTED_STATUSES), F.lit(False)), n),
    }
    return _report(table, checks, c)


def district_checks(districts: DataFrame, table: str = "districts") -> DataFrame:
    c = _copies(districts)
    n = F.col("_n")
    checks = {
        "rows": n,
        "repeated_rows": n - 1,
        "null_population": F.when(F.col("meta_population").isNull(), n),
        "zero_population": F.when(F.col("meta_population") == 0, n),
        "tested_over_population": F.when(F.col("total_tested") > F.col("meta_population"), n),
    }
    return _report(table, checks, c)


def data_quality_report(timeseries: DataFrame, district_series: DataFrame,
                        districts: DataFrame) -> DataFrame:
    """Counts of the known kinds of dirt, one row per table and check."""
    parts = [series_checks(timeseries, "timeseries"),
             series_checks(district_series, "district_series"),
             district_checks(districts)]
    return reduce(DataFrame.unionByName, parts)


def accepted_series(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with a known series type and metric, and the rest with a reason.

    Comparisons are exact: case and spaces count. NULL and negative counts
    are kept; nothing is de-duplicated.
    """
    type_ok = F.coalesce(F.col("type").isin(*SERIES_TYPES), F.lit(False))
    status_ok = F.coalesce(F.col("status").isin(*ACCEPTED_STATUSES), F.lit(False))
    accepted = series.where(type_ok & status_ok)
    rejected = series.where(~(type_ok & status_ok)).withColumn(
        "reason", F.when(~type_ok, F.lit("unknown_type")).otherwise(F.lit("unknown_status")))
    return accepted, rejected
