"""Calendar-day windows over daily series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def day_number(date: Column) -> Column:
    """Days since 1970-01-01, the ordering key of calendar-day frames."""
    return F.unix_date(date)


def calendar_window(partition: list[str], date_col: str, start: int, end: int):
    """A frame of calendar days [date + start, date + end] within ``partition``.

    A range frame counts days, not rows, so missing days add nothing.
    """
    return (Window.partitionBy(*partition)
            .orderBy(day_number(F.col(date_col)))
            .rangeBetween(start, end))


def running_window(partition: list[str], date_col: str):
    return (Window.partitionBy(*partition)
            .orderBy(day_number(F.col(date_col)))
            .rangeBetween(Window.unboundedPreceding, 0))


def daily_values(long_df: DataFrame, keys: list[str], series_type: str = "Delta",
                 value: str = "count") -> DataFrame:
    """Sum of non-NULL values per key and date for one series type; 0 if all NULL."""
    return (long_df.where(F.col("type") == F.lit(series_type))
            .groupBy(*keys, "date")
            .agg(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias("value")))
