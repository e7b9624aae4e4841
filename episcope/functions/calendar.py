"""Calendar parts of a reporting date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_name(date: Column) -> Column:
    """Full English month name, 'January' to 'December'."""
    return F.date_format(date, "MMMM")


def week_of_month(date: Column) -> Column:
    """Day of the month divided by 7, rounded up: days 1-7 give 1, 29-31 give 5.

    This is the dashboard's week, not the ISO week.
    """
    return F.ceil(F.dayofmonth(date) / F.lit(7)).cast("long")


def week_start(date: Column) -> Column:
    """The Monday on or before ``date``."""
    # dayofweek is 1 for Sunday through 7 for Saturday; Monday maps to 0 days back.
    return F.date_sub(date, ((F.dayofweek(date) + F.lit(5)) % F.lit(7)).cast("int"))


def add_calendar(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Append year, month name and month number of ``date_col``."""
    d = F.col(date_col)
    return df.withColumns({"year": F.year(d), "month": month_name(d), "month_num": F.month(d)})
