"""Rows on each group's most recent date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rows_on_latest_date(df: DataFrame, group: list[str], date_col: str = "date") -> DataFrame:
    """Keep every row of a group that lies on the group's greatest date.

    A dense rank with a rank-one filter: Spark plans it as a window group
    limit that drops older rows on the map side before the shuffle, so only
    the latest rows of each group move.
    """
    w = Window.partitionBy(*group).orderBy(F.col(date_col).desc())
    return (df.withColumn("_recency", F.dense_rank().over(w))
              .where(F.col("_recency") == 1)
              .drop("_recency"))


def table_rows_on_latest_date(table: DataFrame, group: list[str], date_col: str = "date") -> DataFrame:
    """The same rows for a stored table with few groups, which is read twice instead of sorted.

    The greatest date of each group is broadcast, so rows of a long history
    are neither sorted nor moved.
    """
    latest = table.groupBy(*group).agg(F.max(date_col).alias(date_col))
    same = reduce(Column.__and__, [F.col(f"r.{c}").eqNullSafe(F.col(f"l.{c}")) for c in [*group, date_col]])
    return table.alias("r").join(F.broadcast(latest).alias("l"), same, "left_semi")
