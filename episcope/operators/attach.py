"""Attaching group-level or table-level aggregates to every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attach_group_aggregate(df: DataFrame, keys: list[str], aggs: list[Column]) -> DataFrame:
    """Join per-group aggregates back onto the rows of each group.

    Replaces ``agg(...) OVER (PARTITION BY keys)``: a window would move every
    row of a group to one task, while a grouped aggregate sums partially on
    the map side. The aggregated side has one row per group; the planner
    broadcasts it when its measured size is small and sort-merges otherwise.
    NULL keys match each other as they would in a window partition.
    """
    grouped = df.groupBy(*keys).agg(*aggs).alias("_g")
    base = df.alias("_d")
    cond = None
    for k in keys:
        c = F.col(f"_d.{k}").eqNullSafe(F.col(f"_g.{k}"))
        cond = c if cond is None else cond & c
    agg_names = [c for c in grouped.columns if c not in keys]
    return base.join(grouped, cond, "left").select(
        *[F.col(f"_d.{c}") for c in df.columns], *[F.col(f"_g.{c}") for c in agg_names])


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a frame known to hold exactly one row.

    Used for table-level aggregates such as an overall mean, which replace
    ``agg(...) OVER ()``: Spark runs an unpartitioned window in a single
    partition. A global aggregate is exactly one row, so broadcasting it is
    always safe; it joins on a constant key.
    """
    return (df.withColumn("_one", F.lit(1))
              .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one", "left")
              .drop("_one"))


def attach_table_aggregate(df: DataFrame, aggs: list[Column]) -> DataFrame:
    """Attach aggregates over the whole frame to each of its rows."""
    return attach_one_row(df, df.agg(*aggs))
