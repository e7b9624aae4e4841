"""Ranks within groups that stay balanced when one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episcope.session import ensure_checkpoint_dir


def rank_within_groups(df: DataFrame, group: list[str], order: list[Column],
                       num_partitions: int | None = None,
                       rank_col: str = "rank", size_col: str = "group_rows") -> DataFrame:
    """Add ``rank`` (1 + rows of the group strictly before in ``order``) and the group size.

    A window partitioned by the group would sort a hot group in one task.
    Instead the rows are range-partitioned on (group, order), which splits a
    large group over many tasks while keeping equal keys together. Each task
    ranks its slice locally; the number of rows of each group in earlier
    slices, a table of at most (slices x groups) rows, is added as an offset.
    Ties share a rank, as ``rank()`` does.

    The sliced rows are read twice (local ranks and slice sizes), and the two
    reads must see the same slices. A range shuffle samples its bounds, so two
    evaluations could slice differently; the sliced rows are therefore written
    once as a reliable checkpoint in the shared checkpoint folder, which also
    survives the loss of executors.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(g) for g in group], *order)
                .withColumn("_slice", F.spark_partition_id())
                .checkpoint(eager=True))
    local_w = Window.partitionBy(*group, "_slice").orderBy(*order)
    local = ranged.withColumn("_local_rank", F.rank().over(local_w))
    slices = local.groupBy(*group, "_slice").agg(F.count(F.lit(1)).alias("_rows"))
    before_w = (Window.partitionBy(*group).orderBy("_slice")
                .rowsBetween(Window.unboundedPreceding, -1))
    whole_w = Window.partitionBy(*group)
    offsets = slices.select(
        *group, "_slice",
        F.coalesce(F.sum("_rows").over(before_w), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(whole_w).alias(size_col))
    # NULL group keys form a group of their own, as in a window partition.
    left, right = local.alias("_l"), offsets.alias("_o")
    cond = F.col("_l._slice") == F.col("_o._slice")
    for g in group:
        cond = cond & F.col(f"_l.{g}").eqNullSafe(F.col(f"_o.{g}"))
    return (left.join(right, cond, "inner")
                .select(*[F.col(f"_l.{c}") for c in local.columns],
                        F.col("_o._offset"), F.col(f"_o.{size_col}"))
                .withColumn(rank_col, (F.col("_offset") + F.col("_local_rank")).cast("int"))
                .drop("_slice", "_local_rank", "_offset"))


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group by ``order``, numbered 1..n.

    Spark plans a row-number filter as a window group limit that keeps only
    the top rows of each group on the map side, so a hot group never moves
    whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= n))
