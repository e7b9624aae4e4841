"""Latest-wins merging of repeatedly fetched cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_wins(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the values of the row greatest in ``order``.

    The winner is the maximum of a struct whose leading fields are the order
    columns, so the merge is one aggregation with map-side partial maxima; it
    is associative, commutative and idempotent, which is what lets batches be
    merged in any order, in several steps, or more than once. NULL key parts
    group together.
    """
    packed = F.struct(*[F.col(c) for c in order], *[F.col(v) for v in values])
    return (df.groupBy(*keys)
              .agg(F.max(packed).alias("_w"))
              .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order + values
                               if c not in keys]))
