"""Bringing the rows of a place together before they are compared."""

from __future__ import annotations

from pyspark.sql import DataFrame


def gather(df: DataFrame, *keys: str) -> DataFrame:
    """Partition rows by ``keys``, into as many partitions as the session shuffles into.

    Groupings and windows whose keys include ``keys`` then need no further
    shuffle. Series are stored place by place, so their rows move in runs that
    compress well. Such partitions hold many more rows than their bytes
    suggest, which is why their number is fixed and small ones aren't merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)
