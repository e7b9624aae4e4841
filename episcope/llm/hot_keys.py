"""Joining when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.llm.stored import stored

# A key is hot from this share of the rows on, so there are fewer than 1000 hot keys.
HOT_SHARE = 1000


def join_values(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Left join of stored ``rows`` with ``values``, which have each ``key`` once.

    Rows of hot keys stay where they are and get their values by broadcast;
    the others are joined as usual. A NULL key has no values.
    """
    counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    hot = stored(counts.filter(F.col("_n") * HOT_SHARE > rows.count())
                 .join(values, key, "left").drop("_n").withColumn("_hot", F.lit(True)), "hot-keys")
    marked = rows.join(F.broadcast(hot), key, "left")
    seldom = marked.filter("_hot is null").select(rows.columns).join(values, key, "left")
    return marked.filter("_hot").drop("_hot").unionByName(seldom)
