"""Running totals over groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

BLOCK = 256
JOINED = {"sum": Column.__add__, "bit_xor": Column.bitwiseXOR}


def running(rows: DataFrame, group: str, place: str, ties: list[str], totals: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add totals over the rows of a ``group`` up to each row, itself included, in order of ``place`` and ``ties``.

    ``totals`` names each new column with its aggregate (``sum`` or ``bit_xor``)
    and what goes into it. Rows are cut into blocks of places first, so a very
    large group is run up in many tasks and only its blocks in one. A NULL place
    comes first. Rows with a NULL group are dropped.
    """
    parts = {f"_in_{name}": value for name, (_, value) in totals.items()}
    rows = rows.withColumns({"_block": F.floor(F.coalesce(place, F.lit(-1)) / BLOCK), **parts})
    blocks = W.partitionBy(group).orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    inside = W.partitionBy(group, "_block").orderBy(F.col(place).asc_nulls_first(), *ties).rowsBetween(W.unboundedPreceding, 0)
    earlier = rows.groupBy(group, "_block").agg(*[
        getattr(F, how)(f"_in_{name}").alias(f"_of_{name}") for name, (how, _) in totals.items()])
    earlier = earlier.select(group, "_block", *[
        F.coalesce(getattr(F, how)(f"_of_{name}").over(blocks), F.lit(0)).alias(f"_before_{name}")
        for name, (how, _) in totals.items()])
    added = {name: JOINED[how](F.col(f"_before_{name}"), getattr(F, how)(f"_in_{name}").over(inside))
             for name, (how, _) in totals.items()}
    helpers = ["_block", *parts, *[f"_before_{name}" for name in totals]]
    return rows.join(earlier, [group, "_block"]).withColumns(added).drop(*helpers)
