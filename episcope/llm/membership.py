"""Selecting wide rows by a list of ids without shuffling all of them.

Ids fall into 2^20 slots. The slots in use are few enough to broadcast for any
number of ids, and only rows in one of them go on to the exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 20


def _slot(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS)).cast("int")


def _near(rows: DataFrame, ids: DataFrame, key: str, how: str) -> DataFrame:
    slots = ids.select(_slot(key).alias("_slot")).distinct()
    return rows.withColumn("_slot", _slot(key)).join(F.broadcast(slots), "_slot", how).drop("_slot")


def rows_with(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``ids``, a stored table of one column."""
    return _near(rows, ids, key, "left_semi").join(ids, key, "left_semi").select(rows.columns)


def rows_without(rows: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is not in ``ids``; a NULL key is in no list."""
    unsure = _near(rows, ids, key, "left_semi").join(ids, key, "left_anti")
    return _near(rows, ids, key, "left_anti").unionByName(unsure).select(rows.columns)
