"""Stored tables whose parts are replaced one by one and published together.

A change writes only the parts it touches, to a new folder ``change=N``, and
then a list ``parts=N`` that names the change holding each part of the table.
Readers follow the newest complete list, so they see a change as a whole or not
at all, and a change that failed half-way is written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from episcope.sources.sinks import committed, folder_values, write_parquet, write_unsorted

PART = "part"


def _lists(spark: SparkSession, root: str) -> int | None:
    return max(committed(spark, root, "parts"), default=None)


def _entries(spark: SparkSession, root: str) -> dict[str, int]:
    """The change that holds each part; parts are few, such as months."""
    newest = _lists(spark, root)
    if newest is None:
        return {}
    return {r.part: r.change for r in spark.read.schema("part string, change int").parquet(f"{root}/parts={newest}").collect()}


def is_stored(spark: SparkSession, root: str) -> bool:
    return _lists(spark, root) is not None


def read_parts(spark: SparkSession, root: str, schema: T.StructType, only: list[str] | None = None) -> DataFrame:
    """The rows of the table, or of some of its parts."""
    folders = [f"{root}/change={change}/{PART}={part}" for part, change in sorted(_entries(spark, root).items())
               if only is None or part in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def replace_parts(rows: DataFrame, root: str) -> None:
    """Publish ``rows`` as the new content of the parts that their column ``part`` names; other parts stay.

    Names of parts are plain words. Writing goes to a folder of its own, so
    ``rows`` may come from the table itself. A new table is written where its
    rows are, since moving and sorting all of it costs more than it saves files.
    """
    spark = rows.sparkSession
    entries = _entries(spark, root)
    newest = _lists(spark, root)
    change = 0 if newest is None else newest + 1
    if entries:  # Rebalancing keeps a part in few files, and still splits one that is large.
        write_parquet(rows.hint("rebalance", PART), f"{root}/change={change}", (PART,))
    else:
        write_unsorted(rows, f"{root}/change={change}", PART)
    entries |= dict.fromkeys(folder_values(spark, f"{root}/change={change}", PART), change)
    write_parquet(spark.createDataFrame(list(entries.items()), "part string, change int").coalesce(1), f"{root}/parts={change}")
