"""Leaving out rows of a table whose ids may be missing or repeated."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.llm.membership import rows_without
from episcope.llm.stored import stored


def leave_out(documents: DataFrame, columns: list[str], rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents without those that ``rejected`` names, row by row and with their columns.

    ``rejected`` gets the named columns and a ``doc_id`` that numbers the rows in
    order, whatever their own ids are. It returns rows with the numbers to leave out.
    """
    key = "_row"
    while key in documents.columns:
        key += "_"
    keyed = stored(documents.withColumn(key, F.monotonically_increasing_id()), "numbered-rows")
    out = rejected(keyed.select(F.col(key).alias("doc_id"), *columns)).select(F.col("doc_id").alias(key))
    return rows_without(keyed, stored(out, "rejected-rows"), key).select(documents.columns)
