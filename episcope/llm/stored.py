"""Cutting a plan by writing its rows to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from episcope.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and return it read from there."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
