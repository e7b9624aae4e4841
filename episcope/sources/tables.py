"""Reading the input tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from episcope import schemas

DECLARED = {
    "timeseries": schemas.TIMESERIES,
    "district_series": schemas.DISTRICT_SERIES,
    "districts": schemas.DISTRICTS,
    "population": schemas.POPULATION,
    "raw_feed": schemas.RAW_FEED,
    "state_snapshot": schemas.SNAPSHOT_RAW,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    The declared schema is applied on read, so a column of the wrong type fails
    the scan instead of silently changing the results; column pruning and
    filter pushdown reach the Parquet scan as usual.
    """
    reader = spark.read
    schema = DECLARED.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
