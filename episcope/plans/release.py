"""The fetched documents as CSV tables, in the layout that database imports read.

Four tables are written: the latest snapshot of each state and of each district,
and the latest value of every series cell, for states and for districts. Absent
values are empty fields; texts are written as they are and quoted where needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from episcope import schemas
from episcope.operators.merge import latest_wins
from episcope.sources.sinks import CSV_OPTIONS

STATE_DATA = T.StructType([T.StructField("row_index", T.LongType()), *schemas.SNAPSHOT_TYPED])
# Snapshot files write days first; the series and district files use ISO dates.
TABLES = {
    "state_data": (STATE_DATA, "dd-MM-yyyy"),
    "districts_data": (schemas.DISTRICTS, "yyyy-MM-dd"),
    "timeseries_data": (schemas.TIMESERIES, "yyyy-MM-dd"),
    "district_series_data": (schemas.DISTRICT_SERIES, "yyyy-MM-dd"),
}
# Blocks of the snapshot, of which the longest that begins a column's name is its block.
_BLOCKS = {"delta21_14": "delta21_14", "delta7": "delta7", "delta": "delta", "total": "total",
           "meta_tested": "meta.tested", "meta_vaccinated": "meta.vaccinated", "meta": "meta"}


def published_name(column: str) -> str:
    """Header name of a snapshot column: dots between block and metric, and none for the row index."""
    if column == "row_index":
        return ""
    block = max((b for b in _BLOCKS if column.startswith(f"{b}_")), key=len, default=None)
    return column if block is None else f"{_BLOCKS[block]}.{column[len(block) + 1:]}"


def state_data(snapshots: DataFrame) -> DataFrame:
    """The latest snapshot row of each state, numbered by state.

    The numbering takes one task, which gets one row for each state.
    """
    columns = [c for c in schemas.SNAPSHOT_TYPED.names if c != "state" and c in snapshots.columns]
    latest = latest_wins(snapshots, ["state"], ["fetched_at", "doc_id"], columns)
    numbered = latest.withColumn("row_index", F.row_number().over(W.orderBy("state")) - 1)
    return numbered.select(*[(F.col(f.name) if f.name in numbered.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                             for f in STATE_DATA])


def districts_data(snapshots: DataFrame) -> DataFrame:
    """The latest snapshot row of each district."""
    latest = latest_wins(snapshots, ["state", "district"], ["fetched_at", "doc_id"], list(schemas.DISTRICT_COUNTS))
    return latest.select(schemas.DISTRICTS.names)


def write_release(df: DataFrame, root: str, name: str) -> None:
    """Write one of ``TABLES`` as a CSV folder under ``root``."""
    date_format = TABLES[name][1]
    # Fractions of a second are written only where there are any.
    instants = {f.name: F.regexp_replace(F.date_format(f.name, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"), r"\.0+(?=[+-])", "")
                for f in df.schema if isinstance(f.dataType, T.TimestampType)}
    if instants:
        df = df.withColumns(instants)
    if name == "state_data":
        df = df.toDF(*map(published_name, df.columns))
    (df.write.options(**CSV_OPTIONS).options(dateFormat=date_format, nullValue="", emptyValue="")
     .csv(f"{root}/{name}"))


def read_release(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a released table back with its types; an empty text is NULL."""
    schema, date_format = TABLES[name]
    return (spark.read.schema(schema)
            .options(header=True, multiLine=True, escape='"', nullValue="", emptyValue="", mode="FAILFAST",
                     dateFormat=date_format, timestampFormat="yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]xxx")
            .csv(f"{root}/{name}"))
