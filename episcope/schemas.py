"""Declared schemas of every input table and of the feed's JSON bodies."""

from __future__ import annotations

from pyspark.sql import types as T

# Series types and metrics of the long series, in report order.
SERIES_TYPES = ("Delta", "Delta7", "Total")
METRICS = ("Tested", "Confirmed", "Recovered", "Deceased", "Vaccinated1", "Vaccinated2")
# The feed also carries an unlisted metric that loads keep but reports ignore.
ACCEPTED_STATUSES = METRICS + ("Other",)
NATION = "TT"

TIMESERIES = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("count", T.LongType()),
])

DISTRICT_SERIES = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("count", T.LongType()),
])

DISTRICT_COUNTS = (
    "meta_population", "total_tested", "total_confirmed", "total_recovered",
    "total_deceased", "total_vaccinated1", "total_vaccinated2",
    "delta7_vaccinated1", "delta7_vaccinated2",
)

DISTRICTS = T.StructType(
    [T.StructField("state", T.StringType()), T.StructField("district", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in DISTRICT_COUNTS]
)

POPULATION = T.StructType([
    T.StructField("state_code", T.StringType()),
    T.StructField("state_name", T.StringType()),
    T.StructField("population", T.LongType()),
])

RAW_FEED = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

# The state snapshot export, column by column in file order. The first column
# is the exporter's row index. Names join the feed's block and metric with "_".
SNAPSHOT_COLUMNS = (
    "row_index", "state", "delta_tested", "delta_vaccinated1", "delta_vaccinated2",
    "delta21_14_confirmed", "delta7_confirmed", "delta7_recovered", "delta7_tested",
    "delta7_vaccinated1", "delta7_vaccinated2", "meta_date", "meta_last_updated",
    "meta_population", "meta_tested_date", "meta_tested_source", "meta_vaccinated_date",
    "total_confirmed", "total_deceased", "total_recovered", "total_tested",
    "total_vaccinated1", "total_vaccinated2", "delta_confirmed", "delta_deceased",
    "delta_recovered", "delta7_deceased",
)
SNAPSHOT_DATE_COLUMNS = ("meta_date", "meta_tested_date", "meta_vaccinated_date")
SNAPSHOT_TIMESTAMP_COLUMNS = ("meta_last_updated",)
SNAPSHOT_TEXT_COLUMNS = ("state", "meta_tested_source")
SNAPSHOT_RAW = T.StructType([T.StructField(c, T.StringType()) for c in SNAPSHOT_COLUMNS])


def snapshot_type(column: str) -> T.DataType:
    """Typed column of the cleaned state snapshot."""
    if column in SNAPSHOT_DATE_COLUMNS:
        return T.DateType()
    if column in SNAPSHOT_TIMESTAMP_COLUMNS:
        return T.TimestampType()
    if column in SNAPSHOT_TEXT_COLUMNS:
        return T.StringType()
    return T.LongType()


SNAPSHOT_TYPED = T.StructType(
    [T.StructField(c, snapshot_type(c)) for c in SNAPSHOT_COLUMNS if c != "row_index"]
)

# JSON body shapes of the feed. Leaf values are read as text so that numbers
# written as strings still parse; they are cast afterwards.
_BLOCK = T.MapType(T.StringType(), T.StringType())
_DAY = T.StructType([
    T.StructField("delta", _BLOCK),
    T.StructField("delta7", _BLOCK),
    T.StructField("total", _BLOCK),
])
_DATES = T.MapType(T.StringType(), _DAY)

SERIES_BODY = T.MapType(T.StringType(), T.StructType([
    T.StructField("dates", _DATES),
    T.StructField("districts", T.MapType(T.StringType(), T.StructType([
        T.StructField("dates", _DATES),
    ]))),
]))

_META = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("last_updated", T.StringType()),
    T.StructField("population", T.StringType()),
    T.StructField("tested", T.StructType([
        T.StructField("date", T.StringType()),
        T.StructField("source", T.StringType()),
    ])),
    T.StructField("vaccinated", T.StructType([T.StructField("date", T.StringType())])),
])

DISTRICT_ENTRY = T.StructType([
    T.StructField("delta", _BLOCK),
    T.StructField("delta7", _BLOCK),
    T.StructField("total", _BLOCK),
    T.StructField("meta", T.StructType([T.StructField("population", T.StringType())])),
    T.StructField("notes", T.StringType()),
])

SNAPSHOT_BODY = T.MapType(T.StringType(), T.StructType([
    T.StructField("delta", _BLOCK),
    T.StructField("delta7", _BLOCK),
    T.StructField("total", _BLOCK),
    T.StructField("meta", _META),
    T.StructField("districts", T.MapType(T.StringType(), DISTRICT_ENTRY)),
]))

# The JSON block names and the series type each one holds.
BLOCK_TYPES = (("delta", "Delta"), ("delta7", "Delta7"), ("total", "Total"))
# Metric keys of the feed, lower case as the feed writes them.
FEED_METRICS = ("tested", "confirmed", "recovered", "deceased", "vaccinated1", "vaccinated2")
