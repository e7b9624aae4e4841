"""Names under which analysts can query the tables and the daily views by SQL."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from episcope.plans.state_series import daily_wide
from episcope.sources.tables import read_table

TABLES = ("timeseries", "districts", "state_snapshot", "population")

# Reads the daily view by its name, so it follows when that view is replaced.
LATEST_PER_STATE = """
CREATE OR REPLACE TEMPORARY VIEW latest_per_state AS
SELECT state AS state_code, type, tested, confirmed, recovered, deceased,
       first_vaccine AS vaccinated1, second_vaccine AS vaccinated2
FROM (SELECT *, dense_rank() OVER (PARTITION BY state ORDER BY date DESC) AS recency FROM daily_wide)
WHERE recency = 1
"""


def create_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the tables, ``daily_wide`` and ``latest_per_state`` known to the session; one row per name."""
    for name in TABLES:
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    daily_wide(spark.table("timeseries")).createOrReplaceTempView("daily_wide")
    spark.sql(LATEST_PER_STATE)
    views = {name: spark.table(name) for name in (*TABLES, "daily_wide", "latest_per_state")}
    return reduce(DataFrame.unionByName, [
        df.agg(F.count("*").alias("row_count")).select(
            F.lit(name).alias("name"), F.lit(",".join(df.columns)).alias("column_names"), "row_count")
        for name, df in views.items()])
