"""Named views in SQL, loads without accepted rows, and text in CSV reports."""

import csv
import glob
import os

from episcope import jobs, schemas
from episcope.plans import state_series
from episcope.sources.sinks import write_csv_report


def test_views_answer_sql(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    listed = {r.name: r for r in jobs.named_views(spark, folder).collect()}
    assert set(listed) == {"timeseries", "districts", "state_snapshot", "population", "daily_wide", "latest_per_state"}
    want = state_series.latest_per_state(state_series.daily_wide(spark.table("timeseries")))
    got = spark.sql("SELECT * FROM latest_per_state")
    assert got.columns == want.columns == listed["latest_per_state"].column_names.split(",")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    total = spark.sql("SELECT sum(confirmed) FROM daily_wide WHERE type = 'Delta' AND state = 'TT'").first()[0]
    assert total == spark.sql("SELECT sum(count) FROM timeseries WHERE type = 'Delta' AND status = 'Confirmed' AND state = 'TT'").first()[0]


def test_latest_view_follows_the_daily_view(spark, data_root):
    jobs.named_views(spark, os.path.join(data_root, "sf0.001"))
    spark.table("daily_wide").where("state = 'TT' AND date < '2021-01-01'").createOrReplaceTempView("daily_wide")
    assert {r.state_code for r in spark.table("latest_per_state").collect()} == {"TT"}
    assert spark.table("latest_per_state").where("vaccinated1 > 0").count() == 0


def test_loads_without_accepted_rows_are_empty_tables(spark, scratch):
    spark.createDataFrame([], schemas.TIMESERIES).write.parquet(f"{scratch}/timeseries.parquet")
    spark.createDataFrame([], schemas.DISTRICT_SERIES).write.parquet(f"{scratch}/district_series.parquet")
    spark.createDataFrame([], schemas.RAW_FEED).write.parquet(f"{scratch}/raw_feed.parquet")
    for job in (jobs.timeseries_load, jobs.district_series_load, jobs.feed_flatten_series):
        assert job(spark, scratch).count() == 0


def test_csv_reports_keep_text_as_it_is(spark, scratch):
    names = [" Agra ", 'a"b', "two\nlines", "x,y", "é\\"]
    write_csv_report(spark.createDataFrame([(n, 1) for n in names], "district string, n int").coalesce(1), f"{scratch}/report")
    with open(glob.glob(f"{scratch}/report/part-*.csv")[0], newline="", encoding="utf-8") as f:
        assert [row[0] for row in csv.reader(f)] == ["district", *names]
