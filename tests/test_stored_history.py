"""The stored history and daily views: what a refresh gives, and what it rewrites. All documents are made up."""

import datetime as dt
import json
import os
import time

import pytest

from episcope import jobs, schemas
from episcope.plans import history
from episcope.sources.parts import read_parts, replace_parts

D = dt.date


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_parts_are_replaced_one_by_one(spark, scratch):
    schema = "n int, part string"
    replace_parts(spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], schema), scratch)
    one = spark.createDataFrame([], "n int").schema
    replace_parts(read_parts(spark, scratch, one, ["b"]).selectExpr("n + 1 AS n", "'b' AS part"), scratch)
    assert rows_of(read_parts(spark, scratch, one)) == [(1,), (3,), (3,)]
    assert sorted(os.listdir(f"{scratch}/change=1"))[-1] == "part=b"
    os.rename(f"{scratch}/parts=1/_SUCCESS", f"{scratch}/unfinished")  # as if the change had stopped half-way
    assert rows_of(read_parts(spark, scratch, one)) == [(1,), (2,), (2,)]


def test_a_new_table_is_written_without_moving_rows(spark, scratch):
    rows = spark.range(0, 40, 1, 4).selectExpr("id", "if(id % 2 = 0, 'even', 'odd') AS part")
    one = spark.range(1).schema
    replace_parts(rows, scratch)
    written = read_parts(spark, scratch, one, ["odd"])
    assert len(written.inputFiles()) == 4 and rows_of(written) == [(n,) for n in sorted(range(1, 40, 2), key=lambda n: repr((n,)))]
    replace_parts(rows.where("part = 'odd'"), scratch)
    assert len(read_parts(spark, scratch, one, ["odd"]).inputFiles()) == 1
    assert read_parts(spark, scratch, one).count() == 40


def test_written_parts_are_listed_without_reading_their_rows(spark, scratch):
    rows = spark.range(0, 40, 1, 4).selectExpr("id", "if(id % 2 = 0, 'even', 'odd') AS part")
    spark.sparkContext.setJobGroup("new parts", "")
    try:
        replace_parts(rows, scratch)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("new parts")) == 2  # the rows and the list
    assert read_parts(spark, scratch, spark.range(1).schema).count() == 40


def document(doc_id, hour, state, cells, district=None):
    """A fetched series document; ``cells`` maps (date, type, metric) to a count."""
    dates = {}
    for (date, kind, metric), count in cells.items():
        dates.setdefault(date, {}).setdefault(kind, {})[metric] = count
    unit = {"dates": dates} if district is None else {"districts": {district: {"dates": dates}}}
    endpoint = "api/v2/series.json" if district is None else f"api/v2/series-{state}.json"
    return doc_id, endpoint, dt.datetime(2021, 10, 20, hour), 200, json.dumps({state: unit})


@pytest.fixture()
def feed(spark, scratch):
    """A folder of tables whose feed is a landing folder, and a function that lands documents in it."""
    spark.createDataFrame([("AA", D(2021, 9, 1), "Delta", "Confirmed", 4), ("AA", D(2021, 10, 1), "Delta", "Confirmed", 5),
                           ("AA", D(2021, 10, 1), "Delta", "Confirmed", 5), ("AA", D(2021, 10, 1), "Delta", "Tested", None)],
                          schemas.TIMESERIES).write.parquet(f"{scratch}/timeseries.parquet")
    spark.createDataFrame([("AA", "d", D(2021, 9, 1), "Delta", "Confirmed", 1), ("AA", "d", D(2021, 10, 1), "Delta", "Other", 2)],
                          schemas.DISTRICT_SERIES).write.parquet(f"{scratch}/district_series.parquet")
    landing = f"{scratch}/raw_feed.parquet"

    def land(*documents):
        spark.createDataFrame(documents, schemas.RAW_FEED).coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.01)
    return scratch, land


def test_refresh_rewrites_only_changed_months(spark, feed):
    folder, land = feed
    land(document(1, 3, "AA", {("2021-10-01", "delta", "confirmed"): 7}))
    first = jobs.series_history_refresh(spark, folder)
    september = [("AA", None, D(2021, 9, 1), "Delta", "Confirmed", 4), ("AA", "d", D(2021, 9, 1), "Delta", "Confirmed", 1)]
    october = [("AA", None, D(2021, 10, 1), "Delta", "Tested", None), ("AA", "d", D(2021, 10, 1), "Delta", "Other", 2)]
    assert rows_of(first) == sorted([*september, *october, ("AA", None, D(2021, 10, 1), "Delta", "Confirmed", 7)], key=repr)

    files = sorted(first.inputFiles())
    assert sorted(jobs.series_history_refresh(spark, folder).inputFiles()) == files  # nothing new
    land(document(2, 5, "AA", {("2021-10-01", "delta", "confirmed"): 7}))
    assert sorted(jobs.series_history_refresh(spark, folder).inputFiles()) == files  # the same count again
    # An earlier fetch that arrives late, and a new district value.
    land(document(3, 1, "AA", {("2021-10-01", "delta", "confirmed"): 99}), document(4, 6, "AA", {("2021-10-01", "delta", "tested"): 8}, "d"))
    second = jobs.series_history_refresh(spark, folder)
    assert rows_of(second) == sorted([*september, *october, ("AA", None, D(2021, 10, 1), "Delta", "Confirmed", 7),
                                      ("AA", "d", D(2021, 10, 1), "Delta", "Tested", 8)], key=repr)
    kept = {f for f in files if "part=districts-2021-10" not in f}
    assert kept <= set(second.inputFiles()) and len(set(files) - kept) > 0 and not (set(files) - kept) & set(second.inputFiles())


def test_changed_days_in_any_order_of_documents(spark, feed):
    folder, land = feed
    land(document(2, 5, "AA", {("2021-10-01", "delta", "confirmed"): 7, ("2021-09-01", "delta", "other"): 3}))
    day, before = ("AA", None, D(2021, 10, 1), "Delta"), (0, 10, 0, 0, 0, 0)
    assert rows_of(jobs.daily_view_changes(spark, folder)) == [(*day, 0, 7, 0, 0, 0, 0, *before)]
    assert rows_of(jobs.daily_view_changes(spark, folder)) == [(*day, 0, 7, 0, 0, 0, 0, *before)]
    # An older fetch changes only what the newer one lacks; another brings a day back to its old figures.
    land(document(1, 4, "AA", {("2021-10-01", "delta", "confirmed"): 1, ("2021-10-02", "delta", "tested"): 6}, "d"),
         document(3, 6, "AA", {("2021-10-01", "delta", "confirmed"): 10}))
    changes = jobs.daily_view_changes(spark, folder)
    nothing = (None,) * 6
    assert rows_of(changes) == sorted([
        ("AA", "d", D(2021, 10, 1), "Delta", 0, 1, 0, 0, 0, 0, *(0,) * 6),
        ("AA", "d", D(2021, 10, 2), "Delta", 6, 0, 0, 0, 0, 0, *nothing)], key=repr)
    root = changes.inputFiles()[0].removeprefix("file://").split("/changes/")[0]
    views = history.stored_views(spark, f"{root}/views")
    assert rows_of(views) == rows_of(history.daily_views(jobs.series_history_refresh(spark, folder)))


def test_later_views_read_only_the_months_of_fetched_cells(spark, feed, monkeypatch):
    folder, land = feed
    spark.createDataFrame([("AA", None, "Delta", "Confirmed", 2), (None, D(2021, 9, 1), None, "Confirmed", 3)],
                          schemas.TIMESERIES).write.mode("append").parquet(f"{folder}/timeseries.parquet")
    land(document(1, 3, "AA", {("2021-10-01", "delta", "confirmed"): 7}))
    jobs.daily_view_changes(spark, folder)
    land(document(2, 4, "AA", {("2021-10-01", "delta", "confirmed"): 8}))
    months, read = [], history.read_parts

    def spy(spark, root, schema, only=None):
        months.append(only)
        return read(spark, root, schema, only)

    monkeypatch.setattr(history, "read_parts", spy)
    changes = jobs.daily_view_changes(spark, folder)
    assert months and all(only == ["states-2021-10"] for only in months)
    assert rows_of(changes) == [("AA", None, D(2021, 10, 1), "Delta", 0, 8, 0, 0, 0, 0, 0, 10, 0, 0, 0, 0)]
    monkeypatch.undo()
    root = changes.inputFiles()[0].removeprefix("file://").split("/changes/")[0]
    views = rows_of(history.stored_views(spark, f"{root}/views"))
    assert views == rows_of(history.daily_views(history.stored_history(spark, f"{root}/history")))
    assert {("AA", None, None, "Delta", 0, 2, 0, 0, 0, 0), (None, None, D(2021, 9, 1), None, 0, 3, 0, 0, 0, 0)} <= set(views)


def test_once_updated_the_same_documents_change_nothing(spark):
    days = spark.createDataFrame([("AA", None, D(2021, 10, 1), "Delta", *range(6))], history.VIEW)
    assert history.changed_days(days, days).count() == 0
    assert history.changed_days(days.limit(0), days).count() == 1


def test_dashboard_refresh_scores_the_fetched_totals(spark, feed):
    folder, land = feed
    spark.createDataFrame([("AA", D(2021, 10, 1), "Total", "Vaccinated1", 10), ("BB", D(2021, 10, 1), "Total", "Vaccinated1", 60),
                           ("CC", D(2021, 10, 1), "Total", "Vaccinated1", 30)],
                          schemas.TIMESERIES).write.mode("append").parquet(f"{folder}/timeseries.parquet")
    people = {f.name: None for f in schemas.POPULATION}
    spark.createDataFrame([tuple({**people, "state_code": s, "population": 100}.values()) for s in ("AA", "BB", "CC")],
                          schemas.POPULATION).write.parquet(f"{folder}/population.parquet")
    cases = {f.name: None for f in schemas.DISTRICTS}
    spark.createDataFrame([tuple({**cases, "state": "AA", "district": d, "total_confirmed": n}.values()) for d, n in (("d", 4), ("e", 5))],
                          schemas.DISTRICTS).write.parquet(f"{folder}/districts.parquet")
    land(document(1, 3, "AA", {("2021-10-02", "total", "vaccinated1"): 90}))
    got = [(r.state_code, r.first_vaccine_percent, r.district_confirmed) for r in jobs.dashboard_refresh(spark, folder).collect()]
    assert got == [("AA", 90, 9), ("BB", 60, None), ("CC", 30, None)]  # AA had 10 before, the least
