"""Feed flattening, quarantine and the laws of the latest-wins merge."""

import dataclasses
import datetime as dt
import json
import os

from pyspark.sql import functions as F

from episcope import schemas
from episcope.plans import feed
from episcope.plans.feed_tables import (
    CURRENT, QUARANTINE, quarantined, refresh_district_table, upsert_feed_documents,
)
from episcope.sources import feed as feed_source

T0 = dt.datetime(2021, 10, 31, 18, 0, 0)


def docs(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_FEED)


def series_doc(state, day, value, district=None):
    dates = {day: {"delta": {"confirmed": value}, "total": {"confirmed": 100}}}
    body = {state: {"districts": {district: {"dates": dates}}}} if district else {state: {"dates": dates}}
    return json.dumps(body, ensure_ascii=False)


# Invented feed documents: good, refetched with revisions, failed, truncated and misshaped ones.
def sample_docs(spark):
    return docs(spark, [
        (1, "api/v2/series.json", T0, 200, series_doc("AA", "2021-10-11", 5)),
        (2, "api/v2/series.json", T0 + dt.timedelta(minutes=5), 200, series_doc("AA", "2021-10-11", 7)),
        (3, "api/v2/series.json", T0 - dt.timedelta(minutes=5), 200, series_doc("AA", "2021-10-11", 9)),
        (4, "api/v2/series-AA.json", T0, 200, series_doc("AA", "2021-10-11", "12", district="Nūr  East")),
        (5, "api/v2/series.json", T0, 429, None),
        (6, "api/v2/series.json", T0, 200, '{"AA": {"dates": {"2021-10-11": {"delta": {"confirmed": 1'),
        (7, "api/v2/series.json", T0, 200, '{"AA": {"dates": "soon"}}'),
        (8, "api/v2/series.json", T0, 200, '{"AA": {"dates": {"2021-10-12": {"delta": {"confirmed": null}}}}}'),
    ])


def test_flatten_series_cells_and_quarantine(spark):
    cells, quarantine = feed_source.flatten_series(sample_docs(spark))
    reasons = {r.doc_id: r.reason for r in quarantine.collect()}
    assert reasons == {5: "failed_fetch", 6: "unparseable", 7: "misshaped"}
    got = {(r.doc_id, r.district, r.type, r.status): r["count"] for r in cells.collect()}
    assert got[(4, "Nūr  East", "Delta", "Confirmed")] == 12
    assert got[(1, None, "Total", "Confirmed")] == 100
    assert got[(8, None, "Delta", "Confirmed")] is None


def test_latest_fetch_wins_whatever_the_order(spark, scratch):
    raw = sample_docs(spark)
    cells, _ = feed_source.flatten_series(raw)
    once = {tuple(r) for r in feed.latest_cells(cells).collect()}
    state = [r for r in once if r[1] is None and r[3] == "Delta" and r[2] == dt.date(2021, 10, 11)]
    assert [(r[5], r[6]) for r in state] == [(7, 2)]
    # Merging in two batches, newest first, and merging one batch twice give the same table.
    newer, older = raw.where("doc_id IN (2, 4)"), raw.where("doc_id NOT IN (2, 4)")
    upsert_feed_documents(spark, newer, scratch)
    upsert_feed_documents(spark, older, scratch)
    again = upsert_feed_documents(spark, older, scratch)
    assert {tuple(r) for r in again.collect()} == once


def test_upsert_job_is_idempotent(spark, scratch):
    raw = sample_docs(spark)
    first = {tuple(r) for r in upsert_feed_documents(spark, raw, scratch).collect()}
    second = {tuple(r) for r in upsert_feed_documents(spark, raw, scratch).collect()}
    assert first == second
    assert sorted(r.doc_id for r in quarantined(spark, scratch).collect()) == [5, 6, 7]


def test_quarantine_keeps_each_document_once(spark, scratch):
    _, quarantine = feed_source.flatten_series(sample_docs(spark))
    QUARANTINE.add(quarantine, f"{scratch}/quarantine", 0)
    QUARANTINE.add(quarantine.union(quarantine), f"{scratch}/quarantine", 1)
    assert quarantined(spark, scratch).count() == 3


def test_batches_write_only_their_own_cells(spark, scratch):
    days = ["2021-10-11", "2021-10-12", "2021-10-13"]
    for i, day in enumerate(days):
        upsert_feed_documents(spark, docs(spark, [(i, "api/v2/series.json", T0, 200, series_doc("AA", day, i))]), scratch)
    for i, day in enumerate(days):
        written = spark.read.parquet(f"{scratch}/current/batch={i}").select("date").distinct().collect()
        assert [str(r.date) for r in written] == [day]


def test_merged_batches_give_the_same_table(spark, scratch):
    table = dataclasses.replace(CURRENT, merge_every=2)
    cells, _ = feed_source.flatten_series(sample_docs(spark))
    for i in range(5):
        table.add(cells.where(f"doc_id % 5 = {i}"), scratch, i)
    assert sorted(p for p in os.listdir(scratch) if p.startswith("merged")) == ["merged=1", "merged=3"]
    assert {tuple(r) for r in table.read(spark, scratch).collect()} == {tuple(r) for r in feed.latest_cells(cells).collect()}


def test_only_whole_and_unambiguous_documents_are_used(spark):
    good = series_doc("AA", "2021-10-11", 5)
    # Bodies damaged on purpose for this test, with the reason expected for each.
    bodies = {
        good: None,
        good + " and more": "unparseable",
        good + good: "unparseable",
        good + "," + good: "unparseable",
        good + "] x": "unparseable",
        good.replace('"', "'"): "unparseable",
        "": "unparseable",
        "null": "misshaped",
        '{"AA": 5}': "misshaped",
        '{"AA": {"dates": {"2021-10-11": {"delta": "oops", "total": {"confirmed": 3}}}}}': "misshaped",
        '{"AA": {"dates": {"2021-10-11": {"delta": {"confirmed": 1, "confirmed": 2}}}}}': "misshaped",
        '{"AA": {"dates": {"2021-10-11": {"delta": null}}}}': None,
    }
    raw = docs(spark, [(i, "api/v2/series.json", T0, 200, body) for i, body in enumerate(bodies)])
    cells, quarantine = feed_source.flatten_series(raw)
    reasons = {r.doc_id: r.reason for r in quarantine.collect()}
    assert [reasons.get(i) for i in range(len(bodies))] == list(bodies.values())
    assert {r.doc_id for r in cells.collect()} == {0}
    health = feed.feed_fetch_health(raw).first()
    assert health.unparseable == list(bodies.values()).count("unparseable")


def test_district_refresh_upserts_and_is_idempotent(spark, scratch):
    old = spark.createDataFrame(
        [("AA", "d1", 100, 10, 5, 4, 1, 50, 20, 3, 2), ("AA", "d1", 100, 10, 5, 4, 1, 50, 20, 3, 2),
         ("BB", "d9", 1, 1, 1, 1, 1, 1, 1, 1, 1)], schemas.DISTRICTS)
    page = json.dumps({"AA": {"districts": {
        "d1": {"total": {"confirmed": "7"}, "meta": {"population": 120}},
        "d2": {"total": {"confirmed": 3}, "delta7": {"vaccinated1": 9}}}}})
    stale = json.dumps({"AA": {"districts": {"d1": {"total": {"confirmed": 1}}}}})
    raw = docs(spark, [(10, "api/v2/snapshot-AA.json", T0, 200, page),
                       (11, "api/v2/snapshot-AA.json", T0 - dt.timedelta(hours=1), 200, stale)])
    first = refresh_district_table(spark, old, raw, scratch)
    got = {(r.state, r.district): r for r in first.collect()}
    assert len(got) == 3 and first.count() == 3
    assert (got[("AA", "d1")].total_confirmed, got[("AA", "d1")].meta_population,
            got[("AA", "d1")].total_tested) == (7, 120, 10)
    assert got[("AA", "d2")].delta7_vaccinated1 == 9 and got[("AA", "d2")].meta_population is None
    second = refresh_district_table(spark, old, raw, scratch)
    assert {tuple(r) for r in second.collect()} == {tuple(r) for r in first.collect()}


def test_fetch_health(spark):
    raw = sample_docs(spark).union(docs(spark, [(9, "api/v2/series.json", T0, 200, series_doc("AA", "2021-10-11", 5))]))
    rows = {r.endpoint: r for r in feed.feed_fetch_health(raw).collect()}
    main = rows["api/v2/series.json"]
    assert (main.documents, main.failed, main.unparseable, main.distinct_bodies) == (8, 1, 1, 6)


def test_state_snapshot_documents(spark):
    body = json.dumps({"AA": {"delta": {"confirmed": "4"}, "meta": {
        "date": "2021-10-31", "last_updated": "2021-11-01T10:00:00+05:30", "population": 200,
        "tested": {"date": "31-10-2021", "source": "https://x.example/?a=%2F"}}},
        "BB": {"districts": {"d": {"total": {"confirmed": 1}}}}})
    rows, _ = feed_source.flatten_state_snapshots(docs(spark, [(1, "api/v2/snapshot.json", T0, 200, body)]))
    got = rows.collect()
    assert [r.state for r in got] == ["AA"]
    r = got[0]
    assert (r.delta_confirmed, r.delta_tested, r.meta_population) == (4, None, 200)
    assert r.meta_last_updated == dt.datetime(2021, 11, 1, 4, 30)
    assert r.meta_tested_date is None and r.meta_tested_source == "https://x.example/?a=%2F"
    assert rows.where(F.col("meta_date") == dt.date(2021, 10, 31)).count() == 1
