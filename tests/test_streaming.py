"""Streaming jobs give the batch result for any batching and across stops and restarts."""

import datetime as dt
import json
import os
import shutil
import time

from pyspark.sql import functions as F

from episcope import jobs, schemas
from episcope.plans import feed
from episcope.sources import feed as feed_source
from episcope.plans.feed_tables import current_series, quarantined
from episcope.streaming import jobs as sj
from episcope.streaming.common import run_until_caught_up

D = dt.date


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


# Invented district rows: a repeated row, a NULL count, an unlisted status and late rows for old dates.
CHUNKS = [
    [("AA", "d1", D(2021, 5, 1), "Delta", "Confirmed", 5), ("AA", "d1", D(2021, 5, 1), "Delta", "Confirmed", 5),
     ("AA", "d1", D(2021, 5, 1), "Total", "Confirmed", 50), ("AA", "d2", D(2021, 5, 1), "Delta", "Tested", None)],
    [("AA", "d1", D(2021, 5, 3), "Total", "Confirmed", 60), ("BB", "d9", D(2021, 5, 2), "Delta", "Other", 1),
     ("AA", "d2", D(2021, 5, 1), "Delta", "Tested", 8)],
    [("AA", "d1", D(2021, 4, 30), "Total", "Confirmed", 999), ("AA", "d1", D(2021, 5, 3), "Total", "Confirmed", 61),
     ("AA", "d1", D(2021, 5, 1), "Delta", "Confirmed", None)],
]


def all_rows():
    return [r for chunk in CHUNKS for r in chunk]


def test_state_daily_totals_restart_and_batching(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    land(spark, CHUNKS[0], schemas.DISTRICT_SERIES, landing)
    run_until_caught_up(sj.start_state_daily_totals(spark, landing, root, max_files_per_trigger=1))
    for chunk in CHUNKS[1:]:
        land(spark, chunk, schemas.DISTRICT_SERIES, landing)
    run_until_caught_up(sj.start_state_daily_totals(spark, landing, root, max_files_per_trigger=1))
    got = {tuple(r) for r in sj.state_daily_totals_table(spark, root).collect()}
    batch = spark.createDataFrame(all_rows(), schemas.DISTRICT_SERIES)
    want = {tuple(r) for r in batch.groupBy("state", "date", "type", "status")
            .agg(F.sum("count").alias("count"), F.count(F.lit(1)).alias("rows")).collect()}
    assert got == want
    assert (("AA", D(2021, 5, 1), "Delta", "Confirmed", 10, 3)) in got


def test_latest_district_totals_ignore_late_older_dates(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    for chunk in CHUNKS:
        land(spark, chunk, schemas.DISTRICT_SERIES, landing)
    run_until_caught_up(sj.start_latest_district_totals(spark, landing, root, max_files_per_trigger=1))
    got = {tuple(r) for r in sj.latest_district_totals_table(spark, root).collect()}
    assert got == {("AA", "d1", "Confirmed", D(2021, 5, 3), 61)}


def test_outbreak_alerts_revised_by_late_rows(spark, scratch):
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    spike = [("AA", "d1", D(2021, 6, d), "Delta", "Confirmed", 2) for d in range(1, 8)]
    spike.append(("AA", "d1", D(2021, 6, 8), "Delta", "Confirmed", 30))
    land(spark, spike, schemas.DISTRICT_SERIES, landing)
    run_until_caught_up(sj.start_outbreak_alerts(spark, landing, root))
    assert [(r.date, r.confirmed) for r in sj.outbreak_alerts_table(spark, root).collect()] == [(D(2021, 6, 8), 30)]
    # A late row for June 5 raises June 8's baseline to 12, withdrawing its alert,
    # and makes June 5 itself a jump over its own baseline.
    land(spark, [("AA", "d1", D(2021, 6, 5), "Delta", "Confirmed", 70)], schemas.DISTRICT_SERIES, landing)
    run_until_caught_up(sj.start_outbreak_alerts(spark, landing, root))
    assert [(r.date, r.confirmed) for r in sj.outbreak_alerts_table(spark, root).collect()] == [(D(2021, 6, 5), 72)]


def _doc(state, value):
    return json.dumps({state: {"dates": {"2021-10-11": {"delta": {"confirmed": value}}}}})


def test_feed_ingest_late_document_and_restart(spark, scratch):
    t0 = dt.datetime(2021, 10, 31, 18, 0)
    landing, root = f"{scratch}/landing", f"{scratch}/job"
    # Invented fetches: a newer one first, an older one arriving late, a failed fetch.
    batches = [
        [(1, "api/v2/series.json", t0 + dt.timedelta(hours=1), 200, _doc("AA", 20))],
        [(2, "api/v2/series.json", t0, 200, _doc("AA", 10)), (3, "api/v2/series.json", t0, 500, None)],
        [(4, "api/v2/series.json", t0 + dt.timedelta(hours=2), 200, _doc("BB", 1))],
    ]
    land(spark, batches[0], schemas.RAW_FEED, landing)
    run_until_caught_up(sj.start_feed_ingest(spark, landing, root, max_files_per_trigger=1))
    for b in batches[1:]:
        land(spark, b, schemas.RAW_FEED, landing)
    run_until_caught_up(sj.start_feed_ingest(spark, landing, root, max_files_per_trigger=1))
    got = {tuple(r) for r in current_series(spark, root).collect()}
    every = spark.createDataFrame([d for b in batches for d in b], schemas.RAW_FEED)
    want = {tuple(r) for r in feed.latest_cells(feed_source.flatten_series(every)[0]).collect()}
    assert got == want
    assert {(r[0], r[5]) for r in got} == {("AA", 20), ("BB", 1)}
    assert [r.doc_id for r in quarantined(spark, root).collect()] == [3]


def test_registered_stream_goes_on_where_it_stopped(spark, scratch):
    landing = f"{scratch}/district_series.parquet"
    land(spark, CHUNKS[0], schemas.DISTRICT_SERIES, landing)
    assert sum(r.rows for r in jobs.stream_state_daily_totals(spark, scratch).collect()) == 4
    land(spark, CHUNKS[1], schemas.DISTRICT_SERIES, landing)
    for _ in range(2):
        assert sum(r.rows for r in jobs.stream_state_daily_totals(spark, scratch).collect()) == 7


def test_registered_stream_starts_again_when_its_files_are_replaced(spark, scratch):
    def rows():
        return sum(r.rows for r in jobs.stream_state_daily_totals(spark, scratch).collect())

    landing = f"{scratch}/district_series.parquet"
    land(spark, CHUNKS[0], schemas.DISTRICT_SERIES, landing)
    assert rows() == 4
    spark.createDataFrame(CHUNKS[1], schemas.DISTRICT_SERIES).coalesce(1).write.mode("overwrite").parquet(landing)
    assert rows() == 3
    name, = (n for n in os.listdir(landing) if n.endswith(".parquet"))
    land(spark, CHUNKS[0], schemas.DISTRICT_SERIES, f"{scratch}/other")
    other, = (n for n in os.listdir(f"{scratch}/other") if n.endswith(".parquet"))
    old = os.stat(f"{landing}/{name}")
    shutil.copyfile(f"{scratch}/other/{other}", f"{landing}/{name}")
    shutil.copyfile(f"{scratch}/other/.{other}.crc", f"{landing}/.{name}.crc")
    os.utime(f"{landing}/{name}", ns=(old.st_atime_ns, old.st_mtime_ns))  # same name and time, another size
    assert rows() == 4


def test_late_files_with_old_times_are_read(spark, scratch):
    landing = f"{scratch}/district_series.parquet"
    land(spark, CHUNKS[0], schemas.DISTRICT_SERIES, landing)
    assert sum(r.rows for r in jobs.stream_state_daily_totals(spark, scratch).collect()) == 4
    before = set(os.listdir(landing))
    land(spark, CHUNKS[1], schemas.DISTRICT_SERIES, landing)
    month_ago = time.time() - 30 * 86400
    for name in set(os.listdir(landing)) - before:
        os.utime(f"{landing}/{name}", (month_ago, month_ago))
    assert sum(r.rows for r in jobs.stream_state_daily_totals(spark, scratch).collect()) == 7
