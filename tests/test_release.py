"""CSV releases read back as the rows they were written from."""

import datetime as dt
import os

from episcope import jobs, schemas
from episcope.plans import release
from episcope.sources import feed as feed_source
from episcope.sources.tables import read_table
from tests.support import data_root, same_rows, spark_rows

# Invented names with everything that CSV has to quote or escape.
ODD = ['a,b', 'say "hi"', '"', "two\nlines", "cr\rlf\r\n", " outer spaces ", "back\\slash\\", "Nūr ज़िला", "#x", "NULL"]


def test_texts_read_back_unchanged(spark, scratch):
    rows = [(s, d, *[i if i % 2 else None] * len(schemas.DISTRICT_COUNTS)) for i, (s, d) in enumerate(zip(ODD, reversed(ODD)))]
    df = spark.createDataFrame([*rows, ("", "z", *[0] * len(schemas.DISTRICT_COUNTS))], schemas.DISTRICTS)
    release.write_release(df, scratch, "districts_data")
    got = spark_rows(release.read_release(spark, scratch, "districts_data"))[1]
    assert same_rows(got, [*rows, (None, "z", *[0] * len(schemas.DISTRICT_COUNTS))]) is None


def test_latest_snapshot_of_each_state(spark, scratch):
    t = dt.datetime(2021, 11, 1, 5, 33, 10)
    day = dt.date(2021, 10, 31)
    snapshots = spark.createDataFrame(
        [("B", 1, t, 5, day, t), ("B", 2, t, None, day, t), ("B", 9, t - dt.timedelta(1), 7, day, t),
         ("A", 1, t, 0, None, t.replace(microsecond=250000))],
        "state string, doc_id long, fetched_at timestamp, total_tested long, meta_date date, meta_last_updated timestamp")
    made = release.state_data(snapshots)
    release.write_release(made, scratch, "state_data")
    assert same_rows(spark_rows(release.read_release(spark, scratch, "state_data"))[1], spark_rows(made)[1]) is None
    got = made.select("row_index", "state", "total_tested", "delta21_14_confirmed").collect()
    assert sorted(map(tuple, got)) == [(0, "A", 0, None), (1, "B", None, None)]
    lines = [r.value for r in spark.read.text(f"{scratch}/state_data").collect()]
    assert any(x.startswith(",state,delta.tested,") and ",meta.last_updated,meta.population,meta.tested.date," in x for x in lines)
    assert any(x.startswith("1,B,") and ",31-10-2021," in x and "." not in x for x in lines)


def test_release_of_the_feed(spark):
    for folder in ("sf0.001", "odd"):
        data = os.path.join(data_root(), folder)
        rows = feed_source.flatten_state_snapshots(read_table(spark, data, "raw_feed"))[0].collect()
        latest = {}
        for r in sorted(rows, key=lambda r: (r.fetched_at, r.doc_id)):
            latest[r.state] = r.asDict()
        names = schemas.SNAPSHOT_TYPED.names
        expected = [tuple(r.get(c) for c in names) for r in latest.values()]
        columns, got = spark_rows(jobs.feed_csv_release(spark, data))
        assert columns == names and same_rows(got, expected) is None


def test_header_names():
    assert [release.published_name(c) for c in ("row_index", "state", "delta21_14_confirmed", "meta_tested_source", "meta_date")] == [
        "", "state", "delta21_14.confirmed", "meta.tested.source", "meta.date"]
