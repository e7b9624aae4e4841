"""Snapshot CSV ingest and cleaning, validated loads and the dashboard export."""

import datetime as dt
import os

from episcope import jobs, schemas
from episcope.plans import quality
from episcope.sources.snapshot import clean_snapshot, read_snapshot_csv
from episcope.sources.tables import read_table

HEADER = ",state," + ",".join(c.replace("_", ".", 1) if c.startswith(("delta", "total", "meta")) else c
                              for c in schemas.SNAPSHOT_COLUMNS[2:])


def _line(values):
    return ",".join(values)


def test_snapshot_csv_round_trip_and_quarantine(spark, scratch):
    blank = [""] * (len(schemas.SNAPSHOT_COLUMNS) - 2)
    good = list(blank)
    idx = {c: i for i, c in enumerate(schemas.SNAPSHOT_COLUMNS[2:])}
    good[idx["total_confirmed"]] = " 1234 "
    good[idx["meta_date"]] = "31-10-2021"
    good[idx["meta_last_updated"]] = "2021-11-01T21:43:30+05:30"
    good[idx["meta_tested_source"]] = "https://h.example/r?id=1&d=31%2F10"
    bad = list(blank)
    bad[idx["total_confirmed"]] = "\"1,234\""
    bad[idx["meta_date"]] = "2021-10-31"
    # Invented snapshot export with CRLF line ends, dotted headers and an unnamed index column.
    # The last record, cut short on purpose, has too few fields.
    text = "\r\n".join([HEADER, _line(["0", "AA"] + good), _line(["1", " TT "] + bad), "2,ZZ,7"]) + "\r\n"
    path = os.path.join(scratch, "state_data.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    records, misshapen = read_snapshot_csv(spark, path)
    typed, quarantine = clean_snapshot(records)
    rows = {r.state: r for r in typed.collect()}
    assert set(rows) == {"AA", "TT"}
    aa = rows["AA"]
    assert aa.total_confirmed == 1234 and aa.meta_date == dt.date(2021, 10, 31)
    assert aa.meta_last_updated == dt.datetime(2021, 11, 1, 16, 13, 30)
    assert aa.delta_tested is None and aa.meta_tested_source.endswith("%2F10")
    assert rows["TT"].total_confirmed is None and rows["TT"].meta_date is None
    assert {tuple(r) for r in quarantine.collect()} == {
        ("TT", "total_confirmed", "1,234"), ("TT", "meta_date", "2021-10-31")}
    assert [r.record.strip() for r in misshapen.collect()] == ["2,ZZ,7"]
    assert typed.columns == list(schemas.SNAPSHOT_TYPED.fieldNames())


def test_validated_load_keeps_dirty_counts(spark):
    rows = [("AA", dt.date(2021, 1, 1), "Delta", "Confirmed", None),
            ("AA", dt.date(2021, 1, 1), "Delta", "Confirmed", -3),
            ("AA", dt.date(2021, 1, 1), "delta", "Confirmed", 1),
            ("AA", dt.date(2021, 1, 1), "Total", "Confirmed ", 1)]
    accepted, rejected = quality.accepted_series(spark.createDataFrame(rows, schemas.TIMESERIES))
    assert accepted.count() == 2
    assert {r.reason for r in rejected.collect()} == {"unknown_type", "unknown_status"}


def test_timeseries_load_is_partitioned_by_type(spark, data_root):
    df = jobs.timeseries_load(spark, os.path.join(data_root, "sf0.001"))
    files = df.inputFiles()
    assert files and all("/type=" in f for f in files)


def test_dashboard_export_writes_every_analysis_with_header(spark, data_root, scratch):
    from episcope.plans.export import ANALYSIS_ORDER, export_dashboard
    out = os.path.join(scratch, "dash")
    tables = [read_table(spark, os.path.join(data_root, "odd"), t) for t in ("timeseries", "districts", "population")]
    report = {r.analysis: r.row_count for r in export_dashboard(*tables, out).collect()}
    assert list(report) == list(ANALYSIS_ORDER)
    for name in ANALYSIS_ORDER:
        parts = sorted(p for p in os.listdir(os.path.join(out, name)) if p.endswith(".csv"))
        assert parts, name
        with open(os.path.join(out, name, parts[0]), encoding="utf-8") as f:
            assert f.readline().strip().split(",")[0] in {
                "testing_ratio_category", "year", "state_code", "state", "category", "first_vaccine_percent"}
    assert report["national_vaccination"] == 1


def test_export_of_empty_analysis_has_header(spark, scratch):
    from episcope.sources.sinks import write_csv_report
    empty = spark.createDataFrame([], "state string, tested long")
    path = os.path.join(scratch, "empty")
    write_csv_report(empty, path)
    parts = [p for p in os.listdir(path) if p.endswith(".csv")]
    with open(os.path.join(path, parts[0]), encoding="utf-8") as f:
        assert f.read().strip() == "state,tested"
