"""Reports over long series move each row once, place by place, and compare only what can match."""

import re
from datetime import date, datetime

from pyspark.sql import functions as F

from episcope import jobs
from episcope.operators.latest import rows_on_latest_date, table_rows_on_latest_date
from episcope.plans import district_series, history, quality, reconcile
from episcope.plans.feed_tables import CURRENT
from episcope.schemas import DISTRICT_SERIES, TIMESERIES

DAYS = [date(2021, 9, 30), date(2021, 10, 1)]


def series(spark, extra=()):
    rows = [("AA", f"d{i}", day, "Delta", "Confirmed", i) for i in range(40) for day in DAYS]
    return spark.createDataFrame([*rows, *extra], DISTRICT_SERIES)


def plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def shuffled_by(df, capsys):
    found = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan(df, capsys))
    return {re.sub(r"#\d+", "", keys) for keys in found}


def test_repeated_rows_are_found_within_their_district(spark, capsys):
    twice = ("AA", "d1", DAYS[0], "Delta", "Tested", None)
    report = district_series.duplicate_rows_report(series(spark, [twice, twice]))
    assert [tuple(r) for r in report.collect()] == [(*twice, 2)]
    assert shuffled_by(report, capsys) == {"state, district"}


def test_latest_rows_are_neither_sorted_nor_ranked(spark, capsys):
    odd = [(None, "x", DAYS[0], "Total", "Tested", 1), (None, "x", DAYS[1], "Total", "Tested", 2),
           ("AA", None, None, "Total", "Tested", 3), ("AA", "d1", None, "Total", "Tested", 4)]
    rows = series(spark, odd + odd[1:2])
    latest = table_rows_on_latest_date(rows, ["state", "district"])
    expected = rows_on_latest_date(rows, ["state", "district"])
    assert sorted(map(str, latest.collect())) == sorted(map(str, expected.collect()))
    steps = plan(district_series.district_latest_snapshot(rows), capsys)
    assert "Window" not in steps and "Sort" not in steps


def test_snapshots_are_compared_without_sorting_the_series(spark, capsys):
    rows = series(spark, [("AA", "d1", DAYS[1], "Total", "Confirmed", 7)])
    names = ["total_tested", "total_confirmed", "total_recovered", "total_deceased", "total_vaccinated1", "total_vaccinated2"]
    districts = spark.createDataFrame([("AA", "d1")], "state string, district string").withColumns(
        {name: F.lit(9).cast("long") for name in names})
    compared = district_series.district_snapshot_vs_series(districts, district_series.district_latest_snapshot(rows))
    assert compared.count() > 0
    assert "Window" not in plan(compared, capsys)


def test_copies_are_counted_within_their_place(spark, capsys):
    again = ("AA", "d1", DAYS[0], "Delta", "Confirmed", 1)
    checks = quality.series_checks(series(spark, [again]), "district_series")
    assert {r.check: r.value for r in checks.collect()}["repeated_rows"] == 1
    assert shuffled_by(checks, capsys) == {"state, district"}
    states = spark.createDataFrame([("AA", DAYS[0], "Delta", "Confirmed", 1)] * 3, TIMESERIES)
    checks = quality.series_checks(states, "timeseries")
    assert {r.check: r.value for r in checks.collect()}["repeated_rows"] == 2
    assert shuffled_by(checks, capsys) == {"state, date"}


def test_repaired_series_stay_spread_over_all_partitions(spark):
    repaired = history.repaired_daily_series(series(spark))
    assert repaired.count() == 80
    assert repaired.select(F.spark_partition_id()).distinct().count() > 1


def test_districts_are_adjusted_where_their_state_and_day_are(spark, capsys):
    states = spark.createDataFrame([("AA", DAYS[0], "Delta", "Confirmed", 800)], TIMESERIES)
    counts = reconcile.reconciled_counts(states, series(spark))
    adjusted = counts.where(F.col("district").isNotNull() & (F.col("date") == DAYS[0])).agg(F.sum("adjusted")).first()[0]
    nation = counts.where((F.col("state") == "TT") & (F.col("date") == DAYS[0])).first().adjusted
    assert abs(adjusted - nation) < 1e-6
    assert not any("district" in keys for keys in shuffled_by(counts, capsys))


def test_loads_write_each_type_without_sorting(spark, monkeypatch):
    partitioned = []
    write = jobs.write_parquet

    def spy(df, path, partition_by=()):
        partitioned.extend(partition_by)
        write(df, path, partition_by)

    monkeypatch.setattr(jobs, "write_parquet", spy)
    rows = series(spark, [("AA", "d1", DAYS[0], "Total", "Tested", None), ("AA", "d1", DAYS[0], "total", "Tested", 1)])
    loaded = jobs._load(spark, "district_series_load", rows, rows.columns)
    assert partitioned == []
    assert sorted(map(str, loaded.collect())) == sorted(map(str, rows.where("type != 'total'").collect()))


def test_loads_read_the_series_once_for_its_checks_and_once_for_its_rows(spark):
    read = spark.sparkContext.accumulator(0)

    def loaded(rows):
        def counted(row):
            read.add(1)
            return row

        before = read.value
        series = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), DISTRICT_SERIES)
        table = jobs._load(spark, "district_series_load", series, series.columns)
        run = table.inputFiles()[0].split("/table/")[0]
        rejected = {(r.type, r.status): r.reason for r in spark.read.parquet(f"{run}/quarantine").collect()}
        return (read.value - before) / len(rows), sorted(map(tuple, table.collect()), key=repr), rejected

    good = [("AA", "d1", DAYS[0], kind, "Tested", n) for kind in ("Delta", "Delta7", "Total") for n in (1, 1, None, -2)]
    odd = [(None, None, None, "Total", "Other", None)]
    assert loaded(good + odd) == (2, sorted(good + odd, key=repr), {})
    bad = [("AA", "d1", DAYS[0], None, "Tested", 1), ("AA", "d1", DAYS[0], "total", None, 1), ("AA", "d1", DAYS[0], "Total", None, 1)]
    reasons = {(None, "Tested"): "unknown_type", ("total", None): "unknown_type", ("Total", None): "unknown_status"}
    assert loaded(good + bad) == (3, sorted(good, key=repr), reasons)


def test_first_merge_compares_only_the_months_of_fetched_cells(spark, tmp_path, monkeypatch):
    compared = []
    merge = history.refreshed_history

    def spy(stored, fetched):
        compared.extend(r.date for r in stored.select("date").distinct().collect())
        return merge(stored, fetched)

    monkeypatch.setattr(history, "refreshed_history", spy)
    fetched = spark.createDataFrame([("AA", "d1", DAYS[1], "Delta", "Confirmed", 99)], DISTRICT_SERIES)
    history.merge_into_history(series(spark), fetched, str(tmp_path / "h"))
    stored = history.stored_history(spark, str(tmp_path / "h"))
    assert compared == [DAYS[1]]
    assert stored.count() == 80 and stored.where("count = 99").count() == 1


def test_a_table_is_merged_on_reading_only_if_it_has_several_batches(spark, tmp_path, capsys):
    def cells(*rows):
        whole = [("AA", district, day, "Delta", "Tested", count, doc, datetime(2021, 10, 2, doc)) for district, day, count, doc in rows]
        return spark.createDataFrame(whole, CURRENT.schema)

    def current():
        return {(r.district, r.date): (r["count"], r.doc_id) for r in CURRENT.read(spark, root).collect()}

    root = str(tmp_path / "t")
    CURRENT.add(cells((None, DAYS[0], 1, 1), (None, DAYS[0], 2, 3), (None, DAYS[0], 2, 3), ("d1", None, None, 2)), root, 0)
    assert current() == {(None, DAYS[0]): (2, 3), ("d1", None): (None, 2)}
    assert CURRENT.read(spark, root).count() == 2
    assert "Exchange" not in plan(CURRENT.read(spark, root), capsys)
    CURRENT.add(cells((None, DAYS[0], 9, 2), ("d1", None, 5, 4)), root, 1)
    assert current() == {(None, DAYS[0]): (2, 3), ("d1", None): (5, 4)}
    assert CURRENT.read(spark, root).count() == 2
