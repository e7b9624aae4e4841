"""Series over time: versions of fetched cells, the stored history and its daily views, repaired daily values.

The stored history is split into parts, one for each level (states, districts)
and month. New documents replace only the parts in which they change a cell.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from episcope.operators.gather import gather
from episcope.operators.pivot import WIDE_METRICS, pivot_metrics
from episcope.plans.feed import CELL
from episcope.schemas import DISTRICT_SERIES
from episcope.sources.parts import PART, is_stored, read_parts, replace_parts

HISTORY_COLUMNS = [*CELL, "count"]
HISTORY = T.StructType([DISTRICT_SERIES[c] for c in HISTORY_COLUMNS])
DAY = ["state", "district", "date", "type"]
METRICS = [metric for metric, _ in WIDE_METRICS]
VIEW = T.StructType([*[DISTRICT_SERIES[c] for c in DAY], *[T.StructField(m, T.LongType()) for m in METRICS]])
DAILY = ["state", "district", "status"]


def cell_versions(cells: DataFrame) -> DataFrame:
    """Every value a cell has had, with the fetch times between which it was valid.

    Of documents fetched at the same time the one with the largest doc_id
    counts. A version starts where the value differs from the one before, so
    an unchanged refetch starts none. All steps use one partitioning by cell,
    whose rows are one per fetch.
    """
    by_cell = Window.partitionBy(*CELL)
    fetches = by_cell.orderBy("fetched_at", "doc_id", "count")
    versions = by_cell.orderBy("valid_from")
    following = F.lead(F.struct("fetched_at")).over(fetches)
    last_of_its_time = cells.withColumn("_next", following).where(
        F.col("_next").isNull() | ~F.col("_next.fetched_at").eqNullSafe(F.col("fetched_at")))
    starts = last_of_its_time.withColumn("_before", F.lag(F.struct("count")).over(fetches)).where(
        F.col("_before").isNull() | ~F.col("_before.count").eqNullSafe(F.col("count")))
    return starts.withColumnRenamed("fetched_at", "valid_from").select(
        *CELL, F.row_number().over(versions).alias("version"), "count", "valid_from",
        F.lead("valid_from").over(versions).alias("valid_to"))


def part_of() -> Column:
    """The part of a row: its level and month."""
    level = F.when(F.col("district").isNull(), F.lit("states")).otherwise(F.lit("districts"))
    return F.concat_ws("-", level, F.coalesce(F.date_format("date", "yyyy-MM"), F.lit("undated")))


def _same(keys: list[str], left: str, right: str) -> Column:
    return reduce(Column.__and__, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def _in_parts(rows: DataFrame, parts: list[str]) -> DataFrame:
    return rows.withColumn(PART, part_of()).where(F.col(PART).isin(parts))


def _names(rows: DataFrame) -> list[str]:
    """The parts that rows belong to: a few for each month."""
    return sorted(r.part for r in rows.select(part_of().alias(PART)).distinct().collect())


def merge_into_history(initial: DataFrame, fetched: DataFrame, root: str) -> list[str]:
    """Put fetched cells in place in the history under ``root``; returns the parts that changed.

    The history starts as ``initial``. Later only the months of fetched cells are
    read, and those in which each cell already has its fetched count are left
    alone. ``fetched`` holds one row per cell, with a known count. Rows of other
    months are never compared with it.
    """
    spark = initial.sparkSession
    if not is_stored(spark, root):
        parts = _names(fetched)
        marked = initial.withColumn(PART, part_of())
        refreshed = refreshed_history(marked.where(F.col(PART).isin(parts)), fetched).withColumn(PART, part_of())
        replace_parts(refreshed.unionByName(marked.where(~F.col(PART).isin(parts))), root)
        return parts
    stored = read_parts(spark, root, HISTORY, _names(fetched))
    single = stored.groupBy(*CELL).agg(F.count("*").alias("_rows"), F.max("count").alias("count")).where("_rows = 1")
    outdated = _names(fetched.alias("f").join(single.alias("s"), _same([*CELL, "count"], "f", "s"), "left_anti"))
    if outdated:
        rows = refreshed_history(read_parts(spark, root, HISTORY, outdated), _in_parts(fetched, outdated))
        replace_parts(rows.withColumn(PART, part_of()), root)
    return outdated


def stored_history(spark: SparkSession, root: str, only: list[str] | None = None) -> DataFrame:
    return read_parts(spark, root, HISTORY, only)


def daily_views(history: DataFrame) -> DataFrame:
    """The six metrics of every day of states (without a district) and districts."""
    return pivot_metrics(history, DAY).select(*DAY, *METRICS)


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Days of the ``new`` daily view that the ``old`` one lacks or has with other figures, with both figures."""
    before = old.select(*DAY, *[F.col(m).alias(f"old_{m}") for m in METRICS], F.lit(True).alias("_known"))
    joined = new.alias("n").join(before.alias("o"), _same(DAY, "n", "o"), "left")
    same = reduce(Column.__and__, [F.col(m) == F.col(f"old_{m}") for m in METRICS])
    return joined.where(F.col("_known").isNull() | ~same).select("n.*", *[f"old_{m}" for m in METRICS])


def only_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Rows that belong to one of the ``days``."""
    return rows.alias("r").join(days.alias("d"), _same(DAY, "r", "d"), "left_semi")


def other_days(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Rows that belong to none of the ``days``."""
    return rows.alias("r").join(days.alias("d"), _same(DAY, "r", "d"), "left_anti")


def merge_into_views(fetched: DataFrame, history: str, root: str) -> list[str]:
    """Bring the daily views under ``root`` up to date with fetched cells; returns the parts of these cells.

    The views start as those of the stored history under ``history``, which
    holds the fetched cells already. Later only the days of fetched cells are
    summed again, and only their months are read and rewritten.
    """
    spark, parts = fetched.sparkSession, _names(fetched)
    if not is_stored(spark, root):
        replace_parts(daily_views(stored_history(spark, history)).withColumn(PART, part_of()), root)
    elif parts:
        days = fetched.select(*DAY).distinct()
        changed = daily_views(only_days(stored_history(spark, history, parts), days))
        others = other_days(stored_views(spark, root, parts), days)
        replace_parts(others.unionByName(changed).withColumn(PART, part_of()), root)
    return parts


def stored_views(spark: SparkSession, root: str, only: list[str] | None = None) -> DataFrame:
    return read_parts(spark, root, VIEW, only)


def refreshed_history(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Stored rows, with those of fetched cells replaced by one row of the fetched count.

    ``fetched`` holds one row per cell. Other stored rows stay as they are,
    repeats included; NULL parts of a cell match each other.
    """
    kept = stored.alias("s").join(fetched.alias("f"), _same(CELL, "s", "f"), "left_anti").select(*HISTORY_COLUMNS)
    return kept.unionByName(fetched.select(*HISTORY_COLUMNS))


def current_cells(current: DataFrame, seen: DataFrame) -> DataFrame:
    """The current rows of the cells that are in ``seen``."""
    return current.alias("c").join(seen.select(*CELL).distinct().alias("s"), _same(CELL, "c", "s"), "left_semi").select(*HISTORY_COLUMNS)


def state_history(timeseries: DataFrame) -> DataFrame:
    """The state series as history rows, which have no district."""
    return timeseries.withColumn("district", F.lit(None).cast("string")).select(*HISTORY_COLUMNS)


def whole_history(timeseries: DataFrame, district_series: DataFrame) -> DataFrame:
    """State and district series in one table; state rows have no district."""
    return state_history(timeseries).unionByName(district_series.select(*HISTORY_COLUMNS))


def repaired_daily_series(district_series: DataFrame) -> DataFrame:
    """Daily district values without re-imported rows and without negative days.

    The corrected running total is the least running total of the day or any
    later one, but at least 0, so a negative correction lowers the nearest
    earlier days that have cases. The rows are partitioned by district and
    metric once; repeats, sums and windows all work within those partitions.
    """
    rows = gather(district_series.where((F.col("type") == "Delta") & F.col("count").isNotNull())
                  .select(*DAILY, "date", "count"), *DAILY).distinct()
    days = rows.groupBy(*DAILY, "date").agg(F.sum("count").alias("reported"))
    by_date = Window.partitionBy(*DAILY).orderBy("date")
    to_date = by_date.rowsBetween(Window.unboundedPreceding, 0)
    from_date = by_date.rowsBetween(0, Window.unboundedFollowing)
    return (days.withColumn("_total", F.sum("reported").over(to_date))
            .withColumn("_kept", F.greatest(F.min("_total").over(from_date), F.lit(0)))
            .select(*DAILY, "date", "reported",
                    (F.col("_kept") - F.lag("_kept", 1, 0).over(by_date)).cast("long").alias("corrected")))
