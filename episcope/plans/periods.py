"""How heavy district days were in any range of months, answered from stored daily summaries.

A summary of a day holds the number of districts, a sketch of their case counts
and one of the districts with cases. Summaries of any days can be merged, so a
range costs as much as its months, however many districts report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.schemas import NATION

# Ranks of a merged sketch are off by 0.13 % of the values in 99 of 100 cases, distinct counts by 1.6 % as a rule.
RANK_SIZE, DISTINCT_BITS = 4096, 12
QUANTILES = {"median_confirmed": 0.5, "p90_confirmed": 0.9, "p99_confirmed": 0.99}


def daily_summaries(daily: DataFrame) -> DataFrame:
    """One summary per state and day of the wide daily view of districts; the nation is left out."""
    affected = F.when(F.col("confirmed") > 0, F.to_json(F.struct("state", "district")))
    return (daily.where((F.col("type") == "Delta") & (F.col("state") != NATION)).groupBy("state", "date").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_bigint("confirmed", RANK_SIZE).alias("counts"),
        F.hll_sketch_agg(affected, DISTINCT_BITS).alias("affected")))


def _merged(summaries: DataFrame, *keys: str | Column) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("counts", RANK_SIZE).alias("counts"), F.hll_union_agg("affected").alias("affected"))


def case_load_of_ranges(summaries: DataFrame) -> DataFrame:
    """District days, quantiles of their cases and districts with cases, for every range of months of a state.

    The nation stands for all states together. From each first month on, the
    summaries of the months are merged one after the other, and each step is a range.
    """
    months = _merged(summaries, "state", F.trunc("date", "month").alias("month"))
    nation = _merged(months, "month").withColumn("state", F.lit(NATION))
    month = F.struct("month", "n", "counts", "affected")
    calendar = months.unionByName(nation).groupBy("state").agg(F.array_sort(F.collect_list(month)).alias("months"))
    starts = calendar.select("state", F.explode(F.sequence(F.lit(1), F.size("months"))).alias("at"), "months").select(
        "state", F.slice("months", F.col("at"), F.size("months")).alias("months")).repartition("state", F.size("months"))

    quantiles = [F.kll_sketch_get_quantile_bigint("s.counts", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    answer = F.struct(F.col("s.month").alias("last_month"), F.col("s.n").alias("n"), *quantiles,
                      F.hll_sketch_estimate("s.affected").alias("districts"))
    return _ranges(starts, answer)


def _ranges(starts: DataFrame, answer: Column) -> DataFrame:
    def add(done: Column, m: Column) -> Column:
        last = F.element_at(done, -1)
        return F.concat(done, F.array(F.struct(
            m["month"].alias("month"), (last["n"] + m["n"]).alias("n"), F.kll_sketch_merge_bigint(last["counts"], m["counts"]).alias("counts"),
            F.hll_union(last["affected"], m["affected"]).alias("affected"))))

    merged = F.aggregate(F.slice("months", 2, F.size("months")), F.slice("months", 1, 1), add)
    return (starts.select("state", F.col("months")[0]["month"].alias("first_month"), F.explode(merged).alias("s"))
            .select("state", "first_month", answer.alias("a")).select("state", "first_month", "a.*"))
