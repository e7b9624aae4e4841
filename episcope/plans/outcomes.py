"""How long districts take to be vaccinated, and what moves the death rate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from episcope.schemas import NATION

TARGET_PERCENT = 70


def time_to_coverage(repaired: DataFrame, districts: DataFrame) -> DataFrame:
    """Share of districts still below 70 % first-dose coverage, by days since their first dose.

    A product-limit estimate: each day on which districts reach the target
    multiplies the share by those at risk that didn't. Districts that haven't
    reached it count as at risk until their last day. ``repaired`` is the daily
    series without negative days.
    """
    people = districts.where("meta_population > 0").select("state", "district", "meta_population").distinct()
    doses = repaired.where((F.col("status") == "Vaccinated1") & (F.col("state") != NATION)).join(people, ["state", "district"])
    so_far = Window.partitionBy("state", "district").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    covered = 100 * F.sum("corrected").over(so_far) >= TARGET_PERCENT * F.col("meta_population")
    times = (doses.withColumn("covered", covered).groupBy("state", "district").agg(
        F.min(F.when(F.col("corrected") > 0, F.col("date"))).alias("first"),
        F.min(F.when(F.col("covered"), F.col("date"))).alias("reached"), F.max("date").alias("last"))
        .where("first IS NOT NULL")
        .select("state", F.datediff(F.coalesce("reached", "last"), "first").alias("days"), F.col("reached").isNotNull().cast("long").alias("reached")))

    leaving = times.groupBy("state", "days").agg(F.count("*").alias("districts"), F.sum("reached").alias("reached"))
    leaving = leaving.unionByName(leaving.withColumn("state", F.lit(NATION)))
    start = leaving.select("state", F.lit(0).alias("days"), F.lit(0).cast("long").alias("districts"), F.lit(0).cast("long").alias("reached")).distinct()
    # One row for each number of days from here on.
    steps = leaving.unionByName(start).groupBy("state", "days").agg(F.sum("districts").alias("districts"), F.sum("reached").alias("reached"))
    by_days = Window.partitionBy("state").orderBy("days")
    at_risk = F.sum("districts").over(by_days.rowsBetween(0, Window.unboundedFollowing))
    return (steps.withColumn("at_risk", at_risk)
            .withColumn("not_reached", F.product(1 - F.col("reached") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, 0)))
            .where("days = 0 OR reached > 0").select("state", "days", "at_risk", "reached", "not_reached"))


def death_rate_drivers(daily: DataFrame) -> DataFrame:
    """Monthly change of the death rate, split into changes within districts and cases shifting between them.

    A district's weight is its share of the place's cases. Written out, all three
    effects are sums over districts divided by the place's cases, so places need one
    aggregation and no join, and the nation adds up the sums of its states.
    """
    month = F.trunc("date", "month")
    monthly = (daily.where((F.col("type") == "Delta") & (F.col("state") != NATION)).groupBy("state", "district", month.alias("month"))
               .agg(F.sum("confirmed").alias("c"), F.sum("deceased").alias("d")))
    zero = F.lit(0).cast("long")
    now = monthly.select("state", "district", "month", F.col("c").alias("c1"), F.col("d").alias("d1"), zero.alias("c0"), zero.alias("d0"))
    before = monthly.select("state", "district", F.add_months("month", 1).alias("month"), zero.alias("c1"), zero.alias("d1"),
                            F.col("c").alias("c0"), F.col("d").alias("d0"))
    pairs = now.unionByName(before).groupBy("state", "district", "month").agg(*[F.sum(c).alias(c) for c in ("c1", "d1", "c0", "d0")])

    both = (F.col("c1") > 0) & (F.col("c0") > 0)
    r1, r0 = F.try_divide("d1", "c1") * 100, F.try_divide("d0", "c0") * 100

    def over(value: Column, districts: Column) -> Column:
        return F.coalesce(F.sum(F.when(districts, value)), F.lit(0.0))

    sums = {
        **{name: F.sum(column) for name, column in (("c1", "c1"), ("d1", "d1"), ("c0", "c0"), ("d0", "d0"))},
        "change1": over((r1 - r0) * F.col("c1"), both), "change0": over((r1 - r0) * F.col("c0"), both),
        "level1": over((r1 + r0) * F.col("c1"), both), "level0": over((r1 + r0) * F.col("c0"), both),
        "other1": over(F.col("d1") * 100.0, ~both), "other0": over(F.col("d0") * 100.0, ~both),
    }
    states = pairs.groupBy("state", "month").agg(*[value.alias(f"{name}_") for name, value in sums.items()])
    nation = states.groupBy("month").agg(*[F.sum(f"{name}_").alias(f"{name}_") for name in sums]).withColumn("state", F.lit(NATION))
    places = states.unionByName(nation).where("c1_ > 0 AND c0_ > 0")
    rate = F.col("d1_") / F.col("c1_") * 100
    return places.select(
        "state", "month", rate.alias("death_rate"), (rate - F.col("d0_") / F.col("c0_") * 100).alias("change"),
        (F.col("change1_") / F.col("c1_") / 2 + F.col("change0_") / F.col("c0_") / 2).alias("within_effect"),
        (F.col("level1_") / F.col("c1_") / 2 - F.col("level0_") / F.col("c0_") / 2).alias("shift_effect"),
        (F.col("other1_") / F.col("c1_") - F.col("other0_") / F.col("c0_")).alias("other_effect"))
