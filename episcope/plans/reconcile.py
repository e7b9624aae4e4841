"""Daily counts adjusted so that districts add up to states, and states to the nation.

The adjustment is the least one: the sum of squared changes, each divided by the
size of the reported count. On a tree this needs no solver. Going up, a unit's own
report and the sum of its parts merge into one estimate, each weighted by how
easily it gives way; going down, what a unit has to change is shared among its
parts by the same weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from episcope.operators.gather import gather
from episcope.schemas import NATION

DAY = ["date", "status"]


def _reported(series: DataFrame, keys: list[str]) -> DataFrame:
    """Daily counts of each unit; rows that are equal in all columns count once.

    The rows are partitioned by state and day, as all sums and joins of districts and states need them.
    """
    rows = series.where((F.col("type") == "Delta") & F.col("count").isNotNull())
    return gather(rows.select(*keys, *DAY, "count"), "state", *DAY).distinct().groupBy(*keys, *DAY).agg(F.sum("count").alias("reported"))


def _give(reported: str = "reported") -> Column:
    """How easily a count gives way: its size, at least 1."""
    return F.greatest(F.col(reported), F.lit(1)).cast("double")


def _estimate(units: DataFrame) -> DataFrame:
    """Merge each unit's report with the sum of its parts (``parts``, ``parts_give``); either may be missing."""
    own, both = _give(), F.col("reported").isNotNull() & F.col("parts").isNotNull()
    give = own * F.col("parts_give") / (own + F.col("parts_give"))
    return units.withColumns({
        "best": F.when(both, (F.col("reported") * F.col("parts_give") + F.col("parts") * own) / (own + F.col("parts_give")))
        .otherwise(F.coalesce("reported", "parts").cast("double")),
        "give": F.when(both, give).otherwise(F.when(F.col("reported").isNotNull(), own).otherwise(F.col("parts_give")))})


def _sums(units: DataFrame, keys: list[str], best: Column, give: Column) -> DataFrame:
    return units.groupBy(*keys).agg(F.sum(best).cast("double").alias("parts"), F.sum(give).alias("parts_give"))


def reconciled_counts(timeseries: DataFrame, district_series: DataFrame) -> DataFrame:
    """Reported and adjusted daily counts of the nation, states and districts that add up at every level.

    A state without a count of its own takes the sum of its districts, and the
    nation that of its states; their ``reported`` is NULL. A state without
    districts that day is only adjusted to the nation.
    """
    upper = _reported(timeseries, ["state"])
    districts = _reported(district_series.where(F.col("state") != NATION), ["state", "district"])
    states = _estimate(upper.where(F.col("state") != NATION).join(
        _sums(districts, ["state", *DAY], F.col("reported"), _give()), ["state", *DAY], "full"))
    nation = _estimate(upper.where(F.col("state") == NATION).drop("state").join(
        _sums(states, DAY, F.col("best"), F.col("give")), DAY, "full"))

    # What each level has to change, for every unit of give of its parts.
    nation = nation.withColumn("share", (F.col("best") - F.col("parts")) / F.col("parts_give"))
    states = states.join(nation.select(*DAY, "share"), DAY).withColumn("adjusted", F.col("best") + F.col("give") * F.col("share"))
    shares = states.select("state", *DAY, ((F.col("adjusted") - F.col("parts")) / F.col("parts_give")).alias("share"))
    districts = districts.join(shares, ["state", *DAY]).withColumn("adjusted", F.col("reported") + _give() * F.col("share"))
    no_district = F.lit(None).cast("string").alias("district")
    columns = [*DAY, "reported", "adjusted"]
    return (nation.select(F.lit(NATION).alias("state"), no_district, *DAY, "reported", F.col("best").alias("adjusted"))
            .unionByName(states.select("state", no_district, *columns))
            .unionByName(districts.select("state", "district", *columns)))
