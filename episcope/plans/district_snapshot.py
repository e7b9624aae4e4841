"""Reports over the district snapshot: bands, per-head fractions, rates, rankings.

The snapshot has one row per district (exact repeats occur and count where a
report says so). Aggregates by band or state are grouped aggregations with
map-side partial sums; state means are joined back from a per-state table
instead of a window, and ranks within a state use the range-partitioned rank
so that a state holding most districts is still ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from episcope.functions import (active_cases, per_capita_ratio, percent_rate, testing_band,
                                whole_percent)
from episcope.operators.attach import attach_group_aggregate, attach_one_row
from episcope.operators.ranking import rank_within_groups, top_n_per_group
from episcope.schemas import DISTRICT_COUNTS

DISTRICT_COLUMNS = ["state", "district", *DISTRICT_COUNTS]
PROFILE_COLUMNS = ["testing_ratio_category", "testing_ratio", "death_ratio",
                   "vaccinated1_ratio", "vaccinated2_ratio"]
TOP_K = 5


def district_profile(districts: DataFrame) -> DataFrame:
    """Every district row with its testing band and four per-head fractions."""
    ratio = per_capita_ratio("total_tested", "meta_population")
    return districts.select(
        *DISTRICT_COLUMNS,
        testing_band(ratio).alias("testing_ratio_category"),
        ratio.alias("testing_ratio"),
        per_capita_ratio("total_deceased", "meta_population").alias("death_ratio"),
        per_capita_ratio("total_vaccinated1", "meta_population").alias("vaccinated1_ratio"),
        per_capita_ratio("total_vaccinated2", "meta_population").alias("vaccinated2_ratio"),
    )


def with_rates(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "death_rate": percent_rate("total_deceased", "total_confirmed"),
        "recovery_rate": percent_rate("total_recovered", "total_confirmed"),
    })


def _weekly_dose_percents(df: DataFrame, v1="delta7_vaccinated1", v2="delta7_vaccinated2",
                          pop="meta_population") -> DataFrame:
    return df.withColumns({
        "first_vaccine_percent": whole_percent(v1, pop),
        "second_vaccine_percent": whole_percent(v2, pop),
    })


def _tie_break() -> list:
    return [F.col("state").asc(), F.col("district").asc()]


def deaths_by_testing_band(districts: DataFrame) -> DataFrame:
    """Deaths per band and those deaths as a percent of the band's population."""
    banded = district_profile(districts).where(F.col("testing_ratio_category").isNotNull())
    return (banded.groupBy("testing_ratio_category")
            .agg(F.sum("total_deceased").alias("total_death"),
                 F.sum("meta_population").alias("_pop"))
            .select("testing_ratio_category", "total_death",
                    percent_rate("total_death", "_pop").alias("death_ratio"))
            .orderBy(F.col("total_death").asc_nulls_first(), "testing_ratio_category"))


def districts_by_testing(districts: DataFrame) -> DataFrame:
    """Every district profile, highest tests per head first."""
    return district_profile(districts).orderBy(
        F.col("testing_ratio").desc_nulls_last(), *_tie_break())


def top_districts_death_rate(districts: DataFrame, k: int = TOP_K) -> DataFrame:
    return (with_rates(districts.select(*DISTRICT_COLUMNS))
            .orderBy(F.col("death_rate").desc_nulls_last(), *_tie_break())
            .limit(k))


def top_districts_testing(districts: DataFrame, k: int = TOP_K) -> DataFrame:
    return (with_rates(district_profile(districts))
            .orderBy(F.col("testing_ratio").desc_nulls_last(), *_tie_break())
            .limit(k))


def top_districts_case_rate(districts: DataFrame, k: int = TOP_K) -> DataFrame:
    return (districts.select(*DISTRICT_COLUMNS)
            .withColumn("case_rate", percent_rate("total_confirmed", "meta_population"))
            .orderBy(F.col("case_rate").desc_nulls_last(), *_tie_break())
            .limit(k))


def top_districts_recovery(districts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Best recovery rates among districts whose death rate is known."""
    return (with_rates(districts.select(*DISTRICT_COLUMNS))
            .where(F.col("death_rate").isNotNull())
            .orderBy(F.col("recovery_rate").desc_nulls_last(), *_tie_break())
            .limit(k))


def top_states_vaccination(districts: DataFrame, k: int = TOP_K) -> DataFrame:
    """States with the highest weekly second-dose percent, summed over districts."""
    sums = districts.groupBy("state").agg(
        F.sum("delta7_vaccinated1").alias("v1"), F.sum("delta7_vaccinated2").alias("v2"),
        F.sum("meta_population").alias("pop"), F.sum("total_confirmed").alias("confirmed"),
        F.sum("total_deceased").alias("deceased"))
    return (sums.select(
                "state",
                whole_percent("v1", "pop").alias("first_vaccine_percent"),
                whole_percent("v2", "pop").alias("second_vaccine_percent"),
                percent_rate("deceased", "confirmed").alias("death_rate"))
            .orderBy(F.col("second_vaccine_percent").desc_nulls_last(), F.col("state").asc())
            .limit(k))


def _vaccination_ranked(districts: DataFrame, descending: bool, k: int) -> DataFrame:
    kept = (_weekly_dose_percents(
                districts.select("state", "district", "delta7_vaccinated1",
                                 "delta7_vaccinated2", "meta_population"))
            .where(F.col("first_vaccine_percent").isNotNull()))
    first = F.col("first_vaccine_percent")
    top = kept.orderBy(first.desc() if descending else first.asc(), *_tie_break()).limit(k)
    means = kept.agg(F.avg("first_vaccine_percent").alias("avg_first_vaccine_rate"),
                     F.avg("second_vaccine_percent").alias("avg_second_vaccine_rate"))
    joined = attach_one_row(top, means)
    return joined.orderBy(first.desc() if descending else first.asc(), *_tie_break())


def top_districts_vaccination(districts: DataFrame, k: int = TOP_K) -> DataFrame:
    return _vaccination_ranked(districts, True, k)


def bottom_districts_vaccination(districts: DataFrame, k: int = TOP_K) -> DataFrame:
    return _vaccination_ranked(districts, False, k)


def district_vs_state_death_rate(districts: DataFrame) -> DataFrame:
    """Every district with a known death rate beside its state's mean death rate."""
    kept = (districts.select("state", "district", "total_deceased",
                             percent_rate("total_deceased", "total_confirmed").alias("death_rate"))
            .where(F.col("death_rate").isNotNull()))
    return (attach_group_aggregate(kept, ["state"], [F.avg("death_rate").alias("avg_death_rate")])
            .orderBy(F.col("death_rate").desc(), *_tie_break()))


def district_vs_state_case_rate(districts: DataFrame, k: int = TOP_K) -> DataFrame:
    """The top case rates beside the mean case rate of the district's own state."""
    kept = (districts.where(F.col("total_confirmed").isNotNull() & F.col("meta_population").isNotNull())
            .select("state", "district", "total_confirmed", "meta_population",
                    percent_rate("total_confirmed", "meta_population").alias("case_rate")))
    means = kept.groupBy("state").agg(F.avg("case_rate").alias("avg_case_rate"))
    order = [F.col("case_rate").desc_nulls_last(), *_tie_break()]
    top = kept.orderBy(*order).limit(k)
    return top.join(means, "state", "left").select(
        "state", "district", "total_confirmed", "meta_population", "case_rate",
        "avg_case_rate").orderBy(*order)


def national_vaccination(districts: DataFrame) -> DataFrame:
    """National weekly dose percents from summed district doses; exactly one row."""
    sums = districts.agg(F.sum("meta_population").alias("pop"),
                         F.sum("delta7_vaccinated1").alias("v1"),
                         F.sum("delta7_vaccinated2").alias("v2"))
    return sums.select(percent_rate("v1", "pop").alias("first_vaccine_percent"),
                       percent_rate("v2", "pop").alias("second_vaccine_percent"))


def _band_sums(districts: DataFrame) -> DataFrame:
    banded = district_profile(districts).where(F.col("testing_ratio_category").isNotNull())
    return banded.groupBy(F.col("testing_ratio_category").alias("category")).agg(
        F.sum("total_tested").alias("tested"), F.sum("total_confirmed").alias("confirmed"),
        F.sum("total_deceased").alias("deceased"), F.sum("total_recovered").alias("recovered"),
        F.sum("delta7_vaccinated1").alias("vaccinated1"),
        F.sum("delta7_vaccinated2").alias("vaccinated2"),
        F.sum("meta_population").alias("population"))


def testing_band_summary(districts: DataFrame) -> DataFrame:
    """Per band: summed counts, weekly doses, population and five rates."""
    return (_band_sums(districts)
            .withColumns({
                "death_rate": percent_rate("deceased", "confirmed"),
                "recovery_rate": percent_rate("recovered", "confirmed"),
                "first_vaccine_percent": whole_percent("vaccinated1", "population"),
                "second_vaccine_percent": whole_percent("vaccinated2", "population"),
                "case_rate": percent_rate("confirmed", "population"),
            })
            .orderBy(F.col("first_vaccine_percent").desc_nulls_last(), "category"))


def testing_band_death_rate(districts: DataFrame) -> DataFrame:
    """Per band: deaths and deaths as a percent of confirmed cases."""
    return _band_sums(districts).select(
        "category", "deceased", percent_rate("deceased", "confirmed").alias("death_rate"))


def distinct_districts(districts: DataFrame) -> DataFrame:
    """The snapshot with exact repeats counted once."""
    return districts.select(*DISTRICT_COLUMNS).dropDuplicates()


def district_share_of_state(districts: DataFrame) -> DataFrame:
    """Each district's share of its state's confirmed cases, ranked within the state."""
    d = distinct_districts(districts).select("state", "district", "total_confirmed")
    with_state = attach_group_aggregate(
        d, ["state"], [F.sum("total_confirmed").alias("state_confirmed")])
    shares = with_state.withColumn("share", percent_rate("total_confirmed", "state_confirmed"))
    ranked = rank_within_groups(
        shares, ["state"], [F.col("share").desc_nulls_last(), F.col("district").asc()])
    return ranked.select("state", "district", "total_confirmed", "state_confirmed", "share", "rank")


def district_case_rate_percentile(districts: DataFrame) -> DataFrame:
    """Rank and percentile of each district's case rate within its state."""
    d = (distinct_districts(districts)
         .select("state", "district",
                 percent_rate("total_confirmed", "meta_population").alias("case_rate"))
         .where(F.col("case_rate").isNotNull()))
    ranked = rank_within_groups(d, ["state"], [F.col("case_rate").asc()], size_col="_n")
    return ranked.select(
        "state", "district", "case_rate", "rank",
        F.when(F.col("_n") == 1, F.lit(0.0))
         .otherwise((F.col("rank") - 1) / (F.col("_n") - 1)).alias("percentile"))


def district_active_cases(districts: DataFrame) -> DataFrame:
    """Active cases of each district, per 100,000 people and as a share of its state.

    Active cases are confirmed minus recovered and deceased (negative after
    corrections); districts missing any of the three are left out. The
    state's active cases are a grouped aggregate joined back, and the rank
    within the state (most active first) uses the balanced ranking, so a
    state holding most districts is ranked by many tasks.
    """
    d = (distinct_districts(districts)
         .select("state", "district", "meta_population",
                 active_cases("total_confirmed", "total_recovered", "total_deceased").alias("active"))
         .where(F.col("active").isNotNull()))
    with_state = attach_group_aggregate(d, ["state"], [F.sum("active").alias("_state_active")])
    ranked = rank_within_groups(with_state, ["state"], [F.col("active").desc(), F.col("district").asc()],
                                size_col="_n")
    return ranked.select(
        "state", "district", F.col("meta_population").alias("population"),
        F.col("active").cast("long").alias("active"),
        F.when(F.col("meta_population") > 0,
               per_capita_ratio("active", "meta_population") * F.lit(100000.0)).alias("active_per_100k"),
        percent_rate("active", "_state_active").alias("state_share"),
        "rank")


def testing_bands_by_state(districts: DataFrame) -> DataFrame:
    """Districts and population per state and testing band, no band included."""
    d = distinct_districts(districts)
    ratio = per_capita_ratio("total_tested", "meta_population")
    return (d.groupBy("state", testing_band(ratio).alias("band"))
            .agg(F.count(F.lit(1)).alias("districts"),
                 F.sum("meta_population").alias("population")))



def district_vaccination_gap(districts: DataFrame, k: int = 3) -> DataFrame:
    """Per state, the k districts whose first-dose coverage trails the state's the most.

    Coverage is cumulative first doses per 100 people. The state's coverage is
    taken over the same districts (distinct rows with a positive population
    and a dose count), as a grouped aggregate joined back to its districts;
    only districts below it are listed. The per-state top k is a window group
    limit, so a state with most of the districts never moves whole.
    """
    d = (distinct_districts(districts)
         .where((F.col("meta_population") > 0) & F.col("total_vaccinated1").isNotNull())
         .select("state", "district", "meta_population", "total_vaccinated1"))
    with_state = attach_group_aggregate(
        d, ["state"], [F.sum("total_vaccinated1").alias("_state_doses"),
                       F.sum("meta_population").alias("_state_population")])
    scored = (with_state
              .withColumns({
                  "district_coverage": percent_rate("total_vaccinated1", "meta_population"),
                  "state_coverage": percent_rate("_state_doses", "_state_population")})
              .withColumn("gap", F.col("state_coverage") - F.col("district_coverage"))
              .where(F.col("gap") > 0))
    top = top_n_per_group(scored, ["state"], [F.col("gap").desc(), F.col("district").asc()], k)
    return top.select("state", F.col("rank").cast("int").alias("rank"), "district",
                      F.col("meta_population").alias("population"),
                      F.col("total_vaccinated1").alias("vaccinated1"),
                      "district_coverage", "state_coverage", "gap")
