"""District case curves cut into phases of steady growth or decline."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WEEKS = 4
# What another phase costs, in squared deviations of the logarithm of weekly cases.
PHASE_COST = 1.0
TOLERANCE = 1e-9
PHASES = "array<struct<phase: int, first: int, last: int, confirmed: long, weekly_factor: double>>"


def line_fits(y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared deviations from the best line, and its slope, for each run of values from ``i`` up to ``j``."""
    weeks = np.arange(len(y), dtype=float)
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (np.ones(len(y)), weeks, y, weeks * weeks, weeks * y, y * y)]
    n, x, v, xx, xv, vv = (s[None, :] - s[:, None] for s in sums)
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = xx - x * x / n
        slope = (xv - x * v / n) / spread
        left = vv - v * v / n - slope * (xv - x * v / n)
    return np.maximum(left, 0.0), slope


def cut_into_phases(counts: np.ndarray) -> list[tuple[int, int, int, int, float]]:
    """The phases of weekly counts that leave the least squared deviations plus ``PHASE_COST`` for each phase.

    Equal sums are settled by fewer phases, then by the longer first phase, and so
    on. Works from the end: the best cut from a week on is one phase and the best
    cut of what follows it.
    """
    size = len(counts)
    if size < MIN_WEEKS:
        return []
    deviations, slopes = line_fits(np.log1p(np.maximum(counts, 0)))
    cost, phases, end = np.full(size + 1, np.inf), np.zeros(size + 1, dtype=int), np.zeros(size + 1, dtype=int)
    cost[size] = 0.0
    for start in range(size - MIN_WEEKS, -1, -1):
        ends = np.arange(start + MIN_WEEKS, size + 1)
        totals = deviations[start, ends] + PHASE_COST + cost[ends]
        best = ends[totals <= totals.min() + TOLERANCE]
        best = best[phases[best] == phases[best].min()]
        end[start] = best[-1]
        cost[start], phases[start] = totals[best[-1] - ends[0]], phases[best[-1]] + 1
    out, start = [], 0
    while start < size:
        stop = end[start]
        out.append((len(out) + 1, start, int(stop) - 1, int(counts[start:stop].sum()), float(np.exp(slopes[start, stop]))))
        start = stop
    return out


def district_growth_phases(daily: DataFrame) -> DataFrame:
    """Phases of each district's weekly new cases, from its wide daily view.

    Only weeks that lie wholly between a district's first and last day count; a
    day without a row has no cases. The curve of one district, a value a week, is
    cut inside one task.
    """
    week = F.trunc("date", "week")
    weekly = daily.where("type = 'Delta'").groupBy("state", "district", week.alias("week")).agg(
        F.sum("confirmed").alias("confirmed"), F.min("date").alias("first"), F.max("date").alias("last"))
    curves = weekly.groupBy("state", "district").agg(
        F.trunc(F.date_add(F.min("first"), 6), "week").alias("first_week"),
        F.date_sub(F.trunc(F.date_add(F.max("last"), 1), "week"), 7).alias("last_week"),
        F.map_from_entries(F.collect_list(F.struct("week", "confirmed"))).alias("by_week"))
    weeks = F.sequence("first_week", "last_week", F.expr("INTERVAL 7 DAYS"))
    counts = F.transform(weeks, lambda w: F.coalesce(F.try_element_at("by_week", w), F.lit(0)))

    @F.pandas_udf(PHASES)
    def phases(curve: pd.Series) -> pd.Series:
        return curve.map(cut_into_phases)

    found = (curves.where("first_week <= last_week").select("state", "district", "first_week", counts.alias("counts"))
             .select("state", "district", "first_week", F.explode(phases("counts")).alias("p")))

    def monday(number: str):
        return F.date_add("first_week", F.col(number) * 7)

    return found.select("state", "district", "p.phase", monday("p.first").alias("first_week"), monday("p.last").alias("last_week"),
                        "p.confirmed", "p.weekly_factor")
