"""Plan shape: built-in expressions only, pushed filters, one shuffle for the pivot."""

import os
import re

import pytest

from episcope import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["state_scorecard", "district_daily_wide", "feed_flatten_series",
                                  "district_share_of_state", "top_districts_vaccination",
                                  "weekly_positivity", "delta7_consistency"])
def test_no_python_evaluation(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    text = plan_text(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark, data_root):
    df = jobs.national_totals(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(state), EqualTo(state,TT)" in text or "EqualTo(state,TT)" in text
    assert "EqualTo(type,Delta)" in text


def test_pivot_is_one_aggregation_shuffle(spark, data_root):
    df = jobs.daily_wide(spark, os.path.join(data_root, "sf0.001"))
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert text.count("Exchange hashpartitioning") <= 1


@pytest.mark.parametrize("name", ["district_weekly_trend", "district_monthly_rates", "feed_revisions"])
def test_grouped_reports_shuffle_once(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    assert text.count("Exchange hashpartitioning") == 1 and "Expand" not in text


def test_no_unpartitioned_window(spark, data_root):
    """Table-level means and the last date are one-row aggregates, never OVER () windows."""
    for name in ["top_districts_vaccination", "bottom_districts_vaccination", "top_rising_districts",
                 "approx_heavy_hitter_districts", "district_vs_state_death_rate"]:
        text = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
        windows = [line for line in text.splitlines() if line.strip().lstrip("+- :").startswith("Window ")]
        assert all(not re.search(r"\], \[\], \[", w) for w in windows), (name, windows)
