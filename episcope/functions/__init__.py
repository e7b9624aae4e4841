"""Column expressions: calendar parts, rates and percents, bands, value parsing.

Every function maps Columns to a Column built from Spark's own functions, so
the expressions stay inside whole-stage code generation.
"""

from episcope.functions.calendar import month_name, week_of_month, week_start, add_calendar
from episcope.functions.rates import (
    active_cases, per_capita_ratio, percent_rate, whole_percent,
)
from episcope.functions.bands import TESTING_BANDS, testing_band
from episcope.functions.parsing import clean_text, parse_whole_number, parse_feed_count

__all__ = [
    "month_name", "week_of_month", "week_start", "add_calendar",
    "active_cases", "per_capita_ratio", "percent_rate", "whole_percent",
    "TESTING_BANDS", "testing_band",
    "clean_text", "parse_whole_number", "parse_feed_count",
]
