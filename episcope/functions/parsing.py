"""Parsing of raw text values from exports and feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = r"^-?[0-9]+$"
_DECIMAL_WHOLE = r"^-?[0-9]+(\.0+)?$"


def clean_text(value: Column) -> Column:
    """Trim surrounding white space; an empty result becomes NULL."""
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    return F.when(trimmed == F.lit(""), F.lit(None)).otherwise(trimmed)


def parse_whole_number(value: Column) -> Column:
    """Trimmed text of optional minus and digits as a long, else NULL."""
    v = clean_text(value)
    return F.when(v.rlike(_WHOLE), v.try_cast("long"))


def parse_feed_count(value: Column) -> Column:
    """A feed leaf as a long: a JSON number or a number written as a string.

    JSON null gives NULL. Leaves are read as text, so both 12 and "12" arrive
    as the characters 12; a whole number written with a zero fraction counts.
    """
    v = clean_text(value)
    return F.when(v.rlike(_DECIMAL_WHOLE), F.regexp_replace(v, r"\.0+$", "").try_cast("long"))
