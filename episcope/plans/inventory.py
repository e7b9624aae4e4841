"""Which fields the fetched documents hold, of which type, and when they were seen."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys below these elements, and at the top, are names or days and not fields.
NAMED = ("districts", "dates")
KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number", type(None): "null"}


def _no_number(text: str):
    raise ValueError(f"{text} is not JSON")


def fields_of(body: str) -> set[tuple[str, str]]:
    """Path and kind of every value below the top object; nothing for text that isn't JSON."""
    try:
        top = json.loads(body, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return set()
    found, waiting = set(), [("", top)]
    while waiting:
        path, value = waiting.pop()
        if path:
            found.add((path, KINDS[type(value)]))
        if isinstance(value, dict):
            named = not path or path.rpartition("/")[2] in NAMED
            inner = [("*" if named else key, v) for key, v in value.items()]
        else:
            inner = [("[]", v) for v in value] if isinstance(value, list) else []
        waiting += [(f"{path}/{key}" if path else key, v) for key, v in inner]
    return found


def feed_field_inventory(raw: DataFrame) -> DataFrame:
    """One row for each endpoint, path and kind of value, with its documents and when they were fetched.

    Each document gives every field once, whatever its number of districts and days.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(endpoint, path, kind, at) for endpoint, at, body in zip(batch["endpoint"], batch["fetched_at"], batch["body"])
                    for path, kind in fields_of(body)]
            yield pd.DataFrame(rows, columns=["endpoint", "path", "kind", "fetched_at"])

    found = raw.where("http_status = 200 AND body IS NOT NULL").select("endpoint", "fetched_at", "body").mapInPandas(
        read, "endpoint string, path string, kind string, fetched_at timestamp")
    return found.groupBy("endpoint", "path", "kind").agg(
        F.count("*").alias("documents"), F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))
