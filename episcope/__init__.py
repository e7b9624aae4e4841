"""episcope: epidemic surveillance analytics on Spark.

Ingests nested JSON feeds and CSV snapshots of test, case, recovery, death and
vaccine-dose counts, reshapes them into daily series and latest snapshots, and
produces state, district and national reports. Every job is a composition of
DataFrame transformations, so the same code runs on one machine or a cluster.
"""

__all__ = ["session", "schemas", "jobs"]
