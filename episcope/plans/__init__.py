"""The reports: DataFrame-to-DataFrame functions over the loaded tables.

Modules group the reports by the table they start from: the state series,
the district snapshot, the district series, the fetched feed, data quality,
approximate summaries and fitted models. Reference SQL that states what a
report returns sits beside the code as ``<report>.sql``.
"""

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of report ``name`` (DuckDB dialect), if it has one."""
    f = resources.files(__package__).joinpath(f"{name}.sql")
    return f.read_text() if f.is_file() else None


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
