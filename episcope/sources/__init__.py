"""Sources and sinks: Parquet tables, the snapshot CSV, the JSON feed, CSV reports."""
