"""Each report equals its reference SQL run by DuckDB over the same tables."""

import os

import pytest

from episcope import jobs
from episcope.plans import reference_sql, reference_sql_names
from support import duckdb_rows, same_rows, spark_rows

NAMES = reference_sql_names()
SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    job = getattr(jobs, name)
    cols_s, rows_s = spark_rows(job(spark, data_dir))
    cols_d, rows_d = duckdb_rows(reference_sql(name), data_dir)
    assert cols_s == cols_d
    problem = same_rows(rows_s, rows_d)
    assert problem is None, problem
