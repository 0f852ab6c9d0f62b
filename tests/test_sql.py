"""Compare Spark jobs with their DuckDB reference queries on the sample tables."""

from importlib.resources import files

import duckdb
import pytest

from termloom.plans import all_jobs, sql
from termloom.sources.schemas import SCHEMAS
from tests.helpers import assert_same_rows, get_sample_data_path

JOBS = all_jobs()


@pytest.mark.parametrize(
    "name", [name for name in JOBS if (files(sql) / f"{name}.sql").is_file()]
)
def test_job_matches_duckdb_query(spark, name):
    data_dir = get_sample_data_path("sf0.001")
    conn = duckdb.connect()
    for table in SCHEMAS:
        conn.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = conn.sql(sql.statement(name))
    actual = JOBS[name](spark, data_dir)
    assert actual.columns == list(expected.columns)
    assert_same_rows(actual, expected.fetchall())
