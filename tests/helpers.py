"""Test helpers for comparing results, writing small input tables and overriding Spark config."""

import math
import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout, suppress
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path
from threading import Event

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.sources.schemas import SCHEMAS

# Force small inputs through the large-input code paths: broadcasting is disabled, keys are
# salted, files are read and written in many partitions, and the session time zone is not UTC.
LARGE_INPUT_CONF = {
    "termloom.broadcastBytes": "0",
    "termloom.rowsPerTask": "9",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.files.maxPartitionBytes": "3000",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def get_sample_data_path(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def collect_with_shuffle_bytes(spark, job):
    """Collect the DataFrame returned by `job` and return its rows and the shuffle bytes written."""
    local_dir = Path(spark.conf.get("spark.local.dir"))
    done = Event()
    pattern = "blockmgr-*/*/shuffle_*.data"
    existing_files = set(local_dir.glob(pattern))

    def poll_shuffle_bytes():
        sizes, is_last_poll = {}, False
        while not is_last_poll:
            is_last_poll = done.wait(0.1)
            for path in set(local_dir.glob(pattern)) - existing_files:
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sum(sizes.values())

    no_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"
    }
    with ThreadPoolExecutor() as pool, settings(spark, no_cleanup_conf):
        bytes_future = pool.submit(poll_shuffle_bytes)
        try:
            rows = collect_rows(job())
        finally:
            done.set()
    return rows, bytes_future.result()


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, using Arrow to keep timestamps timezone-aware."""
    return list(zip(*[column.to_pylist() for column in df.toArrow().columns]))


def _canonicalize_rows(rows):
    def normalize_value(value):
        return (
            value.astimezone(UTC).isoformat() if isinstance(value, datetime) else value
        )

    def non_float_sort_key(row):
        return repr([value for value in row if not isinstance(value, float)])

    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return sorted(
        (tuple(map(normalize_value, row)) for row in rows), key=non_float_sort_key
    )


def _values_equal(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return type(a) is type(b) and a == b


def assert_same_rows(actual, expected):
    """Assert that two DataFrames or iterables of tuples are equal as multisets of rows."""
    actual = _canonicalize_rows(actual)
    expected = _canonicalize_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} against {len(expected)} rows)"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def write_tables(directory, **tables):
    """Write all input tables to `directory` from lists of dicts. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, f"{directory}/{name}.parquet", row_group_size=200)
    return str(directory)


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    output = StringIO()
    with redirect_stdout(output):
        df.explain("formatted")
    return output.getvalue()


def read_text_files(directory):
    """Return the text of all files under `directory` by relative path, including hidden files."""
    paths = (path for path in Path(directory).rglob("*") if path.is_file())
    return {
        str(path.relative_to(directory)): path.read_bytes().decode() for path in paths
    }
