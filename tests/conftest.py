import shutil

import pytest
from pyspark.sql import SparkSession

from tests.brute_force.data import ReferenceData
from tests.helpers import LARGE_INPUT_CONF, settings, write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.local.dir", str(tmp_path_factory.mktemp("shuffles")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Provide the edge-case tables, both in memory and on disk at `odd.folder`."""
    return ReferenceData(
        write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())
    )


@pytest.fixture
def growing(odd, tmp_path):
    """Copy the edge-case tables, replacing the annotations table with an empty directory."""
    tables_dir = tmp_path / "tables"
    shutil.copytree(
        odd.folder, tables_dir, ignore=shutil.ignore_patterns("annotations.parquet")
    )
    (tables_dir / "annotations.parquet").mkdir()
    return tables_dir


@pytest.fixture
def as_if_huge(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture(params=["small", "huge"])
def either_scale(request, spark):
    """Run a test with both the small-input and large-input query plans."""
    with settings(spark, LARGE_INPUT_CONF if request.param == "huge" else {}):
        yield
