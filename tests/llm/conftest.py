import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import settings
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, generate_edge_case_rows, table


@pytest.fixture(autouse=True)
def few_partitions(request):
    if "spark" not in request.fixturenames:
        yield
        return
    with settings(
        request.getfixturevalue("spark"), {"spark.sql.shuffle.partitions": "3"}
    ):
        yield


@pytest.fixture
def docs(spark):
    """Provide the edge-case corpus, with extra columns that collide with operator column names."""
    return table(spark, generate_edge_case_rows()).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.fixture
def no_docs(spark):
    return table(spark, [])


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder of tokenizer files")
    return os.environ["TOKENIZER_DIR"]
