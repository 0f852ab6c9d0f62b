"""Spark session helpers for shared scratch storage, checkpointing and small lookup tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.storage import Folder

# Defaults for the session settings that tune query plans. None of them affects results.
TUNING_DEFAULTS = {
    "termloom.broadcastBytes": 64 * 1024 * 1024,
    "termloom.rowsPerTask": 1_000_000,
}

_scratch_folders: ContextVar[list[str]] = ContextVar("scratch_folders")


def get_tuning_value(spark: SparkSession, name: str) -> int:
    """Return the session's value for a tuning setting, falling back to `TUNING_DEFAULTS`."""
    return int(spark.conf.get(name, str(TUNING_DEFAULTS[name])))


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the `settings` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_root(spark: SparkSession) -> str:
    """The work folder that every executor can reach: `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="termloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every `new_scratch_path` directory and checkpoint created in the block.

    Output that must outlive the block has to be written to a path chosen before entering it.
    """
    token = _scratch_folders.set(scratch_paths := [])
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for path in scratch_paths:
            Folder(spark, path).discard()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    path = f"{get_checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    _scratch_folders.get([]).append(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared directory so that it survives executor loss."""
    get_checkpoint_root(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (scratch_paths := _scratch_folders.get(None)) is not None:
        scratch_paths.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def store(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet to a new directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Like `materialize`, but use Parquet: much smaller for text, and supports column pruning."""
    path = new_scratch_path(df.sparkSession, "columns")
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver; raise ValueError if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit} {description}")
    return rows


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows, using Arrow so that scans need no Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, struct_type), struct_type)


def parameter_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """A `local_table` to join with, broadcast if it fits `termloom.broadcastBytes`."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = _to_arrow_table(rows, struct_type)
    df = spark.createDataFrame(arrow_table, struct_type)
    return (
        F.broadcast(df)
        if arrow_table.nbytes <= get_tuning_value(spark, "termloom.broadcastBytes")
        else df
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a materialized DataFrame across all cores if it would use at most half of them."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize `df` with a unique `id` column that can be shuffled instead of long strings."""
    return ensure_min_partitions(
        materialize(df.withColumn("id", F.monotonically_increasing_id()))
    )
