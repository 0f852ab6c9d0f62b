"""Helpers to key documents, persist per-document results, and join those back to the documents.

Operators work on narrow tables keyed by `DOC_KEY`, which keeps text out of most shuffles.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.runtime import new_scratch_path, session_defaults, get_checkpoint_root
from termloom.storage import Folder

DOC_KEY = ["doc", "variant"]
DOC_KEY_SCHEMA = "doc long, variant long"

_MAX_ID = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, aliased to `content`."""
    return text_or_empty().cast("binary").alias("content")


def key() -> list[Column]:
    """Return the `DOC_KEY` columns, which are non-null, sort by id, and differ if the texts do."""
    doc_id = F.col("doc_id").cast("long")
    return [
        F.coalesce(doc_id, F.lit(_MAX_ID)).alias("doc"),
        F.xxhash64(doc_id.isNull(), text_or_empty()).alias("variant"),
    ]


def wrap_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `DOC_KEY` and `extra_cols`, nesting input columns in `row` to avoid name clashes."""
    return docs.select(*key(), *extra_cols, F.struct("*").alias("row"))


def unwrap_rows(
    rows: DataFrame, outputs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Restore the columns nested by `wrap_rows`, replacing or appending `outputs` by name."""
    remaining_outputs = dict(outputs or {})
    restored_cols = [
        remaining_outputs.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *restored_cols,
        *[column.alias(name) for name, column in remaining_outputs.items()],
    )


def hash_join_on_doc_key(
    texts: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Shuffle hash join on `DOC_KEY`, building on the smaller `results` to avoid sorting texts."""
    return texts.join(results.hint("shuffle_hash"), DOC_KEY, how)


def temp_workspace(spark: SparkSession) -> AbstractContextManager[Folder]:
    """Create a shared temporary folder for tables that are only needed within the `with` block."""
    return Folder(spark, get_checkpoint_root(spark)).staging()


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete each write's shuffle files as soon as it completes, within the `with` block."""
    return session_defaults(spark, {_SHUFFLE_CLEANUP_CONF: "true"})


def save(
    rows: DataFrame, work: Folder | None = None, name: str | None = None
) -> DataFrame:
    """Materialize `rows` as a shared table that survives executor loss, under `work` if given."""
    spark = rows.sparkSession
    path = (
        work / (name or uuid.uuid4().hex) if work else new_scratch_path(spark, "corpus")
    )
    with eager_shuffle_cleanup(spark):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
