"""Parquet outputs of jobs. Existing folders are never overwritten."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from termloom.functions.text import null_to_empty
from termloom.runtime import collect_bounded
from termloom.settings import MAX_SOURCES

log = logging.getLogger(__name__)


def write_by_source(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as Parquet partitioned by source, and return it read back from `path`.

    Rows are not repartitioned first, so a skewed source is still written by all tasks.
    """
    df.write.partitionBy("source_name").parquet(path)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.withColumn("source_name", null_to_empty("source_name")).select(
        df.columns
    )


def log_unresolved(report_df: DataFrame) -> None:
    """Log a warning for each source in a build's `unresolved_report`."""
    for row in sorted(collect_bounded(report_df, MAX_SOURCES, "sources")):
        log.warning(
            "%s: %d rows skipped for unresolved URIs such as %s",
            row.source_name,
            row.skipped_rows,
            row.examples,
        )
