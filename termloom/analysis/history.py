"""Version history of each label's terms, with validity intervals (SCD Type 2)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.operators.grouping import sorted_set
from termloom.operators.ordering import assign_range_blocks
from termloom.runtime import materialize

_LABEL_KEY = ["subject_label", "source_name", "subject_category"]
_ORDER_COLUMNS = ["submitted_at", "record_id"]


def build_label_versions(resolved: DataFrame) -> DataFrame:
    """Return one row per run of consecutive records that map a source's label to the same terms.

    The input can be heavily skewed towards one label, so records are range-partitioned into blocks.
    Changes are detected within each block, then runs that span block boundaries are merged.
    """
    records = resolved.groupBy("record_id", "submitted_at", *_LABEL_KEY).agg(
        sorted_set("object_id").alias("object_ids")
    )
    block_window = Window.partitionBy(*_LABEL_KEY, "block").orderBy(*_ORDER_COLUMNS)
    # Only change points and the first and last record of each block are needed.
    # `changed` is null for the first record of a block.
    boundary_records = materialize(
        assign_range_blocks(records, [*_LABEL_KEY, *_ORDER_COLUMNS])
        .withColumns(
            {
                "rank": F.row_number().over(block_window).cast("long"),
                "changed": F.col("object_ids")
                != F.lag("object_ids").over(block_window),
                "is_last": F.lead("record_id").over(block_window).isNull(),
            }
        )
        .where("changed IS NOT FALSE OR is_last")
    )
    version_start = _version_start_struct(
        F.col("records_before") + F.col("rank"), F.col("submitted_at")
    )
    versions = (
        boundary_records.join(
            _compute_block_context(boundary_records), [*_LABEL_KEY, "block"]
        )
        .where(F.coalesce("changed", "opens_version"))
        .withColumn("start", version_start)
        .withColumn("end", F.coalesce(F.lead("start").over(block_window), "next_start"))
    )
    return versions.select(
        "source_name",
        "subject_label",
        "subject_category",
        (F.col("versions_before") + F.row_number().over(block_window)).alias(
            "version_no"
        ),
        "object_ids",
        F.col("start.at").alias("valid_from"),
        F.col("end.at").alias("valid_to"),
        (F.col("end.record_no") - F.col("start.record_no")).alias("n_records"),
    )


def _version_start_struct(record_no: Column, timestamp: Column) -> Column:
    return F.struct(record_no.alias("record_no"), timestamp.alias("at"))


def _compute_block_context(boundary_records: DataFrame) -> DataFrame:
    """Compute the cross-block context for each label and block.

    Returns whether the block's first record starts a new version, the record and version counts of
    preceding blocks, and the start of the first version in a following block. If there is no such
    version, the start is a sentinel one position past the last record.
    """
    blocks = boundary_records.groupBy(*_LABEL_KEY, "block").agg(
        F.max("rank").alias("n_records"),
        F.count_if("changed").alias("n_changes"),
        F.min_by("object_ids", "rank").alias("first_terms"),
        F.max_by("object_ids", "rank").alias("last_terms"),
        F.min(F.struct("rank", "submitted_at")).alias("first_record"),
        F.min(F.when(F.col("changed"), F.struct("rank", "submitted_at"))).alias(
            "first_change"
        ),
    )
    label_window = Window.partitionBy(*_LABEL_KEY)
    preceding_window = label_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following_window = label_window.orderBy(F.desc("block")).rowsBetween(
        Window.unboundedPreceding, -1
    )

    starts_version = ~F.col("first_terms").eqNullSafe(
        F.lag("last_terms").over(label_window.orderBy("block"))
    )
    blocks = blocks.withColumns(
        {
            "opens_version": starts_version,
            "records_before": F.coalesce(
                F.sum("n_records").over(preceding_window), F.lit(0)
            ),
        }
    )
    start_record = F.when(F.col("opens_version"), F.col("first_record")).otherwise(
        F.col("first_change")
    )
    first_start = F.when(
        start_record.isNotNull(),
        _version_start_struct(
            F.col("records_before") + start_record["rank"], start_record.submitted_at
        ),
    )
    end_sentinel = _version_start_struct(
        F.sum("n_records").over(label_window) + 1, F.lit(None).cast("timestamp")
    )
    n_versions = F.col("n_changes") + F.col("opens_version").cast("long")
    return blocks.select(
        *_LABEL_KEY,
        "block",
        "opens_version",
        "records_before",
        F.coalesce(F.sum(n_versions).over(preceding_window), F.lit(0)).alias(
            "versions_before"
        ),
        F.coalesce(F.min(first_start).over(following_window), end_sentinel).alias(
            "next_start"
        ),
    )
