"""Validate a published release and diff it against a new build."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.curies import is_builtin, is_well_formed, extract_prefix
from termloom.functions.dates import is_iso_day
from termloom.functions.shards import shard_index, shard_hash
from termloom.functions.text import null_to_empty, trim
from termloom.operators.consolidate import mapping_key_columns
from termloom.operators.grouping import (
    aggregate_by,
    count_distinct_low_cardinality,
    sorted_set,
)
from termloom.operators.joins import LookupTable, lookup_join
from termloom.runtime import materialize
from termloom.standard import JUSTIFICATION, MAPPING_COLUMNS, PREDICATE, STANDARD_KEY

SHARD_COUNTS_TO_COMPARE = (1, 7, 16, 32, 100)


def fill_missing_columns(mappings: DataFrame) -> DataFrame:
    """Fill null values and missing mapping columns with empty strings."""
    return mappings.withColumns(
        {
            name: null_to_empty(name) if name in mappings.columns else F.lit("")
            for name in MAPPING_COLUMNS
        }
    )


def _union_releases(
    old: DataFrame, new: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union both releases with an `is_new` flag, so a single aggregation can compare them."""
    old_rows = fill_missing_columns(old).select(*columns, F.lit(False).alias("is_new"))
    return old_rows.union(fill_missing_columns(new).select(*columns, F.lit(True)))


def _aggregate_per_release(
    agg_func: Callable[[Column], Column], value: Column
) -> list[Column]:
    """Aggregate `value` for each release in `_union_releases` output, as `old` and `new`."""
    conditions = {"old": ~F.col("is_new"), "new": F.col("is_new")}
    return [
        agg_func(F.when(condition, value)).alias(name)
        for name, condition in conditions.items()
    ]


def diff_mappings(published: DataFrame, new_mappings: DataFrame) -> DataFrame:
    """Return the mappings `added`, `removed` or `changed` for the sources in `new_mappings`.

    Published rows with the same key are deduplicated by earliest date, then by smallest author.
    """
    new_mappings = materialize(new_mappings)
    old_mappings = lookup_join(
        published,
        new_mappings.select("source_name").distinct(),
        ["source_name"],
        "left_semi",
    )
    combined = _union_releases(
        old_mappings, new_mappings, [*STANDARD_KEY, "mapping_date", "author_label"]
    )
    provenance = F.struct("mapping_date", "author_label")
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        aggregate_by(combined, STANDARD_KEY, *_aggregate_per_release(F.min, provenance))
        .where(~F.equal_null("old", "new"))
        .select(
            *STANDARD_KEY,
            change_type.alias("change"),
            F.col("old.author_label").alias("old_author"),
            F.col("old.mapping_date").alias("old_date"),
            F.col("new.author_label").alias("new_author"),
            F.col("new.mapping_date").alias("new_date"),
        )
    )


def diff_labels(published: DataFrame, new_mappings: DataFrame) -> DataFrame:
    """Return labels in both releases whose term set was `extended`, `reduced` or `replaced`."""
    label_key = ["source_name", "subject_label", "subject_category"]
    term_status = (
        F.when(F.min("is_new"), "added")
        .when(F.max("is_new"), "kept")
        .otherwise("removed")
    )
    terms = materialize(
        _union_releases(published, new_mappings, STANDARD_KEY)
        .groupBy(*STANDARD_KEY)
        .agg(term_status.alias("side"))
    )
    # More than one term status means the label is in both releases, with different terms.
    changed_labels = (
        terms.groupBy(label_key)
        .agg(count_distinct_low_cardinality("side").alias("n_sides"))
        .where("n_sides > 1")
    )
    change_type = (
        F.when(F.size("terms_removed") == 0, "extended")
        .when(F.size("terms_added") == 0, "reduced")
        .otherwise("replaced")
    )
    term_aggs = {
        f"terms_{status}": sorted_set(
            F.when(F.col("side") == status, F.col("object_id"))
        )
        for status in ("added", "removed", "kept")
    }
    changed_label_terms = lookup_join(terms, changed_labels, label_key, "left_semi")
    label_diffs = aggregate_by(
        changed_label_terms,
        label_key,
        *[agg.alias(name) for name, agg in term_aggs.items()],
    )
    return label_diffs.select(*label_key, change_type.alias("kind"), *term_aggs)


def diff_files(published: DataFrame, new_mappings: DataFrame) -> DataFrame:
    """Classify each file as `created`, `kept`, `unchanged` or `changed` by writing `new_mappings`.

    Files are compared as multisets of rows, so headers and row order are ignored.
    """
    row_delta = F.col("after") - F.col("before")
    file_counts = (
        _union_releases(published, new_mappings, ["set_path", *MAPPING_COLUMNS])
        .groupBy("set_path", *MAPPING_COLUMNS)
        .agg(
            F.count_if(~F.col("is_new")).alias("before"),
            F.count_if("is_new").alias("after"),
        )
        .groupBy("set_path")
        .agg(
            F.sum("before").alias("before"),
            F.sum("after").alias("after"),
            F.sum(F.greatest(row_delta, F.lit(0))).alias("added"),
            F.sum(F.greatest(-row_delta, F.lit(0))).alias("removed"),
        )
    )
    is_kept = F.col("after") == 0
    action = (
        F.when(is_kept, "kept")
        .when(F.col("before") == 0, "created")
        .when(F.col("added") + F.col("removed") == 0, "unchanged")
        .otherwise("changed")
    )
    return file_counts.select(
        "set_path",
        action.alias("action"),
        F.col("before").alias("rows_before"),
        F.when(is_kept, F.col("before")).otherwise(F.col("after")).alias("rows_after"),
        F.col("added").alias("rows_added"),
        F.when(is_kept, 0).otherwise(F.col("removed")).alias("rows_removed"),
    )


def violations(published: DataFrame, files: DataFrame) -> DataFrame:
    """Count the published rows that violate each format rule, per file, label and object ID."""
    label = F.col("subject_label")
    date = F.col("mapping_date")
    n_rows = F.col("n_rows")
    rows = fill_missing_columns(published)
    row_rules = {
        "wrong_predicate": F.col("predicate_id") != PREDICATE,
        "wrong_justification": F.col("mapping_justification") != JUSTIFICATION,
        "bad_date": (date != "") & ~is_iso_day(date),
    }
    # Pre-aggregate to one row per key and file to bound the size of each window partition.
    per_file = rows.groupBy(*mapping_key_columns(rows), "set_path").agg(
        F.count("*").alias("n_rows"),
        *[F.count_if(rule).alias(name) for name, rule in row_rules.items()],
    )
    per_file = per_file.withColumn(
        "key_rows", F.sum(n_rows).over(Window.partitionBy(mapping_key_columns(rows)))
    )

    prefix = extract_prefix("object_id")
    is_declared = F.array_contains("declared", prefix).eqNullSafe(True) | is_builtin(
        prefix
    )
    key_rules = {
        "empty_label": label == "",
        "padded_label": label != trim(label),
        "bad_curie": ~is_well_formed("object_id"),
        "undeclared_prefix": is_well_formed("object_id") & ~is_declared,
        "repeated_key": F.col("key_rows") > 1,
    }
    declared_prefixes = LookupTable(
        files.select("set_path", F.col("curie_map.prefix").alias("declared"))
    )
    id_columns = ["set_path", "subject_label", "object_id"]
    return (
        declared_prefixes.join(per_file, ["set_path"], "left")
        .withColumns({name: F.when(rule, n_rows) for name, rule in key_rules.items()})
        .unpivot(id_columns, [*row_rules, *key_rules], "rule_name", "n_rows")
        .where(n_rows > 0)
        .groupBy(*id_columns, "rule_name")
        .agg(F.sum(n_rows).alias("n_rows"))
    )


def _line_bytes(mappings: DataFrame) -> Column:
    """Return a row's size in bytes before quoting, including a tab or line feed per cell."""
    columns = [name for name in MAPPING_COLUMNS if name in mappings.columns]
    return sum(map(F.octet_length, columns), F.lit(len(columns)))


def estimate_shard_sizes(
    mappings: DataFrame, shard_counts: Sequence[int] = SHARD_COUNTS_TO_COMPARE
) -> DataFrame:
    """Estimate the number and sizes of each source's files for each shard count."""
    return (
        mappings.select(
            "source_name",
            shard_hash("subject_label", "object_id").alias("hashed"),
            _line_bytes(mappings).alias("n_bytes"),
        )
        .withColumn("shard_count", F.explode(F.lit(list(shard_counts))))
        .groupBy("source_name", "shard_count", shard_index("hashed", "shard_count"))
        .agg(F.count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes"))
        .groupBy("source_name", "shard_count")
        .agg(
            F.count("*").alias("n_files"),
            F.min("n_rows").alias("min_rows"),
            F.max("n_rows").alias("max_rows"),
            F.max("n_bytes").alias("max_bytes"),
            F.sum("n_bytes").alias("total_bytes"),
        )
    )
