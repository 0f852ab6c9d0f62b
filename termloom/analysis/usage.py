"""Curation activity and usage statistics for mappings and terms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.curies import extract_prefix
from termloom.functions.dates import is_iso_day
from termloom.functions.text import has_text, empty_to_null, trim
from termloom.operators.ordering import top_k_per_group
from termloom.runtime import materialize
from termloom.standard import STANDARD_KEY


def compute_prefix_totals(mappings: DataFrame) -> DataFrame:
    """Count mappings, labels and terms per source and prefix, with subtotals and a grand total.

    A cube with two distinct counts would shuffle each mapping twelve times. Instead, each label
    and term is shuffled once to collect its (source, prefix) groups, then counted at each grain.
    """
    groups_by_value = (
        mappings.withColumn("prefix", extract_prefix("object_id"))
        .selectExpr(
            "source_name",
            "prefix",
            "stack(2, subject_label, true, object_id, false) AS (value, is_label)",
        )
        .groupBy("value", "is_label")
        .agg(F.collect_set(F.struct("source_name", "prefix")).alias("places"))
    )
    grains = """array(
        struct('source_prefix' AS grain, place.source_name, place.prefix),
        struct('source' AS grain, place.source_name, '' AS prefix),
        struct('prefix' AS grain, '' AS source_name, place.prefix),
        struct('total' AS grain, '' AS source_name, '' AS prefix))"""
    value_counts = groups_by_value.selectExpr(
        "places",
        "0L AS n_mappings",
        "bigint(is_label) AS n_labels",
        "bigint(NOT is_label) AS n_terms",
    )
    mapping_counts = (
        mappings.groupBy("source_name", extract_prefix("object_id").alias("prefix"))
        .count()
        .selectExpr("array(struct(source_name, prefix))", "count", "0L", "0L")
    )
    return (
        value_counts.union(mapping_counts)
        .selectExpr(
            "*",
            f"inline(array_distinct(flatten(transform(places, place -> {grains}))))",
        )
        .groupBy("grain", "source_name", "prefix")
        .agg(
            *[F.sum(name).alias(name) for name in ("n_mappings", "n_labels", "n_terms")]
        )
    )


def compute_monthly_growth(mappings: DataFrame) -> DataFrame:
    """Count new mappings, cumulative mappings and newly used terms per source and month."""
    month = F.col("mapping_month")
    # Both windows have one row per month in each partition, regardless of the number of mappings.
    first_month = F.min(month).over(Window.partitionBy("object_id", "source_name"))
    cumulative_window = Window.partitionBy("source_name").orderBy(month)
    return (
        mappings.where(is_iso_day(F.col("mapping_date")))
        .groupBy(
            "source_name",
            "object_id",
            F.substring("mapping_date", 1, 7).alias("mapping_month"),
        )
        .count()
        .withColumn("is_first", month == first_month)
        .groupBy("source_name", "mapping_month")
        .agg(
            F.sum("count").alias("new_mappings"),
            F.count_if("is_first").alias("new_terms"),
        )
        .withColumn("total_mappings", F.sum("new_mappings").over(cumulative_window))
        .select("source_name", month, "new_mappings", "total_mappings", "new_terms")
    )


def summarize_mapping_evidence(resolved: DataFrame) -> DataFrame:
    """Count distinct records, studies, samples and URIs per mapping, with their time range.

    Distinct counts also partition by the counted value, so a hot mapping key does not cause skew.
    """
    is_sample = (F.col("study") != "") & (F.col("bioentity") != "")
    return resolved.groupBy(*STANDARD_KEY).agg(
        F.countDistinct("record_id").alias("n_records"),
        F.countDistinct(empty_to_null("study")).alias("n_studies"),
        F.countDistinct(F.when(is_sample, F.struct("study", "bioentity"))).alias(
            "n_samples"
        ),
        F.countDistinct("uri").alias("n_uris"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
    )


def summarize_curator_activity(resolved: DataFrame) -> DataFrame:
    """Count each curator's records, sources, decisions and confirmed decisions.

    A decision is a distinct (label, term) pair. It is confirmed if another curator also made it.
    """
    curator_records = materialize(
        resolved.withColumn("curator", F.explode(F.split("author_label", ";")))
        .where(has_text("curator"))
        .select(
            trim("curator").alias("curator"),
            "record_id",
            "source_name",
            "subject_label",
            "object_id",
        )
    )
    record_counts = (
        curator_records.groupBy("curator", "source_name")
        .agg(F.countDistinct("record_id").alias("n_records"))
        .groupBy("curator")
        .agg(F.sum("n_records").alias("n_records"), F.count("*").alias("n_sources"))
    )
    decisions = curator_records.select(
        "subject_label", "object_id", "curator"
    ).distinct()
    # Count unshared decisions and subtract, to avoid a skewed join back on widely shared ones.
    unshared_counts = (
        decisions.groupBy("subject_label", "object_id")
        .agg(F.count("*").alias("n_curators"), F.min("curator").alias("curator"))
        .where("n_curators = 1")
        .groupBy("curator")
        .agg(F.count("*").alias("n_unshared"))
    )
    return (
        record_counts.join(
            decisions.groupBy("curator").agg(F.count("*").alias("n_decisions")),
            "curator",
        )
        .join(unshared_counts, "curator", "left")
        .withColumn(
            "n_confirmed", F.col("n_decisions") - F.coalesce("n_unshared", F.lit(0))
        )
        .drop("n_unshared")
    )


def get_top_terms(resolved: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` terms per lower-cased category, by study count and then record count."""
    # Each record belongs to one study, so per-study distinct counts can safely be summed.
    term_counts = (
        resolved.groupBy(
            F.lower("subject_category").alias("category"),
            "object_id",
            "source_name",
            "study",
        )
        .agg(F.countDistinct("record_id").alias("n_records"))
        .groupBy("category", "object_id")
        .agg(
            F.count(empty_to_null("study")).alias("n_studies"),
            F.sum("n_records").alias("n_records"),
        )
    )
    order_by = [F.desc("n_studies"), F.desc("n_records"), "object_id"]
    return top_k_per_group(term_counts, ["category"], order_by, k, "place").select(
        "category", "place", "object_id", "n_studies", "n_records"
    )
