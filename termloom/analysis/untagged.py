"""Apply the published mappings to values that no curator has tagged yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.analysis.labels import get_label_term_sources, with_normalized_label
from termloom.functions.text import (
    decode_entities,
    has_text,
    normalize_label,
    empty_to_null,
    tokens,
    trim,
)
from termloom.operators.clean import explode_tags_outer
from termloom.operators.edit_distance import nearest_within_two_edits
from termloom.operators.grouping import most_supported, sorted_set
from termloom.operators.joins import LookupTable, lookup_join
from termloom.operators.ordering import top_k_per_group
from termloom.operators.phrases import find_phrases
from termloom.operators.resolve import PrefixRegistry
from termloom.runtime import materialize, ensure_min_partitions


def _normalize_raw_label(value: Column) -> Column:
    """Decode and normalize a raw value for comparison with published labels."""
    return normalize_label(decode_entities(value))


def get_untagged_records(annotations: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the deduplicated untagged records that have a non-empty label.

    The output columns are `record_id`, `source_name`, any `extra_columns` and `label`.
    """
    untagged = annotations.where(~has_text("semantic_tag") & has_text("property_value"))
    records = untagged.select(
        "record_id", "source_name", "property_value", *extra_columns
    ).distinct()
    labelled = records.withColumn(
        "label", _normalize_raw_label(F.col("property_value"))
    )
    return materialize(labelled.drop("property_value")).where(F.col("label") != "")


def filter_unmapped(df: DataFrame, published: DataFrame) -> DataFrame:
    """Keep the rows whose `label` no source has published.

    Assumes `df` has few rows per label, as the join does not handle skew.
    """
    return df.join(
        with_normalized_label(published).select("label").distinct(),
        "label",
        "left_anti",
    )


def propose_tags(annotations: DataFrame, published: DataFrame) -> DataFrame:
    """Propose a term for each untagged record by looking up its label.

    Prefers a term from the record's own source, falling back to the one most sources publish.
    """
    candidates = (
        get_label_term_sources(published)
        .withColumn("source_name", F.explode("sources"))
        .groupBy("label", "source_name")
        .agg(
            F.min(F.struct((-F.size("sources")).alias("rank"), "object_id")).alias(
                "best"
            )
        )
        .groupBy("label")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("source_name", "best.object_id"))
            ).alias("by_source"),
            F.min("best")["object_id"].alias("overall"),
        )
    )
    own_source_term = F.try_element_at("by_source", "source_name")
    matched_in = (
        F.when(own_source_term.isNotNull(), "own_source")
        .when(F.isnotnull("overall"), "other_source")
        .otherwise("none")
    )
    return lookup_join(
        get_untagged_records(annotations), candidates, ["label"], "left"
    ).select(
        "record_id",
        "source_name",
        "label",
        F.coalesce(own_source_term, "overall").alias("object_id"),
        matched_in.alias("matched_in"),
    )


def find_fuzzy_matches(annotations: DataFrame, published: DataFrame) -> DataFrame:
    """Match unmapped labels to the nearest published label within two edits, and to its term."""
    published_labels = materialize(
        get_label_term_sources(published)
        .groupBy("label")
        .agg(most_supported("object_id", F.size("sources")).alias("object_id"))
    )
    query_labels = (
        get_untagged_records(annotations)
        .groupBy("label")
        .agg(F.count("*").alias("n_records"))
    )
    query_labels = materialize(
        query_labels.join(published_labels, "label", "left_anti")
    )

    def select_texts(labels: DataFrame) -> DataFrame:
        return ensure_min_partitions(labels.select(F.col("label").alias("text")))

    matches = materialize(
        nearest_within_two_edits(
            select_texts(query_labels), select_texts(published_labels)
        )
        .toDF("label", "matched_label", "distance")
        .join(query_labels, "label")
    )
    term_lookup = LookupTable(
        published_labels.withColumnRenamed("label", "matched_label")
    )
    return term_lookup.join(matches, ["matched_label"]).select(
        "label", "matched_label", "distance", "object_id", "n_records"
    )


def find_contained_labels(annotations: DataFrame, published: DataFrame) -> DataFrame:
    """Find the published labels that occur as token sequences in each untagged record's value."""
    phrase = F.array_join(tokens(F.lower("subject_label")), " ").alias("phrase")
    phrase_terms = materialize(published.select(phrase, "object_id").distinct()).where(
        "phrase != ''"
    )
    phrases = LookupTable.of(phrase_terms.select("phrase").distinct())
    # Deduplicate values so each is searched once, however many records share it.
    records = get_untagged_records(annotations).withColumn(
        "text_id", F.unhex(F.sha1("label"))
    )
    distinct_values = records.select("text_id", "label").distinct()
    tokenized = materialize(
        distinct_values.select("text_id", tokens("label").alias("tokens"))
    )
    matches = LookupTable.of(find_phrases(tokenized, phrases))
    terms_by_phrase = (
        lookup_join(
            phrase_terms,
            matches.rows.select("phrase").distinct(),
            ["phrase"],
            "left_semi",
        )
        .groupBy("phrase")
        .agg(sorted_set("object_id").alias("object_ids"))
    )
    record_matches = matches.join(records.select("text_id", "record_id"), ["text_id"])
    return lookup_join(record_matches, terms_by_phrase, ["phrase"]).select(
        "record_id", "phrase", "first_token", "occurrences", "object_ids"
    )


def rank_unmapped_labels(
    annotations: DataFrame, published: DataFrame, k: int = 50
) -> DataFrame:
    """Return the top `k` unmapped labels per source, by study count and then record count."""
    records = get_untagged_records(annotations, "study", "submitted_at")
    label_stats = records.groupBy("source_name", "label").agg(
        F.countDistinct(empty_to_null(trim("study"))).alias("n_studies"),
        F.count("*").alias("n_records"),
        F.min("submitted_at").alias("first_submitted"),
    )
    order_by = [F.desc("n_studies"), F.desc("n_records"), "label"]
    return top_k_per_group(
        filter_unmapped(label_stats, published),
        ["source_name"],
        order_by,
        k,
        "priority",
    ).select(
        "source_name", "priority", "label", "n_studies", "n_records", "first_submitted"
    )


def coverage(
    annotations: DataFrame, registry: PrefixRegistry, published: DataFrame
) -> DataFrame:
    """Count each study's records that are resolved, untagged, unresolved or taggable by lookup."""
    is_untagged = ~has_text("semantic_tag")
    rows = annotations.where(has_text("study") & has_text("property_value")).select(
        "record_id",
        "source_name",
        trim("study").alias("study"),
        F.when(is_untagged, F.col("property_value")).alias("untagged_value"),
        "semantic_tag",
    )
    value_counts = (
        registry.resolve(explode_tags_outer(rows))
        .groupBy("record_id", "source_name", "study", "untagged_value")
        .agg(F.bool_or(F.isnotnull("prefix")).alias("is_resolved"))
        .groupBy("source_name", "study", "untagged_value")
        .agg(F.count("*").alias("n"), F.count_if("is_resolved").alias("n_resolved"))
        .withColumn("label", _normalize_raw_label(F.col("untagged_value")))
    )
    published_labels = (
        with_normalized_label(published)
        .select("label", F.lit(True).alias("is_known"))
        .distinct()
    )
    return (
        lookup_join(materialize(value_counts), published_labels, ["label"], "left")
        .groupBy("source_name", "study")
        .agg(
            F.sum("n").alias("n_records"),
            F.sum("n_resolved").alias("n_resolved"),
            F.expr("sum(if(untagged_value IS NULL, 0, n))").alias("n_untagged"),
            F.expr("sum(if(untagged_value IS NULL, n - n_resolved, 0))").alias(
                "n_unresolved"
            ),
            F.expr("sum(if(is_known, n, 0))").alias("n_fillable"),
            (F.sum("n_resolved") / F.sum("n")).alias("coverage"),
        )
    )
