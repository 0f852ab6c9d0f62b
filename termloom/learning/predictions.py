"""Predict a label's category, ontology and terms, and evaluate on held-out labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.analysis.labels import get_label_term_pairs, with_normalized_label
from termloom.functions.curies import extract_prefix
from termloom.functions.text import normalize_label, empty_to_null, tokens
from termloom.learning.features import (
    explode_hashed_features,
    assign_fold,
    is_held_out,
    with_category_features,
    with_term_features,
)
from termloom.learning.voting import VotingClassifier
from termloom.operators.grouping import most_supported, sorted_set
from termloom.operators.joins import lookup_join
from termloom.operators.ordering import top_k_per_group
from termloom.runtime import materialize, ensure_min_partitions, with_row_ids

# Training folds used to calibrate confidence, and the number of bins for vote shares.
_CALIBRATION_FOLDS = ("3", "4", "5")
_CALIBRATION_BINS = 10

# Smoothing prior: each bin starts with this many pseudo-examples at the overall accuracy.
_PRIOR_EXAMPLES = 5


def predict_categories(published: DataFrame) -> DataFrame:
    """Return `actual_category` and `predicted_category` for held-out and uncategorized labels.

    A label's actual category is its most frequent one, after trimming and lowercasing.
    """
    labels = (
        with_normalized_label(published)
        .withColumn("category", empty_to_null(normalize_label("subject_category")))
        .groupBy("label", "category")
        .agg(F.count("category").alias("n_rows"))
        .groupBy("label")
        .agg(most_supported("category", "n_rows").alias("actual_category"))
    )
    labels = with_category_features(with_row_ids(labels), "label")
    is_training = F.isnotnull("actual_category") & ~is_held_out("label")
    model = VotingClassifier(
        labels.where(is_training).withColumn("classes", F.array("actual_category"))
    )
    predictions = model.predict(labels.where(~is_training))
    return predictions.select(
        "label", "actual_category", F.col("predicted").alias("predicted_category")
    )


def category_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy over the held-out labels that have a category."""
    categorized = predictions.where(F.isnotnull("actual_category"))
    return _compute_accuracy(
        categorized, F.col("predicted_category") == F.col("actual_category")
    )


def predict_prefixes(mappings: DataFrame) -> DataFrame:
    """Predict the prefix a source would use for each held-out label and category.

    `confidence` is the accuracy of predictions with a similar vote share, measured on calibration
    folds with a separate model trained on the remaining training labels.
    """
    group_cols = ["source_name", "subject_label", "subject_category"]
    examples = with_row_ids(
        mappings.groupBy(group_cols).agg(
            sorted_set(extract_prefix("object_id")).alias("classes")
        )
    )
    examples = materialize(_with_context_features(examples))
    training = examples.where(~is_held_out("subject_label"))
    predictions = VotingClassifier(training).predict(
        examples.where(is_held_out("subject_label"))
    )
    return predictions.select(
        *group_cols,
        F.col("classes").alias("actual_prefixes"),
        F.col("predicted").alias("predicted_prefix"),
        _calibrated_confidence(training).alias("confidence"),
    )


def _with_context_features(examples: DataFrame) -> DataFrame:
    """Add label and category features, both on their own and crossed with the source."""
    words = tokens(F.lower("subject_category"))
    full_category = F.concat(F.lit("="), F.array_join(words, " "))
    category_features = F.transform(
        F.array_append(words, full_category), lambda token: F.concat(F.lit("#"), token)
    )
    source_features = F.transform(
        "features", lambda feature: F.concat_ws("|", "source_name", feature)
    )
    return (
        with_category_features(examples, "subject_label")
        .withColumn("features", F.array_union("features", category_features))
        .withColumn("features", F.concat("features", source_features))
    )


def _calibrated_confidence(training: DataFrame) -> Column:
    is_calibration = assign_fold("subject_label").isin(*_CALIBRATION_FOLDS)
    vote_share_bin = F.floor(F.col("vote_share") * _CALIBRATION_BINS).cast("int")
    predictions = VotingClassifier(training.where(~is_calibration)).predict(
        training.where(is_calibration)
    )
    bin_counts = predictions.groupBy(vote_share_bin).agg(
        F.count_if(F.array_contains("classes", F.col("predicted"))), F.count("*")
    )
    counts_by_bin = {
        bin_id: (correct, total) for bin_id, correct, total in bin_counts.collect()
    }
    n_correct = sum(correct for correct, _ in counts_by_bin.values())
    n_total = sum(total for _, total in counts_by_bin.values())
    overall_accuracy = (n_correct + 1) / (n_total + 2)
    confidences = []
    for bin_id in range(_CALIBRATION_BINS + 1):
        correct, total = counts_by_bin.get(bin_id, (0, 0))
        confidences.append(
            (correct + _PRIOR_EXAMPLES * overall_accuracy) / (total + _PRIOR_EXAMPLES)
        )
    return F.get(F.lit(confidences), vote_share_bin)


def prefix_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy over held-out examples, counting any of the actual prefixes as correct."""
    return _compute_accuracy(
        predictions, F.array_contains("actual_prefixes", F.col("predicted_prefix"))
    )


def suggest_terms(
    training_pairs: DataFrame, labels: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` terms per distinct `label`, trained on (label, object_id) pairs.

    A term's score is the highest precision among the features it shares with the label. Because
    the score is a maximum, a label's top `k` terms are among the top `k` of its features, so the
    model can be pruned to those without changing the ranking.
    """
    counts = materialize(
        explode_hashed_features(
            with_term_features(ensure_min_partitions(training_pairs), "label"),
            "object_id",
        )
        .groupBy("feature", "object_id")
        .count()
    )
    totals = counts.groupBy("feature").agg(F.sum("count").alias("total"))
    rules = (
        top_k_per_group(counts, ["feature"], [F.desc("count"), "object_id"], k, "place")
        .join(totals, "feature")
        .selectExpr("feature", "object_id", "count / (total + 1) AS precision")
    )
    labels = with_row_ids(labels.select("label").distinct())
    scored = (
        lookup_join(
            explode_hashed_features(with_term_features(labels, "label"), "id"),
            rules,
            ["feature"],
        )
        .groupBy("id", "object_id")
        .agg(F.max("precision").alias("score"))
    )
    top_terms = top_k_per_group(
        scored, ["id"], [F.desc("score"), "object_id"], k, "place"
    )
    return top_terms.join(labels, "id").select("label", "place", "object_id")


def suggest_for_held_out(published: DataFrame) -> DataFrame:
    """Suggest terms for the held-out published labels, training on the remaining labels."""
    pairs = materialize(get_label_term_pairs(published))
    return suggest_terms(
        pairs.where(~is_held_out("label")), pairs.where(is_held_out("label"))
    )


def suggestion_accuracy(suggestions: DataFrame, published: DataFrame) -> DataFrame:
    """Compute top-k accuracy over the held-out labels that have a term seen in training."""
    pairs = with_normalized_label(published).select("label", "object_id")
    training_terms = pairs.where(~is_held_out("label")).select("object_id").distinct()
    eligible_labels = (
        lookup_join(
            pairs.where(is_held_out("label")).distinct(),
            training_terms,
            ["object_id"],
            "left_semi",
        )
        .join(suggestions, ["label", "object_id"], "left")
        .groupBy("label")
        .agg(F.min("place").alias("place"))
    )
    return _compute_accuracy(eligible_labels, F.isnotnull("place"))


def _compute_accuracy(df: DataFrame, is_correct: Column) -> DataFrame:
    """Return a single row with `n_held_out`, `n_right` and `accuracy`."""
    counts = df.select(
        F.count("*").alias("n_held_out"), F.count_if(is_correct).alias("n_right")
    )
    return counts.withColumn("accuracy", F.try_divide("n_right", "n_held_out"))
