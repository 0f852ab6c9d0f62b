"""Machine learning jobs based on existing mappings."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termloom.learning import predictions, suspects, topics
from termloom.runtime import new_scratch_path, store
from termloom.tables import Tables

log = logging.getLogger(__name__)


def _write_and_score_predictions(
    predicted: DataFrame,
    score_fn: Callable[[DataFrame], DataFrame],
    out_dir: str | None,
) -> DataFrame:
    """Write predictions to `predictions/` and their score on held-out labels to `accuracy/`."""
    out_dir = out_dir or new_scratch_path(predicted.sparkSession, "model")
    stored = store(predicted, f"{out_dir}/predictions")
    accuracy = store(score_fn(stored), f"{out_dir}/accuracy").first()
    log.info("%d of %d held-out cases are right", accuracy.n_right, accuracy.n_held_out)
    return stored


def predict_label_category(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict categories from label text, to impute those missing from the sources."""
    predicted = predictions.predict_categories(Tables(spark, data_dir).published)
    return _write_and_score_predictions(
        predicted, predictions.category_accuracy, out_dir
    )


def predict_target_ontology(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the ontology that a source uses for a label and category, to route new values."""
    predicted = predictions.predict_prefixes(Tables(spark, data_dir).resolved())
    return _write_and_score_predictions(predicted, predictions.prefix_accuracy, out_dir)


def suggest_terms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Suggest up to five ranked terms for each held-out label."""
    published = Tables(spark, data_dir).published
    score = partial(predictions.suggestion_accuracy, published=published)
    return _write_and_score_predictions(
        predictions.suggest_for_held_out(published), score, out_dir
    )


def score_suspect_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank published mappings by likelihood of being curation errors, with supporting evidence."""
    return suspects.rank_suspect_mappings(Tables(spark, data_dir).published)


def cluster_backlog_topics(
    spark: SparkSession, data_dir: str, n_topics: int = 16
) -> DataFrame:
    """Cluster the untagged, unmapped values into topics that curators can review in batches."""
    tables = Tables(spark, data_dir)
    return topics.cluster_unmapped_labels(
        tables["annotations"], tables.published, n_topics
    )
