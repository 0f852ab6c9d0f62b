"""Cluster unmapped values into topics so that curators can review related values together."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.analysis.labels import with_normalized_label
from termloom.analysis.untagged import filter_unmapped, get_untagged_records
from termloom.functions.curies import extract_prefix
from termloom.functions.text import empty_to_null, tokens
from termloom.learning.features import with_category_features
from termloom.learning.voting import VotingClassifier
from termloom.operators.grouping import most_supported, sorted_set
from termloom.operators.ordering import top_k_per_group
from termloom.runtime import materialize, ensure_min_partitions, with_row_ids

# Topic for values that share no word or suffix with any published label.
UNASSIGNED_TOPIC = 0

_DIMENSIONS = 128
_WORDS_PER_TOPIC = 5


def cluster_unmapped_labels(
    annotations: DataFrame, published: DataFrame, n_topics: int
) -> DataFrame:
    """Return each untagged, unmapped `label` with its `n_records` and its topic.

    A model trained on the published mappings associates words and suffixes with contexts
    (ontologies and categories). Each value is embedded as a vector of context scores, so values
    can be similar without sharing a word, and the vectors are clustered with k-means. A topic has
    a `topic_id`, its highest-scoring `topic_context` and its most representative `topic_words`.
    """
    label_counts = (
        get_untagged_records(annotations)
        .groupBy("label")
        .agg(F.count("*").alias("n_records"))
    )
    labels = with_row_ids(filter_unmapped(label_counts, published))
    scores = materialize(
        _train_context_model(published).scores(with_category_features(labels, "label"))
    )
    topics = _cluster(scores, n_topics)
    assignments = materialize(
        labels.join(topics, "id", "left").fillna(UNASSIGNED_TOPIC, ["topic_id"])
    )

    # Both summaries have one row per topic, so they are small enough to broadcast.
    return (
        assignments.join(
            F.broadcast(_top_context_per_topic(scores, assignments)), "topic_id", "left"
        )
        .join(F.broadcast(_top_words_per_topic(assignments)), "topic_id", "left")
        .select("topic_id", "topic_context", "topic_words", "label", "n_records")
    )


def _top_context_per_topic(scores: DataFrame, assignments: DataFrame) -> DataFrame:
    return (
        scores.join(assignments, "id")
        .groupBy("topic_id", "class")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("topic_id")
        .agg(most_supported("class", "votes").alias("topic_context"))
    )


def _top_words_per_topic(assignments: DataFrame) -> DataFrame:
    """Return each topic's top words, by in-topic count times the topic's share of the word."""
    words = assignments.select(
        "topic_id", F.explode(F.array_distinct(tokens("label"))).alias("word")
    )
    weight = F.pow("count", 2) / F.sum("count").over(Window.partitionBy("word"))
    weighted = words.groupBy("topic_id", "word").count().withColumn("weight", weight)
    return (
        top_k_per_group(
            weighted,
            ["topic_id"],
            [F.desc("weight"), "word"],
            _WORDS_PER_TOPIC,
            "place",
        )
        .groupBy("topic_id")
        .agg(sorted_set(F.struct("place", "word"))["word"].alias("topic_words"))
    )


def _train_context_model(published: DataFrame) -> VotingClassifier:
    category = empty_to_null(F.array_join(tokens(F.lower("subject_category")), " "))
    contexts = F.array(
        F.concat(F.lit("ontology "), F.lower(extract_prefix("object_id"))),
        F.concat(F.lit("category "), category),
    )
    examples = with_normalized_label(ensure_min_partitions(published)).select(
        "label", F.array_compact(contexts).alias("classes")
    )
    return VotingClassifier(with_category_features(examples.distinct(), "label"))


def _cluster(scores: DataFrame, n_topics: int) -> DataFrame:
    """Assign each `id` a `topic_id` by k-means on L2-normalized, feature-hashed context vectors."""
    dense_vector_sql = f"transform(sequence(0, {_DIMENSIONS - 1}), axis -> nvl(weights[axis], 0) / norm)"
    vectors = materialize(
        scores.groupBy("id", F.pmod(F.hash("class"), F.lit(_DIMENSIONS)).alias("axis"))
        .agg(F.sum("votes").alias("weight"))
        .groupBy("id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("axis", "weight"))).alias(
                "weights"
            ),
            F.sqrt(F.sum(F.pow("weight", 2))).alias("norm"),
        )
        .select("id", array_to_vector(F.expr(dense_vector_sql)).alias("features"))
    )
    if vectors.isEmpty():
        return vectors.select("id", F.lit(UNASSIGNED_TOPIC).alias("topic_id"))
    # Unlike the block solver, the row solver handles fewer distinct vectors than topics.
    model = KMeans(k=n_topics, seed=0, tol=1e-2, solver="row").fit(vectors)
    return model.transform(vectors).select(
        "id", (F.col("prediction") + 1).alias("topic_id")
    )
