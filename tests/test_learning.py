"""Test ML models for accuracy on held-out labels and for recovery of synthetic patterns."""

import hashlib
import html
import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from termloom.analysis.labels import with_normalized_label
from termloom.learning.predictions import predict_categories
from termloom.learning.suspects import rank_suspect_mappings
from termloom.learning.topics import cluster_unmapped_labels
from termloom.plans import learning
from termloom.runtime import local_table, materialize
from termloom.tables import Tables
from tests.brute_force.data import ReferenceData, group_by, mapping_key, prefix, trim
from tests.brute_force.published import get_most_frequent
from tests.helpers import (
    assert_same_rows,
    collect_rows,
    get_sample_data_path,
    settings,
    write_tables,
)


def is_held_out(label):
    return hashlib.sha1(label.encode()).hexdigest()[0] in "012"


@pytest.fixture(scope="module")
def sample():
    return ReferenceData(get_sample_data_path("sf0.01"))


def read_reported_accuracy(spark, output_dir):
    return spark.read.parquet(str(output_dir / "accuracy")).first().accuracy


def test_category_prediction_accuracy(spark, sample, tmp_path):
    rows = collect_rows(
        learning.predict_label_category(spark, sample.folder, str(tmp_path))
    )
    expected = []
    for label, group in group_by(
        sample.published_mappings, lambda row: trim(row.subject_label).lower()
    ).items():
        counts = Counter(
            trim(row.subject_category).lower()
            for row in group
            if trim(row.subject_category)
        )
        if label and (is_held_out(label) or not counts):
            expected.append((label, get_most_frequent(counts) if counts else None))
    assert_same_rows([row[:2] for row in rows], expected)
    accuracy = mean(actual == predicted for _, actual, predicted in rows if actual)
    assert accuracy > 0.8
    assert read_reported_accuracy(spark, tmp_path) == pytest.approx(accuracy)


def test_held_out_labels_are_excluded_from_training(spark):
    labels = [f"label {i}" for i in range(40)]
    rows = [(label, "unseen" if is_held_out(label) else "seen") for label in labels] + [
        ("--", None)
    ]
    published_df = local_table(
        spark, rows, "subject_label string, subject_category string"
    )
    assert {row[2] for row in collect_rows(predict_categories(published_df))} == {
        "seen"
    }
    untrained_df = predict_categories(published_df.where("subject_category = 'unseen'"))
    assert {row[2] for row in collect_rows(untrained_df)} == {None}


def test_ontology_prediction_accuracy_and_calibration(spark, sample, tmp_path):
    rows = collect_rows(
        learning.predict_target_ontology(spark, sample.folder, str(tmp_path))
    )
    examples = group_by(sample.mappings, lambda row: mapping_key(row)[:3])
    expected = [
        (*key, sorted({prefix(row.object_id) for row in group}))
        for key, group in examples.items()
    ]
    assert_same_rows(
        [row[:4] for row in rows], [row for row in expected if is_held_out(row[1])]
    )

    outcomes = [
        (confidence, predicted in actual) for *_, actual, predicted, confidence in rows
    ]
    mean_confidence, accuracy = map(mean, zip(*outcomes))
    assert accuracy > 0.8
    assert read_reported_accuracy(spark, tmp_path) == pytest.approx(accuracy)
    assert mean_confidence == pytest.approx(accuracy, abs=0.05)
    assert (
        mean(
            is_correct
            for confidence, is_correct in outcomes
            if confidence < mean_confidence
        )
        < accuracy
    )


def test_term_suggestion_top_5_accuracy(spark, sample, tmp_path):
    rows = sorted(
        collect_rows(learning.suggest_terms(spark, sample.folder, str(tmp_path)))
    )
    train_terms = {
        term
        for label, terms in sample.terms_of.items()
        if not is_held_out(label)
        for term in terms
    }
    suggestions = {}
    for label, group in group_by(rows, lambda row: row[0]).items():
        suggestions[label] = {term for _, _, term in group}
        assert is_held_out(label) and suggestions[label] <= train_terms
        assert [rank for _, rank, _ in group] == [1, 2, 3, 4, 5][
            : len(suggestions[label])
        ]
    eval_terms_by_label = {
        label: terms
        for label, terms in sample.terms_of.items()
        if is_held_out(label) and terms & train_terms
    }
    accuracy = mean(
        bool(terms & suggestions.get(label, set()))
        for label, terms in eval_terms_by_label.items()
    )
    assert accuracy > 0.6
    assert read_reported_accuracy(spark, tmp_path) == pytest.approx(accuracy)


@pytest.mark.parametrize(
    "job", [learning.predict_target_ontology, learning.suggest_terms]
)
def test_predictions_do_not_depend_on_partitioning(spark, odd, job):
    baseline = collect_rows(job(spark, odd.folder))
    assert baseline
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(job(spark, odd.folder), baseline)


# Synthetic categories, each mapped to its ontology prefix and label suffixes.
CATEGORY_SPECS = {
    "disease": ("D", ["fever", "syndrome"]),
    "organ": ("O", ["gland", "duct"]),
}


def generate_synthetic_mappings():
    rng = random.Random(0)
    return [
        {
            "source_name": source,
            "subject_label": f"{variant} {category[0]}{i}x {suffixes[i % 2]}",
            "subject_category": category,
            "object_id": f"{ontology}:{i}",
        }
        for category, (ontology, suffixes) in CATEGORY_SPECS.items()
        for i in range(60)
        for variant in ("", f"v{rng.randrange(999)}")
        for source in rng.sample("abcde", rng.choice([1, 2, 3]))
    ]


def test_injected_errors_rank_as_top_suspects(spark, tmp_path):
    rng = random.Random(1)
    rows = generate_synthetic_mappings()
    bad_rows = rng.sample(rows, 12)
    for row in bad_rows:
        row["object_id"] = rng.choice(
            [r["object_id"] for r in rows if r["object_id"] != row["object_id"]]
        )
    data_dir = write_tables(tmp_path, published_mappings=rows)
    ranked = learning.score_suspect_mappings(spark, data_dir).orderBy("place").collect()
    assert [row.place for row in ranked] == list(range(1, len(rows) + 1))
    top = {(row.source_name, row.label) for row in ranked[: len(bad_rows)]}
    assert (
        len(
            top
            & {(row["source_name"], row["subject_label"].strip()) for row in bad_rows}
        )
        >= 10
    )


def test_swapped_terms_in_sample_release_rank_in_top_decile(spark, sample):
    # Inject synthetic errors by giving about 2% of mappings another mapping's term.
    published_df = Tables(spark, sample.folder).published
    row_hash = F.xxhash64(*published_df.columns)
    other_term = F.nullif(
        F.lag("object_id").over(Window.orderBy(row_hash)), F.col("object_id")
    )
    noisy_df = published_df.withColumn(
        "swapped", F.when(row_hash % 50 == 0, other_term)
    )
    noisy_df = materialize(
        noisy_df.withColumn("object_id", F.coalesce("swapped", "object_id"))
    )
    key_cols = ["label", "source_name", "object_id"]
    injected = set(
        collect_rows(
            with_normalized_label(noisy_df.where("swapped IS NOT NULL")).select(
                key_cols
            )
        )
    )
    ranked = collect_rows(
        rank_suspect_mappings(noisy_df).orderBy("place").select(key_cols)
    )
    detected = injected.intersection(ranked[: len(ranked) // 10])
    assert len(detected) > 0.85 * len(injected) > 30


def test_every_edge_case_mapping_gets_a_suspicion_score(spark, odd):
    scored_df = learning.score_suspect_mappings(spark, odd.folder).where(
        "suspicion BETWEEN 0 AND 1"
    )
    expected = [(label, *pair) for label, pairs in odd.claims.items() for pair in pairs]
    assert_same_rows(scored_df.select("label", "source_name", "object_id"), expected)


def test_topics_cluster_by_meaning_rather_than_shared_tokens(spark, tmp_path):
    values = [
        f"new{n} {suffix}"
        for n in range(5)
        for _, suffixes in CATEGORY_SPECS.values()
        for suffix in suffixes
    ]
    annotations = [
        {"record_id": record_id, "source_name": "a", "property_value": value}
        for record_id, value in enumerate([*values, "???"])
    ]
    data_dir = write_tables(
        tmp_path,
        annotations=annotations,
        published_mappings=generate_synthetic_mappings(),
    )
    topics = group_by(
        learning.cluster_backlog_topics(spark, data_dir, n_topics=2).collect(),
        lambda row: row.topic_id,
    )
    assert [row.label for row in topics.pop(0)] == ["???"]
    suffixes = [
        sorted({row.label.split()[1] for row in rows}) for rows in topics.values()
    ]
    assert sorted(suffixes) == [["duct", "gland"], ["fever", "syndrome"]]


def test_topic_purity_on_held_out_sample_labels(spark, sample):
    tables = Tables(spark, sample.folder)
    published_df = with_normalized_label(tables.published)
    in_holdout = F.xxhash64("label") % 5 == 0
    category = F.mode(F.nullif(F.lower(F.trim("subject_category")), F.lit("")), True)
    categories = dict(
        collect_rows(
            published_df.where(in_holdout).groupBy("label").agg(category).dropna()
        )
    )
    records = enumerate(map(html.escape, categories))
    annotations_df = local_table(
        spark, records, "record_id long, property_value string"
    )
    annotations_df = annotations_df.unionByName(
        tables["annotations"].limit(0), allowMissingColumns=True
    )
    clustered = cluster_unmapped_labels(
        annotations_df, published_df.where(~in_holdout).drop("label"), 16
    ).collect()

    def count_majority(rows):
        return max(Counter(categories[row.label] for row in rows).values())

    n_majority = sum(
        map(count_majority, group_by(clustered, lambda row: row.topic_id).values())
    )
    assert len(clustered) == len(categories) and n_majority > 0.75 * len(
        clustered
    ) > count_majority(clustered)


def test_every_unmapped_edge_case_label_gets_one_topic(spark, odd):
    backlog = Counter(row.label for row in odd.untagged if row.label not in odd.claims)
    topics_df = learning.cluster_backlog_topics(spark, odd.folder).where(
        "topic_id >= 0"
    )
    assert_same_rows(topics_df.select("label", "n_records"), backlog.items())
