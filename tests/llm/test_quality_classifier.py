import random

import numpy as np
import pyarrow as pa
import pytest

from termloom.llm import quality_classifier
from termloom.llm.quality_classifier import TrainingConfig, fit
from termloom.runtime import local_table
from tests.helpers import collect_rows
from tests.llm.brute_force import encode_utf8
from tests.llm.corpus import junk, generate_edge_case_rows, generate_prose, table

SMALL_TRAINING_CONFIG = TrainingConfig(bucket_bits=14, steps=2000)


def labels(spark, rows):
    return local_table(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def marked():
    """Return (doc_id, text) rows in which every fifth document is junk."""
    rng = random.Random(0)
    return [
        (n, (generate_prose if n % 5 else junk)(rng, rng.randint(20, 150)))
        for n in range(500)
    ]


@pytest.fixture(scope="module")
def model(spark, marked):
    label_rows = [(n, int(n % 5 > 0)) for n in range(250)] + [
        (1, None),
        (2, 1),
        (None, 0),
        (900, 0),
    ]
    return fit(table(spark, marked), labels(spark, label_rows), SMALL_TRAINING_CONFIG)


def test_classifies_held_out_documents(spark, marked, model):
    predictions = collect_rows(
        model.score(table(spark, marked[250:])).select("doc_id", "predicted")
    )
    assert all(predicted for doc_id, predicted in predictions if doc_id % 5)
    assert sum(predicted for doc_id, predicted in predictions if not doc_id % 5) <= 1


def test_edge_case_scores_match_softmax_of_mean_embedding(docs, model):
    def compute_expected_score(text):
        features = quality_classifier._Features(
            pa.array([encode_utf8(text)]), len(model.embeddings)
        )
        [(buckets, counts)] = features.examples()
        exp_logits = np.exp(
            counts / counts.sum() @ model.embeddings[buckets] @ model.output
        )
        return exp_logits[1] / exp_logits.sum()

    scored_rows = collect_rows(model.score(docs).select("text", "score", "predicted"))
    assert len(scored_rows) == len(generate_edge_case_rows())
    for text, score, predicted in scored_rows:
        assert score == pytest.approx(compute_expected_score(text), abs=1e-4)
        assert predicted == (score >= 0.7)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, docs):
    labels_df = labels(spark, [(row[0], 1) for row in generate_edge_case_rows()])
    config = TrainingConfig(max_examples=30, max_bytes=9000)
    sample = quality_classifier._sample_training_set(docs, labels_df, config)
    assert (
        0 < len(sample) <= 30 and sum(map(len, sample["content"].to_pylist())) <= 9000
    )
    assert sample.equals(
        quality_classifier._sample_training_set(docs.repartition(5), labels_df, config)
    )


def test_model_fit_without_labels_returns_neutral_scores(spark, docs, no_docs):
    untrained_model = fit(no_docs, labels(spark, []), SMALL_TRAINING_CONFIG)
    assert collect_rows(
        untrained_model.score(docs).select("score", "predicted").distinct()
    ) == [(0.5, 0)]
    assert not collect_rows(untrained_model.score(no_docs))


def test_write_read_round_trip_preserves_model(spark, model, tmp_path):
    zeroed_model = model._replace(embeddings=np.zeros_like(model.embeddings))
    for name, original in {"trained": model, "blank": zeroed_model}.items():
        original.write(spark, f"{tmp_path}/{name}")
        assert all(
            map(
                np.array_equal,
                quality_classifier.read(spark, f"{tmp_path}/{name}"),
                original,
            )
        )
