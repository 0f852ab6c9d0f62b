"""Run the predefined jobs against the smallest sample dataset."""

import hashlib
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from termloom.llm import queries
from tests.helpers import assert_same_rows, collect_rows, get_sample_data_path
from tests.llm import brute_force
from tests.llm.brute_force import find_covered_spans, remove_covered_bytes


@pytest.fixture(scope="module")
def folder():
    return get_sample_data_path("sf0.001")


def column(folder, table_name, column_name):
    arrow_table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(
        zip(arrow_table["doc_id"].to_pylist(), arrow_table[column_name].to_pylist())
    )


@pytest.fixture(scope="module")
def texts(folder):
    return column(folder, "documents", "text")


def sha256(content):
    return hashlib.sha256(content).hexdigest()


def is_held_out(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == 2


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_dedup, queries.EXACT_DEDUP_SQL),
        (queries.site_line_dedup, queries.SITE_LINE_DEDUP_SQL),
    ],
    ids=["exact_dedup", "site_line_dedup"],
)
def test_job_matches_reference_sql(spark, folder, job, statement):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        assert_same_rows(job(spark, folder), conn.sql(statement).fetchall())


def test_suffix_array_dedup(spark, folder, texts):
    contents = list(map(brute_force.encode_utf8, texts.values()))
    expected = [
        (
            doc_id,
            len(content),
            sum(covered),
            len(find_covered_spans(covered)),
            sha256(remove_covered_bytes(content, covered)),
        )
        for doc_id, content, covered in zip(
            texts, contents, brute_force.mark_repeated_bytes(contents, 400)
        )
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, folder), expected)


def test_simhash_near_dedup(spark, folder, texts):
    assert_same_rows(
        queries.simhash_near_dedup(spark, folder).select("doc_id", "fingerprint"),
        [
            (doc_id, f"{brute_force.fingerprint(text):016x}")
            for doc_id, text in texts.items()
        ],
    )


def test_byte_bpe_round_trip(spark, folder, texts, tokenizer_dir):
    round_trip_df = queries.byte_bpe_round_trip(spark, folder, tokenizer_dir)
    assert_same_rows(
        round_trip_df.select("doc_id", "decoded_sha256"),
        [(doc_id, sha256(text.encode())) for doc_id, text in texts.items()],
    )


def test_best_fit_packing_wastes_at_most_one_sequence(spark, folder, tokenizer_dir):
    pieces_df = queries.best_fit_packing(spark, folder, tokenizer_dir)
    [(n_sequences, lower_bound)] = collect_rows(
        pieces_df.selectExpr("max(sequence_id) + 1", "ceil(sum(length) / 4096)")
    )
    assert lower_bound <= n_sequences <= lower_bound + 1


def test_sentence_span_dedup_accounts_for_every_byte(spark, folder, texts):
    cleaned_df = queries.sentence_span_dedup(spark, folder)
    assert_same_rows(
        cleaned_df.selectExpr("doc_id", "octet_length(text) + n_removed"),
        [(doc_id, len(text.encode())) for doc_id, text in texts.items()],
    )


def test_quality_scores_agree_with_held_out_labels(spark, folder, texts):
    labels = column(folder, "labels", "quality")
    scored_rows = queries.quality_scores(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in scored_rows} == {
        doc_id: is_held_out(doc_id, 4) for doc_id in texts
    }
    held_out_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in labels
    ]
    is_correct = [row.predicted == labels[row.doc_id] for row in held_out_rows]
    assert sum(is_correct) >= 0.9 * len(is_correct) > 0


def test_suffix_tree_scores_beat_unigram_baseline_on_held_out_texts(
    spark, folder, texts
):
    scored_df = queries.suffix_tree_scores(spark, folder).where("held_out")
    [(n_tokens, base_score, score)] = collect_rows(
        scored_df.groupBy("train_tokens").sum("base_score", "score")
    )
    train_texts = [text for doc_id, text in texts.items() if not is_held_out(doc_id, 7)]
    assert n_tokens == sum(len(brute_force.words(text)) + 1 for text in train_texts)
    assert score > base_score


def test_adaptive_quality_rules_agree_with_labels(spark, folder):
    labels = column(folder, "labels", "quality")
    evaluated_rows = (
        queries.adaptive_quality_rules(spark, folder).where("NOT base_failed").collect()
    )
    is_correct = [
        row.kept == labels[row.doc_id] for row in evaluated_rows if row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.95 * len(is_correct) > 0
