import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from termloom.llm.documents import save
from termloom.runtime import local_table
from tests.helpers import collect_rows
from tests.llm.corpus import (
    BOILERPLATE_LINE,
    CONFLICTING_COLUMN_NAMES,
    junk,
    generate_edge_case_rows,
    generate_prose,
    table,
)


def write_labels(spark, data_dir, rows):
    local_table(spark, rows, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tokenizer_dir):
    rng = random.Random(5)
    clean_texts = {2000 + n: generate_prose(rng, 120) for n in range(200)}
    junk_texts = {3000 + n: junk(rng, 80) for n in range(60)}
    original = generate_prose(rng, 2000)
    passage = generate_prose(rng, 150)
    body = generate_prose(rng, 300)
    dedup_cases = {
        4001: original,
        4002: f"{original} Extra.",
        4003: f"{BOILERPLATE_LINE}\n{body}",
    }
    dedup_cases |= {
        n: f"{generate_prose(rng, 300)} {passage} {generate_prose(rng, 300)}"
        for n in (4004, 4005)
    }
    write_labels(
        spark,
        tmp_path,
        [(n, int(n in clean_texts)) for n in [*clean_texts, *junk_texts]],
    )
    docs = table(
        spark,
        [*(clean_texts | junk_texts | dedup_cases).items(), *generate_edge_case_rows()],
    )
    docs = docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})
    docs = input_df = docs.withColumn("n_chars", F.length("text").cast("long"))

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = save(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_df.dtypes
        assert docs.where("NOT n_chars <=> length(text) OR score != 'mine'").isEmpty()
        stage_outputs.append(dict(collect_rows(docs.select("doc_id", "text"))))
    after_quality_filter, after_line_dedup, after_doc_dedup, after_passage_dedup = (
        stage_outputs
    )
    assert (
        not after_quality_filter.keys() & junk_texts.keys()
        and after_quality_filter.items() >= dedup_cases.items()
    )
    assert after_line_dedup[4003] == body
    assert 4001 in after_doc_dedup and 4002 not in after_doc_dedup
    assert (
        passage in after_doc_dedup[4004]
        and passage[:100] not in after_passage_dedup[4004]
    )
    assert after_passage_dedup.items() >= (clean_texts | {4001: original}).items()

    pieces_df = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert {
        row[0] for row in collect_rows(pieces_df.select("doc_id"))
    } == after_passage_dedup.keys()


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_corpus_produces_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    write_labels(spark, tmp_path, [])
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in pieces_df.columns and pieces_df.isEmpty()


def test_quality_filter_keeps_all_documents_without_labels(spark, docs, tmp_path):
    write_labels(spark, tmp_path, [(1, None)])
    assert (
        corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).count()
        == docs.count()
    )


def test_failed_run_resumes_unless_input_changed(spark, tmp_path, monkeypatch):
    input_dir = f"{tmp_path}/tables"
    out_dir = f"{tmp_path}/out"
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.where("doc_id > 1")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        should_fail = calls.count("second") == 1
        return docs.where(
            "raise_error('made-up crash') IS NULL" if should_fail else "doc_id > 2"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    table(spark, [(1, "a"), (2, "b"), (3, "c")]).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    with pytest.raises(Exception, match="made-up crash"):
        corpus_pipeline.run(spark, input_dir, out_dir)
    for _ in range(2):
        assert collect_rows(
            corpus_pipeline.run(spark, input_dir, out_dir).select("doc_id")
        ) == [(3,)]
    assert calls == ["first", "second", "second"]

    table(spark, [(4, "d")]).write.parquet(
        f"{input_dir}/documents.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="use a new folder"):
        corpus_pipeline.run(spark, input_dir, out_dir)
