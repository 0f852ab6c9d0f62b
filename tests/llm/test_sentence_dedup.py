import re
from itertools import accumulate

import pyarrow as pa
import pytest

from termloom.llm import sentence_dedup
from termloom.llm.sentence_dedup import SpanRule, remove_repeated_sentences
from termloom.llm.spans import cut_text, merge_overlapping_spans
from tests.helpers import assert_same_rows, settings
from tests.llm.brute_force import nulls_last_key, words
from tests.llm.corpus import generate_edge_case_rows, table


def sentences(text):
    """Split text into sentences, keeping each sentence's trailing whitespace."""
    result, in_sentence = [], False
    for word, whitespace in re.findall(r"([^\x20\x09-\x0D]+)([\x20\x09-\x0D]*)", text):
        result.append((result.pop() if in_sentence else "") + word + whitespace)
        in_sentence = "\n" not in whitespace and not re.search(
            r"""[.!?]["')\]]?\Z""", word
        )
    return result


def spans(doc_sentences, rule):
    def get_normalized_text(start, end):
        return " ".join(words("".join(doc_sentences[start:end])))

    def is_valid_span(start, end):
        n_bytes = len(get_normalized_text(start, end).encode())
        return (
            n_bytes >= rule.ample_bytes
            or end - start >= rule.sentences
            and n_bytes >= rule.min_bytes
        )

    result = set()
    for i in range(len(doc_sentences)):
        forward_spans = ((i, end) for end in range(i + 1, len(doc_sentences) + 1))
        backward_spans = ((start, i + 1) for start in range(i, -1, -1))
        for candidates in (forward_spans, backward_spans):
            result.add(
                next((span for span in candidates if is_valid_span(*span)), None)
            )
    return result - {None}


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(2, 60, 10**6)])
def test_edge_case_rows_keep_only_first_occurrences(docs, rule):
    seen, expected_texts = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in generate_edge_case_rows()},
        key=lambda row: nulls_last_key(row[0]),
    ):
        doc_sentences, removed_indices = sentences(text or ""), set()
        words_with_whitespace, doc_words = re.findall(
            r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*", text or ""
        ), words(text)
        bounds = list(
            accumulate((len(words(sentence)) for sentence in doc_sentences), initial=0)
        )
        word_spans = {
            (bounds[start], bounds[end]) for start, end in spans(doc_sentences, rule)
        }
        word_spans |= {(end - 50, end) for end in range(50, len(doc_words) + 1)}
        for start, end in sorted(word_spans):
            span_text = " ".join(doc_words[start:end])
            removed_indices.update(range(start, end) if span_text in seen else ())
            seen.add(span_text)
        retained_text = "".join(
            word
            for i, word in enumerate(words_with_whitespace)
            if i not in removed_indices
        )
        expected_texts[doc_id, text] = (
            text and text.removesuffix("".join(doc_sentences)) + retained_text
        )
    assert_same_rows(
        remove_repeated_sentences(docs, rule).select("doc_id", "text", "row", "`a.b`"),
        [
            (row[0], expected_texts[row[:2]], "mine", "mine")
            for row in generate_edge_case_rows()
        ],
    )


def test_removes_repeated_passage_but_keeps_short_repeated_sentences(spark):
    passage = (
        "The river rose all night long. By dawn it had reached the mill! "
        "Nobody had seen it so high before then. "
    )
    texts = [f"Yes. No. Why? {passage}End.", f"Yes. No. Why? Other.\n{passage}Done."]
    cleaned_df = remove_repeated_sentences(table(spark, enumerate(texts))).select(
        "doc_id", "text"
    )
    assert_same_rows(cleaned_df, [(0, texts[0]), (1, "Yes. No. Why? Other.\nDone.")])


@pytest.mark.parametrize(("n_words", "goes"), [(49, False), (51, True)])
def test_removes_mid_sentence_passage_only_if_long_enough(spark, n_words, goes):
    passage = "".join(f"word{n}. " if n == 25 else f"word{n} " for n in range(n_words))
    texts = [f"Opening {n} {passage}{n} closes it." for n in range(4)]
    cleaned_df = remove_repeated_sentences(table(spark, enumerate(texts))).select(
        "doc_id", "text"
    )
    expected_rest = [text.replace(passage, "") if goes else text for text in texts[1:]]
    assert_same_rows(cleaned_df, list(enumerate([texts[0], *expected_rest])))


@pytest.mark.parametrize("n_tasks", [1, 4])
def test_repeated_passage_is_merged_into_one_span_before_removal(
    spark, monkeypatch, n_tasks
):
    text = " ".join(f"word{n}" for n in range(1000))
    span_counts = []

    def cut_text_spy(docs, spans_df):
        span_counts.extend(len(row.spans) for row in spans_df.collect())
        return cut_text(docs, spans_df)

    monkeypatch.setattr(sentence_dedup, "cut_text", cut_text_spy)
    duplicates_df = spark.range(0, 4, 1, n_tasks).selectExpr(
        "id AS doc_id", f"'{text}' AS text"
    )
    cleaned_df = remove_repeated_sentences(duplicates_df).select("doc_id", "text")
    assert_same_rows(cleaned_df, [(0, text), (1, ""), (2, ""), (3, "")])
    assert span_counts == [1, 1, 1]


def test_removed_spans_are_merged_across_arrow_batches(spark):
    text = " ".join(f"word{n}" for n in range(300))
    duplicates_df = spark.range(0, 2, 1, 2).selectExpr(
        "id AS doc_id", f"'{text}' AS text"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        removed_df = remove_repeated_sentences(duplicates_df).selectExpr(
            "doc_id", "inline(removed)"
        )
        assert_same_rows(removed_df, [(1, 0, len(text))])


def test_merges_only_overlapping_or_adjacent_spans_within_a_document():
    rows = [
        (1, 0, 9, 12),
        (2, 0, 0, 4),
        (1, 0, 2, 3),
        (1, 0, 13, 20),
        (1, 0, 0, 9),
        (1, -5, 1, 20),
    ]
    batch = pa.record_batch(
        list(map(list, zip(*rows))), ["doc", "variant", "start", "end"]
    )
    merged = [tuple(row.values()) for row in merge_overlapping_spans(batch).to_pylist()]
    assert merged == [(1, -5, 1, 20), (1, 0, 0, 12), (1, 0, 13, 20), (2, 0, 0, 4)]
    assert len(merge_overlapping_spans(batch[:0])) == 0


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_is_unchanged(spark, rows):
    assert_same_rows(
        remove_repeated_sentences(table(spark, rows)).select("doc_id", "text"), rows
    )
