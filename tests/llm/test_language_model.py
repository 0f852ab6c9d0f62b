import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pytest

from termloom.llm.key_counts import count_frequent_keys
from termloom.llm.key_kinds import NumberKeys
from termloom.llm.language_model import fit, read
from termloom.llm.packets import pack_parts, unpack_parts
from termloom.llm.suffix_tree import TreeConfig
from tests.brute_force.data import group_by
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.brute_force import tokenize_lowercase, nulls_last_key
from tests.llm.corpus import generate_edge_case_rows, table


def tokens(text):
    return (*tokenize_lowercase(text), "")


class ReferenceLanguageModel:
    """In-memory reference implementation of the model, built from counts of all n-grams."""

    def __init__(self, texts, config):
        self.growth = config
        self.counts = Counter(
            doc_tokens[start : start + size]
            for doc_tokens in map(tokens, texts)
            for size in range(1, config.depth + 2)
            for start in range(len(doc_tokens) - size + 1)
        )
        self.words = {
            ngram[0]: n for ngram, n in self.counts.items() if len(ngram) == 1
        }
        self.total = sum(self.words.values()) + len(self.words) + 1
        min_count = max(
            config.min_count, config.min_probability * sum(self.words.values())
        )
        frequent_ngrams = [ngram for ngram, n in self.counts.items() if n >= min_count]
        self.after = group_by(frequent_ngrams, lambda ngram: ngram[:-1])
        self.node = cache(self._node)

    def _node(self, context):
        config, n = self.growth, self.counts[context]
        backoff_probs = {
            ngram[-1]: self.probability(context[1:], ngram[-1])
            for ngram in self.after.get(context, ())
        }
        probs = {
            word: (self.counts[*context, word] - config.discount + config.prior * p)
            / (n + config.prior)
            for word, p in backoff_probs.items()
        }
        remaining_mass = 1 - sum(probs.values())
        backoff_weight = remaining_mass / (1 - sum(backoff_probs.values()))
        divergence = sum(
            p * math.log(p / backoff_probs[word]) for word, p in probs.items()
        )
        is_retained = n * (
            divergence + remaining_mass * math.log(backoff_weight)
        ) >= config.min_divergence * len(probs)
        return (probs, backoff_weight) if is_retained else ({}, 1)

    def probability(self, context, word):
        if not context:
            return (self.words.get(word, 0) + 1) / self.total
        probs, backoff_weight = self.node(context)
        return probs.get(word) or backoff_weight * self.probability(context[1:], word)

    def score(self, text, depth):
        doc_tokens = tokens(text)
        return sum(
            math.log10(self.probability(doc_tokens[max(i - depth, 0) : i], word))
            for i, word in enumerate(doc_tokens)
        )


@pytest.mark.parametrize(
    "growth",
    [TreeConfig(), TreeConfig(depth=2, min_probability=4e-4, min_divergence=3)],
)
def test_edge_case_scores_match_reference_model(docs, growth):
    reference = ReferenceLanguageModel(
        [text for _, text, lang, _ in generate_edge_case_rows() if lang != "de"], growth
    )
    for context in list(reference.after)[::97]:
        total = sum(
            reference.probability(context, word)
            for word in [*reference.words, "unknown word"]
        )
        assert total == pytest.approx(1)

    expected = [
        (
            doc_id,
            len(tokens(text)),
            sum(word in reference.words for word in tokens(text)),
            reference.score(text, 0),
            reference.score(text, growth.depth),
        )
        for doc_id, text, *_ in generate_edge_case_rows()
    ]
    actual = collect_rows(fit(docs.where("NOT lang <=> 'de'"), growth).score(docs))

    def sort_rows(rows):
        return sorted(rows, key=lambda row: (nulls_last_key(row[0]), row[1]))

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        assert actual_row[:3] == expected_row[:3] and actual_row[3:] == pytest.approx(
            expected_row[3:], rel=1e-9
        )


def test_longer_contexts_improve_held_out_scores(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["up and up", "down and down"], k=20)) for _ in range(120)
    ]
    train_df = table(spark, enumerate(texts[:100]))
    held_out_df = table(spark, enumerate(texts[100:]))
    [(base_score, shallow_score)], [(_, deep_score)] = (
        collect_rows(
            fit(train_df, TreeConfig(depth))
            .score(held_out_df)
            .groupBy()
            .sum("base_score", "score")
        )
        for depth in (1, 3)
    )
    assert base_score < shallow_score < 1.5 * deep_score


def test_learns_rare_phrase_in_large_corpus(spark):
    phrase_df = table(spark, [(n, "quartz herons wade upstream") for n in range(3)])
    filler_df = spark.range(0, 700, 1, 4).selectExpr("repeat('a b ', 5000) AS text")
    model = fit(filler_df.union(phrase_df.select("text")))
    assert model.n_tokens > 7_000_000

    # Only single-word contexts pass the divergence test; longer ones add too little information.
    word_prob = 4 / (model.n_tokens + model.n_distinct + 1)
    end_token_prob = (703 + 1) / (model.n_tokens + model.n_distinct + 1)
    conditional_probs = [
        (3 - 1 + 10 * p) / (3 + 10)
        for p in (word_prob, word_prob, word_prob, end_token_prob)
    ]
    expected = sum(map(math.log10, [word_prob, *conditional_probs]))
    scores = [row.score for row in model.score(phrase_df).collect()]
    assert scores == pytest.approx([expected] * 3, rel=1e-9)


def test_counts_are_exact_across_multiple_passes(spark):
    df = spark.range(0, 20_000, 1, 5).selectExpr(
        "xxhash64(id * id % 1201 div 2) AS key"
    )

    def extract_keys(batches):
        return (batch["key"].to_numpy() for batch in batches)

    expected = df.groupBy("key").count().where("count >= 50")
    assert_same_rows(
        count_frequent_keys(df, extract_keys, least=50, shards=20, fan_out=3), expected
    )
    assert 0 < expected.count() < df.distinct().count()


@pytest.mark.parametrize("bits", [1, 20, 40, 63])
def test_keys_of_any_width_are_counted_and_packed_exactly(bits):
    rng = np.random.default_rng(0)
    values = np.append(rng.integers(0, 2**bits, 20), [2**bits - 1, -(bits // 63)])
    keys = rng.choice(values, (2, 3000))
    distinct, counts = NumberKeys("ab").counted(keys)
    assert sorted(zip(zip(*distinct), counts)) == sorted(Counter(zip(*keys)).items())
    unpacked, bounds = unpack_parts(pack_parts(keys, np.array([0, 1, 700, 3000])), 2)
    assert unpacked.tolist() == keys.tolist() and bounds.tolist() == [0, 1, 700, 3000]


def test_handles_empty_input(spark, no_docs):
    model = fit(no_docs)
    assert not collect_rows(model.score(no_docs))
    assert collect_rows(model.score(table(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]


@pytest.mark.parametrize("learned_from", ["lang = 'en'", "false"])
def test_write_read_round_trip_preserves_scores(spark, docs, tmp_path, learned_from):
    model = fit(docs.where(learned_from), TreeConfig(depth=2))
    model.write(spark, str(tmp_path))
    assert_same_rows(read(spark, str(tmp_path)).score(docs), model.score(docs))
