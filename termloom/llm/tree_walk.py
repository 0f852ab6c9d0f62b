"""Distributed traversal of a suffix tree whose levels are arbitrarily large tables.

The traversal *state* has one row per slab (a batch of texts). Its `runs` column holds the id of the
current level's n-gram ending at each token. Each slab sends one lookup request to the next level
per distinct n-gram whose context and suffix are both in the current level. Deduplicating requests
within a slab keeps frequent n-grams from causing skew.

During training, the requests are also aggregated to build the level that answers them. During
scoring, they are looked up in an existing level, and the state also carries running totals for
each text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm import key_counts
from termloom.llm.arrays import lengths_to_offsets, flatten, split_into_slabs, unflatten
from termloom.llm.documents import text_bytes
from termloom.llm.key_counts import MISSING_ID
from termloom.llm.key_kinds import NumberKeys, WordKeys
from termloom.llm.packets import pack, unpack
from termloom.llm.suffix_tree import NGRAM_KEY, Tokens
from termloom.storage import Folder

_SLAB_BYTES = 12 << 20
_TEXTS_SCHEMA = "doc_id array<long>, n_tokens array<long>"
_TOKENS_SCHEMA = (
    f"{_TEXTS_SCHEMA}, letters binary, lengths_and_counts binary, codes binary"
)
_WALK_SCHEMA = f"slab long, runs binary, {_TEXTS_SCHEMA}"
_SCORED_WALK_SCHEMA = (
    f"{_WALK_SCHEMA}, n_known array<long>, base_score array<double>, gain array<double>"
)
_WORDS, _RUNS = WordKeys(), NumberKeys(NGRAM_KEY)

_Row = dict[str, pa.Scalar]


def tokenize(docs: DataFrame) -> DataFrame:
    """Return one row per `slab` with its word counts and token `codes`.

    Materialize the result before use, because slab ids are nondeterministic.
    """

    def encode_slabs(batches):
        for slab in split_into_slabs(batches, _SLAB_BYTES):
            tokens = Tokens(slab["content"])
            word_bytes, bounds = flatten(tokens.distinct)
            packed_columns = {
                "letters": [word_bytes.tobytes()],
                "lengths_and_counts": [
                    pack([np.diff(bounds), np.bincount(tokens.codes)])
                ],
                "codes": [pack(tokens.codes)],
            }
            doc_columns = _to_list_arrays(
                doc_id=slab["doc_id"], n_tokens=np.diff(tokens.bounds)
            )
            yield pa.record_batch(doc_columns | packed_columns)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes())
    return texts.mapInArrow(encode_slabs, _TOKENS_SCHEMA).withColumn(
        "slab", F.monotonically_increasing_id()
    )


def count_tokens(tokens: DataFrame) -> int:
    """Return the total number of tokens across all slabs."""
    return tokens.select(F.explode("n_tokens")).groupBy().sum().first()[0] or 0


def build_vocabulary(
    tokens: DataFrame, min_count: int, shards: int, workspace: Folder
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary (`word`, `count`, `id`) and the initial traversal state.

    Words that occur fewer than `min_count` times are kept, with `MISSING_ID` as their id.
    """

    def init_state(slab: pa.Table, responses: pa.Table) -> pa.Table:
        [row] = _iter_rows([slab])
        [ids] = key_counts.decode_responses(
            _WORDS, _words(row)[0], responses, shards, [MISSING_ID]
        )
        return _build_state_table(row, ids[unpack(row["codes"].as_py(), 1)[0]])

    requests = _unigram_lookup_requests(tokens, shards, counted=True)
    words, responses = key_counts.assign_key_ids(
        _WORDS, requests, min_count, shards, workspace, keep_rare=True
    )
    return words, _cogroup_with_responses(tokens, responses).applyInArrow(
        init_state, _WALK_SCHEMA
    )


def build_ngram_level(
    state: DataFrame, min_count: int, shards: int, workspace: Folder
) -> tuple[DataFrame, DataFrame]:
    """Return the next level's frequent n-grams, each with an `id`, and the advanced state."""

    def advance_state(slab: pa.Table, responses: pa.Table) -> pa.Table:
        [row] = _iter_rows([slab])
        return _build_state_table(
            row, *_align_responses_to_tokens(row, responses, shards, [MISSING_ID])
        )

    requests = _ngram_lookup_requests(state, shards, counted=True)
    level, responses = key_counts.assign_key_ids(
        _RUNS, requests, min_count, shards, workspace
    )
    return level, _cogroup_with_responses(state, responses).applyInArrow(
        advance_state, _WALK_SCHEMA
    )


def find_frequent_ngrams(state: DataFrame, min_count: int, shards: int) -> DataFrame:
    """Return `NGRAM_KEY` and `count` for next-level n-grams seen at least `min_count` times."""

    def extract_candidates(batches):
        return (_ngram_extensions(row)[1] for row in _iter_rows(batches))

    ngrams = state.select("n_tokens", "runs")
    return key_counts.count_frequent_keys(
        ngrams, extract_candidates, min_count, shards, names=NGRAM_KEY
    )


def start(
    tokens: DataFrame, vocabulary: DataFrame, denominator: int, shards: int
) -> DataFrame:
    """Return the initial scoring state, using (count + 1) / `denominator` as word probabilities."""

    def init_state(slab: pa.Table, responses: pa.Table) -> pa.Table:
        [row] = _iter_rows([slab])
        [codes], words = unpack(row["codes"].as_py(), 1), _words(row)[0]
        ids, counts, gains = key_counts.decode_responses(
            _WORDS, words, responses, shards, [MISSING_ID, 0, 0]
        )
        return _build_state_table(
            row,
            ids[codes],
            n_known=_sum_per_text(row, np.sign(counts)[codes]),
            base_score=_sum_per_text(row, np.log10((counts + 1) / denominator)[codes]),
            gain=_sum_per_text(row, gains.view(np.float64)[codes]),
        )

    requests = _unigram_lookup_requests(tokens, shards, counted=False)
    responses = key_counts.lookup_keys(
        _WORDS, requests, vocabulary, ["id", "count", "gain"], shards
    )
    return _cogroup_with_responses(tokens, responses).applyInArrow(
        init_state, _SCORED_WALK_SCHEMA
    )


def advance_level(state: DataFrame, level: DataFrame, shards: int) -> DataFrame:
    """Advance the scoring state to `level` and add that level's gains to each text's total."""

    def advance_state(slab: pa.Table, responses: pa.Table) -> pa.Table:
        [row] = _iter_rows([slab])
        ngram_ids, gains = _align_responses_to_tokens(
            row, responses, shards, [MISSING_ID, 0]
        )
        unigram_totals = {name: row[name].values for name in ("n_known", "base_score")}
        gain = row["gain"].values.to_numpy() + _sum_per_text(
            row, gains.view(np.float64)
        )
        return _build_state_table(row, ngram_ids, **unigram_totals, gain=gain)

    requests = _ngram_lookup_requests(state, shards, counted=False)
    responses = key_counts.lookup_keys(_RUNS, requests, level, ["id", "gain"], shards)
    return _cogroup_with_responses(state, responses).applyInArrow(
        advance_state, _SCORED_WALK_SCHEMA
    )


def totals(state: DataFrame) -> DataFrame:
    """Return one row per text with `doc_id`, `n_tokens`, `n_known`, `base_score` and `gain`."""
    text_totals = F.arrays_zip("doc_id", "n_tokens", "n_known", "base_score", "gain")
    return state.select(F.inline(text_totals))


def _unigram_lookup_requests(
    tokens: DataFrame, shards: int, counted: bool
) -> DataFrame:
    def generate_requests(batches):
        for row in _iter_rows(batches):
            words, counts = _words(row)
            yield key_counts.build_requests(
                _WORDS, words, shards, row["slab"], *[counts] * counted
            )

    slab_words = tokens.select("slab", "letters", "lengths_and_counts")
    return slab_words.mapInArrow(generate_requests, key_counts.REQUEST_SCHEMA)


def _ngram_lookup_requests(state: DataFrame, shards: int, counted: bool) -> DataFrame:
    def generate_requests(batches):
        for row in _iter_rows(batches):
            ngrams, counts = _RUNS.counted(_ngram_extensions(row)[1])
            yield key_counts.build_requests(
                _RUNS, ngrams, shards, row["slab"], *[counts] * counted
            )

    return state.select("slab", "n_tokens", "runs").mapInArrow(
        generate_requests, key_counts.REQUEST_SCHEMA
    )


def _cogroup_with_responses(state: DataFrame, responses: DataFrame):
    return state.groupBy("slab").cogroup(responses.groupBy("asker"))


def _words(row: _Row) -> tuple[pa.Array, np.ndarray]:
    lengths, counts = unpack(row["lengths_and_counts"].as_py(), 2)
    return (
        unflatten(
            np.frombuffer(row["letters"].as_py(), np.uint8), lengths_to_offsets(lengths)
        ),
        counts,
    )


def _ngram_extensions(row: _Row) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of tokens that end a next-level candidate, and the (context, suffix) id pairs.

    A token qualifies if known n-grams end at both it and the previous token of the same text.
    """
    [ngram_ids] = unpack(row["runs"].as_py(), 1)
    is_candidate = ngram_ids != MISSING_ID
    is_candidate &= np.roll(is_candidate, 1)
    is_candidate[_text_start_offsets(row)] = False
    context_ends = np.flatnonzero(is_candidate[1:])
    return is_candidate, np.stack(
        [ngram_ids[context_ends], ngram_ids[1:][context_ends]]
    )


def _align_responses_to_tokens(
    row: _Row, responses: pa.Table, shards: int, defaults: list[int]
) -> Iterator[np.ndarray]:
    """Yield each response field, aligned to the tokens at which the next level's n-grams end."""
    is_candidate, keys = _ngram_extensions(row)
    codes, keys = _RUNS.encoded(keys)
    ends = np.flatnonzero(is_candidate)
    for default, key_values in zip(
        defaults, key_counts.decode_responses(_RUNS, keys, responses, shards, defaults)
    ):
        values = np.full(len(is_candidate), default)
        values[ends] = key_values[codes]
        yield values


def _text_start_offsets(row: _Row) -> np.ndarray:
    return lengths_to_offsets(row["n_tokens"].values.to_numpy())[:-1]


def _sum_per_text(row: _Row, values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, _text_start_offsets(row))


def _iter_rows(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[_Row]:
    for batch in batches:
        for index in range(len(batch)):
            yield {name: batch[name][index] for name in batch.schema.names}


def _to_list_arrays(**columns) -> dict[str, pa.Array]:
    """Wrap each column in a single-row list array."""
    return {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in columns.items()
    }


def _build_state_table(row: _Row, runs: np.ndarray, **sums) -> pa.Table:
    list_columns = _to_list_arrays(
        doc_id=row["doc_id"].values, n_tokens=row["n_tokens"].values, **sums
    )
    return pa.table(
        {"slab": [row["slab"].as_py()], "runs": [pack(runs)], **list_columns}
    )
