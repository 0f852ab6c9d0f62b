"""A quality classifier on subword embeddings (Joulin et al., "Bag of Tricks", 2017).

Words, word bigrams and character n-grams are hashed into a single embedding table. A document is
represented by the mean of its embeddings, which a softmax layer maps to a probability.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.llm.arrays import HASH_MULTIPLIER, Words, concat_ranges, split_into_slabs
from termloom.llm.documents import DOC_KEY, key, save, text_bytes, temp_workspace
from termloom.storage import Folder

THRESHOLD = 0.7

_MAX_BUCKET_BITS = 24
_NGRAM_SIZES = (3, 4)
# Two buckets are reserved. One is the end-of-text marker. The other replaces the buckets of an
# immediately repeated word, so that keyword stuffing is learned once for all words.
_END, _DOUBLED_WORD = 0, 1

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and limits on the training sample.

    Sampling takes up to `max_examples` labelled documents with the lowest id hashes, then keeps
    the shortest of those up to a total of `max_bytes`. Documents are never truncated.
    """

    max_examples: int = 8_000
    max_bytes: int = 32 << 20
    bucket_bits: int = 20
    dimensions: int = 8
    steps: int = 20_000
    max_epochs: int = 30
    learning_rate: float = 1.0
    seed: int = 0


class QualityModel(NamedTuple):
    """One embedding per hash bucket, and the output weights that produce the two class logits."""

    embeddings: np.ndarray
    output: np.ndarray

    def score(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add `score`, the probability of label 1, and `predicted`, 1 if `score >= threshold` else 0.

        Only the text is used. Null texts and texts without words are scored on the end marker
        alone, and long texts are not truncated. Returns one row per input row, including
        duplicates, so empty input gives empty output. Other columns are preserved unless their
        names collide with an output column.
        """
        # Averaging and the output layer are both linear, so one scalar per bucket is enough.
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        margins = docs.sparkSession.sparkContext.broadcast(margins)

        @F.arrow_udf("double")
        def predict_probability(contents: pa.Array) -> pa.Array:
            slab_margins = [
                _Features(slab["content"], len(margins.value)).averages(margins.value)
                for slab in split_into_slabs([pa.record_batch({"content": contents})])
            ]
            return pa.array((1 + np.tanh(np.concatenate([[], *slab_margins]) / 2)) / 2)

        scored = docs.withColumn("score", predict_probability(text_bytes()))
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the model to the new directory `path`, omitting all-zero embeddings."""
        folder = Folder(spark, path)
        buckets = np.flatnonzero(self.embeddings.any(axis=1))
        axes = {
            f"axis_{n}": values for n, values in enumerate(self.embeddings[buckets].T)
        }
        vectors = spark.createDataFrame(pa.table({"bucket": buckets} | axes))
        vectors.write.parquet(folder / "vectors")
        metadata = {"n_buckets": len(self.embeddings), "output": self.output.tolist()}
        folder.write_text("model.json", json.dumps(metadata))


def read(spark: SparkSession, path: str) -> QualityModel:
    """Load a model written to `path` by `QualityModel.write`."""
    folder = Folder(spark, path)
    metadata = json.loads(folder.read_text("model.json"))
    output = np.array(metadata["output"], np.float32)
    embeddings = np.zeros((metadata["n_buckets"], len(output)), np.float32)
    buckets, *axes = map(
        np.asarray, spark.read.parquet(folder / "vectors").toArrow().columns
    )
    embeddings[buckets] = np.column_stack(axes)
    return QualityModel(embeddings, output)


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a classifier on the documents labelled 0 or 1 in `labels` (doc_id, quality).

    Other labels are ignored, and an id with conflicting labels gets the lower one. With no
    labelled documents, the model scores everything 0.5.
    """
    if not 2 <= config.bucket_bits <= _MAX_BUCKET_BITS:
        raise ValueError(f"bucket_bits must be from 2 to {_MAX_BUCKET_BITS}")
    examples, targets = [], []
    for slab in split_into_slabs(
        _sample_training_set(docs, labels, config).to_batches(), 1 << 19
    ):
        examples += _Features(slab["content"], 1 << config.bucket_bits).examples()
        targets += slab["quality"].to_pylist()
    pa.default_memory_pool().release_unused()
    return _train_sgd(examples, targets, config)


def _sample_training_set(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Sample documents by id hash and size, then collect only the sampled texts and labels."""
    labels = labels.where(F.col("quality").isin(0, 1))
    labels = labels.groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    sample_key = (F.xxhash64("doc") / 2.0**64 + 0.5).alias("draw")
    sizes = docs.select(
        *key(), "doc_id", F.length(text_bytes()).alias("size")
    ).distinct()
    cumulative_size = F.sum("size").over(
        Window.partitionBy(F.lit(0)).orderBy("size", *DOC_KEY)
    )
    with temp_workspace(docs.sparkSession) as workspace:
        labelled = save(sizes.join(labels, "doc_id").select("*", sample_key), workspace)
        # Pre-filter so that only about twice `max_examples` rows reach the single top-k task.
        fraction = (2 * config.max_examples + 100) / max(labelled.count(), 1)
        candidates = labelled.where(F.col("draw") < fraction).orderBy("draw", *DOC_KEY)
        sampled = candidates.limit(config.max_examples).withColumn(
            "total", cumulative_size
        )
        sampled = save(sampled.where(F.col("total") <= config.max_bytes), workspace)
        texts = docs.select(*key(), text_bytes()).join(F.broadcast(sampled), DOC_KEY)
        return (
            texts.dropDuplicates(DOC_KEY)
            .orderBy(*DOC_KEY)
            .select("content", "quality")
            .toArrow()
        )


def _train_sgd(
    examples: list[Example], targets: list[int], config: TrainingConfig
) -> QualityModel:
    """Minimize cross-entropy loss by stochastic gradient descent, one document per step."""
    rng = np.random.default_rng(config.seed)
    # Initialize embeddings to zero so that buckets unseen in training add no signal.
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2))
    output = output.astype(np.float32)
    epochs = min(config.max_epochs, -(-config.steps // max(len(examples), 1)))
    order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
    for step, index in enumerate(order):
        buckets, counts = examples[index]
        weights = np.divide(counts, counts.sum(), dtype=np.float32)
        lr = config.learning_rate * (1 - step / len(order))
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = weights @ vectors
        logits = doc_vector @ output
        grad = np.exp(logits - logits.max())
        grad /= grad.sum()
        grad[targets[index]] -= 1
        # Normalize the update so that it moves the document vector equally for any text length.
        embeddings[buckets] = vectors - np.outer(
            weights, lr / (weights @ weights) * output @ grad
        )
        output -= lr / (1 + doc_vector @ doc_vector) * np.outer(doc_vector, grad)
    return QualityModel(embeddings, output)


class _Features:
    """Hashed features of a batch of texts: the buckets of each distinct word, and one per bigram."""

    def __init__(self, texts: pa.Array, n_buckets: int):
        self._n_buckets = n_buckets
        self._words = words = Words(texts)
        self._codes, vocab = words.encoded()
        vocab = vocab.to_pylist()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab)
        )
        self._own, self._own_bounds = self._word_buckets(vocab, hashes)

        # Each word forms a bigram with the next; a text's last word gets the end marker instead.
        hashes, next_hashes = hashes[self._codes], np.roll(hashes[self._codes], -1)
        self._pairs = np.where(
            hashes == next_hashes,
            _DOUBLED_WORD,
            self._bucket(hashes * HASH_MULTIPLIER + next_hashes),
        )
        self._pairs[words.bounds[1:][words.counts > 0] - 1] = _END
        self._is_doubled = self._pairs == _DOUBLED_WORD

    def _bucket(self, hashes: np.ndarray) -> np.ndarray:
        high_bits = (
            (hashes ^ (hashes >> np.uint64(29))) * HASH_MULTIPLIER
        ) >> np.uint64(32)
        return ((high_bits * np.uint64(self._n_buckets - 2)) >> np.uint64(32)).astype(
            np.int32
        ) + 2

    def _word_buckets(
        self, words: list[bytes], hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the buckets of each word and its space-padded n-grams, with per-word offsets."""
        padded = b" ".join([b"", *words, b""]).decode(errors="replace") + " " * max(
            _NGRAM_SIZES
        )
        code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
        is_word_char = code_points != ord(" ")
        starts = np.flatnonzero(~is_word_char)[: len(words) + 1]
        n = starts[-1]
        table = np.full((n, len(_NGRAM_SIZES) + 1), -1, np.int32)
        table[starts[:-1], -1] = self._bucket(hashes)
        ngram_hashes = code_points[:n]
        in_word = np.ones(n, bool)
        for size in range(2, max(_NGRAM_SIZES) + 1):
            ngram_hashes = ngram_hashes * HASH_MULTIPLIER + code_points[size - 1 :][:n]
            if size in _NGRAM_SIZES:
                table[:, _NGRAM_SIZES.index(size)] = np.where(
                    in_word, self._bucket(ngram_hashes), -1
                )
            in_word &= is_word_char[size - 1 :][:n]
        valid_indices = np.flatnonzero(table.ravel() >= 0)
        return table.ravel()[valid_indices], np.searchsorted(
            valid_indices, starts * table.shape[1]
        )

    def averages(self, values: np.ndarray) -> np.ndarray:
        """Return the mean of `values` over the buckets of each text."""
        word_sums = np.add.reduceat(
            values[self._own], self._own_bounds[:-1], dtype=np.float64
        )
        sizes = np.diff(self._own_bounds)[self._codes]
        word_sums = np.where(
            self._is_doubled, sizes * values[_DOUBLED_WORD], word_sums[self._codes]
        )
        sums, counts = (
            np.bincount(self._words.owners, per_word, len(self._words.counts))
            for per_word in (word_sums + values[self._pairs], sizes + 1)
        )
        return np.where(counts > 0, sums / np.maximum(counts, 1), values[_END])

    def examples(self) -> Iterator[Example]:
        """Yield the distinct buckets of each text and their counts."""
        sizes = np.diff(self._own_bounds)
        for start, end in zip(self._words.bounds, self._words.bounds[1:]):
            codes = self._codes[start:end]
            word_buckets = self._own[
                concat_ranges(self._own_bounds[codes], sizes[codes])
            ]
            word_buckets[np.repeat(self._is_doubled[start:end], sizes[codes])] = (
                _DOUBLED_WORD
            )
            bigram_buckets = self._pairs[start:end] if start < end else [_END]
            buckets, counts = np.unique(
                np.append(word_buckets, bigram_buckets), return_counts=True
            )
            yield buckets, counts.astype(np.min_scalar_type(counts.max()))
