"""Train a probabilistic suffix tree on a full corpus and score texts with it.

The root is the add-one smoothed distribution over the whole vocabulary. Each pass adds one level,
using exact counts of all n-grams that can still be frequent. The vocabulary and every level remain
DataFrames, so the tree scales with the corpus and never has to fit in a single process.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm import suffix_tree, tree_walk
from termloom.llm.documents import save, temp_workspace
from termloom.llm.key_counts import MISSING_ID
from termloom.llm.suffix_tree import TreeConfig
from termloom.runtime import shuffle_partitions
from termloom.storage import Folder

_TOKENS_PER_SHARD = 2_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: `vocabulary` (word, count, id, gain), its totals and the tree `levels`."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    levels: list[DataFrame]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row of `docs`.

        Tokens are the words, with A-Z lowercased, plus one end token, so an empty text has one
        token. Known tokens are those seen in training. `score` is the text's log10 probability
        under the tree and `base_score` its log10 probability under the root, where all unknown
        words count as one symbol.

        Null text is treated as empty, long texts are not truncated, and null ids stay null.
        Duplicate rows are each scored. Other columns are ignored; empty input returns no rows.
        """
        with temp_workspace(docs.sparkSession) as work_dir:
            tokens = _checkpoint_step(tree_walk.tokenize(docs), work_dir, 0)
            shards = _choose_shard_count(
                docs.sparkSession, max(tree_walk.count_tokens(tokens), self.n_tokens)
            )
            denominator = self.n_tokens + self.n_distinct + 1
            walk_state = tree_walk.start(tokens, self.vocabulary, denominator, shards)
            for depth, level in enumerate(self.levels, 1):
                walk_state = tree_walk.advance_level(
                    _checkpoint_step(walk_state, work_dir, depth), level, shards
                )
            scored_df = save(tree_walk.totals(walk_state))
        return scored_df.withColumn("score", F.col("base_score") + F.col("gain")).drop(
            "gain"
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Write the model to the new folder `path` as Parquet tables and JSON metadata."""
        folder = Folder(spark, path)
        self.vocabulary.write.parquet(folder / "vocabulary")
        for depth, level in enumerate(self.levels, 1):
            level.write.parquet(folder / f"level-{depth}")
        metadata = {"n_tokens": self.n_tokens, "n_distinct": self.n_distinct}
        folder.write_text(
            "model.json", json.dumps(metadata | {"levels": len(self.levels)})
        )


def read(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by `LanguageModel.write`. Its tables are read lazily from `path`."""
    folder = Folder(spark, path)
    metadata = json.loads(folder.read_text("model.json"))
    if "levels" not in metadata:
        raise ValueError(f"{folder.uri} has an older layout: fit the model again")
    vocabulary = spark.read.parquet(folder / "vocabulary")
    levels = [
        spark.read.parquet(folder / f"level-{n + 1}") for n in range(metadata["levels"])
    ]
    return LanguageModel(
        vocabulary, metadata["n_tokens"], metadata["n_distinct"], levels
    )


def fit(docs: DataFrame, config: TreeConfig = TreeConfig()) -> LanguageModel:
    """Fit a model on all rows of `docs`.

    If `docs` is empty, every token is unknown and has probability 1.
    """
    with temp_workspace(docs.sparkSession) as work_dir:
        texts = docs.select("text", F.lit(0).alias("doc_id"))
        tokens = _checkpoint_step(tree_walk.tokenize(texts), work_dir, 0)
        n_tokens = tree_walk.count_tokens(tokens)
        shards = _choose_shard_count(docs.sparkSession, n_tokens)
        min_count = max(config.min_count, math.ceil(config.min_probability * n_tokens))
        words, walk_state = tree_walk.build_vocabulary(
            tokens, min_count, shards, work_dir
        )
        words, n_distinct = words.withColumn("gain", F.lit(0.0)), words.count()

        root_probability = (F.col("count") + 1) / (n_tokens + n_distinct + 1)
        prev_level, completed_levels = (
            words.where(F.col("id") != MISSING_ID).withColumn(
                "probability", root_probability
            ),
            [],
        )
        for depth in range(1, config.depth + 1):
            walk_state = _checkpoint_step(walk_state, work_dir, depth)
            with temp_workspace(docs.sparkSession) as scratch_dir:
                if depth < config.depth:
                    level, walk_state = tree_walk.build_ngram_level(
                        walk_state, min_count, shards, _step_folder(work_dir, depth)
                    )
                else:
                    leaves = tree_walk.find_frequent_ngrams(
                        walk_state, min_count, shards
                    )
                    level = save(
                        leaves.withColumn("id", F.monotonically_increasing_id()),
                        scratch_dir,
                    )
                transitions = save(
                    suffix_tree.compute_transitions(level, prev_level, config),
                    scratch_dir,
                )
                retained_contexts = save(
                    suffix_tree.select_retained_contexts(transitions, config), work_dir
                )
                completed_levels.append(
                    suffix_tree.with_back_off(prev_level, retained_contexts)
                )
                prev_level = save(
                    suffix_tree.estimate_probabilities(transitions, retained_contexts),
                    work_dir,
                )
        frequent_words, *levels = (
            df.drop("probability") for df in (*completed_levels, prev_level)
        )
        vocabulary = save(
            frequent_words.unionByName(words.where(F.col("id") == MISSING_ID))
        )
        return LanguageModel(
            vocabulary, n_tokens, n_distinct, [save(df) for df in levels]
        )


def _step_folder(work_dir: Folder, step: int) -> Folder:
    return work_dir.child(f"step-{step}")


def _checkpoint_step(walk_state: DataFrame, work_dir: Folder, step: int) -> DataFrame:
    """Checkpoint a tree walk step in the run's workspace and discard the previous checkpoint."""
    checkpointed_df = save(walk_state, _step_folder(work_dir, step))
    if step:
        _step_folder(work_dir, step - 1).discard()
    return checkpointed_df


def _choose_shard_count(spark: SparkSession, n_tokens: int) -> int:
    return max(shuffle_partitions(spark), n_tokens // _TOKENS_PER_SHARD)
