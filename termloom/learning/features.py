"""Text feature extraction for labels, and the training/held-out split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.text import tokens

# Words and their suffixes. Suffixes indicate the category even for out-of-vocabulary words.
_CATEGORY_FEATURES_SQL = """array_distinct(flatten(transform(_words, word ->
    array_compact(array(
        word,
        if(length(word) >= 4, concat('-', right(word, 4)), null),
        if(length(word) >= 6, concat('-', right(word, 6)), null))))))"""

# Features shared by variants of a name: an order-independent hash of all words, bigrams, unigrams,
# and word prefixes and suffixes, which are robust to abbreviations and most typos.
_TERM_FEATURES_SQL = """array_distinct(array_append(flatten(transform(_words, (word, i) ->
    array_compact(array(
        word,
        concat(word, ' ', get(_words, i + 1)),
        if(length(word) >= 5, concat(left(word, 5), '-'), null),
        if(length(word) >= 8, concat(left(word, 8), '-'), null),
        if(length(word) >= 8, concat('-', right(word, 8)), null))))),
    concat('=', md5(array_join(sort_array(_words), ' ')))))"""


def assign_fold(label: Column | str) -> Column:
    """Assign a label to one of 16 deterministic folds by the first hex digit of its SHA-1."""
    return F.substring(F.sha1(label), 1, 1)


def is_held_out(label: Column | str) -> Column:
    """Return whether a label is in the held-out set (3 of the 16 folds)."""
    return assign_fold(label).isin("0", "1", "2")


def with_category_features(df: DataFrame, text_col: str) -> DataFrame:
    """Add a `features` column for predicting the category of a text."""
    return _with_features(df, text_col, _CATEGORY_FEATURES_SQL)


def with_term_features(df: DataFrame, text_col: str) -> DataFrame:
    """Add a `features` column for matching a text to a specific term."""
    return _with_features(df, text_col, _TERM_FEATURES_SQL)


def _with_features(df: DataFrame, text_col: str, features_sql: str) -> DataFrame:
    tokenized = df.withColumn("_words", tokens(F.lower(text_col)))
    return tokenized.withColumn("features", F.expr(features_sql)).drop("_words")


def explode_hashed_features(df: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Explode `features` and hash each element to a 64-bit `feature` to reduce shuffle size."""
    exploded = df.select(*keep_cols, F.explode("features").alias("feature"))
    return exploded.withColumn("feature", F.xxhash64("feature"))
