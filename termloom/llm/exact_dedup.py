"""Exact deduplication that narrows candidates by length, then prefix hash, then full hash."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.documents import DOC_KEY, key, save, text_or_empty, temp_workspace
from termloom.operators.joins import LookupTable
from termloom.storage import Folder

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_BITMAP_WORDS = 1 << 21


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace (space and U+0009 to U+000D) to a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = 64, **extra_cols: Column
) -> DataFrame:
    """Return one row per document with `doc_id`, `keep_id`, `group_size`, `kept` and `extra_cols`.

    Texts are compared after `normalize_whitespace`. Exactly one row per duplicate group is `kept`:
    the row with the smallest id, or one copy of it if that row is repeated. `keep_id` is its id,
    and is null only if every id in the group is null. `extra_cols` are expressions over `docs`.
    Null text is treated as empty, long texts are compared in full, other columns are ignored,
    and empty input gives an empty result.

    The first scan records the length and a hash of the first `prefix_chars` characters. Only
    documents that match another on both are reread and hashed in full with SHA-256.
    """
    text = normalize_whitespace(text_or_empty())
    fingerprints = save(
        docs.select(
            *key(),
            "doc_id",
            F.monotonically_increasing_id().alias("serial"),
            F.octet_length(text).alias("length"),
            F.xxhash64(F.substring(text, 1, prefix_chars)).alias("prefix_hash"),
            *[column.alias(f"carried_{name}") for name, column in extra_cols.items()],
        )
    )
    with temp_workspace(docs.sparkSession) as work:
        candidates = fingerprints.select(
            *DOC_KEY, "doc_id", "serial", "length", "prefix_hash"
        )
        candidates = _filter_duplicate_candidates(candidates, ["length"], work)
        candidates = save(
            _filter_duplicate_candidates(candidates, ["length", "prefix_hash"], work),
            work,
        )
        hashed_candidates = save(
            candidates.join(_full_hashes(docs, candidates, work), DOC_KEY), work
        )
        groups = hashed_candidates.groupBy("full_hash").agg(
            F.count("*").alias("group_size"),
            F.min(F.struct(*DOC_KEY, "serial", "doc_id")).alias("keeper"),
        )
        duplicates = LookupTable(save(groups.where("group_size > 1"), work)).join(
            hashed_candidates, ["full_hash"]
        )
        duplicates = save(duplicates.select("serial", "group_size", "keeper"))
    return fingerprints.join(duplicates, "serial", "left").select(
        "doc_id",
        F.coalesce("keeper.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (F.coalesce("keeper.serial", "serial") == F.col("serial")).alias("kept"),
        *[F.col(f"carried_{name}").alias(name) for name in extra_cols],
    )


def _filter_duplicate_candidates(
    rows: DataFrame, key_cols: Sequence[str], work: Folder
) -> DataFrame:
    duplicate_keys = (
        rows.groupBy(*key_cols).count().where("count > 1").select(*key_cols)
    )
    return LookupTable(save(duplicate_keys, work)).join(rows, key_cols, "left_semi")


def _full_hashes(docs: DataFrame, survivors: DataFrame, work: Folder) -> DataFrame:
    """Hash the full text of the candidates in `survivors` map-side, so that no text is shuffled.

    Candidates are selected with a fixed-size bitmap (a single-hash Bloom filter). A false positive
    only costs one extra hash.
    """
    key_hash = F.xxhash64(*DOC_KEY)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS)).alias("word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = survivors.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    candidate_texts = (
        docs.select(*key(), "text")
        .select("*", word_index)
        .join(F.broadcast(bitmap), "word")
        .where(F.col("bits").bitwiseAND(bit_mask) != 0)
    )
    full_hash = F.unhex(F.sha2(normalize_whitespace(text_or_empty()), 256))
    return save(
        candidate_texts.select(*DOC_KEY, full_hash.alias("full_hash")).distinct(), work
    )
