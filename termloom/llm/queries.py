"""Predefined jobs over a directory containing `documents.parquet` and `labels.parquet`.

Each job takes `(spark, data_dir)`, applies one operator to the corpus, and returns per-document
results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.llm import byte_bpe, language_model, quality_classifier, quality_rules
from termloom.llm.documents import text_or_empty
from termloom.llm.exact_dedup import find_exact_duplicates, normalize_whitespace
from termloom.llm.line_dedup import remove_boilerplate
from termloom.llm.packing import pack_pieces
from termloom.llm.pieces import tokenize_into_pieces
from termloom.llm.sentence_dedup import remove_repeated_sentences
from termloom.llm.simhash import find_near_duplicates
from termloom.llm.spans import remove_byte_spans
from termloom.llm.suffix_dedup import repeated_spans
from termloom.llm.vocabulary_files import resolve_tokenizer_path
from termloom.runtime import ensure_min_partitions

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

# DuckDB reference queries that tests use to cross-check the jobs of the same name.
EXACT_DEDUP_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept,
       sha256(normalized) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalized
    FROM documents
)
WINDOW copies AS (PARTITION BY normalized)
"""

SITE_LINE_DEDUP_SQL = """
WITH pages AS (
    SELECT *, string_split(text, chr(10)) AS parts, count(*) OVER (PARTITION BY source) AS total
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (
        SELECT doc_id, source, total, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM pages
    )
), boilerplate AS (
    SELECT source, bare, true AS goes FROM lines WHERE bare != ''
    GROUP BY source, bare, total
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) / total > 0.02
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (goes IS NULL), '') AS text,
           count(*) AS n_lines,
           count(goes) AS n_removed_lines
    FROM lines LEFT JOIN boilerplate USING (source, bare)
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _read_repartitioned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus with enough partitions for CPU-heavy work, even from one small file."""
    return ensure_min_partitions(read_documents(spark, data_dir))


def held_out(n_folds: int) -> Column:
    """Return whether a row is in the held-out fold, one of `n_folds`. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(2)


def train_quality_model(
    docs: DataFrame, data_dir: str
) -> quality_classifier.QualityModel:
    """Train the quality classifier on `docs`, holding out a quarter of the labels."""
    labels = docs.sparkSession.read.parquet(f"{data_dir}/labels.parquet")
    return quality_classifier.fit(docs, labels.where(~held_out(4)))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document, append end-of-document id 1, and split into pieces of up to 4096 ids."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir)
    return tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )


def _removal_counts() -> list[Column]:
    zero = F.lit(0).cast("long")
    n_removed = F.aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return [
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
    ]


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte substrings; return removal counts and a hash of the remaining text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_byte_spans(docs, repeated_spans(docs)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        *_removal_counts(),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group texts that match after whitespace normalization, and mark the one to keep per group."""
    digest = F.sha2(normalize_whitespace(text_or_empty()), 256)
    return find_exact_duplicates(read_documents(spark, data_dir), text_sha256=digest)


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all texts into 4096-token sequences; return each piece's position and checksum."""
    pieces = build_training_pieces(
        _read_repartitioned_documents(spark, data_dir), tokenizer_dir
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every text; return hashes of the token ids and the decoded bytes."""
    ranks_path = resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    encoded = byte_bpe.encode(
        _read_repartitioned_documents(spark, data_dir), ranks_path
    )
    return byte_bpe.decode(encoded, ranks_path).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first occurrence of each sentence span; return the texts and removal counts."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_sentences(docs).select("doc_id", "text", *_removal_counts())


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents and return the probability that each text is high quality."""
    docs = _read_repartitioned_documents(spark, data_dir)
    scored = train_quality_model(docs, data_dir).score(docs)
    return scored.select("doc_id", held_out(4).alias("held_out"), "score", "predicted")


def suffix_tree_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log probability under a language model trained on 6/7 of the corpus."""
    docs = _read_repartitioned_documents(spark, data_dir)
    model = language_model.fit(docs.where(~held_out(7)))
    return model.score(docs).select(
        "doc_id",
        held_out(7).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def site_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines repeated on over 2% of a source's pages; return the texts and line counts."""
    return remove_boilerplate(
        read_documents(spark, data_dir).select("doc_id", "source", "text")
    )


def adaptive_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each text against thresholds fitted to its language and source; list failed rules."""
    return quality_rules.evaluate_rules(
        _read_repartitioned_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's SimHash fingerprint and near-duplicate cluster."""
    return find_near_duplicates(_read_repartitioned_documents(spark, data_dir)).select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
        "kept",
    )
