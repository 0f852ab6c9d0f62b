"""Rank published mappings by how likely they are to be curation errors.

There are no labeled errors, so a logistic regression is trained to distinguish real mappings from
negative samples that pair the same labels with random terms (noise-contrastive estimation). Real
mappings that score like negative samples are suspect. Features are computed leave-one-out, so a
mapping never counts as evidence for itself.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.analysis.labels import with_normalized_label
from termloom.functions.curies import extract_prefix
from termloom.functions.text import normalize_label, tokens
from termloom.operators.grouping import count_distinct_low_cardinality
from termloom.operators.joins import LookupTable, lookup_join
from termloom.operators.ordering import assign_range_blocks, with_row_numbers
from termloom.runtime import materialize, materialize_as_parquet

# Negative terms are sampled within random groups of about this many claims. A claim is one
# source's mapping of a label to a term.
_CLAIMS_PER_SAMPLING_GROUP = 1000

_EXAMPLE_KEY = ["id", "is_drawn"]
_AGREEING_SOURCES_SQL = "nvl(array_size(array_remove(sources, source_name)), 0)"

# Input features of the logistic regression.
_EVIDENCE_FEATURES = (
    "log1p(agreeing_sources)",
    "log1p(dissenting_sources)",
    "log1p(other_labels)",
    "wording_fit",
    "double(other_labels > 0 AND wording_fit = 0)",
    "log(category_fit)",
)


def rank_suspect_mappings(published: DataFrame) -> DataFrame:
    """Return each (source, label, term) with its `suspicion` (0 to 1), rank (`place`) and features.

    `agreeing_sources` and `dissenting_sources` count the other sources that publish the label with
    and without this term. `other_labels` counts the term's other labels, and `wording_fit` is the
    largest fraction of them containing any single word of this label. `category_fit` is the
    fraction of the category's other mappings that use the term's prefix.
    """
    pairs = materialize_as_parquet(
        with_normalized_label(published)
        .groupBy("label", "source_name", "object_id")
        .agg(F.max(normalize_label("subject_category")).alias("category"))
        .groupBy("label", "object_id")
        .agg(F.collect_list(F.struct("source_name", "category")).alias("claims"))
    ).withColumn("sources", F.array_compact("claims.source_name"))
    claims = pairs.select("label", "object_id", "sources", F.inline("claims"))
    pairs = pairs.drop("claims")
    examples = materialize_as_parquet(
        _build_examples(_sample_negative_terms(claims), claims, pairs)
    )
    suspicion = F.lit(0.5)
    if examples.select("is_drawn").distinct().count() == 2:
        feature_cols = [F.expr(expression) for expression in _EVIDENCE_FEATURES]
        training = examples.select(
            array_to_vector(F.array(feature_cols)).alias("features"), "is_drawn"
        )
        model = LogisticRegression(labelCol="is_drawn", regParam=1e-3, tol=1e-4).fit(
            training
        )
        weighted = (
            feature * float(weight)
            for feature, weight in zip(feature_cols, model.coefficients)
        )
        suspicion = F.round(1 / (1 + F.exp(-sum(weighted, F.lit(model.intercept)))), 6)

    scored = examples.where("is_drawn = 0").withColumns(
        {"suspicion": suspicion, "rank": -suspicion}
    )
    sort_cols = ["rank", "label", "source_name", "object_id"]
    return with_row_numbers(
        assign_range_blocks(scored, sort_cols), [], sort_cols, "place"
    ).select(
        "place",
        "source_name",
        "label",
        "object_id",
        "suspicion",
        "agreeing_sources",
        "dissenting_sources",
        "other_labels",
        "wording_fit",
        "category_fit",
    )


def _sample_negative_terms(claims: DataFrame) -> DataFrame:
    """Materialize claims with an `id` and a negative term, `drawn`, from the next shuffled row."""
    source_counts = claims.groupBy("label").agg(
        count_distinct_low_cardinality("source_name").alias("label_sources")
    )
    claims = claims.withColumn("agreeing_sources", F.expr(_AGREEING_SOURCES_SQL)).drop(
        "sources"
    )
    claim_hash = F.xxhash64("label", "source_name", "object_id")
    n_groups = 1 + claims.count() // _CLAIMS_PER_SAMPLING_GROUP
    sampling_window = Window.partitionBy(F.pmod(claim_hash, F.lit(n_groups))).orderBy(
        claim_hash
    )
    return materialize_as_parquet(
        lookup_join(claims, source_counts, ["label"])
        .withColumn(
            "drawn", F.nullif(F.lead("object_id").over(sampling_window), "object_id")
        )
        .withColumn("id", F.monotonically_increasing_id())
    )


def _build_examples(
    samples: DataFrame, claims: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Build an example per claim and per negative sample. Only real ones keep text columns."""
    real = samples.withColumn("is_drawn", F.lit(0))
    negatives = samples.withColumns({"is_drawn": F.lit(1), "object_id": F.col("drawn")})
    real, negatives = (
        df.drop("drawn").where(F.isnotnull("object_id")) for df in (real, negatives)
    )
    word_overlap = _compute_word_overlap(real.union(negatives), pairs)

    negatives = LookupTable(pairs).join(negatives, ["label", "object_id"], "left")
    negatives = negatives.withColumns(
        {
            "agreeing_sources": F.expr(_AGREEING_SOURCES_SQL),
            "own_label": F.isnotnull("sources").cast("int"),
        }
    )
    examples = real.withColumn("own_label", F.lit(1)).unionByName(
        negatives.drop("sources")
    )

    prefix = extract_prefix("object_id").alias("prefix")
    category_total = (
        F.sum("count").over(Window.partitionBy("category")).alias("in_category")
    )
    prefix_counts = materialize(
        claims.groupBy("category", prefix).count().select("*", category_total)
    )
    prefix_lookup = LookupTable(prefix_counts.drop("in_category"))
    examples = prefix_lookup.join(
        examples.select("*", prefix), ["category", "prefix"], "left"
    )
    examples = lookup_join(
        examples,
        prefix_counts.select("category", "in_category").distinct(),
        ["category"],
    )
    text_cols = ("label", "source_name", "object_id")
    examples = examples.withColumns(
        {name: F.when(F.col("is_drawn") == 0, F.col(name)) for name in text_cols}
    )
    return examples.join(word_overlap.hint("merge"), _EXAMPLE_KEY).selectExpr(
        *text_cols,
        "is_drawn",
        "agreeing_sources",
        "label_sources - 1 - agreeing_sources AS dissenting_sources",
        "term_labels - own_label AS other_labels",
        "nvl(try_divide(worded_alike - own_label, term_labels - own_label), 0) AS wording_fit",
        "(nvl(count, 0) + is_drawn) / (in_category + 1) AS category_fit",
    )


def _compute_word_overlap(examples: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the labels of each example's term, and the most that share one word with its label."""
    # Append an empty sentinel word to every label, so its count is the term's total label count.
    word = F.explode(F.array_append(F.array_distinct(tokens("label")), "")).alias(
        "word"
    )
    term_word_counts = (
        pairs.select("object_id", word).groupBy("object_id", "word").count()
    )
    matched = LookupTable(materialize_as_parquet(term_word_counts)).join(
        examples.select(*_EXAMPLE_KEY, "object_id", word), ["object_id", "word"]
    )
    return matched.groupBy(_EXAMPLE_KEY).agg(
        F.max("count").alias("term_labels"),
        F.max(F.when(F.col("word") != "", F.col("count"))).alias("worded_alike"),
    )
