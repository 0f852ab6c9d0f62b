"""Streaming jobs that incrementally maintain mapping sets, new mappings and conflict alerts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.curies import extract_prefix
from termloom.functions.text import empty_to_null
from termloom.operators.clean import parse
from termloom.operators.consolidate import earliest_date
from termloom.operators.grouping import aggregate_by, sorted_set
from termloom.operators.joins import LookupTable, lookup_join
from termloom.operators.ordering import top_k_per_group
from termloom.operators.resolve import PrefixRegistry
from termloom.runtime import materialize
from termloom.settings import Source
from termloom.standard import STANDARD_KEY
from termloom.streaming.job import StreamJob

_KEY_SCHEMA = ", ".join(f"{name} string" for name in STANDARD_KEY)


class LiveMappingSets(StreamJob):
    """Maintain the mapping sets of all annotations. Rows with unresolved URIs go to `unresolved`."""

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        sources: Sequence[Source],
        registry: PrefixRegistry,
    ):
        super().__init__(spark, work_dir)
        self.sources = sources
        self.registry = registry
        self.mappings = self.table(
            "mappings",
            f"{_KEY_SCHEMA}, authors array<string>, mapping_date string, last_submitted timestamp",
            self._merge,
        )
        self.unresolved = self.table(
            "unresolved",
            "record_id bigint, source_name string, subject_label string, uri string, "
            "submitted_at timestamp",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            self.registry.resolve(parse(batch, self.sources)).select(
                *STANDARD_KEY,
                "author_label",
                "mapping_date",
                "record_id",
                "uri",
                "submitted_at",
            )
        )
        is_resolved = F.col("object_id").isNotNull()
        self.unresolved.upsert(parsed_df.where(~is_resolved), batch_id)
        mapping_cols = {
            "authors": F.array("author_label"),
            "last_submitted": F.col("submitted_at"),
        }
        self.mappings.upsert(
            parsed_df.where(is_resolved).withColumns(mapping_cols), batch_id
        )

    def result(self) -> DataFrame:
        authors = F.array_join("authors", ";").alias("author_label")
        return self.mappings.read().select(
            *STANDARD_KEY, authors, "mapping_date", "last_submitted"
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        return aggregate_by(
            df.withColumn("author", F.explode_outer("authors")),
            STANDARD_KEY,
            sorted_set(empty_to_null("author")).alias("authors"),
            earliest_date(),
            F.max("last_submitted").alias("last_submitted"),
        )


class NewMappingFeed(StreamJob):
    """Track incoming mappings absent from a published release, each with its earliest record."""

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        registry: PrefixRegistry,
        published: DataFrame,
    ):
        super().__init__(spark, work_dir)
        self.registry = registry
        known_df = (
            published.fillna("", ["subject_category"]).select(*STANDARD_KEY).distinct()
        )
        self._known = materialize(known_df)
        self.feed = self.table(
            "feed",
            f"{_KEY_SCHEMA}, first struct<submitted_at: timestamp, record_id: bigint>, "
            "published_elsewhere boolean",
            self._merge,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        resolved_df = self.registry.attach_ids(parse(batch))
        first_record = F.min(F.struct("submitted_at", "record_id")).alias("first")
        incoming_df = materialize(aggregate_by(resolved_df, STANDARD_KEY, first_record))
        # Filter the release to this batch's join keys during the scan to avoid shuffling it.
        join_keys = ["subject_label", "object_id"]
        batch_keys_df = incoming_df.select(join_keys).distinct()
        known_df = materialize(
            lookup_join(self._known, batch_keys_df, join_keys, "left_semi")
        )
        publishers_df = known_df.groupBy(join_keys).agg(
            F.collect_set("source_name").alias("publishers")
        )
        new_df = incoming_df.join(known_df, list(STANDARD_KEY), "left_anti").join(
            publishers_df, join_keys, "left"
        )
        n_other_publishers = F.array_size(
            F.array_remove("publishers", F.col("source_name"))
        )
        self.feed.upsert(
            new_df.withColumn(
                "published_elsewhere", (n_other_publishers > 0).eqNullSafe(True)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.feed.read().select(
            *STANDARD_KEY,
            F.col("first.submitted_at").alias("first_submitted"),
            F.col("first.record_id").alias("first_record_id"),
            "published_elsewhere",
        )

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        min_aggs = [
            F.min(name).alias(name) for name in ("first", "published_elsewhere")
        ]
        return aggregate_by(df, STANDARD_KEY, *min_aggs)


class LabelConflictAlerts(StreamJob):
    """Alert on each label that a source maps to multiple terms with the same prefix."""

    _GROUP = ["subject_label", "source_name", "prefix"]
    _BUCKETS = 256

    def __init__(self, spark: SparkSession, work_dir: str, registry: PrefixRegistry):
        super().__init__(spark, work_dir)
        self.registry = registry
        group_ddl = "source_name string, subject_label string, prefix string"
        self._bucket = F.pmod(F.xxhash64(*self._GROUP), F.lit(self._BUCKETS))
        self.terms = self.table(
            "terms",
            f"{group_ddl}, object_id string, since timestamp",
            self._first_uses,
            self._bucket,
        )
        self.alerts = self.table(
            "alerts",
            f"{group_ddl}, first_term string, second_term string, conflict_since timestamp, "
            "n_terms bigint, batch_id bigint",
            self._latest,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_terms_df = self.registry.attach_ids(parse(batch)).withColumns(
            {"prefix": extract_prefix("object_id"), "since": F.col("submitted_at")}
        )
        batch_terms_df = materialize(self._first_uses(batch_terms_df))
        self.terms.upsert(batch_terms_df, batch_id)

        affected_groups = LookupTable.of(batch_terms_df.select(self._GROUP).distinct())
        buckets = [
            bucket
            for (bucket,) in affected_groups.rows.select(self._bucket)
            .distinct()
            .collect()
        ]
        terms_df = self.terms.read(
            lambda df: affected_groups.join(df, self._GROUP, "left_semi"), buckets
        )
        conflicts_df = (
            terms_df.groupBy(self._GROUP)
            .agg(F.count("since").alias("n_terms"))
            .where("n_terms > 1")
        )
        earliest_terms_df = (
            top_k_per_group(terms_df, self._GROUP, ["since", "object_id"], 2, "place")
            .groupBy(self._GROUP)
            .agg(
                F.min_by("object_id", "place").alias("first_term"),
                F.max_by("object_id", "place").alias("second_term"),
                F.max("since").alias("conflict_since"),
            )
        )
        alerts_df = earliest_terms_df.join(conflicts_df, self._GROUP).withColumn(
            "batch_id", F.lit(batch_id)
        )
        self.alerts.upsert(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch_id")

    def _first_uses(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._GROUP, "object_id").agg(F.min("since").alias("since"))

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_alert = F.max_by(F.struct(df.columns), "batch_id")
        return (
            df.groupBy(self._GROUP).agg(latest_alert.alias("alert")).select("alert.*")
        )
