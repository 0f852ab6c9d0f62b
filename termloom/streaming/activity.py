"""Streaming jobs that monitor source health, curation sessions and untagged record follow-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termloom.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    periods_since_epoch,
)
from termloom.functions.text import has_text, empty_to_null, trim
from termloom.operators.clean import explode_tags_outer, is_complete
from termloom.operators.joins import LookupTable, bloom_prefilter
from termloom.operators.ordering import assign_range_blocks, with_suffix_min
from termloom.operators.resolve import PrefixRegistry
from termloom.runtime import collect_bounded, materialize_as_parquet, get_tuning_value
from termloom.streaming.ingest import deduplicate_records
from termloom.streaming.job import StreamJob

_MAX_PERIODS = 1_000_000


class SourceHealth(StreamJob):
    """Count received and rejected rows per source in daily windows starting at `build_hour` UTC."""

    _COUNTS = ("n_rows", "n_incomplete", "n_uris", "n_unresolved")

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        registry: PrefixRegistry,
        build_hour: int = 3,
    ):
        super().__init__(spark, work_dir)
        self.registry = registry
        self.build_hour = build_hour
        counts_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        self.windows = self.table(
            "windows",
            f"source_name string, window_start timestamp, {counts_ddl}",
            self._add_up,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        day_window = F.window(
            "submitted_at", "24 hours", startTime=f"{self.build_hour} hours"
        )
        windowed_df = batch.select(
            "source_name",
            day_window.alias("day"),
            is_complete().alias("is_complete"),
            "semantic_tag",
        )
        counts_df = self.registry.resolve(explode_tags_outer(windowed_df)).selectExpr(
            "source_name",
            "day.start AS window_start",
            "bigint(opens_row) AS n_rows",
            "bigint(opens_row AND NOT is_complete) AS n_incomplete",
            "bigint(is_complete AND uri IS NOT NULL) AS n_uris",
            "bigint(is_complete AND uri IS NOT NULL AND prefix IS NULL) AS n_unresolved",
        )
        self.windows.upsert(counts_df, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read()

    def _add_up(self, df: DataFrame) -> DataFrame:
        return df.groupBy("source_name", "window_start").agg(
            *[F.sum(name).alias(name) for name in self._COUNTS]
        )


class CurationSessions(StreamJob):
    """Sessionize each curator's records, splitting on gaps longer than `gap_minutes`.

    Spark's session window requires a watermark and sends all of a curator's records to one task,
    causing skew. Sessions are stored as intervals instead, so late records can extend or merge them.
    """

    _CURATOR = ["curator", "source_name"]

    def __init__(self, spark: SparkSession, work_dir: str, gap_minutes: int = 30):
        super().__init__(spark, work_dir)
        self.gap_micros = gap_minutes * 60 * MICROS_PER_SECOND
        self.sessions = self.table(
            "sessions",
            "source_name string, curator string, session_start timestamp, session_end timestamp, "
            "n_records bigint, n_untagged bigint",
            self._join_up,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_records(
            stream.where(has_text("annotator")).select(
                "record_id",
                "source_name",
                trim("annotator").alias("curator"),
                F.col("submitted_at").alias("session_start"),
                (~has_text("semantic_tag")).cast("long").alias("n_untagged"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        intervals_df = batch.withColumns(
            {"session_end": F.col("session_start"), "n_records": F.lit(1)}
        )
        self.store_stateful(self.sessions, intervals_df, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _join_up(self, intervals_df: DataFrame) -> DataFrame:
        # Intervals that start in the same gap-sized time bucket belong to the same session.
        # Pre-aggregating them limits the window to one row per bucket, even for busy curators.
        bucketed_df = self._merged(
            intervals_df.withColumn(
                "part", periods_since_epoch("session_start", self.gap_micros)
            )
        )
        window = Window.partitionBy(self._CURATOR).orderBy("session_start")
        prev_max_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = F.unix_micros("session_start") - F.unix_micros(prev_max_end)
        flagged_df = bucketed_df.withColumn("after_gap", gap > self.gap_micros)
        return self._merged(
            flagged_df.withColumn("part", F.count_if("after_gap").over(window))
        )

    def _merged(self, intervals_df: DataFrame) -> DataFrame:
        return intervals_df.groupBy(*self._CURATOR, "part").agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_records").alias("n_records"),
            F.sum("n_untagged").alias("n_untagged"),
        )


class UntaggedFollowUps(StreamJob):
    """Match each untagged record to the next tagged record within `wait_hours`, by source and value.

    Joining on the value would produce a cross product of untagged and tagged records for hot keys.
    Instead, both are sorted together by time and a window function finds the next tagged record.

    A pair is matched in the batch of whichever record arrives last, and the table keeps the earliest
    follow-up across batches. New tagged records therefore need only stored untagged ones, and vice
    versa. Those stored records and the new tagged records are prefiltered during the scan.
    """

    _VALUE = ["value", "source_name"]

    def __init__(self, spark: SparkSession, work_dir: str, wait_hours: int = 168):
        super().__init__(spark, work_dir)
        self.wait_micros = wait_hours * MICROS_PER_HOUR
        self.records = self.table(
            "records",
            "value string, source_name string, period bigint, micros bigint, "
            "record_id bigint, tag string",
            part=F.col("period"),
        )
        self.followups = self.table(
            "followups",
            "record_id bigint, source_name string, micros bigint, "
            "followup struct<micros: bigint, record_id: bigint, tag: string>",
            self._earliest,
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming_df = batch.where(has_text("property_value")).select(
            trim("property_value").alias("value"),
            "source_name",
            periods_since_epoch("submitted_at", self.wait_micros).alias("period"),
            F.unix_micros("submitted_at").alias("micros"),
            "record_id",
            empty_to_null(trim("semantic_tag")).alias("tag"),
        )
        self.followups.upsert(self._look_ahead(self._concerned(incoming_df)), batch_id)
        self.records.upsert(incoming_df, batch_id)

    def result(self) -> DataFrame:
        return self.followups.read().selectExpr(
            "record_id",
            "source_name",
            "followup.record_id AS followup_record_id",
            "followup.tag AS followup_tag",
            f"(followup.micros - micros) div {MICROS_PER_SECOND} AS wait_seconds",
        )

    def _concerned(self, incoming_df: DataFrame) -> DataFrame:
        """Return the new or possibly affected untagged records and their candidate follow-ups."""
        untagged_df, tagged_df = self._by_kind(incoming_df)
        if self.records.n_batches():
            periods_df = self._reach(incoming_df).select("period").distinct()
            periods = [
                row.period
                for row in collect_bounded(periods_df, _MAX_PERIODS, "periods")
            ]
            old_untagged_df, old_tagged_df = self._by_kind(
                self.records.read(parts=periods)
            )
            pending_df = materialize_as_parquet(
                untagged_df.union(self._partners(old_untagged_df, tagged_df))
            )
            candidates_df = self._partners(tagged_df, pending_df).union(
                self._partners(old_tagged_df, untagged_df)
            )
        else:
            pending_df = materialize_as_parquet(untagged_df)
            candidates_df = self._partners(tagged_df, pending_df)
        return pending_df.union(materialize_as_parquet(candidates_df))

    def _partners(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Filter `df` to records that may match `other_df`. One is tagged, the other untagged.

        Uses a Bloom filter. False positives do not affect the follow-ups.
        """
        return bloom_prefilter(df, self._reach(other_df), [*self._VALUE, "period"])

    @staticmethod
    def _by_kind(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        return df.where("tag IS NULL"), df.where("tag IS NOT NULL")

    @staticmethod
    def _reach(df: DataFrame) -> DataFrame:
        # Each period is `wait_hours` long, so a tagged record can match in its own period or the
        # previous one, and an untagged record in its own period or the next.
        match_period = F.expr("explode(array(period, period + if(tag IS NULL, 1, -1)))")
        return df.withColumn("period", match_period)

    def _look_ahead(self, df: DataFrame) -> DataFrame:
        """Return the untagged records with their `followup`. Hot keys are split into blocks."""
        order_cols = ["micros", "is_tagged", "record_id"]
        tagged_record = F.when(
            F.col("is_tagged"), F.struct("micros", "record_id", "tag")
        )
        df = df.drop("period").withColumns(
            {"is_tagged": F.isnotnull("tag"), "hash": F.xxhash64(*self._VALUE)}
        )
        is_hot_key = F.col("count") > get_tuning_value(
            self.spark, "termloom.rowsPerTask"
        )
        hot_keys = LookupTable.of(
            df.groupBy("hash").count().where(is_hot_key).select("hash")
        )

        lookahead_window = (
            Window.partitionBy(self._VALUE)
            .orderBy(*map(F.desc, order_cols))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        result_df = hot_keys.join(df, ["hash"], "left_anti").drop("hash")
        result_df = result_df.withColumn(
            "next", F.min(tagged_record).over(lookahead_window)
        )
        if hot_keys.n_rows:
            skewed_df = hot_keys.join(df, ["hash"], "left_semi").drop("hash")
            blocks_df = assign_range_blocks(skewed_df, [*self._VALUE, *order_cols])
            skewed_result_df = with_suffix_min(
                blocks_df, self._VALUE, order_cols, tagged_record, "next"
            )
            result_df = result_df.unionByName(skewed_result_df.drop("block"))
        is_within_wait = F.col("next.micros") - F.col("micros") <= self.wait_micros
        return result_df.where("NOT is_tagged").withColumn(
            "followup", F.when(is_within_wait, F.col("next"))
        )

    @staticmethod
    def _earliest(df: DataFrame) -> DataFrame:
        return df.groupBy("record_id", "source_name", "micros").agg(
            F.min("followup").alias("followup")
        )
