"""Base class for all streaming jobs.

Late data is never dropped, so no job sets a watermark. Each micro-batch is upserted by batch id
into tables with an order-independent merge. Together with the query's checkpoint, this gives
exactly-once results across restarts.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termloom.runtime import scratch_scope, session_defaults
from termloom.sinks.merge_table import MergeTable

# Keep state in RocksDB rather than on the heap, unless the session is configured otherwise.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming query with its checkpoint and tables in `work_dir`."""

    # Number of stored batches of a table that are compacted into one.
    fan_in = 10

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.work_dir = work_dir

    def table(
        self,
        name: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        part: Column | None = None,
    ) -> MergeTable:
        """Return a `MergeTable` stored under `name` in the job's `work_dir`."""
        return MergeTable(
            self.spark, f"{self.work_dir}/{name}", schema, merge_fn, part, self.fan_in
        )

    @staticmethod
    def store_stateful(table: MergeTable, batch: DataFrame, batch_id: int) -> None:
        """Upsert the output of a stateful operator.

        An already stored batch is written to the noop sink so that its state is still committed.
        """
        if not table.upsert(batch, batch_id):
            batch.write.format("noop").mode("append").save()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to `apply`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch. Must be idempotent, as a batch may be replayed after a failure."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last stored batch."""

    def start(self, stream: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query with a trigger such as `processingTime="1 minute"`."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch, batch_id)

        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with session_defaults(stream.sparkSession, _STATE_SETTINGS):
            return writer.start(checkpointLocation=f"{self.work_dir}/checkpoint")

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()
