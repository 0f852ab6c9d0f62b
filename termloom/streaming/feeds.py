"""Streaming readers for landing folders, and backfills that replay historical data through them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from termloom.runtime import session_defaults, ensure_min_partitions
from termloom.sinks.archive import unpack_chunks
from termloom.sources.arrivals import IncrementalInputTable, IngestLog
from termloom.sources.schemas import SCHEMAS
from termloom.sources.text_lines import relative_path
from termloom.storage import Folder
from termloom.streaming.ingest import FileIngest
from termloom.streaming.job import StreamJob

FILES_PER_BATCH = 2000
BACKFILL_DELIVERIES = 3

# By default Spark ignores files over a week older than the newest, which could skip moved files.
_UNLIMITED_FILE_AGE = "10000000d"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_WRITE_BUFFER_BYTES = 128 << 20


def _stream_reader(landing: Folder, files_per_batch: int) -> DataStreamReader:
    return landing.spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )


def read_annotation_stream(
    landing: Folder, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream annotations from Parquet files in `landing` or its partition directories."""
    stream = (
        _stream_reader(landing, files_per_batch)
        .schema(SCHEMAS["annotations"])
        .parquet(landing.uri)
    )
    return stream.select(StructType.fromDDL(SCHEMAS["annotations"]).names)


def read_raw_file_stream(
    landing: Folder, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the `file_path` of each new file under `landing`, recursively, without opening it."""
    reader = (
        _stream_reader(landing, files_per_batch)
        .format("binaryFile")
        .schema(_FILE_SCHEMA)
    )
    files_df = reader.load(landing.uri, recursiveFileLookup=True)
    return files_df.select(
        relative_path("_metadata.file_path", landing).alias("file_path")
    )


def _write_round_robin(df: DataFrame, num_deliveries: int, path: str) -> None:
    """Distribute the rows of `df` round-robin across one partition directory per delivery.

    Unless the concurrent writer limit exceeds the number of directories, Spark first sorts each
    task's rows by partition, which can spill. The open writers share a fixed memory budget.
    """
    delivery_id = F.pmod(F.monotonically_increasing_id(), F.lit(num_deliveries))
    writer = (
        ensure_min_partitions(df)
        .withColumn("delivery", delivery_id)
        .write.partitionBy("delivery")
    )
    with session_defaults(
        df.sparkSession, {_MAX_FILE_WRITERS_CONF: str(num_deliveries + 1)}
    ):
        writer.option(
            "parquet.block.size", _WRITE_BUFFER_BYTES // num_deliveries
        ).parquet(path)


def backfill_annotations(
    job: StreamJob, table_path: str, num_deliveries: int = BACKFILL_DELIVERIES
) -> DataFrame:
    """Run `job` over the new rows of a stored table in several batches and return its result.

    New rows are split into `num_deliveries` deliveries, which are moved to the job's landing folder
    one at a time, resuming the job after each. An interrupted backfill resumes where it stopped,
    and a rerun reads only new files. If previously ingested files were rewritten or removed, it
    diffs the full table against the landed rows and ingests the difference.
    """
    work_folder = Folder(job.spark, job.work_dir)
    ingest_log = IngestLog(work_folder.child("waiting"))
    landing = work_folder.child("landing")

    def process_pending_deliveries() -> None:
        for entry in ingest_log.entries()[-1:]:
            for name in ingest_log.folder.names(f"{entry}/rows"):
                landing.move_in(
                    ingest_log.folder / f"{entry}/rows/{name}", f"{name}-of-{entry}"
                )
                job.catch_up(read_annotation_stream(landing))

    if landing.exists():
        job.catch_up(read_annotation_stream(landing))
    process_pending_deliveries()
    table = IncrementalInputTable(job.spark, "annotations", table_path)
    seen_files = ingest_log.listing()
    if new_files := table.news(seen_files):
        new_df = table.read(new_files)
        if landing.exists() and not seen_files.items() <= table.files.items():
            landed_df = job.spark.read.schema(table.schema).parquet(landing.uri)
            new_df = table.read(table.files).exceptAll(landed_df.select(new_df.columns))
        with work_folder.staging() as staging:
            _write_round_robin(new_df, num_deliveries, staging / "entry/rows")
            ingest_log.record(table.files, staging.child("entry"))
        process_pending_deliveries()
    return job.result()


def backfill_files(
    job: FileIngest, chunks_df: DataFrame, num_deliveries: int = BACKFILL_DELIVERIES
) -> DataFrame:
    """Land archived files in several deliveries, resume `job` after each, and return its result."""
    with unpack_chunks(chunks_df, job.landing) as staged:
        paths = list(staged.uris)
        for offset in range(min(num_deliveries, len(paths))):
            staged.publish(paths[offset::num_deliveries])
            job.catch_up(read_raw_file_stream(job.landing))
    return job.result()
