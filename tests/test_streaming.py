"""Test that streaming jobs recover from mid-batch failures and match the batch results."""

import gzip
import os
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from termloom.plans import all_jobs
from termloom.settings import Source
from termloom.sinks.merge_table import MergeTable
from termloom.sources.schemas import SCHEMAS
from termloom.storage import Folder
from termloom.streaming.activity import UntaggedFollowUps
from termloom.streaming.feeds import read_annotation_stream, read_raw_file_stream
from termloom.streaming.ingest import FileIngest, RecordStore
from termloom.streaming.job import StreamJob
from termloom.streaming.mappings import LabelConflictAlerts
from termloom.tables import Tables
from tests.brute_force import get_reference_impl, files
from tests.brute_force.data import ReferenceData
from tests.helpers import assert_same_rows, settings

JOBS = all_jobs()
ANNOTATION_STREAM_JOBS = [
    name for name in JOBS if name.startswith("stream_") and "files" not in name
]


@pytest.fixture(scope="module")
def many_files(odd, tmp_path_factory):
    """Write the edge-case tables with annotations in three files, a split no other test uses."""
    data_dir = tmp_path_factory.mktemp("many_files")
    for name in SCHEMAS:
        table = pq.read_table(f"{odd.folder}/{name}.parquet")
        chunks = table.combine_chunks().to_batches(max_chunksize=len(table) // 3 + 1)
        (data_dir / f"{name}.parquet").mkdir()
        for i, chunk in enumerate(chunks):
            pq.write_table(
                table.from_batches([chunk]), data_dir / f"{name}.parquet/{i}.parquet"
            )
    return str(data_dir)


@pytest.fixture
def crash_in_second_batch(monkeypatch):
    """Fail once, after the second micro-batch's first upsert but before Spark commits the batch."""
    original_upsert = MergeTable.upsert
    call_counter = count()

    def upsert_then_crash(table, rows, batch):
        is_new = original_upsert(table, rows, batch)
        if batch == 1 and next(call_counter) == 0:
            raise RuntimeError("made-up crash")
        return is_new

    monkeypatch.setattr(MergeTable, "upsert", upsert_then_crash)


@pytest.mark.parametrize("name", ANNOTATION_STREAM_JOBS)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, odd, many_files, tmp_path, crash_in_second_batch, name
):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        JOBS[name](spark, many_files, str(tmp_path))
    assert_same_rows(
        JOBS[name](spark, many_files, str(tmp_path)), get_reference_impl(name)(odd)
    )


def test_interrupted_single_file_backfill_does_not_duplicate_rows(
    spark, odd, tmp_path, crash_in_second_batch
):
    name = "stream_source_health"
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        JOBS[name](spark, odd.folder, str(tmp_path))
    for _ in range(2):
        assert_same_rows(
            JOBS[name](spark, odd.folder, str(tmp_path)), get_reference_impl(name)(odd)
        )


def test_each_file_is_ingested_or_quarantined_exactly_once(
    spark, odd, tmp_path, crash_in_second_batch
):
    tables = Tables(spark, odd.folder)
    job = FileIngest(spark, str(tmp_path), tables.sources, tables.unpacked_files())
    assert job.landing.files()["c/broken.txt"].size == 0
    stream = read_raw_file_stream(job.landing, files_per_batch=6)
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        job.catch_up(stream)
    job.catch_up(stream)
    assert_same_rows(job.result(), files.stream_ingest_files(odd))
    rejected_files = (file for file in files.check_files(odd) if file.verdict != "ok")
    assert_same_rows(
        job.quarantine.read(),
        [(f.path, f.source, f.verdict, f.missing) for f in rejected_files],
    )


def test_old_empty_and_hidden_files_are_processed(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    sources = [
        Source(name, f"{name}.csv") for name in ("new", "old", "_hidden", "empty")
    ]
    job = FileIngest(spark, str(tmp_path), sources, str(landing_dir))
    landing_dir.mkdir()
    for names in (["new"], ["old", "empty", ".partial"], ["_hidden"], []):
        for name in names:
            file = landing_dir / f"{name}.csv"
            file.write_text(
                "" if name == "empty" else "PROPERTY_VALUE,SEMANTIC_TAG\na,b\n"
            )
            os.utime(file, (1, 1) if name == "old" else None)
        job.catch_up(read_raw_file_stream(job.landing))
    assert_same_rows(
        job.result().select("source_name"), [("new",), ("old",), ("_hidden",)]
    )
    quarantined_df = job.quarantine.read().select("file_path", "verdict")
    assert_same_rows(quarantined_df, [("empty.csv", "bad_header")])


def test_corrupt_file_is_quarantined_without_stopping_stream(spark, tmp_path, caplog):
    # Simulate corruption with truncated and invalid gzip files.
    text = "PROPERTY_VALUE,SEMANTIC_TAG\n" + "".join(
        f"{n * n},b\n" for n in range(50_000)
    )
    valid_gz = gzip.compress(text.encode())
    file_batches = [
        {
            "a b+%/s.gz": valid_gz,
            "cut/s.gz": valid_gz[:-1000],
            "junk/s.gz": b"junk",
            "x/y.gz": b"junk",
        },
        {"_hidden/s.gz": valid_gz[:-1000], "later/s.gz": valid_gz},
    ]
    landing_dir = tmp_path / "landing"
    job = FileIngest(spark, str(tmp_path), [Source("s", "s.gz")], str(landing_dir))
    for file_batch in file_batches:
        for path, content in file_batch.items():
            (landing_dir / path).parent.mkdir(parents=True)
            (landing_dir / path).write_bytes(content)
        job.catch_up(read_raw_file_stream(job.landing))
    row_counts_df = job.result().groupBy("file_path").count()
    assert_same_rows(row_counts_df, [("a b+%/s.gz", 50_000), ("later/s.gz", 50_000)])
    corrupt_files = [
        (f"{subdir}/s.gz", "s", "unreadable", [])
        for subdir in ("cut", "junk", "_hidden")
    ]
    assert_same_rows(
        job.quarantine.read(), [*corrupt_files, ("x/y.gz", "", "unknown_file", [])]
    )
    assert "cut/s.gz: quarantined" in caplog.text


def test_temporarily_unavailable_file_is_ingested_on_restart(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    original_read = FileIngest._read
    landing_dir.mkdir()
    (landing_dir / "s.csv").write_text("PROPERTY_VALUE,SEMANTIC_TAG\na,b\n")
    job = FileIngest(spark, str(tmp_path), [Source("s", "s.csv")], str(landing_dir))

    def read_during_outage(job, paths):
        moved_dir = landing_dir.rename(tmp_path / "away")
        try:
            return original_read(job, paths)
        finally:
            moved_dir.rename(landing_dir)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(FileIngest, "_read", read_during_outage)
        job.catch_up(read_raw_file_stream(job.landing))
    job.catch_up(read_raw_file_stream(job.landing))
    assert job.result().count() == 1 and job.quarantine.read().isEmpty()


def test_annotations_are_ingested_regardless_of_file_age(spark, odd, tmp_path):
    annotations = pq.read_table(f"{odd.folder}/annotations.parquet")
    landing_dir = tmp_path / "landing"
    job = RecordStore(spark, str(tmp_path))
    landing_dir.mkdir()
    for name, rows, times in [
        ("a", annotations[:400], None),
        ("b", annotations[400:], (1, 1)),
    ]:
        pq.write_table(rows, landing_dir / name)
        os.utime(landing_dir / name, times)
        job.catch_up(read_annotation_stream(Folder(spark, landing_dir)))
    assert_same_rows(job.result(), get_reference_impl("stream_drop_redeliveries")(odd))


def test_incremental_input_matches_batch_result_after_each_run(
    spark, odd, growing, tmp_path
):
    name = "stream_source_health"
    rows = pq.read_table(f"{odd.folder}/annotations.parquet")
    # The last step overwrites the fourth file with more rows.
    steps = [
        (0, rows[:150]),
        (1, rows[150:300]),
        (2, rows[300:450]),
        (3, rows[450:600]),
    ]
    for file_idx, chunk in [*steps, (3, rows[450:])]:
        pq.write_table(chunk, growing / f"annotations.parquet/{file_idx}.parquet")
        result_df = JOBS[name](spark, str(growing), str(tmp_path / "work"))
        assert_same_rows(result_df, get_reference_impl(name)(ReferenceData(growing)))


@pytest.mark.parametrize("name", ["stream_label_conflicts", "stream_untagged_followup"])
def test_small_batch_scans_small_fraction_of_history(
    spark, odd, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(StreamJob, "fan_in", 2)
    tables = Tables(spark, odd.folder)
    original_scan = MergeTable._scan
    scan_ratios = []
    if name == "stream_label_conflicts":
        job = LabelConflictAlerts(spark, str(tmp_path), tables.registry)
    else:
        job = UntaggedFollowUps(spark, str(tmp_path))

    def spy_scan(table, segments, parts=None):
        if parts:
            scan_ratios.append(
                original_scan(table, segments, parts).count()
                / original_scan(table, segments).count()
            )
        return original_scan(table, segments, parts)

    monkeypatch.setattr(MergeTable, "_scan", spy_scan)
    latest_record_id = max(odd.resolved, key=lambda row: row.submitted_at).record_id
    for batch_id in range(3):
        batch_filter = (
            f"if(record_id = {latest_record_id}, 2, pmod(record_id, 2)) = {batch_id}"
        )
        job.apply(tables["annotations"].where(batch_filter), batch_id)
    assert scan_ratios[-1] < 0.3
    assert_same_rows(job.result(), get_reference_impl(name)(odd))


def test_backfill_allows_a_concurrent_writer_per_delivery_partition(
    spark, odd, tmp_path, monkeypatch
):
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def spy_parquet(writer, path, **options):
        if path.endswith("entry/rows"):
            writer_limits.append(
                int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    name = "stream_source_health"
    assert_same_rows(
        JOBS[name](spark, odd.folder, str(tmp_path)), get_reference_impl(name)(odd)
    )
    assert writer_limits[0] > len(list(tmp_path.glob("landing/delivery=*"))) == 3
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
