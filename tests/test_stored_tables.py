"""Test write-once tables and tables updated by incremental batch upserts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from termloom.plans.builds import build_mapping_sets, incremental_build
from termloom.sinks.merge_table import MergeTable
from termloom.storage import Folder
from termloom.tables import Tables
from termloom.workflows.incremental import IncrementalSets, MappingArchive
from tests.brute_force import builds
from tests.helpers import assert_same_rows


def totals(spark, path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    return MergeTable(spark, str(path), "key bigint, n bigint", sum_by_key, fan_in=2)


def ones(spark, n_keys):
    return spark.range(n_keys).selectExpr("id AS key", "1 AS n")


def test_upsert_is_idempotent_across_compactions(spark, tmp_path):
    assert totals(spark, tmp_path).read().isEmpty()
    for batch_id in range(1, 5):
        assert totals(spark, tmp_path).upsert(ones(spark, batch_id), batch_id)
        assert not totals(spark, tmp_path).upsert(ones(spark, 9), 1)
        assert_same_rows(
            totals(spark, tmp_path).read(),
            [(key, batch_id - key) for key in range(batch_id)],
        )
    assert totals(spark, tmp_path).n_batches() == 4


def test_long_history_is_compacted_and_reads_prune_partitions(
    spark, tmp_path, monkeypatch
):
    partition_expr = F.expr("key % 8")
    table = MergeTable(
        spark, str(tmp_path), "key bigint, n bigint", part=partition_expr, fan_in=2
    )
    for batch_id in range(9):
        table.upsert(ones(spark, 16), batch_id)
    assert len(list((tmp_path / "segments").iterdir())) == 5

    def forbid_commit_listing(folder, name=""):
        assert "commits" not in folder / name
        return original_names(folder, name)

    original_names = Folder.names
    monkeypatch.setattr(Folder, "names", forbid_commit_listing)
    full_df = table.read()
    pruned_df = table.read(lambda df: df.where("key = 11"), parts=[3])
    assert_same_rows(full_df, [(key, 1) for key in range(16)] * 9)
    assert_same_rows(pruned_df, [(11, 1)] * 9)
    assert [
        sum("part=" in file for file in df.inputFiles()) for df in (full_df, pruned_df)
    ] == [8, 1]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = totals(spark, tmp_path)
    table.upsert(ones(spark, 1), "first")
    failing_df = ones(spark, 50).withColumn(
        "n", F.expr("if(key = 49, int(raise_error('cut off')), 1)")
    )
    with pytest.raises(Exception, match="cut off"):
        table.upsert(failing_df, "second")
    assert_same_rows(table.read(), [(0, 1)])
    assert table.upsert(ones(spark, 1), "second")


def test_build_partitions_by_source_and_refuses_to_overwrite(spark, odd, tmp_path):
    build_mapping_sets(spark, odd.folder, str(tmp_path))
    partition_df = spark.read.parquet(str(tmp_path / "mapping_sets/source_name=whole"))
    assert_same_rows(
        partition_df,
        [row[1:] for row in builds.build_mapping_sets(odd) if row[0] == "whole"],
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "unresolved")), builds.unresolved_report(odd)
    )
    with pytest.raises(AnalysisException, match="already exists"):
        build_mapping_sets(spark, odd.folder, str(tmp_path))


def test_incremental_build_resumes_after_last_loaded_period(spark, odd, tmp_path):
    tables = Tables(spark, odd.folder)

    def reopen_sets():
        return IncrementalSets(spark, str(tmp_path), tables.sources, tables.registry)

    early_df = tables.annotations.where(
        "submitted_at < timestamp '2023-07-01 00:00:00Z'"
    )
    assert reopen_sets().load(early_df, "first") == ["2023-Q1", "2023-Q2"]
    assert reopen_sets().load(tables.annotations, "first") == ["2023-Q3"]
    assert reopen_sets().load(tables.annotations, "first") == []
    assert reopen_sets().load(early_df, "again") == ["2023-Q1", "2023-Q2"]
    assert_same_rows(reopen_sets().read(), builds.incremental_build(odd))


def test_late_rows_merge_into_their_quarters_without_rereading_files(
    spark, odd, growing, tmp_path
):
    annotations = pq.read_table(f"{odd.folder}/annotations.parquet")
    first_file = growing / "annotations.parquet/0.parquet"
    split_idx = len(annotations) * 95 // 100

    def run_build():
        return incremental_build(spark, str(growing), str(tmp_path / "sets"))

    pq.write_table(annotations[:split_idx], first_file)
    assert run_build().count() < len(odd.mappings)
    # Corrupt the file but preserve its size and mtime, so that rereading it would fail.
    stat_before = first_file.stat()
    first_file.write_bytes(bytes(stat_before.st_size))
    os.utime(first_file, ns=(stat_before.st_atime_ns, stat_before.st_mtime_ns))
    pq.write_table(annotations[split_idx:], first_file.with_name("1.parquet"))
    for _ in range(2):
        assert_same_rows(run_build(), builds.incremental_build(odd))


def test_archiving_a_build_is_idempotent(spark, odd, tmp_path):
    tables = Tables(spark, odd.folder)
    archive = MappingArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.seed(tables.published)
        archive.add(tables.all_mappings())
        assert_same_rows(archive.read(), builds.upsert_published_mappings(odd))
