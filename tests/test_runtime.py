"""Test checkpoint and scratch paths. Cluster sessions are mocked, as no cluster is available."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from termloom.runtime import (
    materialize,
    new_scratch_path,
    scratch_scope,
    get_checkpoint_root,
    store,
)


def session(master, **conf):
    spark = Mock(conf=conf)
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_paths_use_configured_checkpoint_dir():
    spark = session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared"})
    first = new_scratch_path(spark, "build")
    second = new_scratch_path(spark, "build")
    assert first.startswith("hdfs:///shared/build-") and first != second
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session("yarn"))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert get_checkpoint_root(session("local[2]")).startswith(str(tmp_path))


def test_scratch_scope_deletes_only_paths_created_within_it(spark):
    def list_part_files():
        return {
            path
            for path in Path(urlparse(get_checkpoint_root(spark)).path).rglob("part-*")
        }

    existing_df = materialize(spark.range(3))
    result_path = new_scratch_path(spark, "result")
    files_before = list_part_files()
    with scratch_scope(spark):
        temp_df = store(
            materialize(existing_df.union(existing_df)),
            new_scratch_path(spark, "halfway"),
        )
        result_df = store(temp_df, result_path)
    assert {path.parent.name for path in list_part_files() - files_before} == {
        Path(result_path).name
    }
    assert (existing_df.count(), result_df.count()) == (3, 6)
