"""Test the output files written by the publishing jobs."""

import re
from collections import Counter

import pytest

from termloom.plans import publishing
from termloom.settings import Catalogue
from termloom.sinks.release import Release
from termloom.tables import Tables
from termloom.workflows import republish
from termloom.workflows.resumable import ResumableBuild, RunStopped
from tests.brute_force import files
from tests.brute_force.data import COLUMNS
from tests.helpers import assert_same_rows, read_text_files, write_tables

yaml = pytest.importorskip("yaml")


def assert_manifest_lists_paths(reference_data, release_dir, paths):
    entries = yaml.safe_load((release_dir / "mappings.yml").read_bytes())[
        "mapping_set_references"
    ]
    expected = [
        entry[1:] for entry in files.build_manifest_entries(reference_data, paths)
    ]
    assert [tuple(entry.values()) for entry in entries] == expected


def test_full_run_continues_after_source_failures(spark, odd, tmp_path, caplog):
    publishing.build_all_sources(spark, odd.folder, str(tmp_path))
    expected = files.render_release_from_files(odd)
    assert read_text_files(tmp_path / "mappings") == expected
    assert "last.sssom.tsv" in expected
    assert_manifest_lists_paths(odd, tmp_path, expected)
    assert "no file: skipped" in caplog.text
    assert "header+only: no mappings" in caplog.text
    assert "twice: failed at a/twice.txt, bad column map" in caplog.text
    assert "rows skipped for unresolved URIs" in caplog.text


def test_strict_run_keeps_output_written_before_failure(spark, odd, tmp_path, caplog):
    publishing.build_local_sources_strict(spark, odd.folder, str(tmp_path))
    expected = files.render_release_from_files(odd)
    del expected["last.sssom.tsv"]
    assert read_text_files(tmp_path) == {
        f"mappings/{path}": text for path, text in expected.items()
    }
    assert (
        "broken: failed at b/broken.txt, missing columns ['PROPERTY_VALUE',"
        in caplog.text
    )


def test_manifest_values_round_trip_through_yaml(spark, odd, tmp_path):
    metadata = ["urn:x:", "No", 'a: "b" #c\nd', "2024-01-01", ""]
    publishing.registry_manifest(
        spark, odd.folder, str(tmp_path), Catalogue(Catalogue.base_url, *metadata)
    )
    assert (
        list(yaml.safe_load((tmp_path / "mappings.yml").read_bytes()).values())[:5]
        == metadata
    )
    assert_manifest_lists_paths(
        odd, tmp_path, [file.set_path for file in odd.published_files]
    )


def test_rebuild_overwrites_only_its_own_files_and_is_idempotent(spark, odd, tmp_path):
    tables = Tables(spark, odd.folder)
    release_copy = Release(spark, str(tmp_path / "copy"))
    republish.export_release(
        tables.published, tables["published_files"], tables.sources, release_copy
    )
    exported = read_text_files(tmp_path / "copy/mappings")
    curie_maps = {file.set_path: file.curie_map for file in odd.published_files}
    for path, text in exported.items():
        entries = [
            entry
            for entry in curie_maps.get(path) or ()
            if entry and None not in entry.values()
        ]
        assert re.findall(r"^#  (\w+): ", text, re.MULTILINE) == [
            e["prefix"] for e in entries
        ]

    daily_dir = tmp_path / "daily"
    first_run_df = publishing.daily_rebuild(spark, odd.folder, str(daily_dir))
    assert_same_rows(first_run_df, files.daily_rebuild(odd))
    rebuilt = read_text_files(daily_dir / "mappings")
    assert rebuilt == exported | files.render_files(odd, odd.mappings)
    assert_manifest_lists_paths(odd, daily_dir, rebuilt)

    rerun_df = publishing.daily_rebuild(spark, odd.folder, str(daily_dir))
    assert {row.action for row in rerun_df.collect()} == {"unchanged", "kept"}
    assert read_text_files(daily_dir / "mappings") == rebuilt


def test_resharding_uses_prefix_expansions_from_any_old_shard_of_source(
    spark, tmp_path
):
    def make_published_file(source, path, term, curie_map):
        defaults = {
            "subject_label": "x",
            "predicate_id": "p",
            "mapping_justification": "j",
        }
        row = {"source_name": source, "set_path": path, "object_id": term, **defaults}
        return row, {"set_path": path, "curie_map": curie_map}

    rows, file_entries = zip(
        make_published_file("s", "s/s-01.sssom.tsv", "A:1", [("A", "")]),
        make_published_file("s", "s/s-02.sssom.tsv", "B:1", [("A", "urn:a/")]),
        make_published_file(
            "retired", "retired.sssom.tsv", "B:1", [("UNUSED", "urn:u/")]
        ),
    )
    configs = [{"source_name": "s", "config_order": 1, "import_url": "s.tsv"}]
    data_dir = write_tables(
        tmp_path,
        published_mappings=rows,
        published_files=file_entries,
        source_configs=configs,
    )
    publishing.reshard_published_sets(spark, data_dir, str(tmp_path / "new"))
    written = read_text_files(tmp_path / "new/mappings")
    assert written["s.sssom.tsv"].startswith(
        "#curie_map:\n#  A: urn:a/\n#mapping_set_id"
    )
    assert written["retired.sssom.tsv"].startswith(
        "#curie_map:\n#  UNUSED: urn:u/\n#mapping_set"
    )


def test_resharding_writes_each_row_only_to_its_new_shard(spark, odd, tmp_path):
    publishing.reshard_published_sets(spark, odd.folder, str(tmp_path))
    expected = Counter()
    for row in odd.published_mappings:
        if row.source_name in odd.configs:
            expected[odd.path_of(row), *files.get_row_cells(row)] = 1
        else:
            expected[row.set_path, *files.get_row_cells(row)] += 1
    actual_df = (
        Release(spark, str(tmp_path)).mappings().select("set_path", *COLUMNS).fillna("")
    )
    assert_same_rows(actual_df, expected.elements())
    assert_manifest_lists_paths(odd, tmp_path, {path for path, *_ in expected})
    with pytest.raises(ValueError, match="new folder"):
        publishing.reshard_published_sets(spark, odd.folder, str(tmp_path))


def test_resumed_build_matches_uninterrupted_build(spark, odd, tmp_path):
    tables = Tables(spark, odd.folder)
    expected = files.render_files(odd, odd.mappings)

    def run_build(**options):
        release = Release(spark, str(tmp_path))
        ResumableBuild(release, tables.sources, tables.registry, wave_size=5).run(
            tables.annotations, **options
        )

    with pytest.raises(RunStopped):
        run_build(should_stop=lambda source: source.order > 8)
    partial_output = read_text_files(tmp_path / "mappings")
    assert partial_output.items() < expected.items()
    assert not (tmp_path / "mappings.yml").exists()
    stat_before = (tmp_path / "mappings/whole.sssom.tsv").stat()

    run_build()
    assert read_text_files(tmp_path / "mappings") == expected
    assert (
        tmp_path / "mappings/whole.sssom.tsv"
    ).stat().st_mtime_ns == stat_before.st_mtime_ns
    assert_manifest_lists_paths(odd, tmp_path, expected)
