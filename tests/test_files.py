"""Tests for reading raw files and external mapping files, and for writing named output files."""

import gzip
import random
from itertools import product

import pytest

from termloom.runtime import local_table
from termloom.sinks import text_files
from termloom.sinks.text_files import stage_files
from termloom.sources.mapping_files import read_mapping_folder
from termloom.sources.raw_files import RawFiles
from termloom.sources.schemas import SCHEMAS
from termloom.storage import Folder
from tests.brute_force.data import Record
from tests.brute_force.files import scan_source_files
from tests.helpers import assert_same_rows, settings, read_text_files


def test_reads_folder_of_malformed_files(spark, tmp_path):
    # These malformed bytes are synthetic test data.
    (tmp_path / "a+b %20.tsv").write_bytes(
        b'\xef\xbb\xbfA,B,C\r\n"x,y",z\rshort\n1,2,3,4\r\n\n#h,\xff,\0\\'
    )
    (tmp_path / "empty.csv").write_bytes(b"")
    files = RawFiles.from_folder(Folder(spark, tmp_path))
    rows = [["A", "B", "C"], ['"x', 'y"', "z"], ["short", "", ""], ["1", "2", "3"]]
    rows.append(["#h", "\N{REPLACEMENT CHARACTER}", "\0\\"])
    assert_same_rows(files.cells(), [("a+b %20.tsv", *row) for row in enumerate(rows)])
    assert_same_rows(
        files.headers.select("file_path", "names"),
        [("a+b %20.tsv", rows[0]), ("empty.csv", [])],
    )


def test_parsing_random_bytes_matches_python_reference(spark, either_scale):
    # Synthetic, deliberately corrupted text.
    rng = random.Random(0)
    fragments = [
        b"a",
        b",",
        b"\t",
        b"\n",
        b"\r",
        b'"',
        b"\xef\xbb\xbf",
        b"\xed\xa0",
        b"\xf0\x9d",
        b"\x80",
    ]
    chunks = [
        (
            chunk_id,
            f"file{rng.randrange(900)}",
            b"".join(rng.choices(fragments, k=rng.randrange(5))),
        )
        for chunk_id in rng.sample(range(-9000, 9000), 3000)
    ]
    data = Record(
        source_chunks=[
            Record(chunk_id=n, file_path=path, content=raw) for n, path, raw in chunks
        ]
    )
    files = RawFiles.from_chunks(local_table(spark, chunks, SCHEMAS["source_chunks"]))
    assert_same_rows(files.cells(), scan_source_files(data))


def test_single_pass_read_of_split_files_drops_only_header(spark, tmp_path, as_if_huge):
    lines = ["A,B" if number % 7 == 0 else f"{number},x" for number in range(3000)]
    file_names = ["a[1].csv", "_b.csv", ".c/{d}*.csv.gz"]
    (tmp_path / ".c").mkdir()
    for name in file_names:
        content = "\r\n".join(["\N{BYTE ORDER MARK}", "", *lines]).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(content) if ".gz" in name else content
        )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        lines_df = RawFiles.for_one_pass(
            Folder(spark, tmp_path), file_names
        ).data_lines()
        assert_same_rows(
            lines_df.select("file_path", "line"), product(file_names, lines[1:])
        )


def test_rejects_mapping_file_without_column_names(spark, tmp_path):
    (tmp_path / "x.sssom.tsv").write_text(
        "#comment: broken\n\nsubject_label\tobject_id\na\tA:1\n"
    )
    with pytest.raises(ValueError, match="x.sssom.tsv lacks"):
        read_mapping_folder(Folder(spark, tmp_path))


def test_reads_mapping_file_with_custom_column_order(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a mapping file\n")
    (tmp_path / "x.sssom.tsv").write_text(
        '#curie_map:\n#  A: "urn:a:"\n#mapping_set_description: 5" disk\n'
        'object_id\tsubject_label\nA:1\t"two\n\n#lines"\n\n#B:2\t""\n'
    )
    columns = [
        "row_no",
        "subject_label",
        "object_id",
        "author_label",
        "description",
        "object_uri",
    ]
    assert_same_rows(
        read_mapping_folder(Folder(spark, tmp_path)).select(columns),
        [
            (1, "two\n\n#lines", "A:1", None, '5" disk', "urn:a:1"),
            (2, "", "#B:2", None, '5" disk', None),
        ],
    )


@pytest.mark.parametrize(
    ("is_mounted", "can_concat"), [(True, True), (False, True), (False, False)]
)
def test_large_files_are_sorted_in_parallel_and_concatenated_in_order(
    spark, tmp_path, as_if_huge, monkeypatch, is_mounted, can_concat
):
    monkeypatch.setattr(Folder, "is_mounted", is_mounted)
    monkeypatch.setattr(Folder, "can_concat", can_concat)
    original_assemble = text_files._assemble
    part_files = []

    def spy_assemble(staging):
        part_files.extend(part for part in staging.files() if "large" in part)
        return original_assemble(staging)

    monkeypatch.setattr(text_files, "_assemble", spy_assemble)
    (tmp_path / "small=%2F").write_text("an earlier edition\n")
    lines_df = spark.range(5000).selectExpr(
        "if(id = 0, 'small=%2F', 'a/large') AS path",
        "string(id) AS line",
        "-id AS place",
    )
    with stage_files(lines_df, ["place"], Folder(spark, tmp_path)) as staged:
        assert list(staged.folder.files()) == ["small=%2F"]
        staged.publish(staged.uris)
    large_content = "".join(f"{number}\n" for number in range(4999, 0, -1))
    assert read_text_files(tmp_path) == {"small=%2F": "0\n", "a/large": large_content}
    assert len(part_files) == 5


@pytest.mark.parametrize("path", ["../outside", "/absolute", "a/./b", ""])
def test_rejects_unsafe_paths(spark, tmp_path, path):
    lines_df = local_table(spark, [(path, "x")], "path string, line string")
    with (
        pytest.raises(ValueError, match="inside"),
        stage_files(lines_df, [], Folder(spark, tmp_path / "out")),
    ):
        pass
    assert read_text_files(tmp_path) == {}
