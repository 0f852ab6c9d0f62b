"""Test that one source's failure does not affect others' output. All faults are simulated."""

import gzip
import random

import pytest

from termloom.operators.resolve import PrefixRegistry
from termloom.runtime import local_table
from termloom.settings import Layout, Source
from termloom.sinks.release import Release
from termloom.workflows.from_files import build_release
from tests.helpers import collect_rows, read_text_files

SOURCE_TSV = "PROPERTY_VALUE\tSEMANTIC_TAG\n" + "".join(
    f"label {n}\turn:x:{n}\n" for n in range(20)
)


@pytest.fixture
def build(spark, tmp_path):
    """Return a function that publishes files to `tmp_path / "out"` and reports per-source status."""
    prefixes_df = local_table(
        spark, [("urn:x:", "X")], "uri_prefix string, prefix string"
    )

    def run_build(sources, files, **options):
        (tmp_path / "in").mkdir()
        for name, content in files.items():
            (tmp_path / "in" / name).write_bytes(content)
        dirs = f"{tmp_path}/in", f"{tmp_path}/out"
        summary_df = build_release(
            spark, sources, PrefixRegistry(prefixes_df), *dirs, **options
        )
        return collect_rows(
            summary_df.select("source_name", "status", "failed_at", "files_written")
        )

    return run_build


def make_truncated_archive():
    """Return truncated gzip data whose header row is still readable."""
    padding = random.Random(0).randbytes(200_000).hex()
    return gzip.compress((SOURCE_TSV + padding).encode())[:-1000]


def test_valid_sources_are_published_despite_read_and_write_failures(
    spark, build, tmp_path, caplog
):
    sources = [
        Source("garbled", "garbled.tsv.gz"),
        Source("good", "good.tsv"),
        Source("cut", "cut.tsv.gz"),
        Source("_b", "_b.tsv"),
        Source("../escape", "good.tsv"),
        Source("blocked", "good.tsv", shard_count=2),
        Source("last", ".last.tsv", shard_count=2),
    ]
    files = dict.fromkeys(["good.tsv", "_b.tsv", ".last.tsv"], SOURCE_TSV.encode())
    files |= {
        "stray.gz": b"not gzip",
        "garbled.tsv.gz": b"not gzip",
        "cut.tsv.gz": make_truncated_archive(),
    }
    (tmp_path / "out/mappings/blocked/blocked-02.sssom.tsv").mkdir(parents=True)

    assert build(sources, files) == [
        ("garbled", "failed", "read", 0),
        ("good", "built", "", 1),
        ("cut", "failed", "read", 0),
        ("_b", "built", "", 1),
        ("../escape", "failed", "write", 0),
        ("blocked", "failed", "write", 0),
        ("last", "built", "", 2),
    ]
    written = read_text_files(tmp_path / "out")
    manifest = written.pop("mappings.yml")
    assert len(written) == manifest.count("local_name") == 4
    assert all(f"local_name: {path}" in manifest for path in written)
    assert Release(spark, f"{tmp_path}/out").mappings().count() == 60
    assert "cut: failed to read" in caplog.text and "cut.tsv.gz" in caplog.text
    assert "blocked: failed to write" in caplog.text and "stray" not in caplog.text


@pytest.mark.parametrize(
    ("step", "file"), [("read", "cut.tsv.gz"), ("write", "good.tsv")]
)
def test_strict_run_publishes_only_sources_before_first_failure(
    build, tmp_path, step, file
):
    sources = [
        Source("first", "good.tsv"),
        Source("faulty", file),
        Source("later", "good.tsv"),
    ]
    sources.append(Source("headless", "empty.tsv"))
    files = {
        "good.tsv": SOURCE_TSV.encode(),
        "cut.tsv.gz": make_truncated_archive(),
        "empty.tsv": b"",
    }
    (tmp_path / "out/mappings/faulty.sssom.tsv").mkdir(parents=True)
    assert build(sources, files, strict=True) == [
        ("first", "built", "", 1),
        ("faulty", "failed", step, 0),
        ("later", "not_run", "", 0),
        ("headless", "not_run", "", 0),
    ]
    assert list(read_text_files(tmp_path / "out")) == ["mappings/first.sssom.tsv"]


def test_row_order_is_determined_per_source(spark, build, tmp_path):
    column_map = [
        ("v", "PROPERTY_VALUE"),
        ("t", "PROPERTY_TYPE"),
        ("u", "SEMANTIC_TAG"),
    ]
    label_first = Layout.of(column_map, "n")
    category_first = Layout.of(reversed(column_map), "n")
    csv_text = "v,t,n,u\na,2,z,urn:x:1\nb,1,z,urn:x:2\nc,1,y,urn:x:3\n"
    cases = {
        "plain": (label_first, "no & tag,,&,", "abc"),
        "mapped": (category_first, "", "bca"),
        "unresolved": (label_first, "R&D,,,junk", "cba"),
        "no pieces": (label_first, "R&D,,,|", "cba"),
        "both": (label_first, "R&D,,&,junk", "bca"),
    }
    sources = [
        Source(name, name, layout=layout) for name, (layout, *_) in cases.items()
    ]
    build(
        sources,
        {
            name: (csv_text + extra_row).encode()
            for name, (_, extra_row, _) in cases.items()
        },
    )
    output_rows = Release(spark, f"{tmp_path}/out").mappings().sort("row_no").collect()
    for name, (*_, expected_order) in cases.items():
        labels = [
            row.subject_label
            for row in output_rows
            if row.set_path == f"{name}.sssom.tsv"
        ]
        assert "".join(labels) == expected_order, name
