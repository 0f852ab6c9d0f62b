import json

import pytest

from termloom.__main__ import main
from termloom.plans import all_jobs
from termloom.settings import parse_settings
from tests.brute_force.published import consensus_mappings
from tests.helpers import assert_same_rows, read_text_files

SETTINGS_YAML = """
catalogue:
  base_url: https://sets.example
sources:
  traits:
    import_url: "https://files.example/x/traits.tsv?raw=1"
    description: "Traits: checked by hand"
    column_map: {Trait: PROPERTY_VALUE, URI: SEMANTIC_TAG}
    object_label_column: Term
  broken:
    import_url: broken.csv
    split: true
"""

PUBLISHED_SSSOM = """\
#curie_map:
#  BB: http://o.example/BB_
#mapping_set_id: https://sets.example/traits.sssom.tsv
#mapping_set_description: "Traits: checked by hand"
#subject_type: rdfs literal
subject_label\tpredicate_id\tobject_id\tobject_label\tmapping_justification
weight\tskos:closeMatch\tBB:2\t""\tsemapv:ManualMappingCuration
height\tskos:closeMatch\tBB:1\tsize & shape\tsemapv:ManualMappingCuration
"""


@pytest.mark.parametrize("strict", [False, True])
def test_build_from_settings_file(spark, odd, tmp_path, strict):
    pytest.importorskip("yaml")
    (tmp_path / "sources.yml").write_text(SETTINGS_YAML)
    (tmp_path / "in").mkdir()
    (tmp_path / "in/broken.csv").write_text("")
    (tmp_path / "in/traits.tsv").write_text(
        "Trait\tURI\tTerm\nheight\thttp://o.example/BB_1\tsize &amp; shape\n"
        "weight\thttp://o.example/BB_2"
    )
    args = ["build", "--settings", f"{tmp_path}/sources.yml", "--registry", odd.folder]
    args += ["--input", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    assert main([*args, "--sort-by", "object_label", *["--strict"] * strict]) == int(
        strict
    )
    assert read_text_files(tmp_path / "out/mappings") == {
        "traits.sssom.tsv": PUBLISHED_SSSOM
    }
    assert (tmp_path / "out/mappings.yml").exists() != strict


def test_run_writes_result_as_parquet(spark, odd, tmp_path):
    assert (
        main(
            [
                "run",
                "consensus_mappings",
                "--data",
                odd.folder,
                "--result",
                f"{tmp_path}/votes",
            ]
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/votes"), consensus_mappings(odd))
    with pytest.raises(SystemExit, match="writes no files"):
        main(
            [
                "run",
                "consensus_mappings",
                "--data",
                odd.folder,
                "--output",
                str(tmp_path),
            ]
        )


def test_jobs_are_listed_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    job_descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert job_descriptions.keys() == all_jobs().keys()


def test_shard_count_is_derived_from_split_settings():
    variants = [
        {},
        {"split_count": 4},
        {"split": True},
        {"split": True, "split_count": -1},
    ]
    variants.append({"split": True, "split_count": 4})
    config = {
        "sources": {
            f"s{n}": {"import_url": "x", **options}
            for n, options in enumerate(variants)
        }
    }
    sources, _ = parse_settings(json.dumps(config))
    assert [source.shard_count for source in sources] == [None, None, 16, 16, 4]


def test_header_values_are_collapsed_to_one_line():
    options = {
        "import_url": "x",
        "description": "Two\r\nlines\n",
        "subject_source": "\nurn:x",
    }
    [source], _ = parse_settings(json.dumps({"sources": {"s": options}}))
    assert (source.description, source.subject_source) == ("Two lines", "urn:x")
