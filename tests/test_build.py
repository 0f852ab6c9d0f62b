"""Tests for cleaning, URI resolution and consolidation, covering results and physical plans."""

import random
import re
from itertools import product

import pytest

from termloom.operators.clean import parse, project_layout
from termloom.operators.consolidate import Build, consolidate
from termloom.operators.resolve import PrefixRegistry
from termloom.runtime import local_table
from termloom.settings import Layout, Source
from termloom.tables import Tables
from tests.helpers import assert_same_rows, get_physical_plan, get_sample_data_path


def make_prefix_registry(spark, prefixes):
    return PrefixRegistry(
        local_table(spark, prefixes.items(), "uri_prefix string, prefix string")
    )


def test_build_produces_expected_mappings_and_reports(spark):
    raw_rows = [
        ("disease", " asthma ", "http://e/1", "bo", "5/3/16 9:05"),
        ("disease", "asthma", "http://e/1", "Al", "01/02/15 10:00"),
        ("disease", "asthma", "https://alias/1", "bo", None),
        ("trait", "asthma", "http://e/1 | http://h/2|", "", ""),
        ("disease", "ear &amp; eye", "http://h/3", "Al", "1/2/69 3:04"),
        ("disease", "ear & eye", "http://h/3", "Al", "1/2/68 3:04"),
        ("cell", "Zeta", "http://h/4", "Al", "01 May"),
        ("cell", "Zeta", "http://h/4", "Al;Cy", "1/1/16 0:00"),
        ("disease", "  ", "http://e/1", "Al", ""),
        ("disease", "gout", None, "Al", ""),
        ("disease", "gout", "http://unknown/9", "Al", ""),
        (None, "&#1;", "http://e/5", "Al", "31/02/16 3:04"),
    ]
    columns = "source_name property_type property_value semantic_tag annotator annotation_date"
    raw_df = local_table(
        spark,
        [("s", *row) for row in raw_rows],
        ", ".join(f"{c} string" for c in columns.split()),
    )
    registry = make_prefix_registry(
        spark, {"http://e/": "E", "https://alias/": "E", "http://h/": "H"}
    )
    build = Build(
        registry.resolve(parse(raw_df, [Source("s", date_format="%d/%m/%y %H:%M")]))
    )

    assert_same_rows(
        build.mappings.drop("source_name", "predicate_id", "mapping_justification"),
        [
            ("Zeta", "cell", "H:4", "Al;Al;Cy", "01 May"),
            ("asthma", "disease", "E:1", "Al;bo", "2015-02-01"),
            ("asthma", "trait", "E:1", "", ""),
            ("asthma", "trait", "H:2", "", ""),
            ("ear & eye", "disease", "H:3", "Al", "1969-02-01"),
            ("", "", "E:5", "Al", "31/02/16 3:04"),
        ],
    )
    assert_same_rows(build.counts, [("s", 11, 10, 1, 6)])
    assert_same_rows(build.unresolved_report, [("s", 1, 1, ["http://unknown/9"])])


@pytest.mark.parametrize("seed", range(3))
def test_resolve_matches_longest_prefix_in_deeply_nested_registries(
    spark, either_scale, seed
):
    uris = [
        "".join(letters)
        for length in range(10)
        for letters in product("aé", repeat=length)
    ]
    uri_prefixes = random.Random(seed).sample(uris[1:], [5, 60, 400][seed]) + [""] * (
        seed == 1
    )
    prefixes = {
        uri_prefix: f"p{index}" for index, uri_prefix in enumerate(uri_prefixes)
    }

    def get_expected_row(uri):
        longest = max(
            (p for p in prefixes if uri.startswith(p) and uri != p),
            key=len,
            default=None,
        )
        return (
            uri,
            longest,
            None if longest is None else f"{prefixes[longest]}:{uri[len(longest) :]}",
        )

    resolved_df = make_prefix_registry(spark, prefixes).resolve(
        local_table(spark, zip(uris), "uri string")
    )
    assert_same_rows(
        resolved_df.select("uri", "expansion", "object_id"), map(get_expected_row, uris)
    )


def test_projection_matches_column_names_exactly(spark):
    columns = ["source_name", "a.b", "URI", "uri", "by"]
    raw_df = spark.sql("SELECT 's', 'label', 'wrong', 'right', 'me'").toDF(*columns)
    column_map = [
        ("a.b", "PROPERTY_VALUE"),
        ("uri", "SEMANTIC_TAG"),
        ("by", "ANNOTATOR"),
    ]
    projected = (
        project_layout(raw_df, Layout.of(column_map, object_label_column="absent"))
        .first()
        .asDict()
    )
    assert projected == {
        "source_name": "s",
        "property_value": "label",
        "semantic_tag": "right",
    }
    with pytest.raises(ValueError, match="PROPERTY_VALUE"):
        project_layout(raw_df, Layout.standard())
    with pytest.raises(ValueError, match="column map"):
        project_layout(raw_df, Layout.of(column_map[:1]))


def test_build_prunes_scan_and_shuffles_once(spark):
    tables = Tables(spark, get_sample_data_path("sf0.001"))
    parsed_df = parse(tables["annotations"], tables.sources)
    plan = get_physical_plan(consolidate(tables.registry.attach_ids(parsed_df)))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (
        operators.count("Exchange")
        == operators.count("Scan")
        == operators.count("ArrowEvalPython")
        == 1
    )
    assert {operator for operator in operators if "Join" in operator} == {
        "BroadcastHashJoin"
    }
    assert "IsNotNull(semantic_tag)" in plan
    assert "bioentity" not in plan
