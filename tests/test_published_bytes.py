"""Compare a release built from synthetic data byte for byte with a handwritten golden file."""

import random

import pytest

from termloom.operators.resolve import PrefixRegistry
from termloom.runtime import local_table
from termloom.settings import Source
from termloom.workflows.from_files import build_release

SOURCE_HEADER = "PROPERTY_TYPE,PROPERTY_VALUE,SEMANTIC_TAG,ANNOTATOR,ANNOTATION_DATE"
SOURCE_LINES = [
    "disease, asthma ,http://terms.example/D_1,bo,05/03/2016 09:05",
    "disease,asthma,http://terms.example/D_1,Al,01/02/2015 10:00",
    "organ,ear &amp; eye,http://terms.example/O_3|http://terms.example/O_20,Al,01/01/2020 00:00",
    "disease,Zed's fever,http://terms.example/D_7,Cy,last May",
    "organ,élan duct,http://terms.example/O_4,,",
    "disease,gout,http://unknown.example/9,Al,01/01/2020 00:00",
    "disease,,http://terms.example/D_1,Al,01/01/2020 00:00",
]

# Pipes are placeholders for tabs. Empty cells are quoted.
EXPECTED_SSSOM = """\
#curie_map:
#  DIS: http://terms.example/D_
#  Organ: http://terms.example/O_
#mapping_set_id: https://mappings.example/sets/clinic.sssom.tsv
#mapping_set_description: Curated mappings of the clinic
#subject_type: rdfs literal
#subject_source: https://clinic.example/
subject_label|subject_category|predicate_id|object_id|mapping_justification|author_label|mapping_date
Zed's fever|disease|skos:closeMatch|DIS:7|semapv:ManualMappingCuration|Cy|last May
asthma|disease|skos:closeMatch|DIS:1|semapv:ManualMappingCuration|Al;bo|2015-02-01
ear & eye|organ|skos:closeMatch|Organ:20|semapv:ManualMappingCuration|Al|2020-01-01
ear & eye|organ|skos:closeMatch|Organ:3|semapv:ManualMappingCuration|Al|2020-01-01
élan duct|organ|skos:closeMatch|Organ:4|semapv:ManualMappingCuration|""|""
""".replace("|", "\t")


@pytest.mark.parametrize("copies", [1, 3])
def test_output_is_byte_identical_for_shuffled_and_duplicated_input(
    spark, tmp_path, copies
):
    source = Source(
        "clinic",
        "clinic.csv",
        description="Curated mappings of the clinic",
        subject_source="https://clinic.example/",
        date_format="%d/%m/%Y %H:%M",
    )
    prefixes = [
        ("http://terms.example/D_", "DIS"),
        ("http://terms.example/O_", "Organ"),
    ]
    registry = PrefixRegistry(
        local_table(spark, prefixes, "uri_prefix string, prefix string")
    )
    lines = random.Random(copies).sample(
        SOURCE_LINES * copies, len(SOURCE_LINES) * copies
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in/clinic.csv").write_bytes(
        "\r\n".join([SOURCE_HEADER, *lines]).encode()
    )

    build_release(spark, [source], registry, f"{tmp_path}/in", f"{tmp_path}/out")
    assert (
        tmp_path / "out/mappings/clinic.sssom.tsv"
    ).read_bytes() == EXPECTED_SSSOM.encode()
