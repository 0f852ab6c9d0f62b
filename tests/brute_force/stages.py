"""Expected results of the individual build stages."""

import html
from collections import Counter

from tests.brute_force import files
from tests.brute_force.builds import RAW_CELLS, by_source, values
from tests.brute_force.data import (
    BUILTIN_PREFIXES,
    COLUMNS,
    min_expansions,
    group_by,
    pieces,
    prefix,
    trim,
)

RECORD_COLUMNS = ["record_id", "source_name", "subject_label", "uri"]
MAPPING_CONSTANTS = ("skos:closeMatch", "semapv:ManualMappingCuration")


def project_excluding_columns(rows, *excluded):
    return values(
        rows,
        ["source_name", *[c for c in COLUMNS if c not in ("object_label", *excluded)]],
    )


def shards(data):
    return {
        path: rows for path, rows in data.in_files(data.mappings).items() if "/" in path
    }


def project_source_rows(data, cells, is_mapped):
    valid_sources = {
        build.name
        for build in files.build_from_files(data)
        if build.status in ("built", "empty")
    }
    for file in files.check_files(data):
        if (
            file.source in valid_sources
            and bool(data.configs[file.source].column_map) == is_mapped
        ):
            yield from ((file.source, *map(line.get, cells)) for line in file.lines)


def sort_and_number_rows(name, path, rows, order=()):
    sorted_rows = values(
        files.sort_in_file_order(path, rows, order),
        ["subject_label", "subject_category", "object_id"],
    )
    return [
        (name, row_number, *cells) for row_number, cells in enumerate(sorted_rows, 1)
    ]


def scan_auto_delimiter(data):
    return [
        (path, file.delimiter, file.names)
        for path, file in files.raw_files(data).items()
    ]


def scan_mixed_newlines(data):
    for path, file in files.raw_files(data).items():
        yield from (
            (path, n, file.delimiter.join(row))
            for n, row in enumerate(file.rows[1:], 1)
        )


def scan_tolerant(data):
    return files.scan_source_files(data)


def project_standard(data):
    return project_source_rows(data, files.CELLS[:5], is_mapped=False)


def project_mapped(data):
    return project_source_rows(data, [*files.CELLS[:3], "object_label"], is_mapped=True)


def fill_missing(data):
    return [
        (row.source_name, row.set_path, *files.get_row_cells(row))
        for row in data.published_mappings
    ]


def filter_required(data):
    complete_rows = (
        row
        for row in data.annotations
        if trim(row.property_value) and trim(row.semantic_tag)
    )
    return values(
        complete_rows, ["record_id", "source_name", *RAW_CELLS, "submitted_at"]
    )


def trim_fields(data):
    for row in data.annotations:
        cells = [trim(getattr(row, name)) for name in RAW_CELLS]
        yield row.record_id, row.source_name, *cells, row.submitted_at


def explode_tags(data):
    for row in data.annotations:
        yield from (
            (row.record_id, row.source_name, uri) for uri in pieces(row.semantic_tag)
        )


def map_distinct_values(data):
    for row in data.trait_annotations:
        subject_label, object_label = (
            html.unescape(trim(cell)) for cell in (row.reported_trait, row.term_label)
        )
        yield row.source_name, subject_label, trim(row.term_uri), object_label


def attach_object_ids(data):
    return values(data.resolved, [*RECORD_COLUMNS, "object_id"])


def prefer_prefixes(data):
    return {
        (r.uri, f"{data.registry[r.expansion]}:{r.local_id}", r.object_id)
        for r in data.resolved
    }


def unresolved_rows(data):
    return values(data.unresolved, RECORD_COLUMNS)


def unresolved_count(data):
    return Counter(row.source_name for row in data.unresolved).items()


def unresolved_examples(data):
    for source, rows in by_source(data.unresolved).items():
        examples = sorted(Counter(row.uri for row in rows).items())[:5]
        yield from (
            (source, *example, rank) for rank, example in enumerate(examples, 1)
        )


def conform_columns(data):
    return project_excluding_columns(
        data.resolved, "predicate_id", "mapping_justification"
    )


def add_mapping_constants(data):
    return [row + MAPPING_CONSTANTS for row in conform_columns(data)]


def merge_authors(data):
    return project_excluding_columns(data.mappings, "mapping_date")


def earliest_date(data):
    return project_excluding_columns(data.mappings, "author_label")


def distinct_mappings(data):
    return project_excluding_columns(data.mappings, "author_label", "mapping_date")


def consolidate_mappings(data):
    return project_excluding_columns(data.mappings)


def build_mapping_set(data):
    for mapping, cells in zip(data.mappings, project_excluding_columns(data.mappings)):
        if mapping.source_name in data.configs:
            yield *cells, min(row.expansion for row in mapping.rows)


def project_sssom(data):
    for rows, null_columns in (
        (data.mappings, ["object_label"]),
        (data.trait_mappings, ["subject_category", "author_label", "mapping_date"]),
    ):
        for row in rows:
            yield row.source_name, *[
                None if name in null_columns else getattr(row, name) for name in COLUMNS
            ]


def split_curies(data):
    for term in {row.object_id for row in data.published_mappings}:
        curie_prefix, colon, local_id = term.partition(":")
        yield term, curie_prefix, local_id if colon else None


def exclude_builtin_prefixes(data):
    return [
        key
        for key in min_expansions(data.resolved)
        if key[1].lower() not in BUILTIN_PREFIXES
    ]


def assign_shards(data):
    for path, rows in shards(data).items():
        shard_number = int(path.removesuffix(".sssom.tsv").rpartition("-")[2])
        yield from (
            (*cells, shard_number - 1, path)
            for cells in project_excluding_columns(rows)
        )


def sort_mappings(data):
    raw_by_source = group_by(
        map(vars, data.annotations), lambda raw: raw["source_name"]
    )
    for source, rows in by_source(data.mappings).items():
        yield from sort_and_number_rows(
            source, "", rows, files.set_order(None, raw_by_source[source])
        )


def sort_shards(data):
    for path, rows in shards(data).items():
        yield from sort_and_number_rows(path, path, rows)


def build_curie_map(data):
    expansions = min_expansions(data.resolved)
    for path, rows in data.in_files(data.mappings).items():
        for curie_prefix in {prefix(row.object_id) for row in rows}:
            if curie_prefix.lower() not in BUILTIN_PREFIXES:
                yield path, curie_prefix, expansions[rows[0].source_name, curie_prefix]


def render_set_metadata(data):
    expansions = min_expansions(data.resolved)
    for path, rows in data.in_files(data.mappings).items():
        yield path, "\n".join(files.header(data, path, rows, expansions))


def write_sssom(data):
    return files.enumerate_file_lines(
        files.render_files(data, data.mappings), sharded=False
    )


def write_sssom_sharded(data):
    return files.enumerate_file_lines(
        files.render_release_from_files(data), sharded=True
    )
