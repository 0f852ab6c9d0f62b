"""Expected results of the jobs that read raw files or write mapping files."""

import re
from collections import Counter

from tests.brute_force.data import (
    BUILTIN_PREFIXES,
    COLUMNS,
    Record,
    min_expansions,
    group_by,
    merge,
    prefix,
    trim,
)

ROLES = ["PROPERTY_VALUE", "SEMANTIC_TAG", "PROPERTY_TYPE"]
CELLS = "property_value semantic_tag property_type annotator annotation_date object_label".split()
STANDARD_COLUMNS = [name for name in COLUMNS if name != "object_label"]
SOURCE_CELL_BY_COLUMN = {
    "subject_category": "property_type",
    "object_label": "object_label",
    "author_label": "annotator",
    "mapping_date": "annotation_date",
}


def raw_files(data):
    files = {}
    chunks = sorted(data.source_chunks, key=lambda chunk: chunk.chunk_id)
    for path, parts in group_by(chunks, lambda chunk: chunk.file_path).items():
        text = b"\n".join(part.content for part in parts if part.content).decode(
            "utf-8", "replace"
        )
        lines = re.findall(r"[^\r\n]+", text.removeprefix("\N{BYTE ORDER MARK}"))
        delimiter = "\t" if lines and "\t" in lines[0] else ","
        rows = [line.split(delimiter) for line in lines]
        files[path] = Record(
            delimiter=delimiter, names=rows[0] if rows else [], rows=rows
        )
    return files


def check_files(data):
    for path, file in raw_files(data).items():
        matching_configs = [
            config
            for config in data.configs.values()
            if config.import_url.split("/")[-1].split("?")[0] == path.split("/")[-1]
        ]
        if not matching_configs:
            yield Record(
                path=path, file=file, source="", missing=[], verdict="unknown_file"
            )
        for config in matching_configs:
            columns, required, is_valid = (
                {cell: cell.upper() for cell in CELLS[:-1]},
                ROLES[:2],
                True,
            )
            if config.column_map:
                entries = [
                    e for e in config.column_map if e and e["role_name"] in ROLES
                ]
                entries = [e for e in entries if e["input_name"] is not None]
                role_counts = Counter(entry["role_name"] for entry in entries)
                is_valid = (
                    role_counts[ROLES[0]] == role_counts[ROLES[1]] == 1
                    and role_counts[ROLES[2]] <= 1
                )
                required = [entry["input_name"] for entry in entries]
                columns = {
                    entry["role_name"].lower(): entry["input_name"] for entry in entries
                }
                columns["object_label"] = config.object_label_column or None
            missing = sorted(set(required) - set(file.names))
            index_by_cell = {
                cell: file.names.index(name)
                for cell, name in columns.items()
                if name in file.names
            }
            lines = [
                {
                    cell: row[index] if index < len(row) else ""
                    for cell, index in index_by_cell.items()
                }
                for row in file.rows[1:]
            ]
            yield Record(
                path=path,
                file=file,
                source=config.source_name,
                missing=missing,
                verdict="ok" if is_valid and not missing else "bad_header",
                cells=set(index_by_cell),
                lines=lines,
            )


def build_from_files(data):
    files_by_source = group_by(
        (f for f in check_files(data) if f.verdict != "unknown_file"),
        lambda f: f.source,
    )
    for name in data.configs:
        files = files_by_source.get(name, [])
        if not files or any(file.verdict != "ok" for file in files):
            yield Record(
                name=name,
                status="failed" if files else "missing",
                parsed=[],
                mappings=[],
            )
            continue
        raw_rows = [
            {"source_name": name, **line} for file in files for line in file.lines
        ]
        parsed = data.parse(raw_rows)
        mappings = merge(row for row in parsed if row.object_id)
        cells = set().union(*[file.cells for file in files])
        yield Record(
            name=name,
            status="built" if mappings else "empty",
            raw_rows=raw_rows,
            parsed=parsed,
            mappings=mappings,
            columns=[
                c
                for c in COLUMNS
                if c not in SOURCE_CELL_BY_COLUMN or SOURCE_CELL_BY_COLUMN[c] in cells
            ],
        )


def format_header_value(text):
    is_yaml_keyword = text.lower() in "true false null yes no on off".split()
    if is_yaml_keyword or re.search(r"""^[,{["'#&*!|>%@`]|: | #|:\Z""", text):
        return '"' + re.sub(r'(["\\])', r"\\\1", text) + '"'
    return text


def header(data, path, rows, expansions):
    source = rows[0].source_name
    config = data.configs[source]
    used_prefixes = sorted({prefix(row.object_id) for row in rows})
    curie_map_lines = [
        f"#  {p}: {format_header_value(expansions[source, p])}"
        for p in used_prefixes
        if p.lower() not in BUILTIN_PREFIXES
    ]
    lines = [
        curie_map_lines and "#curie_map:",
        *curie_map_lines,
        f"#mapping_set_id: https://mappings.example/sets/{path}",
        config.description
        and f"#mapping_set_description: {format_header_value(config.description)}",
        "#subject_type: rdfs literal",
        config.subject_source
        and f"#subject_source: {format_header_value(config.subject_source)}",
    ]
    return [line for line in lines if line]


def set_order(column_map, raw_rows):
    roles = [
        e["role_name"] for e in column_map or () if e and e["input_name"] is not None
    ]
    order = ["subject_label", "subject_category", "object_label"]
    if "PROPERTY_TYPE" in roles and roles.index("PROPERTY_TYPE") < roles.index(
        "PROPERTY_VALUE"
    ):
        order[:2] = order[1::-1]
    complete_rows = [
        r for r in raw_rows if trim(r["property_value"]) and trim(r["semantic_tag"])
    ]
    for name, cell in [
        ("subject_label", "property_value"),
        ("object_label", "object_label"),
    ]:
        if any("&" in (raw.get(cell) or "") for raw in complete_rows):
            order.append(order.pop(order.index(name)))
    return [*order, "object_id"]


def sort_in_file_order(path, rows, order=()):
    if "/" in path:
        order = "subject_label object_id author_label mapping_date subject_category object_label"
        order = order.split()
    return sorted(rows, key=lambda row: [getattr(row, name) for name in order])


def render_files(data, mappings, columns=STANDARD_COLUMNS, raw_rows=None):
    """Return each file's text by path, for mappings built from `raw_rows` (default: annotations)."""

    def quote_field(text):
        return (
            text
            if re.fullmatch(r'[^\t\r\n"]+', text)
            else '"' + text.replace('"', '""') + '"'
        )

    expansions = min_expansions(row for mapping in mappings for row in mapping.rows)
    raw_by_source = group_by(
        raw_rows or map(vars, data.annotations), lambda raw: raw["source_name"]
    )
    texts = {}
    for path, rows in data.in_files(mappings).items():
        source = rows[0].source_name
        rows = sort_in_file_order(
            path,
            rows,
            set_order(data.configs[source].column_map, raw_by_source[source]),
        )
        body = [
            "\t".join(quote_field(getattr(row, c)) for c in columns) for row in rows
        ]
        texts[path] = "\n".join(
            [*header(data, path, rows, expansions), "\t".join(columns), *body, ""]
        )
    return texts


def render_release_from_files(data):
    builds = [build for build in build_from_files(data) if build.mappings]
    releases = (
        render_files(data, build.mappings, build.columns, build.raw_rows)
        for build in builds
    )
    return {path: text for release in releases for path, text in release.items()}


def enumerate_file_lines(texts, sharded):
    return [
        (path, line_number, line)
        for path, text in texts.items()
        if ("/" in path) == sharded
        for line_number, line in enumerate(text.split("\n")[:-1], 1)
    ]


def scan_source_files(data):
    for path, file in raw_files(data).items():
        n_columns = len(file.names)
        for line_number, row in enumerate(file.rows):
            yield path, line_number, (row + [""] * n_columns)[:n_columns]


def check_source_headers(data):
    for file in check_files(data):
        delimiter = "tab" if file.file.delimiter == "\t" else "comma"
        yield file.path, file.source, delimiter, file.missing, file.verdict


def audit_file_lines(data):
    for path, file in raw_files(data).items():
        n_columns, rows = len(file.names), file.rows[1:]
        yield (
            path,
            n_columns,
            len(rows),
            sum(len(row) < n_columns for row in rows),
            sum(len(row) > n_columns for row in rows),
            sum(any(field.count('"') % 2 for field in row) for row in rows),
            sum("\N{REPLACEMENT CHARACTER}" in "".join(row) for row in rows),
        )


def stream_ingest_files(data):
    for file in check_files(data):
        for line_number, line in enumerate(
            file.lines if file.verdict == "ok" else (), 1
        ):
            yield file.source, file.path, line_number, *map(line.get, CELLS)


def build_sets_from_files(data):
    for build in build_from_files(data):
        for row in build.mappings:
            yield build.name, *[getattr(row, name) for name in COLUMNS]


def build_all_sources(data):
    for build in build_from_files(data):
        n_unresolved = sum(not row.object_id for row in build.parsed)
        n_files = len(data.in_files(build.mappings))
        yield build.name, build.status, len(build.parsed), n_unresolved, len(
            build.mappings
        ), n_files


def build_local_sources_strict(data):
    results = list(build_all_sources(data))
    statuses = [result[1] for result in results]
    for index, (name, status, _, _, n_mappings, n_files) in enumerate(results):
        result = (
            ("not_run", 0, 0)
            if "failed" in statuses[:index]
            else (status, n_mappings, n_files)
        )
        yield name, *result, "failed" not in statuses


def publish_mapping_files(data):
    return enumerate_file_lines(render_release_from_files(data), sharded=False)


def publish_sharded_files(data):
    return enumerate_file_lines(render_files(data, data.mappings), sharded=True)


def render_set_headers(data):
    expansions = min_expansions(data.resolved)
    for path, rows in data.in_files(data.mappings).items():
        for line_number, line in enumerate(header(data, path, rows, expansions), 1):
            yield path, line_number, line


def read_mapping_files(data):
    expansions = min_expansions(data.resolved)
    for path, rows in data.in_files(data.mappings).items():
        for row_number, row in enumerate(
            sort_in_file_order(path, rows) if "/" in path else (), 1
        ):
            curie_prefix, _, local_id = row.object_id.partition(":")
            yield (
                path,
                row_number,
                row.subject_label,
                row.subject_category,
                row.object_id,
                row.author_label,
                row.mapping_date,
                data.configs[row.source_name].description or None,
                (
                    None
                    if curie_prefix.lower() in BUILTIN_PREFIXES
                    else expansions[row.source_name, curie_prefix] + local_id
                ),
            )


def resume_interrupted_build(data):
    texts = render_files(data, data.mappings)
    for path, rows in data.in_files(data.mappings).items():
        source = rows[0].source_name
        run_number = 1 if data.configs[source].config_order <= 8 else 2
        yield path, source, len(rows), len(texts[path].encode()), run_number


def build_manifest_entries(data, paths):
    entries = []
    for name, config in data.configs.items():
        pattern = re.escape(name) + ("/[^/]*" if config.split else "") + r"\.sssom\.tsv"
        entries += [
            (config.config_order, path, name)
            for path in paths
            if re.fullmatch(pattern, path)
        ]
    for position, (_, path, name) in enumerate(sorted(entries), 1):
        yield position, f"https://mappings.example/sets/{path}", f"mappings/{path}", name


def registry_manifest(data):
    return build_manifest_entries(
        data, [file.set_path for file in data.published_files]
    )


def get_row_cells(row):
    return tuple(getattr(row, name) or "" for name in COLUMNS)


def daily_rebuild(data):
    old = group_by(data.published_mappings, lambda row: row.set_path)
    new = data.in_files(data.mappings)
    for path in {*old, *new}:
        before = Counter(map(get_row_cells, old.get(path, ())))
        after = Counter(map(get_row_cells, new[path])) if path in new else before
        action = "changed" if before != after else "unchanged"
        action = "kept" if path not in new else "created" if path not in old else action
        added, removed = after - before, before - after
        yield path, action, before.total(), after.total(), added.total(), removed.total()


def reshard_published_sets(data):
    configured_rows = (
        row for row in data.published_mappings if row.source_name in data.configs
    )
    for key, rows in group_by(
        configured_rows, lambda r: (r.source_name, r.subject_label, r.object_id)
    ).items():
        old_paths = sorted({row.set_path for row in rows})
        yield *key, data.path_of(rows[0]), old_paths, len(rows), len(
            set(map(get_row_cells, rows))
        )
