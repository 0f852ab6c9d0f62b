"""Reference implementations of the jobs that take annotations as input."""

import html
import re
import unicodedata
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby

import regex

from tests.brute_force.data import (
    BUILTIN_PREFIXES,
    COLUMNS,
    bucket,
    parse_date,
    min_expansions,
    group_by,
    is_iso_date,
    mapping_key,
    merge,
    pieces,
    prefix,
    trim,
)

RAW_CELLS = (
    "study bioentity property_type property_value semantic_tag annotator annotation_date"
).split()


def values(rows, names):
    return [tuple(getattr(row, name) for name in names) for row in rows]


def by_source(rows):
    return group_by(rows, lambda row: row.source_name)


def distinct(rows, name):
    return sorted({getattr(row, name) for row in rows} - {"", None})


def words(text):
    return regex.findall(r"[\p{L}\p{N}]+", text)


def build_mapping_sets(data):
    return values(
        data.mappings, ["source_name", *[c for c in COLUMNS if c != "object_label"]]
    )


def build_mapped_layout_sets(data):
    return values(data.trait_mappings, ["source_name", "subject_label", *COLUMNS[2:6]])


def parse_annotations(data):
    names = "record_id source_name subject_label subject_category uri study bioentity author_label"
    return values(data.parsed, [*names.split(), "mapping_date", "submitted_at"])


def unescape_labels(data):
    labels = [row.property_value for row in data.annotations]
    labels += [
        label
        for row in data.trait_annotations
        for label in (row.reported_trait, row.term_label)
    ]
    return [
        (raw, html.unescape(raw), n)
        for raw, n in Counter(map(trim, labels)).items()
        if "&" in raw
    ]


def normalize_dates(data):
    date_counts = Counter(
        (row.source_name, trim(row.annotation_date)) for row in data.annotations
    )
    for (source, raw), n in date_counts.items():
        parsed_date = parse_date(raw, data.date_format(source))
        yield source, raw, parsed_date.isoformat() if parsed_date else raw, bool(
            parsed_date
        ), n


def detect_date_formats(data):
    candidates = ["%Y-%m-%d %H:%M:%S", "%d/%m/%y %H:%M", "%d/%m/%Y %H:%M"]
    for source, rows in by_source(
        r for r in data.annotations if trim(r.annotation_date)
    ).items():
        parse_counts = {
            c: sum(bool(parse_date(trim(r.annotation_date), c)) for r in rows)
            for c in candidates
        }
        for candidate, n in parse_counts.items():
            is_best = n > 0 and candidate == max(candidates, key=parse_counts.get)
            yield source, candidate, len(rows), n, candidate == data.date_format(
                source
            ), is_best


def profile_annotation_columns(data):
    for source, rows in by_source(data.annotations).items():
        for name in RAW_CELLS:
            non_null = [
                getattr(row, name) for row in rows if getattr(row, name) is not None
            ]
            yield (
                source,
                name,
                len(rows),
                len(rows) - len(non_null),
                sum(not trim(value) for value in non_null),
                sum(trim(value) not in ("", value) for value in non_null),
                len(set(map(trim, non_null)) - {""}),
                max(map(len, non_null), default=0),
            )


def quarantine_annotations(data):
    for row in data.records:
        uris = set(pieces(row.semantic_tag))
        checks = {
            "no_label": trim(row.property_value),
            "no_tag": trim(row.semantic_tag),
            "empty_tag_list": uris,
        }
        reasons = [(reason, "") for reason, passed in checks.items() if not passed][:1]
        reasons = reasons or [
            ("unresolved_uri", uri) for uri in uris if not data.resolve(uri).object_id
        ]
        for reason in reasons:
            yield row.record_id, *reason, row.source_name, row.property_value, row.semantic_tag


def source_statistics(data):
    stages = [
        by_source(rows)
        for rows in (data.parsed, data.resolved, data.unresolved, data.mappings)
    ]
    for source, rows in by_source(data.annotations).items():
        n_complete = sum(
            bool(trim(row.property_value) and trim(row.semantic_tag)) for row in rows
        )
        yield source, len(rows), n_complete, *[
            len(stage.get(source, ())) for stage in stages
        ]


def compress_uris(data):
    for uri, n in Counter(
        uri for row in data.annotations for uri in pieces(row.semantic_tag)
    ).items():
        match = data.resolve(uri)
        yield uri, match.prefix, match.local_id, match.object_id, n


def unresolved_report(data):
    for source, rows in by_source(data.unresolved).items():
        uris = distinct(rows, "uri")
        yield source, len(rows), len(uris), uris[:5]


def unknown_namespaces(data):
    groups = group_by(data.unresolved, lambda row: re.sub(r"[^/#_:=]*\Z", "", row.uri))
    for namespace, rows in groups.items():
        uris = distinct(rows, "uri")
        yield namespace, len(rows), len(uris), len(by_source(rows)), uris[0]


def observed_expansions(data):
    for key, rows in group_by(
        data.resolved, lambda row: (row.source_name, row.prefix)
    ).items():
        expansions = {row.expansion for row in rows}
        yield *key, min(expansions), len(expansions), len(rows)


def registry_upgrade_impact(data):
    next_registry = {row.uri_prefix: row.prefix for row in data.uri_prefixes_next}
    for (source, uri), n in Counter(
        values(data.parsed, ["source_name", "uri"])
    ).items():
        old = data.resolve(uri).object_id
        new = data.resolve(uri, next_registry).object_id
        if old != new:
            change = "gained" if not old else "lost" if not new else "renamed"
            yield source, uri, old, new, change, n


def uri_round_trip_losses(data):
    observed = min_expansions(data.resolved)
    for (source, uri), rows in group_by(
        data.resolved, lambda row: (row.source_name, row.uri)
    ).items():
        expanded = observed[source, rows[0].prefix] + rows[0].local_id
        if expanded != uri:
            yield source, uri, rows[0].object_id, expanded, len(rows)


def build_curie_maps(data):
    observed = min_expansions(data.resolved)
    for source, path, curie_prefix in {
        (r.source_name, r.set_path, prefix(r.object_id))
        for r in data.published_mappings
    }:
        candidates = [
            (observed.get((source, curie_prefix)), "observed"),
            (data.canonical(curie_prefix), "registry"),
            (data.canonical(curie_prefix.lower()), "registry_lower"),
        ]
        if curie_prefix.lower() not in BUILTIN_PREFIXES:
            yield source, path, curie_prefix, *next(
                (candidate for candidate in candidates if candidate[0]),
                (None, "missing"),
            )


def release_diff(data):
    new = {
        mapping_key(row): (row.author_label, row.mapping_date) for row in data.mappings
    }
    rebuilt_sources = by_source(data.mappings)
    old = {
        key: min((row.mapping_date or "", row.author_label or "") for row in rows)[::-1]
        for key, rows in group_by(data.published_mappings, mapping_key).items()
        if key[0] in rebuilt_sources
    }
    for key in {*old, *new}:
        if old.get(key) != new.get(key):
            change = (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            )
            yield *key, change, *old.get(key, (None, None)), *new.get(key, (None, None))


def remapped_labels(data):
    old = group_by(data.published_mappings, lambda row: mapping_key(row)[:3])
    new = group_by(data.mappings, lambda row: mapping_key(row)[:3])
    for key in old.keys() & new.keys():
        before, after = ({row.object_id for row in side[key]} for side in (old, new))
        if before != after:
            kind = (
                "extended"
                if before < after
                else "reduced" if after < before else "replaced"
            )
            yield *key, kind, sorted(after - before), sorted(before - after), sorted(
                before & after
            )


def upsert_published_mappings(data):
    rows = [*data.published_mappings, *data.mappings, *data.trait_mappings]
    for key, group in group_by(
        rows, lambda row: (*mapping_key(row), row.object_label or "")
    ).items():
        authors = sorted(
            {author for row in group for author in pieces(row.author_label, ";")}
        )
        origins = {"published" if hasattr(row, "set_path") else "new" for row in group}
        earliest = min(distinct(group, "mapping_date"), default="")
        yield *key, ";".join(authors), earliest, (
            "both" if len(origins) > 1 else origins.pop()
        )


def incremental_build(data):
    quarters = group_by(
        data.resolved,
        lambda r: f"{r.submitted_at.year}-Q{(r.submitted_at.month + 2) // 3}",
    )
    table, cumulative_rows = {}, []
    for quarter in sorted(quarters):
        cumulative_rows += quarters[quarter]
        for row in merge(cumulative_rows):
            current = (row.author_label, row.mapping_date)
            stored = table.setdefault(mapping_key(row), (*current, quarter, quarter))
            if stored[:2] != current:
                table[mapping_key(row)] = (*current, stored[2], quarter)
    return [(*key, *stored) for key, stored in table.items()]


def plan_shard_sizes(data):
    def row_bytes(row):
        return 7 + sum(len(getattr(row, name).encode()) for name in COLUMNS)

    for source, rows in by_source(data.mappings).items():
        for n_shards in (1, 7, 16, 32, 100):
            shards = group_by(
                rows, lambda row, n_shards=n_shards: bucket(row, n_shards)
            ).values()
            counts = list(map(len, shards))
            sizes = [sum(map(row_bytes, shard)) for shard in shards]
            yield source, n_shards, len(shards), min(counts), max(counts), max(
                sizes
            ), sum(sizes)


def term_label_conflicts(data):
    labelled = (
        row
        for row in data.trait_mappings
        if row.object_label and "|" not in row.object_label
    )
    for term, rows in group_by(labelled, lambda row: row.object_id).items():
        counts = Counter(row.object_label for row in rows)
        top_label = max(sorted(counts), key=counts.get)
        if len(counts) > 1:
            yield term, top_label, sorted(counts.keys() - {top_label}), len(rows), len(
                rows
            ) - counts[top_label]


def label_spelling_variants(data):
    def normalize_label(row):
        return " ".join(words(unicodedata.normalize("NFKC", row.subject_label).lower()))

    for normalized, rows in group_by(data.mappings, normalize_label).items():
        spellings = group_by(rows, lambda row: row.subject_label)
        term_sets = {
            tuple(distinct(group, "object_id")) for group in spellings.values()
        }
        if normalized and len(spellings) > 1:
            yield normalized, sorted(spellings), len(distinct(rows, "object_id")), len(
                term_sets
            ) == 1


def merge_mapping_sets(data):
    groups = group_by(
        data.mappings + data.trait_mappings,
        lambda row: (row.subject_label, row.object_id),
    )
    for key, rows in groups.items():
        value_sets = [
            distinct(rows, name)
            for name in ("source_name", "subject_category", "object_label")
        ]
        yield *key, *value_sets, min(
            filter(is_iso_date, distinct(rows, "mapping_date")), default=None
        )


def prefix_usage(data):
    for grain in (
        lambda row: ("source_prefix", row.source_name, prefix(row.object_id)),
        lambda row: ("source", row.source_name, ""),
        lambda row: ("prefix", "", prefix(row.object_id)),
        lambda row: ("total", "", ""),
    ):
        for key, rows in group_by(data.mappings, grain).items():
            yield *key, len(rows), len({row.subject_label for row in rows}), len(
                distinct(rows, "object_id")
            )


def mapping_growth(data):
    for source, rows in by_source(
        row for row in data.mappings if is_iso_date(row.mapping_date)
    ).items():
        total, seen_terms = 0, set()
        for month, new_rows in sorted(
            group_by(rows, lambda row: row.mapping_date[:7]).items()
        ):
            total += len(new_rows)
            terms = {row.object_id for row in new_rows}
            yield source, month, len(new_rows), total, len(terms - seen_terms)
            seen_terms |= terms


def mapping_evidence(data):
    for key, rows in group_by(data.resolved, mapping_key).items():
        samples = {
            (row.study, row.bioentity) for row in rows if row.study and row.bioentity
        }
        n_records, n_studies, n_uris = (
            len(distinct(rows, name)) for name in ("record_id", "study", "uri")
        )
        timestamps = distinct(rows, "submitted_at")
        yield *key, n_records, n_studies, len(samples), n_uris, timestamps[
            0
        ], timestamps[-1]


def mapping_history(data):
    for key, rows in group_by(data.resolved, lambda row: mapping_key(row)[:3]).items():
        records = sorted(
            group_by(rows, lambda row: (row.submitted_at, row.record_id)).items()
        )
        runs = groupby(records, key=lambda record: distinct(record[1], "object_id"))
        versions = [
            (terms, [timestamp for (timestamp, _), _ in run]) for terms, run in runs
        ]
        for version, (terms, timestamps) in enumerate(versions, 1):
            valid_to = versions[version][1][0] if version < len(versions) else None
            yield *key, version, terms, timestamps[0], valid_to, len(timestamps)


def curator_activity(data):
    curator_rows = [
        (name, row) for row in data.resolved for name in pieces(row.author_label, ";")
    ]
    curator_counts = Counter(
        (label, term)
        for _, label, term in {
            (n, r.subject_label, r.object_id) for n, r in curator_rows
        }
    )
    for name, pairs in group_by(curator_rows, lambda pair: pair[0]).items():
        rows = [row for _, row in pairs]
        mappings = set(values(rows, ["subject_label", "object_id"]))
        n_confirmed = sum(curator_counts[mapping] > 1 for mapping in mappings)
        yield name, len(distinct(rows, "record_id")), len(by_source(rows)), len(
            mappings
        ), n_confirmed


def term_cooccurrence(data):
    sample_rows = (row for row in data.resolved if row.study and row.bioentity)
    groups = group_by(
        sample_rows, lambda row: (row.source_name, row.study, row.bioentity)
    )
    samples = [distinct(rows, "object_id") for rows in groups.values()]
    term_counts = Counter(term for terms in samples for term in terms)
    for (a, b), n in Counter(
        pair for terms in samples for pair in combinations(terms, 2)
    ).items():
        if n > 1:
            yield a, b, n, term_counts[a], term_counts[b], n * len(samples) / (
                term_counts[a] * term_counts[b]
            )


def top_terms_per_category(data):
    for category, rows in group_by(
        data.resolved, lambda row: row.subject_category.lower()
    ).items():
        ranked = sorted(
            (
                -len({(r.source_name, r.study) for r in term_rows if r.study}),
                -len(distinct(term_rows, "record_id")),
                term,
            )
            for term, term_rows in group_by(rows, lambda row: row.object_id).items()
        )
        for rank, (neg_studies, neg_records, term) in enumerate(ranked[:10], 1):
            yield category, rank, term, -neg_studies, -neg_records


def stream_build_mappings(data):
    for row in data.mappings:
        yield *mapping_key(row), row.author_label, row.mapping_date, distinct(
            row.rows, "submitted_at"
        )[-1]


def stream_drop_redeliveries(data):
    return values(
        data.records, ["record_id", "source_name", *RAW_CELLS, "submitted_at"]
    )


def stream_source_health(data):
    def window_key(row):
        start = (row.submitted_at - timedelta(hours=3)).replace(
            hour=3, minute=0, second=0, microsecond=0
        )
        return row.source_name, start

    for key, rows in group_by(data.annotations, window_key).items():
        complete = [
            row for row in rows if trim(row.property_value) and trim(row.semantic_tag)
        ]
        uris = [uri for row in complete for uri in pieces(row.semantic_tag)]
        n_unresolved = sum(not data.resolve(uri).object_id for uri in uris)
        yield *key, len(rows), len(rows) - len(complete), len(uris), n_unresolved


def stream_new_mappings(data):
    published = set(map(mapping_key, data.published_mappings))
    by_label_term = group_by(published, lambda key: (key[1], key[3]))
    for key, rows in group_by(data.resolved, mapping_key).items():
        if key not in published:
            in_other_source = any(
                other[0] != key[0] for other in by_label_term.get((key[1], key[3]), ())
            )
            yield *key, *min(
                values(rows, ["submitted_at", "record_id"])
            ), in_other_source


def stream_label_conflicts(data):
    groups = group_by(
        data.resolved,
        lambda row: (row.source_name, row.subject_label, prefix(row.object_id)),
    )
    for key, rows in groups.items():
        by_term = group_by(rows, lambda row: row.object_id)
        terms = sorted(
            (distinct(group, "submitted_at")[0], term)
            for term, group in by_term.items()
        )
        if len(terms) > 1:
            yield *key, terms[0][1], terms[1][1], terms[1][0], len(terms)


def stream_curation_sessions(data):
    curated = (row for row in data.records if trim(row.annotator))
    for key, rows in group_by(
        curated, lambda row: (row.source_name, trim(row.annotator))
    ).items():
        sessions = []
        for row in sorted(rows, key=lambda row: row.submitted_at):
            if not sessions or row.submitted_at - sessions[-1][
                -1
            ].submitted_at > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(row)
        for session in sessions:
            n_untagged = sum(not trim(row.semantic_tag) for row in session)
            yield *key, session[0].submitted_at, session[-1].submitted_at, len(
                session
            ), n_untagged


def stream_untagged_followup(data):
    labelled = (row for row in data.records if trim(row.property_value))
    for rows in group_by(
        labelled, lambda row: (row.source_name, trim(row.property_value))
    ).values():
        tagged = [row for row in rows if trim(row.semantic_tag)]
        for row in (row for row in rows if not trim(row.semantic_tag)):
            candidates = [
                (t.submitted_at - row.submitted_at, t.record_id, trim(t.semantic_tag))
                for t in tagged
            ]
            first = min(
                (c for c in candidates if timedelta(0) <= c[0] <= timedelta(hours=168)),
                default=None,
            )
            followup = (
                (*first[1:], first[0] // timedelta(seconds=1))
                if first
                else (None, None, None)
            )
            yield row.record_id, row.source_name, *followup
