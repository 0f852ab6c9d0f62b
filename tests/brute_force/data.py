"""In-memory input tables, with each build stage computed row by row in pure Python."""

import hashlib
import html
import re
from collections import defaultdict
from datetime import date, datetime
from functools import cached_property
from types import SimpleNamespace as Record

import pyarrow.parquet as pq

WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)
BUILTIN_PREFIXES = {"owl", "rdf", "rdfs", "semapv", "skos", "sssom", "xsd", "linkml"}
COLUMNS = (
    "subject_label subject_category predicate_id object_id object_label mapping_justification "
    "author_label mapping_date"
).split()


def trim(text):
    return (text or "").strip(WHITE_SPACE)


def pieces(text, separator="|"):
    return [trim(part) for part in (text or "").split(separator) if trim(part)]


def prefix(object_id):
    return object_id.partition(":")[0]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def mapping_key(row):
    return row.source_name, row.subject_label, row.subject_category or "", row.object_id


def parse_date(text, date_format):
    try:
        return datetime.strptime(text, date_format).date() if date_format else None
    except ValueError:
        return None


def is_iso_date(text):
    try:
        return bool(
            re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
            and date.fromisoformat(text)
        )
    except ValueError:
        return False


def bucket(row, n_buckets):
    digest = hashlib.sha1(f"{row.subject_label}\t{row.object_id}".encode()).digest()
    return sum(byte << 8 * i for i, byte in enumerate(digest[:8])) % n_buckets


def merge(resolved):
    """Aggregate resolved rows into one record per mapping."""
    return [
        Record(
            source_name=source,
            subject_label=label,
            subject_category=category,
            predicate_id="skos:closeMatch",
            object_id=object_id,
            object_label=object_label,
            mapping_justification="semapv:ManualMappingCuration",
            author_label=";".join(sorted({row.author_label for row in rows} - {""})),
            mapping_date=min({row.mapping_date for row in rows} - {""}, default=""),
            rows=rows,
        )
        for (source, label, category, object_id, object_label), rows in group_by(
            resolved, lambda row: (*mapping_key(row), row.object_label)
        ).items()
    ]


def min_expansions(resolved):
    groups = group_by(resolved, lambda row: (row.source_name, row.prefix))
    return {key: min(row.expansion for row in rows) for key, rows in groups.items()}


class ReferenceData:
    def __init__(self, folder):
        self.folder = str(folder)

    def __getattr__(self, table):
        if table.startswith("_"):
            raise AttributeError(table)
        rows = pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
        setattr(self, table, [Record(**row) for row in rows])
        return getattr(self, table)

    @cached_property
    def configs(self):
        ordered = sorted(
            self.source_configs, key=lambda row: (row.config_order, row.source_name)
        )
        return {row.source_name: row for row in ordered}

    @cached_property
    def vocabularies(self):
        return {row.prefix: row for row in self.curie_prefixes}

    @cached_property
    def registry(self):
        return {row.uri_prefix: row.prefix for row in self.uri_prefixes}

    def date_format(self, source):
        return self.configs[source].date_format if source in self.configs else None

    def spelling(self, key):
        return getattr(self.vocabularies.get(key), "preferred_prefix", None) or key

    def canonical(self, key):
        return getattr(self.vocabularies.get(key), "canonical_uri_prefix", None)

    def resolve(self, uri, registry=None):
        registry = self.registry if registry is None else registry
        uri = uri.strip()
        for prefix_len in reversed(range(len(uri))):
            if uri[:prefix_len] in registry:
                curie_prefix = self.spelling(registry[uri[:prefix_len]])
                local_id = uri[prefix_len:]
                return Record(
                    expansion=uri[:prefix_len],
                    prefix=curie_prefix,
                    local_id=local_id,
                    object_id=f"{curie_prefix}:{local_id}",
                )
        return Record(expansion=None, prefix=None, local_id=None, object_id=None)

    def parse(self, raw_rows):
        """Parse raw row dicts into one record per label and URI, resolving URIs where possible."""
        parsed = []
        for raw in raw_rows:
            raw_date = trim(raw.get("annotation_date"))
            parsed_date = parse_date(raw_date, self.date_format(raw["source_name"]))
            for uri in (
                pieces(raw["semantic_tag"]) if trim(raw["property_value"]) else ()
            ):
                parsed.append(
                    Record(
                        record_id=raw.get("record_id"),
                        source_name=raw["source_name"],
                        subject_label=html.unescape(trim(raw["property_value"])),
                        subject_category=trim(raw.get("property_type")),
                        object_label=html.unescape(trim(raw.get("object_label"))),
                        uri=uri,
                        study=trim(raw.get("study")),
                        bioentity=trim(raw.get("bioentity")),
                        author_label=trim(raw.get("annotator")),
                        mapping_date=(
                            parsed_date.isoformat() if parsed_date else raw_date
                        ),
                        submitted_at=raw.get("submitted_at"),
                        **vars(self.resolve(uri)),
                    )
                )
        return parsed

    @cached_property
    def parsed(self):
        return self.parse(map(vars, self.annotations))

    @cached_property
    def resolved(self):
        return [row for row in self.parsed if row.object_id]

    @cached_property
    def unresolved(self):
        return [row for row in self.parsed if not row.object_id]

    @cached_property
    def mappings(self):
        return merge(self.resolved)

    @cached_property
    def trait_mappings(self):
        raw_rows = [
            {
                "source_name": row.source_name,
                "property_value": row.reported_trait,
                "semantic_tag": row.term_uri,
                "object_label": row.term_label,
            }
            for row in self.trait_annotations
        ]
        return merge(row for row in self.parse(raw_rows) if row.object_id)

    @cached_property
    def records(self):
        return list({row.record_id: row for row in self.annotations}.values())

    @cached_property
    def untagged(self):
        labelled = (
            Record(
                **vars(row), label=trim(html.unescape(row.property_value or "")).lower()
            )
            for row in self.records
            if not trim(row.semantic_tag)
        )
        return [row for row in labelled if row.label]

    @cached_property
    def claims(self):
        """Map each normalized published label to its set of (source, term) pairs."""
        groups = group_by(
            self.published_mappings, lambda row: trim(row.subject_label).lower()
        )
        groups.pop("", None)
        return {
            label: {(r.source_name, r.object_id) for r in rows}
            for label, rows in groups.items()
        }

    @cached_property
    def terms_of(self):
        return {
            label: {term for _, term in pairs} for label, pairs in self.claims.items()
        }

    @cached_property
    def labels_of(self):
        labels_by_term = defaultdict(set)
        for label, terms in self.terms_of.items():
            for term in terms:
                labels_by_term[term].add(label)
        return dict(labels_by_term)

    def path_of(self, row):
        name = row.source_name
        config = self.configs[row.source_name]
        if not config.split:
            return f"{name}.sssom.tsv"
        n_shards = config.split_count if (config.split_count or 0) >= 1 else 16
        return f"{name}/{name}-{str(bucket(row, n_shards) + 1).zfill(2)}.sssom.tsv"

    def in_files(self, mappings):
        return group_by(
            (row for row in mappings if row.source_name in self.configs), self.path_of
        )
