"""Build configuration: sources, their column layouts and catalogue metadata."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from termloom.runtime import collect_bounded

DEFAULT_SHARD_COUNT = 16
MAX_SOURCES = 100_000

# Columns of the standard layout. File headers use the uppercase form of these names.
STANDARD_CELLS = (
    "study",
    "bioentity",
    "property_type",
    "property_value",
    "semantic_tag",
    "annotator",
    "annotation_date",
)

# Roles required in every layout, and the full set of roles that a column map can assign.
REQUIRED_ROLES = ("PROPERTY_VALUE", "SEMANTIC_TAG")
ASSIGNABLE_ROLES = (*REQUIRED_ROLES, "PROPERTY_TYPE")


@dataclass(frozen=True)
class Layout:
    """Maps each field to an input column and lists the input columns that are required."""

    columns: Mapping[str, str]
    required: tuple[str, ...]
    is_valid: bool = True
    lists_category_first: bool = False

    @classmethod
    def standard(cls) -> Layout:
        """Return the default layout, used by sources without a column map."""
        return cls(
            {column: column.upper() for column in STANDARD_CELLS}, REQUIRED_ROLES
        )

    @classmethod
    def of(
        cls,
        column_map: Iterable[tuple[str | None, str | None]],
        object_label_column: str | None = None,
    ) -> Layout:
        """Build a layout from (input column, role) pairs, or return the standard one if empty.

        Pairs with an unknown role or a null are ignored. The layout is invalid if a role is
        assigned twice or a required role is not assigned.
        """
        pairs = list(column_map)
        if not pairs:
            return cls.standard()
        valid_pairs = [
            (name, role)
            for name, role in pairs
            if name is not None and role in ASSIGNABLE_ROLES
        ]
        roles = {role for _, role in valid_pairs}
        subject_roles = [role for _, role in valid_pairs if role != "SEMANTIC_TAG"]
        columns = {role.lower(): name for name, role in valid_pairs}
        if object_label_column:
            columns["object_label"] = object_label_column
        return cls(
            columns,
            required=tuple(sorted({name for name, _ in valid_pairs})),
            is_valid=len(roles) == len(valid_pairs)
            and roles.issuperset(REQUIRED_ROLES),
            lists_category_first=subject_roles[:1] == ["PROPERTY_TYPE"],
        )


@dataclass(frozen=True)
class Source:
    """An annotation provider. `shard_count` is None if its mapping set is published as one file.

    `description` and `subject_source` must each fit on one header line, so line breaks in them
    are replaced with spaces.
    """

    name: str
    import_url: str = ""
    order: int = 0
    description: str = ""
    subject_source: str = ""
    date_format: str = ""
    layout: Layout = field(default_factory=Layout.standard)
    shard_count: int | None = None

    def __post_init__(self):
        for field_name in ("description", "subject_source"):
            value = (getattr(self, field_name) or "").strip("\r\n")
            object.__setattr__(self, field_name, re.sub(r"[\r\n]+", " ", value))

    @property
    def file_name(self) -> str:
        """The name of the source's input files, derived from `import_url`."""
        return self.import_url.rpartition("/")[2].partition("?")[0]


@dataclass(frozen=True)
class Catalogue:
    """The base URL of a release and the registry metadata written to its manifest."""

    base_url: str = "https://mappings.example/sets"
    registry_id: str = "https://mappings.example/registry"
    title: str = "Text mappings"
    description: str = "Curated mappings from free text to ontology terms"
    homepage: str = "https://mappings.example/"
    issue_tracker: str = "https://mappings.example/issues"


def _parse_source(
    name: str, order: int, config: Mapping, column_map: Iterable[tuple]
) -> Source:
    split_count = config.get("split_count") or 0
    return Source(
        name=name,
        import_url=config["import_url"],
        order=order,
        description=str(config.get("description") or ""),
        subject_source=str(config.get("subject_source") or ""),
        date_format=config.get("date_format") or "",
        layout=Layout.of(column_map, config.get("object_label_column")),
        shard_count=(
            (split_count if split_count > 0 else DEFAULT_SHARD_COUNT)
            if config.get("split")
            else None
        ),
    )


def sources_from_table(configs_df: DataFrame) -> list[Source]:
    """Load the sources from a `source_configs` table, sorted in build order."""
    sources = [
        _parse_source(
            row.source_name,
            row.config_order,
            row.asDict(),
            [entry or (None, None) for entry in row.column_map or ()],
        )
        for row in collect_bounded(configs_df, MAX_SOURCES, "sources")
    ]
    return sorted(sources, key=lambda source: (source.order, source.name))


def parse_settings(text: str) -> tuple[list[Source], Catalogue]:
    """Parse a JSON or YAML settings document with a `sources` map and an optional `catalogue`."""
    try:
        document = json.loads(text)
    except json.JSONDecodeError:
        try:
            import yaml
        except ImportError as error:
            raise ValueError(
                "the settings are not JSON, and YAML needs PyYAML"
            ) from error
        document = yaml.safe_load(text)
    sources = [
        _parse_source(
            str(name), order, config, (config.get("column_map") or {}).items()
        )
        for order, (name, config) in enumerate(document["sources"].items(), start=1)
    ]
    return sources, Catalogue(**document.get("catalogue", {}))
