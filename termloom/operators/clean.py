"""Clean raw annotations into one row per label and URI. None of these steps shuffle.

Raw rows require `source_name`, `property_value` and `semantic_tag`. The other standard layout
columns and `object_label` are optional, and any extra columns are passed through.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.functions.dates import parse_day
from termloom.functions.text import decode_entities, has_text, split_tags, trim
from termloom.settings import STANDARD_CELLS, Layout, Source

# Raw column name -> column name in the mapping format.
MAPPING_NAMES = {
    "property_value": "subject_label",
    "property_type": "subject_category",
    "annotator": "author_label",
    "annotation_date": "mapping_date",
}


def _existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [name for name in names if name in df.columns]


def project_layout(
    raw: DataFrame, layout: Layout, keep: Sequence[str] = ("source_name",)
) -> DataFrame:
    """Select and rename columns according to `layout`, skipping missing optional columns."""
    if not layout.is_valid:
        raise ValueError("a column map needs one column each for the label and the tag")
    if missing := sorted(set(layout.required) - set(raw.columns)):
        raise ValueError(f"missing columns: {missing}")
    # Select by position, since Spark resolves names case-insensitively and parses dots in them.
    positional_df = raw.toDF(*[f"c{position}" for position in range(len(raw.columns))])
    column_map = {**{name: name for name in keep}, **layout.columns}
    return positional_df.select(
        [
            F.col(f"c{raw.columns.index(name)}").alias(alias)
            for alias, name in column_map.items()
            if name in raw.columns
        ]
    )


def is_complete() -> Column:
    """Return a predicate that is true for raw rows with both a label and a tag."""
    return has_text("property_value") & has_text("semantic_tag")


def drop_incomplete_rows(raw: DataFrame) -> DataFrame:
    """Drop rows that are missing a label or a tag."""
    return raw.where(is_complete())


def trim_cells(raw: DataFrame) -> DataFrame:
    """Trim Unicode whitespace from the annotation columns and replace nulls with empty strings."""
    columns = _existing_columns(raw, [*STANDARD_CELLS, "object_label"])
    return raw.withColumns({name: trim(name) for name in columns})


def decode_labels(raw: DataFrame) -> DataFrame:
    """Decode HTML entities in the label and the term label."""
    label_columns = _existing_columns(raw, ["property_value", "object_label"])
    return raw.withColumns(
        {name: decode_entities(F.col(name)) for name in label_columns}
    )


def parse_curation_date(text: Column, sources: Sequence[Source]) -> Column:
    """Parse `text` using the date format of the row's source, or return null."""
    names_by_format = defaultdict(list)
    for source in sources:
        if source.date_format:
            names_by_format[source.date_format].append(source.name)
    parsed_date = F.lit(None).cast("date")
    for date_format, names in names_by_format.items():
        uses_format = F.col("source_name").isin(names)
        parsed_date = F.when(
            uses_format, parse_day(text, date_format, only=uses_format)
        ).otherwise(parsed_date)
    return parsed_date


def convert_dates(raw: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Normalize dates that match their source's format to YYYY-MM-DD; leave others unchanged."""
    if "annotation_date" not in raw.columns:
        return raw
    text = F.col("annotation_date")
    converted = parse_curation_date(text, sources).cast("string")
    return raw.withColumn("annotation_date", F.coalesce(converted, text))


def explode_tags(raw: DataFrame, keep: Column | None = None) -> DataFrame:
    """Explode `semantic_tag` into one `uri` row per non-empty element, preserving duplicates.

    Empty elements are also retained for rows that satisfy `keep`.
    """
    exploded = raw.withColumn("uri", F.explode(split_tags("semantic_tag"))).drop(
        "semantic_tag"
    )
    should_keep = has_text("uri") if keep is None else has_text("uri") | keep
    return exploded.where(should_keep).withColumn("uri", trim("uri"))


def explode_tags_outer(raw: DataFrame) -> DataFrame:
    """Like `explode_tags`, but keep every row: `uri` is null for empty elements and missing tags.

    `opens_row` flags one output row per input row, so that both can be counted in one pass.
    """
    exploded = raw.select(
        "*", F.posexplode_outer(split_tags("semantic_tag")).alias("piece_no", "uri")
    )
    return exploded.withColumns(
        {
            "uri": F.when(has_text("uri"), trim("uri")),
            "opens_row": F.coalesce("piece_no", F.lit(0)) == 0,
        }
    ).drop("semantic_tag", "piece_no")


def parse(
    raw: DataFrame, sources: Sequence[Source] = (), keep: Column | None = None
) -> DataFrame:
    """Apply all cleaning steps and rename the columns to match the mapping format.

    Labels are decoded after trimming and the completeness check, so a label that decodes to
    whitespace or an empty string is kept as is. `keep` is passed to `explode_tags`.
    """
    return (
        raw.transform(drop_incomplete_rows)
        .transform(explode_tags, keep)
        .transform(trim_cells)
        .transform(decode_labels)
        .transform(convert_dates, sources)
        .withColumnsRenamed(MAPPING_NAMES)
    )
