"""Quote and unquote the TSV cells and YAML header values of a mapping file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that do not round-trip as plain YAML scalars: a leading indicator character,
# a key or comment separator, a trailing colon, a boolean or null literal, or an empty string.
_YAML_NEEDS_QUOTING_PATTERN = "|".join(
    [
        r"""\A[{\["'#&*!|>%@`,]""",
        ": ",
        " #",
        r":\z",
        r"\A(?i:true|false|null|yes|no|on|off)?\z",
    ]
)

# Matches one cell and its trailing tab: either quoted, with inner quotes doubled, or unquoted.
_CELL_PATTERN = r'("(?:[^"]++|"")*+"|[^\t]*+)\t'


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))


def _wrap_in_quotes(text: Column) -> Column:
    return F.concat(F.lit('"'), text, F.lit('"'))


def _extract_quoted_text(text: Column) -> Column:
    """Return the text inside the enclosing double quotes, or null if it is not quoted."""
    return F.when(text.like('"%"'), F.substring(text, 2, F.length(text) - 2))


def quote_header_value(value: Column) -> Column:
    """Double-quote and escape a value, but only if YAML would misparse it otherwise."""
    escaped = F.regexp_replace(value, r'["\\]', r"\\$0")
    return F.when(
        value.rlike(_YAML_NEEDS_QUOTING_PATTERN), _wrap_in_quotes(escaped)
    ).otherwise(value)


def unquote_header_value(value: Column) -> Column:
    """Unquote and unescape a header value. Inverse of `quote_header_value`."""
    return F.coalesce(
        F.regexp_replace(_extract_quoted_text(value), r'\\(["\\])', "$1"), value
    )


def quote_cell(cell: Column) -> Column:
    """Quote a cell that is empty or contains a tab, line break or quote. Nulls are preserved."""
    needs_quotes = (cell == "") | cell.rlike(r'[\t\r\n"]')
    return F.when(needs_quotes, _wrap_in_quotes(_replace(cell, '"', '""'))).otherwise(
        cell
    )


def unquote_cell(cell: Column) -> Column:
    """Unquote and unescape a cell. Inverse of `quote_cell`."""
    return F.coalesce(_replace(_extract_quoted_text(cell), '""', '"'), cell)


def split_record(record: Column) -> Column:
    """Split a tab-separated record into cells without unquoting them."""
    quote_aware_split = F.regexp_extract_all(
        F.concat(record, F.lit("\t")), F.lit(_CELL_PATTERN), 1
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, "\t")
    )
