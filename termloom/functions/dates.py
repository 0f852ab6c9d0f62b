"""Parse dates in `strptime` formats, independent of session time zone and ANSI mode."""

from __future__ import annotations

import re
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.functions.text import map_distinct

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Regex for each numeric directive. Spark's datetime patterns differ from `strptime` in how they
# handle centuries, field widths and whitespace.
_DIRECTIVE_PATTERNS = {
    "%Y": "(?<year>(?!0000)[0-9]{4})",
    "%y": "(?<year>[0-9]{2})",
    "%m": "(?<month>1[0-2]|0?[1-9])",
    "%d": "(?<day>3[01]|[12][0-9]|0?[1-9])",
    "%H": "(?:2[0-3]|[01]?[0-9])",
    "%M": "[0-5]?[0-9]",
    "%S": "[0-5]?[0-9]",
    "%%": "%",
}


def _date_format_to_regex(date_format: str) -> str | None:
    """Convert a numeric format with exactly one year, month and day to a Java regex.

    Returns None for any other format. The regex also matches text that does not fit the format,
    but leaves the capture groups empty, so that text parses to null.
    """
    pattern = ""
    for token in re.findall(r"%.?|\s+|[^%\s]+", date_format):
        if token in _DIRECTIVE_PATTERNS:
            pattern += _DIRECTIVE_PATTERNS[token]
        elif token.startswith("%"):
            return None
        else:
            pattern += r"\p{IsWhite_Space}+" if token.isspace() else re.escape(token)
    has_full_date = all(
        pattern.count(f"(?<{name}>") == 1 for name in ("year", "month", "day")
    )
    return rf"(?s)\A(?:{pattern}\z|.*)" if has_full_date else None


def _parse_in_python(text: Column, date_format: str) -> Column:
    def to_iso_date(value: str) -> str | None:
        try:
            return datetime.strptime(value, date_format).date().isoformat()
        except (ValueError, re.error):
            return None

    return map_distinct(text, to_iso_date).cast("date")


def parse_day(text: Column, date_format: str, only: Column | None = None) -> Column:
    """Parse `text` as a date in `date_format`, returning null unless the whole string matches.

    Two-digit years from 69 to 99 are in the 1900s. Numeric formats are parsed in the JVM. Formats
    with other directives, such as month names, fall back to a Python UDF. The optional `only`
    condition limits which rows that fallback parses.
    """
    pattern = _date_format_to_regex(date_format)
    if pattern is None:
        return _parse_in_python(
            text if only is None else F.when(only, text), date_format
        )
    if _DIRECTIVE_PATTERNS["%y"] in pattern:
        date_in_2000s = F.regexp_replace(text, pattern, "20${year}-${month}-${day}")
        date_string = F.regexp_replace(date_in_2000s, "^20(?=69|[789])", "19")
    else:
        date_string = F.regexp_replace(text, pattern, "${year}-${month}-${day}")
    return date_string.try_cast("date")


def is_iso_day(text: Column) -> Column:
    """Return whether `text` is a valid date in YYYY-MM-DD format."""
    is_iso_format = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    return F.when(is_iso_format, text.try_cast("date")).isNotNull()


def periods_since_epoch(instant: Column | str, period_micros: int) -> Column:
    """Return the number of periods from the Unix epoch to `instant`, rounded down."""
    epoch_micros = F.unix_micros(instant)
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)),
        F.lit(period_micros),
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        periods_since_epoch(instant, MICROS_PER_DAY).cast("int")
    )


def utc_quarter(instant: Column | str) -> Column:
    """Return the UTC calendar quarter of a timestamp, such as `2023-Q1`."""
    date = utc_day(instant)
    return F.concat(
        F.lpad(F.year(date).cast("string"), 4, "0"), F.lit("-Q"), F.quarter(date)
    )
