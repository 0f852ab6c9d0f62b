"""Trim, decode and tokenize labels.

The Python UDFs are closures that call only standard library functions, so executors do not need
this package installed. Only values that need a UDF are sent to a Python worker.
"""

import html
import unicodedata
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# The 25 code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace the empty string with null, so that aggregates skip it."""
    return F.nullif(text, F.lit(""))


def _starts_with_printable_ascii(text: Column) -> Column:
    """Check for a printable ASCII start, a fast path that lets most values skip trimming."""
    return text.between("!", "~")


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Null becomes the empty string."""
    text = F.col(text) if isinstance(text, str) else text
    last_byte = F.substring(text.cast("binary"), -1, 1).cast("string")
    trimmed = null_to_empty(F.btrim(text, F.lit(WHITE_SPACE)))
    return F.when(
        _starts_with_printable_ascii(text) & _starts_with_printable_ascii(last_byte),
        text,
    ).otherwise(trimmed)


def has_text(text: Column | str) -> Column:
    """Return whether `text` is non-empty after trimming. The result is never null."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & (
        _starts_with_printable_ascii(text) | (F.ltrim(text, F.lit(WHITE_SPACE)) != "")
    )


def normalize_label(text: Column | str) -> Column:
    """Trim and lower-case a label for comparison across sources."""
    return F.lower(trim(text))


def split_tags(tag: Column | str) -> Column:
    """Split a `|`-separated list of URIs without trimming the elements."""
    return F.split(tag, r"\|")


def tokens(text: Column | str) -> Column:
    """Tokenize `text` into maximal runs of Unicode letters and numbers, in order."""
    return F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0)


def map_distinct(text: Column | str, func: Callable[[str], str | None]) -> Column:
    """Apply a Python function once per distinct non-null value of each Arrow batch."""

    def map_batch(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        results = [func(value) for value in encoded.dictionary.to_pylist()]
        return pa.array(results, pa.string()).take(encoded.indices)

    return F.arrow_udf(map_batch, "string")(text)


def decode_entities(text: Column) -> Column:
    """Decode the HTML5 entities in `text` once. The result is not trimmed."""
    # Truncate numeric entities, as Python rejects integers with thousands of digits. Eight
    # significant digits are already outside the Unicode range, so the result is unchanged.
    sanitized = F.regexp_replace(text, "&#0*([0-9]{1,8})[0-9]*", "&#$1")
    return F.coalesce(
        map_distinct(F.when(has_ampersand(text), sanitized), html.unescape), text
    )


def has_ampersand(text: Column) -> Column:
    """Return whether `text` contains `&`, meaning `decode_entities` might change it."""
    return text.contains("&")


def normal_form(text: Column) -> Column:
    """Normalize the Unicode form (NFKC), case, punctuation and spacing of `text`."""
    non_ascii_text = F.when(F.octet_length(text) > F.length(text), text)
    nfkc_text = map_distinct(
        non_ascii_text, lambda value: unicodedata.normalize("NFKC", value)
    )
    return F.array_join(tokens(F.lower(F.coalesce(nfkc_text, text))), " ")
