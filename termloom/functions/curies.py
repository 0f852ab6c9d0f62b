"""Parse and validate CURIEs, the compact `prefix:local_id` form of a term's URI."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.standard import BUILTIN_PREFIXES


def extract_prefix(curie: Column | str) -> Column:
    """Return the text before the first colon, or the whole string if there is no colon."""
    return F.substring_index(curie, ":", 1)


def extract_local_id(curie: Column | str) -> Column:
    """Return the text after the first colon, or null if there is no colon."""
    return F.get(F.split(curie, ":", 2), 1)


def is_well_formed(curie: Column | str) -> Column:
    """Return whether the CURIE has a non-empty prefix and local ID."""
    return F.rlike(curie, F.lit(r"(?s)\A[^:]+:."))


def is_builtin(prefix: Column | str) -> Column:
    """Return whether `prefix` is predefined by the mapping format (case-insensitive)."""
    return F.lower(prefix).isin(*BUILTIN_PREFIXES)
