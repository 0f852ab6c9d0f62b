"""Isolate the inputs that caused a batch operation to fail, and diagnose their errors."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Errors raised for a corrupt file, an invalid name or a rejected storage request.
HANDLED_ERRORS = (OSError, ValueError, Py4JJavaError, PySparkException)

# Matches a checksum failure, or an exception that a decompressor raised rather than propagated.
_CORRUPTION_PATTERN = re.compile(
    r"^Caused by: (\S*\.ChecksumException|.*\n\s*at org\.apache\.hadoop\.io\.compress\.)",
    re.MULTILINE,
)


def isolate_failures[T](
    process_batch: Callable[[Sequence[T]], object], items: Sequence[T]
) -> list[tuple[T, Exception]]:
    """Run `process_batch` on `items`, bisecting on failure; return the failed items and errors."""
    try:
        if items:
            process_batch(items)
        return []
    except HANDLED_ERRORS as error:
        if len(items) == 1:
            return [(items[0], error)]
    mid = len(items) // 2
    return isolate_failures(process_batch, items[:mid]) + isolate_failures(
        process_batch, items[mid:]
    )


def is_corruption_error(error: Exception) -> bool:
    """Return whether a read failed because the file is corrupt, so retrying cannot help."""
    return bool(_CORRUPTION_PATTERN.search(str(error)))


def format_error_chain(error: Exception) -> str:
    """Format the messages of an error and its causes as one line, omitting stack traces."""
    lines = str(error).splitlines()
    causes = [line for line in lines[2:] if line.startswith("Caused by")]
    return " ".join(dict.fromkeys([*lines[:2], *causes]))
