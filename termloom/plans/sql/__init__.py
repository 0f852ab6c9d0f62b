"""DuckDB reference queries that reimplement jobs over the same tables, for cross-checks in tests.

`NAME.sql` returns the expected rows for the job of that name. A `{{part}}` placeholder expands
to the subquery in `parts/part.sql`, or to one of the generated constants below.
"""

from __future__ import annotations

import html
import html.entities
import re
from importlib.resources import files

from termloom.functions.text import WHITE_SPACE


def _to_sql_string(value: str) -> str:
    return " || ".join(f"chr({ord(character)})" for character in value)


def _pairs(pairs: dict[str, str]) -> str:
    return "VALUES " + ", ".join(
        f"('{key}', {_to_sql_string(value)})" for key, value in pairs.items()
    )


_SQL_GENERATORS = {
    "white_space": lambda: _to_sql_string(WHITE_SPACE),
    "named_entities": lambda: _pairs(html.entities.html5),
    "remapped_numbers": lambda: _pairs(
        {str(n): html.unescape(f"&#{n};") for n in range(128, 160)}
    ),
}


def statement(name: str) -> str:
    """Return a job's fully expanded SQL, which expects views named after the input tables."""

    def expand_placeholder(match: re.Match) -> str:
        generate_sql = _SQL_GENERATORS.get(match[1])
        return f"({generate_sql() if generate_sql else statement(f'parts/{match[1]}')})"

    return re.sub(
        r"\{\{(\w+)\}\}",
        expand_placeholder,
        files(__name__).joinpath(f"{name}.sql").read_text("utf-8"),
    )
