"""Remove boilerplate lines based on their frequency per host, using only built-in functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.documents import save, unwrap_rows, temp_workspace
from termloom.operators.joins import LookupTable

_WHITE_SPACE = " \t\v\f\r"


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.02,
    min_pages: int = 5,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_ratio` of their host's pages.

    A line must also appear on at least `min_pages` pages, or small hosts would lose all their
    text. Lines are split on line feeds and trimmed for comparison. Blank lines and lines exactly
    at the ratio are kept.

    Every row counts as a page, including duplicates, and is returned with `n_lines` and
    `n_removed_lines`. Null text stays null and has no lines. Pages with a null host are left
    unchanged. Long texts are not truncated, empty input returns no rows, and other columns are
    preserved unless they share a name with an output column.
    """
    host = (F.col(host) if isinstance(host, str) else host).alias("host")
    df = docs.select(host, F.struct("*").alias("row"))
    df = LookupTable(_find_boilerplate_hashes(docs, host, max_ratio, min_pages)).join(
        df, ["host"], "left"
    )
    exponents = F.sequence(F.floor(F.log2(F.array_size("boilerplate"))), F.lit(0))
    df = df.withColumns(
        {
            "lines": _split_lines("row.text"),
            "steps": F.transform(
                exponents, lambda exponent: F.pow(2, exponent).cast("int")
            ),
        }
    ).withColumn("staying", F.filter("lines", lambda line: ~_is_boilerplate(line)))
    n_lines, n_retained = (
        F.coalesce(F.array_size(name), F.lit(0)).cast("long")
        for name in ("lines", "staying")
    )
    text = F.array_join("staying", "\n")
    return unwrap_rows(
        df, {"text": text, "n_lines": n_lines, "n_removed_lines": n_lines - n_retained}
    )


def _find_boilerplate_hashes(
    docs: DataFrame, host: Column, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each host's sorted boilerplate line hashes in the `boilerplate` column.

    Regardless of page count, a host has at most its lines per page divided by `max_ratio` hashes.
    """
    pages = docs.select(host, "text").where("host IS NOT NULL")
    hashes = F.array_distinct(F.transform(_split_lines("text"), _line_hash))
    frequent_lines = (
        pages.select("host", F.explode(hashes).alias("line"))
        .where("line IS NOT NULL")
        .groupBy("host", "line")
        .agg(F.count("*").alias("line_pages"))
        .where(F.col("line_pages") >= min_pages)
    )
    with temp_workspace(docs.sparkSession) as work_dir:
        page_counts = LookupTable(
            save(pages.groupBy("host").agg(F.count("*").alias("host_pages")), work_dir)
        )
        return save(
            page_counts.join(save(frequent_lines, work_dir), ["host"])
            .where(F.col("line_pages") / F.col("host_pages") > max_ratio)
            .groupBy("host")
            .agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))
        )


def _is_boilerplate(line: Column) -> Column:
    """Binary search `boilerplate` for the line's hash, using the powers of two in `steps`."""

    def advance(state: Column, step: Column) -> Column:
        should_advance = F.get("boilerplate", state["at"] + step) <= state["hash"]
        return state.withField(
            "at", state["at"] + F.when(should_advance, step).otherwise(0)
        )

    def is_found(state: Column) -> Column:
        return F.get("boilerplate", state["at"]) == state["hash"]

    initial_state = F.struct(F.lit(0).alias("at"), _line_hash(line).alias("hash"))
    return F.aggregate("steps", initial_state, advance, is_found).eqNullSafe(True)


def _split_lines(text: str) -> Column:
    return F.split(text, "\n")


def _line_hash(line: Column) -> Column:
    stripped = F.btrim(line, F.lit(_WHITE_SPACE))
    return F.when(stripped != "", F.xxhash64(stripped))
