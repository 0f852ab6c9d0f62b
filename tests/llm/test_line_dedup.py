import re
from collections import Counter

from pyspark.sql import functions as F

from termloom.llm import line_dedup
from termloom.llm.line_dedup import remove_boilerplate, url_host
from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import generate_edge_case_rows, table


def strip_whitespace(line):
    return line.strip(" \t\v\f\r")


def test_removes_per_host_boilerplate_from_edge_case_rows(docs, either_scale):
    pages_per_host = Counter(row[3] for row in generate_edge_case_rows())
    pages_per_line = Counter(
        (row[3], line)
        for row in generate_edge_case_rows()
        for line in set(map(strip_whitespace, (row[1] or "").split("\n")))
    )
    boilerplate = {
        (host, line)
        for (host, line), n in pages_per_line.items()
        if host and line and n >= 3 and n / pages_per_host[host] > 0.1
    }
    expected = []
    for doc_id, text, _, host in generate_edge_case_rows():
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line for line in lines if (host, strip_whitespace(line)) not in boilerplate
        ]
        text = text and "\n".join(retained_lines)
        expected.append(
            (doc_id, text, len(lines), len(lines) - len(retained_lines), "mine")
        )
    cleaned_df = remove_boilerplate(docs, max_ratio=0.1, min_pages=3)
    assert boilerplate
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed_lines", "host"),
        expected,
    )


def test_line_frequency_is_computed_per_host(spark):
    urls = (
        ["http://A.example/"] * 4 + ["https://b.example:80/x?y"] * 6 + ["not a url"] * 3
    )
    ids_with_menu = {0, 1, 2, 4, 5, 6, 10, 11, 12}
    texts = [
        f"Menu\npage {n}" if n in ids_with_menu else f"page {n}"
        for n in range(len(urls))
    ]
    pages_df = table(spark, zip(range(len(urls)), texts, urls)).withColumn(
        "url", F.col("lang")
    )
    cleaned_df = remove_boilerplate(
        pages_df, url_host("url"), max_ratio=0.5, min_pages=2
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        enumerate(["page 0", "page 1", "page 2", *texts[3:]]),
    )


def test_physical_plans_contain_no_python_udfs(docs, monkeypatch):
    original_save, plans = line_dedup.save, []

    def save_spy(df, *args):
        plans.append(get_physical_plan(df))
        return original_save(df, *args)

    monkeypatch.setattr(line_dedup, "save", save_spy)
    plans.append(get_physical_plan(remove_boilerplate(docs)))
    assert len(plans) > 1 and not re.search("Python|Pandas|Arrow", "".join(plans))


def test_handles_empty_input(no_docs):
    assert not collect_rows(remove_boilerplate(no_docs))
