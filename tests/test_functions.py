"""Tests for column functions against the standard library and known expected values."""

import html
from datetime import UTC, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from termloom.functions import curies, dates, quoting, shards, text
from termloom.runtime import local_table
from tests.brute_force.data import WHITE_SPACE, Record, bucket, parse_date
from tests.helpers import collect_rows, settings


def evaluate_column_function(spark, function, values, data_type="string"):
    df = local_table(spark, zip(values), f"value {data_type}")
    return [result for (result,) in collect_rows(df.select(function(F.col("value"))))]


def assert_function_results(spark, function, cases, data_type="string"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_trim_removes_exactly_unicode_whitespace(spark):
    non_whitespace = "\x1c\N{ZERO WIDTH SPACE}\N{BYTE ORDER MARK}"
    cases = {f"{c}a{c}b{c}": f"a{c}b" for c in WHITE_SPACE} | {
        f"{c}a": f"{c}a" for c in non_whitespace
    }
    assert_function_results(spark, text.trim, cases | {WHITE_SPACE: "", None: ""})
    assert_function_results(
        spark, text.has_text, {WHITE_SPACE: False, "": False, None: False, " a": True}
    )


def test_html_entities_are_decoded_once(spark):
    values = [
        "a &amp; b",
        "&amp;lt;",
        "R&D",
        "&copy 2020",
        "&notit;",
        "&#150;",
        "&#0;",
        "&#1;",
    ]
    values += [
        "&#x1D6FD;",
        "&#000000000065;",
        "&#123456789;",
        "&#xD800;",
        "&",
        "plain",
        "&amp;",
    ]
    assert_function_results(
        spark, text.decode_entities, {value: html.unescape(value) for value in values}
    )
    assert_function_results(
        spark,
        text.decode_entities,
        {f"&#{'9' * 5000};": "\N{REPLACEMENT CHARACTER}", None: None},
    )


def test_normalizes_unicode_case_and_punctuation(spark):
    accented = "Cafe\N{COMBINING ACUTE ACCENT} -- Ｎo_2!"
    assert_function_results(
        spark, text.normal_form, {accented: "café no 2", "𝛽-Cell": "β cell", "--": ""}
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "date_format", ["%Y-%m-%d %H:%M:%S", "%d/%m/%y %H:%M", "%d/%m/%Y %H:%M"]
)
def test_numeric_date_formats_match_strptime(spark, date_format, ansi):
    days = ["0", "1", "01", "001", "29", "30", "31", "32"]
    months = ["0", "2", "02", "4", "12", "13"]
    years = [
        "0",
        "00",
        "68",
        "69",
        "99",
        "0000",
        "0001",
        "1582",
        "1900",
        "2024",
        "20240",
    ]
    times = [
        "",
        " 0:0",
        "\t 23:59",
        " 24:00",
        " 1:60",
        " 1:2:3",
        " 01:02:60",
        " 1:2:3.0",
        " 1:2\n",
    ]
    values = [
        value
        for day, month, year, time in product(days, months, years, times)
        for value in (f"{day}/{month}/{year}{time}", f"{year}-{month}-{day}{time}")
    ]
    expected = {value: parse_date(value, date_format) for value in values}
    assert any(expected.values())
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_function_results(
            spark, lambda value: dates.parse_day(value, date_format), expected
        )


@pytest.mark.parametrize(
    "date_format", ["%d %b %Y", "%Y%m%d", "%d.%m.%Y (100%%)", "%Y"]
)
def test_other_date_formats_match_strptime(spark, date_format):
    values = [
        "1 May 2020",
        "2020111",
        "20201301",
        "1.2.2003 (100%)",
        "1x2x2003 (100%)",
        "2020",
        "",
    ]
    expected = {value: parse_date(value, date_format) for value in values}
    assert_function_results(
        spark, lambda value: dates.parse_day(value, date_format), expected
    )


def test_validates_iso_dates(spark):
    invalid_dates = [
        "2023-02-29",
        "2024-2-29",
        "0000-01-01",
        "2024-02-29\n",
        "2024",
        "",
        None,
    ]
    assert_function_results(
        spark,
        dates.is_iso_day,
        {"2024-02-29": True} | dict.fromkeys(invalid_dates, False),
    )


def test_utc_quarter_ignores_session_time_zone(spark):
    cases = {
        datetime(2023, 3, 31, 23, 59, 59, 999999, UTC): "2023-Q1",
        datetime(2023, 4, 1, tzinfo=UTC): "2023-Q2",
        datetime(1969, 12, 31, 23, tzinfo=UTC): "1969-Q4",
    }
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_function_results(spark, dates.utc_quarter, cases, "timestamp")


def test_curies_split_on_first_colon(spark):
    assert_function_results(
        spark, curies.extract_prefix, {"A:b:c": "A", "A": "A", ":b": ""}
    )
    assert_function_results(
        spark, curies.extract_local_id, {"A:b:c": "b:c", "A": None, "A:": ""}
    )
    assert_function_results(
        spark,
        curies.is_well_formed,
        {"A::": True, "A:\n": True, "A:": False, "::b": False},
    )


@pytest.mark.parametrize("count", [7, 16, 2**31 - 1])
def test_shard_index_uses_little_endian_digest(spark, count):
    def get_shard_index(label):
        return shards.shard_index(shards.shard_hash(label, F.lit("EX:1")), F.lit(count))

    rows = [
        Record(subject_label=label, object_id="EX:1")
        for label in ["", "café", *map(str, range(500))]
    ]
    assert_function_results(
        spark, get_shard_index, {row.subject_label: bucket(row, count) for row in rows}
    )


def test_shard_numbers_are_zero_padded_without_truncation(spark):
    cases = {None: "s.sssom.tsv", 0: "s/s-01.sssom.tsv", 100: "s/s-101.sssom.tsv"}
    assert_function_results(
        spark, lambda index: shards.set_path(F.lit("s"), index), cases, "int"
    )


def test_header_values_are_quoted_only_when_needed(spark):
    plain = ["http://x.example/a#b", "123", 'say "hi"', "yes please", "a:b"]
    needs_quoting = [
        "a: b",
        "a #b",
        "urn:x:",
        "#top",
        "Yes",
        "NULL",
        "[draft]",
        ",",
        "",
    ]
    cases = {value: value for value in plain} | {
        value: f'"{value}"' for value in needs_quoting
    }
    cases['"a\\b"'] = r'"\"a\\b\""'
    assert_function_results(spark, quoting.quote_header_value, cases)
    assert_function_results(
        spark,
        quoting.unquote_header_value,
        {serialized: value for value, serialized in cases.items()},
    )


def test_cell_quoting_round_trips(spark):
    def round_trip(cells):
        record = F.array_join(F.transform(cells, quoting.quote_cell), "\t")
        return F.transform(quoting.split_record(record), quoting.unquote_cell)

    cells = ["", "a", '"', '""', "\t", '"\t"', "a\r\nb", " #", "\\"]
    records = [*map(list, product(cells, repeat=3)), ['x"' * 20_000]]
    assert (
        evaluate_column_function(spark, round_trip, records, "array<string>") == records
    )
