"""Tests for parsers and text functions. The malformed values are synthetic."""

import csv
import io
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array_remove, arrays_zip, col, transform

from tallyshed.functions import parse, text
from tests.samples import make_df

CASES = {
    parse.integer: {
        "12": 12,
        " -7\t": -7,
        "+007": 7,
        "\N{NO-BREAK SPACE}5": 5,
        "9223372036854775807": 2**63 - 1,
        **dict.fromkeys(
            ["9223372036854775808", "12.5", "5.0", "1e3", "1_000", "1 0", "١٢", ""]
        ),
    },
    parse.real: {
        "12": 12.0,
        " -1.5e-3\r\n": -0.0015,
        ".5": 0.5,
        "5.": 5.0,
        "1e999": float("inf"),
        **dict.fromkeys(
            ["12,5", "1d", "1f", "0x1p3", "NaN", "inf", ".", "1e", " ", ""]
        ),
    },
    parse.whole_number: {
        "5": 5,
        "5.0 ": 5,
        "-2e2": -200,
        "9007199254740993.0": 2**53 + 1,
        **dict.fromkeys(["1.5", "1e-30", "1e30", "9007199254740993.5", "ten", ""]),
    },
    parse.us_date: {
        "2/3/2012": date(2012, 2, 3),
        "02/29/2024": date(2024, 2, 29),
        "1/1/0001": date(1, 1, 1),
        **dict.fromkeys(
            ["2/30/2022", "13/1/2022", "2022-06-15", "1/5/21", "1/5/2021\n", ""]
        ),
    },
    parse.true_in_any_case: {
        "true": True,
        "TRUE": True,
        "yes": False,
        "1": False,
        None: False,
    },
    parse.exactly_true: {"True": True, "true": False, "1": False, None: False},
    parse.switch: {
        "tRUE": True,
        "False": False,
        "-2": True,
        "0.0": False,
        "yes": None,
        "": None,
    },
    text.empty_to_null: {"": None, "0": "0", " ": " "},
    text.strip: {" \ta b\r\n": "a b", "\N{IDEOGRAPHIC SPACE}я": "я", " ": ""},
    text.fold: {"  CAFE\N{COMBINING ACUTE ACCENT}   Ёж ": "café ёж", "a\tb": "a\tb"},
    text.block_keys: {"a::1\r\nnote\n b::2\n::3\nc:d::": ["a", " b", "", "c:d"]},
    text.block_values: {
        "a:: 1\t\r\nb::x::y\nc:::z\nd::\ne::1:2": ["1", "x", ":z", "", "1:2"]
    },
}


def evaluate(spark, function, texts):
    df = make_df(spark, "text string", [(value,) for value in texts])
    return [row[0] for row in df.select(function(col("text"))).collect()]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_function_returns_expected_values(spark, setting, function, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    cases = {None: None} | CASES[function]
    assert dict(zip(cases, evaluate(spark, function, cases))) == cases


def test_split_fields_splits_from_left_and_preserves_whitespace(spark):
    lines = [" a  b   c    d\t", "a.|b"]
    assert evaluate(spark, lambda line: text.split_fields(line, "  "), lines) == [
        ["a", "b", " c", "", "d"],
        ["a.|b"],
    ]
    assert evaluate(spark, lambda line: text.split_fields(line, ".|"), lines[1:]) == [
        ["a", "b"]
    ]


@pytest.mark.parametrize("delimiter", [",", ";", "|", "\t"])
@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(st.text('aя ,;|\t"\n\r', max_size=25), min_size=60, max_size=60))
def test_csv_parsing_matches_csv_module(spark, delimiter, texts):
    def parse_csv(content):
        records = array_remove(text.split_csv_records(content, delimiter), "")
        return transform(
            records, lambda record: text.split_csv_fields(record, delimiter)
        )

    for content, rows in zip(texts, evaluate(spark, parse_csv, texts)):
        reader = csv.reader(io.StringIO(content, newline=""), delimiter=delimiter)
        assert rows == [row for row in reader if row], repr(content)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    blocks=st.lists(
        st.text("aя:: \t\r\n\N{EM SPACE}", max_size=30), min_size=60, max_size=60
    )
)
def test_key_value_block_parsing_matches_str_split(spark, blocks):
    def parse_pairs(block):
        return arrays_zip(text.block_keys(block), text.block_values(block))

    blocks = [f"key::{block}" for block in blocks]
    for block, actual in zip(blocks, evaluate(spark, parse_pairs, blocks)):
        lines = [line.split("::") for line in block.split("\n") if "::" in line]
        assert actual == [(key, value.strip()) for key, value, *_ in lines], repr(block)


def test_very_long_values_do_not_overflow_the_regex_stack(spark):
    value = 'a:"' * 100_000
    quoted = '"' + value.replace('"', '""') + '"'

    def parse_first_record(content):
        return text.split_csv_fields(text.split_csv_records(content)[0])

    assert evaluate(spark, parse_first_record, [f"{quoted},b\n"]) == [[value, "b"]]
    assert evaluate(spark, text.block_values, [f"key::{value}"]) == [[value]]
