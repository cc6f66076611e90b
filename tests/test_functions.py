"""Tests that compare column functions with Python and NumPy reference results."""

import json
import sys
from decimal import Decimal
from itertools import product
from urllib.parse import quote_plus

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lobbyledger import INDIA_CORRIDOR, Study
from lobbyledger.functions import numbers, quarters, signals, text
from lobbyledger.functions.json import decode_object
from lobbyledger.functions.keywords import contains_any_keyword

few_examples_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_cases(spark, function, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def test_parse_amount_rounds_to_cents_or_returns_null(spark):
    valid = {
        " -5.50 ": "-5.5",
        "1.2e5": "120000",
        "+.5": "0.5",
        "0.005": "0.01",
        "-1.005": "-1.01",
    }
    invalid = [
        None,
        "",
        "n/a",
        "$40,000",
        "NaN",
        "1e16",
        "1e-999999999",
        "5\n",
        "٥",
        "0x10",
        "1d",
    ]
    cases = {raw: Decimal(amount) for raw, amount in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_cases(spark, numbers.parse_amount, cases)


def test_parse_year_accepts_only_whole_numbers_in_int_range(spark):
    valid = dict.fromkeys(["2021", "2021.0", " 2021 ", "2.021e3", "+02021"], 2021)
    invalid = dict.fromkeys(
        [None, "", "FY2021", "2021.001", "3000000000", "1e15", "2021\n"]
    )
    assert_cases(spark, numbers.parse_year, valid | invalid | {"-7": -7})


@pytest.mark.parametrize("digits", [1, 2])
def test_millions_rounding_matches_numpy(spark, digits):
    amounts = np.arange(-2000, 20_000) * 5000.0
    rounded = evaluate(
        spark, lambda usd: numbers.millions(usd, digits), amounts.tolist(), "double"
    )
    assert list(map(repr, rounded)) == list(
        map(repr, ((amounts / 1e6).round(digits) + 0).tolist())
    )


def test_signal_classification_uses_rounded_growth(spark):
    cases = {
        (100.0, 130.1): "HIGH URGENCY",
        (100.0, 130.04): "ELEVATED",
        (100.0, 110.1): "ELEVATED",
        (100.0, 110.0): "STABLE/DECLINING",
        (0.0, 1.0): "HIGH URGENCY",
        (0.0, 0.0): "STABLE/DECLINING",
        (None, 5.0): "STABLE/DECLINING",
        (-100.0, -200.0): "HIGH URGENCY",
    }
    data_type = "struct<pre: double, post: double>"
    assert_cases(
        spark, lambda v: signals.classify_signal(v.pre, v.post), cases, data_type
    )


def test_keywords_match_substrings(spark):
    matches = dict.fromkeys(["INDIA", "Indiana", "squadron", "lethal aid"], True)
    non_matches = dict.fromkeys(["halt", "lethal", "", None], False)
    assert_cases(
        spark,
        lambda v: contains_any_keyword(v, INDIA_CORRIDOR.keywords),
        matches | non_matches,
    )
    assert_cases(
        spark,
        lambda v: contains_any_keyword(v, ["", "A.C"]),
        {"abc": False, "a.c": True},
    )


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    spaces = {
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if chr(code_point).isspace()
    }
    assert set(text.WHITE_SPACE) == spaces - separators


@few_examples_settings
@given(st.lists(st.text() | st.text("*~ +%7E&é\t\xa0"), min_size=40, max_size=60))
def test_form_encode_and_strip_match_python(spark, names):
    actual = evaluate(
        spark, lambda v: F.array(text.form_encode(v), text.strip(v)), names
    )
    assert actual == [
        [quote_plus(name), name.strip(text.WHITE_SPACE)] for name in names
    ]


def test_only_well_formed_json_objects_are_decoded(spark):
    # A synthetic page, deliberately truncated and corrupted at every offset.
    valid_body = '{"count":2,"next":"a\\"b","results":[{"income":1.5,"x":[{},[]]},{"income":null}]}'
    offsets = range(len(valid_body) + 1)
    bodies = [valid_body[:i] for i in offsets] + [
        valid_body[:i] + valid_body[i + 1 :] for i in offsets
    ]
    bodies += [
        valid_body[:i] + char + valid_body[i:]
        for i in offsets
        for char in "{}[]\",:x\\'\n"
    ]

    def is_object(body):
        try:
            return isinstance(json.loads(body), dict)
        except ValueError:
            return False

    schema = "struct<next: string, results: array<struct<income: string>>>"
    cases = {body: is_object(body) for body in bodies}
    assert_cases(spark, lambda body: decode_object(body, schema).isNotNull(), cases)


def test_decode_object_accepts_valid_objects_and_rejects_sentinel_injection(spark):
    # Synthetic payloads that try to escape the wrapper array used for parsing.
    injections = [
        '{}],"sealed":[{},{"next":"x"}',
        '{"next":"x"},{"_seal":0}]}',
        '{"next":"x"},{}',
    ]
    valid = {
        ' {"next":"x","more":[NaN]}\n': "x",
        '{"_seal":1,"_fault":2,"next":"y"}': "y",
    }
    mistyped = '{"next":"x","results":7}'

    def make_link_parser(lenient):
        schema = "struct<next: string, results: array<string>>"
        return lambda body: decode_object(body, schema, lenient)["next"]

    assert_cases(
        spark,
        make_link_parser(False),
        {**dict.fromkeys(injections), **valid, mistyped: None},
    )
    assert_cases(
        spark,
        make_link_parser(True),
        {**dict.fromkeys(injections), **valid, mistyped: "x"},
    )


def test_quarters_and_due_dates_roll_over_at_year_end(spark):
    def get_next_quarter(value):
        return quarters.quarter_label(quarters.quarter_index(F.lit(2021), value) + 1)

    def get_due_date(value):
        return quarters.due_date(F.lit(2021), value).cast("string")

    assert_cases(spark, get_next_quarter, {"Q1": "2021Q2", "Q4": "2022Q1"})
    assert_cases(
        spark, get_due_date, {"Q1": "2021-04-20", "Q4": "2022-01-20", "q3": None}
    )


def test_fill_template_accepts_only_known_fields(spark):
    def render(value):
        return text.fill_template("{{100%}} {name}!", {"name": value})

    assert_cases(spark, render, {"{name} %s": "{100%} {name} %s!", None: "{100%} !"})
    with pytest.raises(ValueError, match="nmae"):
        text.fill_template("{nmae}", {"name": "value"})


@pytest.mark.parametrize("options", [{"first_year": 2030}, {"quarters_covered": 0}])
def test_invalid_study_options_are_rejected(options):
    with pytest.raises(ValueError):
        Study(**options)


def test_contains_whole_word_matches_brute_force(spark):
    def generate_strings(max_length):
        return [
            "".join(s)
            for n in range(1, max_length + 1)
            for s in product("a𝐀 <>", repeat=n)
        ]

    def has_whole_word(content, word):
        padded = f" {content} "
        starts = [i for i in range(len(content)) if content.startswith(word, i)]
        adjacent_chars = [padded[i] + padded[i + len(word) + 1] for i in starts]
        return any(not any(map(str.isalnum, chars)) for chars in adjacent_chars)

    cases = {
        pair: has_whole_word(*pair)
        for pair in product(generate_strings(4), generate_strings(2))
    }
    data_type = "struct<whole: string, word: string>"
    assert_cases(
        spark,
        lambda pair: text.contains_whole_word(pair.whole, pair.word),
        cases,
        data_type,
    )
