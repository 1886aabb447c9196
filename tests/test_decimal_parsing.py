"""Tests that decimal parsing evaluates its regex once and remains strict. All malformed inputs are synthetic."""

import itertools
import re

from pyspark.sql.functions import col

from shelfcast.functions.numbers import DECIMAL_PATTERN, parse_decimal, parse_integer
from tests.test_functions import assert_maps
from tests.test_scale import get_query_plan


def test_decimal_regex_appears_once_in_query_plan(spark, capsys):
    plan = get_query_plan(
        spark.range(3).select(parse_decimal(col("id").cast("string")).alias("x")),
        capsys,
    )
    assert plan.count(DECIMAL_PATTERN) == 1


def test_parse_integer_allows_surrounding_tabs_but_rejects_embedded_tabs(spark):
    assert_maps(
        spark,
        parse_integer,
        {
            "\t -12 \t": -12,
            "1\t2": None,
            "12\n": None,
            "\t": None,
            "": None,
            None: None,
        },
    )


def test_parse_decimal_matches_regex_on_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("7.e- \t\nd", repeat=length)
    ]
    expected = {
        text: float(text) if re.fullmatch(DECIMAL_PATTERN, text.strip(" \t")) else None
        for text in texts
    }
    invalid_inputs = [
        None,
        "1e999",
        " -1e999",
        "NaN",
        "Infinity",
        "0x1p3",
        "１",
        " 7",
        "7\x00",
    ]
    assert_maps(
        spark,
        parse_decimal,
        expected
        | dict.fromkeys(invalid_inputs)
        | {"\t 4.9e-324 \t": 5e-324, "1e-999": 0},
    )
