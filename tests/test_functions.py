"""Test column expressions on edge-case values. All malformed text here is synthetic test data."""

import csv
import io
import math
import random
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql.functions import col, lit

from shelfcast.functions import numbers
from shelfcast.functions.csv_fields import split_record, token_to_null
from shelfcast.functions.distributions import chi_square_tail
from shelfcast.functions.missing import zero_to_null
from shelfcast.plans.retail import FAT, ITEM, RECIPE
from shelfcast.sources.tables import create_local_table
from tests import brute_force


def apply_to_values(spark, function, values, data_type="string") -> list:
    df = create_local_table(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(function(col("value"))).collect()]


def assert_maps(spark, function, expected: dict, data_type="string"):
    assert (
        dict(zip(expected, apply_to_values(spark, function, expected, data_type)))
        == expected
    )


def test_parses_manually_entered_numbers(spark):
    valid = {
        " 1,204.5\t": 1204.5,
        "12,50": 1250,
        " +3.5\n": 3.5,
        "4.2E-02": 0.042,
        ".5": 0.5,
        "7.": 7,
        "0": 0,
    }
    invalid = [
        None,
        "",
        " ",
        "NA",
        "nan",
        "inf",
        "1e999",
        "1d",
        "2.5f",
        "9kg",
        "0x1p3",
        "１",
        "-",
        ".",
        "1 2",
    ]
    assert_maps(spark, numbers.parse_hand_keyed, valid | dict.fromkeys(invalid))


def test_decimal_and_integer_parsing_is_strict(spark):
    assert_maps(
        spark,
        numbers.parse_decimal,
        {" 5.\t": 5, "-1e2": -100, "1,200": None, "1d": None, "1\n": None},
    )
    assert_maps(
        spark,
        numbers.parse_integer,
        {" +1999": 1999, "1999.0": None, "1e3": None, str(2**63): None},
    )


def test_zero_and_nan_become_null_but_tiny_values_do_not(spark):
    values = [0.0, -0.0, math.nan, None, 5e-324, -1.0]
    assert apply_to_values(spark, zero_to_null, values, "double") == [
        None,
        None,
        None,
        None,
        5e-324,
        -1.0,
    ]


def test_integers_fit_float32_up_to_precision_limit(spark):
    assert_maps(
        spark,
        numbers.fits_float32,
        {2**24: True, 2**24 + 1: False, -1999: True, None: True},
        "bigint",
    )


def test_decimal_places_match_shortest_representation(spark):
    rng = random.Random(0)
    values = [
        0.0,
        3.0,
        0.1,
        -0.125,
        1e-7,
        0.1 + 0.2,
        1e-25,
        1.5e-20,
        1e300,
        2.0**52 - 0.5,
    ]
    values += [round(rng.uniform(-1000, 1000), rng.randrange(18)) for _ in range(300)]

    def count_decimal_places(value: float) -> int:
        rounded = Decimal(repr(value)).quantize(
            Decimal("1e-20"), ROUND_HALF_UP, Context(prec=400)
        )
        return len(f"{rounded:f}".partition(".")[2].rstrip("0"))

    expected = {value: count_decimal_places(value) for value in values} | dict.fromkeys(
        [None, math.nan, -math.inf]
    )
    assert_maps(spark, numbers.decimal_places, expected, "double")


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_split_record_round_trips_csv_writer_output(spark, quoting):
    rng = random.Random(quoting)
    buffer = io.StringIO()
    records = [
        ["".join(rng.choices('a ,"\\é🛒', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(300)
    ]
    records.append(['"' * 20_000, "," * 20_000])
    csv.writer(buffer, quoting=quoting).writerows(records)
    assert (
        apply_to_values(spark, split_record, buffer.getvalue().splitlines()) == records
    )


def test_split_record_returns_null_for_invalid_quoting(spark):
    assert_maps(
        spark,
        split_record,
        {"": [], ",": ["", ""], 'a,"b': None, 'a"b': None, '"a"b': None, ' "a"': None},
    )


def test_null_tokens_require_exact_match(spark):
    assert_maps(
        spark,
        token_to_null,
        {"": None, "NA": None, "-1.#IND": None, " NA": " NA", "na": "na", " ": " "},
    )


def test_label_rules_match_whole_values_and_prefixes(spark):
    cases = [
        ("FD1", "LF", "Low Fat"),
        (None, "reg", "Regular"),
        ("nc1", " LF", " LF"),
        ("NC1", None, "Inedible"),
    ]
    relabeled_df = RECIPE.relabel(
        create_local_table(spark, cases, f"{ITEM} string, {FAT} string, wanted string")
    )
    assert all(
        row[FAT] == row.wanted
        for row in relabeled_df.union(RECIPE.relabel(relabeled_df)).collect()
    )


@pytest.mark.parametrize("dof", [0, 1, 2, 7, 1000, 9_999_999, 10**7, 10**8])
def test_chi_square_tail_matches_reference_p_value(spark, dof):
    statistics = [
        max(dof + z_score * math.sqrt(2 * dof), 0.0) for z_score in (-3, -0.5, 0, 1, 4)
    ]
    p_values = apply_to_values(
        spark,
        lambda statistic: chi_square_tail(statistic, lit(dof)),
        statistics,
        "double",
    )
    assert p_values == pytest.approx(
        [brute_force.chi_square_p_value(statistic, dof) for statistic in statistics],
        abs=1e-6,
    )
