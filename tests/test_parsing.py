"""Tests for parsing strings as numbers and timestamps, and for rendering SQL literals."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest

from siftwell.functions.numbers import basis_points
from siftwell.functions.parsing import (
    as_text,
    decimal_places,
    parse_as,
    parse_number,
    parse_time,
)
from siftwell.functions.sql import literal, quote
from siftwell.functions.text import fold, shape
from tests.awkward import EDGE_CASE_STRINGS
from tests.builders import make_df
from tests.comparison import collect_rows


def evaluate(spark, expression, inputs):
    return dict(
        collect_rows(
            make_df(spark, "text string", [(text,) for text in inputs]).selectExpr(
                "text", expression
            )
        )
    )


def test_parse_number_accepts_only_ascii_decimals(spark):
    valid = {
        "2": 2.0,
        "2.": 2.0,
        ".5": 0.5,
        "-1e3": -1000.0,
        "+1E-2": 0.01,
        " 3\t\r\n": 3.0,
    }
    invalid = dict.fromkeys(
        [
            "NaN",
            "inf",
            "1,000",
            "1_000",
            "1d",
            "1f",
            "0x1p3",
            "２",
            "",
            ".",
            "1e",
            "\x0b1",
            None,
        ]
    )
    assert evaluate(spark, parse_number("text"), valid | invalid) == valid | invalid


def test_integers_round_half_away_from_zero_and_overflow_to_null(spark):
    expected = {
        "2.0": 2,
        "2.5": 3,
        "-2.5": -3,
        "0.4": 0,
        "1e3": 1000,
        "2147483647.4": 2147483647,
        "0e99": 0,
    }
    expected |= {
        "0.4" + "9" * 60: 0,
        "1e-999999999": 0,
        "3000000000": None,
        "1e999999999": None,
        "two": None,
    }
    assert evaluate(spark, parse_as("text", "int"), expected) == expected


def test_decimal_parsing_matches_exact_arithmetic(spark):
    rng = random.Random(2)

    def generate_digits():
        return "".join(rng.choices("000459", k=rng.randint(1, 10)))

    inputs = [
        f"{rng.choice('+-')}{generate_digits()}.{generate_digits()}{rng.choice(['', 'e3', 'E-4'])}"
        for _ in range(900)
    ]
    rounded = evaluate(spark, parse_as("text", "decimal(10,2)"), inputs)
    scales = evaluate(spark, decimal_places("text"), inputs)
    with localcontext(prec=60):
        for text in inputs:
            expected = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
            assert rounded[text] == (expected if abs(expected) < 10**8 else None)
            assert scales[text] == -Decimal(text).normalize().as_tuple().exponent


def test_parse_time_requires_complete_valid_date_and_drops_timezone(spark):
    valid = {
        "2026-8-1": datetime(2026, 8, 1),
        " 2026-08-01T10:00 ": datetime(2026, 8, 1, 10),
        "2026-08-01 10:00:00+07:00": datetime(2026, 8, 1, 10),
        "2026-08-01 23:59:59.9999999Z": datetime(2026, 8, 1, 23, 59, 59, 999999),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "1500-01-01": datetime(1500, 1, 1),
    }
    invalid = dict.fromkeys(
        [
            "2026",
            "2026-08",
            "2026-02-30",
            "0000-01-01",
            "08/01/2026",
            "20260801",
            "2026-08-01 24:00",
        ]
    )
    assert evaluate(spark, parse_time("text"), valid | invalid) == valid | invalid


def test_parse_time_accepts_additional_formats(spark):
    expected = {
        "03/09/2025 02:30": datetime(2025, 3, 9, 2, 30),
        "20260801": datetime(2026, 8, 1),
        "2026-08-02": datetime(2026, 8, 2),
        "2026/08/01": None,
    }
    assert (
        evaluate(spark, parse_time("text", ["MM/dd/yyyy HH:mm", "yyyyMMdd"]), expected)
        == expected
    )


def test_timestamps_are_formatted_with_zero_or_six_fractional_digits(spark):
    expected = {
        "0001-1-1": "0001-01-01 00:00:00",
        "2025-03-09 02:30:00.25": "2025-03-09 02:30:00.250000",
    }
    assert (
        evaluate(spark, as_text(parse_time("text"), "timestamp_ntz"), expected)
        == expected
    )


def test_parse_as_rejects_unsupported_type():
    with pytest.raises(ValueError, match="binary"):
        parse_as("text", "binary")


def test_shape_and_case_folding_use_ascii_character_classes(spark):
    shapes = {"2025-01-06": "9-9-9", "$12.50": "$9.9", "Zoë 😀é1": "AU U9", "": ""}
    assert evaluate(spark, shape("text"), shapes) == shapes
    folded = {" AbC ": "abc", "\tÉK": "\tÉk"}
    assert evaluate(spark, fold("text"), folded) == folded


def test_basis_points_round_half_up(spark):
    ratios_df = make_df(
        spark, "part bigint, whole bigint", [(1, 32), (1, 160), (1, 3), (0, 0)]
    )
    assert collect_rows(ratios_df.selectExpr(basis_points("part", "whole"))) == [
        (313,),
        (63,),
        (3333,),
        (0,),
    ]


def test_sql_literals_and_quoted_identifiers_round_trip(spark):
    values = [
        *EDGE_CASE_STRINGS,
        "it's",
        "${spark.master}",
        -7,
        2**40,
        0.1,
        True,
        date(1, 1, 1),
        datetime(2025, 3, 9, 2, 30),
        ["a"],
    ]
    df = spark.range(1).selectExpr(
        *[f"{literal(value)} AS {quote(f'a.`{n}')}" for n, value in enumerate(values)]
    )
    assert collect_rows(df) == [tuple(values)]
    assert df.columns[0] == "a.`0"


def test_literal_converts_timezone_aware_datetime_to_utc():
    assert literal(datetime.fromisoformat("2025-05-03T07:00+07:00")) == literal(
        datetime(2025, 5, 3)
    )
