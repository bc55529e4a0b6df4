"""Tests for column expressions against explicit cases and plain Python equivalents. The garbled texts are synthetic."""

import random
import sys
from datetime import date

import pytest
from pyspark.sql.functions import array, struct

from tests.rows import make_df
from wardclock.functions import measures, numbers, periods, text
from wardclock.rules import FINITE_RANGE, DEFAULT_RULES


@pytest.fixture
def applied(spark):
    def apply(column_fn, values, data_type="string"):
        df = make_df(spark, {"value": data_type}, [(value,) for value in values])
        return dict(df.select("value", column_fn("value")).collect())

    return apply


@pytest.fixture(scope="module")
def garbled():
    rng = random.Random(1)
    return [
        "".join(rng.choices("aB é'Ô-3.(~\x01 \t\n\u00a0\u2003\u0302🏥", k=size % 12))
        for size in range(3000)
    ]


def test_whitespace_constant_matches_regex_whitespace(spark):
    characters_df = make_df(
        spark, {"char": "string"}, [(chr(code_point),) for code_point in range(0xD800)]
    )
    assert {
        row.char for row in characters_df.filter(text.is_blank("char")).collect()
    } == set(text.WHITE_SPACE)


def test_strip_matches_python(applied, garbled):
    assert applied(text.strip, [*garbled, None]) == {
        value: value.strip() for value in garbled
    } | {None: ""}


def test_normalise_name_matches_python(applied, garbled):
    expected = {value: " ".join(value.lower().split()) for value in garbled} | {
        None: ""
    }
    assert applied(text.normalise_name, expected) == expected


def test_title_case_matches_python(applied, garbled):
    expected = {value: value.title() for value in [*garbled, "Word " * 5000 + "End"]}
    assert applied(text.title_case, expected) == expected


def test_display_names(applied):
    expected = {
        "o'neil of and co": "O'Neil of and Co",
        "of the 3rd-street (east)": "of The 3Rd-Street (East)",
        "hospital of": "Hospital Of",
        "st. michael's hospital": "St. Michael's Hospital",
        "st michaels annex": "St. Michael's Annex",
    }
    assert (
        applied(
            lambda key: text.display_name(key, DEFAULT_RULES.display_fixes), expected
        )
        == expected
    )


def test_parses_only_finite_ascii_decimals(applied):
    valid = {
        " 12 ": 12,
        "\u00a07\t": 7,
        "1e3": 1000,
        "+5": 5,
        ".5": 0.5,
        "5.": 5,
        "-2.5E-1": -0.25,
        "1e-400": 0,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "1,234",
        "1_000",
        "1 2",
        "nan",
        "inf",
        "0x1F",
        "1d",
        "1f",
        "12%",
        "--3",
        "1e400",
        "٣",
    ]
    expected = (
        valid
        | dict.fromkeys(invalid)
        | {repr(sys.float_info.max): sys.float_info.max, "9" * 400: None}
    )
    assert (
        applied(
            lambda value: numbers.parse_decimal_in_range(value, FINITE_RANGE), expected
        )
        == expected
    )


def test_range_bounds_are_inclusive(applied):
    expected = {"0": 0, "72": 72, "-0.01": None, "72.01": None}
    assert (
        applied(
            lambda value: numbers.parse_decimal_in_range(
                value, DEFAULT_RULES.hours_range
            ),
            expected,
        )
        == expected
    )


def test_parses_all_supported_period_formats(applied):
    inputs_by_date = {
        date(2024, 7, 1): [
            *(
                "202407",
                "2024-07",
                "2024-7",
                "7/2024",
                "07/2024",
                "7-2024",
                "2024/07",
                "2024-07-01",
                "20240701",
            ),
            *("Jul 2024", "JULY 2024", "jul-2024", "01JUL2024"),
        ],
        date(2024, 7, 15): [
            "2024-07-15",
            "2024-07-15 23:59",
            "2024/07/15",
            "7/15/2024",
            "15/7/2024",
        ],
        date(2024, 3, 7): ["3/7/2024"],
        date(2024, 1, 1): ["2024"],
        date(1678, 1, 1): ["167801"],
        date(2262, 12, 31): ["2262-12-31"],
        None: [
            *(
                "",
                "n/a",
                "202413",
                "13/2024",
                "2024-13",
                "2025-02-30",
                "31/2/2024",
                "24-07",
                "2024-7-1",
                "Sept 2024",
            ),
            *(
                "2024-07-15 24:00",
                "2024-07-15T10:00",
                "000101",
                "1677-12-31",
                "226301",
                "２０２４０７",
            ),
        ],
    }
    expected = {
        raw_period: day
        for day, raw_periods in inputs_by_date.items()
        for raw_period in raw_periods
    }
    assert (
        applied(
            lambda value: periods.valid_date_or_null(periods.parse_period(value)),
            expected,
        )
        == expected
    )


def test_formats_month_code_and_label(applied):
    result = applied(
        lambda day: array(periods.month_code(day), periods.month_label(day)),
        [date(2024, 7, 31)],
        "date",
    )
    assert result == {date(2024, 7, 31): ["202407", "Jul 2024"]}


def test_card_values_round_half_to_even_without_negative_zero(applied):
    hours = {
        0.25: "0.2 hrs",
        0.35: "0.4 hrs",
        2.0: "2.0 hrs",
        -0.01: "0.0 hrs",
        12345.0: "12345.0 hrs",
        None: "—",
    }
    percents = {12.5: "12%", 13.5: "14%", 12.500000000001: "12%"}
    assert (
        applied(
            lambda value: measures.format_card_value(value, 1, " hrs"), hours, "double"
        )
        == hours
    )
    assert (
        applied(
            lambda value: measures.format_card_value(value, 0, "%"), percents, "double"
        )
        == percents
    )


def test_decompose_double_round_trips_exactly(applied):
    values = [
        0.0,
        0.1,
        -3.0,
        2.0**52 + 1,
        5e-324,
        sys.float_info.min,
        -sys.float_info.max,
        float("inf"),
    ]
    result = applied(
        lambda value: struct(*numbers.decompose_double(value)), values, "double"
    )
    assert {
        value: scale * significand for value, (scale, significand) in result.items()
    } == dict(zip(values, values))
