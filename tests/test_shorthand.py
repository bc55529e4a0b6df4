"""Test the encoding of strings and doubles as compact integers. All values are synthetic."""

import math

from tests.compare import assert_same_rows
from tests.rows import make_df
from wardclock.operators.shorthand import Shorthand

SCHEMA = {"id": "bigint", "region": "string", "code": "string"}
TEXTS = [
    *[("North", "WAIT")] * 5,
    *[(None, ""), ("", None), ("north", "North "), ("WAIT", "North")],
    *((f"stray {i}", "WAIT") for i in range(300)),
]
ROWS = [(row_id, *strings) for row_id, strings in enumerate(TEXTS)]


def test_frequent_strings_are_encoded_and_all_strings_round_trip(spark):
    df = make_df(spark, SCHEMA, ROWS)
    codec = Shorthand.of(df, ["region", "code"])
    encoded_df = codec.shorten(df)
    assert encoded_df.filter("region = 'North' OR code IS NOT NULL").isEmpty()
    assert not encoded_df.filter("region IS NOT NULL").isEmpty()
    assert_same_rows(
        codec.expand(encoded_df.repartition(3)).select(*SCHEMA).collect(), ROWS
    )


def test_strings_missing_from_dictionary_round_trip(spark):
    codec = Shorthand.of(make_df(spark, SCHEMA, []), ["region", "code"])
    assert_same_rows(
        codec.expand(codec.shorten(make_df(spark, SCHEMA, ROWS)))
        .select(*SCHEMA)
        .collect(),
        ROWS,
    )


def test_two_decimal_values_are_encoded_and_all_doubles_round_trip_exactly(spark):
    encodable = [0.01, 0.07, 17.31, 100.0, 20971.51]
    values = [
        *encodable,
        20971.52,
        0.1 + 0.2,
        0.005,
        0.0,
        -0.0,
        -1.0,
        5e-324,
        1.7e308,
        math.inf,
        math.nan,
        None,
    ]
    table_schema = {
        "code": "string",
        **dict.fromkeys(("hours", "volume", "percent", "target"), "double"),
    }
    records = [
        ("WAIT", *(2 * values)[start : start + 4]) for start in range(len(values))
    ]
    df = make_df(spark, table_schema, records).repartition(2)
    codec = Shorthand.of(df, ["code"])
    encoded_df = codec.shorten(df)
    assert not {row.hours for row in encoded_df.collect()} & set(encodable)
    decoded = codec.expand(encoded_df.repartition(3)).select(*table_schema).collect()
    assert sorted(repr(tuple(row)) for row in decoded) == sorted(map(repr, records))
