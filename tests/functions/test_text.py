from datetime import date, datetime
from itertools import product

from pyspark.sql import functions as F

from tests.rows import evaluate, join_fields
from tillhouse.functions.text import (
    count_fields,
    parse_date,
    parse_decimal,
    parse_source_timestamp,
    parse_bigint,
    split_fields,
)

# The malformed values in this module are synthetic test data.
INVALID_NUMBERS = [
    None,
    "",
    "abc",
    "1,5",
    "NaN",
    "Infinity",
    "12d",
    "0x1F",
    "1.2.3",
    "-",
    ".",
    "٣",
    "1\n",
]


def assert_parses(spark, parser, valid: dict, invalid: list) -> None:
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, parser(F.col("value")), expected) == expected


def test_parse_bigint_rounds_half_away_from_zero(spark):
    valid = {
        "007": 7,
        "+4": 4,
        "3.7": 4,
        "2.5": 3,
        "-2.5": -3,
        "2.49": 2,
        "-.4": 0,
        "9007199254740993": 2**53 + 1,
    }
    assert_parses(
        spark, parse_bigint, valid, [*INVALID_NUMBERS, "9" * 19, "9" * 50 + ".5"]
    )


def test_parse_decimal_accepts_only_plain_notation(spark):
    assert_parses(
        spark,
        parse_decimal,
        {"19.90": 19.9, "-0.004": -0.004, "5.": 5.0, ".5": 0.5, "7": 7.0},
        INVALID_NUMBERS,
    )


def test_parse_date_accepts_only_valid_full_iso_dates(spark):
    invalid = [
        "2026-02-29",
        "2026-13-01",
        "2026-2-1",
        "2026",
        "01/03/2026",
        "2026-03-01 10:00",
        "0000-01-01",
    ]
    assert_parses(
        spark,
        parse_date,
        {"2024-02-29": date(2024, 2, 29), "9999-12-31": date.max},
        invalid,
    )


def test_parse_source_timestamp_preserves_microseconds(spark):
    valid = {
        "2026-04-01-04.17.41.503611": datetime(2026, 4, 1, 4, 17, 41, 503611),
        "2026-04-01-04.17.41.98": datetime(2026, 4, 1, 4, 17, 41, 980000),
        "2026 04-01 23.59.59.0": datetime(2026, 4, 1, 23, 59, 59),
    }
    invalid = [
        None,
        "2026-04-01-04.17.41",
        "2026-04-01-04.17.41.1234567",
        "2026-04-01 04:17:41.5",
        "2026-04-31-04.17.41.5",
        "2026-04-01-24.00.00.0",
        "2026-04-01-23.59.60.0",
        " 2026-04-01-04.17.41.5",
    ]
    assert_parses(spark, parse_source_timestamp, valid, invalid)


def test_serialized_fields_round_trip_with_correct_count(spark):
    field_values = ["", "a", " b ", "|", '"', '""', '"|"', "x\\", "é|"]
    lines = {
        join_fields(fields): list(fields) for fields in product(field_values, repeat=3)
    }
    assert evaluate(spark, split_fields(F.col("value")), lines) == lines
    assert evaluate(spark, count_fields(F.col("value")), lines) == dict.fromkeys(
        lines, 3
    )


def test_quote_inside_unquoted_field_is_literal(spark):
    assert_parses(spark, split_fields, {'5" heel|7" heel': ['5" heel', '7" heel']}, [])
    assert_parses(spark, count_fields, {'5" heel|7" heel': 2}, [])


def test_very_long_quoted_field_is_preserved(spark):
    fields = ["a", 'long "text"|' * 20_000, "z"]
    assert_parses(spark, split_fields, {join_fields(fields): fields}, [])
