import pytest

from tests.rows import day, file_lines, make_df, values, write_file
from tillhouse.datasets import INVENTORY
from tillhouse.sources.delimited import (
    select_valid_rows,
    parse_fields_by_header,
    parse_fields_by_position,
    cast_fields,
)
from tillhouse.sources.landing import LandingFolder

LINES_SCHEMA = "file_path string, line_text string"

# Synthetic inventory lines, some deliberately malformed. The first field names the test case.
LINES = [
    "plain|STORE|007|7|2026-03-01|3|0|0|0|0",
    'quoted|"a|""b"""|" x\\"|"7"|"2026-03-01"|"2.5"|0|0|0|0',
    'nulls|NULL|"null"|""|null||0|0|0|0',
    "not nulls|Null| NULL|7|2026-03-01|-2.5|0|0|0|0",
    "short|STORE",
    "long|STORE|007|7|2026-03-01|3|0|0|0|0|extra|fields",
    "bad date|STORE|007|7|2026-02-30|many|0|0|0|0",
    "bad number|STORE|007|7|2026-03-01|3|0|0|0|1,5",
]


@pytest.fixture(params=["file", "column"])
def fields(request, spark, tmp_path):
    if request.param == "column":
        return parse_fields_by_position(
            make_df(spark, LINES_SCHEMA, [("f.csv", line) for line in LINES]), INVENTORY
        )
    write_file(tmp_path, "f.csv", file_lines(INVENTORY, *LINES))
    return LandingFolder(spark, str(tmp_path)).fields(["f.csv"], INVENTORY)


def test_valid_lines_are_parsed_by_position_without_trimming(fields):
    valid_df = select_valid_rows(fields, INVENTORY)
    assert set(values(valid_df, "_source_file")) == {"f.csv"}
    assert values(valid_df, *INVENTORY.columns[:6]) == [
        ("long", "STORE", "007", 7, day(1), 3),
        ("not nulls", "Null", " NULL", 7, day(1), -3),
        ("nulls", None, None, None, None, None),
        ("plain", "STORE", "007", 7, day(1), 3),
        ("quoted", 'a|"b"', " x\\", 7, day(1), 3),
        ("short", "STORE", None, None, None, None),
    ]


def test_malformed_line_reports_first_column_that_fails_to_cast(fields):
    rejected_df = cast_fields(fields, INVENTORY).dropna(subset="unreadable_column")
    expected = [("bad date", "inventory_date"), ("bad number", "drop_ship_qty")]
    assert values(rejected_df, "channel_id", "unreadable_column") == expected


def test_parsing_by_header_uses_per_file_column_order(spark):
    headers_df = make_df(
        spark,
        LINES_SCHEMA,
        [("a", "SKU_ID|Store_Id"), ("b", 'store_id|"x|y"|"sku_id"|STORE_ID')],
    )
    records_df = make_df(
        spark,
        LINES_SCHEMA,
        [("a", "A|1"), ("a", "bad|one"), ("b", "2|-|B|junk"), ("b", "3")],
    )
    valid_df = select_valid_rows(
        parse_fields_by_header(records_df, headers_df, INVENTORY), INVENTORY
    )
    assert values(valid_df, "store_id", "sku_id", "channel_id") == [
        (1, "A", None),
        (2, "B", None),
        (3, None, None),
    ]
