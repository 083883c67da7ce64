import pytest

from tests.rows import day, make_df, values
from tillhouse.operators.calendar import (
    forward_fill,
    generate_date_spine,
    with_adjacent_dates,
)


@pytest.fixture
def rows(spark):
    return make_df(
        spark,
        "name string, day date",
        [("a", day(1)), ("a", day(4)), ("a", day(5)), ("b", day(4))],
    )


def test_date_spine_covers_date_range_per_group(rows):
    assert values(generate_date_spine(rows, "day", ["name"])) == [
        ("a", day(n)) for n in range(1, 6)
    ] + [("b", day(4))]


def test_forward_fill_fills_gaps_but_stops_at_last_date(rows):
    gaps = [("a", day(2), day(1)), ("a", day(3), day(1))]
    assert values(forward_fill(rows, ["name"], "day", gaps_only=True)) == gaps
    assert values(forward_fill(rows, ["name"], "day")) == sorted(
        gaps + [(*row, row[1]) for row in values(rows)]
    )


def test_adjacent_dates_come_from_all_groups(rows):
    result_df = with_adjacent_dates(
        rows.filter("name = 'b' OR day(day) = 1"), rows, "day"
    )
    assert values(result_df, "day", "previous_date", "next_date") == [
        (day(1), None, day(4)),
        (day(4), day(1), day(5)),
    ]
