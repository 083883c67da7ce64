import pytest

from tests.duck import assert_same_rows
from tests.rows import arrow_table

SCHEMA = "name string, amount double"
ROWS = [("a", 0.3), ("a", 0.3), (None, None)]


def test_ignores_row_order_and_floating_point_error():
    assert_same_rows(
        arrow_table(SCHEMA, [(None, None), ("a", 0.1 + 0.2), ("a", 0.3)]),
        arrow_table(SCHEMA, ROWS),
    )


@pytest.mark.parametrize(
    "first_row",
    [
        [],
        [("A", 0.3)],
        [("a", 0.30001)],
        [("a", None)],
        [("a", float("nan"))],
        [(None, None)],
    ],
)
def test_raises_on_missing_or_mismatched_row(first_row):
    with pytest.raises(AssertionError):
        assert_same_rows(
            arrow_table(SCHEMA, first_row + ROWS[1:]), arrow_table(SCHEMA, ROWS)
        )
