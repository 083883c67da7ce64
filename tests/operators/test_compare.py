from pyspark.sql import functions as F

from tests.rows import make_df, values
from tillhouse.operators.compare import find_mismatched_groups


def test_detects_changed_values_swapped_columns_and_duplicate_count_mismatches(spark):
    common_rows = [
        ("same", "a", None),
        ("same", "a", None),
        ("same", None, None),
        ("copies", "a", ""),
        ("copies", "b", ""),
    ]
    left_rows = [
        *common_rows,
        ("moved", "a", None),
        ("copies", "a", ""),
        (None, "a", "b"),
        ("gone", None, None),
    ]
    right_rows = [
        *common_rows,
        ("moved", None, "a"),
        ("copies", "b", ""),
        (None, "a", "B"),
    ]
    dfs = [
        make_df(spark, "name string, one string, other string", rows)
        for rows in (left_rows, right_rows[::-1])
    ]
    assert values(find_mismatched_groups(*dfs, F.col("name")), "group") == [
        None,
        "copies",
        "gone",
        "moved",
    ]
