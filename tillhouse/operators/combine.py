"""Union and join helpers for DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality. The join keys in the result come from the left side."""
    right_keys = {name: f"_right_{name}" for name in on}
    join_conditions = [
        F.col(left_key).eqNullSafe(F.col(right_key))
        for left_key, right_key in right_keys.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_keys), join_conditions, how
    ).drop(*right_keys.values())


def combine_single_row_frames(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Combine the columns of single-row DataFrames into one row. Spark evaluates the inputs concurrently."""
    subqueries = {
        f"_frame_{index}": df.select(F.struct("*")).scalar()
        for index, df in enumerate(other_dfs)
    }
    return first_df.withColumns(subqueries).select(
        *first_df.columns, *[f"{name}.*" for name in subqueries]
    )


def union_with_labels(
    dfs_by_label: Mapping[str, DataFrame], label_column: str
) -> DataFrame:
    """Union all DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_column), "*")
        for label, df in dfs_by_label.items()
    )
