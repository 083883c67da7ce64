"""Detection of co-located rows that can be written without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.dedup import ROWS_PER_TASK

# Minimum rows for a group to justify its own file. A group may span two tasks, or more if it has enough rows.
_MIN_GROUP_ROWS = 1_000
_ROWS_PER_EXTRA_TASK = 50_000


def build_colocation_predicate(df: DataFrame, by: Sequence[str]) -> Column | None:
    """Build a predicate for large groups that span few partitions, each small enough to sort; None if none qualify.

    The predicate never evaluates to null and depends only on row values, so it is deterministic across task retries.
    """
    group_partitions_df = df.select(
        F.xxhash64(*by).alias("group"), F.spark_partition_id().alias("task")
    )
    group_partitions_df = group_partitions_df.groupBy("group", "task").count()
    stats_df = group_partitions_df.withColumn(
        "task_rows", F.sum("count").over(Window.partitionBy("task"))
    )
    spans_few_tasks = F.count("*") <= 2 + F.sum("count") / _ROWS_PER_EXTRA_TASK
    is_colocated = (
        (F.sum("count") >= _MIN_GROUP_ROWS)
        & spans_few_tasks
        & (F.max("task_rows") <= ROWS_PER_TASK)
    )
    colocated_groups = (
        stats_df.groupBy("group")
        .agg(is_colocated.alias("together"))
        .filter("together")
        .collect()
    )
    return (
        F.xxhash64(*by).isin([row.group for row in colocated_groups])
        if colocated_groups
        else None
    )
