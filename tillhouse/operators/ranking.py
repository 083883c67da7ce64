"""Global ranking without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import checkpoint


def top_n(
    df: DataFrame, order_by: Sequence[Column], n: int, rank_column: str
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Only each partition's top rows are compared globally."""
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(n).select(rank.alias(rank_column), "*")


def running_total(
    df: DataFrame, order_by: Sequence[Column], value_column: str
) -> DataFrame:
    """Add a 1-based ``rank``, plus the inclusive ``running_total`` and the ``grand_total`` of ``value_column``.

    Rows are range-partitioned and summed within each partition, then offset by the totals of preceding
    partitions. Range boundaries are sampled, so the partitioned data is checkpointed: both steps, and any
    retried task, must see the same partitions.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_totals_df = partitioned_df.groupBy("_range").agg(
        F.count("*").alias("rows"), F.sum(value_column).alias("total")
    )
    offset_window = Window.orderBy("_range")
    offsets_df = partition_totals_df.select(
        "_range",
        (F.sum("rows").over(offset_window) - F.col("rows")).alias("_rows_before"),
        (F.sum("total").over(offset_window) - F.col("total")).alias("_total_before"),
        F.sum("total")
        .over(
            offset_window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        .alias("_all"),
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns,
        (F.col("_rows_before") + F.row_number().over(running_window)).alias("rank"),
        (F.col("_total_before") + F.sum(value_column).over(running_window)).alias(
            "running_total"
        ),
        F.col("_all").alias("grand_total"),
    )


def explode_rank_range(
    df: DataFrame, first_rank: Column, last_rank: Column, block_size: int = 10_000
) -> DataFrame:
    """Explode each row into one row per ``rank`` from ``first_rank`` through ``last_rank``.

    A few rows may cover very large ranges, so ranges are split into blocks and repartitioned first to avoid skew.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    blocks_df = df.withColumn(
        "_block", F.explode(F.sequence(first_rank, last_rank, F.lit(block_size)))
    ).repartition(num_partitions)
    ranks = F.sequence("_block", F.least(F.col("_block") + block_size - 1, last_rank))
    return blocks_df.withColumn("rank", F.explode(ranks)).drop("_block")
