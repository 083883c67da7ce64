"""Change feed monitoring: backlog, delivered loads and per-file data quality."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import TRANSACTIONS, Dataset
from tillhouse.operators.upsert import upsert
from tillhouse.sources.table import Table
from tillhouse.streaming.feed import ChangeFeed
from tillhouse.warehouse import Warehouse

# Maps each data quality flag on a transaction line to its failure count column.
_DQ_COUNT_COLUMNS = {
    "dq_transaction_id": "null_id_rows",
    "dq_sku_id": "null_sku_rows",
    "dq_store_id": "null_store_rows",
    "dq_quantity": "bad_quantity_rows",
    "dq_amount": "bad_amount_rows",
}
REVIEW_THRESHOLD_PERCENT = 10


def summarize_backlog(
    feed: ChangeFeed, silver_df: DataFrame, fact: Dataset
) -> DataFrame:
    """Summarize a feed's backlog in one row, including the Silver row count on or after the earliest pending date."""
    date_col = F.col(fact.date_column)
    pending_df = feed.pending()
    is_in_range = F.col("day") >= pending_df.agg(F.min(date_col)).scalar()
    target_counts_df = (
        silver_df.groupBy(date_col.alias("day"))
        .agg(F.count("*").alias("rows"))
        .agg(
            F.struct(
                F.sum("rows").alias("rows"),
                F.sum(F.when(is_in_range, F.col("rows"))).alias("reached"),
            )
        )
    )
    summary_df = pending_df.agg(
        F.lit(fact.name).alias("table_name"),
        (F.count("*") > 0).alias("has_data"),
        F.count("*").alias("pending_rows"),
        F.count_distinct("_loaded_at").alias("pending_loads"),
        F.min(date_col).alias("earliest_date"),
    )
    return summary_df.withColumn("target", target_counts_df.scalar()).select(
        *summary_df.columns,
        F.zeroifnull("target.rows").alias("target_rows"),
        F.zeroifnull("target.reached").alias("target_rows_in_range"),
    )


def log_deliveries(feed: ChangeFeed, log_table: Table, fact: Dataset) -> bool:
    """Consume a feed and upsert each load's row count, file count and date range into ``log_table``."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        load_stats_df = batch_df.groupBy("_loaded_at").agg(
            F.count("*").alias("delivered_rows"),
            F.count_distinct("_source_file").alias("files"),
            F.min(fact.date_column).alias("earliest_date"),
            F.max(fact.date_column).alias("latest_date"),
        )
        upsert(log_table, load_stats_df, ["_loaded_at"])

    return feed.drain(process_batch)


def compute_file_quality(transactions: DataFrame) -> DataFrame:
    """Count the Bronze rows that fail each quality check, per source file. Supports batch and streaming input."""
    fail_conditions = {
        _DQ_COUNT_COLUMNS[check.flag]: check.fails() for check in TRANSACTIONS.checks
    }
    totals_df = transactions.groupBy("_source_file").agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(condition).alias(name)
            for name, condition in fail_conditions.items()
        ],
        F.count_if(reduce(or_, fail_conditions.values())).alias("failing_rows"),
    )
    return totals_df.withColumn(
        "needs_review",
        F.col("failing_rows") * 100 > F.col("row_count") * REVIEW_THRESHOLD_PERCENT,
    )


def file_quality_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quality/transaction_files")


def update_file_quality(warehouse: Warehouse) -> bool:
    """Update the stored per-file quality totals with the pending transaction loads.

    Running totals are kept in streaming state, and each batch upserts the new totals for the affected files,
    so a replayed batch is not double counted.
    """
    table = file_quality_table(warehouse)
    feed = warehouse.feed(TRANSACTIONS, "file_quality")
    return feed.drain(
        lambda totals_df, _: upsert(table, totals_df, ["_source_file"]),
        aggregate=compute_file_quality,
    )
