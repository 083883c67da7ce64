"""The run log: one row per Bronze load, and the run conditions that downstream jobs derive from it."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import DATASETS
from tillhouse.functions.clock import timestamp_literal
from tillhouse.operators.calendar import generate_date_spine
from tillhouse.warehouse import Warehouse

PRIMARY, FALLBACK = "PRIMARY", "FALLBACK"
SUCCESS, FAILED = "SUCCESS", "FAILED"


def record_run(
    warehouse: Warehouse, run_type: str, run_at: datetime, error: str | None
) -> None:
    """Append a run log entry with the load's status and the resulting row count of each Bronze table."""
    log_table = warehouse.run_log()
    base_manifest = log_table.manifest()
    max_run_id_df = log_table.read(base_manifest).agg(F.max("run_id").alias("run_id"))
    row_counts = [
        warehouse.bronze(dataset)
        .read()
        .agg(F.count("*"))
        .scalar()
        .alias(f"{dataset.name}_rows")
        for dataset in DATASETS
    ]
    entry_df = max_run_id_df.select(
        (F.coalesce("run_id", F.lit(0)) + 1).alias("run_id"),
        timestamp_literal(run_at).alias("run_timestamp"),
        F.lit(run_type).alias("run_type"),
        F.lit(SUCCESS if error is None else FAILED).alias("status"),
        *row_counts,
        F.lit(error).cast("string").alias("error_message"),
    )
    log_table.append(entry_df, base=base_manifest)


def run_date_column() -> Column:
    """Return the stored ``run_timestamp`` cast to a date."""
    return F.col("run_timestamp").cast("date")


def is_success(run_type: str | None = None) -> Column:
    """Return a predicate matching successful runs, optionally restricted to ``run_type``."""
    success = F.col("status") == SUCCESS
    return success if run_type is None else success & (F.col("run_type") == run_type)


def has_successful_run(
    log_df: DataFrame, run_date: date, run_type: str | None = None
) -> bool:
    return not log_df.filter(
        (run_date_column() == run_date) & is_success(run_type)
    ).isEmpty()


def fill_missing_run_dates(log_df: DataFrame) -> DataFrame:
    """Add ``run_date`` to the log, plus an otherwise null row for each date in its range that has no run."""
    with_date_df = log_df.withColumn("run_date", run_date_column())
    return generate_date_spine(with_date_df, "run_date").join(
        with_date_df, "run_date", "left"
    )


def evaluate_run_conditions(log_df: DataFrame) -> DataFrame:
    """Return, for each date in the log's range, whether the fallback load, full rebuild and alert were due."""
    return (
        fill_missing_run_dates(log_df)
        .groupBy("run_date")
        .agg(
            F.count("run_timestamp").alias("runs"),
            (F.count_if(is_success(PRIMARY)) == 0).alias("fallback_due"),
            (F.count_if(is_success(FALLBACK)) > 0).alias("rebuild_due"),
            (F.count_if(is_success()) == 0).alias("alert_due"),
        )
    )
