"""Reports on the run log and task history. Both grow by only a few rows per day, regardless of data volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import DIMENSIONS
from tillhouse.functions.clock import whole_seconds_between
from tillhouse.operators.ranking import top_n
from tillhouse.plans.run_log import is_success
from tillhouse.plans.task_log import FAILED, SKIPPED, SUCCEEDED


def get_latest_load(run_log: DataFrame) -> DataFrame:
    """Return the latest load's date, type and status and the last success time, or no rows if the log is empty."""
    summary = run_log.agg(
        F.max(F.struct("run_timestamp", "run_id", "run_type", "status")).alias("last"),
        F.max(F.when(is_success(), F.col("run_timestamp"))).alias("last_success_at"),
    )
    last_load_date = F.col("last.run_timestamp").cast("date").alias("last_load_date")
    return summary.dropna(subset="last").select(
        last_load_date, "last.run_type", "last.status", "last_success_at"
    )


def get_recent_runs(run_log: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest loads with the store and product row counts, which should remain stable."""
    runs = run_log.select(
        "run_id", "run_timestamp", "run_type", "status", "store_rows", "product_rows"
    )
    return top_n(runs, [F.desc("run_timestamp"), F.desc("run_id")], count, "recency")


def check_dimension_growth(
    run_log: DataFrame, max_growth_factor: float = 1.5, lookback_runs: int = 30
) -> DataFrame:
    """Compute dimension row count changes for each successful run and flag accumulating snapshots.

    A run is flagged if a row count exceeds ``max_growth_factor`` times its minimum over the previous
    ``lookback_runs`` successful runs.
    """
    run_window = Window.orderBy("run_timestamp", "run_id")
    row_counts = {
        dimension.name: F.col(f"{dimension.name}_rows") for dimension in DIMENSIONS
    }
    growth_flags = [
        count
        > max_growth_factor
        * F.min(count).over(run_window.rowsBetween(-lookback_runs, -1))
        for count in row_counts.values()
    ]
    return run_log.filter(is_success()).select(
        "run_id",
        "run_timestamp",
        *row_counts.values(),
        *[
            (count - F.lag(count).over(run_window)).alias(f"{name}_change")
            for name, count in row_counts.items()
        ],
        F.greatest(F.lit(False), *growth_flags).alias("piling_up"),
    )


def get_task_durations(
    task_runs: DataFrame, task_name: str, lookback_hours: int = 4
) -> DataFrame:
    """Return a task's recent runs, newest first, with their durations in seconds.

    ``lookback_hours`` is measured from the latest scheduled time in the task history.
    """
    cutoff = task_runs.agg(
        F.max("scheduled_time") - F.make_dt_interval(hours=F.lit(lookback_hours))
    ).scalar()
    duration = whole_seconds_between(F.col("scheduled_time"), F.col("completed_time"))
    recent_runs = task_runs.filter(
        (F.col("task_name") == task_name) & (F.col("scheduled_time") >= cutoff)
    )
    return recent_runs.orderBy(F.desc("scheduled_time")).select(
        "task_name",
        "task_state",
        "scheduled_time",
        "completed_time",
        duration.alias("duration_sec"),
        "error_message",
    )


def summarize_task_states(task_runs: DataFrame) -> DataFrame:
    """Summarize each task's latest run, failed and skipped run counts, and duration of successful runs."""
    state = F.col("task_state")
    latest_run = F.max(F.struct("scheduled_time", "task_state"))
    success_duration = F.when(
        state == SUCCEEDED,
        whole_seconds_between(F.col("scheduled_time"), F.col("completed_time")),
    )
    return task_runs.groupBy("task_name").agg(
        latest_run["task_state"].alias("last_state"),
        latest_run["scheduled_time"].alias("last_scheduled_time"),
        F.count("*").alias("runs"),
        F.count_if(state == FAILED).alias("failed_runs"),
        F.count_if(state == SKIPPED).alias("skipped_runs"),
        F.avg(success_duration).alias("mean_duration_sec"),
        F.max(success_duration).alias("longest_duration_sec"),
    )
