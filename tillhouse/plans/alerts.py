"""Alerts for days with no successful load. Alerts are written to an outbox table, not sent."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.upsert import upsert
from tillhouse.plans.run_log import is_success, fill_missing_run_dates, run_date_column
from tillhouse.sources.table import Table
from tillhouse.warehouse import Warehouse

# Template for each run's line in an alert, and the fallback for a missing error message.
_RUN_LINE_TEMPLATE = "Run type: %s | Status: %s | Error: %s | Time: %s"
_DEFAULT_ERROR_MESSAGE = "No new files found in GCS"

_SUBJECT_TEMPLATE = "Retail data load failed on %s"
_BODY_TEMPLATE = "No load succeeded on %s. Its %d logged run(s):\n\n%s\n\nLook for missing files in the landing folder."


def get_outbox_table(warehouse: Warehouse) -> Table:
    return warehouse.table("operations/alert_outbox")


def build_failure_alerts(run_log_df: DataFrame) -> DataFrame:
    """Build one alert for each day in the log's date range with no successful run, including days with no runs."""
    return _aggregate_failed_days(fill_missing_run_dates(run_log_df))


def build_failure_alert_for_day(run_log_df: DataFrame, run_date: date) -> DataFrame:
    """Build the alert for a date with logged runs. The result is empty if any of them succeeded."""
    return _aggregate_failed_days(
        run_log_df.withColumn("run_date", run_date_column()).filter(
            F.col("run_date") == run_date
        )
    )


def upsert_alerts(table: Table, alerts_df: DataFrame) -> None:
    """Add an email subject and body to each alert and upsert by date, replacing any existing alert for that date."""
    alert_date = F.col("alert_date").cast("string")
    email_columns = {
        "subject": F.format_string(_SUBJECT_TEMPLATE, alert_date),
        "body": F.format_string(_BODY_TEMPLATE, alert_date, "runs", "summary"),
    }
    upsert(table, alerts_df.withColumns(email_columns), ["alert_date"])


def _aggregate_failed_days(runs_df: DataFrame) -> DataFrame:
    error_message = F.coalesce("error_message", F.lit(_DEFAULT_ERROR_MESSAGE))
    formatted_time = F.date_format("run_timestamp", "yyyy-MM-dd HH:mm:ss.SSS")
    summary_line = F.format_string(
        _RUN_LINE_TEMPLATE, "run_type", "status", error_message, formatted_time
    ).alias("line")
    entries = F.collect_list(
        F.when(
            F.col("run_timestamp").isNotNull(),
            F.struct("run_timestamp", "run_id", summary_line),
        )
    )
    daily_summary_df = runs_df.groupBy(F.col("run_date").alias("alert_date")).agg(
        F.count("run_timestamp").alias("runs"),
        F.array_join(F.sort_array(entries)["line"], "\n").alias("summary"),
        F.count_if(is_success()).alias("successes"),
    )
    return daily_summary_df.filter(F.col("successes") == 0).drop("successes")
