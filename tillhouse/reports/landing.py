"""Landing folder audits: file catalog, delivery timeliness, header validation and rejected lines."""

from collections.abc import Iterable
from datetime import date, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import DATASETS, Dataset
from tillhouse.functions.clock import (
    FALLBACK_TIME,
    PRIMARY_TIME,
    business_date,
    days_between,
    timestamp_literal,
    scheduled_run_time,
    whole_seconds_between,
)
from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.text import count_fields, full_match
from tillhouse.operators.combine import combine_single_row_frames, union_all
from tillhouse.plans.bronze import LOADED_FILES_KEY
from tillhouse.plans.run_log import FALLBACK, PRIMARY
from tillhouse.sources.delimited import (
    parse_fields_by_position,
    parse_header_names,
    cast_fields,
)
from tillhouse.sources.landing import Landing
from tillhouse.sources.layout import classify_files, daily_path, daily_pattern
from tillhouse.sources.table import Table

LOAD_SLA_MINUTES = 30


def build_file_catalog(
    landing: Landing, bronze_tables: Iterable[DataFrame]
) -> DataFrame:
    """List each file with the load that would ingest it, its line count, and whether Bronze has rows from it."""
    line_counts = (
        landing.lines(landing.arrivals())
        .groupBy("file_path")
        .agg(F.count("*").alias("line_count"))
    )
    source_files = union_all(
        table.select(F.col("_source_file").alias("file_path"))
        for table in bronze_tables
    )
    return (
        classify_files(landing.files().select("file_path"))
        .join(line_counts, "file_path", "left")
        .join(
            source_files.distinct().withColumn("already_loaded", F.lit(True)),
            "file_path",
            "left",
        )
        .fillna({"line_count": 0, "already_loaded": False})
    )


def check_deliveries(landing: Landing, first_day: date, last_day: date) -> DataFrame:
    """Report the delivery status and data line count of the expected file for each day and dataset.

    The status is the first run the file arrived in time for, otherwise LATE or MISSING.
    """
    expected_files = [
        {
            "file_date": day,
            "dataset": dataset.label,
            "file_path": daily_path(dataset, day),
            "primary_run": scheduled_run_time(day, PRIMARY_TIME).isoformat(),
            "fallback_run": scheduled_run_time(day, FALLBACK_TIME).isoformat(),
        }
        for day in days_between(first_day, last_day)
        for dataset in DATASETS
    ]
    delivered_paths = landing.arrivals().keys() & {
        file["file_path"] for file in expected_files
    }
    arrived_at = F.col("arrived_at")
    delivery_status = (
        F.when(arrived_at.isNull(), "MISSING")
        .when(arrived_at <= F.col("primary_run").cast("timestamp_ntz"), PRIMARY)
        .when(arrived_at <= F.col("fallback_run").cast("timestamp_ntz"), FALLBACK)
        .otherwise("LATE")
    )
    return (
        landing.spark.createDataFrame(pa.Table.from_pylist(expected_files))
        .join(landing.files(), "file_path", "left")
        .join(
            landing.records(delivered_paths).groupBy("file_path").count(),
            "file_path",
            "left",
        )
        .select(
            "file_date",
            "dataset",
            F.col("file_path").alias("expected_path"),
            arrived_at,
            business_date(arrived_at).alias("arrival_date"),
            delivery_status.alias("delivery"),
            F.zeroifnull("count").alias("data_lines"),
        )
    )


def compute_load_latency(
    landing: Landing,
    bronze: Table,
    fact: Dataset,
    run_times: Iterable[datetime],
    sla_minutes: int = LOAD_SLA_MINUTES,
) -> DataFrame:
    """Compute the arrival-to-load latency of each daily file of a fact table, given the loads' ``run_times``.

    ``status`` is LOADED, NO ROWS (processed, but no line could be parsed) or WAITING (no load time or latency yet).
    """
    file_loads = bronze.read().groupBy(F.col("_source_file").alias("file_path"))
    file_loads = file_loads.agg(
        F.min("_loaded_at").alias("loaded_at"), F.count("*").alias("row_count")
    )
    is_processed = F.col("file_path").isin(
        bronze.manifest().notes.get(LOADED_FILES_KEY, [])
    )
    run_times_array = F.array([timestamp_literal(run_at) for run_at in run_times]).cast(
        "array<timestamp_ntz>"
    )
    first_run_at = F.array_min(
        F.filter(run_times_array, lambda run_at: run_at >= F.col("arrived_at"))
    )
    loaded_at = F.coalesce("loaded_at", F.when(is_processed, first_run_at))
    latency_minutes = whole_seconds_between(F.col("arrived_at"), loaded_at) / 60
    daily_files = landing.files().filter(
        full_match(F.col("file_path"), daily_pattern(fact))
    )
    return daily_files.join(file_loads, "file_path", "left").withColumns(
        {
            "loaded_at": loaded_at,
            "row_count": F.zeroifnull("row_count"),
            "wait_minutes": latency_minutes,
            "within_goal": latency_minutes <= sla_minutes,
            "status": F.when(F.col("row_count") > 0, "LOADED")
            .when(is_processed, "NO ROWS")
            .otherwise("WAITING"),
        }
    )


def check_headers(landing: Landing) -> DataFrame:
    """Compare each loadable file's header with its declared schema. Loads parse by position and ignore headers."""
    columns_by_dataset = F.create_map(
        *[
            F.lit(item)
            for dataset in DATASETS
            for item in (dataset.label, dataset.columns)
        ]
    )
    actual = F.col("names")
    expected = columns_by_dataset[F.col("dataset")]

    def format_difference(left: Column, right: Column) -> Column:
        return F.array_join(
            F.filter(left, lambda name: ~F.array_contains(right, name)), ","
        )

    paths = [
        path for paths in _loadable_paths_by_dataset(landing).values() for path in paths
    ]
    return classify_files(parse_header_names(landing.headers(paths))).select(
        "file_path",
        "dataset",
        F.size(actual).cast("bigint").alias("header_fields"),
        F.size(expected).cast("bigint").alias("expected_fields"),
        format_difference(expected, actual).alias("missing_columns"),
        format_difference(actual, expected).alias("extra_columns"),
        (actual == expected).alias("header_matches"),
    )


def find_rejected_lines(landing: Landing) -> DataFrame:
    """Return the raw lines that a load rejects, each with the first column that failed to parse."""
    parsed_lines = union_all(
        cast_fields(
            parse_fields_by_position(landing.records(paths), dataset), dataset
        ).select("file_path", "line_text", "unreadable_column")
        for dataset, paths in _loadable_paths_by_dataset(landing).items()
    )
    return parsed_lines.dropna(subset="unreadable_column")


def build_reject_report(landing: Landing, rejected_lines: DataFrame) -> DataFrame:
    """Count accepted lines, rejected lines, and lines with too few or too many fields in each loadable file."""
    field_count = count_fields(F.col("line_text"))
    field_count_diffs = union_all(
        landing.records(paths).select(
            "file_path", (field_count - len(dataset.columns)).alias("surplus")
        )
        for dataset, paths in _loadable_paths_by_dataset(landing).items()
    )
    line_counts = (
        field_count_diffs.unionByName(
            rejected_lines.select("file_path", "unreadable_column"),
            allowMissingColumns=True,
        )
        .groupBy("file_path")
        .agg(
            F.count("surplus").alias("data_lines"),
            (F.count("surplus") - F.count("unreadable_column")).alias("loaded_lines"),
            F.count("unreadable_column").alias("rejected_lines"),
            F.count_if(F.col("surplus") < 0).alias("short_lines"),
            F.count_if(F.col("surplus") > 0).alias("long_lines"),
        )
    )
    return (
        _list_loadable_files(landing).join(line_counts, "file_path", "left").fillna(0)
    )


def preview_load(
    pending_paths: list[str],
    header_report: DataFrame,
    reject_report: DataFrame,
    bronze: DataFrame,
    dataset: Dataset,
) -> DataFrame:
    """Return a single-row dry-run summary of loading ``pending_paths``, based on the header and reject reports."""
    is_pending = F.col("file_path").isin(pending_paths)
    loaded_lines = F.col("loaded_lines")
    rows_before = F.col("rows_before")
    metrics = combine_single_row_frames(
        header_report.filter(is_pending).agg(
            F.count_if(~F.col("header_matches")).alias("bad_headers")
        ),
        reject_report.filter(is_pending).agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("loaded_lines", "rejected_lines")
            ]
        ),
        bronze.agg(F.count("*").alias("rows_before")),
    )
    action, rows_after = (
        ("APPEND", rows_before + loaded_lines)
        if dataset.date_column
        else ("REPLACE", loaded_lines)
    )
    return metrics.select(
        F.lit(len(pending_paths)).cast("bigint").alias("files_due"),
        *["bad_headers", "loaded_lines", "rejected_lines"],
        F.when(loaded_lines == 0, "KEEP").otherwise(action).alias("action"),
        rows_before,
        F.when(loaded_lines == 0, rows_before)
        .otherwise(rows_after)
        .alias("rows_after"),
    )


def _list_loadable_files(landing: Landing) -> DataFrame:
    return classify_files(landing.files()).select("file_path", "dataset").dropna()


def _loadable_paths_by_dataset(landing: Landing) -> dict[Dataset, list[str]]:
    files = _list_loadable_files(landing).collect()
    return {
        dataset: [file.file_path for file in files if file.dataset == dataset.label]
        for dataset in DATASETS
    }
