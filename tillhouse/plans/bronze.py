"""Bronze layer: raw rows, typed but not cleaned, with source file and load time lineage."""

import re
from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import DATASETS, FACTS, Dataset
from tillhouse.functions.clock import business_date, business_day, timestamp_literal
from tillhouse.functions.retail import snapshot_date
from tillhouse.functions.text import ISO_DATE
from tillhouse.session import submit_and_wait
from tillhouse.sources.delimited import select_valid_rows, parse_fields_by_header
from tillhouse.sources.landing import Landing
from tillhouse.sources.layout import daily_path, daily_pattern
from tillhouse.sources.table import Table
from tillhouse.warehouse import Warehouse

# Metadata key for the files loaded into a fact table. The list is committed atomically with their rows.
LOADED_FILES_KEY = "loaded_files"
# Metadata key for a dimension's snapshot date, which prevents an older snapshot from overwriting a newer one.
SNAPSHOT_DAY_KEY = "snapshot_day"

# Callback that commits staged rows to their table.
_Commit = Callable[[], None]


def load_bronze(
    warehouse: Warehouse, run_at: datetime, datasets: Sequence[Dataset] = DATASETS
) -> None:
    """Ingest the files that have arrived by ``run_at``.

    Fact tables append every daily file not yet loaded, including late arrivals. Dimensions are overwritten with the
    business day's file. The stored snapshot is kept if it is newer, or if that file is missing, late or unreadable.

    Datasets are staged concurrently but committed in the order given. If one fails, earlier commits are kept,
    while its table and all later tables remain unchanged.
    """
    landing = warehouse.landing.listed()

    def stage_dataset(dataset: Dataset) -> _Commit | None:
        stage_fn = _stage_new_files if dataset in FACTS else _stage_snapshot
        return stage_fn(warehouse.bronze(dataset), landing, dataset, run_at)

    for future in submit_and_wait(
        warehouse.spark, [partial(stage_dataset, dataset) for dataset in datasets]
    ):
        if commit := future.result():
            commit()


def reload_files(
    table: Table, landing: Landing, dataset: Dataset, paths: list[str], run_at: datetime
) -> None:
    """Overwrite a table with the given files, even if already loaded, and reset its load history to those files."""
    file_dates = [
        date_match[0] for path in paths if (date_match := re.match(ISO_DATE, path))
    ]
    load_history = (
        {LOADED_FILES_KEY: paths}
        if dataset in FACTS
        else {SNAPSHOT_DAY_KEY: max(file_dates, default=None)}
    )
    table.replace(read_files(landing, dataset, paths, run_at), load_history)


def register_existing_bronze(table: Table, dataset: Dataset, parquet_path: str) -> None:
    """Register existing Bronze Parquet data in place. For fact tables, mark the source files as loaded.

    Registered rows do not appear in the change feed, so Silver must be rebuilt once afterwards.
    """
    bronze_df = table.spark.read.schema(dataset.bronze_schema).parquet(parquet_path)
    table.adopt(parquet_path, infer_load_history(bronze_df, dataset))


def infer_load_history(bronze_df: DataFrame, dataset: Dataset) -> dict:
    """Infer the load history from Bronze lineage columns and return it as table metadata."""
    if dataset in FACTS:
        return {
            LOADED_FILES_KEY: sorted(
                path
                for (path,) in bronze_df.select("_source_file").distinct().collect()
            )
        }
    valid_snapshots_df = bronze_df.filter(
        snapshot_date() <= business_date(F.col("_loaded_at"))
    )
    return {
        SNAPSHOT_DAY_KEY: valid_snapshots_df.agg(
            F.max(snapshot_date()).cast("string")
        ).first()[0]
    }


def list_pending_files(
    landing: Landing, dataset: Dataset, load_history: dict, run_at: datetime
) -> list[str]:
    """List the files to ingest at ``run_at``, given a table's load history."""
    if dataset in FACTS:
        return sorted(
            set(landing.find(daily_pattern(dataset), run_at))
            - set(load_history.get(LOADED_FILES_KEY, []))
        )
    run_date = business_day(run_at)
    is_outdated = run_date.isoformat() < (load_history.get(SNAPSHOT_DAY_KEY) or "")
    return (
        []
        if is_outdated
        else landing.find(re.escape(daily_path(dataset, run_date)), run_at)
    )


def read_files(
    landing: Landing, dataset: Dataset, paths: Collection[str], loaded_at: datetime
) -> DataFrame:
    """Read valid records as Bronze rows with a shared load timestamp, mapping fields by position."""
    return select_valid_rows(landing.fields(paths, dataset), dataset).withColumn(
        "_loaded_at", timestamp_literal(loaded_at)
    )


def read_files_by_header(
    landing: Landing, dataset: Dataset, paths: Collection[str]
) -> DataFrame:
    """Read valid records from files with differing schemas, mapping fields by header. Missing columns are null."""
    return select_valid_rows(
        parse_fields_by_header(landing.records(paths), landing.headers(paths), dataset),
        dataset,
    )


def _stage_new_files(
    table: Table, landing: Landing, fact: Dataset, run_at: datetime
) -> _Commit | None:
    base_manifest = table.manifest()
    loaded_files = base_manifest.notes.get(LOADED_FILES_KEY, [])
    pending_files = list_pending_files(landing, fact, base_manifest.notes, run_at)
    if not pending_files:
        return None
    staged = table.stage(read_files(landing, fact, pending_files, run_at))
    return partial(
        table.append,
        staged,
        {LOADED_FILES_KEY: loaded_files + pending_files},
        base_manifest,
    )


def _stage_snapshot(
    table: Table, landing: Landing, dimension: Dataset, run_at: datetime
) -> _Commit | None:
    base_manifest = table.manifest()
    run_date = business_day(run_at)
    pending_files = list_pending_files(landing, dimension, base_manifest.notes, run_at)
    if not pending_files:
        return None
    staged = table.stage(read_files(landing, dimension, pending_files, run_at))
    return (
        partial(
            table.replace,
            staged,
            {SNAPSHOT_DAY_KEY: run_date.isoformat()},
            base_manifest,
        )
        if table.has_rows(staged)
        else None
    )
