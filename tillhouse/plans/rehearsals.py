"""Dry runs of the production jobs against an extract in a scratch warehouse.

A dry run shows what a job would do to real data without modifying it. Bronze and the run log are registered in
place, the archived deliveries are written back out as landing files, and the job then runs as it would in production.
Each dry run takes the extract's directory as ``root``.
"""

from collections.abc import Iterable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.datasets import (
    DATASETS,
    DIMENSIONS,
    FACTS,
    INVENTORY,
    PRODUCT,
    STORE,
    TRANSACTIONS,
    Dataset,
)
from tillhouse.defaults import (
    BATCH_START,
    DIMENSION_CHANGE,
    FACT_RUNS,
    FALLBACK_RUN,
    FAULTY_DELIVERY_DATE,
    FEED_RESET,
    FIRST_DAY,
    LAST_DAY,
    PRIMARY_RUNS,
    SNAPSHOT_RUNS,
)
from tillhouse.functions.clock import (
    PRIMARY_TIME,
    timestamp_literal,
    scheduled_run_time,
)
from tillhouse.layers import ExtractLayers
from tillhouse.operators.combine import union_with_labels, union_all
from tillhouse.plans import bronze, corrections, daily, maintenance, silver
from tillhouse.plans.gold import MartJob, get_gold_table, stage_mart
from tillhouse.plans.marts import DAILY_SALES, INVENTORY_HEALTH, MARTS, PRODUCT_SALES
from tillhouse.plans.run_log import PRIMARY
from tillhouse.plans.validation import validate_silver
from tillhouse.reports.landing import compute_load_latency
from tillhouse.reports.volumes import (
    VOLUMES_SCHEMA,
    by_layer,
    compare_days,
    compare_keys,
    redescribed_days,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.extract import ParquetExtract
from tillhouse.sources.layout import daily_pattern, history_pattern
from tillhouse.sources.table import distinct_dates
from tillhouse.warehouse import Warehouse

# Common schema used to union rows from all three marts.
_COMBINED_MART_SCHEMA = """
    business_date date, store_id string, sku_id string, channel_id string, store_name string, city string,
    region string, country string, store_type string, style_desc string, division_desc string, department_desc string,
    class_desc string, brand string, product_status string, color_desc string, size string, units bigint,
    total_revenue double
"""


def clone_warehouse(
    spark: SparkSession,
    root: str,
    until: datetime = datetime.max,
    datasets: Sequence[Dataset] = DATASETS,
    merged: bool = False,
) -> Warehouse:
    """Create a scratch warehouse with the extract's Bronze tables, run log and daily files arriving up to ``until``.

    With ``merged``, the Silver facts are also brought up to date, as they are before a daily run.
    """
    extract, warehouse = _create_extract_and_warehouse(spark, root)

    def register_dataset(dataset: Dataset) -> None:
        bronze.register_existing_bronze(
            warehouse.bronze(dataset), dataset, extract.bronze_path(dataset)
        )
        if merged and dataset in FACTS:
            silver.rebuild_silver(warehouse, dataset)

    deliver_files = partial(
        _deliver_landing_files, extract, warehouse, map(daily_pattern, datasets), until
    )
    run_concurrently(
        spark,
        [deliver_files, *[partial(register_dataset, dataset) for dataset in datasets]],
    )
    warehouse.run_log().adopt(extract.path("run_log"))
    return warehouse


def split_by_load_time(rows: DataFrame, at: datetime) -> tuple[DataFrame, DataFrame]:
    """Split Bronze rows into those loaded before ``at`` and those loaded at or after it."""
    is_before_cutoff = F.col("_loaded_at") < timestamp_literal(at)
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)


def daily_primary_run(
    spark: SparkSession, root: str, run_at: datetime = PRIMARY_RUNS[0]
) -> DataFrame:
    """Execute one primary run end to end and return the data volumes of all layers."""
    warehouse = clone_warehouse(spark, root, run_at, merged=True)
    daily.run_primary(warehouse, run_at)
    return maintenance.volumes(warehouse)


def daily_fallback_run(
    spark: SparkSession, root: str, run_at: datetime = FALLBACK_RUN
) -> DataFrame:
    """Return the data volumes of all layers after the afternoon fallback run, or no rows if it was not needed."""
    warehouse = clone_warehouse(spark, root, run_at)
    if daily.run_fallback(warehouse, run_at) is None:
        return spark.createDataFrame([], VOLUMES_SCHEMA)
    return maintenance.volumes(warehouse)


def daily_runs_catch_up(
    spark: SparkSession,
    root: str,
    first_day: date = FIRST_DAY,
    last_day: date = LAST_DAY,
) -> DataFrame:
    """Return the daily sales mart after catching up on several days of late, missing and redelivered files."""
    warehouse = clone_warehouse(spark, root, merged=True)
    daily.catch_up(warehouse, first_day, last_day)
    return get_gold_table(warehouse, DAILY_SALES).read()


def history_backfill(
    spark: SparkSession, root: str, run_at: datetime = PRIMARY_RUNS[0]
) -> DataFrame:
    """Backfill an empty warehouse from the history export and return the data volumes of all layers."""
    warehouse = Warehouse.scratch(spark)
    _deliver_landing_files(
        ParquetExtract(spark, root), warehouse, map(history_pattern, DATASETS)
    )
    maintenance.backfill(warehouse, run_at)
    return maintenance.volumes(warehouse)


def silver_gold_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild Silver and Gold from Bronze alone and return the data volumes of all layers."""
    warehouse = _create_warehouse_from_bronze(spark, root)
    maintenance.rebuild(warehouse)
    return maintenance.volumes(warehouse)


def dimension_snapshot_repair(
    spark: SparkSession, root: str, day: date = FIRST_DAY
) -> DataFrame:
    """Compare rows and keys of the Bronze and Silver dimensions before and after a repair from one day's snapshots."""
    warehouse = clone_warehouse(spark, root, datasets=DIMENSIONS)
    run_concurrently(
        spark,
        [
            partial(silver.rebuild_silver, warehouse, dimension)
            for dimension in DIMENSIONS
        ],
    )
    tables = maintenance.stored_tables(warehouse)
    key_columns = {
        (layer, dimension.name): dimension.key
        for layer in ("bronze", "silver")
        for dimension in DIMENSIONS
    }
    before_dfs = {label: tables[label].read() for label in key_columns}
    maintenance.repair_dimensions(warehouse, day, scheduled_run_time(day, PRIMARY_TIME))
    return by_layer(
        {
            label: compare_keys(before_dfs[label], tables[label].read(), *key)
            for label, key in key_columns.items()
        }
    )


def bronze_daily_load_log(
    spark: SparkSession, root: str, runs: Sequence[datetime] = PRIMARY_RUNS
) -> DataFrame:
    """Return the run log entries added by a series of primary Bronze loads."""
    warehouse = clone_warehouse(spark, root)
    start_version = warehouse.run_log().version
    for run_at in runs:
        daily.load_and_log(warehouse, PRIMARY, run_at)
    return warehouse.run_log().added_since(start_version)


def bronze_load_transactions(
    spark: SparkSession, root: str, runs: Sequence[datetime] = FACT_RUNS
) -> DataFrame:
    """Return the rows appended to Bronze transactions by a series of loads. Each file is loaded once."""
    return _append_files(spark, root, TRANSACTIONS, runs)


def bronze_load_inventory(
    spark: SparkSession, root: str, runs: Sequence[datetime] = FACT_RUNS
) -> DataFrame:
    """Return the rows appended to Bronze inventory by a series of loads. Each file is loaded once."""
    return _append_files(spark, root, INVENTORY, runs)


def fact_load_latency(
    spark: SparkSession, root: str, runs: Sequence[datetime] = PRIMARY_RUNS
) -> DataFrame:
    """Return each fact file's load latency under the given schedule and whether it meets the 30-minute target."""
    warehouse = clone_warehouse(spark, root, datasets=FACTS)
    for run_at in runs:
        bronze.load_bronze(warehouse, run_at, FACTS)
    latency_dfs = {
        fact.name: compute_load_latency(
            warehouse.landing, warehouse.bronze(fact), fact, runs
        )
        for fact in FACTS
    }
    return union_with_labels(latency_dfs, "table_name")


def bronze_swap_product(
    spark: SparkSession, root: str, runs: Sequence[datetime] = SNAPSHOT_RUNS
) -> DataFrame:
    """Return the Bronze product table after daily snapshot swaps. A bad delivery keeps the last good snapshot."""
    return _swap_snapshots(spark, root, PRODUCT, runs)


def bronze_swap_store(
    spark: SparkSession, root: str, runs: Sequence[datetime] = SNAPSHOT_RUNS
) -> DataFrame:
    """Return the Bronze store table after daily snapshot swaps. A bad delivery keeps the last good snapshot."""
    return _swap_snapshots(spark, root, STORE, runs)


def store_history_load_by_header(spark: SparkSession, root: str) -> DataFrame:
    """Read the store history files in one load, matching columns by header to support both old and new schemas."""
    warehouse = Warehouse.scratch(spark)
    _deliver_landing_files(
        ParquetExtract(spark, root), warehouse, [history_pattern(STORE)]
    )
    return bronze.read_files_by_header(
        warehouse.landing, STORE, warehouse.landing.find(history_pattern(STORE))
    )


def silver_transactions_full(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and return Silver transactions: the latest version of each line, with five quality flags."""
    return _rebuild_silver(spark, root, TRANSACTIONS)


def silver_inventory_full(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and return Silver inventory: the latest version of each daily record, with four quality flags."""
    return _rebuild_silver(spark, root, INVENTORY)


def silver_product_full(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and return the Silver product table: one row per SKU, with three quality flags."""
    return _rebuild_silver(spark, root, PRODUCT)


def silver_store_full(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild and return the Silver store table: one row per store, with four quality flags."""
    return _rebuild_silver(spark, root, STORE)


def silver_transactions_merge(
    spark: SparkSession, root: str, batch_start: datetime = BATCH_START
) -> DataFrame:
    """Return Silver transactions after merging the latest loads as one batch. A correction may change a line's date."""
    return _merge_batch(spark, root, TRANSACTIONS, batch_start)


def silver_inventory_merge_pruned(
    spark: SparkSession, root: str, batch_start: datetime = BATCH_START
) -> DataFrame:
    """Return Silver inventory after merging the latest loads as one batch.

    Only the date partitions in the batch are read and rewritten, so earlier partitions are untouched.
    """
    return _merge_batch(spark, root, INVENTORY, batch_start)


def gold_daily_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Return the daily sales mart: transaction count, units, revenue, cost, profit and discount per day and store."""
    return ExtractLayers(ParquetExtract(spark, root)).gold(DAILY_SALES)


def gold_product_sales_performance(spark: SparkSession, root: str) -> DataFrame:
    """Return the product sales mart: sales metrics per day and SKU, with product attributes."""
    return ExtractLayers(ParquetExtract(spark, root)).gold(PRODUCT_SALES)


def gold_inventory_health(spark: SparkSession, root: str) -> DataFrame:
    """Return the inventory mart: daily inventory rows with store and product attributes and stock status."""
    return ExtractLayers(ParquetExtract(spark, root)).gold(INVENTORY_HEALTH)


def gold_inventory_incremental_refresh(
    spark: SparkSession, root: str, batch_start: datetime = BATCH_START
) -> DataFrame:
    """Refresh only the inventory mart partitions affected by the latest loads and return their rows."""
    layers = ExtractLayers(ParquetExtract(spark, root))
    inventory_df = layers.bronze(INVENTORY)
    initial_df, batch_df = split_by_load_time(inventory_df, batch_start)
    dimension_dfs = layers.dimensions(INVENTORY_HEALTH)
    mart_table = get_gold_table(layers.warehouse, INVENTORY_HEALTH)
    mart_table.replace(
        stage_mart(
            mart_table,
            INVENTORY_HEALTH,
            silver.to_silver_by_date(initial_df, INVENTORY),
            dimension_dfs,
        )
    )
    affected_dates = distinct_dates(batch_df, INVENTORY.date_column)
    maintenance.restate_stock_dates(
        mart_table, inventory_df, *dimension_dfs, affected_dates
    )
    return mart_table.read(dates=affected_dates)


def gold_refresh_after_dimension_change(
    spark: SparkSession, root: str, changed_at: datetime = DIMENSION_CHANGE
) -> DataFrame:
    """Replace older dimensions with the latest snapshots and return all three marts for the dates that changed."""
    warehouse = _create_warehouse_from_bronze(spark, root)

    def build_initial_silver(dataset: Dataset) -> None:
        bronze_df = warehouse.bronze(dataset).read()
        initial_df = (
            bronze_df
            if dataset in FACTS
            else split_by_load_time(bronze_df, changed_at)[0]
        )
        silver.replace_silver(warehouse.silver(dataset), initial_df, dataset)

    run_concurrently(
        spark, [partial(build_initial_silver, dataset) for dataset in DATASETS]
    )
    run_concurrently(spark, [MartJob(warehouse, mart).rebuild for mart in MARTS])
    before_dfs = {mart: get_gold_table(warehouse, mart).read() for mart in MARTS}
    corrections.apply_latest_snapshots(warehouse)
    changed_dfs = {
        mart.name: redescribed_days(
            before_df, get_gold_table(warehouse, mart).read(), mart.fact.date_column
        )
        for mart, before_df in before_dfs.items()
    }
    return union_with_labels(
        {
            name: df.to(StructType.fromDDL(_COMBINED_MART_SCHEMA))
            for name, df in changed_dfs.items()
        },
        "mart",
    )


def faulty_delivery_withdrawal(
    spark: SparkSession, root: str, day: date = FAULTY_DELIVERY_DATE
) -> DataFrame:
    """Compare daily row counts and units in the Silver facts and marts before and after withdrawing one day's files."""
    warehouse = _create_warehouse_from_bronze(spark, root)
    maintenance.rebuild(warehouse)
    tables = maintenance.stored_tables(warehouse)
    date_columns = {("silver", fact.name): fact.date_column for fact in FACTS}
    date_columns |= {("gold", mart.name): mart.fact.date_column for mart in MARTS}
    before_dfs = {label: tables[label].read() for label in date_columns}
    files_df = union_all(
        warehouse.bronze(fact).read().select("_source_file") for fact in FACTS
    )
    faulty_files_df = files_df.filter(
        F.col("_source_file").startswith(f"{day}/")
    ).distinct()
    corrections.withdraw_files(
        warehouse, [path for (path,) in faulty_files_df.collect()]
    )
    return by_layer(
        {
            label: compare_days(
                before_dfs[label], tables[label].read(), date_columns[label]
            )
            for label in date_columns
        }
    )


def silver_merge_validation(
    spark: SparkSession, root: str, pending_from: datetime = FEED_RESET
) -> DataFrame:
    """Validate the Silver facts against a rebuild, before and after merging the loads since ``pending_from``."""
    extract, warehouse = _create_extract_and_warehouse(spark, root)

    def prepare_backlog(fact: Dataset) -> None:
        initial_df, pending_df = split_by_load_time(extract.bronze(fact), pending_from)
        warehouse.bronze(fact).append(initial_df)
        silver.rebuild_silver(warehouse, fact)
        warehouse.bronze(fact).append(pending_df)

    run_concurrently(spark, [partial(prepare_backlog, fact) for fact in FACTS])
    before_df = validate_silver(warehouse)
    run_concurrently(
        spark, [partial(silver.merge_pending, warehouse, fact) for fact in FACTS]
    )
    results_df = union_with_labels(
        {"before": before_df, "after": validate_silver(warehouse)}, "stage"
    )
    return results_df.select("table_name", "stage", *before_df.columns[1:])


def _create_extract_and_warehouse(
    spark: SparkSession, root: str
) -> tuple[ParquetExtract, Warehouse]:
    """Return the extract and an empty warehouse with shuffles sized for the extract's tables."""
    extract = ParquetExtract(spark, root)
    return extract, Warehouse.scratch(extract.spark)


def _create_warehouse_from_bronze(spark: SparkSession, root: str) -> Warehouse:
    extract, warehouse = _create_extract_and_warehouse(spark, root)
    for dataset in DATASETS:
        warehouse.bronze(dataset).adopt(extract.bronze_path(dataset))
    return warehouse


def _deliver_landing_files(
    extract: ParquetExtract,
    warehouse: Warehouse,
    patterns: Iterable[str],
    until: datetime = datetime.max,
) -> None:
    warehouse.landing = extract.deliver(f"{warehouse.root}/landing", patterns, until)


def _append_files(
    spark: SparkSession, root: str, fact: Dataset, runs: Sequence[datetime]
) -> DataFrame:
    warehouse = clone_warehouse(spark, root, datasets=[fact])
    start_version = warehouse.bronze(fact).version
    for run_at in runs:
        bronze.load_bronze(warehouse, run_at, [fact])
    return warehouse.bronze(fact).added_since(start_version)


def _swap_snapshots(
    spark: SparkSession, root: str, dimension: Dataset, runs: Sequence[datetime]
) -> DataFrame:
    warehouse = clone_warehouse(spark, root, datasets=[dimension])
    for run_at in runs:
        bronze.load_bronze(warehouse, run_at, [dimension])
    return warehouse.bronze(dimension).read()


def _rebuild_silver(spark: SparkSession, root: str, dataset: Dataset) -> DataFrame:
    table = Warehouse.scratch(spark).silver(dataset)
    silver.replace_silver(table, ParquetExtract(spark, root).bronze(dataset), dataset)
    return table.read().drop(silver.STAGED_AT)


def _merge_batch(
    spark: SparkSession, root: str, fact: Dataset, batch_start: datetime
) -> DataFrame:
    initial_df, batch_df = split_by_load_time(
        ParquetExtract(spark, root).bronze(fact), batch_start
    )
    table = Warehouse.scratch(spark).silver(fact)
    silver.replace_silver(table, initial_df, fact)
    silver.merge_into_silver(table, batch_df, fact)
    return table.read().drop(silver.STAGED_AT)
