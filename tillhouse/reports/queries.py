"""Named report entry points. Each reads its inputs from the root path of a warehouse or an extract."""

import re
from collections.abc import Callable, Iterable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.datasets import (
    DATASETS,
    FACTS,
    INVENTORY,
    PRODUCT,
    STORE,
    TRANSACTIONS,
    Dataset,
)
from tillhouse.functions.clock import (
    PRIMARY_TIME,
    business_day,
    scheduled_run_time,
    utc_now,
)
from tillhouse.layers import open_layers
from tillhouse.operators.combine import union_with_labels
from tillhouse.plans import alerts, run_log
from tillhouse.plans.bronze import list_pending_files
from tillhouse.plans.marts import DAILY_SALES, INVENTORY_HEALTH, MARTS, PRODUCT_SALES
from tillhouse.reports import dashboard, landing, loads, quality, runs, stores
from tillhouse.session import run_concurrently
from tillhouse.sources.layout import daily_path

_LINE_METRIC_COLUMNS = (
    "transaction_date",
    "quantity_sold",
    "total_extended_line_amount",
)


def dash_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Return the date, type and status of the latest load."""
    return runs.get_latest_load(open_layers(spark, root).run_log())


def dash_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Return revenue, gross profit, margin, units sold and the number of operating stores."""
    layers = open_layers(spark, root)
    return dashboard.compute_kpis(
        layers.gold(DAILY_SALES), layers.silver(STORE, "store_id", "store_status")
    )


def dash_revenue_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Return daily revenue for the full history."""
    return dashboard.compute_daily_revenue(open_layers(spark, root).gold(DAILY_SALES))


def dash_top_stores(spark: SparkSession, root: str) -> DataFrame:
    """Return the top ten stores by revenue."""
    return dashboard.get_top_stores(open_layers(spark, root).gold(DAILY_SALES))


def dash_top_brands(spark: SparkSession, root: str) -> DataFrame:
    """Return the top ten brands by units sold."""
    return dashboard.get_top_brands(open_layers(spark, root).gold(PRODUCT_SALES))


def dash_stock_shares(spark: SparkSession, root: str) -> DataFrame:
    """Return the out-of-stock and low-stock percentages, overall and for the latest day."""
    return dashboard.compute_stock_status_shares(
        open_layers(spark, root).gold(INVENTORY_HEALTH)
    )


def dash_task_states(spark: SparkSession, root: str) -> DataFrame:
    """Return each task's latest state, failure count and mean duration for the operations panel."""
    return runs.summarize_task_states(open_layers(spark, root).task_runs())


def coverage_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summarize the date range, fact row counts, SKU count, stores by status, revenue and margin."""
    layers = open_layers(spark, root)
    return dashboard.summarize_coverage(
        layers.silver(TRANSACTIONS, "transaction_date"),
        layers.silver(INVENTORY, *INVENTORY.key),
        layers.silver(PRODUCT, "sku_id"),
        layers.silver(STORE, "store_id", "store_status"),
        layers.figures(DAILY_SALES),
    )


def dq_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Count passing and failing Silver rows for all sixteen quality flags."""
    layers = open_layers(spark, root)
    return _union_table_reports(
        DATASETS,
        lambda dataset: quality.build_scorecard(
            layers.silver(dataset, *dataset.flags), dataset
        ),
    )


def dq_quarantine_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the transaction lines that fail a check, with the reasons. They also remain in Silver."""
    layers = open_layers(spark, root)
    transactions = layers.silver(
        TRANSACTIONS,
        *TRANSACTIONS.key,
        *_LINE_METRIC_COLUMNS,
        "_source_file",
        *TRANSACTIONS.flags,
    )
    return layers.keep(
        "quality/quarantined_transactions",
        quality.get_quarantined_transactions(transactions),
    )


def silver_freshness_check(spark: SparkSession, root: str) -> DataFrame:
    """Check whether each Silver fact table has data up to the day before its latest load."""
    layers = open_layers(spark, root)
    return _union_table_reports(
        FACTS,
        lambda fact: quality.check_freshness(
            layers.silver(fact, fact.date_column, "_loaded_at"), fact
        ),
    )


def missing_business_dates(spark: SparkSession, root: str) -> DataFrame:
    """Return the dates with no rows within each fact table's date range."""
    layers = open_layers(spark, root)
    return _union_table_reports(
        FACTS, lambda fact: quality.find_missing_dates(layers.dates(fact), fact)
    )


def orphan_skus(spark: SparkSession, root: str) -> DataFrame:
    """Return SKUs that were sold but are missing from the product catalog."""
    layers = open_layers(spark, root)
    return quality.find_orphan_skus(
        layers.silver(TRANSACTIONS, "sku_id", *_LINE_METRIC_COLUMNS),
        layers.silver(PRODUCT, "sku_id"),
    )


def negative_onhand_share(spark: SparkSession, root: str) -> DataFrame:
    """Return the count and percentage of Silver inventory rows with negative on-hand stock."""
    return quality.compute_negative_onhand_share(
        open_layers(spark, root).silver(INVENTORY, "sku_id", "store_id", "onhand_qty")
    )


def negative_amounts_by_type(spark: SparkSession, root: str) -> DataFrame:
    """Summarize Silver transaction lines with a negative amount by transaction type."""
    transactions = open_layers(spark, root).silver(
        TRANSACTIONS, "transaction_type", *_LINE_METRIC_COLUMNS
    )
    return quality.summarize_negative_amounts(transactions)


def gold_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile daily Silver revenue with the two sales marts, which use different quality filters."""
    layers = open_layers(spark, root)
    transactions = layers.silver(
        TRANSACTIONS, *_LINE_METRIC_COLUMNS, *TRANSACTIONS.flags
    )
    return quality.reconcile_revenue(
        transactions, layers.figures(DAILY_SALES), layers.figures(PRODUCT_SALES)
    )


def store_status_and_perimeter_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count Silver stores by status and by perimeter."""
    return stores.count_stores_by_status_and_perimeter(
        open_layers(spark, root).silver(STORE, "store_status", "perimeter")
    )


def store_key_audit(spark: SparkSession, root: str) -> DataFrame:
    """Classify transaction store IDs against the store master: matched, padded, unknown, truncated or ambiguous."""
    layers = open_layers(spark, root)
    return stores.audit_store_keys(
        layers.silver(TRANSACTIONS, "store_id_origin"), layers.silver(STORE, "store_id")
    )


def bronze_table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count the rows, files and loads of each Bronze table."""
    layers = open_layers(spark, root)
    return union_with_labels(
        {
            dataset.name.upper(): loads.compute_lineage_totals(layers.bronze(dataset))
            for dataset in DATASETS
        },
        "table_name",
    )


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Return the distribution of days between business date and load date for each fact table."""
    layers = open_layers(spark, root)
    return _union_table_reports(
        FACTS, lambda fact: loads.compute_arrival_delays(layers.bronze(fact), fact)
    )


def merge_audit_by_load(spark: SparkSession, root: str) -> DataFrame:
    """Return merge counts and the affected date range for each load into the Silver fact tables."""
    layers = open_layers(spark, root)
    return _union_table_reports(
        FACTS, lambda fact: loads.audit_merges(layers.bronze(fact), fact)
    )


def duplicate_inventory_keys(spark: SparkSession, root: str) -> DataFrame:
    """Return inventory keys that appear more than once in Bronze."""
    return loads.find_duplicate_inventory_keys(
        open_layers(spark, root).bronze(INVENTORY)
    )


def dedup_tie_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Count the keys in each table that have conflicting rows in their latest load."""
    layers = open_layers(spark, root)
    audits = run_concurrently(
        spark,
        [
            partial(loads.count_tie_conflicts, layers.bronze(dataset), dataset)
            for dataset in DATASETS
        ],
    )
    return union_with_labels(
        {dataset.name: audit for dataset, audit in zip(DATASETS, audits)}, "table_name"
    )


def timestamp_repair_audit(spark: SparkSession, root: str) -> DataFrame:
    """Count source timestamps that Silver cannot parse, which no quality flag catches."""
    layers = open_layers(spark, root)
    timestamped_datasets = [
        dataset for dataset in DATASETS if dataset.timestamp_columns
    ]
    return _union_table_reports(
        timestamped_datasets,
        lambda dataset: loads.audit_timestamp_parsing(layers.bronze(dataset), dataset),
    )


def file_null_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Find loaded files where a column has an unusually high null rate, which can indicate shifted columns."""
    layers = open_layers(spark, root)
    return _union_table_reports(
        DATASETS,
        lambda dataset: loads.detect_null_spikes(layers.bronze(dataset), dataset),
    )


def landing_file_catalog(
    spark: SparkSession, root: str, landing_path: str | None = None
) -> DataFrame:
    """List each landing file, the load that would ingest it, and whether it is already in Bronze."""
    layers = open_layers(spark, root, landing_path)
    return landing.build_file_catalog(layers.landing(), map(layers.bronze, DATASETS))


def landing_delivery_check(
    spark: SparkSession,
    root: str,
    first_day: date | None = None,
    last_day: date | None = None,
    landing_path: str | None = None,
) -> DataFrame:
    """Check whether each day's four files exist and which run they arrived in time for. Defaults to five days."""
    layers = open_layers(spark, root, landing_path)
    default_first_day, default_last_day = layers.delivery_days()
    last_day = last_day or default_last_day
    return landing.check_deliveries(
        layers.landing(),
        first_day or last_day - (default_last_day - default_first_day),
        last_day,
    )


def file_header_check(
    spark: SparkSession, root: str, landing_path: str | None = None
) -> DataFrame:
    """Compare each loadable file's header with its declared schema."""
    return landing.check_headers(open_layers(spark, root, landing_path).landing())


def load_reject_report(
    spark: SparkSession, root: str, landing_path: str | None = None
) -> DataFrame:
    """Count accepted and rejected lines in each loadable file, and write the rejected lines to quarantine."""
    layers = open_layers(spark, root, landing_path)
    landing_folder = layers.landing_folder()
    return landing.build_reject_report(
        landing_folder,
        layers.keep(
            "quality/rejected_lines", landing.find_rejected_lines(landing_folder)
        ),
    )


def landing_preflight(
    spark: SparkSession,
    root: str,
    run_at: datetime | None = None,
    landing_path: str | None = None,
) -> DataFrame:
    """Dry-run the load of each Bronze table and write the four landing reports to ``preflight/``.

    ``run_at`` defaults to the primary run on the day the latest file arrived. Returns no rows if there are no files.
    """
    layers = open_layers(spark, root, landing_path)
    listing = layers.landing()
    landing_folder = layers.landing_folder()
    run_at = run_at or scheduled_run_time(
        business_day(max(listing.arrivals().values(), default=utc_now())), PRIMARY_TIME
    )
    run_date = business_day(run_at)
    reports = {
        "header_check": landing.check_headers(landing_folder),
        "reject_report": landing.build_reject_report(
            landing_folder, landing.find_rejected_lines(landing_folder)
        ),
        "file_catalog": landing.build_file_catalog(
            listing, map(layers.bronze, DATASETS)
        ),
        "delivery_check": landing.check_deliveries(landing_folder, run_date, run_date),
    }
    write_tasks = [
        partial(layers.keep, f"preflight/{name}", df) for name, df in reports.items()
    ]
    header_report = write_tasks[0]()
    reject_report, *_ = run_concurrently(spark, write_tasks[1:])

    def preview_dataset(dataset: Dataset) -> DataFrame:
        pending_paths = list_pending_files(
            landing_folder, dataset, layers.load_history(dataset), run_at
        )
        has_daily_file = bool(
            landing_folder.find(re.escape(daily_path(dataset, run_date)), run_at)
        )
        preview = landing.preview_load(
            pending_paths, header_report, reject_report, layers.bronze(dataset), dataset
        )
        return preview.select(
            F.lit(run_date).alias("run_date"),
            F.lit(has_daily_file).alias("day_file_present"),
            "*",
        )

    result = union_with_labels(
        {dataset.label: preview_dataset(dataset) for dataset in DATASETS}, "dataset"
    )
    return result if listing.arrivals() else result.limit(0)


def file_audit_trail(spark: SparkSession, root: str) -> DataFrame:
    """List each loaded file with the run that logged it and its Bronze, Silver, flagged and Gold row counts."""
    layers = open_layers(spark, root)

    def build_audit_trail(dataset: Dataset) -> DataFrame:
        silver = layers.silver(dataset, "_source_file", "_loaded_at", *dataset.flags)
        return loads.build_file_audit_trail(
            layers.bronze(dataset), silver, layers.run_log(), dataset
        )

    return _union_table_reports(DATASETS, build_audit_trail)


def run_gates(spark: SparkSession, root: str) -> DataFrame:
    """Evaluate each day's run conditions for the fallback load, the full rebuild and the alert."""
    return run_log.evaluate_run_conditions(open_layers(spark, root).run_log())


def failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Return an alert for each day without a successful load, and upsert the alerts into the outbox."""
    layers = open_layers(spark, root)
    alerts_df = alerts.build_failure_alerts(layers.run_log())
    alerts.upsert_alerts(alerts.get_outbox_table(layers.warehouse), alerts_df)
    return alerts_df


def recent_runs(spark: SparkSession, root: str) -> DataFrame:
    """Return the last five loads with their dimension row counts."""
    return runs.get_recent_runs(open_layers(spark, root).run_log())


def dimension_growth_check(spark: SparkSession, root: str) -> DataFrame:
    """Return successful runs, flagging those where a dimension appears to hold more than one snapshot."""
    return runs.check_dimension_growth(open_layers(spark, root).run_log())


def _union_table_reports(
    datasets: Iterable[Dataset], build_report: Callable[[Dataset], DataFrame]
) -> DataFrame:
    return union_with_labels(
        {dataset.name: build_report(dataset) for dataset in datasets}, "table_name"
    )
