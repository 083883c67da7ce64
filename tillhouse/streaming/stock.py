"""Maintain the latest stock for each inventory position and generate stockout alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import INVENTORY, POSITION_KEY
from tillhouse.functions.retail import any_null, stock_status, total_available
from tillhouse.operators.dedup import latest_per_key_clustered
from tillhouse.plans.silver import exclude_withdrawn
from tillhouse.sources.table import Table
from tillhouse.warehouse import Warehouse

# Order by date first so that late-arriving rows for older dates do not overwrite newer stock.
_RECENCY_COLUMNS = (INVENTORY.date_column, *INVENTORY.precedence)
_LATEST_SCHEMA = (
    f"{INVENTORY.bronze_schema}, total_available_qty bigint, stock_status string"
)
_ALERT_SCHEMA = """
    channel_id string, sku_id string, store_id bigint, _loaded_at timestamp_ntz, inventory_date date,
    previous_onhand_qty bigint
"""


def latest_stock_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold/latest_stock", _LATEST_SCHEMA)


def stockout_alert_table(warehouse: Warehouse) -> Table:
    return warehouse.table("gold/stockout_alerts", _ALERT_SCHEMA)


def update_latest_stock(warehouse: Warehouse) -> bool:
    """Upsert pending inventory loads into the latest stock table. Return whether any were pending."""
    table = latest_stock_table(warehouse)
    feed = warehouse.feed(INVENTORY, "latest_stock")
    return feed.drain(
        lambda loads_df, _: _upsert_latest_stock(
            table, exclude_withdrawn(warehouse, loads_df)
        )
    )


def raise_stockout_alerts(warehouse: Warehouse) -> bool:
    """Append an alert for each stockout in the pending loads, with exactly-once semantics.

    Alerts are committed with their batch ID before the position state is updated. If a batch is replayed,
    its alerts are therefore either skipped as already committed or recomputed from unchanged state.
    """
    alert_table = stockout_alert_table(warehouse)
    state_table = warehouse.table("state/alerted_positions", _LATEST_SCHEMA)

    def process_batch(loads_df: DataFrame, batch_id: str) -> None:
        base_manifest = alert_table.manifest()
        loads_df = exclude_withdrawn(warehouse, loads_df)
        if base_manifest.notes.get("batch") != batch_id:
            alert_table.append(
                detect_stockouts(state_table.read(), loads_df),
                {"batch": batch_id},
                base_manifest,
            )
        _upsert_latest_stock(state_table, loads_df)

    return warehouse.feed(INVENTORY, "stockout_alerts").drain(process_batch)


def detect_stockouts(state_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Return the updates that, applied in load order, take a position's on-hand quantity from positive to exactly zero.

    ``state_df`` holds the latest row per position before ``loads_df``. Each load is first deduplicated by
    position, so a position's window holds at most one row per load. Both steps share a single shuffle.
    """
    combined_df = (
        state_df.select(*loads_df.columns)
        .withColumn("is_new", F.lit(False))
        .unionByName(_drop_null_keys(loads_df).withColumn("is_new", F.lit(True)))
    )
    recency_columns = (INVENTORY.date_column, *INVENTORY.precedence_for(["onhand_qty"]))
    deduped_df = latest_per_key_clustered(
        combined_df,
        (*POSITION_KEY, "is_new", "_loaded_at"),
        recency_columns,
        by=POSITION_KEY,
    )
    preceding_window = (
        Window.partitionBy(*POSITION_KEY)
        .orderBy("is_new", "_loaded_at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_state = F.max(F.struct("inventory_date", "_loaded_at", "onhand_qty")).over(
        preceding_window
    )
    supersedes_previous = F.col("inventory_date") >= F.col("before.inventory_date")
    return (
        deduped_df.withColumn("before", previous_state)
        .filter(
            supersedes_previous
            & (F.col("onhand_qty") == 0)
            & (F.col("before.onhand_qty") > 0)
        )
        .select(
            *POSITION_KEY,
            "_loaded_at",
            "inventory_date",
            F.col("before.onhand_qty").alias("previous_onhand_qty"),
        )
    )


def _upsert_latest_stock(table: Table, loads_df: DataFrame) -> None:
    """Upsert the latest row for each position. Idempotent and independent of the order loads are processed in."""
    base_manifest = table.manifest()
    combined_df = (
        table.read(base_manifest)
        .select(*loads_df.columns)
        .unionByName(_drop_null_keys(loads_df))
    )
    derived_columns = {
        "total_available_qty": total_available(),
        "stock_status": stock_status(),
    }
    table.replace(
        latest_per_key_clustered(
            combined_df, POSITION_KEY, _RECENCY_COLUMNS, by=POSITION_KEY
        ).withColumns(derived_columns),
        base=base_manifest,
    )


def _drop_null_keys(df: DataFrame) -> DataFrame:
    return df.filter(~any_null(*INVENTORY.key))
