from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.rows import (
    fallback_run_time,
    bronze,
    deliver,
    inject_task_failure,
    transaction_row,
    primary_run_time,
    product_row,
    inventory_row,
    store_row,
    values,
)
from tillhouse.datasets import DATASETS, INVENTORY, PRODUCT, STORE, TRANSACTIONS
from tillhouse.plans.bronze import register_existing_bronze, load_bronze
from tillhouse.sources.landing import LandingFolder
from tillhouse.warehouse import Warehouse


def test_fact_files_are_loaded_exactly_once_on_first_discovery(warehouse):
    deliver(
        warehouse,
        INVENTORY,
        2,
        inventory_row("on time"),
        inventory_row("on time"),
        inventory_row("bad", onhand="many"),
    )
    deliver(warehouse, INVENTORY, 1, inventory_row("late"), at=fallback_run_time(2))
    load_bronze(warehouse, primary_run_time(2))
    deliver(warehouse, INVENTORY, 2, inventory_row("sent again"))
    for day_number in (3, 4):
        load_bronze(
            Warehouse(warehouse.spark, warehouse.root), primary_run_time(day_number)
        )

    on_time_row = (
        "on time",
        "2026-03-02/Inventory/Inventory_20260302.csv",
        primary_run_time(2),
    )
    late_row = (
        "late",
        "2026-03-01/Inventory/Inventory_20260301.csv",
        primary_run_time(3),
    )
    table = warehouse.bronze(INVENTORY)
    assert values(table.read(), "sku_id", "_source_file", "_loaded_at") == [
        late_row,
        on_time_row,
        on_time_row,
    ]
    assert table.version == 2


def test_source_files_of_registered_bronze_are_not_reloaded(spark, warehouse, tmp_path):
    export_path = str(tmp_path / "export")
    existing_row = inventory_row(
        "adopted", _source_file="2026-03-01/Inventory/Inventory_20260301.csv"
    )
    bronze(spark, INVENTORY, existing_row).write.parquet(export_path)
    register_existing_bronze(warehouse.bronze(INVENTORY), INVENTORY, export_path)
    deliver(warehouse, INVENTORY, 1, existing_row)
    deliver(warehouse, INVENTORY, 2, inventory_row("new"))
    load_bronze(warehouse, primary_run_time(2))
    assert values(warehouse.bronze(INVENTORY).read(), "sku_id") == ["adopted", "new"]


def test_snapshot_is_replaced_only_by_valid_file_for_business_date(warehouse):
    deliver(warehouse, STORE, 1, store_row(1), store_row(2))
    deliver(warehouse, STORE, 3)
    deliver(warehouse, STORE, 4, store_row("unreadable"))
    deliver(warehouse, STORE, 5, store_row(5), at=fallback_run_time(5))
    deliver(warehouse, STORE, 7, store_row(7), store_row(7), store_row(None))

    def load_and_get_store_ids(day_number):
        load_bronze(warehouse, primary_run_time(day_number), [STORE])
        return values(warehouse.bronze(STORE).read(), "store_id")

    assert [load_and_get_store_ids(day_number) for day_number in range(1, 8)] == [
        [1, 2]
    ] * 6 + [[None, 7, 7]]


def test_registered_snapshot_is_not_replaced_by_older_snapshot(
    spark, warehouse, tmp_path
):
    bronze(spark, STORE, store_row(3, load=3)).write.parquet(str(tmp_path / "export"))
    register_existing_bronze(warehouse.bronze(STORE), STORE, str(tmp_path / "export"))
    deliver(warehouse, STORE, 2, store_row(2))
    load_bronze(warehouse, primary_run_time(2), [STORE])
    assert values(warehouse.bronze(STORE).read(), "store_id") == [3]


def test_evening_run_loads_snapshot_for_next_business_date(warehouse):
    deliver(warehouse, STORE, 1, store_row(1))
    deliver(warehouse, STORE, 2, store_row(2), at=fallback_run_time(1))
    load_bronze(warehouse, datetime(2026, 3, 1, 19))
    assert values(warehouse.bronze(STORE).read(), "store_id") == [2]


def test_failed_load_keeps_committed_tables_and_leaves_no_partial_writes(warehouse):
    def get_row_counts():
        return [warehouse.bronze(dataset).read().count() for dataset in DATASETS]

    def read_fields_with_failure(
        landing, paths, dataset, original_fields=LandingFolder.fields
    ):
        fields_df = original_fields(landing, paths, dataset)
        return (
            inject_task_failure(fields_df, F.col("sku_id") == "C")
            if dataset == INVENTORY
            else fields_df
        )

    deliver(warehouse, TRANSACTIONS, 2, transaction_row())
    deliver(
        warehouse,
        INVENTORY,
        2,
        inventory_row("A"),
        inventory_row("B"),
        inventory_row("C"),
    )
    deliver(warehouse, PRODUCT, 2, product_row())
    deliver(warehouse, STORE, 2, store_row())
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="USER_RAISED_EXCEPTION"
    ):
        patch.setattr(LandingFolder, "fields", read_fields_with_failure)
        load_bronze(warehouse, primary_run_time(2))
    assert get_row_counts() == [1, 0, 0, 0]

    load_bronze(warehouse, fallback_run_time(2))
    assert get_row_counts() == [1, 3, 1, 1]
