from datetime import datetime
from pathlib import Path

import pytest

from tests.rows import (
    collect_multiset,
    bronze,
    day,
    transaction_row,
    load,
    primary_run_time,
    product_row,
    inventory_row,
    store_row,
    values,
)
from tillhouse.datasets import INVENTORY, PRODUCT, STORE, TRANSACTIONS
from tillhouse.plans.silver import (
    STAGED_AT,
    merge_into_silver,
    merge_loads_into_silver,
    merge_pending,
    rebuild_silver,
    replace_silver,
    to_silver,
)
from tillhouse.sources.extract import ParquetExtract


@pytest.fixture
def stored(spark, warehouse):
    def build_table(dataset, *rows):
        replace_silver(
            warehouse.silver(dataset), bronze(spark, dataset, *rows), dataset
        )
        return warehouse.silver(dataset)

    return build_table


@pytest.mark.parametrize(
    "dataset, row, failed",
    [
        (TRANSACTIONS, transaction_row(amount=0.0, quantity_sold=0), []),
        (
            TRANSACTIONS,
            transaction_row(None, sku_id=None, store_id_origin=None),
            TRANSACTIONS.flags[:3],
        ),
        (
            TRANSACTIONS,
            transaction_row(amount=-0.01, quantity_sold=None),
            ["dq_quantity", "dq_amount"],
        ),
        (INVENTORY, inventory_row(onhand=None, channel_id=None), []),
        (INVENTORY, inventory_row(None, None, -1, store_id=None), INVENTORY.flags),
        (
            PRODUCT,
            product_row(product_status=None, unit_retail_price=None),
            ["dq_product_status", "dq_price"],
        ),
        (STORE, store_row(None, store_open_date=None), ["dq_store_id", "dq_open_date"]),
    ],
)
def test_invalid_rows_are_flagged_and_kept(spark, dataset, row, failed):
    (cleaned,) = to_silver(bronze(spark, dataset, row), dataset).collect()
    assert [flag for flag in dataset.flags if cleaned[flag] != "PASS"] == failed


def test_deduplication_orders_by_load_time_then_source_file_then_row_values(spark):
    rows = [
        inventory_row("A", onhand=9, load=2, _source_file="z"),
        inventory_row("A", onhand=1, load=3, _source_file="a"),
        inventory_row("B", onhand=9, _source_file="a"),
        inventory_row("B", onhand=2, _source_file="z"),
        inventory_row("C", onhand=None),
        inventory_row("C", onhand=-3),
    ]
    silver_df = to_silver(bronze(spark, INVENTORY, *rows), INVENTORY)
    assert values(silver_df, "sku_id", "onhand_qty") == [("A", 1), ("B", 2), ("C", -3)]


@pytest.mark.parametrize(
    "columns",
    [["line_id"], ["_loaded_at"], ["sku_id", "dq_amount"], ["updated_timestamp"]],
)
def test_column_pruning_preserves_values(spark, odd_extract, columns):
    bronze_df = ParquetExtract(spark, odd_extract).bronze(TRANSACTIONS)
    assert collect_multiset(
        to_silver(bronze_df, TRANSACTIONS, columns)
    ) == collect_multiset(to_silver(bronze_df, TRANSACTIONS), *columns)


def test_stored_rows_have_parsed_timestamps_and_processing_time(stored):
    row = (
        stored(
            TRANSACTIONS,
            transaction_row(
                created_timestamp="2026-03-01-14.05.09.12", updated_timestamp="?"
            ),
        )
        .read()
        .first()
    )
    assert (row.created_timestamp, row.updated_timestamp) == (
        datetime(2026, 3, 1, 14, 5, 9, 120000),
        None,
    )
    assert row[STAGED_AT] is not None


def test_merge_removes_corrected_line_from_old_date_partition(spark, stored):
    table = stored(
        TRANSACTIONS,
        transaction_row("moved", on=1),
        transaction_row("undated", on=None),
        transaction_row("untouched", on=2),
    )
    initial_staged_at = table.read().first()[STAGED_AT]
    batch = [
        transaction_row("moved", on=2, amount=None, load=4),
        transaction_row("undated", on=3, load=4),
        transaction_row("new", on=3, load=4),
    ]
    assert merge_into_silver(table, bronze(spark, TRANSACTIONS, *batch), TRANSACTIONS)

    rows = values(
        table.read(), "transaction_id", "transaction_date", "dq_amount", STAGED_AT
    )
    assert [(*row[:3], row[3] > initial_staged_at) for row in rows] == [
        ("moved", day(2), "FAIL", True),
        ("new", day(3), "PASS", True),
        ("undated", day(3), "PASS", True),
        ("untouched", day(2), "PASS", False),
    ]


def test_null_keys_do_not_match_across_loads_and_retry_is_idempotent(spark, stored):
    table = stored(TRANSACTIONS, transaction_row(None, amount=1.0))
    batch_df = bronze(
        spark,
        TRANSACTIONS,
        transaction_row(None, amount=2.0, load=3),
        transaction_row(None, amount=3.0, load=3),
    )
    for _ in range(2):
        merge_into_silver(table, batch_df, TRANSACTIONS)
        assert values(table.read(), "total_extended_line_amount") == [1.0, 3.0]


def test_multi_load_merge_keeps_null_key_row_from_each_load(spark, warehouse):
    rows = [
        inventory_row(sku, onhand=load_day, load=load_day)
        for sku in ("A", None)
        for load_day in (2, 3)
    ]
    merge_loads_into_silver(
        warehouse.silver(INVENTORY), bronze(spark, INVENTORY, *rows), INVENTORY
    )
    assert values(warehouse.silver(INVENTORY).read(), "sku_id", "onhand_qty") == [
        (None, 2),
        (None, 3),
        ("A", 3),
    ]


def test_inventory_merge_does_not_read_or_rewrite_unaffected_partitions(
    spark, warehouse, stored
):
    table = stored(
        INVENTORY,
        *[inventory_row(sku, on=day_number) for sku in "AB" for day_number in (1, 2, 3)]
    )
    unaffected_files = {
        path: path.read_bytes()
        for path in Path(warehouse.root).glob("**/*=2026-03-0[13]/*.parquet")
    }
    assert len(unaffected_files) == 2
    for path in unaffected_files:
        path.write_text(
            "Deliberately corrupted for the test: reading this file fails the merge."
        )

    batch_df = bronze(
        spark,
        INVENTORY,
        inventory_row("A", on=2, onhand=0, load=5),
        inventory_row("A", on=4, onhand=1, load=5),
    )
    merge_into_silver(table, batch_df, INVENTORY)

    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert table.dates_changed(1, table.manifest()) == {"2026-03-02", "2026-03-04"}
    assert values(table.read(), "onhand_qty") == [0, 1, 5, 5, 5, 5, 5]


def test_empty_batch_does_not_commit(spark, stored):
    table = stored(INVENTORY, inventory_row())
    assert not merge_into_silver(table, bronze(spark, INVENTORY), INVENTORY)
    assert table.version == 1


def test_only_loads_after_rebuild_are_pending(warehouse):
    load(warehouse, INVENTORY, inventory_row("A"))
    rebuild_silver(warehouse, INVENTORY)
    assert not merge_pending(warehouse, INVENTORY)
    load(warehouse, INVENTORY, inventory_row("B", load=3))
    assert merge_pending(warehouse, INVENTORY)
    assert values(warehouse.silver(INVENTORY).read(), "_loaded_at") == [
        primary_run_time(2),
        primary_run_time(3),
    ]
