"""Tests for file withdrawal, merge validation, load previews and audit trails, with hand-computed expected results."""

from datetime import datetime

import pytest
from tests.rows import (
    fallback_run_time,
    day,
    deliver,
    transaction_row,
    load,
    primary_run_time,
    product_row,
    inventory_row,
    store_row,
    values,
)
from tillhouse.datasets import INVENTORY, STORE, TRANSACTIONS
from tillhouse.plans import rehearsals
from tillhouse.plans.corrections import apply_latest_snapshots, withdraw_files
from tillhouse.plans.gold import get_gold_table
from tillhouse.plans.marts import DAILY_SALES
from tillhouse.plans.silver import rebuild_silver
from tillhouse.reports import queries
from tillhouse.streaming import stock as live_stock
from tillhouse.streaming.sales import live_sales_table, update_daily_sales

OLD_LINEAGE = {
    "_loaded_at": datetime(2025, 12, 1),
    "_source_file": "2025-12-01/file.csv",
}


def test_withdrawing_correction_restores_previous_row_and_survives_rebuild(warehouse):
    load(
        warehouse,
        TRANSACTIONS,
        transaction_row("moved", on=1),
        transaction_row("moved", on=2, load=3),
        transaction_row("new", on=2, load=3),
    )
    rebuild_silver(warehouse, TRANSACTIONS)
    withdraw_files(warehouse, ["2026-03-03/file.csv"])
    assert values(
        get_gold_table(warehouse, DAILY_SALES).read(),
        "transaction_date",
        "total_revenue",
    ) == [(day(1), 10.0)]
    rebuild_silver(warehouse, TRANSACTIONS)
    assert values(
        warehouse.silver(TRANSACTIONS).read(), "transaction_id", "transaction_date"
    ) == [("moved", day(1))]
    assert warehouse.bronze(TRANSACTIONS).version == 1


def test_lagging_streams_skip_withdrawn_files(warehouse):
    load(warehouse, TRANSACTIONS, transaction_row(load=3, amount=99.0))
    load(
        warehouse,
        INVENTORY,
        inventory_row(onhand=5),
        inventory_row(on=2, onhand=0, load=3),
    )
    withdraw_files(warehouse, ["2026-03-03/file.csv"])
    for consume in (
        update_daily_sales,
        live_stock.update_latest_stock,
        live_stock.raise_stockout_alerts,
    ):
        assert consume(warehouse)
    assert live_sales_table(warehouse).read().isEmpty()
    assert values(live_stock.latest_stock_table(warehouse).read(), "onhand_qty") == [5]
    assert live_stock.stockout_alert_table(warehouse).read().isEmpty()


def test_attribute_change_refreshes_whole_dates_only_in_dependent_marts(answer):
    rows = answer(
        rehearsals.gold_refresh_after_dimension_change,
        product=[
            product_row("A", **OLD_LINEAGE),
            product_row("B", **OLD_LINEAGE),
            product_row("A", size="XL"),
            product_row("B"),
        ],
        transactions=[
            transaction_row("R1"),
            transaction_row("R2", sku_id="B"),
            transaction_row("R3", sku_id="B", on=2),
        ],
        inventory=[inventory_row()],
    )
    assert [(*row[:2], row[3], *row[-3:]) for row in rows] == [
        ("product_sales_performance", day(1), "A", "XL", 1, 10.0),
        ("product_sales_performance", day(1), "B", None, 1, 10.0),
    ]


def test_validation_passes_after_merge_despite_duplicate_incomplete_key(answer):
    rows = [
        inventory_row(**OLD_LINEAGE),
        inventory_row(None, **OLD_LINEAGE),
        inventory_row(onhand=1),
        inventory_row(None),
        inventory_row("B", on=2),
    ]
    assert answer(rehearsals.silver_merge_validation, inventory=rows)[:2] == [
        ("inventory", "after", 4, day(2), 0, 1, 0, 1, True),
        ("inventory", "before", 2, day(1), 3, 0, 3, 2, False),
    ]


def test_audit_trail_lists_superseded_files_and_matches_only_same_day_runs(answer):
    transactions = [
        transaction_row("R1"),
        transaction_row("R1", load=3),
        transaction_row("R2", load=3, amount=-1.0),
        transaction_row("R3", load=3, sku_id=None),
    ]
    run_log = [
        (run_id, fallback_run_time(3), "FALLBACK", "FAILED", 0, 0, 0, 0, None)
        for run_id in (8, 7)
    ]
    assert [
        row[3:]
        for row in answer(
            queries.file_audit_trail,
            transactions=transactions,
            store=[store_row()],
            run_log=run_log,
        )
    ] == [
        (None, None, None, 1, 1, 0, None),
        (None, None, None, 1, 0, 0, 0),
        (7, "FALLBACK", "FAILED", 3, 3, 2, 2),
    ]


def test_preflight_previews_load_without_writing(spark, warehouse):
    load(warehouse, STORE, store_row(1), store_row(2))
    deliver(warehouse, STORE, 2, store_row(3))
    deliver(
        warehouse,
        INVENTORY,
        1,
        inventory_row(),
        inventory_row(onhand="unreadable for the test"),
    )
    deliver(warehouse, TRANSACTIONS, 2, transaction_row(), at=fallback_run_time(2))
    assert values(queries.landing_preflight(spark, warehouse.root)) == [
        ("Inventory", day(2), False, 1, 0, 1, 1, "APPEND", 0, 1),
        ("Product", day(2), False, 0, 0, 0, 0, "KEEP", 0, 0),
        ("Store", day(2), True, 1, 0, 1, 0, "REPLACE", 2, 1),
        ("Transactions", day(2), False, 0, 0, 0, 0, "KEEP", 0, 0),
    ]
    assert warehouse.bronze(INVENTORY).version == 0
