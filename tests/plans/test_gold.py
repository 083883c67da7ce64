import shutil

import pytest

from tests.rows import (
    collect_multiset,
    bronze,
    day,
    transaction_row,
    product_row,
    inventory_row,
    store_row,
    values,
)
from tillhouse.datasets import INVENTORY, PRODUCT, STORE, TRANSACTIONS
from tillhouse.plans.gold import MartJob, get_gold_table
from tillhouse.plans.marts import (
    INVENTORY_HEALTH,
    MARTS,
    daily_sales_summary,
    product_sales_performance,
)
from tillhouse.plans.silver import merge_into_silver, replace_silver, to_silver
from tillhouse.session import run_concurrently
from tillhouse.warehouse import Warehouse

LINES = (
    transaction_row("R1", amount=10.0),
    transaction_row("R1", amount=20.0, line_id=2, total_cost=None),
    transaction_row("bad amount", amount=-1.0),
    transaction_row("return", amount=-10.0, quantity_sold=-1),
    transaction_row(None),
)
METRIC_COLUMNS = (
    "total_transactions",
    "total_units_sold",
    "total_revenue",
    "gross_profit",
)


def silver(spark, dataset, *rows):
    return to_silver(bronze(spark, dataset, *rows), dataset)


def replace(warehouse, dataset, *rows):
    replace_silver(
        warehouse.silver(dataset), bronze(warehouse.spark, dataset, *rows), dataset
    )


def refresh(warehouse):
    """Refresh all marts and assert that each matches a full rebuild from Silver."""
    run_concurrently(
        warehouse.spark, [MartJob(warehouse, mart).refresh for mart in MARTS]
    )
    for mart in MARTS:
        sources = [mart.fact, *[lookup.dimension for lookup in mart.lookups]]
        expected_df = mart.build(
            *[warehouse.silver(dataset).read() for dataset in sources]
        )
        assert collect_multiset(
            get_gold_table(warehouse, mart).read()
        ) == collect_multiset(expected_df)


@pytest.fixture
def built(warehouse):
    replace(
        warehouse,
        TRANSACTIONS,
        transaction_row("R1", on=1),
        transaction_row("R2", on=2, sku_id="B"),
        transaction_row("R3", on=None),
    )
    replace(
        warehouse,
        INVENTORY,
        inventory_row("A", on=1),
        inventory_row("B", on=2),
        inventory_row("A", on=3, store_id=8),
    )
    replace(warehouse, PRODUCT, product_row("A"), product_row("B"))
    replace(warehouse, STORE, store_row(7))
    refresh(warehouse)
    return warehouse


def test_sales_mart_aggregates_valid_lines_and_preserves_raw_store_ids(spark):
    transactions_df = silver(
        spark,
        TRANSACTIONS,
        *LINES,
        transaction_row("R2", store_id_origin="7"),
        transaction_row("R3", store_id_origin="404"),
    )
    mart_df = daily_sales_summary(
        transactions_df, silver(spark, STORE, store_row(7), store_row(None))
    )
    assert values(mart_df, "store_id", "store_name", *METRIC_COLUMNS) == [
        ("007", "Store 7", 1, 2, 30.0, 26.0),
        ("404", None, 1, 1, 10.0, 6.0),
        ("7", "Store 7", 1, 1, 10.0, 6.0),
    ]


def test_sales_mart_join_fans_out_on_duplicate_store_codes(spark):
    stores_df = silver(
        spark,
        STORE,
        store_row(123),
        store_row(1234, store_name="Twin"),
        store_row(1235, store_name="Twin"),
    )
    mart_df = daily_sales_summary(
        silver(spark, TRANSACTIONS, transaction_row(store_id_origin="123")), stores_df
    )
    assert values(mart_df, "store_name", *METRIC_COLUMNS) == [
        ("Store 123", 1, 1, 10.0, 6.0),
        ("Twin", 1, 2, 20.0, 12.0),
    ]


def test_product_mart_keeps_invalid_amounts_and_unmatched_skus(spark):
    transactions_df = silver(
        spark, TRANSACTIONS, *LINES, transaction_row("R2", sku_id="A ")
    )
    mart_df = product_sales_performance(
        transactions_df, silver(spark, PRODUCT, product_row("A"))
    )
    assert values(mart_df, "sku_id", "brand", *METRIC_COLUMNS) == [
        ("A", "Acme", 2, 3, 29.0, 21.0),
        ("A ", None, 1, 1, 10.0, 6.0),
    ]


def test_refresh_applies_fact_changes_and_rewrites_only_affected_dates(spark, built):
    health_table = get_gold_table(built, INVENTORY_HEALTH)
    refresh(built)
    assert health_table.version == 1

    for fact, row in (
        (TRANSACTIONS, transaction_row("R1", on=2, load=4)),
        (INVENTORY, inventory_row("B", on=2, onhand=0, load=4)),
    ):
        merge_into_silver(built.silver(fact), bronze(spark, fact, row), fact)
    replace(
        built,
        PRODUCT,
        product_row("A", unit_retail_price=99.0, load=4),
        product_row("B"),
        product_row("never stocked"),
    )
    refresh(built)
    assert health_table.dates_changed(1, health_table.manifest()) == {str(day(2))}


def test_refresh_applies_dimension_updates_inserts_and_deletes(built):
    health_table = get_gold_table(built, INVENTORY_HEALTH)
    replace(built, PRODUCT, product_row("A"), product_row("B", brand="Renamed"))
    replace(built, STORE, store_row(7), store_row(8))
    refresh(built)
    assert health_table.dates_changed(1, health_table.manifest()) == {
        str(day(2)),
        str(day(3)),
    }

    replace(built, STORE, store_row(8))
    refresh(built)


@pytest.mark.parametrize(
    ("renamed", "searched", "rewritten"), [("everywhere", 6, 30), ("once", 30, 1)]
)
def test_refresh_scans_full_history_only_when_most_dates_can_be_pruned(
    warehouse, monkeypatch, renamed, searched, rewritten
):
    replace(
        warehouse,
        INVENTORY,
        inventory_row("once", on=9),
        *[inventory_row("everywhere", on=day_number) for day_number in range(1, 31)],
    )
    MartJob(warehouse, INVENTORY_HEALTH).refresh()
    replace(warehouse, PRODUCT, product_row(renamed))
    scanned_dates = []
    original_dates_showing = MartJob._dates_showing

    def dates_showing_spy(job, changes, dates):
        scanned_dates.extend(dates)
        return original_dates_showing(job, changes, dates)

    monkeypatch.setattr(MartJob, "_dates_showing", dates_showing_spy)
    MartJob(warehouse, INVENTORY_HEALTH).refresh()
    health_table = get_gold_table(warehouse, INVENTORY_HEALTH)
    assert (
        len(scanned_dates),
        len(health_table.dates_changed(1, health_table.manifest())),
    ) == (searched, rewritten)
    assert (
        values(health_table.read().dropna(subset="brand"), "sku_id")
        == [renamed] * rewritten
    )


def test_refresh_succeeds_after_previous_source_versions_are_vacuumed(built):
    replace(built, INVENTORY, inventory_row("B", on=5))
    replace(built, PRODUCT, product_row("B", brand="Renamed"))
    for table in built.tables():
        for folder_name in table.unused_folders():
            shutil.rmtree(f"{table.folder.path}/{folder_name}".removeprefix("file:"))
    refresh(built)


def test_inventory_mart_is_unchanged_when_broadcast_is_disabled(spark, built):
    expected = collect_multiset(get_gold_table(built, INVENTORY_HEALTH).read())
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    MartJob(Warehouse(session, built.root), INVENTORY_HEALTH).rebuild()
    assert collect_multiset(get_gold_table(built, INVENTORY_HEALTH).read()) == expected
