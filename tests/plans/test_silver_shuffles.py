import pytest

from tests.rows import collect_multiset, transaction_row, load, product_row
from tests.shuffles import count_shuffled_rows
from tillhouse.datasets import PRODUCT, TRANSACTIONS
from tillhouse.operators.dedup import latest_per_key
from tillhouse.plans.silver import STAGED_AT, clean_bronze, replace_silver, to_silver


def build_silver(bronze_df, dataset):
    return clean_bronze(
        latest_per_key(bronze_df, dataset.key, dataset.precedence), dataset
    )


def test_rebuild_shuffles_only_late_and_duplicate_lines(warehouse, monkeypatch):
    load(
        warehouse,
        TRANSACTIONS,
        *[transaction_row(f"R{i}") for i in range(1500)],
        transaction_row(None),
        transaction_row("undated", on=None),
    )
    load(
        warehouse,
        TRANSACTIONS,
        transaction_row("R1", on=2, load=3),
        transaction_row(None, load=3),
        transaction_row("late", load=3),
    )
    table = warehouse.silver(TRANSACTIONS)
    bronze_df = warehouse.bronze(TRANSACTIONS).read()
    shuffled_counts = []

    def stage_spy(df, clustered=False, stage=table.stage):
        shuffled_counts.append(
            count_shuffled_rows(df if clustered else table.cluster(df), "total_cost")
        )
        return stage(df, clustered)

    monkeypatch.setattr(table, "stage", stage_spy)
    replace_silver(table, bronze_df, TRANSACTIONS)
    assert shuffled_counts == [8]
    assert collect_multiset(table.read().drop(STAGED_AT)) == collect_multiset(
        build_silver(bronze_df, TRANSACTIONS)
    )


@pytest.mark.parametrize("columns", [(), ("sku_id", "brand")])
def test_large_dimension_deduplication_shuffles_only_tied_rows(
    warehouse, monkeypatch, columns
):
    monkeypatch.setattr("tillhouse.plans.silver._LARGE_DIMENSION_BYTES", 0)
    skus = [None, *map(str, range(200))]
    snapshots = [
        product_row(sku, load=load_day, brand=f"Brand {load_day}")
        for load_day in (2, 3, 4)
        for sku in skus
    ]
    snapshots += [
        product_row(sku, load=4, _source_file="2026-03-01/late.csv", brand="Late")
        for sku in skus
    ]
    edge_cases = [
        product_row("dropped"),
        product_row("7", load=4, brand="Tied"),
        product_row("undated", _loaded_at=None),
    ]
    load(warehouse, PRODUCT, *snapshots)
    load(warehouse, PRODUCT, *edge_cases)
    bronze_df = warehouse.bronze(PRODUCT).read()
    silver_df = to_silver(bronze_df, PRODUCT, columns)
    assert count_shuffled_rows(silver_df, "brand") == 2
    assert collect_multiset(silver_df) == collect_multiset(
        build_silver(bronze_df, PRODUCT), *columns
    )
