import pytest

from tests.rows import bronze, transaction_row, physical_plan, product_row, values
from tillhouse.datasets import PRODUCT, TRANSACTIONS
from tillhouse.plans.gold import get_gold_table, stage_mart
from tillhouse.plans.marts import PRODUCT_SALES
from tillhouse.plans.silver import clean_bronze


@pytest.mark.parametrize("whole_bytes", [10**6, 0])
def test_product_mart_is_not_shuffled_after_dimension_join(
    spark, warehouse, monkeypatch, whole_bytes
):
    table = get_gold_table(warehouse, PRODUCT_SALES)
    writes = []

    def stage_spy(df, clustered=False, stage=table.stage):
        writes.append(
            (
                physical_plan(df).split("BroadcastExchange")[0].count("Exchange"),
                clustered,
            )
        )
        return stage(df, clustered)

    monkeypatch.setattr(table, "stage", stage_spy)
    monkeypatch.setattr("tillhouse.plans.gold._WHOLE_DIMENSION_BYTES", whole_bytes)
    transactions_df = clean_bronze(
        bronze(
            spark,
            TRANSACTIONS,
            transaction_row("R1"),
            transaction_row("R2"),
            transaction_row("R3", sku_id="C"),
        ),
        TRANSACTIONS,
    )
    table.replace(
        stage_mart(
            table,
            PRODUCT_SALES,
            transactions_df,
            [bronze(spark, PRODUCT, product_row("A"), product_row("B"))],
        )
    )
    assert writes == [(1, True)]
    assert values(table.read(), "sku_id", "brand", "total_transactions") == [
        ("A", "Acme", 2),
        ("C", None, 1),
    ]


def test_aggregation_uses_one_shuffle_when_catalog_cannot_be_broadcast(
    spark, warehouse, monkeypatch
):
    table = get_gold_table(warehouse, PRODUCT_SALES)
    writes = []

    def stage_spy(df, clustered=False, stage=table.stage):
        writes.append(
            (physical_plan(df).count("partitioning(transaction_date"), clustered)
        )
        return stage(df, clustered)

    monkeypatch.setattr(table, "stage", stage_spy)
    monkeypatch.setattr("tillhouse.plans.gold.fits_broadcast", lambda *_: False)
    transactions_df = clean_bronze(
        bronze(
            spark,
            TRANSACTIONS,
            transaction_row("R1"),
            transaction_row("R2"),
            transaction_row("R3", sku_id="C"),
        ),
        TRANSACTIONS,
    )
    table.replace(
        stage_mart(
            table,
            PRODUCT_SALES,
            transactions_df,
            [bronze(spark, PRODUCT, product_row("A"), product_row("B"))],
        )
    )
    assert writes == [(1, False)]
    assert values(table.read(), "sku_id", "brand", "total_transactions") == [
        ("A", "Acme", 2),
        ("C", None, 1),
    ]
