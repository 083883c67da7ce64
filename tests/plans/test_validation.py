from tests.rows import bronze, transaction_row, inventory_row, values
from tillhouse.datasets import INVENTORY, TRANSACTIONS
from tillhouse.plans.validation import (
    REPEATED,
    SURPLUS,
    _find_discrepancies,
    _filter_to_mismatched_buckets,
)


def test_row_level_comparison_is_limited_to_mismatched_buckets(spark):
    matching_rows = [
        inventory_row(str(i), day_number)
        for i in range(20)
        for day_number in (None, 1, 2)
    ]
    stored_df = bronze(
        spark, INVENTORY, *matching_rows, inventory_row("outdated", onhand=1)
    )
    rebuilt_df = bronze(
        spark,
        INVENTORY,
        *matching_rows,
        inventory_row("outdated", onhand=2),
        inventory_row("missing", None)
    )
    filtered_stored_df, filtered_rebuilt_df = _filter_to_mismatched_buckets(
        stored_df, rebuilt_df, INVENTORY
    )
    assert (
        values(filtered_stored_df, "sku_id"),
        values(filtered_rebuilt_df, "sku_id"),
    ) == (["outdated"], ["missing", "outdated"])


def test_detects_duplicate_key_across_date_partitions(spark):
    stored_df = bronze(
        spark, TRANSACTIONS, transaction_row(on=1), transaction_row(on=2)
    )
    rebuilt_df = bronze(spark, TRANSACTIONS, transaction_row(on=2))
    assert values(
        _find_discrepancies(stored_df, rebuilt_df, TRANSACTIONS), "finding", "copies"
    ) == [(REPEATED, 2), (SURPLUS, 1)]
