from tests.rows import bronze, physical_plan, inventory_row, values
from tillhouse.datasets import INVENTORY
from tillhouse.reports.loads import find_duplicate_inventory_keys


def test_hash_prefilter_does_not_report_collisions_as_duplicates(spark):
    # Spark's hash skips nulls, so these two keys collide.
    colliding_rows = [
        inventory_row(None, channel_id="X"),
        inventory_row("X", channel_id=None),
    ]
    duplicates_df = find_duplicate_inventory_keys(
        bronze(
            spark,
            INVENTORY,
            *colliding_rows,
            inventory_row("B"),
            inventory_row(),
            inventory_row(onhand=1, load=3)
        )
    )
    assert "hashpartitioning(_hash" in physical_plan(duplicates_df)
    assert values(
        duplicates_df, "sku_id", "copies", "loads", "variants", "silver_copies"
    ) == [("A", 2, 2, 2, 1)]
