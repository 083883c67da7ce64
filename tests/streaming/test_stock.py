from tests.rows import bronze, day, physical_plan, inventory_row, values
from tillhouse.datasets import INVENTORY
from tillhouse.streaming.stock import detect_stockouts


def test_detects_stockouts_with_single_shuffle(spark):
    new_rows = [
        inventory_row(on=2, onhand=0, load=3),
        inventory_row(on=1, onhand=9, load=3),
        inventory_row("B", on=2, onhand=0, load=3),
    ]
    alerts_df = detect_stockouts(
        bronze(spark, INVENTORY, inventory_row(onhand=4)),
        bronze(spark, INVENTORY, *new_rows),
    )
    assert physical_plan(alerts_df).count("Exchange") == 1
    assert values(alerts_df, "sku_id", "inventory_date", "previous_onhand_qty") == [
        ("A", day(2), 4)
    ]
