from tests.rows import bronze, evaluate, inventory_row, values
from tillhouse.datasets import INVENTORY
from tillhouse.functions.retail import stock_status, store_code, total_available


def test_store_codes_are_padded_or_truncated_to_three_characters(spark):
    expected = {"7": "007", "007": "007", "1234": "123", "": "000", None: None}
    assert evaluate(spark, store_code("value"), expected) == expected
    assert evaluate(spark, store_code("value"), [7, 1234], "bigint") == {
        7: "007",
        1234: "123",
    }


def test_negative_quantity_is_low_stock_and_null_quantity_is_in_stock(spark):
    inventory_df = bronze(
        spark,
        INVENTORY,
        *[
            inventory_row(onhand=quantity, onorder_qty=10)
            for quantity in (None, -1, 0, 4, 5)
        ]
    )
    assert values(
        inventory_df.select(
            "onhand_qty",
            stock_status().alias("status"),
            total_available().alias("total"),
        )
    ) == [
        (None, "IN STOCK", None),
        (-1, "LOW STOCK", 9),
        (0, "OUT OF STOCK", 10),
        (4, "LOW STOCK", 14),
        (5, "IN STOCK", 15),
    ]
