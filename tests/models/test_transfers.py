import random
from collections import Counter

from tests.extracts import write_extract
from tests.rows import (
    make_df,
    transaction_row,
    product_row,
    inventory_row,
    store_row,
    values,
)
from tillhouse.models.queries import stock_transfer_plan
from tillhouse.models.transfers import allocate_transfers

OPTIONS_SCHEMA = """
    sku_id string, to_store_id bigint, from_store_id bigint, distance_km double, needed_qty bigint, surplus_qty bigint
"""


def test_replenishes_sold_out_store_from_nearest_open_stores_with_surplus(
    spark, tmp_path
):
    # (store ID, degrees north of store 7, on-hand quantity, status)
    stores = [
        (7, 0, 0, "Aperto"),
        (1, 0.1, 50, "Chiuso"),
        (2, 0.2, 2, "Aperto"),
        (3, 0.3, 5, "Aperto"),
    ]
    stores += [(4, 0.4, 50, "Aperto"), (5, 0.5, 50, "Aperto"), (6, 9, 0, "Aperto")]
    root = write_extract(
        tmp_path,
        bronze_store=[
            store_row(store_id, latitude=40 + offset, longitude=9, store_status=status)
            for store_id, offset, _, status in stores
        ],
        bronze_inventory=[
            inventory_row(onhand=onhand, store_id=store_id, intransit_qty=1)
            for store_id, _, onhand, _ in stores
        ],
        bronze_transactions=[
            transaction_row(code, quantity_sold=20, store_id_fullfilled=code)
            for code in ("007", "006")
        ],
        bronze_product=[product_row()],
    )
    transfers = values(
        stock_transfer_plan(spark, root),
        "from_store_id",
        "to_store_id",
        "quantity",
        "retail_value",
    )
    assert transfers == [(3, 7, 3, 30.0), (4, 7, 6, 60.0)]


def test_allocation_respects_limits_and_leaves_no_feasible_transfer(spark):
    rng = random.Random(6)
    demand = {
        (sku, store_id): rng.randint(1, 9) for sku in "AB" for store_id in range(12)
    }
    surplus = {
        (sku, store_id): rng.randint(1, 9) for sku in "AB" for store_id in range(12, 22)
    }
    routes = {
        (target, source): float(rng.randint(1, 5))
        for target in range(12)
        for source in range(12, 22)
    }
    routes = dict(rng.sample(sorted(routes.items()), 50))
    options = [
        (sku, *route, km, demand[sku, route[0]], surplus[sku, route[1]])
        for sku in "AB"
        for route, km in routes.items()
    ]

    transferred = Counter()
    for row in allocate_transfers(make_df(spark, OPTIONS_SCHEMA, options)).collect():
        assert row.quantity > 0 and (row.to_store_id, row.from_store_id) in routes
        transferred.update(
            {
                (row.sku_id, row.to_store_id): row.quantity,
                (row.sku_id, row.from_store_id): row.quantity,
            }
        )
    remaining = {
        position: quantity - transferred[position]
        for position, quantity in (demand | surplus).items()
    }
    assert min(remaining.values()) == 0
    assert not [
        option
        for option in options
        if remaining[option[0], option[1]] and remaining[option[0], option[2]]
    ]


def test_null_keys_and_empty_input_return_empty_plan(spark, empty_extract, tmp_path):
    null_key_extract = write_extract(
        tmp_path,
        bronze_inventory=[inventory_row(onhand=0), inventory_row(None)],
        bronze_store=[store_row(None)],
    )
    assert (
        stock_transfer_plan(spark, null_key_extract).isEmpty()
        and stock_transfer_plan(spark, empty_extract).isEmpty()
    )
