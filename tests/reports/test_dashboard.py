"""Tests for the dashboard metrics, using small inputs with hand-computed expected results."""

from tests.rows import day, transaction_row, product_row, inventory_row, store_row
from tillhouse.reports import queries

LINES = [
    transaction_row("R1", on=2),
    transaction_row("R2", on=None, total_cost=None),
    transaction_row("return", on=5, quantity_sold=-1, amount=-10.0),
]
STORES = [
    store_row(7),
    store_row(8),
    store_row(9, store_status="APERTO"),
    store_row(10, store_status="Chiuso"),
    store_row(None),
]


def test_day_with_null_costs_adds_revenue_but_no_profit(answer):
    assert answer(queries.dash_kpis, transactions=LINES, store=STORES) == [
        (20.0, 6.0, 30.0, 2, 2)
    ]


def test_coverage_includes_invalid_rows_but_excludes_null_dimension_keys(answer):
    catalog = [product_row(), product_row(None)]
    tables = {
        "transactions": LINES,
        "store": STORES,
        "inventory": [inventory_row(None)] * 2,
        "product": catalog,
    }
    assert answer(queries.coverage_summary, **tables) == [
        (day(2), day(5), 3, 1, 1, 4, 2, 1, 20.0, 30.0)
    ]


def test_daily_revenue_counts_line_once_per_matching_store(answer):
    lines = [*LINES, transaction_row("R3", on=3, store_id_origin="123")]
    result = answer(
        queries.dash_revenue_by_day,
        transactions=lines,
        store=[store_row(123), store_row(1234)],
    )
    assert result == [(day(2), 10.0, 1), (day(3), 20.0, 2)]


def test_top_stores_normalize_ids_and_break_rounded_revenue_ties_by_code(answer):
    lines = [
        transaction_row(
            f"R{store_id}", store_id_origin=str(store_id), amount=10 + store_id / 1e4
        )
        for store_id in range(1, 13)
    ]
    top_stores = answer(
        queries.dash_top_stores,
        transactions=[*lines, transaction_row("padded")],
        store=[store_row(7)],
    )
    assert top_stores[0] == (1, "007", "Store 7", 20.0007, 2)
    assert [int(row[1]) for row in top_stores] == [7, 1, 2, 3, 4, 5, 6, 8, 9, 10]


def test_top_brands_are_case_sensitive_and_include_invalid_amounts(answer):
    catalog = [
        product_row("A"),
        product_row("B", brand="acme"),
        product_row("C", brand=None),
    ]
    lines = [
        transaction_row("R1", amount=None),
        transaction_row("R2", sku_id="B", amount=-1.0),
        transaction_row("R3", sku_id="C", quantity_sold=9),
    ]
    result = answer(queries.dash_top_brands, transactions=lines, product=catalog)
    assert result == [(1, "Acme", 1, None), (2, "acme", 1, -1.0)]


def test_negative_onhand_is_low_stock_and_null_is_neither_low_nor_out_of_stock(answer):
    latest_rows = [
        inventory_row(f"S{onhand}", on=2, onhand=onhand)
        for onhand in (0, -1, 4, 5, None)
    ]
    other_rows = [
        inventory_row(on=1, onhand=0),
        inventory_row(on=None),
        inventory_row("B", on=None),
        inventory_row(None, on=3),
    ]
    assert answer(queries.dash_stock_shares, inventory=latest_rows + other_rows) == [
        ("all", 8, 2, 2, 25.0, 25.0),
        ("latest", 5, 1, 2, 20.0, 40.0),
    ]
