"""Tests for the stock analytics, using small inputs with hand-computed expected results."""

from datetime import timedelta

from tests.rows import day, february, transaction_row, product_row, inventory_row
from tillhouse.analytics import queries


def stock_history(*quantities, sku="A"):
    """Build daily inventory snapshots for one stock position, starting on March 1."""
    return [
        inventory_row(sku, on=day_number, onhand=onhand)
        for day_number, onhand in enumerate(quantities, 1)
    ]


def days_ago(days):
    return day(1) - timedelta(days=days)


def test_stock_cover_uses_28_days_of_sales_by_fulfilling_store(answer):
    snapshots = [
        inventory_row("A", onhand=6),
        inventory_row("B", onhand=-2),
        inventory_row("C"),
        inventory_row("old", inventory_date=days_ago(1)),
    ]
    sales = [
        transaction_row(
            "first day",
            transaction_date=days_ago(27),
            quantity_sold=4,
            store_id_origin="900",
        ),
        transaction_row("too early", transaction_date=days_ago(28)),
        transaction_row("other store", store_id_fullfilled="008"),
        transaction_row("R1", sku_id="B"),
    ]
    assert answer(
        queries.stock_cover_days, inventory=snapshots, transactions=sales
    ) == [
        ("1", "A", 7, day(1), 6, 4, 42.0),
        ("1", "B", 7, day(1), -2, 1, 0.0),
        ("1", "C", 7, day(1), 5, 0, None),
    ]


def test_stockout_period_ends_on_nonzero_stock_or_missing_day(answer):
    periods = answer(
        queries.stockout_spells, inventory=stock_history(0, 0, 3, 0, -1, 0, None, 0)
    )
    assert [period[3:] for period in periods] == [
        (day(1), day(2), 2, True),
        (day(4), day(4), 1, False),
        (day(6), day(6), 1, False),
        (day(8), day(8), 1, False),
    ]


def test_lost_sales_use_daily_opening_stock(answer):
    snapshots = stock_history(5, 2, 0, -1, 0) + stock_history(
        1, 1, 1, 1, 0, sku="empty only at the end"
    )
    sales = [
        transaction_row(f"R{day_number}", on=day_number, quantity_sold=units)
        for day_number, units in ((1, 50), (2, 1), (3, 2), (4, 70))
    ]
    assert answer(
        queries.lost_sales_estimate, inventory=snapshots, transactions=sales
    ) == [("1", "A", 7, 2, 1, 3, 1.5)]


def test_reconciliation_accounts_for_receipts_sales_and_returns_and_skips_gaps(answer):
    snapshots = [
        *stock_history(10, 8, 9, None, 1),
        inventory_row(on=6, onhand=3, receipts_qty=5),
    ]
    sales = [
        transaction_row(None, on=2, quantity_sold=2),
        transaction_row("return", on=3, quantity_sold=-1),
        transaction_row("R1", on=6),
    ]
    actual = answer(
        queries.stock_movement_reconciliation, inventory=snapshots, transactions=sales
    )
    assert actual == [("1", "A", 7, day(6), 1, 5, 1, 3, -2)]


def test_gap_fill_only_fills_interior_gaps(answer):
    filled = answer(
        queries.inventory_gap_fill,
        inventory=[
            *stock_history(None, -3, None),
            inventory_row(on=5),
            inventory_row("B", on=9),
        ],
    )
    assert filled == [
        ("1", "A", 7, day(3), day(2), -3),
        ("1", "A", 7, day(4), day(2), -3),
    ]


def test_sell_through_uses_only_weekly_closing_stock(answer):
    snapshots = [
        inventory_row(on=1),
        inventory_row("?", on=8),
        inventory_row(on=7),
        inventory_row(on=9, onhand=-4),
        inventory_row(on=1, store_id=8, onhand=-9),
    ]
    sales = [transaction_row("R1", on=1, quantity_sold=15), transaction_row("R2", on=2)]
    assert answer(
        queries.style_sell_through,
        inventory=snapshots,
        transactions=sales,
        product=[product_row()],
    ) == [
        ("SA", february(23), 15, 5, 75.0),
        ("SA", day(2), 1, 0, 100.0),
        ("SA", day(9), 0, 0, None),
    ]


def test_month_end_stock_without_unit_cost_is_counted_but_not_valued(answer):
    products = [
        product_row("A", division_desc="W", unit_cost=2.5),
        product_row("B", division_desc="W"),
    ]
    snapshots = [
        *stock_history(99, 4),
        inventory_row("B", on=2),
        inventory_row("C", on=2, onhand=-1),
        inventory_row("?", inventory_date=february(3)),
    ]
    assert answer(
        queries.month_end_stock_value, inventory=snapshots, product=products
    ) == [
        (february(3), 7, None, 5, 0.0, 5),
        (day(2), 7, "W", 9, 10.0, 5),
    ]


def test_size_run_is_broken_only_when_partially_in_stock(answer):
    products = [
        product_row(size, style_id="T", color_id="red", size=size) for size in "SML"
    ]
    broken = [
        inventory_row("S", onhand=0),
        inventory_row("M"),
        inventory_row("L", onhand=2),
        inventory_row("L", onhand=-2, channel_id="2"),
    ]
    complete_or_sold_out = [
        inventory_row("S", store_id=8),
        inventory_row("S", store_id=9, onhand=0),
        inventory_row("M", store_id=9, onhand=0),
    ]
    actual = answer(
        queries.broken_size_runs,
        inventory=broken + complete_or_sold_out,
        product=products,
    )
    assert actual == [(7, "T", "red", 3, 1, "L,S")]


def test_average_stock_uses_only_days_with_snapshots(answer):
    sales = [
        transaction_row("R1", amount=30.0, total_cost=20.0),
        transaction_row("no cost", total_cost=None),
    ]
    snapshots = stock_history(10, None, -6)
    products = [product_row(department_code="D", unit_cost=2.0)]
    actual = answer(
        queries.stock_turn_by_department,
        inventory=snapshots,
        transactions=sales,
        product=products,
    )
    assert actual == [(day(1), "D", 10.0, 20.0, 10.0, 2.0, 1.0)]


def test_dead_stock_requires_eight_weeks_without_sale_or_restock(answer):
    history = {
        "dead": {56: 5},
        "one day short": {55: 5},
        "restocked": {90: 5, 60: 0, 2: 0, 1: 5},
        "restocked long ago": {90: 5, 80: 0, 70: 5},
        "sold": {90: 5},
    }
    snapshots = [
        inventory_row(sku, onhand=n, inventory_date=days_ago(age))
        for sku in history
        for age, n in history[sku].items()
    ]
    snapshots += map(inventory_row, history)
    sales = [transaction_row(sku_id="sold", transaction_date=days_ago(55))]
    assert answer(
        queries.dead_stock,
        inventory=snapshots,
        transactions=sales,
        product=[product_row("dead", unit_cost=2)],
    ) == [
        ("1", "dead", 7, 5, None, 56, 10.0),
        ("1", "restocked long ago", 7, 5, None, 70, None),
    ]
