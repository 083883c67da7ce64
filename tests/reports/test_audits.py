"""Tests for the Bronze and Silver audits, using small inputs with hand-computed expected results."""

from datetime import datetime

from tests.rows import (
    day,
    transaction_row,
    primary_run_time,
    product_row,
    inventory_row,
    store_row,
)
from tillhouse.reports import queries

# The business day of 3 March begins at this UTC time.
BUSINESS_MIDNIGHT_UTC = datetime(2026, 3, 2, 18, 30)
FAULTY_LINES = [
    transaction_row("sound"),
    transaction_row("corrected", amount=-5.0),
    transaction_row("corrected", load=3),
    transaction_row("return", quantity_sold=-1, amount=-8.0, transaction_type="Return"),
    transaction_row("negative", amount=-0.5),
    transaction_row("no sku", sku_id=None),
]


def test_bronze_counts_include_duplicates(answer):
    rows = [
        inventory_row(),
        inventory_row(),
        inventory_row(_source_file="second.csv"),
        inventory_row(load=3),
    ]
    assert answer(queries.bronze_table_counts, inventory=rows)[:2] == [
        ("INVENTORY", 4, 3, 2, primary_run_time(3)),
        ("PRODUCT", 0, 0, 0, None),
    ]


def test_arrival_delay_uses_business_date_of_load(answer):
    rows = [
        inventory_row(),
        inventory_row(),
        inventory_row(_loaded_at=BUSINESS_MIDNIGHT_UTC),
        inventory_row(on=5),
        inventory_row(on=None),
    ]
    assert answer(queries.late_arrival_profile, inventory=rows) == [
        ("inventory", -3, 1, 25.0),
        ("inventory", 1, 2, 75.0),
        ("inventory", 2, 1, 100.0),
    ]


def test_merge_audit_counts_inserts_once_and_null_keys_per_load(answer):
    first_load = [
        transaction_row("R1"),
        transaction_row("R1", on=2),
        transaction_row(None),
        transaction_row(None),
    ]
    second_load = [
        transaction_row(receipt_id, on=None, load=3)
        for receipt_id in ("R1", "R2", None)
    ]
    assert answer(
        queries.merge_audit_by_load, transactions=first_load + second_load
    ) == [
        ("transactions", primary_run_time(2), 4, 1, 0, 1, day(1), day(2)),
        ("transactions", primary_run_time(3), 3, 1, 1, 1, None, None),
    ]


def test_duplicate_key_check_treats_nulls_as_equal(answer):
    rows = [
        inventory_row(),
        inventory_row(),
        inventory_row(onhand=None, load=3),
        inventory_row(None),
        inventory_row(None, load=3),
        inventory_row("once"),
    ]
    assert answer(queries.duplicate_inventory_keys, inventory=rows) == [
        ("1", None, 7, day(1), 2, 2, 1, 2),
        ("1", "A", 7, day(1), 3, 2, 2, 1),
    ]


def test_timestamp_parsing_requires_full_match_and_valid_date(answer):
    raw_timestamps = [
        "2025-11-03-14.05.09.12",
        "2025 01 02 03.04.05.6",
        "2025-02-30-00.00.00.0",
        " 2025-11-03-14.05.09.1",
        None,
    ]
    audit = answer(
        queries.timestamp_repair_audit,
        store=[store_row(created_timestamp=text) for text in raw_timestamps],
    )
    earliest = datetime(2025, 1, 2, 3, 4, 5, 600_000)
    latest = datetime(2025, 11, 3, 14, 5, 9, 120_000)
    assert audit[2:4] == [
        ("store", "created_timestamp", 1, 2, 2, earliest, latest),
        ("store", "updated_timestamp", 5, 0, 0, None, None),
    ]


def test_scorecard_excludes_superseded_records(answer):
    scorecard = answer(queries.dq_scorecard, transactions=FAULTY_LINES)
    assert len(scorecard) == 16 and scorecard[0] == (
        "inventory",
        "dq_inventory_date",
        0,
        0,
        None,
    )
    failed_checks = [row[1:] for row in scorecard if row[3]]
    assert failed_checks == [
        ("dq_amount", 3, 2, 40.0),
        ("dq_quantity", 4, 1, 20.0),
        ("dq_sku_id", 4, 1, 20.0),
    ]


def test_quarantine_reports_which_marts_still_include_each_line(answer):
    assert [
        (row[0], *row[-3:])
        for row in answer(queries.dq_quarantine_transactions, transactions=FAULTY_LINES)
    ] == [
        ("negative", "dq_amount", True, False),
        ("no sku", "dq_sku_id", True, True),
        ("return", "dq_quantity,dq_amount", False, False),
    ]


def test_negative_amounts_with_positive_quantity_are_counted_separately(answer):
    result = answer(
        queries.negative_amounts_by_type,
        transactions=[*FAULTY_LINES, transaction_row("free", amount=0.0)],
    )
    assert result == [(None, 1, -0.5, -0.5, 1), ("Return", 1, -8.0, -8.0, 0)]


def test_excluded_and_disputed_lines_reconcile_silver_and_mart_revenue(answer):
    assert answer(
        queries.gold_revenue_reconciliation,
        transactions=[*FAULTY_LINES, transaction_row("R9", on=None, amount=None)],
    ) == [
        (None, 1, 0.0, 0.0, 1, 0.0, 0.0, 0.0),
        (day(1), 5, 21.5, -8.0, 1, -0.5, 30.0, 29.5),
    ]


def test_freshness_check_allows_one_business_day_of_lag(answer):
    tables = {
        "transactions": [transaction_row("R1"), transaction_row("R2", on=None)],
        "inventory": [inventory_row(_loaded_at=BUSINESS_MIDNIGHT_UTC)],
    }
    assert answer(queries.silver_freshness_check, **tables) == [
        ("inventory", 1, day(1), 1, day(3), 2, False),
        ("transactions", 2, day(1), 1, day(2), 1, True),
    ]


def test_date_left_empty_by_correction_is_reported_missing(answer):
    lines = [
        transaction_row("R1", on=1),
        transaction_row("moved", on=2),
        transaction_row("moved", on=4, load=5),
        transaction_row(None, on=3),
    ]
    result = answer(
        queries.missing_business_dates,
        transactions=lines,
        inventory=[inventory_row(on=9)],
    )
    assert result == [("transactions", day(2))]


def test_sku_with_trailing_space_is_reported_as_orphan(answer):
    trailing_space_rows = [
        transaction_row("R2", sku_id="A ", amount=1.004),
        transaction_row(None, sku_id="A ", on=4, quantity_sold=-3, amount=None),
    ]
    result = answer(
        queries.orphan_skus,
        transactions=[*FAULTY_LINES, *trailing_space_rows],
        product=[product_row("A"), product_row(None)],
    )
    assert result == [("A ", 2, -2, 1.0, day(1), day(4))]


def test_null_onhand_is_not_counted_as_negative(answer):
    rows = [
        inventory_row(onhand=-1),
        inventory_row(None, onhand=-2, store_id=8),
        inventory_row("B", onhand=None),
        inventory_row("C", onhand=0),
    ]
    assert answer(queries.negative_onhand_share, inventory=rows) == [(4, 2, 50.0, 1, 2)]


def test_store_key_audit_assigns_first_matching_finding(answer):
    lines = [
        transaction_row(f"R{code}", store_id_origin=code)
        for code in (None, "0071", "9", "123", "7", "007")
    ]
    assert answer(
        queries.store_key_audit,
        transactions=lines,
        store=[store_row(7), store_row(123), store_row(1234)],
    ) == [
        (None, None, 1, 0, "NULL"),
        ("007", "007", 1, 1, "MATCHED"),
        ("0071", "007", 1, 1, "TRUNCATED"),
        ("123", "123", 1, 2, "AMBIGUOUS"),
        ("7", "007", 1, 1, "PADDED"),
        ("9", "009", 1, 0, "UNKNOWN"),
    ]


def test_timestamp_in_perimeter_column_is_flagged(answer):
    stores = [store_row(7, perimeter="2025-11-03-14.05"), store_row(None)]
    assert answer(queries.store_status_and_perimeter_counts, store=stores) == [
        ("perimeter", None, 1, False),
        ("perimeter", "2025-11-03-14.05", 1, True),
        ("store_status", "Aperto", 2, False),
    ]
