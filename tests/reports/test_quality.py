from tests.rows import bronze, day, deliver, inventory_row, store_row, values
from tillhouse.datasets import INVENTORY, STORE
from tillhouse.reports.loads import detect_null_spikes, count_tie_conflicts
from tillhouse.reports.quality import detect_silver_drift
from tillhouse.reports.queries import load_reject_report


def test_drift_distinguishes_missing_stale_duplicate_and_unknown_keys(spark):
    matching_rows = [inventory_row("sound", on=day_number) for day_number in (1, 5)]
    bronze_rows = [
        inventory_row("missing", on=1),
        inventory_row("stale", on=2),
        inventory_row("stale", on=2, load=3),
        inventory_row("twice", on=3),
    ]
    silver_rows = [
        inventory_row("stale", on=2),
        inventory_row("twice", on=3),
        inventory_row("twice", on=3),
        inventory_row("unknown", on=4),
        inventory_row(None),
    ]
    drift_df = detect_silver_drift(
        bronze(spark, INVENTORY, *matching_rows, *bronze_rows),
        bronze(spark, INVENTORY, *matching_rows, *silver_rows),
        INVENTORY,
    )
    assert values(drift_df) == [
        (day(1), 2, 1, 0, 0, 0),
        (day(2), 1, 0, 1, 0, 0),
        (day(3), 1, 0, 0, 1, 0),
        (day(4), 1, 0, 0, 0, 1),
    ]


def test_null_spike_check_flags_missing_column_but_ignores_always_null_column(spark):
    complete_rows = [
        store_row(store_id, load=load_day, perimeter="LFL")
        for store_id in range(10)
        for load_day in (1, 2)
    ]
    shifted_rows = [
        store_row(store_id, _source_file="shifted.csv") for store_id in range(10)
    ]
    spikes_df = detect_null_spikes(
        bronze(spark, STORE, *complete_rows, *shifted_rows), STORE
    )
    assert values(spikes_df) == [("shifted.csv", 10, "perimeter", 10, 100.0, 0.0)]


def test_tie_conflicts_are_counted_by_tiebreaker_level(spark):
    rows = [
        *[inventory_row("once")],
        *[
            inventory_row("superseded", onhand=quantity, load=load_day)
            for quantity, load_day in ((1, 2), (2, 2), (3, 3))
        ],
        *[inventory_row("exact repeat")] * 2,
        *[
            inventory_row("decided by file", onhand=quantity, _source_file=file)
            for quantity, file in ((1, "a"), (2, "b"))
        ],
        *[inventory_row(None, onhand=quantity) for quantity in (1, None)],
    ]
    assert values(count_tie_conflicts(bronze(spark, INVENTORY, *rows), INVENTORY)) == [
        (5, 3, 2, 1)
    ]


def test_rejected_lines_are_quarantined_verbatim(spark, warehouse):
    # A line that is deliberately corrupted for the test.
    malformed_line = '1|"a|b"|A|7|2026-03-01|1,5|x'
    deliver(warehouse, INVENTORY, 2, inventory_row(), malformed_line, "")
    path = "2026-03-02/Inventory/Inventory_20260302.csv"
    assert values(load_reject_report(spark, warehouse.root)) == [
        (path, "Inventory", 2, 1, 1, 1, 0)
    ]
    assert values(warehouse.table("quality/rejected_lines").read()) == [
        (path, malformed_line, "onhand_qty")
    ]
