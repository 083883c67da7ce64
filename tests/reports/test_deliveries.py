"""Tests for the delivery reports, using synthetic files with hand-computed expected results."""

from datetime import timedelta

from tests.rows import (
    fallback_run_time,
    day,
    deliver,
    file_lines,
    primary_run_time,
    inventory_row,
    values,
    write_file,
)
from tillhouse.datasets import INVENTORY, PRODUCT, STORE
from tillhouse.plans.bronze import load_bronze
from tillhouse.plans.rehearsals import fact_load_latency
from tillhouse.reports import queries
from tillhouse.session import clone_session
from tillhouse.sources.layout import daily_path
from tillhouse.warehouse import Warehouse

HEADER, RECORD = file_lines(INVENTORY, inventory_row())


def test_load_and_reports_have_consistent_line_counts_for_edge_case_files(
    spark, tmp_path
):
    session = clone_session(spark, {"spark.sql.files.maxPartitionBytes": "4k"})
    root = str(tmp_path)
    paths = [daily_path(INVENTORY, day(day_number)) for day_number in (1, 2, 3, 4)]
    files = {
        paths[0]: [HEADER, RECORD, "  ", "", RECORD],
        paths[1]: ["", RECORD, RECORD],
        paths[2]: [HEADER, *[RECORD, " "] * 500, HEADER],
        f"{paths[3]}/part-0": [HEADER, RECORD, RECORD],
        f"{paths[3]}/part-1": [HEADER, RECORD],
    }
    for path, lines in files.items():
        write_file(tmp_path / "landing", path, lines)
    warehouse = Warehouse(session, root)
    load_bronze(warehouse, primary_run_time(4))

    bronze_df = warehouse.bronze(INVENTORY).read()
    assert values(bronze_df.groupBy("_source_file").count()) == list(
        zip(paths, [3, 2, 1000, 3])
    )
    assert values(bronze_df.filter("channel_id = '  '"), "channel_id", "sku_id") == [
        ("  ", None)
    ]
    rejects = values(
        queries.load_reject_report(session, root),
        "file_path",
        "data_lines",
        "loaded_lines",
    )
    assert rejects == list(zip(paths, [3, 2, 1001, 3], [3, 2, 1000, 3]))
    deliveries_df = queries.landing_delivery_check(
        session, root, day(1), day(4)
    ).filter("dataset = 'Inventory'")
    assert values(deliveries_df, "expected_path", "data_lines") == list(
        zip(paths, [3, 2, 1001, 3])
    )
    catalog = values(
        queries.landing_file_catalog(spark, root),
        "file_path",
        "line_count",
        "already_loaded",
    )
    assert catalog == list(zip(paths, [5, 3, 1002, 4], [True] * 4))


def test_skips_one_header_per_file_across_many_small_files(spark, warehouse):
    for day_number in range(1, 31):
        deliver(warehouse, INVENTORY, day_number, inventory_row())
    report_df = queries.landing_delivery_check(spark, warehouse.root, day(1), day(30))
    assert values(report_df.filter("dataset = 'Inventory'"), "data_lines") == [1] * 30


def test_file_arriving_exactly_at_run_time_is_on_time(spark, warehouse):
    deliver(warehouse, INVENTORY, 2, at=primary_run_time(2))
    deliver(warehouse, PRODUCT, 2, at=fallback_run_time(2))
    deliver(warehouse, STORE, 2, at=fallback_run_time(2) + timedelta(hours=8))
    report_df = queries.landing_delivery_check(spark, warehouse.root, day(2), day(2))
    assert values(report_df, "dataset", "delivery", "arrival_date") == [
        ("Inventory", "PRIMARY", day(2)),
        ("Product", "FALLBACK", day(2)),
        ("Store", "LATE", day(3)),
        ("Transactions", "MISSING", None),
    ]


def test_header_check_ignores_case_but_enforces_column_order(spark, warehouse):
    headers = [
        HEADER.title(),
        "|".join(reversed(INVENTORY.columns)),
        HEADER.replace("SKU_ID", '"A|B"| sku_id'),
    ]
    for day_number, header in enumerate(headers, 1):
        write_file(
            f"{warehouse.root}/landing",
            daily_path(INVENTORY, day(day_number)),
            [header],
        )
    assert [
        row[2:] for row in values(queries.file_header_check(spark, warehouse.root))
    ] == [
        (10, 10, "", "", True),
        (10, 10, "", "", False),
        (11, 10, "sku_id", "a|b, sku_id", False),
    ]


def test_latency_report_includes_empty_and_pending_files(answer):
    arrivals = [
        primary_run_time(2) - timedelta(minutes=30),
        primary_run_time(2) + timedelta(hours=1),
        fallback_run_time(6),
    ]
    paths = [daily_path(INVENTORY, day(day_number)) for day_number in (2, 3, 6)]
    lines = [
        (paths[0], 1, HEADER),
        (paths[0], 2, RECORD),
        (paths[2], 1, HEADER),
        (paths[2], 2, RECORD),
    ]
    result = answer(
        fact_load_latency, landing_files=list(zip(paths, arrivals)), landing_lines=lines
    )
    assert [row[3:] for row in result] == [
        (primary_run_time(2), 1, 30.0, True, "LOADED"),
        (primary_run_time(3), 0, 23 * 60.0, False, "NO ROWS"),
        (None, 0, None, None, "WAITING"),
    ]
