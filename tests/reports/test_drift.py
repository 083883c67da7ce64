import re

from tests.rows import bronze, day, physical_plan, inventory_row, values
from tillhouse.datasets import INVENTORY
from tillhouse.plans.silver import replace_silver
from tillhouse.reports.quality import detect_silver_drift
from tillhouse.session import clone_session
from tillhouse.warehouse import Warehouse


def test_key_level_comparison_is_limited_to_mismatched_partitions(spark, tmp_path):
    session = clone_session(spark, {"spark.sql.maxMetadataStringLength": 1000})
    table = Warehouse(session, tmp_path).silver(INVENTORY)
    merged_rows = [inventory_row(on=1), inventory_row(on=2), inventory_row("B", on=2)]
    replace_silver(table, bronze(session, INVENTORY, *merged_rows), INVENTORY)
    bronze_df = bronze(
        session,
        INVENTORY,
        *merged_rows,
        inventory_row(on=1, load=1),
        inventory_row(on=2, load=3)
    )
    drift_df = detect_silver_drift(bronze_df, table.read(), INVENTORY)
    assert re.search(
        r"PartitionFilters: \[[^]]*inventory_date#\d+ = 2026-03-02",
        physical_plan(drift_df),
    )
    assert values(drift_df) == [(day(2), 2, 0, 1, 0, 0)]
