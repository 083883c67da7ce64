"""Physical plan checks for optimizations that keep daily runs cheap on large tables but are not visible in results."""

import re

import pytest

from tests.rows import bronze, load, physical_plan
from tillhouse.analytics.queries import (
    lost_sales_estimate,
    stock_movement_reconciliation,
)
from tillhouse.datasets import INVENTORY
from tillhouse.layers import open_layers
from tillhouse.plans.silver import merge_into_silver
from tillhouse.reports.loads import audit_merges
from tillhouse.session import clone_session
from tillhouse.sources.table import Table
from tillhouse.warehouse import Warehouse


def count_shuffles_after_scans(df, column):
    """Return the number of downstream shuffles for each file scan that reads the column."""
    counts, ancestors = [], []
    for node in physical_plan(df).splitlines():
        depth = len(node) - len(node.lstrip(" :+-"))
        ancestors = [(level, text) for level, text in ancestors if level < depth] + [
            (depth, node)
        ]
        if "FileScan" in node and column in node:
            counts.append(sum("Exchange" in text for _, text in ancestors))
    return counts


def test_deduplication_prunes_columns_after_last_required_column(spark, odd_extract):
    plan = physical_plan(open_layers(spark, odd_extract).stock_rows())
    assert "channel_desc" in plan and "intransit_qty" not in plan


@pytest.mark.parametrize("query", [lost_sales_estimate, stock_movement_reconciliation])
def test_inventory_is_shuffled_once_when_joined_to_sales(spark, odd_extract, query):
    session = clone_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    )
    assert count_shuffles_after_scans(query(session, odd_extract), "onhand_qty") == [1]


def test_merge_audit_shuffles_keys_once(spark, odd_extract):
    plan = physical_plan(
        audit_merges(open_layers(spark, odd_extract).bronze(INVENTORY), INVENTORY)
    )
    assert len(re.findall(r"Exchange hashpartitioning\(.*sku_id", plan)) == 1
