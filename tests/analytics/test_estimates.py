"""Tests that compare sketch-based estimates with exact results from DuckDB."""

from math import ceil, floor

import pytest

from tests.duck import fetch
from tillhouse.analytics import queries
from tillhouse.crosscheck import get_sql

DATED_SALES = f"""
    SELECT *, date_trunc('month', transaction_date)::DATE AS sales_month
    FROM ({get_sql("sale_lines")}) WHERE transaction_date IS NOT NULL
"""


@pytest.fixture(params=["large_extract", "odd_extract", "empty_extract"])
def root(request):
    return request.getfixturevalue(request.param)


def assert_distinct_counts_are_close(estimated, exact):
    """Compare rows of (*keys, row count, distinct count), allowing error only in the distinct count."""
    expected = {row[:-1]: row[-1] for row in exact}
    assert sorted((tuple(row[:-1]) for row in estimated), key=str) == sorted(
        expected, key=str
    )
    errors = [
        (abs(row[-1] - expected[row[:-1]]), expected[row[:-1]]) for row in estimated
    ]
    assert all(error <= max(2, 0.15 * count) for error, count in errors)
    assert sum(error <= max(2, 0.05 * count) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_receipt_counts_are_estimated_at_every_grain(spark, root):
    exact_sql = f"""
        SELECT
            ['month_division', 'month', 'division', 'total'][1 + grouping(sales_month, division_desc)],
            sales_month, division_desc, count(*), count(DISTINCT transaction_id)
        FROM ({DATED_SALES}) LEFT JOIN ({get_sql("silver_product_full")}) USING (sku_id)
        GROUP BY CUBE (sales_month, division_desc) HAVING count(*) > 0
    """
    assert_distinct_counts_are_close(
        queries.approx_receipts_rollup(spark, root).collect(), fetch(root, exact_sql)
    )


def test_assortment_breadth_is_estimated_per_store_and_chain_wide(spark, root):
    exact_sql = """
        SELECT date_trunc('week', inventory_date)::DATE AS week, store_id, count(*), count(DISTINCT sku_id)
        FROM bronze_inventory
        WHERE onhand_qty > 0 AND COLUMNS(['sku_id', 'store_id', 'inventory_date']) IS NOT NULL
        GROUP BY week, ROLLUP (store_id)
    """
    assert_distinct_counts_are_close(
        queries.approx_assortment_breadth(spark, root).collect(), fetch(root, exact_sql)
    )


def test_quantile_rank_error_is_within_half_a_percent(spark, root):
    exact_sql = f"""
        WITH receipts AS (
            SELECT channel_id, sales_month, transaction_id, sum(revenue) AS value FROM ({DATED_SALES}) GROUP BY ALL
        )
        SELECT channel_id, sales_month, list(value ORDER BY value) FROM receipts GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in fetch(root, exact_sql)}
    for row in queries.approx_receipt_value_quantiles(spark, root).collect():
        receipt_values = groups.pop(row[:2])
        count = len(receipt_values)
        assert row.receipts == count and row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            low = max(floor((quantile - 0.005) * count), 1)
            high = min(ceil((quantile + 0.005) * count) + 1, count)
            assert (
                receipt_values[low - 1] - 0.005
                <= estimate
                <= receipt_values[high - 1] + 0.005
            )
    assert not groups


def test_hot_keys_include_all_frequent_values_and_exclude_rare_values(spark, root):
    estimates = {
        row[:2]: row.approx_rows
        for row in queries.approx_hot_keys(spark, root).collect()
    }
    for label in (
        "transactions.sku_id",
        "transactions.store_id_origin",
        "inventory.sku_id",
        "inventory.store_id",
    ):
        table, column = label.split(".")
        counts = fetch(
            root,
            f"SELECT {column}::VARCHAR AS v, count(*) FROM bronze_{table} WHERE v NOTNULL GROUP BY v",
        )
        total = sum(count for _, count in counts)
        for value, count in counts:
            if (label, value) in estimates:
                assert count >= 0.005 * total and abs(
                    estimates.pop((label, value)) - count
                ) <= ceil(0.001 * total)
            else:
                assert count < 0.01 * total
    assert not estimates
