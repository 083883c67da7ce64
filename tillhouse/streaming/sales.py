"""The daily sales mart, updated incrementally from the change feed instead of by the daily run."""

from pyspark.sql import DataFrame

from tillhouse.datasets import TRANSACTIONS
from tillhouse.operators.upsert import upsert_by_date
from tillhouse.plans.gold import MartJob
from tillhouse.plans.marts import DAILY_SALES
from tillhouse.plans.silver import exclude_withdrawn, to_silver
from tillhouse.sources.table import Table
from tillhouse.warehouse import Warehouse


def live_sales_table(warehouse: Warehouse) -> Table:
    """Return the streaming copy of the mart, partitioned so that a batch rewrites only the affected dates."""
    return warehouse.table(
        f"gold/live_{DAILY_SALES.name}", date_column=TRANSACTIONS.date_column
    )


def update_daily_sales(warehouse: Warehouse) -> bool:
    """Update the mart with the pending transaction loads. Return whether there were any.

    Distinct receipt counts are not additive, so they cannot be corrected by subtraction. Instead, the stream stores
    the latest version of each line, partitioned by date, and recomputes the dates where a batch adds or removes lines.
    Unlike in Silver, a line with a null in its key replaces the earlier version, as it would in a full rebuild.
    """
    lines_table = warehouse.table(
        "state/sales_lines", date_column=TRANSACTIONS.date_column
    )

    def process_batch(batch_df: DataFrame, _: str) -> None:
        latest_df = to_silver(
            exclude_withdrawn(warehouse, batch_df),
            TRANSACTIONS,
            ("line_id", *DAILY_SALES.fact_columns),
        )
        upsert_by_date(lines_table, latest_df, TRANSACTIONS.key)
        MartJob(
            warehouse, DAILY_SALES, lines_table, live_sales_table(warehouse)
        ).refresh()

    return warehouse.feed(TRANSACTIONS, "daily_sales").drain(process_batch)
