"""Inventory productivity metrics: stock turnover, gross margin return on inventory (GMROI) and dead stock.

``stock_df`` and ``sales_df`` are the outputs of ``Layers.stock_rows`` and ``Layers.sale_lines``.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import POSITION_KEY, FULFILMENT_KEY
from tillhouse.functions.clock import month_start
from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.retail import store_code

IDLE_DAYS = 56


def compute_stock_turns(
    stock_df: DataFrame, sales_df: DataFrame, product_df: DataFrame
) -> DataFrame:
    """Compute cost of goods sold and gross profit relative to average stock at cost, per department and month.

    The average covers only the days that have stock rows, so a missing file is not treated as zero stock.
    Negative stock is clamped to zero, and sale lines with a null ``total_cost`` are excluded. ``product_df`` must
    include ``department_code`` and ``unit_cost``.
    """
    # Encode the days of the month as a bitmask to avoid a distinct count on the largest table.
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.dayofmonth("inventory_date")
    )
    onhand_df = stock_df.select(
        "sku_id",
        month_start("inventory_date").alias("sales_month"),
        F.greatest("onhand_qty", F.lit(0)).alias("unit_days"),
        day_bit.alias("days"),
    )
    costed_sales_df = sales_df.dropna(subset=["transaction_date", "total_cost"]).select(
        "sku_id",
        month_start("transaction_date").alias("sales_month"),
        "revenue",
        "total_cost",
    )
    agg_exprs = [
        F.bit_or("days").alias("days"),
        sum_or_zero("revenue").alias("revenue"),
        sum_or_zero("total_cost").alias("total_cost"),
    ]
    department_totals_df = (
        onhand_df.unionByName(costed_sales_df, allowMissingColumns=True)
        .groupBy("sku_id", "sales_month")
        .agg(F.sum("unit_days").alias("unit_days"), *agg_exprs)
        .join(product_df, "sku_id", "left")
        .groupBy("sales_month", "department_code")
        .agg(
            sum_or_zero(F.col("unit_days") * F.col("unit_cost")).alias("cost_days"),
            *agg_exprs
        )
    )
    stock_days = F.bit_count(F.bit_or("days").over(Window.partitionBy("sales_month")))
    avg_stock_cost = F.try_divide("cost_days", stock_days)
    gross_profit = F.col("revenue") - F.col("total_cost")
    return department_totals_df.select(
        "sales_month",
        "department_code",
        avg_stock_cost.alias("average_stock_cost"),
        F.col("total_cost").alias("cost_of_sales"),
        gross_profit.alias("gross_profit"),
        F.try_divide("total_cost", avg_stock_cost).alias("turns"),
        F.try_divide(gross_profit, avg_stock_cost).alias("profit_per_stock_euro"),
    )


def find_dead_stock(
    stock_df: DataFrame,
    sales_df: DataFrame,
    product_df: DataFrame,
    as_of_date: date | None,
    min_idle_days: int = IDLE_DAYS,
) -> DataFrame:
    """Return positions in stock on ``as_of_date`` with no sales for at least ``min_idle_days``, valued at cost.

    Idle days are counted from the last sale or the start of the current in-stock period, whichever is later, so
    new arrivals and recent restocks are excluded. ``product_df`` must include ``unit_cost``.
    """
    cutoff_date = F.lit(as_of_date).cast("date")
    onhand_qty = F.col("onhand_qty")
    inventory_date = F.col("inventory_date")
    last_stockout_date = F.max(F.when(onhand_qty <= 0, inventory_date)).over(
        Window.partitionBy(*POSITION_KEY)
    )
    onhand_df = (
        stock_df.filter(inventory_date <= cutoff_date)
        .withColumn(
            "in_current_run",
            F.coalesce(inventory_date > last_stockout_date, F.lit(True)),
        )
        .filter("in_current_run")
        .groupBy(*POSITION_KEY)
        .agg(
            F.max(F.when(inventory_date == cutoff_date, onhand_qty)).alias(
                "onhand_qty"
            ),
            F.min(inventory_date).alias("stocked_since"),
        )
    )
    sales_to_date_df = sales_df.filter(
        (F.col("units") > 0) & (F.col("transaction_date") <= cutoff_date)
    )
    return (
        onhand_df.dropna(subset="onhand_qty")
        .withColumn("fulfilling_code", store_code("store_id"))
        .join(
            sales_to_date_df.groupBy(*FULFILMENT_KEY).agg(
                F.max("transaction_date").alias("last_sold")
            ),
            FULFILMENT_KEY,
            "left",
        )
        .withColumn(
            "idle_days",
            F.datediff(cutoff_date, F.greatest("stocked_since", "last_sold")).cast(
                "bigint"
            ),
        )
        .filter(F.col("idle_days") >= min_idle_days)
        .join(product_df, "sku_id", "left")
        .select(
            *POSITION_KEY,
            onhand_qty,
            "last_sold",
            "idle_days",
            (onhand_qty * F.col("unit_cost")).alias("cost_value")
        )
    )
