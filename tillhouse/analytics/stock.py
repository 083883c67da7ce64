"""Inventory analytics. ``inventory_df`` holds inventory rows and ``sales_df`` sales lines, as returned by ``Layers``.

A position (channel, SKU, store) has at most one row per day, so its window partition is bounded by the number of days.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.datasets import POSITION_KEY, FULFILMENT_KEY
from tillhouse.functions.clock import week_start
from tillhouse.functions.measures import percent, sum_or_zero
from tillhouse.functions.retail import store_code
from tillhouse.operators.calendar import forward_fill

COVER_WINDOW_DAYS = 28

# Windows sort by their partition columns in this order; the highest-cardinality column goes first to speed up the sort.
_POSITION_PARTITION_COLUMNS = ("sku_id", "store_id", "channel_id")


def compute_days_of_cover(
    inventory_df: DataFrame, sales_df: DataFrame, as_of_date: date | None
) -> DataFrame:
    """Return the inventory rows for ``as_of_date`` with days of cover at the trailing 28-day sales rate."""
    end_date = F.lit(as_of_date).cast("date")
    recent_sales_df = sales_df.filter(
        F.col("transaction_date").between(
            F.date_sub(end_date, COVER_WINDOW_DAYS - 1), end_date
        )
    )
    units_sold_df = recent_sales_df.groupBy(*FULFILMENT_KEY).agg(
        F.sum("units").alias("units_28d")
    )
    days_of_cover = F.try_divide(
        F.greatest("onhand_qty", F.lit(0)) * float(COVER_WINDOW_DAYS), "units_28d"
    )
    return (
        inventory_df.filter(F.col("inventory_date") == end_date)
        .withColumn("fulfilling_code", store_code("store_id"))
        .join(units_sold_df, FULFILMENT_KEY, "left")
        .fillna({"units_28d": 0})
        .select(*inventory_df.columns, "units_28d", days_of_cover.alias("cover_days"))
    )


def find_stockout_periods(inventory_df: DataFrame) -> DataFrame:
    """Find periods of consecutive days with exactly zero stock and flag those restocked the next day.

    Uses gaps and islands: the date minus the row number over a position's zero-stock days is constant within a period.
    """
    day = F.col("inventory_date")
    window = _position_window()
    restocked_next_day = (F.lead(day).over(window) == F.date_add(day, 1)) & (
        F.lead("onhand_qty").over(window) > 0
    )
    return (
        inventory_df.withColumn(
            "back_tomorrow", F.coalesce(restocked_next_day, F.lit(False))
        )
        .filter(F.col("onhand_qty") == 0)
        .withColumn("spell", F.unix_date(day) - F.row_number().over(window))
        .groupBy(*POSITION_KEY, "spell")
        .agg(
            F.min(day).alias("start_date"),
            F.max(day).alias("end_date"),
            F.count("*").alias("spell_days"),
            F.bool_or("back_tomorrow").alias("restocked"),
        )
        .drop("spell")
    )


def estimate_lost_sales(
    inventory_df: DataFrame, sales_df: DataFrame, as_of_date: date | None
) -> DataFrame:
    """Estimate the units each position lost on days with zero opening stock, using its in-stock sales rate.

    Opening stock is the previous day's closing stock; days after ``as_of_date`` are excluded as future dates.
    ``inventory_df`` should come from ``Layers.stock_by_position``, so it needs no further shuffle.
    """
    opening_stock_df = inventory_df.filter(
        F.col("inventory_date") < F.lit(as_of_date).cast("date")
    )
    is_in_stock = F.col("onhand_qty") > 0
    next_day_units = F.col("sold")[F.date_add("inventory_date", 1)]
    return (
        opening_stock_df.join(
            _build_daily_sales_map(sales_df, "units"), FULFILMENT_KEY, "left"
        )
        .groupBy(*POSITION_KEY, "fulfilling_code")
        .agg(
            F.count_if(is_in_stock).alias("stocked_days"),
            F.count_if(F.col("onhand_qty") == 0).alias("empty_days"),
            sum_or_zero(F.when(is_in_stock, next_day_units)).alias("stocked_units"),
        )
        .drop("fulfilling_code")
        .filter((F.col("stocked_days") > 0) & (F.col("empty_days") > 0))
        .withColumn(
            "lost_units",
            F.try_divide(F.col("stocked_units") * F.col("empty_days"), "stocked_days"),
        )
    )


def find_unexplained_movements(
    inventory_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Find days when a position's stock change does not reconcile with its receipts and net sales.

    All Silver lines are included, since returns and invalid lines also move stock. ``inventory_df`` must include
    ``receipts_qty`` and should come from ``Layers.stock_by_position``, so it needs no further shuffle.
    """
    window = Window.partitionBy(*FULFILMENT_KEY, "store_id").orderBy("inventory_date")
    sales_map_df = _build_daily_sales_map(
        transactions_df.withColumn(
            "fulfilling_code", store_code("store_id_fullfilled")
        ),
        "quantity_sold",
    )
    unexplained_qty = (
        F.col("closing_qty")
        - F.col("opening_qty")
        - F.col("received_qty")
        + F.col("net_sold_qty")
    )
    return (
        inventory_df.withColumn(
            "yesterday", F.lag(F.struct("inventory_date", "onhand_qty")).over(window)
        )
        .filter(F.col("yesterday.inventory_date") == F.date_sub("inventory_date", 1))
        .join(sales_map_df, FULFILMENT_KEY, "left")
        .select(
            *POSITION_KEY,
            "inventory_date",
            F.col("yesterday.onhand_qty").alias("opening_qty"),
            F.zeroifnull("receipts_qty").alias("received_qty"),
            F.zeroifnull(F.col("sold")[F.col("inventory_date")]).alias("net_sold_qty"),
            F.col("onhand_qty").alias("closing_qty"),
        )
        .withColumn("unexplained_qty", unexplained_qty)
        .filter(F.col("unexplained_qty") != 0)
    )


def forward_fill_gaps(inventory_df: DataFrame) -> DataFrame:
    """Return the missing dates within each position's history, forward-filled with the last known stock."""
    gaps_df = forward_fill(
        inventory_df, _POSITION_PARTITION_COLUMNS, "inventory_date", gaps_only=True
    )
    return gaps_df.select(*POSITION_KEY, "inventory_date", "carried_from", "onhand_qty")


def compute_sell_through(
    week_end_stock_df: DataFrame, sales_df: DataFrame, product_df: DataFrame
) -> DataFrame:
    """Compute weekly sell-through per style: units sold as a percentage of units sold plus closing stock."""
    units_sold_df = sales_df.select(
        "sku_id",
        week_start("transaction_date").alias("week_start"),
        F.col("units").alias("sold"),
    )
    closing_stock_df = week_end_stock_df.select(
        "sku_id",
        week_start("inventory_date").alias("week_start"),
        F.greatest("onhand_qty", F.lit(0)).alias("left"),
    )
    return (
        units_sold_df.unionByName(closing_stock_df, allowMissingColumns=True)
        .groupBy("sku_id", "week_start")
        .agg(F.sum("sold").alias("sold"), F.sum("left").alias("left"))
        .join(product_df, "sku_id")
        .dropna(subset=["style_id", "week_start"])
        .groupBy("style_id", "week_start")
        .agg(
            sum_or_zero("sold").alias("units_sold"),
            sum_or_zero("left").alias("closing_stock"),
        )
        .withColumn(
            "sell_through_pct",
            percent("units_sold", F.col("units_sold") + F.col("closing_stock")),
        )
    )


def compute_stock_value(
    closing_stock_df: DataFrame, product_df: DataFrame
) -> DataFrame:
    """Value on-hand stock at catalog cost per closing date, store and division, and count units with a null cost."""
    onhand_qty = F.col("onhand_qty")
    unit_cost = F.col("unit_cost")
    return (
        closing_stock_df.filter(onhand_qty > 0)
        .join(product_df, "sku_id", "left")
        .groupBy(
            F.col("inventory_date").alias("closing_date"), "store_id", "division_desc"
        )
        .agg(
            F.sum(onhand_qty).alias("units"),
            sum_or_zero(onhand_qty * unit_cost).alias("cost_value"),
            sum_or_zero(F.when(unit_cost.isNull(), onhand_qty)).alias("unvalued_units"),
        )
    )


def find_broken_size_runs(
    latest_stock_df: DataFrame, product_df: DataFrame
) -> DataFrame:
    """Find store, style and colour combinations where some, but not all, carried sizes are out of stock."""
    size_run_key = ("store_id", "style_id", "color_id")
    sizes_df = (
        latest_stock_df.join(
            product_df.dropna(subset=["style_id", "color_id", "size"]), "sku_id"
        )
        .groupBy(*size_run_key, "size")
        .agg((F.sum("onhand_qty") > 0).alias("available"))
    )
    missing_sizes = F.sort_array(
        F.collect_list(F.when(~F.col("available"), F.col("size")))
    )
    size_runs_df = sizes_df.groupBy(*size_run_key).agg(
        F.count("*").alias("sizes_carried"),
        F.count_if("available").alias("sizes_available"),
        F.array_join(missing_sizes, ",").alias("missing_sizes"),
    )
    return size_runs_df.filter(
        F.col("sizes_available").between(1, F.col("sizes_carried") - 1)
    )


def _position_window() -> WindowSpec:
    return Window.partitionBy(*_POSITION_PARTITION_COLUMNS).orderBy("inventory_date")


def _build_daily_sales_map(sales_df: DataFrame, quantity_col: str) -> DataFrame:
    """Build a date-to-quantity map, ``sold``, per fulfilment key, so the date does not need to be a join key."""
    daily_groups = sales_df.dropna(subset="transaction_date").groupBy(
        *FULFILMENT_KEY, "transaction_date"
    )
    entries = F.collect_list(F.struct("transaction_date", quantity_col))
    return (
        daily_groups.agg(F.sum(quantity_col).alias(quantity_col))
        .groupBy(*FULFILMENT_KEY)
        .agg(F.map_from_entries(entries).alias("sold"))
    )
