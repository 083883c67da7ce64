"""Entry points for the analytics queries. Each reads its inputs from the root path of a warehouse or extract."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import (
    baskets,
    estimates,
    history,
    productivity,
    sales,
    stock,
    stores,
)
from tillhouse.datasets import INVENTORY, PRODUCT, STORE, TRANSACTIONS
from tillhouse.functions.clock import month_start, week_start
from tillhouse.layers import open_layers
from tillhouse.operators.combine import union_all


def merchandise_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate sales with subtotals at each level of the merchandise hierarchy."""
    layers = open_layers(spark, root)
    return sales.compute_merchandise_rollup(
        layers.sale_lines("total_cost"), layers.catalog(*sales.HIERARCHY)
    )


def sku_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """Rank SKUs by revenue and assign ABC classes by cumulative share."""
    return sales.assign_abc_classes(open_layers(spark, root).sale_lines())


def markdown_margin_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Compute discount depth and margin by department, month, price status and clearance flag."""
    layers = open_layers(spark, root)
    sales_df = layers.sale_lines(
        "discount_amount", "total_cost", "price_status", "clearance_indicator"
    )
    return sales.compute_markdown_margins(sales_df, layers.catalog("department_code"))


def return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Compute return rates by brand and channel from Silver, since the marts exclude return lines."""
    layers = open_layers(spark, root)
    columns = (
        "transaction_id",
        "sku_id",
        "channel_id",
        "quantity_sold",
        "total_extended_line_amount",
    )
    return sales.compute_return_rates(
        layers.silver(TRANSACTIONS, *columns), layers.catalog("brand")
    )


def like_for_like_growth(spark: SparkSession, root: str) -> DataFrame:
    """Compute month-on-month revenue growth by region for comparable stores."""
    layers = open_layers(spark, root)
    return stores.compute_like_for_like_growth(
        layers.sale_lines(), layers.silver(STORE, "store_id", "region", "perimeter")
    )


def store_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Compute revenue per store for every calendar day, with rolling and month-to-date totals."""
    return stores.compute_revenue_trend(open_layers(spark, root).sale_lines())


def store_revenue_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Detect days when a store's revenue is an outlier against its baseline for that weekday."""
    return stores.detect_revenue_anomalies(open_layers(spark, root).sale_lines())


def sales_by_store_tier_at_sale(spark: SparkSession, root: str) -> DataFrame:
    """Aggregate monthly sales by store tier as of the sale date."""
    layers = open_layers(spark, root)
    return stores.aggregate_sales_by_tier_at_sale(
        layers.sale_lines(), layers.bronze(STORE)
    )


def fulfilment_flows(spark: SparkSession, root: str) -> DataFrame:
    """Report which stores fulfil orders placed at other stores or online."""
    return stores.compute_fulfilment_flows(
        open_layers(spark, root).sale_lines("order_fulfillment_method")
    )


def sales_restatements(
    spark: SparkSession, root: str, reported_at: datetime | None = None
) -> DataFrame:
    """Find reported daily store totals restated by later loads (by default, loads from the last three days)."""
    layers = open_layers(spark, root)
    reported_at = reported_at or datetime.combine(
        layers.today() - timedelta(days=2), time.min
    )
    return stores.find_restatements(layers.bronze(TRANSACTIONS), reported_at)


def like_store_chains(spark: SparkSession, root: str) -> DataFrame:
    """Resolve each store's like-store chain to its terminal store, or flag it as a cycle."""
    return stores.resolve_like_store_chains(
        open_layers(spark, root).silver(STORE, "store_id", "like_store_id")
    )


def stock_cover_days(spark: SparkSession, root: str) -> DataFrame:
    """Compute days of cover for each stock position at its recent rate of sale."""
    layers = open_layers(spark, root)
    return stock.compute_days_of_cover(
        layers.stock_rows(), layers.sale_lines(), layers.latest_stock_date()
    )


def stockout_spells(spark: SparkSession, root: str) -> DataFrame:
    """Find periods of consecutive out-of-stock days per position, and whether each ended in a restock."""
    return stock.find_stockout_periods(open_layers(spark, root).stock_rows())


def lost_sales_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Estimate lost unit sales per position on days with no opening stock."""
    layers = open_layers(spark, root)
    return stock.estimate_lost_sales(
        layers.stock_by_position(), layers.sale_lines(), layers.latest_stock_date()
    )


def stock_movement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Find stock changes not explained by goods receipts and sales, which indicate shrinkage or missing data."""
    layers = open_layers(spark, root)
    columns = (
        "transaction_date",
        "channel_id",
        "sku_id",
        "store_id_fullfilled",
        "quantity_sold",
    )
    return stock.find_unexplained_movements(
        layers.stock_by_position("receipts_qty"), layers.silver(TRANSACTIONS, *columns)
    )


def inventory_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """Return the days missing from the stock history, forward-filled with the last known stock."""
    return stock.forward_fill_gaps(open_layers(spark, root).stock_rows())


def style_sell_through(spark: SparkSession, root: str) -> DataFrame:
    """Compute weekly sell-through per style."""
    layers = open_layers(spark, root)
    return stock.compute_sell_through(
        layers.closing_stock(week_start),
        layers.sale_lines(),
        layers.catalog("style_id"),
    )


def month_end_stock_value(spark: SparkSession, root: str) -> DataFrame:
    """Compute month-end stock value at catalog cost, by store and division."""
    layers = open_layers(spark, root)
    return stock.compute_stock_value(
        layers.closing_stock(month_start), layers.catalog("division_desc", "unit_cost")
    )


def stock_turn_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Compute monthly stock turnover and gross profit per euro of stock (GMROI) by department."""
    layers = open_layers(spark, root)
    product_df = layers.catalog("department_code", "unit_cost")
    return productivity.compute_stock_turns(
        layers.stock_rows(), layers.sale_lines("total_cost"), product_df
    )


def dead_stock(spark: SparkSession, root: str) -> DataFrame:
    """Find in-stock positions with no sales for at least eight weeks, valued at cost."""
    layers = open_layers(spark, root)
    product_df = layers.catalog("unit_cost")
    return productivity.find_dead_stock(
        layers.stock_rows(), layers.sale_lines(), product_df, layers.latest_stock_date()
    )


def broken_size_runs(spark: SparkSession, root: str) -> DataFrame:
    """Find style and colour combinations that a store still stocks but has sold out in some sizes."""
    layers = open_layers(spark, root)
    return stock.find_broken_size_runs(
        layers.closing_stock(), layers.catalog("style_id", "color_id", "size")
    )


def product_snapshot_changes(spark: SparkSession, root: str) -> DataFrame:
    """Return the SKUs added, removed or changed between consecutive catalog snapshots."""
    return history.diff_snapshots(open_layers(spark, root).bronze(PRODUCT), PRODUCT)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each SKU's price and status."""
    layers = open_layers(spark, root)
    history_df = history.build_scd2_history(
        layers.bronze(PRODUCT), PRODUCT, ["unit_retail_price", "product_status"]
    )
    return layers.keep("gold/product_price_history", history_df)


def basket_style_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Find style pairs frequently bought together, with support, confidence and lift."""
    layers = open_layers(spark, root)
    return baskets.compute_style_pairs(
        baskets.build_style_baskets(layers.sale_lines(), layers.catalog("style_id"))
    )


def co_purchase_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group styles into connected components of the co-purchase graph."""
    layers = open_layers(spark, root)
    return baskets.find_co_purchase_groups(
        baskets.build_style_baskets(layers.sale_lines(), layers.catalog("style_id"))
    )


def approx_receipts_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct receipts by month and division, with all subtotals."""
    layers = open_layers(spark, root)
    return estimates.estimate_receipts_rollup(
        layers.sale_lines(), layers.catalog("division_desc")
    )


def approx_assortment_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Estimate distinct in-stock SKUs per week, by store and chain-wide."""
    return estimates.estimate_assortment_breadth(
        open_layers(spark, root).bronze(INVENTORY)
    )


def approx_receipt_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimate the median and upper quantiles of receipt value by channel and month."""
    return estimates.estimate_receipt_value_quantiles(
        open_layers(spark, root).sale_lines()
    )


def approx_hot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Find stores and SKUs with at least 1% of a Bronze fact table's rows, to identify best sellers and data skew."""
    layers = open_layers(spark, root)
    key_cols_by_fact = {
        TRANSACTIONS: ("sku_id", "store_id_origin"),
        INVENTORY: ("sku_id", "store_id"),
    }
    return union_all(
        estimates.find_heavy_hitters(
            layers.bronze(fact), {name: f"{fact.name}.{name}" for name in key_cols}
        )
        for fact, key_cols in key_cols_by_fact.items()
    )
