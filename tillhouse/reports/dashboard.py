"""Business dashboard metrics computed from the Gold marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import STORE_CLOSED, STORE_OPEN
from tillhouse.functions.measures import percent
from tillhouse.functions.retail import LOW_STOCK, OUT_OF_STOCK, store_code
from tillhouse.operators.combine import combine_single_row_frames
from tillhouse.operators.ranking import top_n

TOP_COUNT = 10


def compute_sales_totals(daily_sales: DataFrame) -> DataFrame:
    """Compute overall revenue, profit, margin and units sold. Rows without a cost add to revenue but not profit."""
    return daily_sales.agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.sum("gross_profit").alias("gross_profit"),
        percent(F.sum("gross_profit"), F.sum("total_revenue")).alias("margin_pct"),
        F.sum("total_units_sold").alias("total_units_sold"),
    )


def compute_kpis(daily_sales: DataFrame, store: DataFrame) -> DataFrame:
    """Return one row with the sales totals and the number of open stores, including those without sales."""
    return combine_single_row_frames(
        compute_sales_totals(daily_sales),
        store.agg(_count_stores_with_status(STORE_OPEN).alias("operating_stores")),
    )


def compute_daily_revenue(daily_sales: DataFrame) -> DataFrame:
    """Sum revenue and units across all stores for each day with sales, ordered by date."""
    daily_totals = (
        daily_sales.dropna(subset="transaction_date")
        .groupBy("transaction_date")
        .agg(*_sum_revenue_and_units())
    )
    return daily_totals.orderBy("transaction_date")


def get_top_stores(daily_sales: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the top stores by revenue, grouping by normalized store ID rather than store name."""
    store_totals = (
        daily_sales.dropna(subset="store_id")
        .groupBy(store_code("store_id").alias("store_code"))
        .agg(F.min("store_name").alias("store_name"), *_sum_revenue_and_units())
    )
    return top_n(
        store_totals,
        [F.round("total_revenue", 2).desc(), F.asc("store_code")],
        count,
        "store_rank",
    )


def get_top_brands(product_sales: DataFrame, count: int = TOP_COUNT) -> DataFrame:
    """Return the top brands by units sold. Catalog brand names are not normalized."""
    revenue, units = _sum_revenue_and_units()
    brand_totals = (
        product_sales.dropna(subset="brand").groupBy("brand").agg(units, revenue)
    )
    return top_n(
        brand_totals, [F.desc("total_units_sold"), F.asc("brand")], count, "brand_rank"
    )


def compute_stock_status_shares(inventory_health: DataFrame) -> DataFrame:
    """Compute out-of-stock and low-stock percentages for ``all`` dates and for the ``latest`` date."""
    status = F.col("stock_status")
    count_exprs = {
        "stock_rows": F.count("*"),
        "out_of_stock_rows": F.count_if(status == OUT_OF_STOCK),
        "low_stock_rows": F.count_if(status == LOW_STOCK),
    }
    daily_counts = inventory_health.groupBy("inventory_date").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    agg_by_scope = {
        "all": F.sum,
        "latest": lambda name: F.max_by(name, "inventory_date"),
    }
    scope_structs = [
        F.struct(
            F.lit(scope).alias("scope"),
            *[F.zeroifnull(agg_fn(name)).alias(name) for name in count_exprs]
        )
        for scope, agg_fn in agg_by_scope.items()
    ]
    pct_exprs = {
        "out_of_stock_pct": percent("out_of_stock_rows", "stock_rows"),
        "low_stock_pct": percent("low_stock_rows", "stock_rows"),
    }
    return (
        daily_counts.agg(F.array(*scope_structs).alias("rows"))
        .select(F.inline("rows"))
        .withColumns(pct_exprs)
    )


def summarize_coverage(
    transactions: DataFrame,
    inventory: DataFrame,
    product: DataFrame,
    store: DataFrame,
    daily_sales: DataFrame,
) -> DataFrame:
    """Return a single-row data coverage summary of the four Silver tables and the sales mart."""
    return combine_single_row_frames(
        transactions.agg(
            F.min("transaction_date").alias("history_start"),
            F.max("transaction_date").alias("history_end"),
            F.count("*").alias("transaction_rows"),
        ),
        inventory.agg(F.count("*").alias("inventory_rows")),
        product.agg(F.count("sku_id").alias("skus")),
        store.agg(
            F.count("store_id").alias("stores"),
            _count_stores_with_status(STORE_OPEN).alias("open_stores"),
            _count_stores_with_status(STORE_CLOSED).alias("closed_stores"),
        ),
        compute_sales_totals(daily_sales).select("total_revenue", "margin_pct"),
    )


def _count_stores_with_status(status: str) -> Column:
    return F.count_if(F.col("store_id").isNotNull() & (F.col("store_status") == status))


def _sum_revenue_and_units() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("total_revenue", "total_units_sold")]
