"""Inventory transfers from stores with a surplus of a SKU to nearby stores where it is out of stock."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.stock import COVER_WINDOW_DAYS, compute_days_of_cover
from tillhouse.datasets import STORE_OPEN
from tillhouse.operators.geo import find_pairs_within_radius
from tillhouse.session import checkpoint


@dataclass(frozen=True)
class TransferPolicy:
    """Thresholds for replenishment, retained stock and transfer distance."""

    refill_days: int = 14
    keep_days: int = 28
    keep_units: int = 2
    radius_km: float = 150.0


def plan_transfers(
    inventory_df: DataFrame,
    sales_lines_df: DataFrame,
    store_df: DataFrame,
    product_df: DataFrame,
    as_of_date: date | None,
    policy: TransferPolicy = TransferPolicy(),
) -> DataFrame:
    """Plan the transfers to make after ``as_of_date``, one row per SKU, source store and destination store.

    An open store needs a catalog SKU if it is out of stock and had sales in the last four weeks. It receives up to
    ``refill_days`` of sales, minus stock in transit. A source store retains ``keep_days`` of its own sales, and at
    least ``keep_units``. ``inventory_df`` requires ``intransit_qty``; ``product_df`` requires ``unit_retail_price``.
    """
    balances_df = checkpoint(
        _compute_stock_balances(
            compute_days_of_cover(inventory_df, sales_lines_df, as_of_date), policy
        )
    )
    demand_df = balances_df.filter(F.col("needed_qty") > 0).select(
        "sku_id", F.col("store_id").alias("to_store_id"), "needed_qty"
    )
    surplus_df = balances_df.filter(F.col("surplus_qty") > 0).select(
        "sku_id", F.col("store_id").alias("from_store_id"), "surplus_qty"
    )
    open_stores_df = store_df.filter(
        F.col("store_status") == STORE_OPEN
    ).withColumnRenamed("store_id", "place")
    routes_df = find_pairs_within_radius(open_stores_df, policy.radius_km).toDF(
        "to_store_id", "from_store_id", "distance_km"
    )
    candidates_df = (
        demand_df.join(product_df, "sku_id")
        .join(routes_df, "to_store_id")
        .join(surplus_df, ["sku_id", "from_store_id"])
    )
    price = F.when(F.col("unit_retail_price") >= 0, F.col("unit_retail_price"))
    return allocate_transfers(candidates_df).select(
        "sku_id",
        "from_store_id",
        "to_store_id",
        "quantity",
        "distance_km",
        "surplus_qty",
        "needed_qty",
        F.round(F.col("quantity") * price, 2).alias("retail_value"),
    )


def allocate_transfers(candidates_df: DataFrame) -> DataFrame:
    """Greedily allocate a ``quantity`` to candidate transfers without exceeding any demand or surplus.

    In each iteration, every store with unmet demand requests stock from the nearest source with a surplus, which
    fills requests nearest first. An iteration either meets a demand or exhausts its nearest source, so the iteration
    count is bounded by the stores in range. The loop ends when no unmet demand is in range of a surplus.
    """
    destination_window = Window.partitionBy("sku_id", "to_store_id")
    source_window = Window.partitionBy("sku_id", "from_store_id")
    is_eligible = (F.col("still_needed") > 0) & (F.col("still_spare") > 0)
    is_nearest_source = is_eligible & (
        F.row_number().over(
            destination_window.orderBy(
                is_eligible.desc(), "distance_km", "from_store_id"
            )
        )
        == 1
    )
    prior_requested_qty = F.sum("asked").over(
        source_window.orderBy("distance_km", "to_store_id")
    ) - F.col("asked")
    allocated_qty = F.greatest(
        F.least("asked", F.col("still_spare") - prior_requested_qty), F.lit(0)
    )
    remaining_quantities = {
        "still_needed": F.col("needed_qty")
        - F.sum("quantity").over(destination_window),
        "still_spare": F.col("surplus_qty") - F.sum("quantity").over(source_window),
    }
    transfers_df = candidates_df.withColumns(
        {
            "quantity": F.lit(0),
            "still_needed": F.col("needed_qty"),
            "still_spare": F.col("surplus_qty"),
        }
    )
    while True:
        # A SKU has at most one candidate per route, so all windows in an iteration can share one shuffle by SKU.
        transfers_df = checkpoint(
            transfers_df.repartition("sku_id")
            .withColumn(
                "asked", F.when(is_nearest_source, F.col("still_needed")).otherwise(0)
            )
            .withColumn("quantity", F.col("quantity") + allocated_qty)
            .withColumns(remaining_quantities)
            .filter(is_eligible | (F.col("quantity") > 0))
        )
        if transfers_df.filter(is_eligible).isEmpty():
            return transfers_df.select(*candidates_df.columns, "quantity")


def _compute_stock_balances(cover_df: DataFrame, policy: TransferPolicy) -> DataFrame:
    """Compute the needed and surplus quantities for each store and SKU across all channels."""
    totals_df = cover_df.groupBy("sku_id", "store_id").agg(
        F.sum("onhand_qty").alias("onhand"),
        F.sum(F.greatest("intransit_qty", F.lit(0))).alias("coming"),
        F.sum("units_28d").alias("sold"),
    )

    def estimate_sales(days: int) -> Column:
        return F.ceil(F.col("sold") * days / COVER_WINDOW_DAYS)

    return totals_df.select(
        "sku_id",
        "store_id",
        F.when(
            F.col("onhand") == 0, estimate_sales(policy.refill_days) - F.col("coming")
        ).alias("needed_qty"),
        (
            F.col("onhand")
            - F.greatest(estimate_sales(policy.keep_days), F.lit(policy.keep_units))
        ).alias("surplus_qty"),
    )
