"""Approximate aggregations using mergeable sketches. Tasks shuffle one small sketch per group, not distinct values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.clock import month_start, week_start
from tillhouse.operators.sizing import broadcast_if_small

# 2**13 HyperLogLog buckets give a 1.2% standard error and near-exact counts at low cardinality.
HLL_PRECISION = 13
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tracking this many values bounds the error of a frequent-items sketch at about 0.02% of all rows.
MAX_TRACKED_VALUES = 10_000
_MERGE_FAN_IN = 64


def estimate_receipts_rollup(sales_df: DataFrame, product_df: DataFrame) -> DataFrame:
    """Estimate distinct receipts per month and division, merging the finest-grain sketches for all subtotals."""
    sketches_df = (
        sales_df.dropna(subset="transaction_date")
        .join(broadcast_if_small(product_df), "sku_id", "left")
        .groupBy(month_start("transaction_date").alias("sales_month"), "division_desc")
        .agg(*_count_and_sketch("transaction_id"))
    )
    grain = F.get(
        F.lit(["month_division", "month", "division", "total"]),
        F.grouping_id().cast("int"),
    )
    return (
        sketches_df.cube("sales_month", "division_desc")
        .agg(
            grain.alias("grain"),
            *_merge_counts_and_sketches("line_count", "approx_receipts"),
        )
        .select(
            "grain", "sales_month", "division_desc", "line_count", "approx_receipts"
        )
    )


def estimate_assortment_breadth(bronze_inventory_df: DataFrame) -> DataFrame:
    """Estimate distinct in-stock SKUs per week and store. Rows with a null store are chain-wide weekly totals.

    Duplicates do not affect a distinct count, so this reads Bronze directly and avoids Silver's deduplication shuffle.
    """
    sketches_df = (
        bronze_inventory_df.dropna(subset=["sku_id", "store_id", "inventory_date"])
        .filter(F.col("onhand_qty") > 0)
        .groupBy(week_start("inventory_date").alias("week_start"), "store_id")
        .agg(*_count_and_sketch("sku_id"))
    )
    grouped = sketches_df.groupingSets(
        [["week_start", "store_id"], ["week_start"]], "week_start", "store_id"
    )
    return grouped.agg(*_merge_counts_and_sketches("row_count", "approx_skus"))


def estimate_receipt_value_quantiles(sales_df: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 receipt value per channel and month, with a rank error of at most 0.01%."""
    receipts_df = (
        sales_df.dropna(subset="transaction_date")
        .groupBy(
            "channel_id",
            month_start("transaction_date").alias("sales_month"),
            "transaction_id",
        )
        .agg(F.sum("revenue").alias("value"))
    )
    quantiles = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return receipts_df.groupBy("channel_id", "sales_month").agg(
        F.count("*").alias("receipts"),
        *[quantiles[i].alias(name) for i, name in enumerate(QUANTILES)],
    )


def find_heavy_hitters(
    df: DataFrame, column_labels: Mapping[str, str], min_share: float = 0.01
) -> DataFrame:
    """Find values that account for at least ``min_share`` of a column's non-null rows.

    ``column_labels`` maps column names to output labels. Values slightly below the threshold may also be returned.
    Sketches are merged in two stages so the final task's work does not grow with the number of input files.
    """
    cutoff = 0.75 * min_share
    strings_df = df.select(
        *[F.col(name).cast("string") for name in column_labels],
        F.spark_partition_id().alias("task"),
    )
    unpivoted_df = strings_df.unpivot(
        "task", list(column_labels), "column", "value"
    ).dropna()
    partial_df = unpivoted_df.groupBy("column", F.col("task") % _MERGE_FAN_IN).agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(value, {MAX_TRACKED_VALUES})").alias("sketch"),
    )
    merged_df = partial_df.groupBy("column").agg(
        F.sum("rows").alias("rows"),
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine(sketch), {int(1 / cutoff) + 1})"
        ).alias("top"),
    )
    frequent_df = merged_df.select("column", "rows", F.inline("top")).filter(
        F.col("count") >= F.col("rows") * cutoff
    )
    labelled_df = frequent_df.replace(dict(column_labels), subset="column")
    return labelled_df.select("column", "item", "count").toDF(
        "source_column", "key_value", "approx_rows"
    )


def _count_and_sketch(column: str) -> list[Column]:
    # HLL sketches ignore empty strings, so hash the values first to count them too.
    return [
        F.count("*").alias("rows"),
        F.hll_sketch_agg(F.xxhash64(column), HLL_PRECISION).alias("sketch"),
    ]


def _merge_counts_and_sketches(count_alias: str, estimate_alias: str) -> list[Column]:
    return [
        F.sum("rows").alias(count_alias),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(estimate_alias),
    ]
