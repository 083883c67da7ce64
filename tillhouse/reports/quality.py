"""Data quality reports on invalid or missing Silver data and its impact on the marts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import FAIL, TRANSACTIONS, Dataset
from tillhouse.functions.clock import business_date
from tillhouse.functions.measures import percent, sum_or_zero
from tillhouse.functions.retail import is_valid_sale, has_valid_units, passes_checks
from tillhouse.operators.calendar import forward_fill
from tillhouse.operators.combine import null_safe_join
from tillhouse.operators.compare import find_mismatched_groups
from tillhouse.operators.dedup import latest_per_key_prefiltered
from tillhouse.sources.table import distinct_dates, in_date_partitions

_AMOUNT_COLUMN = "total_extended_line_amount"


def build_scorecard(silver: DataFrame, dataset: Dataset) -> DataFrame:
    """Count passing and failing rows for each quality flag in a single pass."""
    flag_structs = [
        F.struct(
            F.lit(flag).alias("flag"),
            F.count_if(passes_checks(flag)).alias("passed"),
            F.count_if(~passes_checks(flag)).alias("failed"),
        )
        for flag in dataset.flags
    ]
    counts = silver.agg(F.array(*flag_structs).alias("flags")).select(F.inline("flags"))
    return counts.withColumn(
        "failed_pct", percent("failed", F.col("passed") + F.col("failed"))
    )


def get_failing_rows(silver: DataFrame, dataset: Dataset) -> DataFrame:
    """Return rows that fail any quality check, with the failed checks listed in ``failed_flags``."""
    failed_flags = F.concat_ws(
        ",", *[F.when(F.col(flag) == FAIL, flag) for flag in dataset.flags]
    )
    return silver.filter(~passes_checks(*dataset.flags)).withColumn(
        "failed_flags", failed_flags
    )


def get_quarantined_transactions(transactions: DataFrame) -> DataFrame:
    """Return transaction lines that fail a quality check, and whether each sales mart still includes them."""
    mart_filters = {
        "in_product_mart": has_valid_units(),
        "in_sales_mart": is_valid_sale(),
    }
    return (
        get_failing_rows(transactions, TRANSACTIONS)
        .withColumns(mart_filters)
        .drop(*TRANSACTIONS.flags)
    )


def check_freshness(silver: DataFrame, fact: Dataset) -> DataFrame:
    """Check that a fact table lags its latest load by at most one day, since files hold the previous day's data."""
    date_column = fact.date_column
    daily_stats = silver.groupBy(date_column).agg(
        F.count("*").alias("rows"), F.max("_loaded_at").alias("_loaded_at")
    )
    summary = daily_stats.agg(
        sum_or_zero("rows").alias("total_rows"),
        F.max(date_column).alias("latest_date"),
        F.zeroifnull(F.max_by("rows", date_column)).alias("latest_date_rows"),
        business_date(F.max("_loaded_at")).alias("load_date"),
    )
    lag_days = F.datediff("load_date", "latest_date").cast("bigint")
    return summary.withColumns(
        {"lag_days": lag_days, "is_fresh": F.coalesce(lag_days <= 1, F.lit(False))}
    )


def detect_silver_drift(
    bronze: DataFrame, silver: DataFrame, fact: Dataset
) -> DataFrame:
    """Find dates where a Silver fact table does not hold the latest Bronze version of each key exactly once.

    The result is empty when merges are up to date. Drift appears while loads are pending and persists if a feed
    was reset past them. Keys containing nulls are ignored; all others count under the latest date among their rows.
    """
    key_columns = list(fact.key)
    date_column = fact.date_column
    if date_column in key_columns:
        # The date is part of the key, so limit the key-level comparison to mismatched date partitions.
        bronze_keys, silver_keys = (
            df.dropna(subset=key_columns).select(*key_columns, "_loaded_at")
            for df in (bronze, silver)
        )
        mismatched_dates = find_mismatched_groups(
            latest_per_key_prefiltered(bronze_keys, key_columns, ["_loaded_at"]),
            silver_keys,
            F.col(date_column),
        )
        partition_filter = in_date_partitions(
            date_column, distinct_dates(mismatched_dates, "group")
        )
        bronze, silver = bronze.filter(partition_filter), silver.filter(
            partition_filter
        )
    bronze_versions, silver_versions = (
        df.dropna(subset=key_columns).select(
            *key_columns,
            F.col(date_column).alias("day"),
            F.col("_loaded_at").alias(alias)
        )
        for alias, df in (("loaded", bronze), ("stored", silver))
    )
    checks = {
        "missing_keys": F.count("stored") == 0,
        "stale_keys": F.max("stored") != F.max("loaded"),
        "repeated_keys": F.count("stored") > 1,
        "unknown_keys": F.count("loaded") == 0,
    }
    return (
        bronze_versions.unionByName(silver_versions, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(
            F.max("day").alias("business_date"),
            *[check.alias(name) for name, check in checks.items()]
        )
        .groupBy("business_date")
        .agg(
            F.count("*").alias("total_keys"),
            *[F.count_if(name).alias(name) for name in checks]
        )
        .filter(F.greatest(*checks) > 0)
    )


def find_missing_dates(dates: DataFrame, fact: Dataset) -> DataFrame:
    """Return the dates missing between the earliest and latest of a fact table's distinct ``dates``."""
    existing_dates = dates.select(
        F.lit(fact.name).alias("table_name"),
        F.col(fact.date_column).alias("missing_date"),
    )
    return forward_fill(
        existing_dates, ["table_name"], "missing_date", gaps_only=True
    ).select("missing_date")


def find_orphan_skus(transactions: DataFrame, product: DataFrame) -> DataFrame:
    """Return SKUs that appear in transactions but not in the product catalog, with their sales totals."""
    sales_by_sku = (
        transactions.dropna(subset="sku_id")
        .groupBy("sku_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("quantity_sold").alias("units"),
            F.round(F.sum(_AMOUNT_COLUMN), 2).alias("amount"),
            F.min("transaction_date").alias("first_date"),
            F.max("transaction_date").alias("last_date"),
        )
    )
    return sales_by_sku.join(product, "sku_id", "left_anti")


def compute_negative_onhand_share(inventory: DataFrame) -> DataFrame:
    """Compute the count and percentage of rows with negative on-hand stock, and count affected SKUs and stores."""
    is_negative = F.col("onhand_qty") < 0
    group_columns = [
        F.when(is_negative, F.col(name)).alias(name) for name in ("sku_id", "store_id")
    ]
    counts = inventory.groupBy(*group_columns).agg(
        F.count("*").alias("rows"), F.count_if(is_negative).alias("negative")
    )
    return counts.agg(
        sum_or_zero("rows").alias("total_rows"),
        sum_or_zero("negative").alias("negative_rows"),
        percent(F.sum("negative"), F.sum("rows")).alias("negative_pct"),
        F.count_distinct("sku_id").alias("affected_skus"),
        F.count_distinct("store_id").alias("affected_stores"),
    )


def summarize_negative_amounts(transactions: DataFrame) -> DataFrame:
    """Summarize negative-amount lines by transaction type. Those with a positive quantity are errors, not returns."""
    return (
        transactions.filter(F.col(_AMOUNT_COLUMN) < 0)
        .groupBy("transaction_type")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(_AMOUNT_COLUMN).alias("total_amount"),
            F.min(_AMOUNT_COLUMN).alias("lowest_amount"),
            F.count_if(F.col("quantity_sold") > 0).alias("positive_quantity_lines"),
        )
    )


def reconcile_revenue(
    transactions: DataFrame, daily_sales: DataFrame, product_sales: DataFrame
) -> DataFrame:
    """Reconcile daily Silver amounts with revenue in both sales marts and break down the differences.

    Excluded lines are in neither mart. Disputed lines have an invalid amount and appear only in the product mart.
    """

    def sum_and_round(amount: Column | str) -> Column:
        return F.round(sum_or_zero(amount), 2)

    is_disputed = has_valid_units() & ~is_valid_sale()
    daily_totals = transactions.groupBy("transaction_date").agg(
        F.count("*").alias("silver_lines"),
        sum_and_round(_AMOUNT_COLUMN).alias("silver_amount"),
        sum_and_round(F.when(~has_valid_units(), F.col(_AMOUNT_COLUMN))).alias(
            "excluded_amount"
        ),
        F.count_if(is_disputed).alias("disputed_lines"),
        sum_and_round(F.when(is_disputed, F.col(_AMOUNT_COLUMN))).alias(
            "disputed_amount"
        ),
    )
    for name, mart in {
        "sales_mart_revenue": daily_sales,
        "product_mart_revenue": product_sales,
    }.items():
        mart_revenue = mart.groupBy("transaction_date").agg(
            sum_and_round("total_revenue").alias(name)
        )
        daily_totals = null_safe_join(
            daily_totals, mart_revenue, ["transaction_date"], "left"
        ).fillna({name: 0.0})
    return daily_totals
