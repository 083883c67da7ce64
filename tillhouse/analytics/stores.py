"""Store sales analytics. ``sales_df`` holds sales lines, as returned by ``Layers.sale_lines``.

Sales are pre-aggregated by store and day or month to limit skew: downstream windows and joins see at most
one row per store per day, regardless of the store's sales volume.
"""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import LIKE_FOR_LIKE, STORE, TRANSACTIONS
from tillhouse.functions.clock import timestamp_literal, month_start
from tillhouse.functions.measures import percent, to_cents, sum_or_zero
from tillhouse.functions.retail import is_valid_sale, snapshot_date, store_code
from tillhouse.functions.text import full_match
from tillhouse.operators.calendar import forward_fill
from tillhouse.operators.dedup import latest_per_key
from tillhouse.operators.graph import find_terminal_nodes
from tillhouse.plans.silver import clean_bronze
from tillhouse.session import checkpoint

_SIDES = ("before", "after")


def compute_like_for_like_growth(sales_df: DataFrame, store_df: DataFrame) -> DataFrame:
    """Compute month-on-month growth per region for like-for-like stores with sales in both months."""
    monthly_df = (
        sales_df.dropna(subset=["store_code", "transaction_date"])
        .groupBy("store_code", month_start("transaction_date").alias("sales_month"))
        .agg(F.sum("revenue").alias("revenue"))
    )
    previous = F.lag(F.struct("sales_month", "revenue")).over(
        Window.partitionBy("store_code").orderBy("sales_month")
    )
    lfl_stores_df = store_df.filter(F.col("perimeter") == LIKE_FOR_LIKE).withColumn(
        "store_code", store_code("store_id")
    )
    return (
        monthly_df.withColumn("previous", previous)
        .filter(F.col("previous.sales_month") == F.add_months("sales_month", -1))
        .join(lfl_stores_df, "store_code")
        .groupBy("region", "sales_month")
        .agg(
            F.count("*").alias("stores"),
            F.sum("revenue").alias("revenue"),
            F.sum("previous.revenue").alias("previous_revenue"),
        )
        .withColumn("growth_index", percent("revenue", "previous_revenue"))
    )


def compute_revenue_trend(sales_df: DataFrame) -> DataFrame:
    """Compute daily, rolling 7- and 28-day, and month-to-date revenue from each store's first to last sale."""
    filled_df = forward_fill(
        _aggregate_trading_days(sales_df), ["store_code"], "transaction_date"
    )
    revenue = F.when(
        F.col("carried_from") == F.col("transaction_date"), F.col("revenue")
    ).otherwise(0.0)
    store_window = Window.partitionBy("store_code").orderBy("transaction_date")
    month_window = Window.partitionBy(
        "store_code", month_start("transaction_date")
    ).orderBy("transaction_date")
    totals = {
        "revenue": revenue,
        "revenue_7d": F.sum(revenue).over(store_window.rowsBetween(-6, 0)),
        "revenue_28d": F.sum(revenue).over(store_window.rowsBetween(-27, 0)),
        "revenue_mtd": F.sum(revenue).over(month_window),
    }
    return filled_df.select(
        "store_code",
        F.col("transaction_date").alias("sales_date"),
        *[F.round(amount, 2).alias(name) for name, amount in totals.items()],
    )


def detect_revenue_anomalies(
    sales_df: DataFrame, min_samples: int = 8, mad_threshold: float = 5
) -> DataFrame:
    """Find days when a store's revenue is an outlier relative to its median for that weekday.

    Scores use the median absolute deviation (MAD), which is robust to partial or duplicated files.
    """
    weekday_window = Window.partitionBy("store_code", F.weekday("transaction_date"))
    deviation = F.col("revenue_cents") - F.col("median_cents")
    mad = F.col("mad_cents")
    return (
        _aggregate_trading_days(sales_df)
        .select(
            "store_code",
            "transaction_date",
            to_cents(F.col("revenue")).alias("revenue_cents"),
        )
        .withColumns(
            {
                "median_cents": F.median("revenue_cents").over(weekday_window),
                "peers": F.count("*").over(weekday_window),
            }
        )
        .withColumn("mad_cents", F.median(F.abs(deviation)).over(weekday_window))
        .filter(
            (F.col("peers") >= min_samples)
            & (mad > 0)
            & (F.abs(deviation) > mad_threshold * mad)
        )
        .withColumn("score", F.try_divide(deviation, mad))
        .drop("peers")
    )


def aggregate_sales_by_tier_at_sale(
    sales_df: DataFrame, bronze_store_df: DataFrame
) -> DataFrame:
    """Aggregate monthly sales by store tier, using an as-of join to the latest snapshot on or before the sale date."""
    snapshots_df = bronze_store_df.withColumns(
        {"code": store_code("store_id"), "valid_from": snapshot_date()}
    )
    tiers_df = latest_per_key(
        snapshots_df.dropna(subset=["code", "valid_from"]),
        ["code", "valid_from"],
        STORE.precedence,
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("code").orderBy("valid_from")
    )
    tier_history_df = tiers_df.select(
        "code", "store_tier_grade", "valid_from", valid_to.alias("valid_to")
    )
    sale_date = F.col("transaction_date")
    is_effective = (sale_date >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (sale_date < F.col("valid_to"))
    )
    return (
        _aggregate_daily_totals(sales_df)
        .join(
            tier_history_df,
            (F.col("store_code") == F.col("code")) & is_effective,
            "left",
        )
        .groupBy(month_start(sale_date).alias("sales_month"), "store_tier_grade")
        .agg(*[F.sum(name).alias(name) for name in ("line_count", "units", "revenue")])
    )


def compute_fulfilment_flows(sales_df: DataFrame) -> DataFrame:
    """Aggregate sales made by one store and fulfilled by another. Requires ``order_fulfillment_method``."""
    origin_code = F.col("store_code").alias("origin_code")
    flows_df = (
        sales_df.dropna(subset="store_code")
        .groupBy(origin_code, "fulfilling_code", "order_fulfillment_method")
        .agg(
            F.count_distinct("transaction_id").alias("receipts"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    units_pct = percent("units", F.sum("units").over(Window.partitionBy("origin_code")))
    return flows_df.withColumn("origin_units_pct", units_pct).filter(
        F.col("origin_code") != F.col("fulfilling_code")
    )


def find_restatements(
    bronze_transactions_df: DataFrame, reported_at: datetime
) -> DataFrame:
    """Find daily store totals as of ``reported_at`` that were changed by later loads.

    Both totals come from one Bronze scan. Lines are deduplicated separately before and after the cutoff,
    and the restated total uses the earlier version of a line only if there is no later one.
    """
    key = TRANSACTIONS.key
    flagged_df = bronze_transactions_df.withColumn(
        "before", F.col("_loaded_at") < timestamp_literal(reported_at)
    )
    deduped_df = latest_per_key(
        flagged_df,
        [*key, "before"],
        TRANSACTIONS.precedence_for(["total_extended_line_amount"]),
    )
    newest_first = Window.partitionBy(F.xxhash64(*key), *key).orderBy("before")
    versions_df = clean_bronze(deduped_df, TRANSACTIONS).withColumn(
        "after", F.row_number().over(newest_first) == 1
    )
    units = F.col("quantity_sold")
    revenue = F.col("total_extended_line_amount")
    daily_df = checkpoint(
        versions_df.filter(is_valid_sale())
        .groupBy("transaction_date", store_code("store_id_origin").alias("store_code"))
        .agg(
            *[
                sum_or_zero(F.when(F.col(side), units)).alias(f"units_{side}")
                for side in _SIDES
            ],
            *[
                F.round(sum_or_zero(F.when(F.col(side), revenue)), 2).alias(
                    f"revenue_{side}"
                )
                for side in _SIDES
            ],
            F.bool_or("before").alias("was_reported"),
        )
    )
    last_reported_date = (
        daily_df.filter("was_reported").agg(F.max("transaction_date")).scalar()
    )
    has_changed = (F.col("units_before") != F.col("units_after")) | (
        F.col("revenue_before") != F.col("revenue_after")
    )
    return daily_df.filter(
        has_changed & (F.col("transaction_date") <= last_reported_date)
    ).drop("was_reported")


def resolve_like_store_chains(store_df: DataFrame) -> DataFrame:
    """Resolve each store's ``like_store_id`` chain to its root store, flagging broken references and cycles."""
    valid_stores_df = store_df.dropna(subset="store_id")
    like_id = F.col("like_store_id")
    references_df = valid_stores_df.select(
        "store_id",
        F.when(full_match(like_id, "[0-9]+"), like_id.try_cast("bigint")).alias(
            "named"
        ),
    )
    known_ids_df = valid_stores_df.select(F.col("store_id").alias("next"))
    edges_df = references_df.join(
        known_ids_df, F.col("named") == F.col("next"), "left"
    ).withColumnRenamed("store_id", "node")
    outcomes_df = valid_stores_df.select(
        F.col("store_id").alias("end"),
        F.when(like_id.isNull(), "ROOT").otherwise("BROKEN").alias("outcome"),
    )
    return (
        find_terminal_nodes(edges_df)
        .join(outcomes_df, "end", "left")
        .fillna({"outcome": "LOOP"})
        .select(
            F.col("node").alias("store_id"),
            "outcome",
            F.col("end").alias("root_store_id"),
            "hops",
        )
    )


def _aggregate_daily_totals(sales_df: DataFrame) -> DataFrame:
    return (
        sales_df.dropna(subset="transaction_date")
        .groupBy("store_code", "transaction_date")
        .agg(
            F.count("*").alias("line_count"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )


def _aggregate_trading_days(sales_df: DataFrame) -> DataFrame:
    return _aggregate_daily_totals(sales_df.dropna(subset="store_code"))
