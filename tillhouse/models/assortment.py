"""Recommend styles that a store does not carry but that sell well in similar stores.

A store's peers are the stores in its segment. Sales are normalised by days in stock and by each store's relative
sales velocity (``pace``) to avoid favouring styles that are widely stocked or stocked in high-volume stores.
A store's expected sales of a style are its pace times the style's sales rate among its peers. The chain-wide
rate is the fallback when no peer has stocked the style, or when a store has no sales yet and therefore no peers.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.datasets import PRODUCT_ACTIVE, STORE_OPEN
from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.retail import store_code
from tillhouse.models.segments import NUM_SEGMENTS, segment_stores
from tillhouse.operators.ranking import running_total, explode_rank_range
from tillhouse.session import checkpoint

# A store carries a style if it listed or sold it within this many days. Rates are fitted on the full history.
CARRIED_DAYS = 56
NUM_RECOMMENDATIONS = 10
NO_SEGMENT = -1

# Prior weights, in days in stock and units sold, for shrinking sparse estimates towards the overall average.
PRIOR_DAYS = 56
PRIOR_UNITS = 10


def build_store_assortment(
    stock: DataFrame, sale_lines: DataFrame, product: DataFrame, as_of_date: date | None
) -> DataFrame:
    """Return ``days`` in stock, ``units`` and ``carried`` on ``as_of_date`` per style a store ever listed or sold."""
    # Encode each 64-day period as a bitmask, so days in stock can be merged across sizes with a bitwise OR.
    day_bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod(F.unix_date("inventory_date"), F.lit(64)),
    )
    listings = stock.select(
        store_code("store_id").alias("store_code"),
        "sku_id",
        F.col("inventory_date").alias("seen"),
        F.when(F.col("onhand_qty") > 0, day_bit).alias("days"),
    )
    sales = sale_lines.select(
        F.col("fulfilling_code").alias("store_code"),
        "sku_id",
        F.col("transaction_date").alias("seen"),
        "units",
    )
    agg_exprs = [
        F.bit_or("days").alias("days"),
        F.sum("units").alias("units"),
        F.max("seen").alias("seen"),
    ]
    is_carried = (
        F.zeroifnull(F.datediff(F.lit(as_of_date).cast("date"), F.max("seen")))
        < CARRIED_DAYS
    )
    return (
        listings.unionByName(sales, allowMissingColumns=True)
        .dropna(subset=["store_code", "seen"])
        .groupBy(
            "store_code", "sku_id", F.floor(F.unix_date("seen") / 64).alias("period")
        )
        .agg(*agg_exprs)
        .join(product.dropna(subset="style_id"), "sku_id")
        .groupBy("store_code", "style_id", "period")
        .agg(*agg_exprs)
        .groupBy("store_code", "style_id")
        .agg(
            sum_or_zero(F.bit_count("days")).alias("days"),
            sum_or_zero("units").alias("units"),
            is_carried.alias("carried"),
        )
    )


def fit(assortment: DataFrame, segments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Estimate the ``pace`` of each store in ``segments`` and each stocked style's daily sales ``rate`` per segment."""
    stocked = assortment.filter(F.col("days") > 0)
    style_window = Window.partitionBy("style_id")
    expected_units = (
        F.col("days")
        * F.sum("units").over(style_window)
        / F.sum("days").over(style_window)
    )
    store_paces = (
        stocked.withColumn("usual_units", expected_units)
        .groupBy("store_code")
        .agg(
            (
                (F.sum("units") + PRIOR_UNITS) / (F.sum("usual_units") + PRIOR_UNITS)
            ).alias("pace")
        )
    )
    stores_with_pace = segments.select("store_code", "segment").join(
        store_paces, "store_code", "left"
    )
    stores = checkpoint(stores_with_pace.fillna({"pace": 1.0, "segment": NO_SEGMENT}))
    exploded_segment = F.explode(F.lit([NO_SEGMENT, *range(NUM_SEGMENTS)])).alias(
        "segment"
    )
    peer_stats = (
        stocked.join(stores, "store_code")
        .unionByName(
            stocked.select("style_id").distinct().select("*", exploded_segment),
            allowMissingColumns=True,
        )
        .groupBy("segment", "style_id")
        .agg(
            F.count("store_code").alias("peer_stores"),
            sum_or_zero("units").alias("peer_units"),
            sum_or_zero(F.col("days") * F.col("pace")).alias("exposure"),
        )
    )
    chain_rate = F.sum("peer_units").over(style_window) / (
        F.sum("exposure").over(style_window) + PRIOR_DAYS
    )
    rate = (F.col("peer_units") + chain_rate * PRIOR_DAYS) / (
        F.col("exposure") + PRIOR_DAYS
    )
    return stores, peer_stats.withColumn("rate", rate).drop("exposure")


def recommend_styles(
    stock: DataFrame,
    sale_lines: DataFrame,
    store: DataFrame,
    product: DataFrame,
    as_of_date: date | None,
    count: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top ``count`` active styles that each open store does not carry, ranked by expected sales.

    A store without sales has a null ``segment``. ``product`` must have ``style_id``, ``style_desc``,
    ``department_code`` and ``product_status``.
    """
    # Checkpoint the catalog so the four steps that read it do not each recompute its current rows.
    product = checkpoint(product)
    assortment = checkpoint(
        build_store_assortment(stock, sale_lines, product, as_of_date)
    )
    open_stores = store.filter(F.col("store_status") == STORE_OPEN).select(
        store_code("store_id").alias("store_code")
    )
    open_stores = open_stores.dropna().distinct()
    stores, rates = fit(
        assortment,
        segment_stores(sale_lines, product).join(open_stores, "store_code", "full"),
    )
    active_products = product.filter(F.col("product_status") == PRODUCT_ACTIVE)
    styles = active_products.groupBy("style_id").agg(
        F.min("style_desc").alias("style_desc")
    )
    candidates = rates.filter(F.col("rate") > 0).join(styles, "style_id")
    return rank_unoffered_styles(
        stores.join(open_stores, "store_code"),
        candidates,
        assortment.filter("carried"),
        count,
    ).select(
        "store_code",
        "suggestion_rank",
        "style_id",
        "style_desc",
        F.round(F.col("rate") * F.col("pace") * 7, 3).alias("expected_weekly_units"),
        F.nullif("segment", F.lit(NO_SEGMENT)).alias("segment"),
        "peer_stores",
        "peer_units",
    )


def rank_unoffered_styles(
    stores: DataFrame, rates: DataFrame, assortment: DataFrame, count: int
) -> DataFrame:
    """Return each store's top ``count`` styles by segment sales rate, excluding those already in its assortment.

    For a store with n styles, the results are within the top n + ``count`` ranks of its segment. Joining only those
    ranks keeps the cost proportional to assortment size and avoids a cross join of stores and styles.
    """
    sort_keys = [F.asc("segment"), F.round("rate", 9).desc(), F.asc("style_id")]
    ranking = running_total(rates, sort_keys, "peer_units").select(
        *rates.columns, "rank"
    )
    start_ranks = ranking.groupBy("segment").agg(F.min("rank").alias("start"))
    stores_with_counts = stores.join(
        assortment.groupBy("store_code").count(), "store_code", "left"
    ).join(start_ranks, "segment")
    rank_window = Window.partitionBy("store_code").orderBy("rank")
    return (
        explode_rank_range(
            stores_with_counts,
            F.col("start"),
            F.col("start") + F.zeroifnull("count") + count - 1,
        )
        .join(ranking, ["segment", "rank"])
        .join(assortment, ["store_code", "style_id"], "left_anti")
        .withColumn("suggestion_rank", F.row_number().over(rank_window))
        .filter(F.col("suggestion_rank") <= count)
        .withColumn("suggestion_rank", F.col("suggestion_rank").cast("bigint"))
        .drop("count", "start", "rank")
    )
