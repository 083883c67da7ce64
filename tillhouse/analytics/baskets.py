"""Market basket analysis. A basket is the set of styles in one transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.graph import connected_components
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.sizing import broadcast_if_small
from tillhouse.session import checkpoint

MIN_SHARED_BASKETS = 3
MIN_LINK_PERCENT = 5


def build_style_baskets(sales_df: DataFrame, product_df: DataFrame) -> DataFrame:
    """Return distinct (``basket``, ``item``) pairs, checkpointed because each analysis reads them repeatedly."""
    joined_df = sales_df.join(
        broadcast_if_small(product_df.dropna(subset="style_id")), "sku_id"
    )
    return checkpoint(
        joined_df.select("transaction_id", "style_id").toDF("basket", "item").distinct()
    )


def compute_style_pairs(
    baskets_df: DataFrame, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Compute support, confidence and lift for style pairs that co-occur in at least ``min_baskets`` baskets."""
    total_baskets = baskets_df.agg(F.count_distinct("basket")).scalar()
    confidence = F.col("baskets_both") / F.col("baskets_a")
    return (
        find_frequent_pairs(baskets_df, min_baskets)
        .withColumnsRenamed({"item_a": "style_a", "item_b": "style_b"})
        .withColumns(
            {
                "confidence_a_to_b": confidence,
                "lift": confidence * total_baskets / F.col("baskets_b"),
            }
        )
    )


def find_co_purchase_groups(
    baskets_df: DataFrame,
    min_baskets: int = MIN_SHARED_BASKETS,
    min_percent: int = MIN_LINK_PERCENT,
) -> DataFrame:
    """Assign each style to a connected component of the co-purchase graph, identified by its minimum style ID.

    Two styles share an edge if they co-occur in at least ``min_baskets`` baskets and ``min_percent`` of each
    style's baskets. The percentage stops a very frequent style, such as a carrier bag, from merging all groups.
    """
    edges_df = find_frequent_pairs(baskets_df, min_baskets, min_percent=min_percent)
    nodes_df = baskets_df.select(F.col("item").alias("node")).distinct()
    components_df = checkpoint(
        connected_components(nodes_df, edges_df.select("item_a", "item_b"))
    )
    groups_df = components_df.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return components_df.join(groups_df, "component").select(
        F.col("node").alias("style_id"), "group_id", "group_size"
    )
