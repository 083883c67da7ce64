"""Exact co-occurrence counts for frequent item pairs.

Pair generation is quadratic in basket size, and one wholesale order can contain much of the catalog. Two filters
avoid that cost without losing any pairs. First, an item in fewer than ``min_baskets`` baskets cannot be in a
frequent pair. Second, a frequent pair still co-occurs at least once when each item skips its ``min_baskets - 1``
largest baskets: the prefix filter of Chaudhuri, Ganti and Kaushik (ICDE 2006). The skipped baskets are then
checked only for the candidate pairs found in other baskets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sizing import broadcast_if_small
from tillhouse.session import checkpoint

BLOCK_SIZE = 32


def count_baskets_per_item(basket_items_df: DataFrame) -> DataFrame:
    """Count the ``baskets`` containing each ``item``."""
    return basket_items_df.groupBy("item").agg(F.count("*").alias("baskets"))


def find_frequent_pairs(
    basket_items_df: DataFrame,
    min_baskets: int,
    block_size: int = BLOCK_SIZE,
    min_percent: int = 0,
) -> DataFrame:
    """Find pairs ``item_a < item_b`` sharing at least ``min_baskets`` baskets, given distinct (basket, item) rows.

    The result includes the counts ``baskets_both``, ``baskets_a`` and ``baskets_b``; the first must be at least
    ``min_percent`` percent of each of the others. Prefix filtering applies to baskets larger than ``block_size``.
    """
    frequent_items_df = broadcast_if_small(
        checkpoint(
            count_baskets_per_item(basket_items_df).filter(
                F.col("baskets") >= min_baskets
            )
        )
    )
    filtered_df = basket_items_df.join(frequent_items_df, "item")
    basket_sizes_df = (
        filtered_df.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    eligible_df = checkpoint(filtered_df.join(basket_sizes_df, "basket"))

    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    ranked_df = eligible_df.filter(F.col("size") > block_size).withColumn(
        "rank", F.row_number().over(size_window)
    )
    skipped_df = ranked_df.filter(F.col("rank") < min_baskets).select("basket", "item")

    candidates_df = checkpoint(
        _count_pairs(
            eligible_df.join(skipped_df, ["basket", "item"], "left_anti"),
            block_size,
            min_percent,
        )
    )
    pairs_df = (
        candidates_df.unionByName(
            _find_skipped_cooccurrences(candidates_df, skipped_df, eligible_df)
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets_both").alias("baskets_both"))
        .filter(F.col("baskets_both") >= min_baskets)
    )
    for side in "ab":
        pairs_df = pairs_df.join(
            frequent_items_df.toDF(f"item_{side}", f"baskets_{side}"), f"item_{side}"
        )
    qualifying_pairs_df = pairs_df.filter(
        _meets_min_percent(F.col("baskets_both"), min_percent)
    )
    return qualifying_pairs_df.select(
        "item_a", "item_b", "baskets_both", "baskets_a", "baskets_b"
    )


def _meets_min_percent(cooccurrence_count: Column, min_percent: int) -> Column:
    return (
        cooccurrence_count * 100 >= F.greatest("baskets_a", "baskets_b") * min_percent
    )


def _count_pairs(
    basket_items_df: DataFrame, block_size: int, min_percent: int
) -> DataFrame:
    """Count co-occurrences with a self-join on basket, salted by block to spread large baskets across tasks.

    A pair is pruned in the join if even the total basket count of its rarer item would not meet ``min_percent``.
    """
    num_blocks = F.ceil(F.col("size") / block_size)
    salted_df = basket_items_df.select(
        "basket", F.pmod(F.xxhash64("item"), num_blocks), "item", "baskets"
    )
    replicated_df = basket_items_df.select(
        "basket", F.explode(F.sequence(F.lit(0), num_blocks - 1)), "item", "baskets"
    )
    return (
        salted_df.toDF("basket", "block", "item_a", "baskets_a")
        .join(
            replicated_df.toDF("basket", "block", "item_b", "baskets_b"),
            ["basket", "block"],
        )
        .filter(
            (F.col("item_a") < F.col("item_b"))
            & _meets_min_percent(F.least("baskets_a", "baskets_b"), min_percent)
        )
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets_both"))
    )


def _find_skipped_cooccurrences(
    pairs_df: DataFrame, skipped_df: DataFrame, basket_items_df: DataFrame
) -> DataFrame:
    """Return one row per pair and shared basket where the prefix filter skipped at least one of the items."""
    candidates_df = pairs_df.join(
        skipped_df.toDF("basket", "item_a"), "item_a"
    ).unionByName(pairs_df.join(skipped_df.toDF("basket", "item_b"), "item_b"))
    for item_column in ("item_a", "item_b"):
        candidates_df = candidates_df.join(
            basket_items_df.withColumnRenamed("item", item_column),
            ["basket", item_column],
            "left_semi",
        )
    return candidates_df.distinct().select(
        "item_a", "item_b", F.lit(1).alias("baskets_both")
    )
