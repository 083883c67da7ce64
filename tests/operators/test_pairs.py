import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.rows import make_df, physical_plan, values
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.session import checkpoint, clone_session


def make_basket_items(spark, baskets):
    return make_df(
        spark,
        "basket bigint, item bigint",
        [
            (basket_id, item)
            for basket_id, items in enumerate(baskets)
            for item in items
        ],
    )


def brute_force_pairs(baskets, min_baskets):
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )


@pytest.mark.parametrize(
    "min_baskets, block_size", [(1, 4), (2, 4), (3, 1), (3, 4), (3, 100)]
)
def test_pair_counts_match_brute_force(spark, min_baskets, block_size):
    rng = random.Random(min_baskets)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 2, 3, 3, 6, 25])) for _ in range(40)
    ]
    baskets += baskets[:12] + baskets[:5]
    pairs_df = find_frequent_pairs(
        make_basket_items(spark, baskets), min_baskets, block_size
    )
    assert values(pairs_df) == brute_force_pairs(baskets, min_baskets)


def test_applies_min_support_percent_and_generates_pairs_once(spark, monkeypatch):
    plans = []

    def checkpoint_spy(df):
        plans.append(physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr("tillhouse.operators.pairs.checkpoint", checkpoint_spy)
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})
    baskets = [[0, 1]] * 3 + [[0, 2]] * 4 + [[0]] * 33 + [[1]] * 5
    pairs_df = find_frequent_pairs(
        make_basket_items(session, baskets), min_baskets=3, min_percent=10
    )
    assert (
        len(
            re.findall(
                r"Join \[basket#\w+, block#", "".join([*plans, physical_plan(pairs_df)])
            )
        )
        == 1
    )
    assert values(pairs_df) == [(0, 2, 4, 40, 4)]


def test_counts_large_baskets_without_generating_all_pairs(spark):
    num_items = 60_000
    wholesale_df = spark.range(2 * num_items).selectExpr(
        "-1 - id % 2 AS basket", "id DIV 2 AS item"
    )
    retail_df = spark.range(num_items).selectExpr("id DIV 2 AS basket", "id AS item")
    pairs_df = find_frequent_pairs(wholesale_df.unionByName(retail_df), min_baskets=3)
    assert values(pairs_df) == [
        (item, item + 1, 3, 3, 3) for item in range(0, num_items, 2)
    ]


def test_empty_input_returns_no_pairs(spark):
    assert values(find_frequent_pairs(make_basket_items(spark, []), 3)) == []
