import random
from itertools import accumulate

from pyspark.sql import functions as F

from tests.rows import make_df, physical_plan, values
from tillhouse.operators.ranking import running_total, top_n, explode_rank_range


def test_running_total_accumulates_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(2)
    rows = [(row_id, rng.choice([0, 0, 0, 1, 7, 1000])) for row_id in range(500)]
    ranked_df = running_total(
        make_df(session, "id bigint, value bigint", rows),
        [F.desc("value"), F.asc("id")],
        "value",
    )

    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    totals = list(accumulate(value for _, value in sorted_rows))
    expected = [
        (rank + 1, row[0], totals[rank], totals[-1])
        for rank, row in enumerate(sorted_rows)
    ]
    assert values(ranked_df, "rank", "id", "running_total", "grand_total") == expected


def test_top_n_avoids_global_sort(spark):
    top_df = top_n(spark.range(1000), [F.desc("id")], 3, "rank")
    assert values(top_df) == [(1, 999), (2, 998), (3, 997)]
    assert "TakeOrderedAndProject" in physical_plan(top_df)


def test_explode_rank_range_emits_all_ranks_across_multiple_partitions(spark):
    rank_ranges = [(5, 5), (1, 14), (3, 100)]
    df = make_df(spark, "first bigint, last bigint", rank_ranges).coalesce(1)
    ranks_df = explode_rank_range(df, F.col("first"), F.col("last"), block_size=7)
    assert values(ranks_df) == sorted(
        (first, last, rank)
        for first, last in rank_ranges
        for rank in range(first, last + 1)
    )
    assert ranks_df.select(F.spark_partition_id()).distinct().count() > 1
