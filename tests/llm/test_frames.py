import pytest
from pyspark.sql import functions as F
from tillhouse.llm.frames import (
    distinct_rows,
    find_hot_keys,
    skew_aware_join,
    materialize,
)


def test_skew_aware_join_spreads_hot_key_across_partitions_without_broadcast(shuffling):
    session = shuffling.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(0, 6000, 1, 24).select(
        "id", F.when(F.col("id") % 3 > 0, -1).otherwise(F.col("id")).alias("k")
    )
    lookup_df = materialize(
        session.range(-1, 3000).select(
            F.col("id").alias("k"), (2 * F.col("id")).alias("twice")
        )
    )
    joined = (
        skew_aware_join(skewed_df, lookup_df, ["k"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.id for row in joined) == list(range(6000))
    assert all(row.twice == (2 * row.k if row.k < 3000 else None) for row in joined)
    assert len({row.task for row in joined if row.k == -1}) == 4


@pytest.mark.parametrize(
    ("shares", "salts"), [(1, {}), (10, {-1: 5}), (1000, {-1: 500, -2: 100})]
)
def test_salt_count_is_proportional_to_key_frequency(spark, shares, salts):
    skewed_df = spark.range(10_000).selectExpr(
        "CASE WHEN id < 5000 THEN -1 WHEN id < 6000 THEN -2 ELSE id DIV 2 END AS k"
    )
    assert dict(find_hot_keys(skewed_df, ["k"], shares).collect()) == salts


def test_distinct_rows_compares_all_columns_and_null_positions(spark):
    rows = [
        (1, "a", None, {"k": 1}),
        (1, None, "a", {"k": 1}),
        (1, "a", None, {"k": 2}),
        (None, None, None, None),
    ]
    rows.append((1, "a", "null", {"k": 1}))
    docs = spark.createDataFrame(
        rows * 2, "doc_id long, key string, `key.id` string, row map<string, int>"
    )
    assert distinct_rows(docs, "doc_id").select("row.*").count() == 5
