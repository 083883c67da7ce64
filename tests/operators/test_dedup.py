import random

import pytest
from pyspark.sql import functions as F

from tests.rows import collect_multiset, day, make_df, physical_plan
from tillhouse.operators.dedup import (
    latest_per_key,
    latest_per_key_by_date,
    latest_per_key_clustered,
    latest_per_key_prefiltered,
    split_duplicate_candidates,
    prefilter_latest_versions,
)
from tillhouse.session import clone_session

SCHEMA = "name string, day date, load bigint, value string"


def nulls_first_key(row):
    return [(value is not None, value) for value in row]


@pytest.mark.parametrize("key", [["name"], ["name", "day"]])
def test_keeps_latest_row_per_key_regardless_of_partitioning(spark, key):
    rng = random.Random(3)
    choices = (
        [None, "", "a", "A"],
        [None, day(1), day(2)],
        [None, 1, 2],
        [None, "x", "Ａ", "\U0001f45f"],
    )
    rows = [tuple(map(rng.choice, choices)) for _ in range(80)]
    expected = {row[: len(key)]: row for row in sorted(rows, key=nulls_first_key)}
    for num_partitions in (1, 5):
        deduped_df = latest_per_key(
            make_df(spark, SCHEMA, rows).repartition(num_partitions),
            key,
            ["day", "load", "value"],
        )
        assert collect_multiset(deduped_df) == dict.fromkeys(expected.values(), 1)


def test_deduplicates_map_side_before_single_shuffle(spark):
    plan = physical_plan(
        latest_per_key(
            spark.range(100).selectExpr("id % 2 AS name", "id"), ["name"], ["id"]
        )
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in after_shuffle and "WindowGroupLimit" in before_shuffle


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows share one key and another third have a null date."""
    bucket = F.col("id") % 3
    name_col = F.when(bucket > 0, F.col("id") % 3000)
    date_col = F.when(
        bucket < 2, F.date_add(F.lit(day(1)), F.zeroifnull(name_col).cast("int") % 40)
    )
    return spark.range(0, 30_000, 1, 8).select(
        name_col.alias("name"), date_col.alias("day"), "id"
    )


def test_clustered_variants_match_latest_per_key_and_split_skewed_date(spark, skewed):
    key = ["name", "day"]
    expected = collect_multiset(latest_per_key(skewed, ["name", "day"], ["id"]))
    assert (
        collect_multiset(
            latest_per_key_clustered(skewed, key, ["id"], by=["name"], task_rows=1000)
        )
        == expected
    )
    by_date_df = latest_per_key_by_date(skewed, key, ["id"], "day", task_rows=1000)
    assert collect_multiset(by_date_df) == expected

    partition_counts_df = (
        by_date_df.withColumn("task", F.spark_partition_id())
        .groupBy("day")
        .agg(F.count_distinct("task"))
    )
    assert all(
        (count > 1) == (row_date is None)
        for row_date, count in partition_counts_df.collect()
    )
    _, before_shuffle = physical_plan(by_date_df).split("direct_shuffle_partition_id")
    assert "Partial" in before_shuffle and "LeftSemi" in before_shuffle


def test_partition_count_scales_with_rows_regardless_of_shuffle_partitions(spark):
    df = spark.range(30_000).select(
        "id", F.date_add(F.lit(day(1)), (F.col("id") % 40).cast("int")).alias("day")
    )
    by_date_df = latest_per_key_by_date(
        df.withColumn("load", F.col("id")), ["id", "day"], ["load"], "day", 1000
    )
    assert by_date_df.rdd.getNumPartitions() >= 25


def test_duplicate_candidates_contain_only_repeated_keys(spark):
    df = spark.range(5000).selectExpr("IF(id < 2, NULL, id % 4990) AS name", "id")
    unique_df, candidates_df = split_duplicate_candidates(df, ["name"])
    assert (
        sorted(row.id for row in candidates_df.collect())
        == [*range(10), *range(4992, 5000)]
        and unique_df.count() == 4982
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_prefiltered_dedup_is_exact_when_filter_is_saturated_or_not_broadcast(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr("tillhouse.operators.dedup._WORD_INDEX_BITS", 2)
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold})
    df = session.range(2000).selectExpr("IF(id < 3, NULL, id % 1900) AS name", "id")
    assert collect_multiset(
        latest_per_key_prefiltered(df, ["name"], ["id"])
    ) == collect_multiset(latest_per_key(df, ["name"], ["id"]))


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_version_prefilter_keeps_latest_rows_when_filter_is_saturated(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr("tillhouse.operators.dedup._WORD_INDEX_BITS", 4)
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold})
    df = session.range(2000).selectExpr(
        "NULLIF(id % 500, 0) AS name", "IF(id % 10 = 1, NULL, id % 3) AS load", "id"
    )
    prefiltered_df = prefilter_latest_versions(df, ["name"], ["load"])
    precedence = ["load", "id"]
    assert collect_multiset(
        latest_per_key_prefiltered(prefiltered_df, ["name"], precedence)
    ) == collect_multiset(latest_per_key(df, ["name"], precedence))
