"""Row-level reconciliation of the Silver facts against a rebuild from Bronze. Does not modify Silver or its feeds."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.datasets import FACTS, Dataset
from tillhouse.functions.measures import sum_or_zero
from tillhouse.functions.retail import any_null
from tillhouse.operators.combine import union_with_labels, combine_single_row_frames
from tillhouse.operators.compare import find_mismatched_groups
from tillhouse.operators.dedup import split_duplicate_candidates
from tillhouse.operators.sizing import is_broadcast_enabled
from tillhouse.plans.silver import STAGED_AT, exclude_withdrawn, to_silver
from tillhouse.session import run_concurrently
from tillhouse.warehouse import Warehouse

REPEATED = "REPEATED KEY"
MISSING = "MISSING ROW"
SURPLUS = "SURPLUS ROW"

# Rows are first compared in buckets by date and key hash. Dates wrap modulo the cycle length to bound the bucket count.
_DATES_IN_CYCLE, _BUCKETS_PER_DATE = 512, 4096


def validate_silver(warehouse: Warehouse) -> DataFrame:
    """Summarize row count, backlog and discrepancies per fact, writing the details to ``quality/<fact>_findings``.

    A fact has ``passed`` if no rows are pending or missing and every surplus row has a null in its key. Those rows
    are expected, because the merge keeps one per load for each incomplete key.
    """
    summary_dfs = run_concurrently(
        warehouse.spark, [partial(_validate_fact, warehouse, fact) for fact in FACTS]
    )
    return union_with_labels(
        {fact.name: summary_df for fact, summary_df in zip(FACTS, summary_dfs)},
        "table_name",
    )


def _validate_fact(warehouse: Warehouse, fact: Dataset) -> DataFrame:
    actual_df = warehouse.silver(fact).read().drop(STAGED_AT)
    expected_df = to_silver(
        exclude_withdrawn(warehouse, warehouse.bronze(fact).read()), fact
    )
    findings_table = warehouse.table(f"quality/{fact.name}_findings")
    findings_table.replace(_find_discrepancies(actual_df, expected_df, fact))

    def count_rows(finding_type: str) -> Column:
        return sum_or_zero(F.when(F.col("finding") == finding_type, F.col("copies")))

    summary_df = combine_single_row_frames(
        actual_df.agg(
            F.count("*").alias("row_count"),
            F.max(fact.date_column).alias("latest_date"),
        ),
        warehouse.feed(fact).pending().agg(F.count("*").alias("pending_rows")),
        findings_table.read().agg(
            F.count_if(F.col("finding") == REPEATED).alias("repeated_keys"),
            count_rows(MISSING).alias("missing_rows"),
            count_rows(SURPLUS).alias("surplus_rows"),
            F.count_if((F.col("finding") == SURPLUS) & ~any_null(*fact.key)).alias(
                "unexplained"
            ),
        ),
    )
    passed = F.greatest("pending_rows", "missing_rows", "unexplained") == 0
    return summary_df.withColumn("passed", passed).drop("unexplained")


def _find_discrepancies(
    actual_df: DataFrame, expected_df: DataFrame, fact: Dataset
) -> DataFrame:
    copies = F.col("copies")
    actual_subset_df, expected_subset_df = _filter_to_mismatched_buckets(
        actual_df, expected_df, fact
    )
    signed_df = actual_subset_df.withColumn("sign", F.lit(1)).unionByName(
        expected_subset_df.withColumn("sign", F.lit(-1))
    )
    net_counts_df = (
        signed_df.groupBy(*actual_df.columns)
        .agg(F.sum("sign").alias("copies"))
        .filter(copies != 0)
    )
    mismatches_df = net_counts_df.withColumns(
        {
            "finding": F.when(copies > 0, SURPLUS).otherwise(MISSING),
            "copies": F.abs(copies),
        }
    )
    # Keys are unique in a rebuild, so if the key includes the date, duplicates can only occur in mismatched buckets.
    duplicate_candidates_df = (
        actual_subset_df
        if fact.date_column in fact.key
        else split_duplicate_candidates(actual_df, fact.key)[1]
    )
    duplicate_keys_df = (
        duplicate_candidates_df.groupBy(*fact.key)
        .agg(F.count("*").alias("copies"))
        .filter(copies > 1)
    )
    return mismatches_df.unionByName(
        duplicate_keys_df.withColumn("finding", F.lit(REPEATED)),
        allowMissingColumns=True,
    )


def _filter_to_mismatched_buckets(
    actual_df: DataFrame, expected_df: DataFrame, fact: Dataset
) -> list[DataFrame]:
    """Filter both DataFrames to the buckets where they differ, so that only those rows are shuffled."""
    if not is_broadcast_enabled(actual_df):
        return [actual_df, expected_df]
    date_index = F.coalesce(
        F.pmod(F.unix_date(fact.date_column), F.lit(_DATES_IN_CYCLE)),
        F.lit(_DATES_IN_CYCLE),
    )
    bucket = date_index * _BUCKETS_PER_DATE + F.pmod(
        F.hash(*fact.key), F.lit(_BUCKETS_PER_DATE)
    )
    mismatched_buckets_df = F.broadcast(
        find_mismatched_groups(actual_df, expected_df, bucket)
    )
    return [
        df.join(mismatched_buckets_df, bucket == F.col("group"), "left_semi")
        for df in (actual_df, expected_df)
    ]
