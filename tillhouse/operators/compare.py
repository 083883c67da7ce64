"""Checksum-based table comparison that avoids shuffling full rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def find_mismatched_groups(
    left_df: DataFrame, right_df: DataFrame, group_key: Column
) -> DataFrame:
    """Return each ``group`` whose rows differ between the inputs, counting duplicates. Nulls compare equal.

    Each task aggregates its part of a group into a count and a sum of 64-bit row hashes. There are no false positives.
    A false negative requires the hashes to cancel out, which is as likely as a hash collision.
    """
    # Spark's hash skips nulls, so include null flags to detect a value that moves to a previously null column.
    row_hash = F.xxhash64(*left_df.columns, *map(F.isnull, left_df.columns))
    left_hashes_df, right_hashes_df = (
        df.select(
            group_key.alias("group"),
            row_hash.alias("digest"),
            F.lit(sign).alias("sign"),
        )
        for df, sign in ((left_df, 1), (right_df, -1))
    )
    # Sum the high and low 32 bits separately to avoid overflow.
    checksum_terms = {
        "rows": F.lit(1),
        "high": F.shiftright("digest", 32),
        "low": F.shiftright(F.shiftleft("digest", 32), 32),
    }
    signed_sums = [
        F.sum(F.col("sign") * term).alias(name) for name, term in checksum_terms.items()
    ]
    is_mismatch = F.greatest(*[F.col(name) != 0 for name in checksum_terms])
    return (
        left_hashes_df.union(right_hashes_df)
        .groupBy("group")
        .agg(*signed_sums)
        .filter(is_mismatch)
        .select("group")
    )
