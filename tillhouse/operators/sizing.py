"""DataFrame size estimation for broadcast and shuffle decisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024
_BYTES_PER_FIELD = 16


def is_broadcast_enabled(df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled in the DataFrame's session."""
    return not df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, based on compressed file sizes, without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the DataFrame's in-memory size is within ``limit_bytes``.

    Spark's own threshold applies to compressed file sizes and is therefore set very low. This check measures the
    uncompressed data instead. Returns False if broadcasting is disabled in the session.
    """
    if not is_broadcast_enabled(df):
        return False
    concatenated_strings = F.concat_ws(
        "", *[name for name, dtype in df.dtypes if dtype == "string"]
    )
    size_bytes = df.agg(
        F.sum(F.octet_length(concatenated_strings) + _BYTES_PER_FIELD * len(df.columns))
    ).first()[0]
    return (size_bytes or 0) <= limit_bytes


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame fits the limit; otherwise return it unchanged for a shuffle join."""
    return F.broadcast(df) if fits_broadcast(df, limit_bytes) else df
