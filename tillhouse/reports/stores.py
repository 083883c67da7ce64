"""Data quality checks for the store master and the key that joins sales to it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.retail import STORE_CODE_WIDTH, store_code
from tillhouse.functions.text import ISO_DATE


def count_stores_by_status_and_perimeter(store: DataFrame) -> DataFrame:
    """Count stores by status and by perimeter, most frequent first. Timestamp-like values indicate shifted columns."""
    unpivoted = store.unpivot(
        [], ["store_status", "perimeter"], "attribute", "attribute_value"
    )
    is_timestamp_like = F.coalesce(
        F.col("attribute_value").rlike(rf"\A{ISO_DATE}"), F.lit(False)
    )
    counts = unpivoted.groupBy("attribute", "attribute_value").agg(
        F.count("*").alias("stores")
    )
    return counts.withColumn("looks_like_timestamp", is_timestamp_like).orderBy(
        "attribute", F.desc("stores")
    )


def audit_store_keys(transactions: DataFrame, store: DataFrame) -> DataFrame:
    """Classify how each transaction store ID matches the store master on the sales mart's three-character join key."""
    line_counts = transactions.groupBy("store_id_origin").agg(
        F.count("*").alias("line_count")
    )
    store_counts = store.groupBy(store_code("store_id").alias("store_code")).agg(
        F.count("*").alias("stores")
    )
    id_length = F.length("store_id_origin")
    match_count = F.zeroifnull("stores")
    match_status = (
        F.when(id_length.isNull(), "NULL")
        .when(id_length > STORE_CODE_WIDTH, "TRUNCATED")
        .when(match_count == 0, "UNKNOWN")
        .when(match_count > 1, "AMBIGUOUS")
        .when(id_length < STORE_CODE_WIDTH, "PADDED")
        .otherwise("MATCHED")
    )
    joined = line_counts.withColumn("store_code", store_code("store_id_origin")).join(
        store_counts, "store_code", "left"
    )
    return joined.select(
        "store_id_origin",
        "store_code",
        "line_count",
        match_count.alias("matching_stores"),
        match_status.alias("finding"),
    )
