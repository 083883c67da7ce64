"""Column and DataFrame helpers shared by the corpus operators. All of them run in the JVM, without Python UDFs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.sizing import fits_broadcast
from tillhouse.session import new_scratch_path

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
# Minimum bucket count for hot key detection in a shuffle join. More are used when there are many shuffle partitions.
MIN_SKEW_BUCKETS = 1000


def sanitize_text(column: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` references it inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared scratch storage and read it back, so the data survives executor loss."""
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def choose_group_count(df: DataFrame, min_groups: int) -> int:
    """Return a group count of at least ``min_groups`` that is large enough to balance the shuffle partitions."""
    return max(
        min_groups, 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def ordered_key(id_column: str, *content: Column) -> Column:
    """Build a non-null struct key from the ``id`` and a hash of ``content``. It sorts by id, with null ids last."""
    row_id = F.col(id_column)
    return F.struct(
        row_id.isNull().alias("unnamed"),
        row_id.alias("id"),
        F.xxhash64(*content).alias("content"),
    )


def row_key(docs: DataFrame, id_column: str) -> Column:
    """Build an ``ordered_key`` shared only by identical rows. xxhash64 skips nulls, so null flags are hashed too."""
    values = [
        F.col("`{}`".format(name.replace("`", "``"))).cast("string")
        for name in docs.columns
    ]
    key = ordered_key(id_column, *values, *[value.isNull() for value in values])
    # Materialized keys have nullable fields. Match that type to avoid an extra cast and shuffle when joining to them.
    return key.cast(docs.select(key).schema[0].dataType.simpleString())


def distinct_rows(docs: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate rows into a ``key`` and a ``row`` struct. Partial aggregation drops duplicates before the shuffle."""
    keyed = docs.select(
        row_key(docs, id_column).alias("key"), F.struct("*").alias("row")
    )
    return keyed.groupBy("key").agg(F.first("row").alias("row"))


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, on: list[str], how: str = "left"
) -> DataFrame:
    """Join an arbitrarily skewed DataFrame to a materialized lookup table with few rows per join key.

    The lookup table is measured and broadcast if it is small enough. Otherwise each key from ``find_hot_keys`` is
    salted in proportion to its row count, so the join uses the cluster's full parallelism regardless of skew.
    """
    if fits_broadcast(
        lookup.select([F.col(name).cast("string") for name in lookup.columns]),
        BROADCAST_LIMIT_BYTES,
    ):
        return df.join(F.broadcast(lookup), on, how)
    hot_keys = F.broadcast(
        find_hot_keys(df, on, choose_group_count(df, MIN_SKEW_BUCKETS))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted = df.join(hot_keys, on, "left").withColumn(
        "_salt", F.spark_partition_id() % num_salts
    )
    replicated = lookup.join(hot_keys, on, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )


def find_hot_keys(df: DataFrame, on: list[str], num_buckets: int) -> DataFrame:
    """Return the keys whose rows overflow one of ``num_buckets`` equal buckets, with their salt count in ``_salts``.

    Only rows with a duplicate key count toward the bucket size. There are fewer than ``num_buckets`` hot keys and
    fewer than ``2 * num_buckets`` salts in total.
    """
    duplicate_keys = materialize(df.groupBy(*on).count().filter("count > 1"))
    bucket_size = max(
        (duplicate_keys.agg(F.sum("count")).first()[0] or 0) / num_buckets, 1
    )
    return materialize(
        duplicate_keys.select(
            *on, F.ceil(F.col("count") / bucket_size).alias("_salts")
        ).filter("_salts > 1")
    )
