"""Operators for deduplicating rows by key."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.sizing import broadcast_if_small, is_broadcast_enabled
from tillhouse.session import checkpoint

ROWS_PER_TASK = 1_000_000
# Rows sampled per task for size estimates. A key is hot if it would fill a tenth of a task.
_SAMPLES_PER_TASK = 200
_HOT_KEY_THRESHOLD = _SAMPLES_PER_TASK // 10
# The Bloom filter has at most 2 ** 21 words of 64 bits. Each key sets three bits in a single word.
_WORD_INDEX_BITS = 21
_BIT_INDEX_BITS = 6
_BITS_PER_KEY = 3
_LOW_BITS = _BITS_PER_KEY * _BIT_INDEX_BITS


def latest_per_key(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the top row per key in descending ``precedence`` order. Nulls sort last and compare equal.

    Spark applies the rank filter before and after the shuffle, so a heavily duplicated key shuffles at most
    one row per input task.
    """
    return _keep_top_ranked(
        rows.withColumn("_digest", _sort_prefix(rows, key)),
        ["_digest", *key],
        precedence,
    ).drop("_digest")


def split_duplicate_candidates(
    rows: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split the input into rows with guaranteed unique keys and potential duplicates.

    Only five bytes of each key's hash are shuffled. Repeated hashes go into a Bloom filter whose size is bounded
    regardless of their number. The second DataFrame contains all rows with duplicate keys, plus a few false
    positives. ``rows`` is scanned multiple times and must be deterministic.
    """
    if not is_broadcast_enabled(rows):
        return rows.limit(0), rows
    hashed_df = rows.withColumn("_hash", _short_hash(key))
    bloom_filter_df = _build_bloom_filter(
        hashed_df.groupBy("_hash").count().filter(F.col("count") > 1)
    )
    return _probe_bloom_filter(
        hashed_df, bloom_filter_df, "left_anti"
    ), _probe_bloom_filter(hashed_df, bloom_filter_df, "left_semi")


def prefilter_latest_versions(
    rows: DataFrame, key: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Keep all rows with the latest version of their key, plus a few Bloom filter false positives.

    Only keys and versions are shuffled, so wide rows from older snapshots are dropped in the scan stage.
    ``rows`` is scanned twice and must be deterministic.
    """
    if not is_broadcast_enabled(rows):
        return rows
    version_hash = _short_hash([*key, *version_columns]).alias("_hash")
    latest_df = _keep_top_ranked(
        rows.select(*key, *version_columns), key, version_columns
    )
    return _probe_bloom_filter(
        rows.select("*", version_hash),
        _build_bloom_filter(latest_df.select(version_hash)),
        "left_semi",
    )


def latest_per_key_prefiltered(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``latest_per_key``, but shuffle full rows only for potential duplicates."""
    unique_df, candidates_df = split_duplicate_candidates(rows, key)
    return unique_df.union(latest_per_key(candidates_df, key, precedence))


def latest_per_key_clustered(
    rows: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
    by: Sequence[str],
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Deduplicate like ``latest_per_key``, partitioning on ``by`` (a subset of the key) for downstream steps."""
    reduced_df = _deduplicate_hot_keys(
        rows, key, precedence, _sample_key_counts(rows, key, task_rows)
    )
    return _keep_top_ranked(reduced_df.repartition(*by), key, precedence)


def latest_per_key_by_date(
    rows: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
    date_column: str,
    task_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Deduplicate like ``latest_per_key`` on a key containing a date, sorted by key for a date-partitioned write.

    Deduplication and the write share one shuffle and one sort. Each date goes to one task, or is split by key if large.
    """
    key_counts_df = _sample_key_counts(rows, key, task_rows)
    is_hot = F.col("count") >= _HOT_KEY_THRESHOLD
    epoch_day = F.coalesce(F.unix_date(date_column).cast("bigint"), F.lit(-(2**31)))
    estimated_tasks = (
        F.sum(F.when(is_hot, 1).otherwise(F.col("count"))) / _SAMPLES_PER_TASK
    )
    date_stats = (
        key_counts_df.groupBy(epoch_day.alias("day"))
        .agg(estimated_tasks.alias("tasks"), F.bool_or(is_hot).alias("has_hot"))
        .collect()
    )
    if any(stats.has_hot for stats in date_stats):
        rows = _deduplicate_hot_keys(rows, key, precedence, key_counts_df)
    # Round bucket counts up to powers of two to keep CASE branches few, regardless of the number of dates.
    num_buckets = F.lit(1)
    for exponent in range(
        (ceil(max((stats.tasks for stats in date_stats), default=1)) - 1).bit_length()
    ):
        num_buckets = F.when(
            epoch_day.isin(
                [stats.day for stats in date_stats if stats.tasks > 1 << exponent]
            ),
            2 << exponent,
        ).otherwise(num_buckets)

    num_partitions = max(
        ceil(sum(stats.tasks for stats in date_stats)),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    # Assign dates round-robin. Hashing so few values would make some partitions 50% larger than others.
    partition_id = F.pmod(
        epoch_day * num_buckets + F.pmod(F.hash(*key), num_buckets),
        F.lit(num_partitions),
    ).cast("int")
    partitioned_df = rows.withColumn("_task", partition_id).repartitionById(
        num_partitions, "_task"
    )
    return _keep_top_ranked(
        partitioned_df, [*dict.fromkeys([date_column, *key]), "_task"], precedence
    ).drop("_task")


def _keep_top_ranked(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    key_window = Window.partitionBy(*key).orderBy(
        *[F.desc_nulls_last(name) for name in precedence if name not in key]
    )
    return (
        rows.withColumn("_rank", F.row_number().over(key_window))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def _short_hash(columns: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _WORD_INDEX_BITS - _LOW_BITS)


def _bloom_word_and_bits() -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a row's ``_hash``."""
    bit_exprs = [
        f"shiftleft(1L, int((_hash >> {offset}) & 63))"
        for offset in range(0, _LOW_BITS, _BIT_INDEX_BITS)
    ]
    return F.shiftright("_hash", _LOW_BITS), F.expr(" | ".join(bit_exprs))


def _build_bloom_filter(hashed_df: DataFrame) -> DataFrame:
    word_index, bitmask = _bloom_word_and_bits()
    return F.broadcast(
        hashed_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(bitmask).alias("_bits")
        )
    )


def _probe_bloom_filter(
    hashed_df: DataFrame, bloom_filter_df: DataFrame, how: str
) -> DataFrame:
    word_index, bitmask = _bloom_word_and_bits()
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return hashed_df.join(bloom_filter_df, might_contain, how).drop("_hash")


def _sample_key_counts(
    rows: DataFrame, key: Sequence[str], task_rows: int
) -> DataFrame:
    """Count rows per key in a sample. The counts affect only the query plan, never the result."""
    return (
        rows.select(*key)
        .sample(min(_SAMPLES_PER_TASK / task_rows, 1.0), seed=0)
        .groupBy(*key)
        .count()
    )


def _deduplicate_hot_keys(
    rows: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
    key_counts_df: DataFrame,
) -> DataFrame:
    """Reduce each hot key to its top-ranked row in a separate shuffle, passing other rows through unchanged."""
    key_hash = F.xxhash64(*key).alias("_hot")
    hot_keys_df = key_counts_df.filter(F.col("count") >= _HOT_KEY_THRESHOLD).select(
        key_hash
    )
    if hot_keys_df.isEmpty():
        return rows
    hot_keys_df = broadcast_if_small(checkpoint(hot_keys_df))
    hashed_df = rows.select("*", key_hash)
    latest_df = latest_per_key(
        hashed_df.join(hot_keys_df, "_hot", "left_semi"), key, precedence
    )
    return (
        hashed_df.join(hot_keys_df, "_hot", "left_anti").union(latest_df).drop("_hot")
    )


def _sort_prefix(rows: DataFrame, key: Sequence[str]) -> Column:
    """Build an eight-byte sort prefix that resolves nearly all comparisons, even for keys with a common prefix.

    If the key includes a date, it occupies the high 32 bits. This clusters rows by date, which improves shuffle
    compression and speeds up subsequent writes.
    """
    date_columns = [
        name for name, dtype in rows.dtypes if dtype == "date" and name in key
    ]
    return (
        F.shiftleft(F.unix_date(date_columns[0]).cast("bigint"), 32) + F.hash(*key)
        if date_columns
        else F.xxhash64(*key)
    )
