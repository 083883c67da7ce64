"""Mix sources to target weights, matching each source's token budget as closely as whole documents allow.

Each source first contributes as many full epochs as fit in its target. The remainder depends only on the document
length histogram: a bounded knapsack sets a quota for each length, and seeded sampling selects the documents.
Planning never shuffles text, and no single task processes all documents of a source or length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import sizes_to_offsets
from tillhouse.llm.frames import (
    WORD_PATTERN,
    distinct_rows,
    row_key,
    materialize,
    sanitize_text,
)
from tillhouse.operators.ranking import running_total, explode_rank_range

# Tokens of each budget reserved for the knapsack. The rest is allocated proportionally across all lengths.
KNAPSACK_TOKENS = 1 << 16
# Documents with the same source and length are ranked in up to 2 ** RANDOM_BUCKET_BITS separate buckets.
RANDOM_BUCKET_BITS = 12
# Texts are repartitioned to parallelize replication only if some row needs more copies than this.
COPIES_PER_TASK = 10_000


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus size, with at most ``max_epochs`` copies of each document.

    ``weights`` has ``source`` and ``weight`` columns; sources without a finite, positive weight are excluded.
    ``size`` is an expression for a document's token count and defaults to the word count of ``text``.
    """

    weights: DataFrame
    budget: float = 1.0
    max_epochs: int = 1
    seed: int = 0
    size: Column | None = None
    id_column: str = "doc_id"
    source_column: str = "source"

    def __post_init__(self):
        if not 0 <= self.budget < np.inf or self.max_epochs < 1 or self.max_epochs % 1:
            raise ValueError(
                "A mix needs a finite budget of zero or more, and a whole number of epochs from one up"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row's id, source, ``size``, ``source_size``, source ``target``, ``copies`` and tokens ``taken``.

    A source's shortfall is redistributed to the others by weight. Null is treated as a regular source. Null or
    empty texts have size 0 and are included only in full epochs. Rows with null or duplicate ids, and fully
    identical rows, each count as a document. Other columns, whatever their names, affect only the sampling hash.
    The result is independent of row order and partitioning, and empty input returns an empty result.
    """
    exploded = explode_rank_range(
        _sample_documents(docs, config), F.lit(1).cast("bigint"), F.col("rows")
    )
    copies = F.col("epochs") + (F.col("rank") <= F.col("drawn")).cast("bigint")
    return exploded.select(
        F.col("key.id").alias(config.id_column),
        F.col("source.name").alias(config.source_column),
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed corpus: each row, unchanged, with the number of copies that ``plan_mix`` assigns it."""
    first_copy = F.lit(1).cast("bigint")
    last_copy = F.col("copies")
    copies = (F.col("epochs") * F.col("rows") + F.col("drawn")).alias("copies")
    copy_counts = materialize(
        _sample_documents(docs, config).select("key", copies).filter(last_copy > 0)
    )
    selected = distinct_rows(docs, config.id_column).join(copy_counts, "key")
    if copy_counts.filter(last_copy > COPIES_PER_TASK).isEmpty():
        return selected.select(
            "row", F.explode(F.sequence(first_copy, last_copy))
        ).select("row.*")
    return explode_rank_range(selected, first_copy, last_copy, COPIES_PER_TASK).select(
        "row.*"
    )


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted in code point order with null last."""
    sources = materialize(
        docs.select(F.col(source_column).alias("source"))
        .distinct()
        .withColumn("one", F.lit(1))
    )
    ranked = running_total(sources, [F.col("source").asc_nulls_last()], "one")
    weight = F.get(
        F.lit([float(weight) for weight in weights]),
        ((F.col("rank") - 1) % len(weights)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the document count per length that best matches ``budget``. ``lengths`` must be positive and ascending.

    A knapsack alone would be biased toward some lengths, so most of a large budget is allocated proportionally.
    """
    rng = np.random.default_rng(seed)
    fraction = max(budget - KNAPSACK_TOKENS, 0) / (lengths @ counts)
    quotas = np.diff(
        np.floor(sizes_to_offsets(counts) * fraction + rng.random())
    ).astype(np.int64)
    while quotas @ lengths > max(budget - KNAPSACK_TOKENS // 2, 0):
        quotas[np.flatnonzero(quotas)[-1]] -= 1
    return quotas + _closest_subset(
        lengths, counts - quotas, budget - int(quotas @ lengths), rng
    )


def _closest_subset(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve a bounded knapsack by dynamic programming over subset sums, splitting counts into items of 1, 2, 4, ...

    The empty subset has an error of ``budget``, so no sum above twice the budget can be the closest.
    """
    items = []
    for length_index, remaining in enumerate(
        np.minimum(counts, 2 * budget // lengths).tolist()
    ):
        num_docs = 1
        while remaining:
            items.append((length_index, min(num_docs, remaining)))
            remaining = max(remaining - num_docs, 0)
            num_docs = 2 * num_docs
    reachable = np.arange(2 * budget + 1) == 0
    last_item = np.zeros(len(reachable), np.int32)
    for item_index in rng.permutation(len(items)):
        if reachable[budget]:
            break
        length_index, num_docs = items[item_index]
        num_tokens = num_docs * lengths[length_index]
        new_sums = num_tokens + np.flatnonzero(
            reachable[:-num_tokens] & ~reachable[num_tokens:]
        )
        reachable[new_sums], last_item[new_sums] = True, item_index

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    quotas = np.zeros_like(counts)
    while total:
        length_index, num_docs = items[last_item[total]]
        quotas[length_index] += num_docs
        total -= num_docs * lengths[length_index]
    return quotas


def _sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each distinct row's occurrence count (``rows``), full ``epochs`` and extra sampled copies (``drawn``)."""
    size = (
        F.regexp_count(sanitize_text("text"), F.lit(WORD_PATTERN))
        if config.size is None
        else config.size
    )
    doc_sizes = docs.select(
        row_key(docs, config.id_column).alias("key"),
        _source_key(config.source_column),
        F.greatest(size, F.lit(0)).cast("bigint").alias("size"),
    )
    sample_hash = F.xxhash64(F.lit(config.seed), "key")
    distinct_docs = materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("rows"))
    )
    distinct_docs = distinct_docs.withColumn(
        "lot", F.shiftright(sample_hash, 64 - RANDOM_BUCKET_BITS)
    )
    buckets = distinct_docs.groupBy("source", "size", "lot").agg(
        F.sum("rows").alias("rows")
    )
    targets = _targets(distinct_docs, config)

    quotas = _allocate_quotas(distinct_docs, targets, config.seed)
    bucket_offset = F.sum("rows").over(
        Window.partitionBy("source", "size").orderBy("lot")
    ) - F.col("rows")
    buckets = (
        buckets.join(quotas, ["source", "size"])
        .withColumn("quota", F.col("quota") - bucket_offset)
        .drop("rows")
    )
    bucket_window = Window.partitionBy("source", "size", "lot").orderBy(
        sample_hash, "key"
    )
    remaining_quota = F.col("quota") - (
        F.sum("rows").over(bucket_window) - F.col("rows")
    )
    num_sampled = F.greatest(F.least(remaining_quota, "rows"), F.lit(0))
    return distinct_docs.join(buckets, ["source", "size", "lot"]).withColumn(
        "drawn", num_sampled
    )


def _source_key(source_column: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_column).alias("name")).alias("source")


def _targets(distinct_docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, token target and full epochs, allocating the budget by weighted water-filling."""
    weights = config.weights.groupBy(_source_key("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sizes = distinct_docs.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size")
    )
    sources = materialize(sizes.join(weights, "source", "left"))
    # Spark sorts NaN above infinity, so the upper bound rules out both.
    weight = F.when(
        (F.col("weight") > 0) & (F.col("weight") < np.inf), F.col("weight")
    ).otherwise(0.0)
    capacity = F.col("source_size") * float(config.max_epochs)
    tokens_per_weight = 0.0
    while True:
        is_capped = capacity <= tokens_per_weight * weight
        remaining_budget = config.budget * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0.0)
        )
        next_tokens_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if (
            next_tokens_per_weight is None
            or next_tokens_per_weight <= tokens_per_weight
        ):
            break
        tokens_per_weight = next_tokens_per_weight
    target = F.least(capacity, tokens_per_weight * weight)
    epochs = F.floor(target / F.greatest("source_size", F.lit(1)))
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _allocate_quotas(
    distinct_docs: DataFrame, targets: DataFrame, seed: int
) -> DataFrame:
    """Compute the sampling ``quota`` per source and size. An n-token source has under sqrt(2n) + 1 distinct sizes."""

    def allocate_source_quotas(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        lengths = histogram["size"].to_numpy()
        counts = histogram["documents"].to_numpy()
        source = histogram.slice(0, 1).to_pylist()[0]
        remainder = round(source["target"]) - source["epochs"] * source["source_size"]
        quota = np.zeros_like(counts)
        non_empty = lengths > 0
        if remainder > 0:
            quota[non_empty] = fit_budget(
                lengths[non_empty], counts[non_empty], remainder, seed
            )
        return histogram.append_column("quota", pa.array(quota))

    histogram = (
        distinct_docs.groupBy("source", "size")
        .agg(F.sum("rows").alias("documents"))
        .join(targets, "source")
    )
    schema = histogram.withColumn("quota", F.col("documents")).schema
    return (
        histogram.groupBy("source")
        .applyInArrow(allocate_source_quotas, schema)
        .drop("documents")
    )
