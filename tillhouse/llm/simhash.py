"""Near-duplicate detection by SimHash (Charikar, STOC 2002), with candidate pairs pruned by pivot distance tables.

Each fingerprint has a vector of Hamming distances to fixed reference fingerprints, the pivots. By the triangle
inequality, the difference in any coordinate is a lower bound on the distance between two fingerprints, so a pair is
pruned when the largest difference exceeds the threshold. Exact distances are computed only for the remaining pairs.

Searching all fingerprints at once would be quadratic, so they are first partitioned into cells of bounded size, such
that every near-duplicate pair shares a cell. Each task emits only the edges needed to preserve connectivity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.batches import (
    bounded_slices,
    concat_text_bytes,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
    split_words,
    text_udf,
)
from tillhouse.llm.frames import (
    distinct_rows,
    choose_group_count,
    skew_aware_join,
    row_key,
    materialize,
    sanitize_text,
)
from tillhouse.operators.combine import union_all
from tillhouse.operators.graph import connected_components

BITS = 64
HASH_SEED = 42
# Approximate number of fingerprints per group of cells, and of candidate pairs held in memory at a time.
_ROWS_PER_GROUP = 20_000
_PAIR_BATCH_SIZE = 1 << 18
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class SimHash:
    """Texts match if the fingerprints of their ``shingle_words``-grams are within Hamming distance ``max_distance``.

    The number of ``pivots`` and the ``cell_size`` affect only performance.
    """

    shingle_words: int = 4
    max_distance: int = 4
    pivots: int = 24
    cell_size: int = 1024

    def __post_init__(self):
        if self.cell_size < 2**self.max_distance:
            raise ValueError(
                "A cell must hold 2 ** max_distance fingerprints, as so many can all be near each other"
            )


def find_near_duplicate_groups(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Words are compared after ASCII lowercasing. A text shorter than a shingle counts as one shingle. Null or blank texts
    have fingerprint zero and are matched like any other. Every row is returned, including duplicates, and empty input
    gives empty output. ``component_id`` is null only if all ids in the group are null. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    fingerprinted, representatives = _build_duplicate_groups(
        docs, simhash, "id", "text"
    )
    return skew_aware_join(
        fingerprinted, materialize(representatives), ["fingerprint"]
    ).select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("first.id").alias("component_id"),
    )


def keep_one_of_each_group(
    docs: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one unchanged row per group, keeping the minimum id and breaking ties by hash."""
    _, representatives = _build_duplicate_groups(docs, simhash, id_column, text_column)
    representative_keys = representatives.select(F.col("first").alias("key")).distinct()
    return (
        distinct_rows(docs, id_column)
        .join(representative_keys, "key", "left_semi")
        .select("row.*")
    )


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash as a long: the bitwise strict majority of the XXH64 hashes of the text's shingles."""
    return text_udf(lambda texts: _compute_fingerprints(texts, shingle_words), "long")(
        sanitize_text(text)
    )


def cluster_fingerprints(
    fingerprints: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Given distinct ``fingerprint`` values, label those that have a near duplicate with their ``component``."""
    cells = _partition_into_cells(fingerprints.select("fingerprint"), simhash)
    num_groups = choose_group_count(cells, cells.count() // _ROWS_PER_GROUP)
    grouped = cells.withColumn("group", F.pmod("cell", F.lit(num_groups))).groupBy(
        "group"
    )
    edges = materialize(
        grouped.applyInArrow(
            lambda table: _find_spanning_edges(table, simhash), "a long, b long"
        ).distinct()
    )
    nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return connected_components(nodes, edges).withColumnRenamed("node", "fingerprint")


def _build_duplicate_groups(
    docs: DataFrame, simhash: SimHash, id_column: str, text_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key`` and ``fingerprint``, and the minimum key (``first``) in each fingerprint's group."""
    fingerprint_expr = fingerprint(text_column, simhash.shingle_words)
    fingerprinted = materialize(
        docs.select(
            row_key(docs, id_column).alias("key"), fingerprint_expr.alias("fingerprint")
        )
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    clustered = materialize(
        distinct_fingerprints.join(
            cluster_fingerprints(distinct_fingerprints, simhash), "fingerprint"
        )
    )
    representatives = materialize(
        clustered.groupBy("component").agg(F.min("first").alias("first"))
    )
    group_members = skew_aware_join(
        clustered.drop("first"), representatives, ["component"]
    ).drop("component")
    return fingerprinted, distinct_fingerprints.join(
        clustered, "fingerprint", "left_anti"
    ).unionByName(group_members)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_counts = split_words(pc.ascii_lower(texts))
    data, word_starts = concat_text_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(sizes_to_offsets(word_counts)[:-1], shingle_counts)
    starts = word_starts[first_words]
    ends = word_starts[first_words + np.repeat(widths, shingle_counts)] - 1
    raw = data.tobytes()
    bounds = zip(starts.data, ends.data)
    hashes = np.fromiter(
        (xxh64_intdigest(raw[start:end], HASH_SEED) for start, end in bounds),
        "<u8",
        len(starts),
    )

    row_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(row_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(np.packbits(majority, bitorder="little").view("<i8"))


def _partition_into_cells(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Replicate fingerprints into cells of at most ``cell_size`` so that every near-duplicate pair shares a ``cell``.

    The bits that vary within an oversized cell are split into ``max_distance + 1`` masks, so a near-duplicate pair must
    agree on at least one. Each (mask, value) pair becomes a new cell. This repeats until no cell is oversized, which
    handles both large corpora and skew from one large near-duplicate group.
    """
    # The initial cell uses the empty mask rather than a literal, which Spark would not treat as a join key.
    finalized = []
    members = fingerprints.withColumn("cell", F.col("fingerprint").bitwiseAND(0))
    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    while True:
        cell_stats = members.groupBy("cell").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        masks = _split_bits_round_robin(F.col("varying"), simhash.max_distance + 1)
        oversized = materialize(
            cell_stats.filter(F.col("size") > simhash.cell_size).select(
                "cell", masks.alias("masks")
            )
        )
        if oversized.isEmpty():
            return union_all([*finalized, members])
        members = materialize(skew_aware_join(members, oversized, ["cell"]))
        finalized.append(members.filter("masks IS NULL").drop("masks"))
        exploded = members.withColumn("mask", F.explode("masks"))
        cell = F.xxhash64(
            "cell", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        members = exploded.select("fingerprint", cell.alias("cell"))


def _split_bits_round_robin(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of a long round-robin across ``num_masks`` masks."""
    single_bit_masks = F.array(
        [F.shiftleft(F.lit(1).cast("bigint"), position) for position in range(BITS)]
    )
    set_bits = F.filter(single_bit_masks, lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(mask_index: Column) -> Column:
        mask_bits = F.filter(set_bits, lambda _, index: index % num_masks == mask_index)
        return F.aggregate(
            mask_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_masks - 1)), build_mask)


def _find_spanning_edges(cells: pa.Table, simhash: SimHash) -> pa.Table:
    """Link each fingerprint to the minimum of its connected component within these cells, using union-find."""
    fingerprints = cells["fingerprint"].to_numpy()
    distinct_fingerprints, node_ids = np.unique(fingerprints, return_inverse=True)
    root = np.arange(len(distinct_fingerprints))
    for left, right in _find_near_pairs(
        cells["cell"].to_numpy(), fingerprints.view(np.uint64), simhash
    ):
        left = root[node_ids[left]]
        right = root[node_ids[right]]
        while (needs_merge := left != right).any():
            left = left[needs_merge]
            right = right[needs_merge]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root[root] != root).any():
                root = root[root]
            left, right = root[left], root[right]
    is_non_root = distinct_fingerprints[root] != distinct_fingerprints
    return pa.table(
        {
            "a": distinct_fingerprints[is_non_root],
            "b": distinct_fingerprints[root][is_non_root],
        }
    )


def _find_near_pairs(
    cells: np.ndarray, fingerprints: np.ndarray, simhash: SimHash
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield near-duplicate index pairs within each cell. Sorting by the first pivot limits the search to a window."""
    pivots = np.array(
        [xxh64_intdigest(b"pivot", seed) for seed in range(simhash.pivots)], np.uint64
    )
    pivot_distances = np.bitwise_count(pivots[:, None] ^ fingerprints).view(np.int8)
    order = np.lexsort((pivot_distances[0], cells))
    pivot_distances = np.ascontiguousarray(pivot_distances[:, order])
    fingerprints = fingerprints[order]
    sort_keys = np.cumsum(run_start_mask(cells[order])) * 4 * BITS + pivot_distances[0]
    indices = np.arange(len(sort_keys))
    candidate_counts = (
        np.searchsorted(sort_keys, sort_keys + simhash.max_distance, "right")
        - indices
        - 1
    )
    for batch in bounded_slices(candidate_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(indices[batch], candidate_counts[batch])
        right = concat_ranges(indices[batch] + 1, candidate_counts[batch])
        for distances in pivot_distances[1:]:
            candidates = np.flatnonzero(
                np.abs(distances[left] - distances[right]) <= simhash.max_distance
            )
            left, right = left[candidates], right[candidates]
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right])
            <= simhash.max_distance
        )
        yield order[left[is_match]], order[right[is_match]]
