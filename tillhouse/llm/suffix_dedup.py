"""Exact substring deduplication (Lee et al., ACL 2022) using suffix arrays built in parallel.

A *window* is a substring of ``min_length`` bytes. Its *anchor* (minimizer) is the minimum hash of its byte n-grams.
Identical windows have the same anchor, so suffixes only need to be sorted within each anchor. Consecutive windows
that share an anchor form a *segment*.

1. Split each text into segments, keeping hashes instead of bytes. Anchors that occur once cannot be in a duplicate.
2. Count identical segments and use the first as their representative, so heavily duplicated passages cause no skew.
3. Hash-partition representatives that share an anchor into buckets by anchor. Compute each bucket's longest previous
   factor (LPF) array from its suffix array. A window whose LPF covers its full length duplicates an earlier one.
4. Reprocess skewed anchors with a longer anchor length. These have too many distinct segments, for example at the
   boundary of a frequently quoted passage. The final pass hashes the whole window, which eliminates the skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType
from xxhash import xxh3_64_intdigest

from tillhouse.llm.batches import (
    SLICE_BYTES,
    bounded_slices,
    concat_text_bytes,
    concat_ranges,
    estimate_row_bytes,
    run_start_mask,
    find_true_runs,
)
from tillhouse.llm.frames import (
    choose_group_count,
    let,
    skew_aware_join,
    ordered_key,
    materialize,
)
from tillhouse.llm.suffix_array import longest_previous_factors
from tillhouse.operators.combine import union_all

_BUCKET_BYTES = 128 * 1024
_WINDOW_BATCH_SIZE = 1 << 20
# Maximum windows per segment. Longer runs of one anchor only occur in periodic text and are split at this limit.
_SEGMENT_WINDOWS = 1024
_SEGMENT_SCHEMA = (
    "origin int, start int, length int, anchor long, digest long, periodic boolean"
)


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for deduplicating substrings of ``min_length`` bytes that occur at more than one position.

    With ``keep_first``, the first occurrence (by id, then position) is not treated as a duplicate. ``anchor_bytes``
    limits the bytes that one anchor can contribute to a bucket and only affects performance.
    """

    min_length: int = 400
    keep_first: bool = True
    anchor_bytes: int = 128 * 1024

    def __post_init__(self):
        if self.min_length < 2:
            raise ValueError("A repeat must be at least two bytes long")

    def anchor_lengths(self) -> list[int]:
        """Return each pass's anchor length, from a third of a window to a full one: 134, 385 and 400 for 400 bytes."""
        margins = [self.min_length * 2 // 3]
        while margins[-1]:
            margins.append(margins[-1] // 17)
        return [self.min_length - margin for margin in margins]


def remove_duplicate_substrings(
    docs: DataFrame,
    config: SubstringDedupConfig = SubstringDedupConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_bytes``, duplicate UTF-8 byte ``spans`` and remaining bytes (``kept``).

    Spans are maximal and sorted, with a ``start`` and an exclusive ``end``; they may split a multibyte character.
    Duplicates may overlap or occur within one text, but never cross text boundaries. Null text is treated as empty.
    There is one output row per input row, so empty input gives empty output. Null ids sort last, and ties on id are
    broken by a hash of the text. Rows with the same id and text are duplicates that tie in this order, so
    ``keep_first`` keeps both. Other columns are ignored.
    """
    data = F.coalesce(text_column, F.lit("")).cast("binary")
    texts = docs.select(ordered_key(id_column, data).alias("doc"), data.alias("data"))

    range_dfs = []
    chunks = texts.withColumn("origin", F.lit(0))
    for anchor_length in config.anchor_lengths():
        duplicate_ranges, chunks = _find_duplicate_ranges(chunks, config, anchor_length)
        range_dfs.append(duplicate_ranges)
        if chunks.isEmpty():
            break

    spans = F.coalesce("spans", F.array())
    return skew_aware_join(
        texts, materialize(_merge_spans(union_all(range_dfs))), ["doc"]
    ).select(
        F.col("doc.id").alias(id_column),
        F.octet_length("data").cast("bigint").alias("n_bytes"),
        spans.alias("spans"),
        _remove_spans(F.col("data"), spans).alias("kept"),
    )


def _find_duplicate_ranges(
    chunks: DataFrame, config: SubstringDedupConfig, anchor_length: int
) -> tuple[DataFrame, DataFrame]:
    """Return the duplicate byte ranges in ``chunks`` and the chunks to reprocess with a longer anchor.

    A chunk holds the ``data`` of a ``doc`` starting at byte offset ``origin``.
    """
    segments = materialize(_explode_segments(chunks, config.min_length, anchor_length))
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(1 + F.col("periodic").cast("int")).alias("uses")
    )
    segments = materialize(
        skew_aware_join(
            segments,
            materialize(anchor_counts.filter("uses > 1").select("anchor")),
            ["anchor"],
            "inner",
        )
    )

    location = F.struct("doc", "origin", "start", "length")
    agg_exprs = [
        F.count("*").alias("copies"),
        F.min(location).alias("first"),
        F.bool_or("periodic").alias("periodic"),
    ]
    distinct_segments = materialize(
        segments.groupBy("anchor", "digest").agg(*agg_exprs)
    )
    candidates = skew_aware_join(
        distinct_segments,
        _assign_buckets(distinct_segments, config, anchor_length),
        ["anchor"],
        "inner",
    )
    candidate_chunks = materialize(
        _extract_segment_bytes(chunks, candidates.select("first.*", "bucket"))
    )

    duplicate_keys = distinct_segments.filter("copies > 1").select(
        "anchor", "digest", *["first"] * config.keep_first
    )
    duplicates = skew_aware_join(
        segments, duplicate_keys, ["anchor", "digest"], "inner"
    )
    if config.keep_first:
        duplicates = duplicates.filter(location != F.col("first"))
    start = F.col("origin") + F.col("start")
    full_matches = duplicates.select(
        "doc", start.alias("start"), (start + F.col("length")).alias("end")
    )
    by_bucket = candidate_chunks.filter("bucket IS NOT NULL").groupBy("bucket")
    partial_matches = by_bucket.applyInArrow(
        lambda bucket: _find_duplicates_in_bucket(bucket, config), full_matches.schema
    )
    return full_matches.union(partial_matches), candidate_chunks.filter(
        "bucket IS NULL"
    ).drop("bucket")


def _explode_segments(
    chunks: DataFrame, window_length: int, anchor_length: int
) -> DataFrame:
    """Return one row per segment of each chunk, streaming texts through one Python worker without JVM buffering.

    Exploding an array returned by a UDF would evaluate the UDF twice and queue the texts in the JVM both times.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                estimate_row_bytes(batch["data"]), SLICE_BYTES
            ):
                yield _compute_segments(batch[row_slice], window_length, anchor_length)

    schema = StructType(
        [
            StructField("doc", chunks.schema["doc"].dataType),
            *StructType.fromDDL(_SEGMENT_SCHEMA),
        ]
    )
    return chunks.select("doc", "origin", "data").mapInArrow(segment_batches, schema)


def _assign_buckets(
    distinct_segments: DataFrame, config: SubstringDedupConfig, anchor_length: int
) -> DataFrame:
    """Assign a ``bucket`` to each anchor that has distinct windows to compare. Skewed anchors get a null bucket."""
    needs_comparison = (F.count("*") > 1) | F.bool_or("periodic")
    anchors = distinct_segments.groupBy("anchor").agg(
        F.sum("first.length").alias("load"), needs_comparison.alias("several")
    )
    anchors = materialize(anchors.filter("several"))
    fits_in_bucket = (F.col("load") <= config.anchor_bytes) | F.lit(
        anchor_length == config.min_length
    )
    total_bytes = anchors.filter(fits_in_bucket).agg(F.sum("load")).first()[0] or 0
    num_buckets = choose_group_count(distinct_segments, total_bytes // _BUCKET_BYTES)
    return anchors.select(
        "anchor",
        F.when(fits_in_bucket, F.pmod("anchor", F.lit(num_buckets))).alias("bucket"),
    )


def _extract_segment_bytes(chunks: DataFrame, segments: DataFrame) -> DataFrame:
    """Extract segments as new chunks with a ``bucket``. Segments are grouped first so each chunk joins to one row."""
    segment_list = F.collect_list(F.struct("start", "length", "bucket")).alias("wanted")
    chunks = skew_aware_join(
        chunks,
        materialize(segments.groupBy("doc", "origin").agg(segment_list)),
        ["doc", "origin"],
        "inner",
    )

    def extract_segment(data: Column, segment: Column) -> Column:
        return F.struct(
            (F.col("origin") + segment["start"]).alias("origin"),
            F.substring(data, segment["start"] + 1, segment["length"]).alias("data"),
            segment["bucket"].alias("bucket"),
        )

    extracted = let(
        F.col("data"),
        lambda data: F.transform(
            "wanted", lambda segment: extract_segment(data, segment)
        ),
    )
    return chunks.select("doc", F.inline(extracted))


def _merge_spans(ranges: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ranges into a sorted ``spans`` array."""
    doc_window = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = ranges.distinct().withColumn(
        "opens", F.coalesce(F.col("start") > prev_max_end, F.lit(True))
    )
    numbered = flagged.withColumn(
        "span",
        F.count_if("opens").over(doc_window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    spans = numbered.groupBy("doc", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``data``. ``concat_ws`` only accepts strings, and the casts preserve the bytes."""

    def extract_gaps(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.octet_length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return F.concat_ws("", let(data, extract_gaps)).cast("binary")


def _compute_segments(
    chunks: pa.RecordBatch, window_length: int, anchor_length: int
) -> pa.RecordBatch:
    """Split chunks into segments. A segment is ``periodic``, and may repeat itself, if its anchor recurs within it."""
    data, offsets = concat_text_bytes(chunks["data"])
    batch_results = [
        (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, np.uint64),
            np.empty(0, bool),
        )
    ]
    for batch_start in range(0, len(data) - window_length + 1, _WINDOW_BATCH_SIZE):
        hashes, anchors = _compute_anchor_hashes(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window_length - 1],
            window_length,
            anchor_length,
        )
        is_run_start = run_start_mask(anchors)
        # Windows that cross a text boundary get their own segments, which are dropped below.
        boundaries = (
            np.concatenate([offsets, offsets - window_length + 1]) - batch_start
        )
        is_run_start[
            boundaries[(boundaries >= 0) & (boundaries < len(is_run_start))]
        ] = True
        run_starts = np.flatnonzero(is_run_start)
        segments_per_run = -(
            -np.diff(run_starts, append=len(is_run_start)) // _SEGMENT_WINDOWS
        )
        starts = np.repeat(
            run_starts, segments_per_run
        ) + _SEGMENT_WINDOWS * concat_ranges(
            np.zeros_like(run_starts), segments_per_run
        )
        anchor_recurs = (hashes[: len(anchors)] == anchors) & ~np.roll(is_run_start, -1)
        lengths = np.diff(starts, append=len(is_run_start)) + window_length - 1
        batch_results.append(
            (
                batch_start + starts,
                lengths,
                anchors[starts],
                np.logical_or.reduceat(anchor_recurs, starts),
            )
        )

    starts, lengths, anchors, periodic = map(np.concatenate, zip(*batch_results))
    chunk_idx = np.searchsorted(offsets, starts, "right") - 1
    in_bounds = starts + lengths <= offsets[chunk_idx + 1]
    chunk_idx, starts, lengths, view = (
        chunk_idx[in_bounds],
        starts[in_bounds],
        lengths[in_bounds],
        data.data,
    )
    digests = [
        xxh3_64_intdigest(view[start:end])
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
    segments = {
        "doc": chunks["doc"].take(chunk_idx),
        "origin": chunks["origin"].take(chunk_idx),
        "start": (starts - offsets[chunk_idx]).astype(np.int32),
        "length": lengths.astype(np.int32),
        "anchor": anchors[in_bounds].view(np.int64),
        "digest": np.array(digests, np.uint64).view(np.int64),
        "periodic": periodic[in_bounds],
    }
    return pa.record_batch(segments)


def _compute_anchor_hashes(
    data: np.ndarray, window_length: int, anchor_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ``anchor_length``-byte substring and each window's minimum, both computed by doubling."""
    hashes, width = data.astype(np.uint64), 1
    while step := min(width, anchor_length - width):
        next_hashes = hashes[:-step] * np.uint64(
            xxh3_64_intdigest(b"anchor", width) | 1
        )
        hashes = np.add(next_hashes, hashes[step:], out=next_hashes)
        width = width + step
    hashes *= np.uint64(xxh3_64_intdigest(b"anchor") | 1)
    min_hashes = hashes
    while step := min(width - anchor_length + 1, window_length - width):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    return hashes, min_hashes


def _find_duplicates_in_bucket(
    bucket: pa.Table, config: SubstringDedupConfig
) -> pa.Table:
    """Concatenate a bucket's segments in corpus order and return the duplicate byte ranges among them."""
    sort_keys = [(("doc", field), "ascending") for field in ("id", "content")] + [
        ("origin", "ascending")
    ]
    bucket = bucket.sort_by(sort_keys)
    data, offsets = concat_text_bytes(bucket["data"].combine_chunks())
    window_starts = concat_ranges(
        offsets[:-1], np.diff(offsets) - config.min_length + 1
    )
    lengths, sources = longest_previous_factors(data, window_starts, config.min_length)
    has_earlier_match = lengths == config.min_length
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[window_starts[has_earlier_match]] = True
    if not config.keep_first:
        # A window's second occurrence can only point to its first, so every first occurrence gets marked.
        is_duplicate[window_starts[sources[has_earlier_match]]] = True

    starts, ends = find_true_runs(is_duplicate)
    segment_idx = np.searchsorted(offsets, starts, "right") - 1
    shift = bucket["origin"].to_numpy()[segment_idx] - offsets[segment_idx]
    starts = (starts + shift).astype(np.int32)
    ends = (ends + shift + config.min_length - 1).astype(np.int32)
    return pa.table(
        {"doc": bucket["doc"].take(segment_idx), "start": starts, "end": ends}
    )
