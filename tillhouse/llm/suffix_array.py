"""Depth-limited longest previous factor (LPF) array for one bucket of text (Crochemore and Ilie, IPL 2008)."""

import numpy as np

from tillhouse.llm.batches import run_start_mask


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """For the suffix at each start, return the length of its longest earlier match and that match's ``starts`` index.

    ``starts`` must be ascending, with at least ``depth`` bytes following each. Match lengths are capped at ``depth``,
    and length 0 means no match. A suffix's best earlier match is one of the two nearest suffixes in sorted order that
    start before it.
    """
    levels = _compute_prefix_ranks(data, depth)
    suffix_order = np.argsort(levels[-1][1][starts])
    lengths = np.zeros(len(starts), np.int64)
    sources = np.zeros(len(starts), np.int64)
    for order in (suffix_order, suffix_order[::-1]):
        candidates = np.empty_like(order)
        candidates[order] = _find_previous_smaller(order)
        lcp = np.where(
            candidates >= 0,
            _common_prefix_lengths(levels, starts, starts[candidates], depth),
            0,
        )
        lengths, sources = np.maximum(lengths, lcp), np.where(
            lcp > lengths, candidates, sources
        )
    return lengths, sources


def _compute_prefix_ranks(data: np.ndarray, depth: int) -> list[tuple[int, np.ndarray]]:
    """Rank suffixes by their first ``width`` bytes at each level of prefix doubling, up to ``depth``.

    Prefixes of up to four bytes use their packed value as the rank. Beyond that, only tied suffixes are re-sorted.
    """
    size = len(data)
    width = 1
    rank = np.pad(data, (0, depth)).astype(np.uint32)
    levels = [(width, rank)]
    tied = sorted_positions = np.arange(size)
    while width < depth:
        step = min(width, depth - width)
        rank = rank.copy()
        if width < 4:
            rank[:size] = rank[:size] << (8 * width) | rank[step : step + size]
        else:
            keys = rank[tied].astype(np.uint64) << 32 | rank[tied + step]
            order = np.argsort(keys)
            tied = tied[order]
            is_run_start = run_start_mask(keys[order])
            rank[tied] = np.maximum.accumulate(sorted_positions * is_run_start)
            still_tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
            tied = tied[still_tied]
            sorted_positions = sorted_positions[still_tied]
        width += step
        levels.append((width, rank))
    return levels


def _common_prefix_lengths(
    levels: list[tuple[int, np.ndarray]],
    left: np.ndarray,
    right: np.ndarray,
    depth: int,
) -> np.ndarray:
    lcp = np.zeros(len(left), np.int64)
    for width, rank in reversed(levels):
        lcp += width * (
            (lcp <= depth - width) & (rank[left + lcp] == rank[right + lcp])
        )
    return lcp


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return each element's nearest previous smaller value, or -1. Values must be distinct and non-negative."""
    sparse_table = [np.concatenate([[-1], values]).astype(np.int32)]
    for level in range(len(values).bit_length() - 1):
        range_min = sparse_table[-1].copy()
        range_min[1 << level :] = np.minimum(
            range_min[1 << level :], range_min[: -(1 << level)]
        )
        sparse_table.append(range_min)
    positions = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        positions -= (sparse_table[level][positions] > values) * (1 << level)
    return sparse_table[0][positions]
