"""A weighted automaton with failure arcs for the subset of an n-gram model reachable from one block of text.

Each state is a history seen in training. An arc consumes a word observed after that history and leads to the longest
matching history. For any other word, the failure arc drops the oldest word of the history and applies a backoff
weight (Allauzen, Mohri and Roark, ACL 2003). All weights are base-10 logarithms.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd

# End-of-text token, which also serves as the initial history of the next text.
END_TOKEN = 0
_ROOT = 0
_LANE_TOKENS = 256
# 2 ** 64 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Ngrams(NamedTuple):
    """Distinct n-grams of one length.

    ``keys`` holds their sorted hashes. ``at`` holds the index of the n-gram ending at each token, or -1 if none.
    """

    keys: np.ndarray
    at: np.ndarray


def extract_ngrams(
    tokens: np.ndarray, word_keys: np.ndarray, order: int
) -> list[Ngrams]:
    """Extract n-grams of each length up to ``order`` from a stream that starts with ``END_TOKEN``.

    N-grams never cross text boundaries.
    """
    keys, inverse = np.unique(word_keys, return_inverse=True)
    levels = [Ngrams(keys, inverse.astype(np.int32)[tokens])]
    for length in range(2, order + 1):
        prev_level = levels[-1]
        ends = 1 + np.flatnonzero(
            (prev_level.at[:-1] >= 0) & ((tokens[:-1] != END_TOKEN) | (length == 2))
        )
        history = prev_level.keys[prev_level.at[ends - 1]]
        keys, inverse = np.unique(
            (history ^ history >> 29) * _HASH_MULTIPLIER + word_keys[tokens[ends]],
            return_inverse=True,
        )
        ngram_idx = np.full(len(tokens), -1, np.int32)
        ngram_idx[ends] = inverse
        levels.append(Ngrams(keys, ngram_idx))
    return levels


class BackoffAutomaton:
    """A backoff automaton built from a block's n-grams, their corpus-wide ``counts`` and unigram probabilities.

    A history seen c times is smoothed with ``prior(c)`` pseudo-counts from the next lower order, so that
    P(w | h) = (count(h w) + prior(c) P(w | shorter h)) / (c + prior(c)), which sums to one over all words.
    """

    def __init__(
        self,
        levels: list[Ngrams],
        counts: list[np.ndarray],
        word_probabilities: np.ndarray,
        prior: Callable[[np.ndarray], np.ndarray],
    ):
        self._order = len(levels)
        self._words = len(levels[0].keys)
        word_ids = levels[0].at
        labels, weights, targets = [], [], []
        failure_weights = [np.zeros(1)]
        failure_targets = [np.full(1, _ROOT, np.int32)]

        word = np.arange(self._words)
        probability = word_probabilities
        source = backoff = np.full(self._words, _ROOT, np.int32)
        for length, (level, count) in enumerate(zip(levels, counts), 1):
            is_state = (
                (count > 0)
                & (length < self._order)
                & ((word != word_ids[0]) | (length == 1))
            )
            first_state = sum(map(len, failure_weights))
            target = np.where(
                is_state, first_state + np.arange(len(count), dtype=np.int32), backoff
            )
            has_arc = (count > 0) | (length == 1)
            labels.append(self._label(source[has_arc], word[has_arc]))
            weights.append(np.log10(probability[has_arc]))
            targets.append(target[has_arc])
            if length == self._order:
                break

            pseudo_count = prior(np.maximum(count, 1))
            failure_weights.append(np.log10(pseudo_count / (count + pseudo_count)))
            failure_targets.append(backoff)
            next_level = levels[length]
            end_pos = np.empty(len(next_level.keys), np.int32)
            end_pos[next_level.at[next_level.at >= 0]] = np.flatnonzero(
                next_level.at >= 0
            )
            history = level.at[end_pos - 1]
            suffix = level.at[end_pos]
            probability = (
                counts[length] + pseudo_count[history] * probability[suffix]
            ) / (count + pseudo_count)[history]
            word = word_ids[end_pos]
            source = target[history]
            backoff = target[suffix]

        self._arcs = pd.Index(np.concatenate(labels))
        self._weights = np.concatenate(weights)
        self._targets = np.concatenate(targets)
        self._failure_weights = np.concatenate(failure_weights)
        self._failure_targets = np.concatenate(failure_targets)

    def read(self, words: np.ndarray) -> np.ndarray:
        """Score the words from left to right and return the total arc weight for each.

        The stream is split into lanes for vectorised processing. A state depends only on the last ``order - 1``
        words, so each lane starts that many words early to reach the correct state by its first word.
        """
        overlap = self._order - 1
        starts = np.arange(0, len(words), _LANE_TOKENS)
        state = np.full(len(starts), _ROOT)
        weights = np.zeros((overlap + _LANE_TOKENS, len(starts)))
        for step, weight in enumerate(weights, -overlap):
            word = words.take(starts + step, mode="clip")
            lanes = np.arange(len(starts))
            while len(lanes):
                arc = self._arcs.get_indexer(self._label(state[lanes], word[lanes]))
                matched_lanes = lanes[arc >= 0]
                matched_arcs = arc[arc >= 0]
                lanes = lanes[arc < 0]
                weight[matched_lanes] += self._weights[matched_arcs]
                state[matched_lanes] = self._targets[matched_arcs]
                weight[lanes] += self._failure_weights[state[lanes]]
                state[lanes] = self._failure_targets[state[lanes]]
        return weights[overlap:].T.ravel()[: len(words)]

    def _label(self, state: np.ndarray, word: np.ndarray) -> np.ndarray:
        return state.astype(np.int64) * self._words + word
