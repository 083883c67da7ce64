"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001) for BIO tagging."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.batches import find_true_runs

OUTSIDE, BEGIN, INSIDE = range(3)
_NUM_TAGS = 3
_CHAIN_TOKENS = 32
_CHAINS_PER_STEP = 128
_LEARNING_RATE = 0.3


@dataclass(frozen=True)
class Crf:
    """A linear-chain CRF model.

    ``weights`` holds each feature's scores for BEGIN and INSIDE relative to OUTSIDE.
    ``transitions[i, j]`` is the transition score from tag i to tag j.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Compute emission scores per token and tag, given one array of feature IDs per template."""
        scores = sum(self.weights.take(feature, axis=0) for feature in features)
        return np.insert(scores, OUTSIDE, 0, axis=-1)

    def viterbi(self, emissions: np.ndarray) -> np.ndarray:
        """Return the highest-scoring tag sequence, assuming OUTSIDE before the first token and after the last.

        A token must be OUTSIDE if that tag's emission margin exceeds any possible gain from transitions. The sequence
        is split at those tokens, and the remaining segments are decoded as a vectorised batch.
        """
        transitions = self.transitions
        two_step_scores = transitions[:, :, None] + transitions[None, :, :]
        max_gain = (two_step_scores - two_step_scores[:, [OUTSIDE], :]).max(axis=(0, 2))
        ambiguous = [
            emissions[:, tag] + max_gain[tag] > emissions[:, OUTSIDE]
            for tag in (BEGIN, INSIDE)
        ]
        starts, ends = find_true_runs(np.logical_or(*ambiguous))
        longest_first = np.argsort(starts - ends)
        starts, lengths = starts[longest_first], (ends - starts)[longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

        best_scores = np.where(
            np.arange(_NUM_TAGS) == OUTSIDE, np.zeros((len(starts), _NUM_TAGS)), -np.inf
        )
        backpointers = np.zeros(emissions.shape, np.int8)
        for step, n_active in enumerate(active_counts):
            pos = starts[:n_active] + step
            path_scores = best_scores[:n_active, :, None] + transitions
            backpointers[pos], best_scores[:n_active] = (
                path_scores.argmax(axis=1),
                path_scores.max(axis=1) + emissions[pos],
            )
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        tag = (best_scores + transitions[:, OUTSIDE]).argmax(axis=1)
        for step in reversed(range(len(active_counts))):
            pos = starts[: active_counts[step]] + step
            tags[pos] = tag[: len(pos)]
            tag[: len(pos)] = backpointers[pos, tags[pos]]
        return tags


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    feature_count: int,
    epochs: int = 8,
    decay: float = 0.02,
) -> Crf:
    """Fit a CRF by maximum likelihood using AdaGrad, given one row of feature IDs per template.

    Tokens are split into short, equal-length chains so that each step can process a mini-batch.
    """
    model = Crf(
        np.zeros((feature_count, _NUM_TAGS - 1), np.float32),
        np.zeros((_NUM_TAGS, _NUM_TAGS)),
    )
    accumulators = [np.ones_like(model.weights), np.ones_like(model.transitions)]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        starts = rng.permutation(
            np.arange(rng.integers(_CHAIN_TOKENS), len(tags), _CHAIN_TOKENS)
        )
        for batch_starts in np.array_split(starts, len(starts) // _CHAINS_PER_STEP + 1):
            chains = (np.arange(_CHAIN_TOKENS)[:, None] + batch_starts) % len(tags)
            batch_features, targets = (
                features[:, chains],
                np.eye(_NUM_TAGS)[tags[chains]],
            )
            marginals, expected_transitions = _forward_backward(
                model.emissions(batch_features), model.transitions
            )
            errors = np.tile(
                (marginals - targets).reshape(-1, _NUM_TAGS), (len(features), 1)
            )
            feature_grads = [
                np.bincount(batch_features.ravel(), errors[:, tag], feature_count)
                for tag in (BEGIN, INSIDE)
            ]
            transition_grad = expected_transitions - np.einsum(
                "tca,tcb->ab", targets[:-1], targets[1:]
            )
            gradients = [np.column_stack(feature_grads), transition_grad]
            for params, gradient, accumulator in zip(
                (model.weights, model.transitions), gradients, accumulators
            ):
                gradient += decay * params
                accumulator += gradient**2
                params -= _LEARNING_RATE * gradient / np.sqrt(accumulator)
    return model


def _forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return tag marginals and expected transition counts for emissions of shape (token, chain, tag)."""

    def normalise(values: np.ndarray) -> np.ndarray:
        return values / values.sum(axis=-1, keepdims=True)

    exp_emit = np.exp(emissions - emissions.max(axis=-1, keepdims=True), dtype=float)
    exp_trans = np.exp(transitions)
    forward = normalise(exp_emit)
    backward = np.ones_like(exp_emit)
    for pos in range(1, len(exp_emit)):
        forward[pos] = normalise(forward[pos - 1] @ exp_trans * exp_emit[pos])
        backward[-pos - 1] = normalise((backward[-pos] * exp_emit[-pos]) @ exp_trans.T)
    pairwise = (
        forward[:-1, :, :, None] * exp_trans * (exp_emit * backward)[1:, :, None, :]
    )
    return normalise(forward * backward), (
        pairwise / pairwise.sum(axis=(2, 3), keepdims=True)
    ).sum(axis=(0, 1))
