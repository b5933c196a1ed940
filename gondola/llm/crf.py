"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

The score of a label sequence is the sum of its tagged words' feature weights, plus `coupling` for
each adjacent pair of tagged words. Its probability is proportional to exp(score).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from gondola.llm.words import GOLDEN_GAMMA, TokenizedTexts, mix64

FEATURE_BITS = 21
PREFIX_LENGTHS = (3, 4, 5, 6, 7)
SUFFIX_LENGTHS = (3, 4)
MAX_LOG_ODDS = 30.0
MIN_SUPPORT = 3


def hash_word_features(words: TokenizedTexts) -> np.ndarray:
    """Return whole-word, prefix and suffix hashes, with one column per vocabulary entry.

    A standalone stem hashes differently from the same stem within a longer word.
    """
    starts = words.bounds[:-1]
    lengths = np.diff(words.bounds)
    rows = [words.vocabulary_hashes()]
    ends = starts + lengths - 1
    for affix_lengths, origin, step in (
        (PREFIX_LENGTHS, starts, 1),
        (SUFFIX_LENGTHS, ends, -1),
    ):
        hashes = np.full(len(starts), step + 2, np.uint64)
        for offset in range(affix_lengths[-1]):
            letters = words.letters.take(origin + step * offset, mode="clip") * (
                offset < lengths
            )
            hashes = hashes * GOLDEN_GAMMA + letters
            if offset + 1 in affix_lengths:
                rows.append(mix64(hashes * GOLDEN_GAMMA + (offset + 1 < lengths)))
    return np.stack(rows)


@dataclass(frozen=True)
class FeatureSequences:
    """Texts encoded as sequences of vocabulary IDs, with feature indices for each vocabulary entry.

    The last two rows of `features` are context features, applied to the next and previous word.
    """

    offsets: np.ndarray
    codes: np.ndarray
    features: np.ndarray

    @classmethod
    def of(
        cls, offsets: np.ndarray, codes: np.ndarray, hashes: np.ndarray
    ) -> FeatureSequences:
        context_hashes = mix64(hashes[:1] + np.array([[1], [2]], np.uint64))
        features = np.concatenate([hashes, context_hashes]) >> np.uint64(
            64 - FEATURE_BITS
        )
        return cls(offsets, codes, features.astype(np.int32))

    def continues(self) -> np.ndarray:
        """Return a mask of words that follow a word in the same text, plus an end sentinel."""
        has_previous = np.ones(len(self.codes) + 1, bool)
        has_previous[self.offsets] = False
        return has_previous

    def word_scores(self, weights: np.ndarray) -> np.ndarray:
        *word_weights, next_weights, prev_weights = weights.take(self.features)
        scores = sum(word_weights).take(self.codes)
        same_text = self.continues()[1:-1]
        scores[1:] += next_weights.take(self.codes[:-1]) * same_text
        scores[:-1] += prev_weights.take(self.codes[1:]) * same_text
        return scores

    def feature_sums(self, values: np.ndarray, num_features: int) -> np.ndarray:
        """Sum `values` per feature over the words that have that feature."""
        same_text = self.continues()[1:-1]
        vocab_size = self.features.shape[1]
        word_sums = np.bincount(self.codes, values, vocab_size)
        next_sums = np.bincount(self.codes[:-1], values[1:] * same_text, vocab_size)
        prev_sums = np.bincount(self.codes[1:], values[:-1] * same_text, vocab_size)
        sums_by_row = [word_sums] * (len(self.features) - 2) + [next_sums, prev_sums]
        return np.bincount(
            self.features.ravel(), np.concatenate(sums_by_row), num_features
        )


@dataclass(frozen=True)
class Crf:
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, seqs: FeatureSequences) -> np.ndarray:
        """Return each word's marginal probability of being tagged, given its full text."""
        odds, forward, backward = self._messages(seqs)
        posterior_odds = odds * forward * backward
        return posterior_odds / (1 + posterior_odds)

    def _messages(
        self, seqs: FeatureSequences
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's unary odds of being tagged and its forward and backward messages."""
        scores = seqs.word_scores(self.weights).astype(np.float64) + self.bias
        odds = np.exp(np.clip(scores, -MAX_LOG_ODDS, MAX_LOG_ODDS))
        transitions = np.where(
            seqs.continues(), math.exp(min(self.coupling, MAX_LOG_ODDS)), 1.0
        )
        return (
            odds,
            _forward_messages(odds, transitions[1:]),
            _forward_messages(odds[::-1], transitions[-2::-1])[::-1],
        )


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute forward messages with a blocked scan.

    The recurrence is m[t + 1] = (1 + transitions[t] odds[t] m[t]) / (1 + odds[t] m[t]), m[0] = 1.
    Each step is a 2x2 matrix acting on a ratio. The sequence is split into about sqrt(n) blocks,
    and matrix products are vectorised across blocks to get each block's initial message.
    """
    length = len(odds)
    size = math.isqrt(len(odds)) + 1
    odds, coupled_odds = (
        np.pad(values, (0, size * size - length), constant_values=1)
        .reshape(size, size)
        .T.copy()
        for values in (odds, odds * transitions)
    )
    numerator, denominator = np.eye(2)[:, :, None].repeat(size, axis=2)
    for unary, coupled in zip(odds, coupled_odds):
        numerator, denominator = (
            coupled * numerator + denominator,
            unary * numerator + denominator,
        )
        norm = denominator[0] + denominator[1]
        numerator = numerator / norm
        denominator = denominator / norm
    initial_messages = [1.0]
    for a, b, c, d in zip(*numerator.tolist(), *denominator.tolist()):
        initial_messages.append(
            (a * initial_messages[-1] + b) / (c * initial_messages[-1] + d)
        )
    messages = np.empty_like(odds)
    current = np.array(initial_messages[:-1])
    for row, unary, coupled in zip(messages, odds, coupled_odds):
        row[:] = current
        current = (1 + coupled * current) / (1 + unary * current)
    return messages.T.ravel()[:length]


def fit_crf(
    seqs: FeatureSequences, labels: np.ndarray, penalty: float = 0.5, rounds: int = 30
) -> Crf:
    """Fit a CRF by maximising the log-likelihood minus the L2 term `penalty` * ||weights||^2 / 2.

    Only features that occur on at least `MIN_SUPPORT` tagged words get a weight, to avoid
    overfitting to individual examples.
    """
    active_features = np.flatnonzero(
        seqs.feature_sums(labels, 1 << FEATURE_BITS) >= MIN_SUPPORT
    )
    feature_index = np.full(1 << FEATURE_BITS, len(active_features))
    feature_index[active_features] = np.arange(len(active_features))
    seqs = FeatureSequences(
        seqs.offsets, seqs.codes.astype(np.intp), feature_index[seqs.features]
    )
    same_text = seqs.continues()[1:-1]
    observed_pairs = np.count_nonzero(labels[:-1] & labels[1:] & same_text)
    initial_params = np.zeros(len(active_features) + 2)
    initial_params[-2] = math.log((labels.sum() + 1) / (len(labels) + 1000))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = Crf(np.append(params[:-2], 0), *params[-2:])
        odds, forward, backward = model._messages(seqs)
        alpha = odds * forward
        marginals = 1 - 1 / (1 + alpha * backward)
        coupled_odds = alpha[:-1] * math.exp(min(model.coupling, MAX_LOG_ODDS))
        expected_pairs = (marginals[1:] * coupled_odds / (1 + coupled_odds)) @ same_text
        log_likelihood = (
            np.log(odds[labels]).sum()
            + model.coupling * observed_pairs
            - np.log1p(alpha).sum()
        )
        residuals = marginals - labels
        delta = params - initial_params
        feature_grads = seqs.feature_sums(residuals, len(active_features) + 1)[:-1]
        grads = [feature_grads, [residuals.sum(), expected_pairs - observed_pairs]]
        return (
            penalty * delta @ delta / 2 - log_likelihood,
            np.concatenate(grads) + penalty * delta,
        )

    fitted_params = minimise_lbfgs(loss_and_gradient, initial_params, rounds)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    weights[active_features] = fitted_params[:-2]
    return Crf(weights, float(fitted_params[-2]), float(fitted_params[-1]))


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    rounds: int,
    history_size: int = 6,
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search.

    `objective` must return both its value and its gradient.
    """
    loss, gradient = objective(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(rounds):
        if np.abs(gradient).max() < 1e-4:
            break
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (gradient @ step):
            step /= 2
        grad_diff = trial[1] - gradient
        if step @ grad_diff <= 0:
            break
        history = [*history, (step, grad_diff)][-history_size:]
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(
    vector: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return vector / np.linalg.norm(vector)
    alphas = []
    for step, grad_diff in reversed(history):
        alphas.append(step @ vector / (step @ grad_diff))
        vector = vector - alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    vector = vector * (step @ grad_diff / (grad_diff @ grad_diff))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        vector = vector + (alpha - grad_diff @ vector / (step @ grad_diff)) * step
    return vector
