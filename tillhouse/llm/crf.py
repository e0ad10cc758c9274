"""A linear-chain conditional random field (CRF) for labelling words in batches of sequences."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.batches import to_bytes_and_offsets

# Features are hashed to this many bits, so model size is independent of the training data.
FEATURE_BITS = 17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4

TRAINING_STEPS = 150
CHAINS_PER_STEP = 64
LEARNING_RATE = 0.15
WEIGHT_DECAY = 0.02

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIN_LOG_POTENTIAL = -30


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)


def forward_backward(
    potentials: np.ndarray,
    tokens: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token label marginals and the expected transition count for each label pair.

    `tokens` holds row indices into `potentials` for concatenated sequences of the given `lengths`.
    They are packed by position, longest sequence first, so one matrix product advances them all.
    """
    ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    positions = np.arange(len(tokens)) - (lengths.cumsum() - lengths).repeat(lengths)
    step_offsets = np.append(0, np.bincount(positions).cumsum())
    packed_indices = step_offsets[positions] + ranks.repeat(lengths)
    packed_tokens = np.empty_like(tokens)
    packed_tokens[packed_indices] = tokens
    emissions = potentials.take(packed_tokens, axis=0)
    steps = list(pairwise(step_offsets.tolist()))
    ones = np.ones_like(transitions)

    marginals, prev_forward = emissions.copy(), None
    for start, stop in steps:
        forward = marginals[start:stop]
        if start:
            forward *= prev_forward[: stop - start] @ transitions
        forward /= forward @ ones
        prev_forward = forward

    # Backward pass: smooth each position's forward probabilities with the next one's marginals.
    pair_sums = np.zeros_like(transitions)
    for (next_start, next_stop), (start, _) in pairwise(reversed(steps)):
        forward = marginals[start : start + next_stop - next_start]
        backward = marginals[next_start:next_stop] / (forward @ transitions)
        pair_sums += forward.T @ backward
        forward *= backward @ transitions.T
    return marginals.take(packed_indices, axis=0), pair_sums * transitions


class WordCrf(NamedTuple):
    """A CRF with per-label word feature weights and label-to-label transition weights.

    `lexicon` holds frequent words, and `listings` flags which labels' word lists contain each one.
    """

    lexicon: pa.Array
    listings: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def _features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word indices, feature indices into `weights`) for each feature family."""
        padded_words = pc.binary_join_element_wise("<", words, ">", "")
        lengths = pc.utf8_length(padded_words).to_numpy()
        utf32_bytes = (
            to_bytes_and_offsets(padded_words)[0].tobytes().decode().encode("utf-32-le")
        )
        code_points = np.frombuffer(utf32_bytes, np.uint32)
        word_indices = np.arange(len(words)).repeat(lengths)
        end_offsets = lengths.cumsum()
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        for n in range(1, MAX_AFFIX_LENGTH + 2):
            hashes = (hashes[:-1] ^ code_points[n - 1 :]) * _HASH_MULTIPLIER
            if n <= MAX_NGRAM_LENGTH:
                within_word = word_indices[: len(hashes)] == word_indices[n - 1 :]
                yield word_indices[n - 1 :][within_word], _slots(hashes[within_word])
            else:
                # The n-grams include boundary markers, so they already cover shorter affixes.
                long_words = np.flatnonzero(lengths >= n)
                yield long_words, _slots(
                    hashes[end_offsets[long_words] - lengths[long_words]]
                )
                yield long_words, _slots(hashes[end_offsets[long_words] - n])
        lexicon_indices = pc.index_in(words, self.lexicon).fill_null(-1).to_numpy()
        known_words = np.flatnonzero(lexicon_indices >= 0)
        row_indices, label_indices = self.listings[
            lexicon_indices[known_words]
        ].nonzero()
        yield known_words[row_indices], 2**FEATURE_BITS + label_indices

    def _potentials(self, words: pa.Array) -> np.ndarray:
        scores = np.zeros((len(self.transitions), len(words)))
        for word_indices, feature_indices in self._features(words):
            for label_scores, label_weights in zip(scores, self.weights):
                label_scores += np.bincount(
                    word_indices, label_weights.take(feature_indices), len(words)
                )
        scores = np.maximum(scores - scores.max(axis=0), _MIN_LOG_POTENTIAL)
        return np.exp(scores.T, dtype=np.float32, order="C")

    def marginals(
        self, words: pa.Array, tokens: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run `forward_backward` on sequences of `tokens`, which are indices into `words`."""
        return forward_backward(
            self._potentials(words), tokens, lengths, np.exp(self.transitions)
        )

    @classmethod
    def fit(
        cls,
        words: pa.Array,
        sequences: np.ndarray,
        labels: np.ndarray,
        lexicon: pa.Array,
        listings: np.ndarray,
    ) -> WordCrf:
        """Train with AdaGrad to maximize the likelihood of `labels` for equal-length `sequences`."""
        num_labels = listings.shape[1]
        rng = np.random.default_rng(0)
        weights = np.zeros((num_labels, 2**FEATURE_BITS + num_labels), np.float32)
        model = cls(
            lexicon, listings, weights, np.zeros((num_labels, num_labels), np.float32)
        )
        weight_sq_grads = np.ones_like(weights)
        transition_sq_grads = np.ones_like(model.transitions)
        for _ in range(TRAINING_STEPS):
            batch = rng.integers(len(sequences), size=CHAINS_PER_STEP)
            unique_word_ids, tokens = np.unique(
                sequences[batch].ravel(), return_inverse=True
            )
            batch_words = words.take(unique_word_ids)
            targets = labels[batch]
            emission_grads, transition_grads = model.marginals(
                batch_words, tokens, np.full(len(batch), sequences.shape[1])
            )

            emission_grads[np.arange(targets.size), targets.ravel()] -= 1
            word_indices, feature_indices = map(
                np.concatenate, zip(*model._features(batch_words))
            )
            active_features, feature_indices = np.unique(
                feature_indices, return_inverse=True
            )
            weight_grads = [
                np.bincount(feature_indices, np.bincount(tokens, grad)[word_indices])
                for grad in emission_grads.T
            ]
            weight_grads += WEIGHT_DECAY * weights[:, active_features]
            weight_sq_grads[:, active_features] += weight_grads**2
            weights[:, active_features] -= (
                LEARNING_RATE
                * weight_grads
                / np.sqrt(weight_sq_grads[:, active_features])
            )

            np.subtract.at(transition_grads, (targets[:, :-1], targets[:, 1:]), 1)
            transition_sq_grads += transition_grads**2
            model.transitions[:] -= transition_grads / np.sqrt(transition_sq_grads)
        return model
