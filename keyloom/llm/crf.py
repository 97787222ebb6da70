"""A linear-chain conditional random field that tags each token as outside (0) or inside (1) a span."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from keyloom.llm.ragged import Ragged

# Clip scores to this magnitude so that exponentiating them cannot underflow or overflow.
_MAX_SCORE = 40.0
_CONVERGENCE_TOLERANCE = 1e-9
_LEARNING_RATE = 0.7
_L2_PENALTY = 0.02


@dataclass(frozen=True)
class Posterior:
    """Per-token odds of tag 1: ``forward`` (this and earlier tokens), ``own`` (emission), ``backward`` (later ones)."""

    forward: np.ndarray
    own: np.ndarray
    backward: np.ndarray

    @property
    def marginals(self) -> np.ndarray:
        odds = self.forward * self.backward
        return odds / (1 + odds)


@dataclass(frozen=True)
class ChainCrf:
    """Scores a tag sequence by summing the feature ``weights`` of tokens tagged 1 and ``transitions[prev_tag, tag]``.

    Features are passed as a ``Ragged`` with one row per sequence and, for each token, a fixed number of indices into
    ``weights``. Index 0 means no feature.
    """

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        batches: Sequence[tuple[Ragged, np.ndarray]],
        init_weights: np.ndarray,
        epochs: int,
    ) -> ChainCrf:
        """Maximize the likelihood of (features, tags) batches with AdaGrad, L2-regularized toward ``init_weights``."""
        model = cls(init_weights.copy(), np.zeros((2, 2)))
        weight_sq_grads = np.ones(len(init_weights))
        transition_sq_grads = np.ones((2, 2))
        for features, tags in [*batches] * epochs:
            weight_grad, transition_grad = model.gradients(features, tags)
            active = np.flatnonzero(weight_grad[1:]) + 1
            gradient = weight_grad[active] + _L2_PENALTY * (
                model.weights[active] - init_weights[active]
            ) / len(batches)
            weight_sq_grads[active] += gradient**2
            transition_sq_grads += transition_grad**2
            model.weights[active] -= (
                _LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[active])
            )
            model.transitions[:] -= (
                _LEARNING_RATE * transition_grad / np.sqrt(transition_sq_grads) / 4
            )
        return model

    def posterior(self, features: Ragged) -> Posterior:
        """Run the forward-backward algorithm on all sequences at once."""
        emissions = np.exp(
            np.clip(
                sum(self.weights[column] for column in features.values.T),
                -_MAX_SCORE,
                _MAX_SCORE,
            )
        )
        potentials = np.exp(self.transitions)
        is_start = features.places == 0
        backward = _forward_messages(
            emissions[::-1], np.roll(is_start, -1)[::-1], potentials.T
        )[::-1]
        return Posterior(
            emissions * _forward_messages(emissions, is_start, potentials),
            emissions,
            backward,
        )

    def gradients(
        self, features: Ragged, tags: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for weights and transitions: expected minus observed counts."""
        posterior = self.posterior(features)
        errors = np.repeat(posterior.marginals - tags, features.values.shape[1])
        weight_grad = np.bincount(features.values.ravel(), errors, len(self.weights))
        non_start = np.flatnonzero(features.places)
        left = posterior.forward[non_start - 1]
        right = (posterior.own * posterior.backward)[non_start]
        pairs = np.stack([np.ones(len(non_start)), right, left, left * right]) * np.exp(
            self.transitions
        ).reshape(4, 1)
        observed = np.bincount(2 * tags[non_start - 1] + tags[non_start], minlength=4)
        return weight_grad, (
            (pairs / pairs.sum(axis=0)).sum(axis=1) - observed
        ).reshape(2, 2)


def _forward_messages(
    emissions: np.ndarray, is_start: np.ndarray, potentials: np.ndarray
) -> np.ndarray:
    """Compute each token's forward message: the odds contributed by the earlier tokens in its sequence.

    The recurrence is vectorized over all tokens, then reapplied wherever the previous message changed. It converges
    to the same values as a sequential pass, and does so quickly because influence decays along the chain.
    """

    def propagate(odds: np.ndarray) -> np.ndarray:
        return (potentials[0, 1] + potentials[1, 1] * odds) / (
            potentials[0, 0] + potentials[1, 0] * odds
        )

    messages = np.ones(len(emissions))
    is_boundary = np.append(is_start, True)
    pending = np.flatnonzero(~is_start)
    while len(pending):
        updated = propagate(emissions[pending - 1] * messages[pending - 1])
        changed = np.abs(updated - messages[pending]) > _CONVERGENCE_TOLERANCE * updated
        messages[pending] = updated
        pending = pending[changed] + 1
        pending = pending[~is_boundary[pending]]
    return messages
