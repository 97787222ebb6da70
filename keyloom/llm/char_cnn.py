"""A small character-level CNN in NumPy that scores a string in context.

Each character is embedded together with its segment: left context, string or right context. One convolution with
ReLU runs over all of them. Its max- and mean-pooled outputs per segment, plus the string length, feed a hidden layer.
Pooling needs no padding. To bound memory, a very long string is split into chunks and gets the highest chunk score.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from keyloom.llm.ragged import Ragged
from keyloom.llm.training import sigmoid

# (left context, string to score, right context)
Excerpt = tuple[str, str, str]

# ASCII only: all other characters map to the last code, and 0 terminates a segment.
_ALPHABET_SIZE = 128
_N_ZONES = 3
_EMBEDDING = 12
_WIDTH = 5
_FILTERS = 32
_HIDDEN = 32
_BATCH_SIZE = 64
_CHUNK_CHARS = 1024
_LEARNING_RATE = 0.01


@dataclass(frozen=True)
class CharCnn:
    """A character-level CNN with its weights keyed by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> CharCnn:
        def init_normal(n_rows: int, n_cols: int, fan_in: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (n_rows, n_cols)).astype(np.float32)

        n_inputs = _WIDTH * _EMBEDDING
        n_pooled = 2 * _N_ZONES * _FILTERS + 1
        weights = {
            "chars": init_normal(_ALPHABET_SIZE, _EMBEDDING, 8),
            "zones": init_normal(_N_ZONES, _EMBEDDING, 8),
            "filters": init_normal(n_inputs, _FILTERS, n_inputs),
            "filter_bias": np.zeros(_FILTERS, np.float32),
            "hidden": init_normal(n_pooled, _HIDDEN, n_pooled),
            "hidden_bias": np.zeros(_HIDDEN, np.float32),
            "output": init_normal(_HIDDEN, 1, _HIDDEN),
            "output_bias": np.zeros(1, np.float32),
        }
        return cls(weights)

    @classmethod
    def fit(
        cls, excerpts: Sequence[Excerpt], labels: np.ndarray, steps: int
    ) -> CharCnn:
        """Train with Adam on ``steps`` random mini-batches to minimize log loss."""
        rng = np.random.default_rng(0)
        model, (excerpts, excerpt_ids) = cls.untrained(rng), _chunk_excerpts(excerpts)
        first_moments, second_moments = (
            dict.fromkeys(model.weights, 0.0) for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(len(excerpts), size=_BATCH_SIZE)
            lr = (
                _LEARNING_RATE
                * min(1.0, 2 - 2 * step / (steps + 1))
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in model.gradients(
                [excerpts[i] for i in batch], labels[excerpt_ids[batch]]
            ).items():
                first_moments[name] = 0.9 * first_moments[name] + 0.1 * gradient
                second_moments[name] = 0.99 * second_moments[name] + 0.01 * gradient**2
                model.weights[name] -= (
                    lr * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
                )
        return model

    def logits(self, excerpts: Sequence[Excerpt]) -> np.ndarray:
        max_logits = np.full(len(excerpts), -np.inf)
        for chunks, excerpt_ids in zip(
            *[batched(part, _BATCH_SIZE) for part in _chunk_excerpts(excerpts)]
        ):
            np.maximum.at(
                max_logits, list(excerpt_ids), self._forward(chunks)["logits"]
            )
        return max_logits

    def gradients(
        self, excerpts: Sequence[Excerpt], labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the gradients of the mean log loss, keyed by weight name."""
        w, cache = self.weights, self._forward(excerpts)
        segments = cache["zones"]
        conv_out = cache["active"]
        seg_ids, dtype = segments.owners, conv_out.dtype
        d_logits = ((sigmoid(cache["logits"]) - labels) / len(labels)).astype(dtype)[
            :, None
        ]
        d_hidden = d_logits @ w["output"].T * (cache["hidden"] > 0)
        d_max, d_mean = np.split(
            (d_hidden @ w["hidden"][:-1].T).reshape(len(segments), -1), 2, axis=1
        )
        is_max = conv_out == cache["peaks"][seg_ids]
        d_max = d_max / segments.holding(is_max).reduce(dtype=dtype)
        d_conv = (
            d_max[seg_ids] * is_max
            + (d_mean / segments.lengths[:, None].astype(dtype))[seg_ids]
        ) * (conv_out > 0)
        d_windows = (d_conv @ w["filters"].T).reshape(-1, _WIDTH, _EMBEDDING)
        d_padded = np.zeros((cache["places"][-1] + _WIDTH, _EMBEDDING), dtype)
        for offset in range(_WIDTH):
            d_padded[cache["places"] + offset] += d_windows[:, offset]
        d_embedded = d_padded[cache["places"] + _WIDTH // 2]
        return {
            "chars": np.eye(_ALPHABET_SIZE, dtype=dtype)[segments.values].T
            @ d_embedded,
            "zones": np.eye(_N_ZONES, dtype=dtype)[seg_ids % _N_ZONES].T @ d_embedded,
            "filters": cache["windows"].T @ d_conv,
            "filter_bias": d_conv.sum(axis=0),
            "hidden": cache["pooled"].T @ d_hidden,
            "hidden_bias": d_hidden.sum(axis=0),
            "output": cache["hidden"].T @ d_logits,
            "output_bias": d_logits.sum(axis=0),
        }

    def _forward(self, excerpts: Sequence[Excerpt]) -> dict:
        w = self.weights
        parts = [part + "\0" for excerpt in excerpts for part in excerpt]
        codes = np.minimum(
            np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32),
            _ALPHABET_SIZE - 1,
        )
        segments = Ragged.of_lengths(codes, list(map(len, parts)))
        seg_ids, dtype = segments.owners, w["chars"].dtype
        # Concatenate the excerpts with enough zero padding between them that no window spans two.
        positions = np.arange(len(codes)) + seg_ids // _N_ZONES * (_WIDTH // 2)
        padded = np.zeros((positions[-1] + _WIDTH, _EMBEDDING), dtype)
        padded[positions + _WIDTH // 2] = (
            w["chars"][codes] + w["zones"][seg_ids % _N_ZONES]
        )
        window_view = np.lib.stride_tricks.sliding_window_view(
            padded.ravel(), _WIDTH * _EMBEDDING
        )
        windows = window_view[positions * _EMBEDDING]
        conv_out = np.maximum(windows @ w["filters"] + w["filter_bias"], 0)
        max_pooled = segments.holding(conv_out).reduce(np.maximum)
        lengths = segments.lengths[:, None].astype(dtype)
        segment_features = np.hstack(
            [max_pooled, segments.holding(conv_out).reduce() / lengths]
        )
        pooled = np.hstack(
            [
                segment_features.reshape(len(excerpts), -1),
                np.log(lengths[1::_N_ZONES] / 24),
            ]
        )
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        logits = (hidden @ w["output"] + w["output_bias"])[:, 0]
        return {
            "zones": segments,
            "places": positions,
            "windows": windows,
            "active": conv_out,
            "peaks": max_pooled,
            "pooled": pooled,
            "hidden": hidden,
            "logits": logits,
        }


def _chunk_excerpts(excerpts: Sequence[Excerpt]) -> tuple[list[Excerpt], np.ndarray]:
    """Split excerpts into chunks of bounded length. Return the chunks and the source excerpt index of each."""
    indexed_chunks = [
        (index, (left_context, value[start : start + _CHUNK_CHARS], right_context))
        for index, (left_context, value, right_context) in enumerate(excerpts)
        for start in range(0, max(len(value), 1), _CHUNK_CHARS)
    ]
    return [chunk for _, chunk in indexed_chunks], np.array(
        [index for index, _ in indexed_chunks], np.int64
    )
