"""A small neural network that predicts a masked symbol from its left and right context."""

from dataclasses import dataclass
from math import prod
from typing import NamedTuple

import numpy as np


class _Layers(NamedTuple):
    """Per-layer views into a flat parameter vector."""

    embeddings: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray


@dataclass(frozen=True)
class WindowNetwork:
    """Embeddings of ``reach`` symbols on each side, one tanh layer, and a two-level hierarchical softmax.

    The first level predicts one of ``classes`` symbol classes and the second a member of that class, so an exact
    probability costs two small softmaxes instead of one over the full vocabulary.
    """

    reach: int = 2
    embedding_size: int = 16
    hidden_size: int = 32
    classes: int = 64
    class_size: int = 64

    @property
    def symbols(self) -> int:
        """The output vocabulary size. This value is also the padding ID for positions outside a text."""
        return self.classes * self.class_size

    def initial_parameters(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Return random parameters, with biases set so that initial predictions approximate ``frequencies``."""
        parameters = (
            np.random.default_rng(seed)
            .normal(0, 0.1, sum(map(prod, self._shapes())))
            .astype(np.float32)
        )
        layers = self._layers(parameters)
        freq_by_class = frequencies.reshape(self.classes, self.class_size, 1)
        layers.hidden_bias[:] = 0
        layers.class_bias[:] = np.log(freq_by_class.sum(axis=1) / freq_by_class.sum())
        layers.member_bias[:] = np.log(
            freq_by_class / freq_by_class.sum(axis=1, keepdims=True)
        )
        return parameters

    def contexts(self, symbols: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Return each symbol's context window, padded at text boundaries and excluding the symbol itself."""
        positions = np.arange(len(symbols)) + (owners + 1) * self.reach
        padded = np.full(
            positions.max(initial=0) + self.reach + 1, self.symbols, dtype=np.int32
        )
        padded[positions] = symbols
        return np.stack(
            [
                padded[positions + offset]
                for offset in range(-self.reach, self.reach + 1)
                if offset
            ],
            axis=1,
        )

    def log_probabilities(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log-probability of each target given its context."""
        order = np.argsort(targets // self.class_size, kind="stable")
        *_, class_probs, member_probs = self._forward(
            self._layers(parameters), contexts[order], targets[order]
        )
        class_ids, member_ids = np.divmod(targets[order], self.class_size)
        columns = np.arange(len(targets))
        log_probs = np.empty(len(targets))
        target_probs = (
            class_probs[class_ids, columns].astype(np.float64)
            * member_probs[member_ids, columns]
        )
        log_probs[order] = np.log(np.maximum(target_probs, np.finfo(np.float32).tiny))
        return log_probs

    def gradient(
        self, parameters: np.ndarray, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the summed negative log-likelihood."""
        order = np.argsort(targets, kind="stable")
        contexts, targets, columns = (
            contexts[order],
            targets[order],
            np.arange(len(targets)),
        )
        layers = self._layers(parameters)
        gradient = np.zeros_like(parameters)
        layer_grads = self._layers(gradient)
        inputs, hidden, class_errors, member_errors = self._forward(
            layers, contexts, targets
        )
        class_errors[targets // self.class_size, columns] -= 1
        member_errors[targets % self.class_size, columns] -= 1

        layer_grads.classes[:] = class_errors @ hidden
        layer_grads.class_bias[:, 0] = class_errors.sum(axis=1)
        hidden_errors = class_errors.T @ layers.classes
        for class_id, rows in self._class_runs(targets):
            errors = member_errors[:, rows]
            layer_grads.members[class_id] = errors @ hidden[rows]
            layer_grads.member_bias[class_id, :, 0] = errors.sum(axis=1)
            hidden_errors[rows] += errors.T @ layers.members[class_id]

        hidden_errors *= 1 - hidden * hidden
        layer_grads.hidden[:] = inputs.T @ hidden_errors
        layer_grads.hidden_bias[:] = hidden_errors.sum(axis=0)
        flat_idx = contexts.reshape(-1, 1) * self.embedding_size + np.arange(
            self.embedding_size
        )
        np.add.at(
            layer_grads.embeddings.ravel(),
            flat_idx.ravel(),
            (hidden_errors @ layers.hidden.T).ravel(),
        )
        return gradient

    def _forward(
        self, layers: _Layers, contexts: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the embedded inputs, hidden activations and both softmax outputs (one column per target).

        ``targets`` must be sorted by class.
        """
        inputs = layers.embeddings.take(contexts, axis=0).reshape(
            len(contexts), len(layers.hidden)
        )
        hidden = np.tanh(inputs @ layers.hidden + layers.hidden_bias)
        member_logits = np.empty((self.class_size, len(targets)), dtype=hidden.dtype)
        for class_id, rows in self._class_runs(targets):
            member_logits[:, rows] = (
                layers.members[class_id] @ hidden[rows].T + layers.member_bias[class_id]
            )
        return (
            inputs,
            hidden,
            _softmax(layers.classes @ hidden.T + layers.class_bias),
            _softmax(member_logits),
        )

    def _class_runs(self, targets: np.ndarray) -> list[tuple[int, slice]]:
        bounds = np.searchsorted(
            targets // self.class_size, np.arange(self.classes + 1)
        ).tolist()
        return [
            (class_id, slice(*run))
            for class_id, run in enumerate(zip(bounds, bounds[1:]))
            if run[0] < run[1]
        ]

    def _shapes(self) -> _Layers:
        return _Layers(
            embeddings=(self.symbols + 1, self.embedding_size),
            hidden=(2 * self.reach * self.embedding_size, self.hidden_size),
            hidden_bias=(self.hidden_size,),
            classes=(self.classes, self.hidden_size),
            class_bias=(self.classes, 1),
            members=(self.classes, self.class_size, self.hidden_size),
            member_bias=(self.classes, self.class_size, 1),
        )

    def _layers(self, parameters: np.ndarray) -> _Layers:
        shapes = self._shapes()
        parts = np.split(parameters, np.cumsum([prod(shape) for shape in shapes[:-1]]))
        return _Layers(*(part.reshape(shape) for part, shape in zip(parts, shapes)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each column, in place."""
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits
