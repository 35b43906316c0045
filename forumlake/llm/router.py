"""A small neural classifier that predicts which partitions hold a vector's nearest neighbours."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_HIDDEN_UNITS = 64
_TRAINING_STEPS = 500
_BATCH_ROWS = 512
_LEARNING_RATE = 0.02
# Adam's decay rates for the first and second moment estimates.
_ADAM_BETAS = 0.9, 0.999
_PARAMETER_NAMES = ("centre", "hidden", "output")


@dataclass(frozen=True)
class Router:
    """A softmax classifier over the standardised input concatenated with one hidden ReLU layer."""

    centre: np.ndarray
    spread: float
    hidden: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        vectors: np.ndarray,
        labels: np.ndarray,
        n_classes: int,
        rng: np.random.Generator,
    ) -> Router:
        """Minimise cross-entropy with Adam, weighting each of a vector's labels equally."""
        centre = vectors.mean(axis=0)
        n_inputs = vectors.shape[1] + 1
        router = cls(
            centre,
            float((vectors - centre).std()) or 1.0,
            rng.standard_normal((n_inputs, _HIDDEN_UNITS), np.float32) / n_inputs**0.5,
            np.zeros((n_inputs + _HIDDEN_UNITS, n_classes), np.float32),
        )
        layers = router.hidden, router.output
        moments = [np.zeros((2, *layer.shape), np.float32) for layer in layers]
        for step in range(1, _TRAINING_STEPS + 1):
            batch_indices = rng.integers(
                len(vectors), size=min(_BATCH_ROWS, len(vectors))
            )
            gradients = router._gradients(vectors[batch_indices], labels[batch_indices])
            step_size = _LEARNING_RATE * (1 - step / (_TRAINING_STEPS + 1))
            step_size *= (1 - _ADAM_BETAS[1] ** step) ** 0.5 / (
                1 - _ADAM_BETAS[0] ** step
            )
            for layer, gradient, (first_moment, second_moment) in zip(
                layers, gradients, moments, strict=True
            ):
                first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
                second_moment += (1 - _ADAM_BETAS[1]) * (gradient**2 - second_moment)
                layer -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return router

    @classmethod
    def from_plain(cls, state: dict) -> Router:
        """Deserialize a router from the output of `to_plain`."""
        arrays = {name: np.array(*state[name]) for name in _PARAMETER_NAMES}
        return cls(spread=state["spread"], **arrays)

    def to_plain(self) -> dict:
        """Serialize the weights and their dtypes losslessly to a JSON-compatible dict."""
        arrays = {name: getattr(self, name) for name in _PARAMETER_NAMES}
        state = {
            name: [array.tolist(), array.dtype.name] for name, array in arrays.items()
        }
        return state | {"spread": self.spread}

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of partition logits per vector. Higher means more likely."""
        return self._features(vectors) @ self.output

    def _features(self, vectors: np.ndarray) -> np.ndarray:
        inputs = np.pad(
            (vectors - self.centre) / self.spread, [(0, 0), (0, 1)], constant_values=1
        )
        return np.hstack([inputs, np.maximum(inputs @ self.hidden, 0)])

    def _gradients(
        self, vectors: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        features = self._features(vectors)
        logits = features @ self.output
        grad_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits /= grad_logits.sum(axis=1, keepdims=True)
        for label_column in labels.T:
            grad_logits[np.arange(len(labels)), label_column] -= 1 / labels.shape[1]
        grad_logits /= len(vectors)
        inputs = features[:, :-_HIDDEN_UNITS]
        relu_mask = features[:, -_HIDDEN_UNITS:] > 0
        return (
            inputs.T @ (grad_logits @ self.output[-_HIDDEN_UNITS:].T * relu_mask),
            features.T @ grad_logits,
        )
