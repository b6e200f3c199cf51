"""A small network that scores a bag of passages (Ilse et al., "Attention-based Deep Multiple Instance Learning").

Each passage's features are encoded as h. Its attention weight is a per-document softmax of
w . (tanh(V h) * sigmoid(U h)). The score is a logistic function of the attention-weighted mean of h.
"""

import math

import numpy as np

from citescope.llm.blocks import indices_within_runs, to_offsets

_HIDDEN, _ATTENTION = 32, 16
_BAGS_PER_STEP = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_WEIGHT_NAMES = ("encode", "value", "gate", "attend", "score")


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


class GatedAttention:
    """A gated attention classifier. Bags are consecutive rows of `features`, split by `bag_sizes`; none may be empty."""

    def __init__(self, n_features: int, prior: float, seed: int = 0):
        """Initialize the weights so that the unfitted network predicts `prior` for every bag."""
        self._random = np.random.default_rng(seed)
        self.center = np.zeros(n_features, np.float32)
        self.weights = {
            "encode": self._draw(n_features, _HIDDEN),
            "encode_bias": np.zeros(_HIDDEN, np.float32),
            "value": self._draw(_HIDDEN, _ATTENTION),
            "gate": self._draw(_HIDDEN, _ATTENTION),
            "attend": self._draw(_ATTENTION),
            "score": np.zeros(_HIDDEN, np.float32),
            "score_bias": np.array([math.log(prior / (1 - prior))], np.float32),
        }

    def predict(
        self, features: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's probability of label 1 and each row's attention weight within its bag."""
        *_, attention, _, scores = self._forward(features - self.center, bag_sizes)
        return scores, attention

    def fit(
        self,
        features: np.ndarray,
        bag_sizes: np.ndarray,
        labels: np.ndarray,
        steps: int,
    ) -> None:
        """Minimize the log loss of the bag labels with Adam, using random mini-batches of whole bags."""
        self.center = features.mean(axis=0, dtype=np.float32)
        bag_offsets = to_offsets(bag_sizes)
        moments = {
            name: np.zeros((2, *weight.shape), np.float32)
            for name, weight in self.weights.items()
        }
        for step in range(1, steps + 1):
            bag_indices = self._random.integers(len(bag_sizes), size=_BAGS_PER_STEP)
            row_indices = np.repeat(
                bag_offsets[bag_indices], bag_sizes[bag_indices]
            ) + indices_within_runs(bag_sizes[bag_indices])
            step_size = (
                _LEARNING_RATE
                * (1 - (step - 1) / steps)
                * math.sqrt(1 - 0.999**step)
                / (1 - 0.9**step)
            )
            for name, grad in self.gradients(
                features[row_indices], bag_sizes[bag_indices], labels[bag_indices]
            ).items():
                grad = grad + _WEIGHT_DECAY * self.weights[name] * (
                    name in _WEIGHT_NAMES
                )
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                self.weights[name] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
                )

    def gradients(
        self, features: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss with respect to each weight."""
        weights = self.weights
        inputs = features - self.center
        hidden, value, gate, attention, pooled, scores = self._forward(
            inputs, bag_sizes
        )
        grad_logits = ((scores - labels) / len(bag_sizes)).astype(hidden.dtype)
        weighted_grad = np.repeat(grad_logits, bag_sizes) * attention
        grad_attention_logits = weighted_grad * (
            hidden @ weights["score"] - np.repeat(pooled @ weights["score"], bag_sizes)
        )
        grad_product = np.outer(grad_attention_logits, weights["attend"])
        grad_value = grad_product * gate * (1 - value**2)
        grad_gate = grad_product * value * gate * (1 - gate)
        grad_hidden = (
            np.outer(weighted_grad, weights["score"])
            + grad_value @ weights["value"].T
            + grad_gate @ weights["gate"].T
        )
        grad_preactivation = grad_hidden * (1 - hidden**2)
        return {
            "encode": inputs.T @ grad_preactivation,
            "encode_bias": grad_preactivation.sum(axis=0),
            "value": hidden.T @ grad_value,
            "gate": hidden.T @ grad_gate,
            "attend": (value * gate).T @ grad_attention_logits,
            "score": pooled.T @ grad_logits,
            "score_bias": grad_logits.sum(keepdims=True),
        }

    def _draw(self, *shape: int) -> np.ndarray:
        return self._random.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    def _forward(
        self, inputs: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        weights = self.weights
        bag_offsets = to_offsets(bag_sizes)[:-1]
        hidden = np.tanh(inputs @ weights["encode"] + weights["encode_bias"])
        value = np.tanh(hidden @ weights["value"])
        gate = _sigmoid(hidden @ weights["gate"])
        attention_logits = (value * gate) @ weights["attend"]
        exp_logits = np.exp(
            attention_logits
            - np.repeat(np.maximum.reduceat(attention_logits, bag_offsets), bag_sizes)
        )
        attention = exp_logits / np.repeat(
            np.add.reduceat(exp_logits, bag_offsets), bag_sizes
        )
        pooled = np.add.reduceat(attention[:, None] * hidden, bag_offsets)
        return (
            hidden,
            value,
            gate,
            attention,
            pooled,
            _sigmoid(pooled @ weights["score"] + weights["score_bias"]),
        )
