"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

A document is a bag of passages and only the bag has a label. Each passage is encoded and weighted
using ``w . (tanh(V h) * sigmoid(U h))``, and the weighted mean encoding is scored.
"""

import json
from dataclasses import dataclass

import numpy as np

from skillatlas.llm.arrays import counts_to_offsets, expand_counts

HIDDEN_DIM = 32
ATTENTION_DIM = 16

_BATCH_SIZE = 64
_TRAINING_STEPS = 1500
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4
_MOMENTUM, _SMOOTHING = 0.9, 0.999


@dataclass(frozen=True)
class GatedAttention:
    """Fitted model weights, including the feature means used for centering."""

    weights: dict[str, np.ndarray]

    def apply(
        self, features: np.ndarray, bag_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bag scores and passage attention weights for consecutive bags of ``bag_sizes``."""
        activations = _forward(self.weights, features, bag_sizes)
        return activations["score"], activations["attention"]

    def to_json(self) -> str:
        return json.dumps(
            {name: values.tolist() for name, values in self.weights.items()}
        )

    @classmethod
    def from_json(cls, text: str) -> "GatedAttention":
        return cls(
            {name: np.array(values) for name, values in json.loads(text).items()}
        )


def fit_attention(
    features: np.ndarray, bag_sizes: np.ndarray, targets: np.ndarray, seed: int = 0
) -> GatedAttention:
    """Minimize bag-level cross-entropy with Adam. With no training bags, every score is 0.5."""
    rng = np.random.default_rng(seed)
    weights = init_weights(features.shape[1], rng)
    if not len(bag_sizes):
        return GatedAttention(weights)
    weights["centre"] = features.mean(axis=0, dtype=np.float64)
    bag_offsets = counts_to_offsets(bag_sizes)
    first_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    second_moments = {name: np.zeros_like(values) for name, values in weights.items()}
    for step in range(1, _TRAINING_STEPS + 1):
        batch_bags = rng.integers(len(bag_sizes), size=_BATCH_SIZE)
        bag_indices, passage_indices = expand_counts(bag_sizes[batch_bags])
        batch_features = features[
            bag_offsets[batch_bags][bag_indices] + passage_indices
        ]
        step_size = _LEARNING_RATE * (1 - step / (_TRAINING_STEPS + 1))
        step_size *= np.sqrt(1 - _SMOOTHING**step) / (1 - _MOMENTUM**step)
        for name, grad in compute_gradients(
            weights, batch_features, bag_sizes[batch_bags], targets[batch_bags]
        ).items():
            grad += _WEIGHT_DECAY * weights[name]
            first_moments[name] += (1 - _MOMENTUM) * (grad - first_moments[name])
            second_moments[name] += (1 - _SMOOTHING) * (grad**2 - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return GatedAttention(weights)


def init_weights(num_features: int, rng: np.random.Generator) -> dict[str, np.ndarray]:
    def lecun_normal(*shape: int) -> np.ndarray:
        return rng.standard_normal(shape) / np.sqrt(shape[0])

    return {
        "centre": np.zeros(num_features),
        "encoder": lecun_normal(num_features, HIDDEN_DIM),
        "encoder_bias": np.zeros(HIDDEN_DIM),
        "content": lecun_normal(HIDDEN_DIM, ATTENTION_DIM),
        "gate": lecun_normal(HIDDEN_DIM, ATTENTION_DIM),
        "attention": lecun_normal(ATTENTION_DIM),
        "output": np.zeros(HIDDEN_DIM),
        "output_bias": np.zeros(1),
    }


def compute_gradients(
    weights: dict[str, np.ndarray],
    features: np.ndarray,
    bag_sizes: np.ndarray,
    targets: np.ndarray,
) -> dict[str, np.ndarray]:
    """Return the gradient of the mean cross-entropy with respect to each trainable weight."""
    activations = _forward(weights, features, bag_sizes)
    hidden = activations["hidden"]
    content = activations["content"]
    gate = activations["gate"]
    bag_indices = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
    d_logit = (activations["score"] - targets) / len(bag_sizes)
    weighted_d_logit = d_logit[bag_indices] * activations["attention"]
    d_energy = weighted_d_logit * (
        (hidden - activations["pooled"][bag_indices]) @ weights["output"]
    )
    d_gated = np.outer(d_energy, weights["attention"])
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_hidden = np.outer(weighted_d_logit, weights["output"])
    d_hidden += d_content @ weights["content"].T + d_gate @ weights["gate"].T
    d_hidden *= 1 - hidden**2
    return {
        "encoder": activations["centred"].T @ d_hidden,
        "encoder_bias": d_hidden.sum(axis=0),
        "content": hidden.T @ d_content,
        "gate": hidden.T @ d_gate,
        "attention": d_energy @ (content * gate),
        "output": d_logit @ activations["pooled"],
        "output_bias": d_logit.sum(keepdims=True),
    }


def _forward(
    weights: dict, features: np.ndarray, bag_sizes: np.ndarray
) -> dict[str, np.ndarray]:
    bag_starts = counts_to_offsets(bag_sizes)[:-1]
    centred = features - weights["centre"]
    hidden = np.tanh(centred @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(hidden @ weights["content"])
    gate = _sigmoid(hidden @ weights["gate"])
    energy = (content * gate) @ weights["attention"]
    attention = np.exp(
        energy - np.repeat(np.maximum.reduceat(energy, bag_starts), bag_sizes)
    )
    attention /= np.repeat(np.add.reduceat(attention, bag_starts), bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * hidden, bag_starts)
    score = _sigmoid(pooled @ weights["output"] + weights["output_bias"])
    return {
        "centred": centred,
        "hidden": hidden,
        "content": content,
        "gate": gate,
        "attention": attention,
        "pooled": pooled,
        "score": score,
    }


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
