"""Multiple instance learning: classify bags of feature vectors using only bag-level labels.

Based on Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018): each instance is encoded,
gated attention assigns its weight within the bag, and a linear layer scores the weighted mean of the encodings.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets, concat_ranges
from tillhouse.llm.descent import Weights, minimize_adam, sigmoid

_ENCODING, _ATTENTION = 32, 16
_BAGS_PER_STEP, _LARGE_BAG = 128, 256
_WEIGHT_DECAY = 1e-4


class ForwardPass(NamedTuple):
    """Activations from a forward pass: per-instance layers, followed by per-bag layers."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class BagClassifier:
    """Trained network weights, with the mean and scale used to standardise the input features."""

    centre: np.ndarray
    spread: np.ndarray
    weights: Weights

    def apply(self, instances: np.ndarray, bag_sizes: np.ndarray) -> ForwardPass:
        """Run a forward pass on bags given as concatenated instances and bag sizes. Bags must be non-empty."""
        return forward(self.weights, (instances - self.centre) / self.spread, bag_sizes)


def fit_bag_classifier(
    instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray, steps: int
) -> BagClassifier:
    """Train deterministically on bags labelled 0 or 1. With no training bags, the model always predicts 0.5."""
    rng = np.random.default_rng(0)
    num_features = instances.shape[1]
    shapes = {
        "encoder": (num_features, _ENCODING),
        "content": (_ENCODING, _ATTENTION),
        "gate": (_ENCODING, _ATTENTION),
        "attention": (_ATTENTION,),
    }
    weights = {
        name: rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)
        for name, shape in shapes.items()
    }
    weights |= {
        "encoder_bias": np.zeros(_ENCODING),
        "output": np.zeros(_ENCODING),
        "output_bias": np.zeros(1),
    }
    if not len(labels):
        return BagClassifier(np.zeros(num_features), np.ones(num_features), weights)

    # A minimum scale stops a feature that is nearly constant in training from dominating when it varies at inference.
    mean = instances.mean(axis=0)
    scale = instances.std(axis=0) + 0.05
    instances, offsets = (instances - mean) / scale, lengths_to_offsets(bag_sizes)
    # Downsample very large bags so that a book-length example doesn't slow down every step.
    sampling_weights = 1 / np.maximum(bag_sizes, _LARGE_BAG)

    def compute_batch_gradients(current_weights: Weights) -> Weights:
        batch = rng.choice(
            len(labels), _BAGS_PER_STEP, p=sampling_weights / sampling_weights.sum()
        )
        grads = gradients(
            current_weights,
            instances[concat_ranges(offsets[batch], bag_sizes[batch])],
            bag_sizes[batch],
            labels[batch],
        )
        return {
            name: grad + _WEIGHT_DECAY * current_weights[name]
            for name, grad in grads.items()
        }

    return BagClassifier(
        mean, scale, minimize_adam(weights, compute_batch_gradients, steps, rate=0.02)
    )


def forward(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray
) -> ForwardPass:
    starts = lengths_to_offsets(bag_sizes)[:-1]
    encoded = np.maximum(instances @ weights["encoder"] + weights["encoder_bias"], 0)
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    attention_logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        attention_logits
        - np.maximum.reduceat(attention_logits, starts).repeat(bag_sizes)
    )
    attention /= np.add.reduceat(attention, starts).repeat(bag_sizes)
    pooled = np.add.reduceat(attention[:, None] * encoded, starts)
    return ForwardPass(
        encoded,
        content,
        gate,
        attention,
        pooled,
        sigmoid(pooled @ weights["output"] + weights["output_bias"]),
    )


def gradients(
    weights: Weights, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
) -> Weights:
    """Backpropagate the mean cross-entropy loss over the bags. ``grad_x`` is the gradient at layer ``x``."""
    encoded, content, gate, attention, pooled, scores = forward(
        weights, instances, bag_sizes
    )
    grad_logits = (scores - labels) / len(labels)
    weighted_grad = attention * grad_logits.repeat(bag_sizes)
    grad_attention_logits = weighted_grad * (
        encoded @ weights["output"] - (pooled @ weights["output"]).repeat(bag_sizes)
    )
    grad_gated = np.outer(grad_attention_logits, weights["attention"])
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_encoded = (
        np.outer(weighted_grad, weights["output"])
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    grad_encoded *= encoded > 0
    return {
        "encoder": instances.T @ grad_encoded,
        "encoder_bias": grad_encoded.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": grad_attention_logits @ (content * gate),
        "output": grad_logits @ pooled,
        "output_bias": grad_logits.sum(keepdims=True),
    }
