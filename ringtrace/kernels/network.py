"""The two-layer, mean-aggregating GraphSAGE network (Hamilton, Ying and Leskovec, 2017)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LOGIT_EPSILON = 1e-6


class Network(NamedTuple):
    """One weight matrix per layer, with a column per output unit.

    The rows hold the neighbor-mean weights, then the self weights, then the bias.
    """

    first: np.ndarray
    second: np.ndarray


def input_width(network: Network) -> int:
    return len(network.first) - 1


def embed(network: Network, inputs: np.ndarray) -> np.ndarray:
    """Apply the first layer and ReLU to rows of (neighbor mean, own features)."""
    hidden = inputs @ network.first[:-1]
    hidden += network.first[-1]
    return np.maximum(hidden, 0.0, out=hidden)


def classify(network: Network, embeddings: np.ndarray) -> np.ndarray:
    """Compute second-layer logits from rows of (mean neighbor embedding, own embedding)."""
    return embeddings @ network.second[:-1] + network.second[-1]


def normalize_logits(logits: np.ndarray) -> np.ndarray:
    """Standardize each row by its mean and sample standard deviation, preserving class ranking."""
    std = logits.std(axis=1, ddof=1, keepdims=True) if logits.shape[1] > 1 else 0.0
    return (logits - logits.mean(axis=1, keepdims=True)) / (std + LOGIT_EPSILON)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def scores(logits: np.ndarray) -> dict[str, np.ndarray]:
    """Return the predicted class (lowest on a tie) and probabilities from the normalized logits."""
    normalized = normalize_logits(logits)
    probabilities = softmax(normalized)
    return {
        "logits": logits,
        "normalized_logits": normalized,
        "probabilities": probabilities,
        "predicted_class": logits.argmax(axis=1).astype(np.int32),
        "class_prob": probabilities.max(axis=1),
        "clean_prob": probabilities[:, 0],
        "fraud_score": probabilities[:, 1:].max(axis=1, initial=0.0),
    }
