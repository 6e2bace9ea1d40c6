"""SQL expressions over ``array<double>`` columns of logits and embeddings."""

from __future__ import annotations


def log_sum_exp(logits: str) -> str:
    """Return SQL for a numerically stable log-sum-exp that stays finite for very large logits."""
    return (
        f"aggregate({logits}, named_struct('top', array_max({logits}), 'total', 0D),"
        " (s, z) -> named_struct('top', s.top, 'total', s.total + exp(z - s.top)),"
        " s -> s.top + ln(s.total))"
    )


def cross_entropy(logits: str, class_index: str) -> str:
    """Return SQL for the negative log-probability of a class, given raw logits."""
    return f"({log_sum_exp(logits)} - {logits}[{class_index}])"


def probability(logits: str, class_index: str) -> str:
    """Return SQL for the softmax probability of a class, given raw logits."""
    return f"exp(-{cross_entropy(logits, class_index)})"


def dot(left: str, right: str) -> str:
    """Return SQL for the dot product of two arrays of the same length."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (s, x) -> s + x)"


def cosine(left: str, right: str) -> str:
    """Return SQL for the cosine similarity of two arrays; 0 if either is all zeros."""
    norm_product = f"sqrt({dot(left, left)} * {dot(right, right)})"
    return f"coalesce(try_divide({dot(left, right)}, {norm_product}), 0D)"
