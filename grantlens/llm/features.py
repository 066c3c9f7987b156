"""Hashed character n-grams and linear classifiers on them, trained in numpy."""

from __future__ import annotations

import numpy as np

#: Features that character n-grams are hashed to.
BUCKETS = 1 << 15
_FACTORS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


def character_ngrams(text: str | None) -> np.ndarray:
    """How often each hashed n-gram of one to three characters occurs in the whole text."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    counts = np.zeros(BUCKETS, np.float32)
    for n in (1, 2, 3):
        if len(codes) >= n:
            found = codes[n - 1:] * _FACTORS[0] + np.uint32(n)
            for k in range(1, n):
                found = (found ^ found >> np.uint32(15)) * _FACTORS[k] + codes[n - 1 - k:len(codes) - k]
            found = found * _FACTORS[0]
            counts += np.bincount(found >> np.uint32(17), minlength=BUCKETS)
    return counts


def normalised(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; rows of zeros stay."""
    return x / np.maximum(np.sqrt((x * x).sum(axis=-1, keepdims=True)), 1e-12)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def follow_regularised_leader(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray,
                              n_features: int, n_classes: int, passes: int = 3, rate: float = 0.5,
                              l1: float = 0.02, l2: float = 0.1, seed: int = 5) -> np.ndarray:
    """Weights (features x classes) of a sparse multinomial logistic regression.

    ``rows`` are (indices, values) of the non-zero features. Each example moves the accumulated
    gradients of its features; weights follow from them in closed form, and are exactly zero where the
    L1 penalty outweighs the evidence (FTRL-proximal with an elastic net).
    """
    sums = np.zeros((n_features, n_classes))
    squares = np.zeros((n_features, n_classes))

    def weights(z, n):
        return np.where(np.abs(z) <= l1, 0.0, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2))

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            z, n = sums[at], squares[at]
            w = weights(z, n)
            error = softmax(x @ w)
            error[labels[i]] -= 1
            gradient = x[:, None] * error
            sums[at] = z + gradient - (np.sqrt(n + gradient ** 2) - np.sqrt(n)) / rate * w
            squares[at] = n + gradient ** 2
    return weights(sums, squares)


def fitted_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of ``scores`` under which the labels are most likely."""
    choices = np.geomspace(0.02, 20, 121)
    loss = [-np.log(softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean()
            for t in choices]
    return float(choices[int(np.argmin(loss))])
