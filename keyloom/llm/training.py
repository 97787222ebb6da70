"""Shared training utilities: deterministic folds, size-capped sampling and a small logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the decimal ``doc_id`` modulo ``n_folds`` is ``fold``. Null IDs are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def sample_by_class(
    df: DataFrame,
    label_column: str,
    random_value: Column,
    class_sizes: dict,
    budget: float,
) -> DataFrame:
    """Draw a stratified sample of about ``budget`` in total size, as balanced as ``class_sizes`` allows.

    ``random_value`` is a ``deterministic_uniform`` column. The added ``priority`` column is uniform from 0 to 1 within
    each class, so truncating the sample by priority preserves the class proportions.
    """
    rates = {}
    for rank, (label, size) in enumerate(
        sorted(class_sizes.items(), key=lambda entry: entry[1])
    ):
        sample_size = min(size, budget / (len(class_sizes) - rank))
        rates[label], budget = sample_size / size, budget - sample_size
    rate = F.try_element_at(
        F.create_map(*[F.lit(item) for entry in rates.items() for item in entry]),
        F.col(label_column),
    )
    return df.withColumn("priority", random_value / rate).where("priority < 1")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to per-row outcome counts. Return the feature weights followed by the intercept.

    Targets are smoothed as in Platt scaling, so the weights stay finite when the classes are perfectly separable.
    """
    design = np.column_stack([features, np.ones(len(features))])
    counts = positives + negatives
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    ridge = 1e-3

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return (
            counts @ np.logaddexp(0, logits)
            - targets @ logits
            + ridge / 2 * weights @ weights
        )

    weights = np.zeros(design.shape[1])
    for _ in range(100):
        probabilities = sigmoid(design @ weights)
        gradient = design.T @ (counts * probabilities - targets) + ridge * weights
        hessian = (
            design.T * (counts * probabilities * (1 - probabilities))
        ) @ design + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights
