"""Classifier chains of sparse logistic models (Read et al., 2011), stacked on out-of-fold predictions."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from hopweave.llm.batches import sizes_to_offsets

SWEEPS = 40
NEW_FEATURES_PER_SWEEP = 16
RIDGE = 0.02


@dataclass(frozen=True)
class Features:
    """Document features: sparse binary features in COO format (``rows``, ``columns``) plus a ``dense`` matrix."""

    rows: np.ndarray
    columns: np.ndarray
    width: int
    dense: np.ndarray

    def plus(self, values: np.ndarray) -> Self:
        """Return a copy with ``values`` appended as a dense feature."""
        return Features(
            self.rows, self.columns, self.width, np.column_stack([self.dense, values])
        )


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression model. ``weights`` holds the binary feature weights, dense weights and bias, in order."""

    weights: np.ndarray

    def predict(self, features: Features) -> np.ndarray:
        """Return the positive-class probability for each row."""
        margins = np.bincount(
            features.rows, self.weights[features.columns], len(features.dense)
        )
        return _sigmoid(
            margins
            + (features.dense * self.weights[features.width : -1]).sum(axis=1)
            + self.weights[-1]
        )


def fit_linear(
    features: Features, labels: np.ndarray, l1_penalty: float
) -> LinearModel:
    """Fit a logistic regression model by coordinate descent, ignoring rows with a NaN label.

    ``l1_penalty`` applies to the binary features, zeroing out those that add no signal beyond stronger features.
    If there are no positive labels, the model predicts a probability near 0 for every row.
    """
    is_labelled = ~np.isnan(labels)
    target = np.nan_to_num(labels)
    weights = np.zeros(features.width + features.dense.shape[1] + 1)
    weights[-1] = np.log((target.sum() + 1e-3) / (is_labelled.sum() - target.sum() + 1))
    if not target.any():
        return LinearModel(weights)

    entry_mask = is_labelled[features.rows]
    rows = features.rows[entry_mask]
    columns = features.columns[entry_mask]
    rows_by_feature = np.split(
        rows[np.argsort(columns, kind="stable")],
        sizes_to_offsets(np.bincount(columns))[1:],
    )
    dense = (
        np.column_stack([features.dense, np.ones(len(labels))]) * is_labelled[:, None]
    )
    binary_weights = weights[: features.width]
    dense_weights = weights[features.width :]
    margins = dense @ dense_weights
    for _ in range(SWEEPS):
        probs = _sigmoid(margins)
        hessian = (dense.T * probs * (1 - probs)) @ dense + RIDGE * np.eye(
            dense.shape[1]
        )
        step = np.linalg.solve(
            hessian, dense.T @ (target - probs) - RIDGE * dense_weights
        )
        step /= max(1.0, np.abs(dense @ step).max() / 2)
        dense_weights += step
        margins += dense @ step

        for column in _select_active_features(
            rows, columns, binary_weights, target - _sigmoid(margins), l1_penalty
        ):
            feature_rows = rows_by_feature[column]
            weight = binary_weights[column]
            probs = _sigmoid(margins[feature_rows])
            hessian = probs @ (1 - probs) + RIDGE
            correlation = (
                weight * (hessian - RIDGE) + (target[feature_rows] - probs).sum()
            )
            delta = min(
                1.0,
                max(
                    -1.0,
                    np.sign(correlation)
                    * max(abs(correlation) - l1_penalty, 0)
                    / hessian
                    - weight,
                ),
            )
            binary_weights[column] += delta
            margins[feature_rows] += delta
    return LinearModel(weights)


def fit_chain(
    features: Features, labels: np.ndarray, folds: np.ndarray, l1_penalty: float
) -> list[LinearModel]:
    """Fit one model per column of ``labels``, using the predicted probabilities of earlier columns as extra features.

    Training uses out-of-fold probabilities, which are as uncertain as those for unseen documents.
    This prevents target leakage, which would make later models rely too heavily on them.
    """
    chain = []
    for category, category_labels in enumerate(labels.T, 1):
        chain.append(fit_linear(features, category_labels, l1_penalty))
        if category < labels.shape[1]:
            features = features.plus(
                predict_out_of_fold(features, category_labels, folds, l1_penalty)
            )
    return chain


def predict_out_of_fold(
    features: Features, labels: np.ndarray, folds: np.ndarray, l1_penalty: float
) -> np.ndarray:
    """Predict each row's probability using a model trained with that row's fold held out."""
    probs = np.zeros(len(labels))
    for fold in np.unique(folds):
        held_out = folds == fold
        probs[held_out] = fit_linear(
            features, np.where(held_out, np.nan, labels), l1_penalty
        ).predict(features)[held_out]
    return probs


def predict_chain(chain: list[LinearModel], features: Features) -> np.ndarray:
    """Return a ``[row, category]`` probability matrix, passing each model's predictions to later models as features."""
    for model in chain:
        features = features.plus(model.predict(features))
    return features.dense[:, -len(chain) :]


def _select_active_features(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    residuals: np.ndarray,
    l1_penalty: float,
) -> list[int]:
    """Return the active set: features with non-zero weights, plus the top inactive features by estimated gain."""
    excess_gradient = (
        np.abs(np.bincount(columns, residuals[rows], len(weights))) - l1_penalty
    )
    gain = np.where(weights == 0, excess_gradient, 0) / np.sqrt(
        np.bincount(columns, minlength=len(weights)) + 1
    )
    top_features = np.argsort(-gain, kind="stable")[:NEW_FEATURES_PER_SWEEP]
    return [*np.flatnonzero(weights), *top_features[gain[top_features] > 0]]


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
