"""In-memory reference implementations of the statistics, used to verify the Spark results."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd

CorrelationFn = Callable[[pd.Series, pd.Series], float | None]


def drop_incomplete_pairs(x: pd.Series, y: pd.Series) -> tuple[pd.Series, pd.Series]:
    is_complete = x.notna() & y.notna()
    return x[is_complete], y[is_complete]


def pearson(x: pd.Series, y: pd.Series) -> float | None:
    x, y = (values.to_numpy(float) for values in drop_incomplete_pairs(x, y))
    return np.corrcoef(x, y)[0, 1] if len(x) and np.ptp(x) and np.ptp(y) else None


def spearman(x: pd.Series, y: pd.Series) -> float | None:
    return pearson(*(values.round(6).rank() for values in drop_incomplete_pairs(x, y)))


def distance_correlation(x: pd.Series, y: pd.Series) -> float:
    a, b = (
        centred_distances(values.to_numpy(float))
        for values in drop_incomplete_pairs(x, y)
    )
    scale = np.sqrt(np.vdot(a, a) * np.vdot(b, b))
    return float(np.sqrt(max(np.vdot(a, b), 0) / scale)) if scale else 0.0


def centred_distances(values: np.ndarray) -> np.ndarray:
    distances = np.abs(values[:, None] - values)
    distances -= distances.mean(axis=0)
    distances -= distances.mean(axis=1)[:, None]
    return distances


def find_redundant_features(
    df: pd.DataFrame,
    features: Sequence[str],
    correlation_fn: CorrelationFn,
    threshold: float,
) -> dict[str, str]:
    """Map each redundant feature to the first earlier one with |correlation| above ``threshold``."""
    matches = {}
    for position, feature in enumerate(features):
        for other in features[:position]:
            if abs(correlation_fn(df[other], df[feature]) or 0) > threshold:
                matches[feature] = other
                break
    return matches


def skewness(values: pd.Series) -> float:
    """Return the population skewness, or NaN if the feature is constant or never transformed."""
    if values.name in ("gender", "age", "income_spent_pct") or values.nunique() < 2:
        return np.nan
    deviations = values - values.mean()
    return (deviations**3).mean() / (deviations**2).mean() ** 1.5


def reduce_skew(values: pd.Series) -> tuple[str, pd.Series]:
    skew = np.nan_to_num(skewness(values))
    if skew < -1:
        return "reflect_log1p", np.log(1 + (values.max() - values))
    if skew < 0:
        return "square", values * values
    if skew <= 0.5:
        return "none", values
    non_negative = np.maximum(values, 0)
    return (
        ("sqrt", non_negative**0.5)
        if skew <= 1
        else ("log1p", np.log(1 + non_negative))
    )


def roc_auc(score: np.ndarray, label: np.ndarray) -> float:
    return (np.sign(score[label == 1][:, None] - score[label == 0]).mean() + 1) / 2


def average_precision(score: np.ndarray, label: np.ndarray) -> float:
    return np.mean(
        [label[score >= threshold].mean() for threshold in score[label == 1]]
    )


def balanced_log_loss(score: np.ndarray, label: np.ndarray) -> float:
    return (
        -(np.log(score[label == 1]).mean() + np.log(1 - score[label == 0]).mean()) / 2
    )


class NewtonFit:
    """Class-balanced L2 logistic regression on standardised features, fitted by Newton's method."""

    def __init__(self, features: pd.DataFrame, label: pd.Series, penalty: float):
        self.mean = features.mean()
        self.std = features.std(ddof=0)
        design_matrix = self._design(features)
        y = label.to_numpy()
        sample_weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
        ridge = np.diag([0.0] + [penalty] * features.shape[1])
        self.coefficients = np.zeros(design_matrix.shape[1])
        for _ in range(25):
            p = self.score(features)
            gradient = (
                design_matrix.T @ (sample_weight * (p - y)) + ridge @ self.coefficients
            )
            hessian = (
                design_matrix.T * (sample_weight * p * (1 - p))
            ) @ design_matrix + ridge
            self.coefficients -= np.linalg.solve(hessian, gradient)

    def score(self, features: pd.DataFrame) -> np.ndarray:
        return 1 / (1 + np.exp(-self._design(features) @ self.coefficients))

    def _design(self, features: pd.DataFrame) -> np.ndarray:
        scaled = (features - self.mean) / self.std.where(self.std > 0, np.inf)
        return np.column_stack([np.ones(len(features)), scaled])
