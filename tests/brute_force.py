"""Reference implementations of the models in pandas and NumPy, using different algorithms from the library."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from hazecast.plans.features_sql import BUILD_FEATURES
from hazecast.schemas import FEATURES, NUMERIC_FEATURES
from tests.helpers import SCALE, connect_duckdb

CUTOFF = dt.date(2022, 4, 1)


def load_features(data_dir: str) -> pd.DataFrame:
    rows = pd.DataFrame(
        connect_duckdb(data_dir).sql(BUILD_FEATURES).fetchall(), columns=FEATURES.names
    )
    return rows.sort_values(["date", "city_id"], ignore_index=True)


def holdout(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    return rows[rows.date < CUTOFF], rows[rows.date >= CUTOFF]


def folds(rows: pd.DataFrame) -> list[tuple[pd.DataFrame, pd.DataFrame]]:
    train, _ = holdout(rows)
    size = len(train) // 6
    return [
        (train[:split], train[split : split + size])
        for split in range(len(train) - 5 * size, len(train), size)
    ]


def inputs(train: pd.DataFrame, rows: pd.DataFrame) -> np.ndarray:
    columns = []
    for name in NUMERIC_FEATURES:
        train_values = train[name].astype(float)
        values = rows[name].astype(float)
        if train_values.isna().all():
            columns.append(np.zeros(len(rows)))
            continue
        imputed = train_values.fillna(train_values.median())
        std = imputed.std(ddof=0) if imputed.nunique() > 1 else 1
        columns.append((values.fillna(train_values.median()) - imputed.mean()) / std)
    for season in ("Monsoon", "Post-Monsoon", "Summer", "Winter"):
        columns.append((rows.season == season) & (train.season == season).any())
    return np.column_stack(columns).astype(float)


def _centre_data(
    train: pd.DataFrame, rows: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x = inputs(train, train)
    y = train.target_aqi.to_numpy()
    return x - x.mean(axis=0), y - y.mean(), inputs(train, rows) - x.mean(axis=0)


def ridge(train: pd.DataFrame, rows: pd.DataFrame, alpha: float = 1.0) -> np.ndarray:
    """Predict with ridge regression, fitted by least squares on a design matrix augmented with the penalty."""
    x, y, x_test = _centre_data(train, rows)
    x_augmented = np.vstack([x, np.sqrt(alpha) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(
        x_augmented, np.append(y, np.zeros(x.shape[1])), rcond=1e-9
    )[0]
    return x_test @ weights + train.target_aqi.mean()


def elastic_net(
    train: pd.DataFrame, rows: pd.DataFrame, l1: float, l2: float
) -> np.ndarray:
    """Predict with an elastic net, fitted by proximal gradient descent."""
    x, y, x_test = _centre_data(train, rows)
    hessian = x.T @ x / len(x) + l2 * np.eye(x.shape[1])
    xy_covariance = x.T @ y / len(x)
    step_size = 1 / np.linalg.norm(hessian, 2)
    weights = np.zeros(x.shape[1])
    for _ in range(100_000):
        updated = weights + step_size * (xy_covariance - hessian @ weights)
        weights = np.sign(updated) * np.maximum(np.abs(updated) - step_size * l1, 0)
    return x_test @ weights + train.target_aqi.mean()


def neighbours(
    train: pd.DataFrame, rows: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean target and mean distance of the five nearest neighbours, using brute-force search."""
    distances = np.linalg.norm(
        inputs(train, rows)[:, None] - inputs(train, train), axis=2
    )
    nearest = np.argsort(distances, axis=1, kind="stable")[:, :5]
    return train.target_aqi.to_numpy()[nearest].mean(axis=1), np.take_along_axis(
        distances, nearest, 1
    ).mean(axis=1)


def fit_predict_linear_classifier(
    train: pd.DataFrame, rows: pd.DataFrame, loss: str, balanced: bool, c: float = 1.0
) -> np.ndarray:
    """Predict classes with a linear model, fitted by accelerated gradient descent on 'log' or squared 'hinge' loss."""
    classes = np.array(
        [name for name in SCALE.names if (train.target_bucket == name).any()]
    )
    one_hot = train.target_bucket.to_numpy()[:, None] == classes
    sample_weight = (
        one_hot @ (len(train) / len(classes) / one_hot.sum(axis=0))
        if balanced
        else np.ones(len(train))
    )[:, None]
    x, x_test = (np.insert(inputs(train, df), 0, 1, axis=1) for df in (train, rows))
    penalty_mask = (np.arange(x.shape[1]) > 0)[:, None]
    step_size = 1 / (2 * c * np.linalg.norm(x.T @ (sample_weight * x), 2) + 1)
    coef = prev_coef = np.zeros((x.shape[1], len(classes)))
    for iteration in range(6000):
        lookahead = coef + iteration / (iteration + 3) * (coef - prev_coef)
        if loss == "log":
            exp_logits = np.exp(x @ lookahead)
            gradient = exp_logits / exp_logits.sum(axis=1, keepdims=True) - one_hot
        else:
            signed_labels = 2.0 * one_hot - 1
            gradient = (
                -2 * signed_labels * np.maximum(1 - signed_labels * (x @ lookahead), 0)
            )
        prev_coef = coef
        coef = lookahead - step_size * (
            c * x.T @ (sample_weight * gradient) + penalty_mask * lookahead
        )
    return classes[(x_test @ coef).argmax(axis=1)]


def mae(actual: pd.Series, predicted: np.ndarray) -> float:
    return float(np.abs(actual.to_numpy() - np.asarray(predicted)).mean())


def weighted_f1(actual: pd.Series, predicted: np.ndarray) -> float:
    actual, predicted = actual.to_numpy(), np.asarray(predicted)

    def f1(label: str) -> float:
        return (
            2
            * ((actual == label) & (predicted == label)).sum()
            / ((actual == label).sum() + (predicted == label).sum())
        )

    return float(sum(f1(label) * (actual == label).mean() for label in set(actual)))
