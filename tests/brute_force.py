"""Brute-force reference implementations of the library's computations, in pandas and NumPy."""

import csv
import hashlib
import io
import math
import zipfile
import zlib

import numpy as np
import pandas as pd

from buscadence.settings import DEFAULTS

NUMERIC = list(DEFAULTS.features.numeric)
CATEGORICAL = list(DEFAULTS.features.categorical)


def to_tuples(df, *columns):
    """Return the given columns as row tuples of plain Python values, with None for missing values."""
    selected = df[list(columns)].astype(object)
    return list(
        selected.where(selected.notna(), None).itertuples(index=False, name=None)
    )


def load_usable_bands(data_dir):
    df = pd.read_parquet(f"{data_dir}/band_history.parquet")
    return df[df.route_id.notna() & np.isfinite(df.headway_s) & (df.headway_s > 0)]


def with_split(bands_df, test_fraction=0.25):
    routes = to_tuples(bands_df, "feed_id", "route_id")
    shuffled_routes = sorted(
        set(routes),
        key=lambda route: (
            hashlib.md5(":".join(["42", *route]).encode()).hexdigest(),
            route,
        ),
    )
    test_routes = set(
        shuffled_routes[: math.ceil(round(test_fraction * len(shuffled_routes), 9))]
    )
    return bands_df.assign(
        split=["teste" if route in test_routes else "treino" for route in routes]
    )


def assign_balanced_folds(group_sizes, n_folds):
    fold_sizes, folds = [0] * n_folds, []
    for size in group_sizes:
        folds.append(fold_sizes.index(min(fold_sizes)))
        fold_sizes[folds[-1]] += size
    return folds


def with_folds(bands_df, n_folds=5):
    route_sizes = sorted(
        bands_df.groupby(["feed_id", "route_id"]).size().items(),
        key=lambda item: (-item[1], item[0]),
    )
    fold_by_route = dict(
        zip(
            (route for route, _ in route_sizes),
            assign_balanced_folds([size for _, size in route_sizes], n_folds),
            strict=True,
        )
    )
    return bands_df.assign(
        fold=[
            fold_by_route[route] for route in to_tuples(bands_df, "feed_id", "route_id")
        ]
    )


def fit_encoder(train_df):
    """Fit the feature encoding on ``train_df`` and return a function that maps bands to a design matrix."""

    def get_numeric_features(bands_df):
        return bands_df[NUMERIC].astype(float).replace([np.inf, -np.inf], np.nan)

    medians = get_numeric_features(train_df).median().fillna(0)
    imputed_df = get_numeric_features(train_df).fillna(medians)
    mean = imputed_df.mean()
    std = imputed_df.std(ddof=0).where(imputed_df.nunique() > 1, 1)

    def encode(bands_df):
        columns = list(
            ((get_numeric_features(bands_df).fillna(medians) - mean) / std).to_numpy().T
        )
        for name in CATEGORICAL:
            counts = train_df[name].fillna("desconhecido").value_counts()
            frequent_levels, levels = sorted(counts.index[counts >= 20]), bands_df[
                name
            ].fillna("desconhecido")
            columns += [levels == level for level in frequent_levels] + [
                ~levels.isin(frequent_levels)
            ] * (len(frequent_levels) < len(counts))
        return np.array(columns, dtype=float).T

    return encode


def fit_ridge_weights(features, labels, alpha):
    design = np.c_[np.ones(len(features)), features]
    penalty = alpha * np.diag([0.0] + [1.0] * features.shape[1])
    return np.linalg.solve(design.T @ design + penalty, design.T @ labels)


def ridge(train_df, alpha=1.0, log_target=True):
    """Fit a ridge regression and return a function that predicts each band's headway in seconds."""
    encode = fit_encoder(train_df)
    transform, inverse_transform = (
        (np.log, np.exp) if log_target else (np.asarray, np.asarray)
    )
    weights = fit_ridge_weights(encode(train_df), transform(train_df.headway_s), alpha)
    return lambda bands_df: inverse_transform(
        weights[0] + (encode(bands_df) * weights[1:]).sum(axis=1)
    )


def fit_lasso_weights(features, labels, alpha, n_iterations=3000):
    """Fit a lasso regression by coordinate descent and return the intercept followed by the weights."""
    centered = features - features.mean(axis=0)
    gram = centered.T @ centered / len(labels)
    label_covariance = centered.T @ labels / len(labels)
    weights = np.zeros(features.shape[1])
    for _ in range(n_iterations):
        for j in np.flatnonzero(gram.diagonal() > 1e-12):
            rho = label_covariance[j] - gram[j] @ weights + gram[j, j] * weights[j]
            weights[j] = math.copysign(max(abs(rho) - alpha, 0), rho) / gram[j, j]
    return np.r_[labels.mean() - features.mean(axis=0) @ weights, weights]


def compute_metrics(observed, predicted):
    error = observed - predicted
    r2 = 1 - (error**2).sum() / ((observed - observed.mean()) ** 2).sum()
    return (
        len(error),
        error.abs().mean(),
        math.sqrt((error**2).mean()),
        (error / observed).abs().mean(),
        r2,
    )


def compute_box_stats(values):
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    inliers = [
        value
        for value in values
        if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
    ]
    return (
        len(values),
        q1,
        median,
        q3,
        min(inliers),
        max(inliers),
        len(values) - len(inliers),
    )
