"""Ridge regression via the normal equations, with the Gram matrix aggregated in one Spark pass.

The matrix has one entry per pair of co-occurring terms, regardless of the row count. It gives the
exact weights for any penalty, and grouping the aggregation fits many models at once.
Spark's ``LinearRegression`` would rescan the data for each penalty and each group, and its exact
solver is limited to 4096 terms.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

INTERCEPT, LABEL = "(intercept)", "(label)"

_RELATIVE_TOLERANCE = 1e-14
# Exact arithmetic needs one iteration per term; at this limit the system is too ill-conditioned for double precision.
_STEPS_PER_TERM = 100


def sum_products(
    df: DataFrame,
    label: Column,
    numbers: dict[str, Column],
    indicators: Sequence[Column],
    model: Column,
) -> DataFrame:
    """Sum the ``product`` of terms ``left`` and ``right`` per ``model``, with one row per unordered pair.

    ``numbers`` maps each numeric term's name to its value. Each column in ``indicators`` holds the name
    of a term that is 1 in that row, or an integer whose string form is that name.
    """
    dense_terms = {INTERCEPT: lit(1.0), LABEL: label, **numbers}
    names = np.array(list(dense_terms), dtype=object)

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for model_id, model_pdf in batch.groupby("model"):
                dense = model_pdf.iloc[:, 1 : 1 + len(names)]
                tokens = model_pdf.iloc[:, 1 + len(names) :]
                yield _products(names, dense.to_numpy(float), tokens.to_numpy()).assign(
                    model=model_id
                )

    columns = [
        column.alias(f"term_{i}")
        for i, column in enumerate([*dense_terms.values(), *indicators])
    ]
    return (
        df.select(model.alias("model"), *columns)
        .mapInPandas(
            compute_partial_sums,
            "left string, right string, product double, model string",
        )
        .groupBy("model", "left", "right")
        .agg(F.sum("product").alias("product"))
    )


def solve_ridge(products: pd.DataFrame, alpha: float) -> pd.Series:
    """Return the weights, indexed by term, that minimize the sum of squared errors plus an L2 penalty of ``alpha``.

    ``products`` must belong to a single model. The intercept is not penalized.
    """
    if not alpha > 0:
        raise ValueError(f"alpha must be above 0, got {alpha}")
    transposed = products[products["left"] != products["right"]].rename(
        columns={"left": "right", "right": "left"}
    )
    entries = pd.concat([products, transposed]).sort_values(["left", "right"])
    entries = entries[entries["left"] != LABEL]
    is_label = entries["right"] == LABEL
    rhs = entries[is_label].set_index("left")["product"]
    gram = entries[~is_label]

    terms = rhs.index
    row_idx = terms.get_indexer(gram["left"])
    col_idx = terms.get_indexer(gram["right"])
    penalty = np.where(terms == INTERCEPT, 0.0, alpha)
    weights = _conjugate_gradients(
        row_idx, col_idx, gram["product"].to_numpy(), penalty, rhs.to_numpy()
    )
    return pd.Series(weights, terms)


def solve_ridge_per_model(products_df: DataFrame, alpha: float) -> DataFrame:
    """Solve each ``model`` in the output of :func:`sum_products`, returning one ``weight`` per ``term``."""

    def solve_model(pdf: pd.DataFrame) -> pd.DataFrame:
        solution = solve_ridge(pdf, alpha)
        return pd.DataFrame(
            {
                "model": pdf["model"].iloc[0],
                "term": solution.index,
                "weight": solution.to_numpy(),
            }
        )

    return products_df.groupBy("model").applyInPandas(
        solve_model, "model string, term string, weight double"
    )


def _products(names: np.ndarray, dense: np.ndarray, tokens: np.ndarray) -> pd.DataFrame:
    """Compute the dense-dense, dense-indicator and indicator-indicator Gram blocks without a one-hot matrix."""
    flat_codes, unique_tokens = pd.factorize(tokens.ravel())
    indicators = np.array([str(token) for token in unique_tokens], dtype=object)
    codes = flat_codes.reshape(tokens.shape)
    width = max(len(indicators), 1)
    dense_i, dense_j = np.triu_indices(len(names))
    cross_sums = [
        np.bincount(flat_codes, np.repeat(values, codes.shape[1]), len(indicators))
        for values in dense.T
    ]
    token_i, token_j = np.triu_indices(codes.shape[1])
    pairs, counts = np.unique(
        codes[:, token_i] * width + codes[:, token_j], return_counts=True
    )
    blocks = {
        "left": [
            names[dense_i],
            np.repeat(names, len(indicators)),
            indicators[pairs // width],
        ],
        "right": [
            names[dense_j],
            np.tile(indicators, len(names)),
            indicators[pairs % width],
        ],
        "product": [(dense.T @ dense)[dense_i, dense_j], *cross_sums, counts],
    }
    return pd.DataFrame({name: np.concatenate(parts) for name, parts in blocks.items()})


def _conjugate_gradients(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    values: np.ndarray,
    penalty: np.ndarray,
    rhs: np.ndarray,
) -> np.ndarray:
    """Solve a sparse system to within rounding error using Jacobi-preconditioned conjugate gradients.

    A dense matrix would grow quadratically with the vocabulary size.
    """
    size = len(rhs)
    diagonal = (
        np.bincount(row_idx, np.where(row_idx == col_idx, values, 0.0), size) + penalty
    )
    solution, residual = np.zeros(size), rhs.copy()
    direction = residual / diagonal
    norm_sq = residual @ direction
    tolerance = norm_sq * _RELATIVE_TOLERANCE**2
    for _ in range(_STEPS_PER_TERM * size):
        if norm_sq <= tolerance:
            return solution
        matvec = (
            np.bincount(row_idx, values * direction[col_idx], size)
            + penalty * direction
        )
        step_size = norm_sq / (direction @ matvec)
        solution += step_size * direction
        residual -= step_size * matvec
        prev_norm_sq = norm_sq
        norm_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + norm_sq / prev_norm_sq * direction
    raise ArithmeticError(
        "the ridge equations did not converge; check for huge values, or raise alpha"
    )


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
