"""Early stopping for gradient boosting: validation split, stopping criterion and ensemble truncation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame

from buscadence.ml.splits import in_group_sample
from buscadence.settings import Settings

VALIDATION_FRACTION = 0.1
# Stop after this many consecutive boosting rounds without a new best validation loss.
PATIENCE = 10


def held_back(train_df: DataFrame, settings: Settings) -> Column:
    """Return a predicate that selects the training routes held out for validation."""
    return in_group_sample(
        train_df, settings.features.group, VALIDATION_FRACTION, settings.training.seed
    )


def find_stopping_point(
    losses: Sequence[float], patience: int = PATIENCE
) -> tuple[int, int]:
    """Return the index of the best loss seen before stopping (the earliest on ties) and the stopping index."""
    best_index = 0
    for index, loss in enumerate(losses):
        if loss < losses[best_index]:
            best_index = index
        elif index - best_index >= patience:
            return best_index, index
    return best_index, len(losses) - 1


def truncate_ensemble(booster: GBTRegressionModel, n_trees: int) -> GBTRegressionModel:
    """Return a copy of ``booster`` with only its first ``n_trees`` trees.

    Calls the public JVM constructor directly because PySpark does not wrap it.
    """
    java_model = booster._java_obj
    constructor_args = (
        booster.uid,
        java_model.trees()[:n_trees],
        java_model.treeWeights()[:n_trees],
    )
    truncated_model = GBTRegressionModel(
        booster._new_java_obj(java_model.getClass().getName(), *constructor_args)
    )
    booster._copyValues(truncated_model)._transfer_params_to_java()
    return truncated_model
