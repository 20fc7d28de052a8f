"""Queries that fit, tune and compare headway models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from buscadence.jobs.train import TrainedModel, train
from buscadence.ml import early_stopping, experiments
from buscadence.ml.algorithms import PREDICTION_COL
from buscadence.ml.evaluation import residuals
from buscadence.ml.frame import build_feature_frame
from buscadence.ml.model import fit_baseline
from buscadence.ml.per_feed import per_feed_errors
from buscadence.ml.splits import TRAIN, train_rows
from buscadence.ml.tuning import CrossValidation
from buscadence.queries.inputs import DEFAULT_RIDGE, band_history, load_split_history
from buscadence.runtime import new_scratch_path
from buscadence.settings import DEFAULTS
from buscadence.sources.tables import table_path


def median_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MAE per split of a baseline that always predicts the median training headway."""
    bands = load_split_history(spark, data_dir)
    return (
        residuals(fit_baseline(train_rows(bands)), bands)
        .groupBy("split")
        .agg(
            count("*").alias("n_rows"),
            F.min(PREDICTION_COL).alias(PREDICTION_COL),
            avg(F.abs("residual_s")).alias("mae_s"),
        )
    )


def ridge_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of the ridge model fitted on log headway."""
    return experiments.ridge_terms(
        _load_training_set(spark, data_dir), **DEFAULT_RIDGE.parameters
    )


def lasso_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso path, showing which coefficients stay nonzero as the penalty increases."""
    return experiments.lasso_path(_load_training_set(spark, data_dir))


def grouped_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error of each ridge penalty on each route-grouped fold, flagging the best penalty."""
    cv = CrossValidation(_load_training_set(spark, data_dir))
    return cv.score_table(cv.search("ridge"))


def train_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the train stage with ridge regression and score every band with the saved model."""
    return _train_and_score(spark, data_dir, "ridge", alpha="double")


def train_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the train stage with lasso regression and score every band with the saved model."""
    return _train_and_score(spark, data_dir, "lasso", alpha="double")


def train_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the train stage with a decision tree and score every band with the saved model."""
    return _train_and_score(spark, data_dir, "arvore", max_depth="int")


def train_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the train stage with a random forest and score every band with the saved model."""
    return _train_and_score(spark, data_dir, "floresta", min_leaf_rows="int")


def train_headway_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the train stage with the default boosted trees and score every band with the saved model."""
    return _train_and_score(
        spark, data_dir, "boosting", learning_rate="double", max_leaves="int"
    )


def train_early_stopped_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the train stage with early stopping, score every band with the saved model and report its tree count."""
    trained = _train(spark, data_dir, "boosting", stop_early=True)
    is_validation = (col("split") == TRAIN) & early_stopping.held_back(
        train_rows(trained.bands), DEFAULTS
    )
    metric_types = {"best_round": "int", "n_trees": "int", "validation_loss": "double"}
    return residuals(trained.model, trained.bands).select(
        "band_id",
        "split",
        is_validation.alias("held_back"),
        "observed_s",
        PREDICTION_COL,
        *_model_card_columns(
            trained,
            learning_rate="double",
            max_leaves="int",
            cv_mae_s="double",
            **metric_types,
        ),
    )


def boosting_early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss after each boosting round, until it stops improving on the validation routes."""
    return experiments.boosting_curve(_load_training_set(spark, data_dir))


def per_feed_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a separate ridge model and baseline for each feed and return their test errors."""
    return per_feed_errors(build_feature_frame(band_history(spark, data_dir)))


def algorithm_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all five algorithms, tuned on the same split and folds, with each other and the baseline."""
    return experiments.compare_algorithms(load_split_history(spark, data_dir))


def split_leakage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure data leakage by comparing a random split with a route-grouped split."""
    features_df = build_feature_frame(band_history(spark, data_dir), keep=["band_id"])
    return experiments.compare_split_schemes(features_df, "band_id")


def log_target_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training on log headway with training on headway in seconds."""
    return experiments.compare_target_scales(load_split_history(spark, data_dir))


def corridor_feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much accuracy the model loses without corridor data."""
    return experiments.corridor_ablation(load_split_history(spark, data_dir))


def _load_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_rows(load_split_history(spark, data_dir)).select(
        *DEFAULTS.features.columns
    )


def _train(
    spark: SparkSession, data_dir: str, algorithm: str, stop_early: bool = False
) -> TrainedModel:
    settings = DEFAULTS.with_training(algorithm=algorithm, early_stopping=stop_early)
    return train(
        spark,
        table_path(data_dir, "band_history"),
        new_scratch_path(spark, "model"),
        settings,
    )


def _train_and_score(
    spark: SparkSession, data_dir: str, algorithm: str, **parameter_types: str
) -> DataFrame:
    trained = _train(spark, data_dir, algorithm)
    card_columns = _model_card_columns(trained, **parameter_types, cv_mae_s="double")
    return residuals(trained.model, trained.bands).select(
        "band_id", "split", "observed_s", PREDICTION_COL, *card_columns
    )


def _model_card_columns(trained: TrainedModel, **column_types: str) -> list[Column]:
    card_values = {
        **trained.card.parameters,
        **trained.card.findings,
        "cv_mae_s": trained.card.cv_mae_s,
    }
    return [
        lit(card_values[name]).cast(dtype).alias(name)
        for name, dtype in column_types.items()
    ]
