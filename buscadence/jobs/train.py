"""Train stage: tune a headway model on a band table and save it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from buscadence.ml.algorithms import get_learner_class
from buscadence.ml.frame import build_feature_frame, report_unusable
from buscadence.ml.model import ModelCard, load_card, load_model, save_model
from buscadence.ml.splits import group_holdout, train_rows
from buscadence.ml.tuning import CrossValidation
from buscadence.runtime import short_methods
from buscadence.settings import DEFAULTS, Settings
from buscadence.sources.tables import read_parquet

# Columns that identify a band. They are passed through to reports and never used as features.
_DESCRIPTIVE_COLUMNS = (
    "band_id",
    "feed_id",
    "route_id",
    "trip_id",
    "route_short_name",
    "route_long_name",
)


@dataclass(frozen=True)
class TrainedModel:
    """A fitted model, its model card, and the usable bands with the train/test ``split`` used to fit it."""

    model: PipelineModel
    card: ModelCard
    bands: DataFrame


def read_band_table(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, "band table (run the transform stage first)")


def split_bands(table: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Build the feature frame for a band table, keeping descriptive columns and adding the holdout ``split``."""
    spec = settings.features
    options = settings.training
    features = build_feature_frame(
        table,
        spec,
        keep=[name for name in _DESCRIPTIVE_COLUMNS if name in table.columns],
    )
    return group_holdout(features, spec.group, options.test_fraction, options.seed)


def validate_tuning_settings(settings: Settings) -> None:
    """Fail fast on an unknown algorithm, an unknown grid parameter or unsupported early stopping."""
    algorithm = settings.training.algorithm
    get_learner_class(algorithm).candidates(settings.training.grids.get(algorithm))
    if settings.training.early_stopping and algorithm != "boosting":
        raise ValueError(f"only boosting can stop early, not {algorithm}")


def tune(table: DataFrame, settings: Settings = DEFAULTS) -> TrainedModel:
    """Hold out test routes, then run a grid search and refit the best candidate on the training routes."""
    validate_tuning_settings(settings)
    bands = split_bands(table, settings)
    report_unusable(table, settings.features)
    training_data = train_rows(bands).select(*settings.features.columns)
    cross_validation = CrossValidation(training_data, settings)
    with short_methods(table.sparkSession):
        return TrainedModel(*cross_validation.tune(settings.training.algorithm), bands)


def train(
    spark: SparkSession,
    table_path: str,
    model_folder: str,
    settings: Settings = DEFAULTS,
) -> TrainedModel:
    """Tune on the table at ``table_path`` and save the model, overwriting the previous one.

    The returned model is reloaded from storage, so callers score with exactly what was persisted.
    """
    tuned = tune(read_band_table(spark, table_path), settings)
    save_model(spark, tuned.model, tuned.card, model_folder)
    return TrainedModel(load_model(spark, model_folder), tuned.card, tuned.bands)


def load_trained_model(
    spark: SparkSession,
    table_path: str,
    model_folder: str,
    settings: Settings = DEFAULTS,
) -> TrainedModel:
    """Load a model that :func:`train` fitted on the same table, and reproduce its train/test split."""
    model = load_model(spark, model_folder)
    card = load_card(spark, model_folder, model)
    split_settings = settings.with_training(
        seed=card.seed, test_fraction=card.test_fraction
    )
    return TrainedModel(
        model, card, split_bands(read_band_table(spark, table_path), split_settings)
    )
