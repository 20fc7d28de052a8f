"""Input data and models shared by several queries."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from buscadence.jobs.train import split_bands
from buscadence.ml.model import ModelCard, fit_model, save_model
from buscadence.ml.splits import train_rows
from buscadence.plans.service import service_table
from buscadence.runtime import new_scratch_path
from buscadence.sources.corridors import read_corridor_stops
from buscadence.sources.gtfs import Timetables
from buscadence.sources.tables import read_table

# Untuned model for queries that do not evaluate hyperparameter tuning.
DEFAULT_RIDGE = ModelCard("ridge", {"alpha": 1.0})


def band_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "band_history")


def load_split_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the usable published bands and assign each to the training or holdout split."""
    return split_bands(band_history(spark, data_dir))


def build_current_service_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the service table from the raw timetables, unmaterialized so Spark can prune joins with unused columns."""
    return service_table(
        Timetables.from_parquet(spark, data_dir), read_corridor_stops(spark, data_dir)
    )


def fit_default_ridge(bands: DataFrame) -> PipelineModel:
    return fit_model(
        train_rows(bands), DEFAULT_RIDGE.algorithm, DEFAULT_RIDGE.parameters
    )


def fit_and_save_default_ridge(bands: DataFrame) -> str:
    """Fit and save the default ridge model, and return its directory."""
    model_dir = new_scratch_path(bands.sparkSession, "model")
    save_model(bands.sparkSession, fit_default_ridge(bands), DEFAULT_RIDGE, model_dir)
    return model_dir
