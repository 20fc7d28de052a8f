"""Queries for each preprocessing step, from the band table to feature vectors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, log

from buscadence.ml import encoding, frame, splits
from buscadence.queries.inputs import band_history, load_split_history
from buscadence.settings import DEFAULTS, FeatureSpec
from buscadence.sources.tables import read_table

_SPEC = DEFAULTS.features
_OPTIONS = DEFAULTS.training
_NUMBERS = replace(_SPEC, categorical=())
_CATEGORIES = replace(_SPEC, numeric=())


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs, 17 typed features and target of each usable band."""
    bands = band_history(spark, data_dir)
    features_df = frame.build_feature_frame(bands, keep=["band_id"])
    frame.report_unusable(bands)
    return features_df


def group_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the split assignment of each band, with a quarter of the routes held out for testing."""
    return load_split_history(spark, data_dir).select("band_id", *_SPEC.group, "split")


def group_holdout_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each route to the train or test split, keeping assignments stable as feeds are added."""
    routes = (
        frame.filter_usable_bands(band_history(spark, data_dir))
        .groupBy(*_SPEC.group)
        .agg(count("*").alias("n_rows"))
    )
    return splits.stable_holdout(
        routes, _SPEC.group, _OPTIONS.test_fraction, _OPTIONS.seed
    )


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and routes per split, along with routes shared between splits, which should be zero."""
    return splits.split_counts(load_split_history(spark, data_dir), _SPEC.group)


def group_k_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training band to one of five similarly sized folds, grouped by route."""
    train_df = splits.train_rows(load_split_history(spark, data_dir)).select(
        "band_id", *_SPEC.group
    )
    return splits.group_folds(train_df, _SPEC.group, _OPTIONS.folds)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the numeric features with the training set medians."""
    bands = load_split_history(spark, data_dir)
    return bands.select(
        "band_id", "split", *_fit_training_encoding(bands, _NUMBERS).imputed()
    )


def feature_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the imputation medians in bounded memory."""
    return encoding.approximate_medians(
        splits.train_rows(load_split_history(spark, data_dir)), _SPEC
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the imputed numeric features using training set statistics."""
    bands = load_split_history(spark, data_dir)
    return bands.select(
        "band_id", "split", *_fit_training_encoding(bands, _NUMBERS).standardized()
    )


def category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set's category levels and their one-hot indices, pooling levels with fewer than 20 rows."""
    return encoding.level_table(
        splits.train_rows(load_split_history(spark, data_dir)),
        _SPEC,
        _OPTIONS.min_level_rows,
    )


def one_hot_infrequent(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the categorical features of the proposals using the training vocabulary."""
    proposals = read_table(spark, data_dir, "band_proposals").select(
        "proposal_id", *_SPEC.categorical
    )
    return _fit_training_encoding(
        load_split_history(spark, data_dir), _CATEGORIES
    ).one_hot(proposals)


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector and log-transformed label of each usable band."""
    bands = load_split_history(spark, data_dir)
    encoded_df = _fit_training_encoding(bands, _SPEC).transform(bands)
    features = vector_to_array(col(encoding.FEATURES_COL)).alias("features")
    return encoded_df.select(
        "band_id", "split", features, log(_SPEC.target).alias("log_headway")
    )


def _fit_training_encoding(bands: DataFrame, spec: FeatureSpec) -> encoding.Encoding:
    return encoding.fit_encoding(
        splits.train_rows(bands), spec, _OPTIONS.min_level_rows
    )
