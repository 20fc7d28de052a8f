"""Fit a separate ridge model and baseline for every feed in a few shared Spark jobs.

There are many feeds and their sizes are highly skewed, so neither a loop over feeds nor one task per feed scales.
Each feed's medians, scales, vocabulary and weights stay in DataFrames and are joined to its bands.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    explode,
    lit,
    log,
    posexplode,
    sort_array,
    struct,
    when,
)

from buscadence.ml import normal_equations as equations
from buscadence.ml.encoding import UNKNOWN_LEVEL, feature_counts, numeric_scales
from buscadence.ml.splits import (
    TEST,
    TRAIN,
    holdout_rows,
    group_holdout_by_key,
    train_rows,
)
from buscadence.operators.joins import skew_join
from buscadence.operators.quantiles import ValueCounts
from buscadence.runtime import materialize
from buscadence.settings import DEFAULTS, FeatureSpec, Settings

_FEED_KEY = ["feed_id"]


def per_feed_errors(
    features_df: DataFrame, settings: Settings = DEFAULTS, alpha: float = 1.0
) -> DataFrame:
    """Split, fit and evaluate each feed of a feature frame independently.

    A feed with a single route has no training bands, so its error metrics are null.
    """
    spec = settings.features
    options = settings.training
    bands = materialize(
        group_holdout_by_key(
            features_df, _FEED_KEY, spec.group, options.test_fraction, options.seed
        )
    )
    encoded_df = materialize(_encode(bands, spec, options.min_level_rows))
    weights_df = materialize(_fit(train_rows(encoded_df), spec, alpha))

    observed = col(spec.target)
    errors_df = (
        _predict(holdout_rows(encoded_df), weights_df, spec)
        .groupBy(*_FEED_KEY)
        .agg(
            avg(F.abs(observed - col("baseline_s"))).alias("baseline_mae_s"),
            avg(F.abs(observed - col("predicted_s"))).alias("model_mae_s"),
        )
    )
    split_counts_df = encoded_df.groupBy(*_FEED_KEY).agg(
        count_if(col("split") == TRAIN).alias("n_train_rows"),
        count_if(col("split") == TEST).alias("n_test_rows"),
    )
    return split_counts_df.join(errors_df, _FEED_KEY, "left")


def _encode(bands: DataFrame, spec: FeatureSpec, min_level_rows: int) -> DataFrame:
    """Standardize numeric features per feed, and add the indicator ``terms`` and the feed's ``baseline_s``."""
    # Treat the target as an extra numeric feature to get each feed's median headway in the same pass.
    stats_spec = replace(spec, numeric=(*spec.numeric, spec.target))
    value_counts = ValueCounts(
        feature_counts(train_rows(bands), stats_spec, _FEED_KEY),
        [*_FEED_KEY, "feature"],
    )
    sorted_scales = sort_array(collect_list(struct("feature", "median", "mean", "sd")))
    scales_df = (
        numeric_scales(value_counts)
        .groupBy(*_FEED_KEY)
        .agg(sorted_scales.alias("scales"))
    )

    levels = array(*(coalesce(name, lit(UNKNOWN_LEVEL)) for name in spec.categorical))
    bands = bands.withColumn("levels", levels.cast("array<string>"))
    frequent_df = value_counts.counts.filter(
        col("level").isNotNull() & (col("n") >= min_level_rows)
    )
    terms_df = _map_levels_to_terms(
        bands,
        frequent_df.withColumn("category", col("feature") - len(stats_spec.numeric)),
    )

    scales = [col("scales")[index] for index in range(len(stats_spec.numeric))]
    standardized = [
        ((coalesce(name, scale["median"]) - scale["mean"]) / scale["sd"]).alias(name)
        for name, scale in zip(spec.numeric, scales[:-1], strict=True)
    ]
    return (
        skew_join(
            skew_join(bands, terms_df, [*_FEED_KEY, "levels"], "left"),
            scales_df,
            _FEED_KEY,
            "left",
        )
        .withColumn("terms", coalesce("terms", array()))
        .select(
            *_FEED_KEY,
            "split",
            spec.target,
            scales[-1]["median"].alias("baseline_s"),
            "terms",
            *standardized,
        )
    )


def _map_levels_to_terms(bands: DataFrame, frequent_df: DataFrame) -> DataFrame:
    """Map each feed's distinct ``levels`` to ``terms``: 'category=level' if frequent, or 'category' if pooled.

    Mapping distinct level combinations avoids joining the bands once per categorical feature.
    """
    combinations_df = bands.select(*_FEED_KEY, "levels").distinct()
    exploded_df = combinations_df.select(
        "*", posexplode("levels").alias("category", "level")
    )
    vocabulary_df = frequent_df.select(
        *_FEED_KEY, "category", "level", col("level").alias("own")
    )
    term = concat_ws("=", col("category").cast("string"), "own")
    return (
        skew_join(exploded_df, vocabulary_df, [*_FEED_KEY, "category", "level"], "left")
        .groupBy(*_FEED_KEY, "levels")
        .agg(sort_array(collect_list(term)).alias("terms"))
    )


def _fit(train_df: DataFrame, spec: FeatureSpec, alpha: float) -> DataFrame:
    """Fit ridge weights, one row per feed and term. Sorting within partitions limits the feeds per Arrow batch."""
    products_df = equations.sum_products(
        train_df.sortWithinPartitions(*_FEED_KEY),
        label=log(spec.target),
        numbers={name: col(name) for name in spec.numeric},
        indicators=[col("terms")[index] for index in range(len(spec.categorical))],
        model=col("feed_id"),
    )
    return equations.solve_ridge_per_model(products_df, alpha).withColumnRenamed(
        "model", "feed_id"
    )


def _predict(bands: DataFrame, weights_df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add ``predicted_s``. A term without a weight, such as a pooled term unseen in training, contributes 0."""
    dense_terms = [equations.INTERCEPT, *spec.numeric]
    slopes_df = weights_df.groupBy(*_FEED_KEY).agg(
        array(
            *(F.sum(when(col("term") == name, col("weight"))) for name in dense_terms)
        ).alias("slopes")
    )
    combinations_df = (
        bands.select(*_FEED_KEY, "terms")
        .distinct()
        .withColumn("term", explode("terms"))
    )
    matched_df = skew_join(combinations_df, weights_df, [*_FEED_KEY, "term"])
    offsets_df = matched_df.groupBy(*_FEED_KEY, "terms").agg(
        F.sum("weight").alias("offset")
    )
    log_prediction = sum(
        (
            col("slopes")[index] * col(name)
            for index, name in enumerate(spec.numeric, 1)
        ),
        col("slopes")[0] + coalesce("offset", lit(0.0)),
    )
    joined_df = skew_join(
        skew_join(bands, offsets_df, [*_FEED_KEY, "terms"], "left"),
        slopes_df,
        _FEED_KEY,
    )
    return joined_df.withColumn("predicted_s", exp(log_prediction))
