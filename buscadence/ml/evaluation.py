"""Error metrics and residuals for fitted models. Works with any model that adds ``predicted_s``; does no training.

A residual is observed minus predicted headway, so a positive one means less service than expected.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    floor,
    inline,
    lit,
    rint,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from buscadence.ml.algorithms import PREDICTION_COL
from buscadence.operators.distributions import box_stats
from buscadence.operators.quantiles import exact_medians
from buscadence.operators.ranking import top_k, top_k_per_group
from buscadence.settings import DEFAULTS, FeatureSpec
from buscadence.sources.gtfs import ROUTE_KEY

# Estimator labels used in reports.
BASELINE, MODEL = "baseline", "modelo"
METRICS = ("mae_s", "rmse_s", "mape", "r2")
UNDERSERVED_COLUMNS = (
    "route_short_name",
    "route_long_name",
    "start_hour",
    "observed_min",
    "expected_min",
    "residual_s",
)


def regression_metrics(observed: Column, predicted: Column) -> list[Column]:
    """Return aggregate expressions for ``n_rows`` and the four :data:`METRICS`.

    ``mape`` is a fraction, and null if any observation is 0. If all observations are equal, ``r2`` is
    1 for a perfect fit and 0 otherwise.
    """
    error = observed - predicted
    mse = avg(error * error)
    is_constant = F.min(observed) == F.max(observed)
    raw_r2 = 1 - try_divide(mse, var_pop(observed))
    r2 = when(is_constant, (mse == 0).cast("double")).otherwise(raw_r2)
    return [
        count("*").alias("n_rows"),
        avg(F.abs(error)).alias("mae_s"),
        sqrt(mse).alias("rmse_s"),
        when(
            count_if(observed == 0) == 0, avg(F.abs(try_divide(error, observed)))
        ).alias("mape"),
        r2.alias("r2"),
    ]


def with_residuals(
    scored_df: DataFrame, spec: FeatureSpec = DEFAULTS.features
) -> DataFrame:
    """Rename the target column of scored rows to ``observed_s`` and add ``residual_s``."""
    observed = col(spec.target)
    others = [
        name for name in scored_df.columns if name not in (spec.target, PREDICTION_COL)
    ]
    return scored_df.select(
        *others,
        observed.alias("observed_s"),
        PREDICTION_COL,
        (observed - col(PREDICTION_COL)).alias("residual_s"),
    )


def residuals(
    model: Transformer, bands: DataFrame, spec: FeatureSpec = DEFAULTS.features
) -> DataFrame:
    """Score ``bands`` and return them with the observed headway, predicted headway and residual."""
    return with_residuals(model.transform(bands), spec)


def metrics_by_split(
    model: Transformer, bands: DataFrame, spec: FeatureSpec = DEFAULTS.features
) -> DataFrame:
    return (
        model.transform(bands)
        .groupBy("split")
        .agg(*regression_metrics(col(spec.target), col(PREDICTION_COL)))
    )


def compare_to_baseline(
    model: Transformer,
    baseline: Transformer,
    bands: DataFrame,
    spec: FeatureSpec = DEFAULTS.features,
) -> DataFrame:
    """Compute model and baseline metrics for each split in one pass over ``bands``."""
    predictions = create_map(lit(BASELINE), "baseline_s", lit(MODEL), PREDICTION_COL)
    return (
        _score_model_and_baseline(model, baseline, bands)
        .select(
            "split", spec.target, explode(predictions).alias("estimator", "estimate")
        )
        .groupBy("estimator", "split")
        .agg(*regression_metrics(col(spec.target), col("estimate")))
    )


def pivot_comparison(comparison_df: DataFrame) -> DataFrame:
    """Pivot the output of :func:`compare_to_baseline` to one row per split and one column per estimator and metric."""
    return comparison_df.groupBy("split", "n_rows").agg(
        *(
            F.max(when(col("estimator") == estimator, col(metric))).alias(
                f"{prefix}_{metric}"
            )
            for prefix, estimator in (("baseline", BASELINE), ("model", MODEL))
            for metric in METRICS
        )
    )


def metrics_by_segment(
    model: Transformer,
    baseline: Transformer,
    bands: DataFrame,
    spec: FeatureSpec = DEFAULTS.features,
) -> DataFrame:
    """Compute errors by start hour and by raw categorical level, since an overall average can hide weak segments."""
    levels = {"start_hour": col("start_hour").cast("bigint")} | {
        name: col(name) for name in spec.categorical
    }
    segments = array(
        *(
            struct(lit(name).alias("feature"), level.cast("string").alias("level"))
            for name, level in levels.items()
        )
    )
    return (
        with_residuals(_score_model_and_baseline(model, baseline, bands), spec)
        .select("observed_s", "baseline_s", "residual_s", inline(segments))
        .groupBy("feature", "level")
        .agg(
            count("*").alias("n_rows"),
            avg(F.abs("residual_s")).alias("model_mae_s"),
            avg("residual_s").alias("mean_residual_s"),
            avg(F.abs(col("observed_s") - col("baseline_s"))).alias("baseline_mae_s"),
        )
    )


def median_errors_by_feed(
    model: Transformer,
    baseline: Transformer,
    bands: DataFrame,
    spec: FeatureSpec = DEFAULTS.features,
    n_bands: int = 0,
) -> DataFrame:
    """Compute median errors per feed. Medians are robust to the outliers that one misplaced stop can cause.

    Nearly every band has a distinct error value, so pass an estimate of ``n_bands`` to keep tasks small.
    """
    measures = {
        "median_residual_s": col("residual_s"),
        "model_error_s": F.abs("residual_s"),
        "baseline_error_s": F.abs(col("observed_s") - col("baseline_s")),
    }
    return exact_medians(
        with_residuals(_score_model_and_baseline(model, baseline, bands), spec),
        ["feed_id"],
        measures,
        n_bands,
    )


def residual_box_stats(residuals_df: DataFrame) -> DataFrame:
    """Compute box plot statistics of the residuals by period of the day."""
    return box_stats(residuals_df, ["day_period"], col("residual_s"), suffix="_s")


def observed_vs_predicted(residuals_df: DataFrame) -> DataFrame:
    """Compute a 2D histogram of observed versus predicted headway with one-minute bins."""
    observed = floor(col("observed_s") / 60)
    predicted = floor(col(PREDICTION_COL) / 60)
    bins = residuals_df.groupBy(
        observed.alias("observed_min"), predicted.alias("predicted_min")
    )
    return bins.agg(count("*").alias("n_rows"))


def underserved_bands(residuals_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` bands with the largest residuals, with observed and expected headway in minutes.

    Ties are broken by the lowest ``band_id`` or, if that column is absent, by the lowest feed, trip, hour,
    headway and route. The results are candidates for review, not proof of inadequate service.
    """
    id_cols = ["band_id", "feed_id", "trip_id", "start_hour", "observed_s", "route_id"]
    tiebreakers = [name for name in id_cols if name in residuals_df.columns]
    return top_k(residuals_df, [desc("residual_s"), *tiebreakers], k).withColumns(
        {
            "start_hour": col("start_hour").cast("int"),
            "observed_min": round_half_even(col("observed_s") / 60, 1),
            "expected_min": round_half_even(col(PREDICTION_COL) / 60, 1),
        }
    )


def underserved_routes(residuals_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` routes with the largest positive mean residual in each feed."""
    routes_df = residuals_df.groupBy(*ROUTE_KEY).agg(
        F.min("route_long_name").alias("route_long_name"),
        count("*").alias("n_rows"),
        *(
            avg(name).alias(f"mean_{name}")
            for name in ("observed_s", PREDICTION_COL, "residual_s")
        ),
    )
    underserved_df = routes_df.filter(col("mean_residual_s") > 0)
    ranked_df = top_k_per_group(
        underserved_df, ["feed_id"], [desc("mean_residual_s"), "route_id"], k
    )
    return ranked_df.select("feed_id", "place", *routes_df.columns[1:])


def round_half_even(value: Column, decimals: int) -> Column:
    """Round as NumPy does: scale, round half to even, and scale back."""
    return rint(value * 10**decimals) / 10**decimals


def _score_model_and_baseline(
    model: Transformer, baseline: Transformer, bands: DataFrame
) -> DataFrame:
    return model.transform(
        baseline.transform(bands).withColumnRenamed(PREDICTION_COL, "baseline_s")
    )
