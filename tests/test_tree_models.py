"""Test tree models using holdout accuracy and exact invariants, since they have no closed-form solution."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit, spark_partition_id
from buscadence.jobs.train import tune
from buscadence.ml import algorithms
from buscadence.ml.algorithms import ALGORITHMS, Boosting, get_learner_class
from buscadence.ml.early_stopping import find_stopping_point
from buscadence.ml.encoding import FEATURES_COL, fit_encoding
from buscadence.ml.model import ModelCard, fit_model, load_model, save_model
from buscadence.ml.splits import train_rows
from buscadence.queries import models
from buscadence.runtime import materialize, short_methods
from buscadence.settings import FeatureSpec, Settings
from tests.support import assert_same_rows, configured

HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"


def test_unknown_algorithm_error_lists_valid_choices():
    with pytest.raises(ValueError, match="ridge, lasso, arvore, floresta, boosting"):
        get_learner_class("guesswork")


def test_grids_expand_to_candidates():
    boosting = ALGORITHMS["boosting"]
    assert [tuple(c.values()) for c in boosting.candidates()] == [
        (0.05, 15),
        (0.05, 31),
        (0.1, 15),
        (0.1, 31),
    ]
    assert boosting.candidates({}) == [{}]
    with pytest.raises(ValueError, match="alpha"):
        boosting.candidates({"alpha": [1.0]})


def test_second_tree_adds_residual_scaled_by_learning_rate(spark):
    df = (
        spark.range(400)
        .selectExpr("id % 2 AS a", "id div 2 % 2 AS b")
        .selectExpr("*", "exp(8 * a + 2 * b) AS y")
    )
    settings = Settings(features=FeatureSpec(("a", "b"), (), "y", ("a",)))
    model = fit_model(
        df, "boosting", {"learning_rate": 0.1, "max_leaves": 2, "trees": 2}, settings
    )
    # The first stump splits on column a and leaves a residual of exactly 1 or -1.
    log_predictions_df = (
        model.transform(df).selectExpr("a", "b", "ln(predicted_s)").distinct()
    )
    assert_same_rows(
        log_predictions_df.collect(),
        [(0, 0, 0.9), (0, 1, 1.1), (1, 0, 8.9), (1, 1, 9.1)],
    )


def test_stopping_point_ignores_ties_and_improvements_beyond_patience():
    assert find_stopping_point([3, 2, 2, 2.5, 1], patience=2) == (1, 3)
    assert find_stopping_point([3, 4, 2, 2.5], patience=2) == (2, 3)


@pytest.mark.parametrize(
    ("algorithm", "parameters"),
    [
        ("boosting", {"trees": 3}),
        ("arvore", {"max_depth": 4}),
        ("floresta", {"trees": 3, "max_depth": 4}),
    ],
)
def test_slot_pairing_reduces_feature_count_without_changing_predictions(
    spark, tmp_path, algorithm, parameters
):
    df = spark.range(2000).selectExpr(
        "id",
        "id % 5 AS x",
        "if(id < 10, 'rare', string(nullif(id % 8, 0))) AS kind",
        "string(id div 8 % 2) AS side",
        "exp(id % 5 / 7 + sin(id % 8) + id div 8 % 2 + if(id < 10, 3, 0) + sin(id) / 9) AS y",
    )
    settings = Settings(features=FeatureSpec(("x",), ("kind", "side"), "y", ("id",)))
    baseline_model = fit_model(df, algorithm, parameters, settings)
    with mock.patch.object(algorithms, "_FEWEST_ROWS_TO_PAIR_SLOTS", 2000):
        fitted_model = fit_model(df, algorithm, parameters, settings)
    save_model(spark, fitted_model, ModelCard(algorithm, parameters), str(tmp_path))
    paired_model = load_model(spark, str(tmp_path))
    assert [
        Boosting.regressor_of(model).numFeatures
        for model in (baseline_model, paired_model)
    ] == [12, 7]
    scoring_df = df.union(df.where("kind = 'rare'").withColumn("kind", lit("unseen")))
    assert_same_rows(
        paired_model.transform(scoring_df).collect(),
        baseline_model.transform(scoring_df).collect(),
    )


def test_large_training_sets_are_evenly_partitioned_and_clustered_by_route(spark):
    df = spark.range(100_000).selectExpr(
        "if(id < 50000, NULL, id % 1000) AS route", "id % 7 AS position", "1D AS y"
    )
    settings = Settings(features=FeatureSpec(("position",), (), "y", ("route",)))
    arranged_pdf, repartitioned_pdf = (
        Boosting.arrange(input_df, 100_000, settings)
        .withColumn("task", spark_partition_id())
        .toArrow()
        .to_pandas()
        for input_df in (df, df.repartition(3))
    )
    pd.testing.assert_frame_equal(arranged_pdf, repartitioned_pdf)
    input_pdf = df.toArrow().to_pandas().fillna(-1)
    assert (
        arranged_pdf[df.columns].fillna(-1).value_counts().to_dict()
        == input_pdf.value_counts().to_dict()
    )
    assert arranged_pdf.route.fillna(-1).diff().ne(0).sum() < 1_500
    assert np.ptp(arranged_pdf.task.value_counts()) <= 256


def predict_with_both_partitionings(spark, early_stopping):
    """Yield predictions from a small boosted model trained with the small-input, then large-input, partitioning."""
    df = spark.range(2000).selectExpr(
        "id div 20 AS route", "id % 20 AS hour", "sin(id div 20) AS length"
    )
    df = df.selectExpr("*", "exp(sin(hour) + length + sin(route * hour) / 9) AS y")
    settings = Settings(features=FeatureSpec(("hour", "length"), (), "y", ("route",)))
    for min_rows in (2001, 2000):
        with mock.patch.object(algorithms, "_FEWEST_ROWS_TO_ORDER", min_rows):
            model = fit_model(
                df,
                "boosting",
                {"trees": 3},
                settings.with_training(early_stopping=early_stopping),
            )
        yield model.transform(df).collect()


def test_route_ordering_does_not_change_boosting_predictions(spark):
    assert_same_rows(*predict_with_both_partitionings(spark, early_stopping=False))


def test_route_ordering_does_not_change_predictions_with_early_stopping(spark):
    assert_same_rows(*predict_with_both_partitionings(spark, early_stopping=True))


def capture_method_limits(module, func):
    """Return the result of ``func`` and the codegen method size limit at each ``materialize`` call in ``module``."""
    limits = []

    def materialize_spy(df):
        limits.append(df.sparkSession.conf.get(HUGE_METHOD_LIMIT_KEY))
        return materialize(df)

    with mock.patch.object(module, "materialize", materialize_spy):
        return func(), limits


def test_short_methods_unsets_limit_on_failure_and_preserves_explicit_limit(spark):
    with pytest.raises(ZeroDivisionError), short_methods(spark):
        raise ZeroDivisionError
    assert spark.conf.get(HUGE_METHOD_LIMIT_KEY, None) is None
    other_session = spark.newSession()
    with configured(other_session, {HUGE_METHOD_LIMIT_KEY: "9000"}):
        with short_methods(other_session):
            assert other_session.conf.get(HUGE_METHOD_LIMIT_KEY) == "9000"
        assert other_session.conf.get(HUGE_METHOD_LIMIT_KEY) == "9000"
