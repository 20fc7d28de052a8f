"""Fit, save and load individual headway models."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buscadence.functions import sql_text as sql
from buscadence.ml.algorithms import PREDICTION_COL, Parameters, get_learner_class
from buscadence.ml.encoding import fit_encoding
from buscadence.operators.quantiles import ValueCounts
from buscadence.settings import DEFAULTS, FeatureSpec, Settings
from buscadence.sources import files
from buscadence.sources.tables import write_json_document


@dataclass(frozen=True)
class ModelCard:
    """Saved model metadata: model selection results, holdout settings and ``findings`` such as the tree count."""

    algorithm: str
    parameters: Mapping[str, Any]
    cv_mae_s: float | None = None
    seed: int = DEFAULTS.training.seed
    test_fraction: float = DEFAULTS.training.test_fraction
    findings: Mapping[str, Any] = field(default_factory=dict)


def fit_model(
    train_df: DataFrame,
    algorithm: str,
    parameters: Parameters | None = None,
    settings: Settings = DEFAULTS,
) -> PipelineModel:
    """Fit preprocessing and one regressor on ``train_df``, without hyperparameter tuning."""
    learner = get_learner_class(algorithm, settings.training.early_stopping)
    encoding = fit_encoding(
        train_df, settings.features, settings.training.min_level_rows
    )
    return learner(
        learner.arrange(train_df, encoding.n_rows, settings), encoding, settings
    ).fit(**parameters or {})


def fit_baseline(
    train_df: DataFrame, spec: FeatureSpec = DEFAULTS.features
) -> PipelineModel:
    """Fit a baseline that always predicts the median training headway, the constant that minimizes MAE."""
    summary = ValueCounts.of(train_df, [], col(spec.target)).quantiles([0.5]).collect()
    if not summary:
        raise ValueError("there are no training rows to take the median of")
    median = sql.double(summary[0].quantiles[0])
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, {median} AS {PREDICTION_COL} FROM __THIS__"
            )
        ]
    )


def save_model(
    spark: SparkSession, model: PipelineModel, card: ModelCard, path: str
) -> None:
    """Save ``model`` and its model card under ``path``, overwriting any existing ones."""
    model.write().overwrite().save(
        files.validate_overwrite_path(spark, f"{path}/pipeline")
    )
    write_json_document(
        spark, {"model_uid": model.stages[-1].uid, **asdict(card)}, f"{path}/card"
    )


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    return PipelineModel.load(
        files.require_path(
            spark, f"{path}/pipeline", "saved model (run the train stage first)"
        )
    )


def load_card(spark: SparkSession, path: str, model: PipelineModel) -> ModelCard:
    """Load the model card under ``path`` and verify that it matches ``model``, loaded from the same path."""
    text = (
        spark.read.text(
            files.require_path(spark, f"{path}/card", "model card"), wholetext=True
        )
        .first()
        .value
    )
    fields = json.loads(text)
    if fields.pop("model_uid") != model.stages[-1].uid:
        raise ValueError(
            f"saving the model at {path} was interrupted; run the train stage again"
        )
    return ModelCard(**fields)
