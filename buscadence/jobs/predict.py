"""Predict stage: estimate headways for the bands of planned routes, based on similar routes."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, SparkSession

from buscadence.ml.algorithms import PREDICTION_COL
from buscadence.ml.model import load_model
from buscadence.settings import DEFAULTS, FeatureSpec
from buscadence.sources import files
from buscadence.sources.bands import read_band_csv
from buscadence.sources.tables import (
    repartition_unsplittable_input,
    require_columns,
    write_csv,
)

PREDICTED_HEADWAY = "predicted_headway_s"

_RUN_FOLDERS = "run-" + "[0-9]" * 6


def score_proposals(
    model: Transformer, proposals: DataFrame, spec: FeatureSpec = DEFAULTS.features
) -> DataFrame:
    """Add the predicted headway to a raw batch or streaming DataFrame. No row is dropped or altered."""
    require_columns(proposals, spec.inputs, "the table of proposals")
    return model.transform(proposals.drop(PREDICTED_HEADWAY)).withColumnRenamed(
        PREDICTION_COL, PREDICTED_HEADWAY
    )


def predict(
    spark: SparkSession,
    model_folder: str,
    input_path: str,
    output_path: str | None = None,
    spec: FeatureSpec = DEFAULTS.features,
    single_line: bool = False,
) -> DataFrame:
    """Score the CSV at ``input_path`` with the saved model, and return the CSV written under ``output_path``.

    The output path defaults to the input name with a ``_predicted`` suffix. Each run writes to a new
    numbered folder, which supersedes earlier predictions once it is complete. The stage is therefore
    safe to retry after any interruption, and never deletes anything at a caller-supplied path.
    """
    model = load_model(spark, model_folder)
    output_path = (
        output_path or f"{input_path.rstrip('/').removesuffix('.csv')}_predicted"
    )
    run_paths = files.glob_paths(spark, output_path, _RUN_FOLDERS)
    if files.is_within(spark, output_path, input_path) or run_paths != files.glob_paths(
        spark, output_path, "*"
    ):
        raise FileExistsError(
            f"{output_path} belongs to the input, or holds something other than predictions"
        )

    proposals = read_band_csv(spark, input_path, "proposals", single_line)
    scored = score_proposals(
        model,
        (
            proposals
            if single_line
            else repartition_unsplittable_input(proposals, input_path)
        ),
        spec,
    )
    run_number = int(run_paths[-1].rpartition("-")[2]) + 1 if run_paths else 1
    write_csv(scored, f"{output_path}/run-{run_number:06}")
    return read_predictions(spark, output_path)


def read_predictions(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the predictions from the latest completed run under ``output_path``."""
    for run_path in reversed(files.glob_paths(spark, output_path, _RUN_FOLDERS)):
        if files.is_complete(spark, run_path):
            return read_band_csv(spark, run_path, "predictions")
    raise FileNotFoundError(
        f"no finished predictions at {output_path} (run the predict stage first)"
    )
