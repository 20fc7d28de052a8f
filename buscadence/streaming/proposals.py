"""Streaming job that scores the bands of planned routes as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from buscadence.jobs.predict import score_proposals
from buscadence.ml.model import load_model
from buscadence.settings import DEFAULTS, FeatureSpec
from buscadence.streaming.runner import run_available_now


def score_proposal_stream(
    proposals_df: DataFrame,
    model_dir: str,
    output_dir: str,
    spec: FeatureSpec = DEFAULTS.features,
) -> DataFrame:
    """Score the available proposals, append them with their predictions to the output table, and return it.

    The model is loaded once, before the stream starts. Scoring is stateless and needs no shuffle,
    and the file sink's commit log guarantees exactly-once output across restarts.
    """
    spark = proposals_df.sparkSession
    path = f"{output_dir}/scored"
    scored_df = score_proposals(load_model(spark, model_dir), proposals_df, spec)
    run_available_now(
        scored_df.writeStream.format("parquet").option("path", path), output_dir
    )
    return spark.read.schema(scored_df.schema).parquet(path)
