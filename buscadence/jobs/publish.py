"""Publish stage: export a snapshot of a band table as a release that can be read without Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from buscadence.plans.summaries import data_dictionary
from buscadence.settings import DEFAULTS, FeatureSpec
from buscadence.sources import files
from buscadence.sources.bands import read_band_csv
from buscadence.sources.tables import write_csv, write_summary_csv


def publish_bands(bands: DataFrame, folder: str) -> None:
    """Write ``bands`` as gzip CSV under ``folder``, overwriting any previous release."""
    write_csv(bands, f"{folder}/bands", compression="gzip")


def publish_dictionary(
    bands: DataFrame, folder: str, spec: FeatureSpec = DEFAULTS.features
) -> None:
    """Write the data dictionary for a release. Category levels are serialized as a JSON array."""
    dictionary = data_dictionary(bands, spec).withColumn("levels", to_json("levels"))
    write_summary_csv(
        dictionary, f"{folder}/dictionary", ["column_role", "column_name"]
    )


def load_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Read the release under ``folder`` with its declared schema. Raise if it is missing or partially written."""
    if not files.is_complete(spark, f"{folder}/bands"):
        raise FileNotFoundError(f"no complete release found at {folder}")
    return read_band_csv(spark, f"{folder}/bands", "release")
