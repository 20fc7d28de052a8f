"""Queries that summarize and publish the band table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buscadence.jobs.publish import load_bands, publish_bands
from buscadence.ml.frame import filter_usable_bands
from buscadence.plans import summaries
from buscadence.queries.inputs import band_history
from buscadence.runtime import new_scratch_path, ensure_min_partitions
from buscadence.settings import DEFAULTS


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct routes per feed and in total."""
    return summaries.overview(band_history(spark, data_dir))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first eight bands, with the columns shown at the start of the service report."""
    return summaries.preview(band_history(spark, data_dir))


def band_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the role, missing value count, range and category levels of each model column."""
    return summaries.data_dictionary(band_history(spark, data_dir), DEFAULTS.features)


def band_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the band table as a gzip CSV release and load it back."""
    release_dir = new_scratch_path(spark, "release")
    publish_bands(ensure_min_partitions(band_history(spark, data_dir)), release_dir)
    return load_bands(spark, release_dir)


def hourly_headway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median headway by start hour and day type."""
    return summaries.hourly_headway(filter_usable_bands(band_history(spark, data_dir)))


def hourly_headway_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate headway quartiles by start hour and day type, using bounded memory."""
    return summaries.hourly_headway_approx(
        filter_usable_bands(band_history(spark, data_dir))
    )


def headway_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of scheduled headways in minutes, with 40 equal-width bins."""
    return summaries.headway_histogram(
        filter_usable_bands(band_history(spark, data_dir))
    )


def corridor_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headway box plot statistics for corridor and non-corridor routes."""
    return summaries.corridor_box_stats(
        filter_usable_bands(band_history(spark, data_dir))
    )
