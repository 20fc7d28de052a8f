"""Queries over zipped feed editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buscadence.jobs.extract import stage_archives
from buscadence.jobs.refresh import backfill_editions
from buscadence.plans.edition_changes import headway_changes
from buscadence.runtime import materialize, new_scratch_path, ensure_min_partitions
from buscadence.sources import archives
from buscadence.sources.corridors import read_corridor_stops
from buscadence.sources.tables import table_path
from buscadence.streaming.service_table import follow_editions


def extract_feed_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every archive as eight text tables and return a summary of each archive's contents."""
    return stage_archives(
        spark, _source(data_dir), new_scratch_path(spark, "staged-feeds")
    )


def gtfs_zip_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw text of every field in every readable archive."""
    return archives.fields(
        archives.unpack(
            ensure_min_partitions(archives.read_archives(spark, _source(data_dir)))
        )
    )


def feed_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archives into stored tables over two runs and return the current frequencies."""
    backlog = archives.read_archives(spark, _source(data_dir))
    store = backfill_editions(backlog, new_scratch_path(spark, "current-feeds"), runs=2)
    return store.member("frequencies").drop("extra_fields")


def feed_edition_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headways that each republished edition added, removed or changed."""
    members = ["frequencies"]
    chunks = materialize(
        archives.unpack(
            ensure_min_partitions(archives.read_archives(spark, _source(data_dir))),
            members,
        )
    )
    return headway_changes(
        editions=archives.verdicts(chunks).filter(col("problem").isNull()),
        frequencies=archives.records(
            chunks.filter(col("member").isin(members)), members
        ),
    )


def service_table_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the archives as a stream and return the service table of each feed's current edition."""
    archive_stream = archives.stream_archives(spark, _source(data_dir))
    return follow_editions(
        archive_stream,
        read_corridor_stops(spark, data_dir),
        new_scratch_path(spark, "editions"),
    )


def _source(data_dir: str) -> str:
    return table_path(data_dir, "feed_archives")
