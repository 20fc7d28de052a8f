"""Incremental refresh of the service table from a stream of zipped feed editions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from buscadence.jobs.refresh import (
    merge_editions,
    refresh_service_table,
    stored_service_table,
)
from buscadence.settings import DEFAULTS, City
from buscadence.sources.editions import EditionStore
from buscadence.streaming.runner import run_foreach_batch


def follow_editions(
    archives_df: DataFrame,
    corridor_stops_df: DataFrame | None,
    output_dir: str,
    city: City = DEFAULTS.city,
) -> DataFrame:
    """Process the available archives, rebuild only the changed feeds, and return the service table.

    Timetables are stored under ``<output_dir>/feeds``, whose ledger also records unreadable
    archives. The service table is stored under ``<output_dir>/service``.
    """
    service_dir = f"{output_dir}/service"

    def process_batch(batch_df: DataFrame) -> None:
        refresh_service_table(
            merge_editions(batch_df, f"{output_dir}/feeds"),
            corridor_stops_df,
            service_dir,
            city,
        )

    run_foreach_batch(archives_df, process_batch, output_dir)
    return stored_service_table(EditionStore(archives_df.sparkSession, service_dir))
