"""Queries over polled snapshots of the active fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buscadence.jobs.extract import stage_snapshots
from buscadence.plans import fleet, moves
from buscadence.plans import observed_headways as tracking
from buscadence.plans.service import service_table
from buscadence.runtime import materialize, new_scratch_path, ensure_min_partitions
from buscadence.sources.corridors import read_corridor_stops
from buscadence.sources.gtfs import Timetables
from buscadence.sources.snapshots import read_polls, stream_polls
from buscadence.sources.tables import table_path
from buscadence.streaming import fleet as streams


def fleet_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active buses per feed and minute."""
    return fleet.fleet_size(_load_polls(spark, data_dir))


def fleet_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the snapshots as one flat table of vehicle counts per route and direction, and return it."""
    return stage_snapshots(
        spark, _source(data_dir), new_scratch_path(spark, "snapshots")
    ).entries


def fleet_route_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean number of active buses by route, direction, day class and hour."""
    return fleet.route_supply(
        materialize(
            fleet.current_snapshots(fleet.route_counts(_load_polls(spark, data_dir)))
        )
    )


def scheduled_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed number of active buses with the number the timetable requires."""
    scheduled = service_table(Timetables.from_parquet(spark, data_dir))
    return fleet.scheduled_vs_actual(fleet_route_supply(spark, data_dir), scheduled)


def observed_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare headways reconstructed from vehicle positions with the scheduled headways."""
    return tracking.compute_observed_headways(
        _load_polls(spark, data_dir), Timetables.from_parquet(spark, data_dir)
    )


def vehicle_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plausible moves between consecutive polls for each bus in ``fleet_tracks``."""
    return moves.build_vehicle_moves(_load_tracks(spark, data_dir))


def mark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute when each bus in ``fleet_tracks`` passed each kilometre mark on each shape of its route."""
    return tracking.compute_passages(
        _load_tracks(spark, data_dir), Timetables.from_parquet(spark, data_dir)
    )


def tracked_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute :func:`observed_headways` from the high-frequency polls in ``fleet_tracks``."""
    return tracking.compute_observed_headways(
        _load_tracks(spark, data_dir), Timetables.from_parquet(spark, data_dir)
    )


def tracking_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the usable and discarded vehicle observations in ``fleet_tracks``, by feed and discard reason."""
    return tracking.count_tracking_outcomes(
        _load_tracks(spark, data_dir), Timetables.from_parquet(spark, data_dir)
    )


def fleet_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the polls as a stream and return the history, one row per poll."""
    history = streams.collect_history(
        _load_poll_stream(spark, data_dir), new_scratch_path(spark, "fleet-history")
    )
    return history.select(
        "poll_id", "feed_id", "file_name", "snapshot_at", "readable", "vehicles"
    )


def fleet_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the poll stream and return the latest snapshot for each feed and minute."""
    return streams.upsert_snapshots(
        _load_poll_stream(spark, data_dir), new_scratch_path(spark, "fleet-snapshots")
    )


def fleet_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the poll stream into hourly statistics of active buses."""
    return streams.track_hourly_fleet(
        _load_poll_stream(spark, data_dir), new_scratch_path(spark, "fleet-hourly")
    )


def fleet_corridor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the poll stream into vehicle observation counts per corridor and hour."""
    return streams.count_corridor_sightings(
        _load_poll_stream(spark, data_dir),
        read_corridor_stops(spark, data_dir),
        new_scratch_path(spark, "fleet-corridors"),
    )


def _source(data_dir: str) -> str:
    return table_path(data_dir, "fleet_snapshots")


def _load_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_polls(spark, _source(data_dir)))


def _load_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_polls(spark, table_path(data_dir, "fleet_tracks"))
    )


def _load_poll_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_polls(spark, _source(data_dir))
