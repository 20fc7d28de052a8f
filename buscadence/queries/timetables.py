"""Queries over raw timetable feeds and corridor stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from buscadence.functions.parsing import is_finite
from buscadence.jobs.transform import write_service_table
from buscadence.plans import (
    access,
    feed_checks,
    schedule,
    service,
    stops,
    summaries,
    trips,
)
from buscadence.queries.inputs import build_current_service_table
from buscadence.runtime import materialize, new_scratch_path
from buscadence.settings import DEFAULTS
from buscadence.sources.corridors import read_corridor_stops
from buscadence.sources.gtfs import TRIP_KEY, Timetables
from buscadence.sources.tables import read_table


def service_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform stage and return the stored table of plausible bands."""
    feeds = Timetables.from_parquet(spark, data_dir)
    corridor_stops = read_corridor_stops(spark, data_dir)
    return write_service_table(
        [feeds], corridor_stops, new_scratch_path(spark, "service-table")
    ).table


def stop_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stop coordinates, dropping stops whose latitude or longitude is missing or unparseable."""
    return stops.parse_stop_coordinates(Timetables.from_parquet(spark, data_dir).stops)


def stop_corridor_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stop that has coordinates to the corridor of the nearest corridor stop within 120 metres."""
    return _load_feeds_and_matches(spark, data_dir)[1]


def frequency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse GTFS frequencies into time bands with start hour, day period and numeric headway."""
    return service.parse_frequency_bands(
        Timetables.from_parquet(spark, data_dir).frequencies
    )


def tag_stop_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each scheduled stop visit with its route, arrival time in seconds and corridor."""
    feeds, matches = _load_feeds_and_matches(spark, data_dir)
    return trips.tag_visits(feeds.stop_times, feeds.trips, matches)


def trip_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stop count, duration and terminal stops of each trip."""
    return trips.compute_trip_attributes(
        Timetables.from_parquet(spark, data_dir).stop_times
    )


def shape_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the length of each route shape in kilometres."""
    return trips.compute_shape_lengths(Timetables.from_parquet(spark, data_dir).shapes)


def corridor_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trip's main corridor and share of stop visits on a corridor."""
    feeds, matches = _load_feeds_and_matches(spark, data_dir)
    weighted_visits = trips.join_visits_to_stops(
        feeds.stop_times, trips.compute_stop_weights(matches)
    )
    coverage_df = trips.with_corridor_coverage(
        trips.compute_trip_attributes(feeds.stop_times),
        weighted_visits,
        feeds.stop_times.count(),
    )
    return coverage_df.select(*TRIP_KEY, *trips.COVERAGE_COLUMNS)


def routes_per_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct routes that serve each stop."""
    feeds = Timetables.from_parquet(spark, data_dir)
    return stops.count_routes_per_stop(feeds.stop_times, feeds.trips)


def routes_per_stop_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and estimate distinct routes per stop in bounded memory."""
    feeds = Timetables.from_parquet(spark, data_dir)
    return stops.estimate_routes_per_stop(feeds.stop_times, feeds.trips)


def transfer_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stops in each feed by route count."""
    feeds, matches = _load_feeds_and_matches(spark, data_dir)
    return stops.find_transfer_hubs(
        stops.count_routes_per_stop(feeds.stop_times, feeds.trips), feeds.stops, matches
    )


def trip_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates, route count and distance to the city center of each trip's origin and destination."""
    feeds = Timetables.from_parquet(spark, data_dir)
    attributes = materialize(
        trips.compute_trip_attributes(feeds.stop_times).select(
            *TRIP_KEY, "origin_stop", "dest_stop"
        )
    )
    route_counts = stops.count_routes_per_stop(
        trips.join_visits_to_stops(
            feeds.stop_times, trips.find_terminal_stops(attributes)
        ),
        feeds.trips,
    )
    endpoints_df = trips.with_endpoints(
        attributes,
        route_counts,
        stops.parse_stop_coordinates(feeds.stops),
        DEFAULTS.city,
    )
    return endpoints_df.select(*attributes.columns, *trips.ENDPOINT_COLUMNS)


def trip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each trip's operating area, line type, day type and direction from its codes."""
    feeds = Timetables.from_parquet(spark, data_dir)
    labelled_df = trips.with_labels(feeds.trips, feeds.routes)
    return labelled_df.select(
        *TRIP_KEY, "route_id", *trips.NAME_COLUMNS, *trips.LABEL_COLUMNS
    )


def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full structural profile of every trip before cleaning, including trips without bands."""
    feeds, matches = _load_feeds_and_matches(spark, data_dir)
    return trips.build_trip_profiles(feeds.trips, feeds, matches, DEFAULTS.city)


def implausible_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bands rejected during cleaning, with the validation rules each one fails."""
    return service.find_implausible_bands(Timetables.from_parquet(spark, data_dir))


def feed_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feed, the stops matched to a corridor and the rows dropped by parsing and cleaning."""
    return feed_checks.quality_counts(*_load_feeds_and_matches(spark, data_dir))


def feed_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feed, the unmatched and duplicate keys that would drop or multiply rows in joins."""
    return feed_checks.count_key_violations(Timetables.from_parquet(spark, data_dir))


def feed_hourly_headway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each operator's scheduled service by hour and day type."""
    return summaries.feed_hourly_headway(
        service.service_table(Timetables.from_parquet(spark, data_dir))
    )


def corridor_service_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize route count, headway and scheduled speed by corridor and day period."""
    return summaries.corridor_service_summary(
        build_current_service_table(spark, data_dir)
    )


def route_weekly_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute scheduled departures and headway by route, direction and hour of the week."""
    return schedule.build_weekly_schedule(Timetables.from_parquet(spark, data_dir))


def walkable_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stops, routes and weekly departures of all operators within 400 metres of each corridor stop."""
    corridor_stops = (
        read_table(spark, data_dir, "corridor_stops")
        .select("cp", "py", "px")
        .toDF("place_id", "lat", "lon")
    )
    places = corridor_stops.filter(
        is_finite(col("lat")) & is_finite(col("lon"))
    ).distinct()
    return access.walkable_service(places, Timetables.from_parquet(spark, data_dir))


def _load_feeds_and_matches(
    spark: SparkSession, data_dir: str
) -> tuple[Timetables, DataFrame]:
    feeds = Timetables.from_parquet(spark, data_dir)
    corridor_stops = read_corridor_stops(spark, data_dir)
    return feeds, stops.match_corridors(feeds.stops, corridor_stops)
