"""Transit accessibility: scheduled service within walking distance of a place, across all operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from buscadence.operators.joins import fact_join, skew_join
from buscadence.operators.spatial import pairs_within_radius
from buscadence.plans.schedule import get_trips_with_direction, build_weekly_schedule
from buscadence.plans.stops import parse_stop_coordinates
from buscadence.plans.trips import join_visits_to_stops
from buscadence.runtime import materialize
from buscadence.sources.gtfs import LINE_KEY, ROUTE_KEY, STOP_KEY, TRIP_KEY, Timetables

WALK_RADIUS_M = 400.0

_POSITION_COLUMNS = ("lat", "lon")
_MEASURES = ("n_stops", "n_routes", "weekly_departures")


def walkable_service(
    places: DataFrame, timetables: Timetables, radius_m: float = WALK_RADIUS_M
) -> DataFrame:
    """Add ``n_stops``, ``n_routes`` and ``weekly_departures`` within ``radius_m`` of each place (``lat``, ``lon``).

    Each line's departures are counted once and in full, regardless of how many nearby stops it serves.
    Metrics are computed once per distinct position, and places without coordinates get zeros.
    """
    stops = (
        parse_stop_coordinates(timetables.stops)
        .filter(col("stop_id").isNotNull())
        .distinct()
    )
    pairs = pairs_within_radius(
        stops,
        places.select(*_POSITION_COLUMNS),
        radius_m,
        lat="stop_lat",
        lon="stop_lon",
    )
    nearby_stops = materialize(pairs.select(*_POSITION_COLUMNS, *STOP_KEY).distinct())

    visits = join_visits_to_stops(
        timetables.stop_times, nearby_stops.select(*STOP_KEY).distinct()
    )
    trip_lines = (
        get_trips_with_direction(timetables).select(*LINE_KEY, "trip_id").distinct()
    )
    line_stops = (
        skew_join(visits, trip_lines, TRIP_KEY).select(*LINE_KEY, "stop_id").distinct()
    )
    nearby_lines = (
        fact_join(nearby_stops, line_stops, STOP_KEY)
        .select(*_POSITION_COLUMNS, *LINE_KEY)
        .distinct()
    )
    departures = (
        build_weekly_schedule(timetables)
        .groupBy(*LINE_KEY)
        .agg(F.sum("departures").alias("departures"))
    )
    service = (
        skew_join(nearby_lines, departures, LINE_KEY, "left")
        .groupBy(*_POSITION_COLUMNS)
        .agg(
            count_distinct(*ROUTE_KEY).alias("n_routes"),
            F.sum("departures").alias("weekly_departures"),
        )
    )
    metrics = (
        nearby_stops.groupBy(*_POSITION_COLUMNS)
        .agg(count("*").alias("n_stops"))
        .join(service, list(_POSITION_COLUMNS), "left")
    )
    return (
        skew_join(places, metrics, _POSITION_COLUMNS, "left")
        .select(*places.columns, *_MEASURES)
        .fillna(0, _MEASURES)
    )
