"""The service table: one row per route, direction and time band, with 17 features and the headway."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from buscadence.functions import labels
from buscadence.functions.parsing import (
    prevalidated_service_seconds,
    is_number,
    is_service_time,
)
from buscadence.operators.joins import fan_out_join, skew_join
from buscadence.plans.stops import match_corridors
from buscadence.plans.trips import build_trip_profiles
from buscadence.settings import DEFAULTS, City
from buscadence.sources.gtfs import TRIP_KEY, Timetables

# Scheduled speeds outside this range, in km/h, are data entry errors.
PLAUSIBLE_SPEED_KMH = (1, 80)

SERVICE_SCHEMA = """
    feed_id string, trip_id string, route_id string, service_id string, direction_id string, shape_id string,
    n_stops bigint, start_s double, end_s double, origin_stop string, dest_stop string, duration_min double,
    length_km double, corridor_share double, main_corridor string,
    route_short_name string, route_long_name string,
    origin_lat double, origin_lon double, origin_routes bigint,
    dest_lat double, dest_lon double, dest_routes bigint,
    origin_center_km double, dest_center_km double, speed_kmh double, stops_per_km double,
    operating_area string, line_type string, day_type string, direction string,
    start_hour int, day_period string, headway_s double
"""


def parse_frequency_bands(frequencies: DataFrame) -> DataFrame:
    """Parse each frequency row with a valid start time and headway into a band, assigned to its start hour only."""
    start = col("start_time")
    headway = col("headway_secs")
    start_hour = labels.clock_hour(prevalidated_service_seconds(start))
    return (
        frequencies.filter(is_service_time(start) & is_number(headway))
        .withColumns(
            {"start_hour": start_hour, "headway_s": headway.try_cast("double")}
        )
        .select(
            *TRIP_KEY,
            "start_hour",
            labels.day_period(col("start_hour")).alias("day_period"),
            "headway_s",
        )
    )


def build_candidate_bands(
    timetables: Timetables, matches: DataFrame, city: City = DEFAULTS.city
) -> DataFrame:
    """Join each trip profile to its frequency bands, without applying the plausibility rules.

    Most trips are scheduled individually and have no bands, so they are filtered out before the
    profiles are built. The fan-out join to bands runs last.
    """
    frequency_trips = skew_join(
        timetables.trips,
        timetables.frequencies.select(*TRIP_KEY).distinct(),
        TRIP_KEY,
        "left_semi",
    )
    profiles = build_trip_profiles(frequency_trips, timetables, matches, city)
    return fan_out_join(
        profiles, parse_frequency_bands(timetables.frequencies), TRIP_KEY
    )


def get_plausibility_rules() -> dict[str, Column]:
    """Return the predicates a valid band must satisfy, keyed by rule name. A null result counts as a failure."""
    return {
        "duration": col("duration_min") > 0,
        "length": col("length_km") > 0,
        "headway": col("headway_s") > 0,
        "speed": col("speed_kmh").between(*PLAUSIBLE_SPEED_KMH),
    }


def is_plausible() -> Column:
    return reduce(and_, get_plausibility_rules().values())


def violates_rule(rule: Column) -> Column:
    return ~coalesce(rule, lit(False))


def service_table(
    timetables: Timetables,
    corridor_stops: DataFrame | None = None,
    city: City = DEFAULTS.city,
) -> DataFrame:
    """Return the plausible bands. Without corridor stops, the same rows are returned with a corridor share of 0."""
    matches = match_corridors(timetables.stops, corridor_stops, city.corridor_radius_m)
    return build_candidate_bands(timetables, matches, city).filter(is_plausible())


def find_implausible_bands(timetables: Timetables) -> DataFrame:
    """Return the bands that :func:`service_table` filters out, with a violation flag for each rule."""
    candidates = build_candidate_bands(
        timetables, match_corridors(timetables.stops, corridor_stops=None)
    )
    return candidates.filter(violates_rule(is_plausible())).select(
        *TRIP_KEY,
        "route_id",
        "start_hour",
        "duration_min",
        "length_km",
        "speed_kmh",
        "headway_s",
        *(
            violates_rule(rule).alias(f"bad_{name}")
            for name, rule in get_plausibility_rules().items()
        ),
    )
