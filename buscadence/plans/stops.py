"""Stop coordinates, corridor matching and route counts per stop."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from buscadence.functions.parsing import is_number
from buscadence.operators.joins import lookup_join
from buscadence.operators.ranking import top_k_per_group
from buscadence.operators.spatial import nearest_within_radius
from buscadence.runtime import repartition_by_row_count
from buscadence.settings import DEFAULTS
from buscadence.sources.gtfs import STOP_KEY, TRIP_KEY

# A sketch of 2**14 hashes is exact up to that many routes, with a relative error of about 0.8% above that.
_ROUTE_SKETCH_BITS = 14


def parse_stop_coordinates(stops: DataFrame) -> DataFrame:
    """Cast latitude and longitude to double, dropping stops where either is not numeric. Ranges are not checked."""
    lat, lon = col("stop_lat"), col("stop_lon")
    return stops.filter(is_number(lat) & is_number(lon)).select(
        *STOP_KEY, lat.try_cast("double"), lon.try_cast("double")
    )


def with_nearest_corridor_stop(
    points: DataFrame,
    corridor_stops: DataFrame,
    radius_m: float,
    lat_col: str = "lat",
    lon_col: str = "lon",
) -> DataFrame:
    """Add ``nearest``, the closest corridor stop within ``radius_m``. Break ties by lowest stop id, then corridor id."""
    candidates = corridor_stops.select(
        "lat", "lon", "corridor_stop_id", "corridor_id", "corridor_name"
    )
    return nearest_within_radius(points, candidates, radius_m, lat=lat_col, lon=lon_col)


def match_corridors(
    stops: DataFrame,
    corridor_stops: DataFrame | None,
    radius_m: float = DEFAULTS.city.corridor_radius_m,
) -> DataFrame:
    """Return the stops with numeric coordinates, adding ``in_corridor`` and ``corridor_name``.

    The two sources share no stop codes, so they are matched with a spatial join. No stop matches
    if ``corridor_stops`` is None.
    """
    stop_coords = parse_stop_coordinates(stops)
    if corridor_stops is None:
        return stop_coords.withColumns(
            {"in_corridor": lit(False), "corridor_name": lit(None).cast("string")}
        )
    return with_nearest_corridor_stop(
        stop_coords, corridor_stops, radius_m, "stop_lat", "stop_lon"
    ).select(
        *stop_coords.columns,
        col("nearest").isNotNull().alias("in_corridor"),
        "nearest.corridor_name",
    )


def count_routes_per_stop(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute the exact distinct route count per visited stop, an indicator of terminals and transfer points.

    The distinct count shuffles by stop and route, so a busy terminal is spread over many tasks.
    """
    visits = _join_visits_to_routes(stop_times, trips).select(*STOP_KEY, "route_id")
    visits = repartition_by_row_count(visits, visits.columns, stop_times.count())
    return visits.groupBy(*STOP_KEY).agg(count_distinct("route_id").alias("n_routes"))


def estimate_routes_per_stop(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    """Count visits per stop and estimate its distinct routes with a mergeable, bounded-size theta sketch."""
    # Hash first so that an empty route id is counted: the sketch skips empty strings.
    route_hash = when(col("route_id").isNotNull(), xxhash64("route_id"))
    estimate = theta_sketch_estimate(theta_sketch_agg(route_hash, _ROUTE_SKETCH_BITS))
    route_counts = (
        _join_visits_to_routes(stop_times, trips)
        .groupBy(*STOP_KEY)
        .agg(estimate.alias("approx_routes"))
    )
    return (
        stop_times.groupBy(*STOP_KEY)
        .agg(count("*").alias("n_visits"))
        .join(route_counts, list(STOP_KEY))
    )


def find_transfer_hubs(
    route_counts: DataFrame, stops: DataFrame, matches: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` stops per feed by route count, with their name and corridor flag."""
    served_stops = route_counts.filter(col("n_routes") > 0)
    hubs = top_k_per_group(served_stops, ["feed_id"], [desc("n_routes"), "stop_id"], k)
    corridor_flags = (
        matches.filter("in_corridor").select(*STOP_KEY, "in_corridor").distinct()
    )
    return (
        hubs.join(
            stops.groupBy(*STOP_KEY).agg(F.min("stop_name").alias("stop_name")),
            list(STOP_KEY),
            "left",
        )
        .join(corridor_flags, list(STOP_KEY), "left")
        .select("feed_id", "place", "stop_id", "stop_name", "n_routes", "in_corridor")
        .fillna({"in_corridor": False})
    )


def _join_visits_to_routes(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    visits = stop_times.filter(col("stop_id").isNotNull()).select(*TRIP_KEY, "stop_id")
    return lookup_join(
        visits,
        trips.select(*TRIP_KEY, "route_id").dropna().distinct(),
        TRIP_KEY,
        "left",
    )
