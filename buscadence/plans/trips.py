"""Trip profiles: stop count, length, corridor coverage, endpoints and labels.

Stop visits and shape points are by far the largest inputs, so both are aggregated before anything
is joined to the trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from buscadence.functions import labels
from buscadence.functions.geo import haversine_km
from buscadence.functions.parsing import number, sequence_number, service_seconds
from buscadence.operators.joins import lookup_join, skew_join
from buscadence.plans.stops import count_routes_per_stop
from buscadence.runtime import (
    count_row_occurrences,
    repartition_by_row_count,
    materialize,
    materialize_with_metrics,
    sum_in_bounded_partitions,
)
from buscadence.settings import City
from buscadence.sources.gtfs import ROUTE_KEY, SHAPE_KEY, STOP_KEY, TRIP_KEY, Timetables

TRIP_COLUMNS = (*TRIP_KEY, "route_id", "service_id", "direction_id", "shape_id")
ATTRIBUTE_COLUMNS = (
    "n_stops",
    "start_s",
    "end_s",
    "origin_stop",
    "dest_stop",
    "duration_min",
)
COVERAGE_COLUMNS = ("corridor_share", "main_corridor")
NAME_COLUMNS = ("route_short_name", "route_long_name")
ENDPOINT_COLUMNS = (
    "origin_lat",
    "origin_lon",
    "origin_routes",
    "dest_lat",
    "dest_lon",
    "dest_routes",
    "origin_center_km",
    "dest_center_km",
)
LABEL_COLUMNS = ("operating_area", "line_type", "day_type", "direction")
PROFILE_COLUMNS = (
    *TRIP_COLUMNS,
    *ATTRIBUTE_COLUMNS,
    "length_km",
    *COVERAGE_COLUMNS,
    *NAME_COLUMNS,
    *ENDPOINT_COLUMNS,
    "speed_kmh",
    "stops_per_km",
    *LABEL_COLUMNS,
)

MAX_BROADCAST_STOPS = 1_000_000


def parse_visits(stop_times: DataFrame) -> DataFrame:
    """Parse each stop visit's sequence number and arrival time in seconds. Malformed values become null."""
    return stop_times.select(
        *TRIP_KEY,
        "stop_id",
        sequence_number(col("stop_sequence")).alias("stop_sequence"),
        service_seconds(col("arrival_time")).cast("double").alias("arrival_s"),
    )


def tag_visits(
    stop_times: DataFrame, trips: DataFrame, matches: DataFrame
) -> DataFrame:
    """Enrich every visit with its route and corridor.

    Only the few stops that are on a corridor or have duplicate rows are looked up. All other stops,
    including unknown ones, default to being outside any corridor.
    """
    visits = parse_visits(stop_times)
    stop_corridors = materialize(
        matches.select(*STOP_KEY, "in_corridor", "corridor_name")
    )
    needs_lookup = bool_or(col("in_corridor") | col("corridor_name").isNotNull()) | (
        count("*") > 1
    )
    lookup_keys = (
        stop_corridors.groupBy(*STOP_KEY)
        .agg(needs_lookup.alias("unusual"))
        .filter("unusual")
        .select(*STOP_KEY)
    )
    tagged_visits = _join_by_stop(
        visits, lookup_join(stop_corridors, lookup_keys, STOP_KEY, "left_semi"), "left"
    )
    enriched_visits = lookup_join(
        tagged_visits, trips.select(*TRIP_KEY, "route_id"), TRIP_KEY, "left"
    )
    return enriched_visits.fillna({"in_corridor": False}).select(
        *visits.columns, "route_id", "in_corridor", "corridor_name"
    )


def compute_trip_attributes(stop_times: DataFrame) -> DataFrame:
    """Aggregate stop times to one row per trip: visit count, first and last arrival, endpoints and duration."""
    sequenced_stop = when(
        col("stop_sequence").isNotNull() & col("stop_id").isNotNull(),
        struct("stop_sequence", "stop_id"),
    )
    visits = parse_visits(stop_times).filter(col("trip_id").isNotNull())
    # Aggregating structs forces a sort-based aggregation, which is much faster with a hash as the first grouping key.
    return (
        repartition_by_row_count(visits, TRIP_KEY, stop_times.count())
        .groupBy(xxhash64(*TRIP_KEY).alias("_sort_prefix"), *TRIP_KEY)
        .agg(
            count("*").alias("n_stops"),
            F.min("arrival_s").alias("start_s"),
            F.max("arrival_s").alias("end_s"),
            F.min(sequenced_stop)["stop_id"].alias("origin_stop"),
            F.max(sequenced_stop)["stop_id"].alias("dest_stop"),
        )
        .withColumn("duration_min", (col("end_s") - col("start_s")) / 60)
        .drop("_sort_prefix")
    )


def compute_shape_lengths(shapes: DataFrame) -> DataFrame:
    """Compute each shape's length in kilometres from its maximum cumulative distance."""
    length_m = F.max(number(col("shape_dist_traveled")))
    return (
        shapes.filter(col("shape_id").isNotNull())
        .groupBy(*SHAPE_KEY)
        .agg((length_m / 1000).alias("length_km"))
    )


def find_terminal_stops(trips: DataFrame) -> DataFrame:
    """Return the distinct origin and destination stops of ``trips``, with ``is_terminal`` set to true."""
    endpoints = trips.select(
        "feed_id", explode(array("origin_stop", "dest_stop")).alias("stop_id")
    )
    return endpoints.distinct().withColumn("is_terminal", lit(True))


def compute_stop_weights(matches: DataFrame) -> DataFrame:
    """Compute per-visit weights for stops that are on a corridor or have duplicate rows.

    ``inside`` counts a stop's rows on each corridor, and ``surplus`` counts its rows beyond the first.
    Stop keys are nearly unique, so a task that counts them holds about one key per input row.
    """
    corridor_counts = (
        matches.filter("in_corridor")
        .groupBy(*STOP_KEY, "corridor_name")
        .agg(count("*").alias("inside"))
    )
    row_counts = count_row_occurrences(matches.select(*STOP_KEY), matches.count())
    duplicate_counts = row_counts.filter(col("n") > 1).select(
        *STOP_KEY, (col("n") - 1).alias("surplus")
    )
    return corridor_counts.unionByName(
        duplicate_counts, allowMissingColumns=True
    ).fillna(0, ["inside", "surplus"])


def join_visits_to_stops(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Inner join visits to ``stops``, returning the trip key and stop columns for each visit and matching stop row."""
    return _join_by_stop(
        stop_times.select(*TRIP_KEY, "stop_id").filter(col("trip_id").isNotNull()),
        stops,
        "inner",
    )


def with_corridor_coverage(
    attributes: DataFrame, weighted_visits: DataFrame, estimated_rows: int = 0
) -> DataFrame:
    """Add the share of visits on a corridor and the most visited corridor to :func:`compute_trip_attributes` output.

    A visit counts once per matching stop row, or once if the stop is unknown. Most stops have a single
    row and are outside any corridor. Their visits are already in ``n_stops``, so ``weighted_visits``
    holds only visits to the stops from :func:`compute_stop_weights`. Its approximate row count,
    ``estimated_rows``, is used to size the partitions.
    """
    weight_cols = ["inside", "surplus"]
    corridor_totals = sum_in_bounded_partitions(
        weighted_visits.select(*TRIP_KEY, "corridor_name", *weight_cols),
        TRIP_KEY,
        weight_cols,
        estimated_rows,
    )
    sort_key = when(
        col("corridor_name").isNotNull(), struct(-col("inside"), "corridor_name")
    )
    trip_totals = corridor_totals.groupBy(*TRIP_KEY).agg(
        *(F.sum(name).alias(name) for name in weight_cols),
        F.min(sort_key)["corridor_name"].alias("main_corridor"),
    )
    share = coalesce(col("inside") / (col("n_stops") + col("surplus")), lit(0.0))
    return skew_join(attributes, trip_totals, TRIP_KEY, "left").select(
        *attributes.columns, share.alias("corridor_share"), "main_corridor"
    )


def with_endpoints(
    trips: DataFrame, route_counts: DataFrame, placed: DataFrame, city: City
) -> DataFrame:
    """Add the coordinates, route count and distance to the city center of ``origin_stop`` and ``dest_stop``.

    ``route_counts`` only needs to cover the few stops from :func:`find_terminal_stops`. ``placed`` holds the
    stops with coordinates; an endpoint missing from it gets nulls, including for its route count. The joins
    avoid sorting the trips because the key is skewed: all trips of a busy terminal go to the same task.
    """
    endpoints = lookup_join(
        placed.select(*STOP_KEY, "stop_lat", "stop_lon"), route_counts, STOP_KEY
    )
    center = lit(city.center_lat), lit(city.center_lon)
    for prefix in ("origin", "dest"):
        endpoint_lookup = endpoints.toDF(
            "feed_id",
            f"{prefix}_stop",
            f"{prefix}_lat",
            f"{prefix}_lon",
            f"{prefix}_routes",
        )
        trips = lookup_join(
            trips, endpoint_lookup, ["feed_id", f"{prefix}_stop"], "left"
        ).withColumn(
            f"{prefix}_center_km",
            haversine_km(col(f"{prefix}_lat"), col(f"{prefix}_lon"), *center),
        )
    return trips


def with_labels(trips: DataFrame, routes: DataFrame) -> DataFrame:
    """Add the route names, operating area, line type, day type and direction."""
    trips_with_names = lookup_join(
        trips, routes.select(*ROUTE_KEY, *NAME_COLUMNS), ROUTE_KEY, "left"
    )
    route_code = labels.route_code(col("route_short_name"), col("route_id"))
    return trips_with_names.withColumn("_code", route_code).select(
        *trips_with_names.columns,
        labels.operating_area(col("_code")).alias("operating_area"),
        labels.line_type(col("_code")).alias("line_type"),
        labels.day_type(col("service_id")).alias("day_type"),
        labels.direction_label(col("direction_id")).alias("direction"),
    )


def with_ratios(trips: DataFrame) -> DataFrame:
    """Add scheduled speed and stop density, null where the divisor is 0."""
    return trips.withColumns(
        {
            "speed_kmh": try_divide("length_km", col("duration_min") / 60),
            "stops_per_km": try_divide("n_stops", "length_km"),
        }
    )


def build_trip_profiles(
    trips: DataFrame, timetables: Timetables, matches: DataFrame, city: City
) -> DataFrame:
    """Build the full profile of each trip in ``trips`` that has stop visits, before any cleaning.

    ``trips`` may be a subset of ``timetables.trips``; routes per stop are always counted over all trips.
    Duplicate trip, route and terminal stop rows fan out the result. Visits are joined to stops only once,
    and the small result is materialized for reuse by the route counts and the corridor coverage.
    """
    attributes = materialize(
        skew_join(
            trips.select(*TRIP_COLUMNS),
            compute_trip_attributes(timetables.stop_times),
            TRIP_KEY,
        )
    )
    stop_lookup = find_terminal_stops(attributes).unionByName(
        compute_stop_weights(matches), allowMissingColumns=True
    )
    visits = materialize(join_visits_to_stops(timetables.stop_times, stop_lookup))
    weighted_visits = visits.filter(col("is_terminal").isNull())
    return (
        with_corridor_coverage(attributes, weighted_visits, weighted_visits.count())
        .transform(
            with_endpoints,
            count_routes_per_stop(visits.filter("is_terminal"), timetables.trips),
            matches,
            city,
        )
        .transform(
            lookup_join, compute_shape_lengths(timetables.shapes), SHAPE_KEY, "left"
        )
        .transform(with_ratios)
        .transform(with_labels, timetables.routes)
        .select(*PROFILE_COLUMNS)
    )


def _join_by_stop(visits: DataFrame, stops: DataFrame, how: str) -> DataFrame:
    """Join on the stop key without sorting ``visits``. Broadcast ``stops`` if it is small enough, to avoid a shuffle."""
    stops, n_stops = materialize_with_metrics(stops)
    if n_stops <= MAX_BROADCAST_STOPS:
        return skew_join(visits, broadcast(stops), STOP_KEY, how)
    return lookup_join(visits, stops, STOP_KEY, how)
