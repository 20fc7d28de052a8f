"""Scheduled service per route and hour of the week."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from buscadence.functions import labels
from buscadence.functions.parsing import number, service_seconds
from buscadence.operators.joins import fact_join, lookup_join
from buscadence.runtime import (
    repartition_by_row_count,
    materialize_with_metrics,
    compute_num_partitions,
)
from buscadence.sources.gtfs import LINE_KEY, TRIP_KEY, Timetables
from buscadence.sources.tables import require_columns

# Weekday bitmask for each letter of a service code; Monday is the least significant bit.
_WEEKDAY_BITS = {"U": 0b0011111, "S": 0b0100000, "D": 0b1000000}
_HOUR_S = 3600


def get_trips_with_direction(timetables: Timetables) -> DataFrame:
    """Return the trips with a non-null ``route_id``, adding their ``direction`` label."""
    trips_with_route = timetables.trips.filter(col("route_id").isNotNull())
    return trips_with_route.withColumn(
        "direction", labels.direction_label(col("direction_id"))
    )


def build_weekly_schedule(
    timetables: Timetables, lines: DataFrame | None = None
) -> DataFrame:
    """Compute ``departures`` and ``headway_s`` per line, ``weekday`` (1 is Monday) and ``clock_hour`` with service.

    Each frequency band is prorated across the hours it overlaps. Times past 24:00 roll over to the next
    day, with Sunday wrapping to Monday. Duplicate trips and bands are ignored. Pass distinct
    ``lines`` to restrict the computation to those lines.
    """
    service_id = col("service_id")
    weekday_mask = sum(
        when(service_id.contains(letter), bits).otherwise(0)
        for letter, bits in _WEEKDAY_BITS.items()
    )
    valid_trips = get_trips_with_direction(timetables).filter(
        service_id.isin(*labels.DAY_TYPES)
    )
    if lines is not None:
        valid_trips = lookup_join(valid_trips, lines, LINE_KEY, "left_semi")
    trip_days = valid_trips.groupBy(*LINE_KEY, "trip_id").agg(
        bit_or(weekday_mask).alias("days")
    )

    hour = col("hour")
    start = col("start_s")
    end = col("end_s")
    overlap_s = least(end, (hour + 1) * _HOUR_S) - greatest(start, hour * _HOUR_S)
    first_hour = floor(start / _HOUR_S)
    last_hour = floor((end - 1) / _HOUR_S)
    bands, _, n_hours = materialize_with_metrics(
        _parse_schedule_bands(timetables), F.sum(last_hour - first_hour + 1)
    )
    # Aggregate bands by hour before exploding the weekday bitmask. Both aggregations reuse one shuffle, so
    # the per-day rows are never shuffled; the partition count allows for seven of them per band hour.
    hourly_totals = (
        fact_join(bands, trip_days, TRIP_KEY)
        .withColumn("hour", explode(sequence(first_hour, last_hour)))
        .withColumns({"clock_hour": (hour % 24).cast("int"), "seconds": overlap_s})
        .repartition(
            compute_num_partitions(bands.sparkSession, 7 * (n_hours or 0)),
            *LINE_KEY,
            "clock_hour",
        )
        .groupBy(*LINE_KEY, "clock_hour", "days", "hour")
        .agg(
            F.sum("seconds").alias("seconds"),
            F.sum(col("seconds") / col("headway_s")).alias("departures"),
        )
    )
    weekday = ((col("day") + floor(hour / 24)) % 7 + 1).cast("int").alias("weekday")
    return (
        hourly_totals.withColumn("day", explode(sequence(lit(0), lit(6))))
        .filter(bit_get("days", "day") == 1)
        .groupBy(*LINE_KEY, weekday, "clock_hour")
        .agg(
            F.sum("departures").alias("departures"),
            (F.sum("seconds") / F.sum("departures")).alias("headway_s"),
        )
    )


def _parse_schedule_bands(timetables: Timetables) -> DataFrame:
    parsed = require_columns(
        timetables.frequencies, ["end_time"], "timetable table frequencies"
    ).select(
        *TRIP_KEY,
        service_seconds(col("start_time")).alias("start_s"),
        service_seconds(col("end_time")).alias("end_s"),
        number(col("headway_secs")).alias("headway_s"),
    )
    valid_bands = parsed.filter("headway_s > 0 AND start_s < end_s")
    return repartition_by_row_count(
        valid_bands, TRIP_KEY, timetables.frequencies.count()
    ).distinct()
