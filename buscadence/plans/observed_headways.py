"""Observed headways, reconstructed from polled vehicle positions.

Positions are paired into moves, moves are map-matched to every shape of their line, and passage times are
interpolated at distance marks along each shape. An interval is the time between passages of two different
vehicles at one mark within a polling session; across a polling gap, a vehicle could have passed unobserved.

An interval longer than a polling session cannot be observed, so short sessions understate the
headways of infrequent routes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    hour,
    lag,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from buscadence.functions import labels
from buscadence.plans import moves
from buscadence.plans.fleet import TIME_SLOT
from buscadence.plans.moves import DEFAULT_TRACKING_CONFIG, MOVE_KEY, TrackingConfig
from buscadence.plans.passages import mark_passages, match_moves_to_shapes
from buscadence.plans.schedule import build_weekly_schedule
from buscadence.runtime import materialize
from buscadence.sources.gtfs import LINE_KEY, Timetables


def compute_observed_headways(
    polls: DataFrame,
    timetables: Timetables,
    config: TrackingConfig = DEFAULT_TRACKING_CONFIG,
) -> DataFrame:
    """Compute observed and scheduled headways by route, direction, day class and hour.

    ``irregularity`` is the coefficient of variation of the intervals: 0 for evenly spaced buses,
    about 1 for random arrivals. ``mean_wait_s`` is the expected wait for a rider arriving at random.
    ``headway_ratio`` is observed divided by scheduled headway, or null if no service is scheduled.
    """
    keys = [*LINE_KEY, *TIME_SLOT]
    interval = col("interval_s")
    observed = materialize(
        compute_passage_intervals(compute_passages(polls, timetables, config))
        .groupBy(*keys)
        .agg(
            count("*").alias("n_intervals"),
            avg(interval).alias("observed_headway_s"),
            try_divide(stddev_pop(interval), avg(interval)).alias("irregularity"),
            try_divide(avg(interval * interval), 2 * avg(interval)).alias(
                "mean_wait_s"
            ),
        )
    )
    scheduled = compute_scheduled_headways(
        timetables, observed.select(*LINE_KEY).distinct()
    )
    return observed.join(scheduled, keys, "left").withColumn(
        "headway_ratio", try_divide("observed_headway_s", "scheduled_headway_s")
    )


def compute_passages(
    polls: DataFrame,
    timetables: Timetables,
    config: TrackingConfig = DEFAULT_TRACKING_CONFIG,
) -> DataFrame:
    """Compute when each vehicle passed each distance mark on each shape of its line."""
    return mark_passages(
        match_moves_to_shapes(
            materialize(moves.build_vehicle_moves(polls, config)), timetables, config
        ),
        config,
    )


def count_tracking_outcomes(
    polls: DataFrame,
    timetables: Timetables,
    config: TrackingConfig = DEFAULT_TRACKING_CONFIG,
) -> DataFrame:
    """Count vehicle positions per feed by outcome: ending a map-matched move, or the reason for rejection."""
    positions = materialize(moves.extract_vehicle_positions(polls, config))
    candidates = materialize(moves.build_candidate_moves(positions, config))
    matched = match_moves_to_shapes(
        moves.filter_valid_moves(candidates), timetables, config
    ).select(*MOVE_KEY, lit("placed").alias("success"))
    outcome = coalesce(
        "problem",
        "success",
        when(col("speed_kmh") == 0, "standing").otherwise("on no shape"),
    )
    classified = candidates.join(matched.distinct(), list(MOVE_KEY), "left").select(
        "feed_id", outcome.alias("outcome")
    )
    conflicting = positions.filter(col("seen").isNull()).select(
        "feed_id", lit("contradictory")
    )
    return (
        classified.union(conflicting)
        .groupBy("feed_id", "outcome")
        .agg(count("*").alias("n_sightings"))
    )


def compute_passage_intervals(passages: DataFrame) -> DataFrame:
    """Compute the intervals between consecutive vehicles at each mark, assigned to the later passage's time slot."""
    mark_window = Window.partitionBy(
        *LINE_KEY, "shape_id", "mark_km", "session_start"
    ).orderBy("passed_at", "vehicle_id")
    interval_s = moves.seconds_between(
        lag("passed_at").over(mark_window), col("passed_at")
    )
    return passages.select(
        *LINE_KEY,
        labels.day_class(col("passed_at")).alias("day_class"),
        hour("passed_at").alias("clock_hour"),
        when(
            col("vehicle_id") != lag("vehicle_id").over(mark_window), interval_s
        ).alias("interval_s"),
    ).dropna(subset=["interval_s"])


def compute_scheduled_headways(
    timetables: Timetables, lines: DataFrame | None = None
) -> DataFrame:
    """Compute the departure-weighted scheduled headway per line and time slot, across all overlapping bands."""
    day_class = (
        when(col("weekday") == 6, "S").when(col("weekday") == 7, "D").otherwise("U")
    )
    total_service_s = F.sum(col("departures") * col("headway_s"))
    return (
        build_weekly_schedule(timetables, lines)
        .groupBy(*LINE_KEY, day_class.alias("day_class"), "clock_hour")
        .agg((total_service_s / F.sum("departures")).alias("scheduled_headway_s"))
    )
