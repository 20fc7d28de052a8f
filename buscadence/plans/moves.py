"""Vehicle tracking across consecutive polls.

A feed has one current poll per minute, and a vehicle has one position per poll. Window partitions by feed
or vehicle therefore grow only with the time range, by at most 1440 rows a day, and never with fleet size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, struct, when

from buscadence.functions.geo import haversine_km
from buscadence.operators.joins import skew_join
from buscadence.plans.fleet import fleet_size, vehicle_positions
from buscadence.plans.service import PLAUSIBLE_SPEED_KMH
from buscadence.runtime import materialize

VEHICLE_KEY = ("feed_id", "vehicle_id")
MOVE_KEY = (*VEHICLE_KEY, "from_at")


@dataclass(frozen=True)
class TrackingConfig:
    """Tracking limits for time gaps, speed and offset from a shape, plus the spacing of distance marks."""

    max_pause_s: float = 1200.0
    max_speed_kmh: float = PLAUSIBLE_SPEED_KMH[1]
    max_offset_km: float = 0.1
    mark_spacing_km: int = 1


DEFAULT_TRACKING_CONFIG = TrackingConfig()


def seconds_between(start: Column, end: Column) -> Column:
    return (end - start).cast("bigint")


def polling_sessions(
    polls: DataFrame, config: TrackingConfig = DEFAULT_TRACKING_CONFIG
) -> DataFrame:
    """Sessionize each feed's current, readable polls by time gap, returning ``poll_id`` and ``session_start``."""
    feed_window = Window.partitionBy("feed_id").orderBy("snapshot_at")
    snapshot_at = col("snapshot_at")
    is_same_session = (
        seconds_between(lag(snapshot_at).over(feed_window), snapshot_at)
        <= config.max_pause_s
    )
    return (
        fleet_size(polls)
        .filter("readable")
        .withColumn("opening", when(is_same_session, None).otherwise(snapshot_at))
        .select("poll_id", F.max("opening").over(feed_window).alias("session_start"))
    )


def extract_vehicle_positions(
    polls: DataFrame, config: TrackingConfig = DEFAULT_TRACKING_CONFIG
) -> DataFrame:
    """Return each vehicle's line and position per minute as ``seen``; null if the poll has conflicting records."""
    identified = vehicle_positions(polls).dropna(
        subset=["vehicle_id", "route_id", "direction"]
    )
    valid_positions = identified.filter("abs(lat) <= 90 AND abs(lon) <= 180")
    observation = struct("route_id", "direction", "lat", "lon")
    return (
        skew_join(
            valid_positions, materialize(polling_sessions(polls, config)), ["poll_id"]
        )
        .groupBy("vehicle_id", "snapshot_at", "feed_id", "session_start")
        .agg(
            when(F.min(observation) == F.max(observation), F.min(observation)).alias(
                "seen"
            )
        )
    )


def build_candidate_moves(
    positions: DataFrame, config: TrackingConfig = DEFAULT_TRACKING_CONFIG
) -> DataFrame:
    """Pair each unambiguous vehicle position with the previous one, flagging invalid moves in ``problem``."""
    vehicle_window = Window.partitionBy(*VEHICLE_KEY).orderBy("snapshot_at")
    prev = col("before")
    curr = col("seen")
    elapsed_s = seconds_between(col("from_at"), col("snapshot_at"))
    distance_km = haversine_km(prev["lat"], prev["lon"], curr["lat"], curr["lon"])
    rejection_reason = (
        when(prev.isNull() | (elapsed_s > config.max_pause_s), "starts a track")
        .when(
            (prev["route_id"] != curr["route_id"])
            | (prev["direction"] != curr["direction"]),
            "changes line",
        )
        .when(col("speed_kmh") > config.max_speed_kmh, "too fast")
    )
    return (
        positions.filter(curr.isNotNull())
        .withColumns(
            {
                "before": lag(curr).over(vehicle_window),
                "from_at": lag("snapshot_at").over(vehicle_window),
            }
        )
        .withColumn("speed_kmh", distance_km / (elapsed_s / 3600))
        .select(
            *MOVE_KEY,
            col("snapshot_at").alias("to_at"),
            "session_start",
            "seen.route_id",
            "seen.direction",
            *(prev[axis].alias(f"from_{axis}") for axis in ("lat", "lon")),
            *(curr[axis].alias(f"to_{axis}") for axis in ("lat", "lon")),
            "speed_kmh",
            rejection_reason.alias("problem"),
        )
    )


def filter_valid_moves(candidate_moves: DataFrame) -> DataFrame:
    return candidate_moves.filter(col("problem").isNull()).drop("problem")


def build_vehicle_moves(
    polls: DataFrame, config: TrackingConfig = DEFAULT_TRACKING_CONFIG
) -> DataFrame:
    """Pair consecutive vehicle positions on the same line, within gap and speed limits. Keeps stationary moves."""
    return filter_valid_moves(
        build_candidate_moves(extract_vehicle_positions(polls, config), config)
    )
