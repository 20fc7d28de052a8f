"""Readers for multi-feed GTFS timetables. All fields are strings, and IDs are scoped to their ``feed_id``."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from buscadence.sources.tables import (
    repartition_unsplittable_input,
    read_csv,
    read_table,
    require_columns,
)

# The feed archive members to stage, mapped to the GTFS fields that are stored as dedicated columns.
MEMBER_COLUMNS = {
    "agency": ("agency_id", "agency_name", "agency_url", "agency_timezone"),
    "calendar": (
        "service_id",
        "monday",
        "tuesday",
        "wednesday",
        "thursday",
        "friday",
        "saturday",
        "sunday",
        "start_date",
        "end_date",
    ),
    "routes": (
        "route_id",
        "agency_id",
        "route_short_name",
        "route_long_name",
        "route_type",
    ),
    "trips": (
        "trip_id",
        "route_id",
        "service_id",
        "trip_headsign",
        "direction_id",
        "shape_id",
    ),
    "stop_times": (
        "trip_id",
        "arrival_time",
        "departure_time",
        "stop_id",
        "stop_sequence",
    ),
    "stops": ("stop_id", "stop_name", "stop_desc", "stop_lat", "stop_lon"),
    "frequencies": ("trip_id", "start_time", "end_time", "headway_secs"),
    "shapes": (
        "shape_id",
        "shape_pt_lat",
        "shape_pt_lon",
        "shape_pt_sequence",
        "shape_dist_traveled",
    ),
}

ROUTE_KEY = ("feed_id", "route_id")
LINE_KEY = ("feed_id", "route_id", "direction")
TRIP_KEY = ("feed_id", "trip_id")
STOP_KEY = ("feed_id", "stop_id")
SHAPE_KEY = ("feed_id", "shape_id")


class Timetables:
    """The six GTFS tables used in the analysis. Each is loaded and checked for required columns on first access."""

    def __init__(self, open_member: Callable[[str], DataFrame]) -> None:
        self._open_member = open_member

    @classmethod
    def from_parquet(cls, spark: SparkSession, directory: str) -> Timetables:
        """Read feeds stored together as ``gtfs_<member>.parquet`` tables."""
        return cls(lambda member: read_table(spark, directory, f"gtfs_{member}"))

    @classmethod
    def from_text_files(
        cls,
        spark: SparkSession,
        directory: str,
        feed_id: str,
        single_line: bool = False,
    ) -> Timetables:
        """Read one unzipped feed from a directory of ``<member>.txt`` files.

        If no field contains a line break, as GTFS requires, set ``single_line`` to read each file in parallel.
        Otherwise a single task parses the file once, and the rows are then repartitioned.
        """

        def open_member(member: str) -> DataFrame:
            path = f"{directory}/{member}.txt"
            df = read_csv(
                spark, path, f"timetable file {member}.txt", single_line=single_line
            )
            return (
                df if single_line else repartition_unsplittable_input(df, path)
            ).withColumn("feed_id", lit(feed_id))

        return cls(open_member)

    def open_all(self) -> list[DataFrame]:
        """Load all six tables up front so that a job fails fast on a missing table or column."""
        return [
            self.routes,
            self.trips,
            self.stop_times,
            self.stops,
            self.shapes,
            self.frequencies,
        ]

    @cached_property
    def routes(self) -> DataFrame:
        return self._open("routes", "route_id", "route_short_name", "route_long_name")

    @cached_property
    def trips(self) -> DataFrame:
        return self._open(
            "trips", "trip_id", "route_id", "service_id", "direction_id", "shape_id"
        )

    @cached_property
    def stop_times(self) -> DataFrame:
        return self._open(
            "stop_times", "trip_id", "arrival_time", "stop_id", "stop_sequence"
        )

    @cached_property
    def stops(self) -> DataFrame:
        return self._open("stops", "stop_id", "stop_lat", "stop_lon")

    @cached_property
    def shapes(self) -> DataFrame:
        return self._open("shapes", "shape_id", "shape_dist_traveled")

    @cached_property
    def frequencies(self) -> DataFrame:
        return self._open("frequencies", "trip_id", "start_time", "headway_secs")

    def _open(self, member: str, *required_columns: str) -> DataFrame:
        return require_columns(
            self._open_member(member),
            ["feed_id", *required_columns],
            f"timetable table {member}",
        )
