"""Per-feed data quality checks for rows that the transform would silently drop or duplicate."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from buscadence.functions.parsing import number, service_seconds
from buscadence.plans.service import build_candidate_bands, violates_rule, is_plausible
from buscadence.plans.trips import parse_visits
from buscadence.sources.gtfs import Timetables

# Check name: (source table whose rows are counted, foreign key column, referenced table).
FOREIGN_KEY_CHECKS = {
    "trip_without_route": ("trips", "route_id", "routes"),
    "trip_without_shape": ("trips", "shape_id", "shapes"),
    "trip_without_visits": ("trips", "trip_id", "stop_times"),
    "trip_without_bands": ("trips", "trip_id", "frequencies"),
    "visit_without_trip": ("stop_times", "trip_id", "trips"),
    "visit_without_stop": ("stop_times", "stop_id", "stops"),
    "band_without_trip": ("frequencies", "trip_id", "trips"),
}
# Check name: (table, unique key column).
UNIQUE_KEY_CHECKS = {
    "repeated_route_id": ("routes", "route_id"),
    "repeated_trip_id": ("trips", "trip_id"),
    "repeated_stop_id": ("stops", "stop_id"),
}
_ID_COLUMNS = {
    "routes": ["route_id"],
    "trips": ["trip_id", "route_id", "shape_id"],
    "stop_times": ["trip_id", "stop_id"],
    "stops": ["stop_id"],
    "shapes": ["shape_id"],
    "frequencies": ["trip_id"],
}


def count_key_violations(timetables: Timetables) -> DataFrame:
    """Count foreign key and unique key violations per feed and check. Null ids never match.

    Instead of one anti-join per foreign key, a single aggregation counts the occurrences of each id in
    each table. Every table is scanned once, and hot keys are partially aggregated before the shuffle.
    """
    id_occurrences = reduce(
        DataFrame.unionByName,
        (
            getattr(timetables, table)
            .unpivot("feed_id", columns, "kind", "id")
            .withColumn("table", lit(table))
            for table, columns in _ID_COLUMNS.items()
        ),
    )
    id_counts = id_occurrences.groupBy("feed_id", "kind", "id").agg(
        *(count_if(col("table") == table).alias(table) for table in _ID_COLUMNS)
    )
    kind = col("kind")
    is_null = col("id").isNull()
    violation_counts = {
        check: when((kind == column) & (is_null | (col(target) == 0)), col(source))
        for check, (source, column, target) in FOREIGN_KEY_CHECKS.items()
    } | {
        check: when((kind == column) & ~is_null & (col(table) > 1), col(table) - 1)
        for check, (table, column) in UNIQUE_KEY_CHECKS.items()
    }
    return (
        id_counts.groupBy("feed_id")
        .agg(
            *(F.sum(n_rows).alias(check) for check, n_rows in violation_counts.items())
        )
        .unpivot("feed_id", list(violation_counts), "problem", "n_rows")
        .filter(col("n_rows") > 0)
    )


def quality_counts(timetables: Timetables, stop_matches: DataFrame) -> DataFrame:
    """Count located and corridor-matched stops, unparseable fields and bands dropped by cleaning, per feed."""
    is_invalid_band = (
        service_seconds(col("start_time")).isNull()
        | number(col("headway_secs")).isNull()
    )
    all_rows = lit(True)
    partial_counts = [
        _count_by_feed(timetables.stops, n_stop_rows=all_rows),
        _count_by_feed(
            stop_matches, n_placed_stops=all_rows, n_corridor_stops=col("in_corridor")
        ),
        _count_by_feed(
            parse_visits(timetables.stop_times),
            n_bad_times=col("arrival_s").isNull(),
            n_bad_sequences=col("stop_sequence").isNull(),
        ),
        _count_by_feed(timetables.frequencies, n_bad_bands=is_invalid_band),
        _count_by_feed(
            build_candidate_bands(timetables, stop_matches),
            n_candidate_rows=all_rows,
            n_discarded_rows=violates_rule(is_plausible()),
        ),
        *(
            table.select("feed_id").distinct()
            for table in (timetables.routes, timetables.trips, timetables.shapes)
        ),
    ]
    counts = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        partial_counts,
    )
    return counts.groupBy("feed_id").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns[1:])
    )


def _count_by_feed(df: DataFrame, **conditions: Column) -> DataFrame:
    return df.groupBy("feed_id").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
