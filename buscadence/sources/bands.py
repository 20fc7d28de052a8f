"""Readers for imported and exported time band data: proposals, predictions and releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from buscadence.sources.tables import cast_string_columns, read_csv, stream_parquet

PROPOSAL_SCHEMA = """
    proposal_id bigint, plan_code string, plan_note string,
    start_hour int, n_stops bigint, length_km double, duration_min double, speed_kmh double,
    stops_per_km double, origin_center_km double, dest_center_km double,
    origin_routes bigint, dest_routes bigint, corridor_share double,
    day_period string, day_type string, direction string,
    operating_area int, line_type string, main_corridor string
"""

# Types of the non-string columns in band tables, proposals and predictions.
NUMERIC_COLUMN_TYPES = {
    "band_id": "bigint",
    "proposal_id": "bigint",
    "archive_id": "bigint",
    "start_hour": "int",
    "n_stops": "bigint",
    "start_s": "double",
    "end_s": "double",
    "duration_min": "double",
    "length_km": "double",
    "corridor_share": "double",
    "origin_lat": "double",
    "origin_lon": "double",
    "origin_routes": "bigint",
    "dest_lat": "double",
    "dest_lon": "double",
    "dest_routes": "bigint",
    "origin_center_km": "double",
    "dest_center_km": "double",
    "speed_kmh": "double",
    "stops_per_km": "double",
    "headway_s": "double",
    "predicted_headway_s": "double",
}


def stream_proposals(spark: SparkSession, path: str) -> DataFrame:
    """Stream the bands of planned routes from the Parquet files at ``path``."""
    return stream_parquet(spark, path, PROPOSAL_SCHEMA, "proposals")


def read_band_csv(
    spark: SparkSession, path: str, description: str, single_line: bool = False
) -> DataFrame:
    """Read bands by header name. IDs and categories stay strings, so '01', '1' and '1.0' remain distinct."""
    raw_df = read_csv(spark, path, description, single_line=single_line)
    return cast_string_columns(
        raw_df,
        {
            name: dtype
            for name, dtype in NUMERIC_COLUMN_TYPES.items()
            if name in raw_df.columns
        },
    )
