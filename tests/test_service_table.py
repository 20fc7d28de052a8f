from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import col, lit
from buscadence.plans import service, stops, trips
from buscadence.queries import timetables, timetables_sql
from buscadence.queries.inputs import build_current_service_table
from buscadence.sources.gtfs import Timetables
from buscadence.sources.tables import create_local_df
from tests import made_up
from tests.support import assert_matches_sql, configured, connect_duckdb, final_plan

NO_CORRIDORS_SQL = f"""
SELECT * REPLACE (0::DOUBLE AS corridor_share, NULL::VARCHAR AS main_corridor)
FROM ({timetables_sql.SERVICE_TABLE}) WHERE feed_id = 'a'
"""


def test_errors_list_missing_tables_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="gtfs_stops"):
        service.service_table(Timetables.from_parquet(spark, str(tmp_path)))
    made_up.write_feeds(
        tmp_path,
        {"a": {**made_up.FEED, "trips": [("trip_id", "route_id", "service_id")]}},
    )
    with pytest.raises(ValueError, match="trips lacks columns: direction_id, shape_id"):
        service.service_table(Timetables.from_parquet(spark, str(tmp_path)))


def test_speed_bounds_are_inclusive(spark):
    rows = [(30.0, 10.0, 600.0, speed) for speed in (0.99, 1.0, 80.0, 80.01, None)]
    bands_df = create_local_df(
        spark,
        rows,
        "duration_min double, length_km double, headway_s double, speed_kmh double",
    )
    assert [
        row.speed_kmh for row in bands_df.filter(service.is_plausible()).collect()
    ] == [1.0, 80.0]


def test_visits_are_joined_by_stop_once_with_shuffle_joins_and_runtime_filters(
    spark, data_dir
):
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    }
    with configured(spark, large_scale_conf), mock.patch.object(
        trips, "materialize", wraps=trips.materialize
    ) as materialize_spy:
        service_df = build_current_service_table(spark, data_dir)
        assert_matches_sql(service_df, timetables_sql.SERVICE_TABLE, data_dir)
        plan = "\n".join(
            map(
                final_plan,
                [
                    *(call.args[0] for call in materialize_spy.call_args_list),
                    service_df,
                ],
            )
        )
    assert not [
        token
        for token in (
            "Cartesian",
            "NestedLoop",
            "Python",
            "departure_time",
            "stop_desc",
        )
        if token in plan
    ]
    # One scan is aggregated by trip. The other is shared by corridor coverage and route counts.
    assert (
        plan.count(
            "ReadSchema: struct<feed_id:string,trip_id:string,arrival_time:string"
        )
        == 1
    )
    assert (
        plan.count("ReadSchema: struct<feed_id:string,trip_id:string,stop_id:string>")
        == 1
    )


def test_approx_route_count_is_accurate_at_high_cardinality_and_ignores_duplicates(
    spark,
):
    ids_df = spark.range(100_000).selectExpr("'f' AS feed_id", "string(id) AS trip_id")
    visits_df = ids_df.withColumn("stop_id", lit("hub"))
    trips_df = ids_df.withColumn("route_id", col("trip_id"))
    baseline = stops.estimate_routes_per_stop(visits_df, trips_df).first()
    duplicated = stops.estimate_routes_per_stop(
        visits_df.union(visits_df).coalesce(1), trips_df.union(trips_df)
    ).first()
    assert (
        baseline.approx_routes
        == duplicated.approx_routes
        == pytest.approx(100_000, rel=0.03)
    )
    assert (baseline.n_visits, duplicated.n_visits) == (100_000, 200_000)
