"""DuckDB SQL for the timetable queries, written for readability rather than performance."""

_SPACE = r"[ \t\n\x0B\f\r]*"
_UNICODE_SPACE = r"[\t\n\x0B\f\r\x{85}\p{Z}]+"


def _parse_number_sql(expr: str) -> str:
    pattern = rf"^{_SPACE}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_SPACE}$"
    value = f"try_cast(regexp_extract({expr}, '{pattern}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def _parse_seconds_sql(expr: str) -> str:
    pattern = f"^{_SPACE}([0-9]{{1,3}}):([0-9]{{1,3}}):([0-9]{{1,3}}){_SPACE}$"
    hours, minutes, seconds = (
        f"try_cast(regexp_extract({expr}, '{pattern}', {n}) AS INT)" for n in (1, 2, 3)
    )
    return f"(3600 * {hours} + 60 * {minutes} + {seconds})"


def _parse_sequence_sql(expr: str) -> str:
    return f"try_cast(regexp_extract({expr}, '^{_SPACE}([0-9]{{1,9}}){_SPACE}$', 1) AS INT)"


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_UNICODE_SPACE}|{_UNICODE_SPACE}$', '', 'g')"


def distance_km_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return f"""CASE WHEN {lat1} IS NOT NULL THEN 2 * 6371 * asin(sqrt(least(1, greatest(0,
        pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))
        * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))))) END"""


_VISITS = f"""
SELECT feed_id, trip_id, stop_id, {_parse_sequence_sql("stop_sequence")} AS stop_sequence,
       {_parse_seconds_sql("arrival_time")}::DOUBLE AS arrival_s
FROM gtfs_stop_times
"""

STOP_COORDINATES = f"""
SELECT * FROM (
    SELECT feed_id, stop_id, {_parse_number_sql("stop_lat")} AS stop_lat, {_parse_number_sql("stop_lon")} AS stop_lon
    FROM gtfs_stops
) WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL
"""

STOP_CORRIDOR_MATCH = f"""
WITH placed AS ({STOP_COORDINATES}),
pairs AS (
    SELECT stop_lat, stop_lon, cp, cc, nc, 1000 * {distance_km_sql("stop_lat", "stop_lon", "py", "px")} AS metres
    FROM (SELECT DISTINCT stop_lat, stop_lon FROM placed),
         (SELECT * FROM corridor_stops JOIN corridors USING (cc) WHERE isfinite(py) AND isfinite(px))
),
closest AS (
    SELECT * FROM pairs WHERE metres <= 120
    QUALIFY row_number() OVER (PARTITION BY stop_lat, stop_lon ORDER BY metres, cp, cc) = 1
)
SELECT feed_id, stop_id, stop_lat, stop_lon, metres IS NOT NULL AS in_corridor, nc AS corridor_name
FROM placed LEFT JOIN closest USING (stop_lat, stop_lon)
"""

FREQUENCY_BANDS = f"""
SELECT feed_id, trip_id, start_hour,
       CASE WHEN start_hour <= 4 THEN 'madrugada' WHEN start_hour <= 8 THEN 'pico_manha'
            WHEN start_hour <= 16 THEN 'entrepico' WHEN start_hour <= 19 THEN 'pico_tarde'
            ELSE 'noite' END AS day_period,
       headway_s
FROM (
    SELECT feed_id, trip_id, {_parse_seconds_sql("start_time")} // 3600 % 24 AS start_hour,
           {_parse_number_sql("headway_secs")} AS headway_s
    FROM gtfs_frequencies
) WHERE start_hour IS NOT NULL AND headway_s IS NOT NULL
"""

TAG_STOP_VISITS = f"""
SELECT feed_id, trip_id, stop_id, stop_sequence, arrival_s, route_id,
       coalesce(in_corridor, false) AS in_corridor, corridor_name
FROM ({_VISITS})
LEFT JOIN gtfs_trips USING (feed_id, trip_id)
LEFT JOIN ({STOP_CORRIDOR_MATCH}) USING (feed_id, stop_id)
"""

TRIP_ATTRIBUTES = f"""
SELECT feed_id, trip_id, count(*) AS n_stops, min(arrival_s) AS start_s, max(arrival_s) AS end_s,
       first(stop_id ORDER BY stop_sequence, stop_id) FILTER (orderable) AS origin_stop,
       last(stop_id ORDER BY stop_sequence, stop_id) FILTER (orderable) AS dest_stop,
       (max(arrival_s) - min(arrival_s)) / 60 AS duration_min
FROM (SELECT *, stop_id IS NOT NULL AND stop_sequence IS NOT NULL AS orderable FROM ({_VISITS}))
WHERE trip_id IS NOT NULL
GROUP BY feed_id, trip_id
"""

SHAPE_LENGTH = f"""
SELECT feed_id, shape_id, max({_parse_number_sql("shape_dist_traveled")}) / 1000 AS length_km
FROM gtfs_shapes WHERE shape_id IS NOT NULL GROUP BY feed_id, shape_id
"""

CORRIDOR_COVERAGE = f"""
WITH counted AS (
    SELECT feed_id, trip_id, coalesce(in_corridor, false) AS in_corridor, corridor_name
    FROM gtfs_stop_times LEFT JOIN ({STOP_CORRIDOR_MATCH}) USING (feed_id, stop_id)
    WHERE trip_id IS NOT NULL
),
shares AS (SELECT feed_id, trip_id, avg(in_corridor::INT) AS corridor_share FROM counted GROUP BY ALL),
favourites AS (
    SELECT feed_id, trip_id, corridor_name AS main_corridor
    FROM counted WHERE corridor_name IS NOT NULL GROUP BY feed_id, trip_id, corridor_name
    QUALIFY row_number() OVER (PARTITION BY feed_id, trip_id ORDER BY count(*) DESC, corridor_name) = 1
)
SELECT * FROM shares LEFT JOIN favourites USING (feed_id, trip_id)
"""

ROUTES_PER_STOP = """
SELECT feed_id, stop_id, count(DISTINCT route_id) AS n_routes
FROM gtfs_stop_times LEFT JOIN gtfs_trips USING (feed_id, trip_id)
WHERE stop_id IS NOT NULL GROUP BY feed_id, stop_id
"""

TRANSFER_HUBS = f"""
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY n_routes DESC, stop_id)::INT AS place,
       stop_id, stop_name, n_routes, coalesce(matched, false) AS in_corridor
FROM ({ROUTES_PER_STOP})
LEFT JOIN (SELECT feed_id, stop_id, min(stop_name) AS stop_name FROM gtfs_stops GROUP BY ALL)
    USING (feed_id, stop_id)
LEFT JOIN (SELECT feed_id, stop_id, bool_or(in_corridor) AS matched FROM ({STOP_CORRIDOR_MATCH}) GROUP BY ALL)
    USING (feed_id, stop_id)
WHERE n_routes > 0 QUALIFY place <= 10
"""

TRIP_ENDPOINTS = f"""
WITH ends AS (SELECT * FROM ({STOP_COORDINATES}) LEFT JOIN ({ROUTES_PER_STOP}) USING (feed_id, stop_id))
SELECT t.feed_id, trip_id, origin_stop, dest_stop,
       o.stop_lat AS origin_lat, o.stop_lon AS origin_lon, o.n_routes AS origin_routes,
       d.stop_lat AS dest_lat, d.stop_lon AS dest_lon, d.n_routes AS dest_routes,
       {distance_km_sql("o.stop_lat", "o.stop_lon", "-23.550520", "-46.633308")} AS origin_center_km,
       {distance_km_sql("d.stop_lat", "d.stop_lon", "-23.550520", "-46.633308")} AS dest_center_km
FROM ({TRIP_ATTRIBUTES}) t
LEFT JOIN ends o ON o.feed_id = t.feed_id AND o.stop_id = origin_stop
LEFT JOIN ends d ON d.feed_id = t.feed_id AND d.stop_id = dest_stop
"""

_LABELLED_TRIPS = f"""
SELECT *, nullif(substring(code, 1, 1), '') AS operating_area,
       nullif({_strip_sql("string_split(code, '-')[-1]")}, '') AS line_type,
       CASE service_id WHEN 'USD' THEN 'todos_os_dias' WHEN 'US_' THEN 'util_e_sabado'
            WHEN 'U__' THEN 'dia_util' WHEN '_SD' THEN 'fim_de_semana' WHEN '_S_' THEN 'sabado'
            WHEN '__D' THEN 'domingo' ELSE 'outro' END AS day_type,
       CASE WHEN direction_id = '0' THEN 'ida' ELSE 'volta' END AS direction
FROM (
    SELECT *, {_strip_sql("coalesce(route_short_name, route_id)")} AS code
    FROM gtfs_trips LEFT JOIN gtfs_routes USING (feed_id, route_id)
)
"""

TRIP_LABELS = f"""
SELECT feed_id, trip_id, route_id, route_short_name, route_long_name,
       operating_area, line_type, day_type, direction
FROM ({_LABELLED_TRIPS})
"""

ENRICH_TRIPS = f"""
SELECT feed_id, trip_id, route_id, service_id, direction_id, shape_id,
       n_stops, start_s, end_s, a.origin_stop, a.dest_stop, duration_min, length_km,
       corridor_share, main_corridor, route_short_name, route_long_name,
       origin_lat, origin_lon, origin_routes, dest_lat, dest_lon, dest_routes,
       origin_center_km, dest_center_km,
       length_km / nullif(duration_min / 60, 0) AS speed_kmh, n_stops / nullif(length_km, 0) AS stops_per_km,
       operating_area, line_type, day_type, direction
FROM ({_LABELLED_TRIPS})
JOIN ({TRIP_ATTRIBUTES}) a USING (feed_id, trip_id)
JOIN ({CORRIDOR_COVERAGE}) USING (feed_id, trip_id)
JOIN ({TRIP_ENDPOINTS}) USING (feed_id, trip_id)
LEFT JOIN ({SHAPE_LENGTH}) USING (feed_id, shape_id)
"""

_CANDIDATES = (
    f"SELECT * FROM ({ENRICH_TRIPS}) JOIN ({FREQUENCY_BANDS}) USING (feed_id, trip_id)"
)
_PLAUSIBLE = "(duration_min > 0 AND length_km > 0 AND headway_s > 0 AND speed_kmh BETWEEN 1 AND 80)"

SERVICE_TABLE = f"SELECT * FROM ({_CANDIDATES}) WHERE {_PLAUSIBLE}"

IMPLAUSIBLE_BANDS = f"""
SELECT feed_id, trip_id, route_id, start_hour, duration_min, length_km, speed_kmh, headway_s,
       (duration_min > 0) IS NOT TRUE AS bad_duration, (length_km > 0) IS NOT TRUE AS bad_length,
       (headway_s > 0) IS NOT TRUE AS bad_headway, (speed_kmh BETWEEN 1 AND 80) IS NOT TRUE AS bad_speed
FROM ({_CANDIDATES}) WHERE {_PLAUSIBLE} IS NOT TRUE
"""

FEED_QUALITY_COUNTS = f"""
WITH feeds AS (
    SELECT feed_id FROM gtfs_routes UNION SELECT feed_id FROM gtfs_trips
    UNION SELECT feed_id FROM gtfs_stop_times UNION SELECT feed_id FROM gtfs_stops
    UNION SELECT feed_id FROM gtfs_shapes UNION SELECT feed_id FROM gtfs_frequencies
),
matches AS ({STOP_CORRIDOR_MATCH}), visits AS ({_VISITS}),
bands AS ({FREQUENCY_BANDS}), candidates AS ({_CANDIDATES})
SELECT feed_id,
    (SELECT count(*) FROM gtfs_stops WHERE feed_id = f.feed_id) AS n_stop_rows,
    (SELECT count(*) FROM matches WHERE feed_id = f.feed_id) AS n_placed_stops,
    (SELECT count(*) FROM matches WHERE feed_id = f.feed_id AND in_corridor) AS n_corridor_stops,
    (SELECT count(*) FROM visits WHERE feed_id = f.feed_id AND arrival_s IS NULL) AS n_bad_times,
    (SELECT count(*) FROM visits WHERE feed_id = f.feed_id AND stop_sequence IS NULL) AS n_bad_sequences,
    (SELECT count(*) FROM gtfs_frequencies WHERE feed_id = f.feed_id)
        - (SELECT count(*) FROM bands WHERE feed_id = f.feed_id) AS n_bad_bands,
    (SELECT count(*) FROM candidates WHERE feed_id = f.feed_id) AS n_candidate_rows,
    (SELECT count(*) FROM candidates WHERE feed_id = f.feed_id AND {_PLAUSIBLE} IS NOT TRUE)
        AS n_discarded_rows
FROM feeds f
"""

FEED_LINK_CHECK = """
SELECT feed_id, problem, count(*) AS n_rows FROM (
    SELECT feed_id, 'trip_without_route' AS problem
        FROM gtfs_trips ANTI JOIN gtfs_routes USING (feed_id, route_id)
    UNION ALL SELECT feed_id, 'trip_without_shape'
        FROM gtfs_trips ANTI JOIN gtfs_shapes USING (feed_id, shape_id)
    UNION ALL SELECT feed_id, 'trip_without_visits'
        FROM gtfs_trips ANTI JOIN gtfs_stop_times USING (feed_id, trip_id)
    UNION ALL SELECT feed_id, 'trip_without_bands'
        FROM gtfs_trips ANTI JOIN gtfs_frequencies USING (feed_id, trip_id)
    UNION ALL SELECT feed_id, 'visit_without_trip'
        FROM gtfs_stop_times ANTI JOIN gtfs_trips USING (feed_id, trip_id)
    UNION ALL SELECT feed_id, 'visit_without_stop'
        FROM gtfs_stop_times ANTI JOIN gtfs_stops USING (feed_id, stop_id)
    UNION ALL SELECT feed_id, 'band_without_trip'
        FROM gtfs_frequencies ANTI JOIN gtfs_trips USING (feed_id, trip_id)
    UNION ALL SELECT feed_id, 'repeated_route_id' FROM gtfs_routes WHERE route_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY feed_id, route_id) > 1
    UNION ALL SELECT feed_id, 'repeated_trip_id' FROM gtfs_trips WHERE trip_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY feed_id, trip_id) > 1
    UNION ALL SELECT feed_id, 'repeated_stop_id' FROM gtfs_stops WHERE stop_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY feed_id, stop_id) > 1
) GROUP BY feed_id, problem
"""

FEED_HOURLY_HEADWAY = f"""
SELECT feed_id, start_hour, day_type, count(*) AS n_rows, count(DISTINCT route_id) AS n_routes,
       median(headway_s) AS median_headway_s
FROM ({SERVICE_TABLE}) GROUP BY feed_id, start_hour, day_type
"""

CORRIDOR_SERVICE_SUMMARY = f"""
SELECT main_corridor, day_period, count(*) AS n_rows,
       count(DISTINCT (feed_id, route_id)) FILTER (route_id IS NOT NULL) AS n_routes,
       median(headway_s) AS median_headway_s, median(speed_kmh) AS median_speed_kmh,
       avg(corridor_share) AS mean_corridor_share
FROM ({SERVICE_TABLE}) GROUP BY main_corridor, day_period
"""

TRIPS_BY_LINE = """
SELECT *, CASE WHEN direction_id = '0' THEN 'ida' ELSE 'volta' END AS direction
FROM gtfs_trips WHERE route_id IS NOT NULL
"""

SHAPE_POINTS = f"""
SELECT * FROM (
    SELECT DISTINCT feed_id, shape_id, {_parse_sequence_sql("shape_pt_sequence")} AS point_no,
           {_parse_number_sql("shape_pt_lat")} AS lat, {_parse_number_sql("shape_pt_lon")} AS lon
    FROM gtfs_shapes
) WHERE point_no IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
"""

ROUTE_WEEKLY_SCHEDULE = f"""
WITH bands AS (
    SELECT DISTINCT feed_id, trip_id, {_parse_seconds_sql("start_time")} AS start_s, {_parse_seconds_sql("end_time")} AS end_s,
           {_parse_number_sql("headway_secs")} AS headway
    FROM gtfs_frequencies
),
runs AS (
    SELECT DISTINCT feed_id, trip_id, route_id, direction, day_no
    FROM ({TRIPS_BY_LINE}), range(7) AS days(day_no)
    WHERE service_id IN ('USD', 'US_', 'U__', '_SD', '_S_', '__D') AND contains(service_id, 'UUUUUSD'[day_no + 1])
),
hours AS (
    SELECT *, 24 * day_no + hour_no AS week_hour,
           least(end_s, 3600 * hour_no + 3600) - greatest(start_s, 3600 * hour_no) AS overlap_s
    FROM (SELECT *, unnest(range(start_s // 3600, end_s // 3600 + 1)) AS hour_no FROM bands WHERE headway > 0)
    JOIN runs USING (feed_id, trip_id)
)
SELECT feed_id, route_id, direction, (week_hour // 24 % 7 + 1)::INT AS weekday, (week_hour % 24)::INT AS clock_hour,
       sum(overlap_s / headway) AS departures, sum(overlap_s) / sum(overlap_s / headway) AS headway_s
FROM hours WHERE overlap_s > 0 GROUP BY ALL
"""

WALKABLE_SERVICE = f"""
WITH places AS (
    SELECT DISTINCT cp AS place_id, py AS lat, px AS lon FROM corridor_stops WHERE isfinite(py) AND isfinite(px)
),
near AS (
    SELECT DISTINCT lat, lon, feed_id, stop_id FROM places, ({STOP_COORDINATES})
    WHERE stop_id IS NOT NULL AND 1000 * {distance_km_sql("lat", "lon", "stop_lat", "stop_lon")} <= 400
),
service AS (
    SELECT lat, lon, count(DISTINCT (feed_id, route_id)) AS routes, sum(departures) AS departures
    FROM (
        SELECT DISTINCT lat, lon, feed_id, route_id, direction
        FROM near JOIN gtfs_stop_times USING (feed_id, stop_id) JOIN ({TRIPS_BY_LINE}) USING (feed_id, trip_id)
    ) LEFT JOIN ({ROUTE_WEEKLY_SCHEDULE}) USING (feed_id, route_id, direction)
    GROUP BY ALL
)
SELECT place_id, lat, lon, coalesce(stops, 0) AS n_stops, coalesce(routes, 0) AS n_routes,
       coalesce(departures, 0) AS weekly_departures
FROM places
LEFT JOIN (SELECT lat, lon, count(*) AS stops FROM near GROUP BY ALL) USING (lat, lon)
LEFT JOIN service USING (lat, lon)
"""
