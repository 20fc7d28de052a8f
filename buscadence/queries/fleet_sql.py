"""DuckDB reference SQL for the fleet queries, written for readability rather than performance."""

from buscadence.queries.timetables_sql import (
    SERVICE_TABLE,
    SHAPE_POINTS,
    TRIPS_BY_LINE,
    distance_km_sql,
)

_POLLS = r"""
WITH documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document,
           regexp_extract(file_name, '^posicao_([0-9]{8}T[0-9]{4})\.json$', 1) AS stamp
    FROM (SELECT DISTINCT * FROM fleet_snapshots)
),
listed AS (SELECT *, json_extract(document, '$.l[*]') AS entries FROM documents),
checked AS (
    SELECT *, coalesce(
        json_type(document) = 'OBJECT'
        AND coalesce(json_type(document, '$.l'), 'NULL') IN ('NULL', 'ARRAY')
        AND len([e FOR e IN entries IF json_type(e) IS DISTINCT FROM 'OBJECT'
                 OR coalesce(json_type(e, '$.qv'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT')]) = 0,
        false) AS readable
    FROM listed
)
SELECT poll_id, feed_id, file_name, landed_at, try_strptime(stamp, '%Y%m%dT%H%M') AS snapshot_at, readable,
       CASE WHEN readable THEN entries END AS entries,
       CASE WHEN readable THEN coalesce(list_sum([try_cast(e ->> 'qv' AS BIGINT) FOR e IN entries]), 0)::BIGINT
       END AS vehicles
FROM checked
"""

_CURRENT_POLLS = f"""
SELECT * FROM ({_POLLS}) WHERE snapshot_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed_id, snapshot_at ORDER BY landed_at DESC, poll_id DESC) = 1
"""

_TIME_SLOT = """
CASE isodow(snapshot_at) WHEN 6 THEN 'S' WHEN 7 THEN 'D' ELSE 'U' END AS day_class,
hour(snapshot_at)::INT AS clock_hour
"""

FLEET_HISTORY_STREAM = f"SELECT poll_id, feed_id, file_name, snapshot_at, readable, vehicles FROM ({_POLLS})"

FLEET_SIZE = f"""
SELECT feed_id, snapshot_at, poll_id, readable, len(entries)::INT AS n_entries, vehicles FROM ({_CURRENT_POLLS})
"""

FLEET_UPSERT_STREAM = (
    f"SELECT feed_id, snapshot_at, poll_id, landed_at, vehicles FROM ({_CURRENT_POLLS})"
)

FLEET_HOURLY_STREAM = f"""
SELECT feed_id, date_trunc('hour', snapshot_at) AS hour_start, count(*) AS n_polls,
       min(vehicles) AS min_vehicles, max(vehicles) AS max_vehicles, avg(vehicles) AS mean_vehicles
FROM ({_POLLS}) WHERE readable AND snapshot_at IS NOT NULL GROUP BY ALL
"""

FLEET_SNAPSHOT_SCAN = f"""
SELECT feed_id, snapshot_at, entry_no::INT AS entry_no, entry ->> 'c' AS route_id,
       CASE (entry -> 'sl')::VARCHAR WHEN '1' THEN 'ida' WHEN '2' THEN 'volta' END AS direction,
       coalesce(try_cast(entry ->> 'qv' AS BIGINT), 0) AS vehicles
FROM (
    SELECT feed_id, snapshot_at, unnest(entries) AS entry, generate_subscripts(entries, 1) AS entry_no
    FROM ({_CURRENT_POLLS})
)
"""

FLEET_CORRIDOR_STREAM = f"""
WITH vehicles AS (
    SELECT snapshot_at, unnest(json_extract(entry, '$.vs[*]')) AS vehicle
    FROM (SELECT snapshot_at, unnest(entries) AS entry FROM ({_POLLS}) WHERE snapshot_at IS NOT NULL)
),
sightings AS (
    SELECT snapshot_at, try_cast(vehicle ->> 'py' AS DOUBLE) AS lat, try_cast(vehicle ->> 'px' AS DOUBLE) AS lon
    FROM vehicles
    WHERE json_type(vehicle, '$.py') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
      AND json_type(vehicle, '$.px') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
),
closest AS (
    SELECT lat, lon, cc, nc, 1000 * {distance_km_sql("lat", "lon", "py", "px")} AS metres
    FROM (SELECT DISTINCT lat, lon FROM sightings),
         (SELECT * FROM corridor_stops JOIN corridors USING (cc) WHERE isfinite(py) AND isfinite(px))
    WHERE metres <= 120
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY metres, cp, cc) = 1
)
SELECT cc AS corridor_id, date_trunc('hour', snapshot_at) AS hour_start, nc AS corridor_name,
       count(*) AS n_sightings
FROM sightings JOIN closest USING (lat, lon) GROUP BY ALL
"""

FLEET_ROUTE_SUPPLY = f"""
WITH polled AS (
    SELECT feed_id, {_TIME_SLOT}, count(*) AS n_snapshots FROM ({_CURRENT_POLLS}) WHERE readable GROUP BY ALL
),
seen AS (
    SELECT feed_id, route_id, direction, {_TIME_SLOT}, sum(vehicles) AS total
    FROM ({FLEET_SNAPSHOT_SCAN}) WHERE route_id IS NOT NULL AND direction IS NOT NULL GROUP BY ALL
)
SELECT feed_id, route_id, direction, day_class, clock_hour, n_snapshots, total / n_snapshots AS mean_vehicles
FROM seen JOIN polled USING (feed_id, day_class, clock_hour)
"""

SCHEDULED_VS_ACTUAL = f"""
SELECT s.feed_id, s.route_id, s.direction, day_class, clock_hour, mean_vehicles, count(headway_s) AS n_bands,
       avg(duration_min * 60 / headway_s) AS scheduled_vehicles,
       mean_vehicles / avg(duration_min * 60 / headway_s) AS supply_ratio
FROM ({FLEET_ROUTE_SUPPLY}) s
LEFT JOIN ({SERVICE_TABLE}) b
    ON b.feed_id = s.feed_id AND b.route_id = s.route_id AND b.direction = s.direction
    AND start_hour = clock_hour AND day_type <> 'outro' AND contains(service_id, day_class)
GROUP BY s.feed_id, s.route_id, s.direction, day_class, clock_hour, mean_vehicles
"""

VEHICLE_MOVES = f"""
WITH polls AS (
    SELECT *, snapshot_at - lag(snapshot_at) OVER (PARTITION BY feed_id ORDER BY snapshot_at) AS pause
    FROM ({_CURRENT_POLLS.replace("fleet_snapshots", "fleet_tracks")}) WHERE readable
),
sessions AS (
    SELECT *, max(CASE WHEN pause IS NULL OR pause > INTERVAL 20 MINUTE THEN snapshot_at END)
              OVER (PARTITION BY feed_id ORDER BY snapshot_at) AS session_start
    FROM polls
),
vehicles AS (
    SELECT feed_id, snapshot_at, session_start, entry ->> 'c' AS route_id,
           CASE (entry -> 'sl')::VARCHAR WHEN '1' THEN 'ida' WHEN '2' THEN 'volta' END AS direction,
           unnest(json_extract(entry, '$.vs[*]')) AS vehicle
    FROM (SELECT feed_id, snapshot_at, session_start, unnest(entries) AS entry FROM sessions)
),
sightings AS (
    SELECT DISTINCT * EXCLUDE (vehicle), try_cast(vehicle ->> 'p' AS BIGINT) AS vehicle_id,
           try_cast(vehicle ->> 'py' AS DOUBLE) AS lat, try_cast(vehicle ->> 'px' AS DOUBLE) AS lon
    FROM vehicles
    WHERE json_type(vehicle, '$.p') IN ('BIGINT', 'UBIGINT') AND route_id IS NOT NULL AND direction IS NOT NULL
      AND json_type(vehicle, '$.py') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND abs(lat) <= 90
      AND json_type(vehicle, '$.px') IN ('DOUBLE', 'BIGINT', 'UBIGINT') AND abs(lon) <= 180
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY feed_id, vehicle_id ORDER BY snapshot_at) AS step_no
    FROM (SELECT * FROM sightings QUALIFY count(*) OVER (PARTITION BY feed_id, vehicle_id, snapshot_at) = 1)
)
SELECT feed_id, vehicle_id, a.snapshot_at AS from_at, b.snapshot_at AS to_at, a.session_start, route_id, direction,
       a.lat AS from_lat, a.lon AS from_lon, b.lat AS to_lat, b.lon AS to_lon,
       {distance_km_sql("a.lat", "a.lon", "b.lat", "b.lon")} / (epoch(to_at - from_at) / 3600) AS speed_kmh
FROM numbered a JOIN numbered b USING (feed_id, vehicle_id, route_id, direction)
WHERE b.step_no = a.step_no + 1 AND to_at - from_at <= INTERVAL 20 MINUTE AND speed_kmh <= 80
"""

MARK_PASSAGES = f"""
WITH points AS (
    SELECT *, 111.195 * cos(radians(first(lat) OVER in_order)) AS km_per_lon, row_number() OVER in_order AS place
    FROM ({SHAPE_POINTS}) WINDOW in_order AS (PARTITION BY feed_id, shape_id ORDER BY point_no, lat, lon)
),
pieces AS (
    SELECT feed_id, shape_id, a.place, km_per_lon, a.lon * km_per_lon AS x0, a.lat * 111.195 AS y0,
           b.lon * km_per_lon - x0 AS dx, b.lat * 111.195 - y0 AS dy, sqrt(dx * dx + dy * dy) AS length_km
    FROM points a JOIN points b USING (feed_id, shape_id, km_per_lon) WHERE b.place = a.place + 1
),
segments AS (
    SELECT *, sum(length_km) OVER (PARTITION BY feed_id, shape_id ORDER BY place) - length_km AS start_km FROM pieces
),
snaps AS (
    SELECT feed_id, vehicle_id, from_at, to_at, shape_id, session_start, route_id, direction, is_start,
           if(is_start, from_lon, to_lon) * km_per_lon - x0 AS x, if(is_start, from_lat, to_lat) * 111.195 - y0 AS y,
           least(greatest((x * dx + y * dy) / (dx * dx + dy * dy), 0), 1) AS part,
           sqrt(pow(x - part * dx, 2) + pow(y - part * dy, 2)) AS offset_km, start_km + part * length_km AS along_km
    FROM ({VEHICLE_MOVES})
    JOIN (SELECT DISTINCT feed_id, route_id, direction, shape_id FROM ({TRIPS_BY_LINE}))
        USING (feed_id, route_id, direction)
    JOIN segments USING (feed_id, shape_id), (VALUES (true), (false)) AS ends(is_start)
    WHERE (to_lon - from_lon) * km_per_lon * dx + (to_lat - from_lat) * 111.195 * dy > 0
),
placed AS (
    SELECT feed_id, vehicle_id, from_at, shape_id, session_start, route_id, direction,
           epoch(to_at - from_at) AS elapsed_s,
           first(along_km ORDER BY offset_km, along_km) FILTER (is_start) AS from_km,
           first(along_km ORDER BY offset_km, along_km) FILTER (NOT is_start) AS to_km
    FROM snaps WHERE offset_km <= 0.1 GROUP BY ALL
)
SELECT feed_id, vehicle_id, from_at, shape_id, mark::INT AS mark_km, session_start, route_id, direction,
       from_at + to_seconds(floor((mark - from_km) / (to_km - from_km) * elapsed_s + 0.5)) AS passed_at
FROM (
    SELECT *, unnest(range(floor(from_km)::BIGINT + 1, floor(to_km)::BIGINT + 1)) AS mark
    FROM placed WHERE to_km > from_km AND (to_km - from_km) / (elapsed_s / 3600) <= 80
)
"""
