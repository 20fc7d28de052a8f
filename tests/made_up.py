"""Small test input tables covering edge cases. All data, including the corrupted records, is synthetic."""

import csv
import io
import json
import math
import random
import zipfile
from datetime import datetime, timedelta
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN, INF = math.nan, math.inf
MONDAY = datetime(2026, 3, 2)

BAND_SCHEMA = """
    band_id bigint, feed_id string, route_id string, route_short_name string, route_long_name string,
    start_hour int, n_stops bigint, length_km double, duration_min double, speed_kmh double,
    stops_per_km double, origin_center_km double, dest_center_km double, origin_routes bigint,
    dest_routes bigint, corridor_share double, day_period string, day_type string, direction string,
    operating_area string, line_type string, main_corridor string, headway_s double
"""

# A single GTFS feed; the first row of each table is its header.
FEED = {
    "routes": [
        ("route_id", "route_short_name", "route_long_name"),
        ("r1", " 8000- 10\t", 'Centro, "Sul"\nvia ponte'),
        ("r2", None, "Sé"),
        ("r2", "701U", "Sé again"),
        ("r3", " ", None),
        ("007", "2-", "NA"),
        (None, "9-9", "no id"),
    ],
    "trips": [
        ("trip_id", "route_id", "service_id", "direction_id", "shape_id"),
        ("t1", "r1", "USD", "0", "s1"),
        ("t1", "r3", "U__", "0", "s1"),
        ("loop", "r2", "_SD", "1", "s1"),
        ("night", "5unlisted-21", "usd", None, "s2"),
        ("unplaced", None, "__D", "0 ", "s2"),
        ("still", "007", "US_", "0", "s1"),
        ("shapeless", "r1", "_S_", "0", None),
        ("flat", "r1", None, "1", "s0"),
        ("rocket", "r1", "USD", "1", "s9"),
        ("unvisited", "7", "USD", "0", "s1"),
        ("shuttle", "r9", "USD", "0", "s1"),
        (None, "r1", "USD", "0", "s1"),
    ],
    "stop_times": [
        ("trip_id", "arrival_time", "stop_id", "stop_sequence"),
        ("t1", "07:30:00", "far", "10"),
        ("t1", " 7:0:0\t", "hub", "2"),
        ("t1", "07:10:00", "north", " 3 "),
        ("t1", "07:10", None, "1"),
        ("t1", None, "unknown", "x"),
        ("loop", "08:00:00", "twice", "1"),
        ("loop", "08:20:00", "nameless", "2"),
        ("loop", "08:20:00", "nameless", "2"),
        ("loop", "08:40:00", "twice", "3"),
        ("night", "23:50:00", "north", "1"),
        ("night", "23:50:00", "hub", "1"),
        ("night", "25:05:30", "far", "1234567890"),
        ("unplaced", "06:00:00", "lost", "1"),
        ("unplaced", "06:45:00", "Hub", "2"),
        ("still", "09:00:00", "hub", "-1"),
        *(
            (trip, "10:00:00", "hub", "1")
            for trip in ("shapeless", "flat", "rocket", "shuttle", "stray", None)
        ),
        *(
            (trip, "10:30:00", "far", "2")
            for trip in ("shapeless", "flat", "rocket", "shuttle", "stray", None)
        ),
    ],
    "stops": [
        ("stop_id", "stop_name", "stop_lat", "stop_lon"),
        ("hub", "Terminal", "-23.5500", "-46.6330"),
        ("north", None, " -2.35e1 ", "-46.6"),
        ("far", "Fim", "-23.6", "-46.7"),
        ("twice", "Zeta", "-23.5501", "-46.6330"),
        ("twice", "Álamo", "0", "+0."),
        ("nameless", "Sem nome", "-23.4", "-46.5"),
        ("lost", "Perdido", "-23,5", "-46.6"),
        ("void", "Vazio", "NaN", "1e999"),
        (None, "Anônimo", "-23.5500", "-46.6330"),
    ],
    "shapes": [
        ("shape_id", "shape_pt_lat", "shape_pt_lon", "shape_dist_traveled"),
        ("s1", "-23.55", "-46.633", "0"),
        ("s1", "-23.6", "-46.7", "10000.5"),
        ("s1", "-23.59", "-46.69", "9000"),
        ("s1", None, None, "inf"),
        ("s2", "-23.5", "-46.6", "1.5E4"),
        ("s0", "-23.5", "-46.6", "0"),
        ("s9", "-23.5", "-46.6", "40000.1"),
        ("s?", "-23.5", "-46.6", "12d"),
        (None, "-23.5", "-46.6", "5"),
    ],
    "frequencies": [
        ("trip_id", "start_time", "headway_secs"),
        ("t1", "07:00:00", "600"),
        ("t1", "07:00:00", "600"),
        ("t1", "07:30:00", "450.5"),
        ("t1", "17:00:00", "0"),
        ("t1", "18:00:00", "-60"),
        ("t1", "19:00:00", "soon"),
        ("t1", "7h", "600"),
        ("night", "25:05:00", "1800"),
        *(
            (trip, "12:00:00", "900")
            for trip in ("loop", "unplaced", "still", "shapeless", "flat", "rocket")
        ),
        *((trip, "20:00:00", "900") for trip in ("unvisited", "unlisted", None)),
    ],
}

CORRIDORS = [
    (1, "Eixo B"),
    (2, 'Eixo A, "Sul" '),
    (3, None),
    (4, "Eixo sem paradas"),
    (5, ""),
]
CORRIDOR_STOPS = [
    (20, 2, "Terminal", -23.5501, -46.6330),
    (10, 2, "Terminal\r\nB/C", -23.5501, -46.6330),
    (10, 1, " Terminal ", -23.5501, -46.6330),
    (30, 2, "", -23.5001, -46.6),
    (30, 2, "", -23.5001, -46.6),
    (40, 3, None, -23.4, -46.5),
    (50, 99, "Unlisted", -23.6, -46.7),
    (60, 1, "Nowhere", None, -46.7),
    (70, 5, "Not finite", NAN, INF),
]


def write_table(path, rows, ddl):
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_feeds(output_dir, feeds):
    """Write ``{feed_id: feed}`` to Parquet as the six GTFS tables."""
    for table, (header, *_) in next(iter(feeds.values())).items():
        rows = [
            (feed_id, *row)
            for feed_id, feed in feeds.items()
            for row in feed.get(table, [])[1:]
        ]
        write_table(
            f"{output_dir}/gtfs_{table}.parquet",
            rows,
            ", ".join(f"{c} string" for c in ("feed_id", *header)),
        )


def with_column(rows, name, values):
    """Return a feed table with a column appended, padding ``values`` with nulls."""
    return [(*row, value) for row, value in zip_longest(rows, [name, *values])]


def to_csv_text(rows):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue()


def make_zip(members):
    """Return the bytes of a ZIP archive built from ``{name: rows, text or bytes}``."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(
                f"{name}.txt", to_csv_text(data) if isinstance(data, list) else data
            )
    return buffer.getvalue()


def archives():
    """Return GTFS feed archives in ingestion order. Archives 3, 7, 9 and 12 are the current feed versions."""
    header = FEED["frequencies"][0]
    revised_frequencies = [
        header,
        ("t1", "7:00:00", "6e2"),
        ("t1", "07:30:00", "300"),
        ("t1", "07:30:00", "900"),
        ("t1", "31:00:00", "1"),
    ]
    edge_case_feed = {
        "agency": "agency_id,agency_name\n",
        "calendar": "",
        "stops": '﻿"stop_name",stop_id,zone,stop_id\r\n\r\n" Sé, ""A""\r\nB ",007,NA,x,surplus\r\n""\r\n,8\r\n,8\r\n',
        "trips": "trip_id,stop_id\nt1,not a trip field\n",
        "nested/routes": "route_id\nignored\n",
        "fare_rules": b"\xff not UTF-8, but not expected either",
    }
    corrupt_zip = bytearray(make_zip(FEED))
    corrupt_zip[60:70] = bytes(10)
    versions = [
        ("x", 1, make_zip(FEED)),
        ("y", 1, make_zip(FEED)),
        ("x", 5, make_zip({**FEED, "frequencies": revised_frequencies})),
        ("z", 2, make_zip({**FEED, "frequencies": revised_frequencies})),
        ("broken", 1, b"<html>503</html>"),
        ("x", 9, make_zip(FEED)[:-30]),
        ("z", 2, make_zip(FEED)),
        ("x", 3, make_zip({"routes": FEED["routes"]})),
        (
            "y",
            4,
            make_zip({name: rows for name, rows in FEED.items() if name != "shapes"}),
        ),
        (
            "y",
            8,
            make_zip({**FEED, "agency": "agency_name\nMetrô\n".encode("latin-1")}),
        ),
        ("z", 8, bytes(corrupt_zip)),
        ("awkward", 1, make_zip(edge_case_feed)),
    ]
    return [
        (i, feed_id, MONDAY + timedelta(days=day), data)
        for i, (feed_id, day, data) in enumerate(versions, 1)
    ]


def polls():
    """Return vehicle position polls in ingestion order. 02:30 on 8 March 2026 falls in New York's DST gap."""
    vehicle_at_hub = {"p": 1, "py": -23.55, "px": -46.633}
    vehicles = [
        vehicle_at_hub,
        vehicle_at_hub,
        {"py": "-23.55", "px": -46.633},
        {"py": -23.4, "px": -46.5},
        {"py": 0, "px": 0},
        7,
        None,
        json.dumps(vehicle_at_hub),
    ]
    payload = {
        "l": [
            {"c": "r1", "sl": 1, "qv": 3, "vs": vehicles},
            {"c": "r1", "sl": 1, "qv": 1, "vs": json.dumps([vehicle_at_hub])},
            {"c": "r2", "sl": 2, "qv": None, "vs": [vehicle_at_hub]},
            {"c": 7, "sl": "1", "qv": 2},
            {"sl": 1.0},
        ]
    }
    malformed_bodies = [
        '{"l": [{"qv": "3"}]}',
        '{"l": [{"qv": 3.0}]}',
        '{"l": [null]}',
        '{"l": [1]}',
        '{"l": {}}',
        '{"l": [{"qv"',
    ]
    malformed_bodies += [
        "{} and more",
        "{},{}",
        "[{}]",
        "null",
        "",
        "{'l': []}",
        "<html>503</html>",
    ]
    malformed_bodies += ['{},{"marker":"end"}]} junk']
    responses = [
        ("a", "20260302T0705", json.dumps(payload)),
        ("a", "20260302T0710", json.dumps(payload, indent=2)),
        ("a", "20260302T0715", "{}"),
        ("b", "20260302T0715", '{"l": null}'),
        ("a", "20260307T1200", json.dumps(payload)),
        ("a", "20260308T0230", json.dumps(payload)),
        *(
            ("b", f"20260303T08{minute:02}", body)
            for minute, body in enumerate(malformed_bodies)
        ),
        *(
            ("a", timestamp, json.dumps(payload))
            for timestamp in (
                "20260230T0700",
                "20260302T2400",
                "20260302T0760",
                "ultima",
            )
        ),
        ("a", "20260302T0710", '{"l": [{"qv": "s/d"}]}'),
        ("a", "20260302T0720", '{"l": [{"c": "r1", "sl": 1, "qv": 8}]}'),
    ]
    rows = [
        (
            i,
            feed_id,
            f"posicao_{timestamp}.json",
            MONDAY + timedelta(days=7, minutes=i),
            body,
        )
        for i, (feed_id, timestamp, body) in enumerate(responses, 1)
    ]
    tied_row = (99, *rows[2][1:4], '{"l": []}')
    return [*rows, tied_row, rows[0], rows[1], rows[1], rows[-3]]


def make_tracks():
    """Return ``polls()`` plus buses moving from the hub along shape s1 across midnight. All but bus 1 have anomalies."""

    def make_position(vehicle_id, minute):
        return {
            "p": vehicle_id,
            "py": -23.55 - 0.05 * minute / 70,
            "px": -46.633 - 0.067 * minute / 70,
        }

    rows = []
    for minute in (1, 6, 11, 16, 36, 57, 62, 68):
        vehicles = [
            make_position(1, minute),
            make_position(1, minute),
            make_position(2, 70 - minute),
            make_position(3, 5),
            make_position(4, 30 * minute),
            make_position(5, minute),
        ]
        vehicles += [
            make_position(5, 11),
            make_position("6", minute),
            make_position(7.0, minute),
            {**make_position(8, minute), "py": -123.5},
        ]
        entries = [
            {"c": "r1", "sl": 1, "vs": vehicles},
            {"c": "r1", "sl": 1 + (minute > 11), "vs": [make_position(9, minute)]},
        ]
        entries += [
            {"c": "unknown", "sl": 2, "vs": [make_position(10, minute)]},
            {"sl": 1, "vs": [make_position(1, 0)]},
        ]
        polled_at = MONDAY + timedelta(days=1, minutes=minute - 10)
        rows.append(
            (
                200 + minute,
                "a",
                f"posicao_{polled_at:%Y%m%dT%H%M}.json",
                polled_at,
                json.dumps({"l": entries}),
            )
        )
    return [*polls(), *rows, rows[1]]


def bands(n_routes=64, seed=7):
    """Generate time band rows whose headways depend on hour, day type and operating area."""
    rng = random.Random(seed)
    rows = []
    for route in range(n_routes):
        length = rng.uniform(5, 30)
        duration = rng.uniform(30, 90)
        area = rng.randint(1, 4)
        route_attrs = {
            "feed_id": "lone" if route == 0 else "small" if route % 4 == 0 else "big",
            "route_id": f"r{route // 4 if route % 4 == 0 else route}",
            "route_short_name": rng.choice([f"{area}00{route}-10", None, "NA"]),
            "route_long_name": rng.choice(['Sé, "A"\r\nB\\', " Lapa ", "", None]),
            "n_stops": rng.randint(10, 60),
            "length_km": length,
            "duration_min": duration,
            "speed_kmh": 60 * length / duration,
            "stops_per_km": rng.uniform(1, 4),
            "origin_center_km": rng.uniform(0, 20),
            "dest_center_km": None,
            "origin_routes": rng.randint(1, 9),
            "dest_routes": 3,
            "corridor_share": rng.choice([0.0, rng.random()]),
            "day_type": rng.choice(["dia_util", "domingo"]),
            "direction": "ida",
            "operating_area": str(area),
            "line_type": rng.choice(
                ["10", "10", "10 ", "", "it's ${x} \\ __THIS__", f"rare{route}"]
            ),
            "main_corridor": rng.choice([None, None, "Eixo B", "desconhecido"]),
        }
        for hour in rng.sample(range(24), rng.randint(6, 14)):
            is_sunday = route_attrs["day_type"] == "domingo"
            headway = 30 * round(
                math.exp(
                    2 + 0.06 * hour + 0.5 * is_sunday + 0.1 * area + rng.gauss(0, 0.1)
                )
            )
            row = {
                **route_attrs,
                "start_hour": hour,
                "day_period": rng.choice(["noite", "entrepico"]),
                "headway_s": float(headway),
            }
            if rng.random() < 0.15:
                missing_col = rng.choice(
                    [
                        "start_hour",
                        "n_stops",
                        "day_period",
                        "length_km",
                        "speed_kmh",
                        "corridor_share",
                    ]
                )
                row[missing_col] = (
                    rng.choice([None, NAN, INF, -INF])
                    if isinstance(row[missing_col], float)
                    else None
                )
            rows.append(row)
    rows += [{**rows[20], "headway_s": label} for label in (None, NAN, INF, 0.0, -60.0)]
    rows += [
        {**rows[20], "route_id": None},
        {**rows[20], "feed_id": "unusable", "route_id": None},
        *rows[30:60],
    ]
    return [{**row, "band_id": i} for i, row in enumerate(rows, 1)]


def proposals():
    rows = [
        {**band, "operating_area": int(band["operating_area"])}
        for band in bands(n_routes=4, seed=8)[:30]
    ]
    rows += [
        {
            **rows[0],
            "operating_area": 9,
            "direction": "IDA",
            "line_type": "new",
            "main_corridor": "Eixo Z",
        },
        {},
        rows[1],
    ]
    notes = ['see "annex", page 2\nline two', " padded ", "", None, "x" * 5000]
    return [
        {
            **row,
            "proposal_id": i,
            "plan_code": f"{i:05}",
            "plan_note": notes[i % len(notes)],
        }
        for i, row in enumerate(rows, 1)
    ]
