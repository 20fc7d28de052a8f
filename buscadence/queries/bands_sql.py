"""DuckDB reference SQL for the band table queries."""

from buscadence.settings import DEFAULTS

_SPEC = DEFAULTS.features

USABLE_BANDS = "SELECT * FROM band_history WHERE route_id IS NOT NULL AND isfinite(headway_s) AND headway_s > 0"


def finite_or_null_sql(name: str) -> str:
    return f"CASE WHEN isfinite({name}::DOUBLE) THEN {name} END"


def _dictionary_row_sql(name: str, role: str) -> str:
    is_numeric = role in ("numeric", "target")
    value_expr = finite_or_null_sql(name) if is_numeric else name
    numeric_expr = f"({value_expr})::DOUBLE" if is_numeric else "NULL::DOUBLE"
    levels_expr = (
        f"coalesce(list_sort(list(DISTINCT {name}) FILTER ({name} IS NOT NULL)), [])"
    )
    return f"""
    SELECT '{name}' AS column_name, '{role}' AS column_role, count(*) - count({value_expr}) AS n_missing,
           count(DISTINCT {value_expr}) AS n_distinct, min({numeric_expr}) AS min_value, max({numeric_expr}) AS max_value,
           {levels_expr if role == "categorical" else "NULL"}::VARCHAR[] AS levels
    FROM band_history"""


TABLE_OVERVIEW = """
SELECT feed_id, count(*) AS n_rows, count(DISTINCT (feed_id, route_id)) FILTER (route_id IS NOT NULL) AS n_routes
FROM band_history GROUP BY ROLLUP (feed_id)
"""

TABLE_PREVIEW = """
SELECT route_short_name, direction, start_hour, length_km, n_stops, corridor_share, headway_s
FROM band_history ORDER BY band_id LIMIT 8
"""

BAND_DATA_DICTIONARY = " UNION ALL ".join(
    [
        *(_dictionary_row_sql(name, "numeric") for name in _SPEC.numeric),
        *(_dictionary_row_sql(name, "categorical") for name in _SPEC.categorical),
        _dictionary_row_sql("headway_s", "target"),
        _dictionary_row_sql("route_id", "group"),
    ]
)

_TEXT_COLUMNS = (
    "feed_id",
    "route_id",
    "route_short_name",
    "route_long_name",
    *_SPEC.categorical,
)
_CSV_ROUNDTRIP_EXPRS = [f"nullif({name}, '') AS {name}" for name in _TEXT_COLUMNS] + [
    f"{finite_or_null_sql(name)} AS {name}" for name in (*_SPEC.numeric, "headway_s")
]

BAND_TABLE_ROUNDTRIP = (
    f"SELECT * REPLACE ({', '.join(_CSV_ROUNDTRIP_EXPRS)}) FROM band_history"
)

HOURLY_HEADWAY = f"""
SELECT start_hour, day_type, count(*) AS n_rows,
       median(headway_s) AS median_headway_s, median(headway_s) / 60 AS median_headway_min
FROM ({USABLE_BANDS}) GROUP BY start_hour, day_type
"""

HEADWAY_HISTOGRAM = f"""
WITH usable AS ({USABLE_BANDS}),
span AS (SELECT min(headway_s) AS low, max(headway_s) AS high FROM usable),
hits AS (
    SELECT CASE WHEN low = high THEN 0 ELSE least(39, floor(40 * (headway_s - low) / (high - low))) END AS bin,
           count(*) AS n
    FROM usable, span GROUP BY ALL
)
SELECT bin::INT AS bin_no, (low + bin * (high - low) / 40) / 60 AS lower_min,
       (low + (bin + 1) * (high - low) / 40) / 60 AS upper_min, coalesce(n, 0) AS n_rows
FROM span, range(40) AS bins(bin) LEFT JOIN hits USING (bin)
WHERE low < high OR (low = high AND bin = 0)
"""

CORRIDOR_BOX_STATS = f"""
WITH flagged AS (
    SELECT coalesce(isfinite(corridor_share) AND corridor_share > 0, false) AS uses_corridor, headway_s
    FROM ({USABLE_BANDS})
),
boxes AS (
    SELECT uses_corridor, quantile_cont(headway_s, 0.25) AS q1, median(headway_s) AS q2,
           quantile_cont(headway_s, 0.75) AS q3
    FROM flagged GROUP BY uses_corridor
)
SELECT uses_corridor, count(*) AS n_rows, q1 / 60 AS q1_min, q2 / 60 AS median_min, q3 / 60 AS q3_min,
       min(headway_s) FILTER (inside) / 60 AS whisker_low_min,
       max(headway_s) FILTER (inside) / 60 AS whisker_high_min, count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT *, headway_s BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM flagged JOIN boxes USING (uses_corridor)
) GROUP BY uses_corridor, q1, q2, q3
"""
