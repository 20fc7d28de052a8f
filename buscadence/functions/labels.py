"""Categorical columns derived from clock times and from the codes that transit operators publish."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    create_map,
    floor,
    lit,
    make_dt_interval,
    pmod,
    regexp_extract_all,
    regexp_replace,
    substring,
    substring_index,
    try_element_at,
    when,
)

from buscadence.functions.parsing import empty_as_null

# Maps each period of the day to its end hour (exclusive).
DAY_PERIODS = {
    "madrugada": 5,
    "pico_manha": 9,
    "entrepico": 17,
    "pico_tarde": 20,
    "noite": 24,
}
OFF_PEAK = "entrepico"

# Day types by service code. A code lists the days served: U weekdays, S Saturday, D Sunday.
DAY_TYPES = {
    "USD": "todos_os_dias",
    "US_": "util_e_sabado",
    "U__": "dia_util",
    "_SD": "fim_de_semana",
    "_S_": "sabado",
    "__D": "domingo",
}
OTHER_DAY_TYPE = "outro"

# Directions of travel.
OUTBOUND, INBOUND = "ida", "volta"

_SURROUNDING_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def clock_hour(service_seconds: Column) -> Column:
    """Return the hour of day (0-23), wrapping at midnight so that service time 25:05 is hour 1."""
    return pmod(floor(service_seconds / 3600), lit(24)).cast("int")


def day_period(hour: Column) -> Column:
    """Map an hour (0-23) to its period of the day. Unknown hours default to off-peak."""
    return coalesce(
        *(when(hour < end, period) for period, end in DAY_PERIODS.items()),
        lit(OFF_PEAK),
    )


def day_type(service_id: Column) -> Column:
    day_type_map = create_map(
        *(lit(text) for pair in DAY_TYPES.items() for text in pair)
    )
    return coalesce(try_element_at(day_type_map, service_id), lit(OTHER_DAY_TYPE))


def day_classes_served(service_id: Column) -> Column:
    """Return the letters of a service code as an array, or null if the code is unknown."""
    return when(
        service_id.isin(*DAY_TYPES), regexp_extract_all(service_id, lit("[USD]"), 0)
    )


def day_class(timestamp: Column) -> Column:
    """Return the service-code letter (U, S or D) for a date or timestamp, ignoring holidays."""
    weekday = F.weekday(timestamp.cast("date"))
    return when(weekday < 5, "U").when(weekday == 5, "S").when(weekday == 6, "D")


def hour_start(timestamp: Column) -> Column:
    """Truncate a local timestamp to the hour. Avoids ``date_trunc``, which applies the session time zone."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), F.hour(timestamp)
    )


def direction_label(direction_id: Column) -> Column:
    """Map exactly '0' to outbound and any other value, including null, to inbound."""
    return when(direction_id == "0", OUTBOUND).otherwise(INBOUND)


def route_code(short_name: Column, route_id: Column) -> Column:
    """Return the public route code, such as '8000-10', trimmed so that padding cannot create extra categories."""
    return _strip(coalesce(short_name, route_id))


def operating_area(code: Column) -> Column:
    """Return the first character of a route code."""
    return empty_as_null(substring(code, 1, 1))


def line_type(code: Column) -> Column:
    """Return the suffix after the last dash of a route code, or the whole code if it has no dash."""
    return empty_as_null(_strip(substring_index(code, "-", -1)))


def _strip(text: Column) -> Column:
    return regexp_replace(text, _SURROUNDING_SPACE, "")
