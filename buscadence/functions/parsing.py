"""Lenient parsing of timetable strings. Malformed values become null, so a bad row never fails a job."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, substring_index, when

# A plain cast would also accept 'NaN', '1d' and '0x1p3'. Here \s and \d are ASCII only.
_NUMBER = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_SERVICE_TIME = r"\A\s*+\d{1,3}+:\d{1,3}+:\d{1,3}+\s*+\z"
_SEQUENCE_NUMBER = r"\A\s*+\d{1,9}+\s*+\z"


def is_finite(value: Column) -> Column:
    """Check whether a value is finite. NaN fails the check because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Cast to double, replacing NaN and infinities with null."""
    value = value.try_cast("double")
    return when(is_finite(value), value)


def is_number(text: Column) -> Column:
    """Check whether the text is a finite decimal number, with optional sign, decimal point and exponent.

    To drop invalid rows, filter on this and then cast: a filter on :func:`number` would be pushed
    below its projection, and every row would be parsed twice.
    """
    return text.rlike(_NUMBER) & is_finite(text.try_cast("double"))


def number(text: Column) -> Column:
    """Parse the text as a double, or return null if it fails :func:`is_number`."""
    return when(is_number(text), text.try_cast("double"))


def sequence_number(text: Column) -> Column:
    """Parse a string of one to nine digits as an int, or return null for other input."""
    return when(text.rlike(_SEQUENCE_NUMBER), text.try_cast("int"))


def is_service_time(text: Column) -> Column:
    """Check for ``H:M:S`` format with one to three digits per field. Hours can exceed 23 on overnight trips."""
    return text.rlike(_SERVICE_TIME)


def service_seconds(text: Column) -> Column:
    """Parse the text as whole seconds into the service day, or return null if it fails :func:`is_service_time`."""
    return when(is_service_time(text), prevalidated_service_seconds(text))


def prevalidated_service_seconds(text: Column) -> Column:
    """Compute :func:`service_seconds` without validation, for rows already filtered on :func:`is_service_time`."""
    hours = substring_index(text, ":", 1).try_cast("int")
    minutes = substring_index(substring_index(text, ":", 2), ":", -1).try_cast("int")
    seconds = substring_index(text, ":", -1).try_cast("int")
    return hours * 3600 + minutes * 60 + seconds


def empty_as_null(text: Column) -> Column:
    return nullif(text, lit(""))
