"""Spark SQL string builders for expressions that are persisted with a model."""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping

_KEYS_PER_BUCKET = 12


def quote_identifier(name: str) -> str:
    """Quote a column name, which may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def double(value: float) -> str:
    """Format ``value`` as a double literal with no loss of precision."""
    return f"double('{float(value)!r}')"


def text(value: str) -> str:
    """Format ``value`` as a string literal. Hex encoding avoids escaping and prevents SQL injection."""
    return f"string(X'{value.encode().hex()}')"


def finite(name: str, otherwise: str = "NULL") -> str:
    """Build SQL that casts a column to double, replacing null, NaN and infinities with ``otherwise``."""
    cast_expr = f"try_cast({quote_identifier(name)} AS DOUBLE)"
    return f"if(abs({cast_expr}) < double('inf'), {cast_expr}, {otherwise})"


def category(name: str) -> str:
    """Build SQL that casts any column to string. Nulls are preserved, and NaN becomes null rather than 'NaN'."""
    cast_expr = f"string({quote_identifier(name)})"
    return f"if(typeof({quote_identifier(name)}) IN ('double', 'float') AND {cast_expr} = 'NaN', NULL, {cast_expr})"


def isolate_codegen(numeric_expr: str) -> str:
    """Exclude a long numeric expression from whole-stage codegen so that it compiles to a separate method.

    When fused with a scan and an aggregation, a model's formula exceeds the JVM's 8000-byte method limit
    for JIT compilation and runs several times slower. Spark does not fuse a projection that contains a
    higher-order function, so this adds one that evaluates to 0.
    """
    return f"({numeric_expr}) + aggregate(array(), 0D, (zero, nothing) -> zero)"


def lookup(key_expr: str, mapping: Mapping[str, float], default: float) -> str:
    """Build SQL that looks up the string expression ``key_expr`` in ``mapping``, falling back to ``default``.

    Spark map lookups are linear scans, so a large mapping is hash-bucketed into small maps by CRC32.
    """
    buckets: list[dict[str, float]] = [
        {} for _ in range(len(mapping) // _KEYS_PER_BUCKET + 1)
    ]
    for key, value in mapping.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    maps_expr = f"from_json({text(json.dumps(buckets))}, 'array<map<string, double>>')"
    bucket_expr = (
        f"int(crc32(binary({key_expr})) % {len(buckets)})" if len(buckets) > 1 else "0"
    )
    return f"coalesce(try_element_at(get({maps_expr}, {bucket_expr}), {key_expr}), {double(default)})"
