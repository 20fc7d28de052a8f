"""Equi-joins that handle data skew and growing dimension tables.

Adaptive query execution (AQE) splits a skewed partition only if both join inputs come directly from a
shuffle and no downstream operator relies on the output partitioning. Joining to an aggregate on the same
keys, or grouping by them afterwards, silently disables this and sends a hot key to a single task. These
joins add a hash of the keys as an extra join key, which forces dedicated shuffles without changing the
result. It also lets a sort compare one number instead of ids with long common prefixes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64

MAX_BROADCAST_KEYS = 1_000_000


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left or semi join that lets AQE split hot keys in ``facts``.

    The ``keys`` must have the same names and types on both sides. Spark may broadcast ``lookup`` if it
    is small enough; otherwise both sides are shuffled.
    """
    if how != "inner":
        return _join_with_key_hash(facts, lookup, keys, how).drop("_key_hash")

    # Timetables compress so well that file size estimates would make an inner join broadcast millions of fact
    # rows. A left join prevents that, and the null-safe filter stops the optimizer from rewriting it as inner.
    flagged_lookup = lookup.withColumn("_found", xxhash64(*keys))
    joined = _join_with_key_hash(
        facts.dropna(subset=list(keys)), flagged_lookup, keys, "left"
    )
    return joined.filter("_found <=> _key_hash").drop("_key_hash", "_found")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run :func:`skew_join` as a shuffle hash join, for ``facts`` much larger than ``lookup``.

    Each task holds only its partition of ``lookup``. The fact rows are streamed without sorting.
    """
    return skew_join(facts, lookup.hint("shuffle_hash"), keys, how)


def fact_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join two large tables by sort-merge. Neither is broadcast, and hot keys are split on either side."""
    return _join_with_key_hash(left, right.hint("merge"), keys, "inner").drop(
        "_key_hash"
    )


def fan_out_join(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """One-to-many variant of :func:`fact_join` that hashes ``parents`` and streams ``children`` without sorting."""
    return _join_with_key_hash(
        parents.hint("shuffle_hash"), children, keys, "inner"
    ).drop("_key_hash")


def broadcast_if_few(keys: DataFrame, n_rows: int) -> DataFrame:
    """Broadcast a table of numeric keys if ``n_rows`` is within the limit; larger tables use a shuffle join."""
    return broadcast(keys) if n_rows <= MAX_BROADCAST_KEYS else keys


def _join_with_key_hash(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*keys).alias("_key_hash")
    return left.select("*", key_hash).join(
        right.select("*", key_hash), ["_key_hash", *keys], how
    )
