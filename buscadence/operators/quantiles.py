"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module first
aggregates rows to counts per distinct value. While a group still has too many values, it is split into
range slices, and consecutive slices that contain no target rank are collapsed into a single value with
their total count. This preserves the target order statistics, so the final step can run
``percentile`` on a bounded number of values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    percentile,
    percentile_approx,
    posexplode,
    struct,
    when,
)

from buscadence.operators.joins import lookup_join, skew_join
from buscadence.runtime import (
    count_row_occurrences,
    materialize,
    materialize_with_metrics,
)

MAX_VALUES_PER_GROUP = 65_536

_SLICES = 128
# The slice boundaries of one group take about a kilobyte.
_MAX_BROADCAST_GROUPS = 20_000


class ValueCounts:
    """A materialized frequency table with the count ``n`` of each ``value`` per group of ``keys``.

    Null keys form their own groups.
    """

    def __init__(self, counts: DataFrame, keys: Sequence[str]) -> None:
        self.keys = list(keys)
        self.counts, self._n_values = materialize_with_metrics(counts)

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], value: Column, n_rows: int = 0
    ) -> ValueCounts:
        """Count occurrences of ``value`` in ``df``. The row estimate ``n_rows`` only affects partition sizing."""
        values = df.select(*keys, value.cast("double").alias("value"))
        return cls(count_row_occurrences(values, n_rows), keys)

    def quantiles(
        self, probabilities: Sequence[float], max_values: int = MAX_VALUES_PER_GROUP
    ) -> DataFrame:
        """Return ``n_rows`` and the linearly interpolated ``quantiles`` per group, ignoring null values."""
        counts = self.counts.filter(col("value").isNotNull()).select(
            group_key(self.keys), "value", "n"
        )
        n_values = self._n_values
        while n_values > max_values and _any_group_exceeds(counts, max_values):
            prev_n_values = n_values
            # Approximate boundaries can change on recomputation, so materialize the slices before reading them twice.
            sliced = materialize(_with_slice(counts, n_values, max_values))
            counts, n_values = materialize_with_metrics(
                _collapse_non_target_slices(sliced, probabilities)
            )
            if n_values == prev_n_values:
                raise ValueError(
                    f"{len(probabilities)} quantiles do not fit in {max_values} values per group"
                )
        quantiles = percentile("value", list(probabilities), col("n"))
        summary = counts.groupBy("_group").agg(
            F.sum("n").alias("n_rows"), quantiles.alias("quantiles")
        )
        return summary.select(
            *(col("_group")[key].alias(key) for key in self.keys), "n_rows", "quantiles"
        )


def exact_medians(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column], n_rows: int = 0
) -> DataFrame:
    """Compute ``n_rows`` and each measure's exact median per group in one pass over ``df``, ignoring nulls.

    For high-cardinality values, pass an estimate of the total row count to keep partitions small.
    """
    values = array(*(measure.cast("double") for measure in measures.values()))
    unpivoted = df.select(*keys, posexplode(values).alias("_measure", "value"))
    medians = ValueCounts.of(
        unpivoted, [*keys, "_measure"], col("value"), n_rows * len(measures)
    ).quantiles([0.5])
    return medians.groupBy(*keys).agg(
        F.max("n_rows").alias("n_rows"),
        *(
            F.max(when(col("_measure") == index, col("quantiles")[0])).alias(name)
            for index, name in enumerate(measures)
        ),
    )


def group_key(keys: Sequence[str]) -> Column:
    """Pack the keys into a ``_group`` struct that acts as a null-safe join key."""
    return struct(*keys or [lit(0).alias("all")]).alias("_group")


def _any_group_exceeds(counts: DataFrame, max_values: int) -> bool:
    return (
        not counts.groupBy("_group").count().filter(col("count") > max_values).isEmpty()
    )


def _with_slice(counts: DataFrame, n_values: int, max_values: int) -> DataFrame:
    """Split oversized groups into slices. The boundaries are approximate, but the final quantiles stay exact.

    Shuffling by group sends all values of an oversized group to one task, so the boundaries are broadcast
    when ``n_values`` allows only a few such groups. Otherwise a shuffle hash join avoids sorting the values.
    """
    cut_probabilities = [step / _SLICES for step in range(1, _SLICES)]
    cuts = (
        counts.groupBy("_group")
        .agg(
            count("*").alias("width"),
            percentile_approx("value", cut_probabilities, 8 * _SLICES).alias("cuts"),
        )
        .filter(col("width") > max_values)
    )
    slice_index = coalesce(
        array_size(F.filter("cuts", lambda cut: cut < col("value"))), lit(0)
    )
    if n_values // max_values <= _MAX_BROADCAST_GROUPS:
        with_cuts = skew_join(counts, broadcast(cuts), ["_group"], "left")
    else:
        with_cuts = lookup_join(counts, cuts, ["_group"], "left")
    return with_cuts.select(*counts.columns, slice_index.alias("slice"))


def _collapse_non_target_slices(
    sliced: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Collapse consecutive slices that contain no target rank into a single value."""
    group_window = Window.partitionBy("_group")
    last_rank = F.sum("n").over(group_window.orderBy("slice")) - 1
    first_rank = last_rank - col("n") + 1
    target_ranks = [
        (F.sum("n").over(group_window) - 1) * probability
        for probability in probabilities
    ]
    has_target = reduce(
        or_,
        (
            (first_rank <= ceil(rank)) & (floor(rank) <= last_rank)
            for rank in target_ranks
        ),
    )
    collapse_aggs = F.min("value").alias("value"), F.sum("n").alias("n")
    totals = sliced.groupBy("_group", "slice").agg(*collapse_aggs)
    slices = totals.withColumn("wanted", has_target).withColumn(
        "run", count_if("wanted").over(group_window.orderBy("slice"))
    )

    target_values = skew_join(
        sliced, slices.filter("wanted").select("_group", "slice"), ["_group", "slice"]
    )
    collapsed = (
        slices.filter(~col("wanted")).groupBy("_group", "run").agg(*collapse_aggs)
    )
    return target_values.drop("slice").unionByName(collapsed.drop("run"))
