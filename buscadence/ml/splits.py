"""Group-aware splits that keep all rows of a group, normally a route, in the same split or fold.

The bands of a route share nearly all their features. A row-level split would leak training routes
into the test set and overestimate model performance.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    concat_ws,
    count_if,
    desc,
    inline,
    lit,
    md5,
    struct,
    substring,
    try_divide,
    when,
)

from buscadence.operators.joins import skew_join
from buscadence.operators.ranking import with_group_position, with_position
from buscadence.runtime import materialize
from buscadence.sources.tables import create_local_df

# Values of the split column.
TRAIN, TEST = "treino", "teste"

_MAX_COLLECTED_GROUPS = 4096
_DIGITS_PER_PASS = 3


def group_holdout(
    df: DataFrame, group_cols: Sequence[str], test_fraction: float, seed: int
) -> DataFrame:
    """Add ``split``, assigning exactly ``test_fraction`` of the groups, rounded up, to the test set."""
    return df.withColumn(
        "split", _split_label(in_group_sample(df, group_cols, test_fraction, seed))
    )


def in_group_sample(
    df: DataFrame, group_cols: Sequence[str], fraction: float, seed: int
) -> Column:
    """Return a predicate matching the first ``fraction`` of the groups, rounded up, in seeded hash order.

    Only the cutoff group has to be found, which needs no global sort: counting groups by hash prefix
    narrows it down to a small range. Each row then compares its hash with the cutoff, so applying
    the split needs no join.
    """
    _check_fraction(fraction)
    hashes_df = materialize(
        df.select(*group_cols)
        .distinct()
        .select(_draw(group_cols, seed).alias("_draw"), *group_cols)
    )
    prefix, counts = "", _count_by_prefix(hashes_df, "")
    n_groups = sum(count for _, count in counts)
    remaining = math.ceil(Fraction(str(fraction)) * n_groups)
    if not 0 < remaining < n_groups:
        raise ValueError(
            f"a share of {fraction} of {n_groups} groups would leave one side empty"
        )

    while True:
        for prefix, count in counts:
            if remaining <= count:
                break
            remaining -= count
        if remaining <= _MAX_COLLECTED_GROUPS or len(prefix) == 32:
            break
        counts = _count_by_prefix(hashes_df, prefix)

    cutoff_row = (
        hashes_df.filter(col("_draw").startswith(prefix))
        .orderBy(*hashes_df.columns)
        .take(remaining)[-1]
    )
    cutoff = struct(
        *(
            lit(cutoff_row[name]).cast(dtype).alias(name)
            for name, dtype in hashes_df.dtypes
        )
    )
    return struct(_draw(group_cols, seed).alias("_draw"), *group_cols) <= cutoff


def group_holdout_by_key(
    df: DataFrame,
    keys: Sequence[str],
    group_cols: Sequence[str],
    test_fraction: float,
    seed: int,
) -> DataFrame:
    """Split as :func:`group_holdout` does, separately per value of ``keys``. ``group_cols`` must include ``keys``."""
    _check_fraction(test_fraction)
    ratio = Fraction(str(test_fraction))
    ranked_df = with_group_position(
        df.select(*group_cols).distinct(), keys, [_draw(group_cols, seed), *group_cols]
    )
    is_test = col("position") * ratio.denominator < col("group_size") * ratio.numerator
    return skew_join(
        df,
        ranked_df.select(*group_cols, _split_label(is_test).alias("split")),
        group_cols,
        "left",
    )


def stable_holdout(
    df: DataFrame, group_cols: Sequence[str], test_fraction: float, seed: int
) -> DataFrame:
    """Add ``split`` using only each group's hash. Sizes are approximate, but assignments are stable as data changes."""
    _check_fraction(test_fraction)
    threshold = f"{int(test_fraction * 2**128):032x}"
    return df.withColumn("split", _split_label(_draw(group_cols, seed) < threshold))


def split_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the rows and groups in each split, and the groups that appear in both."""
    counts_df = df.groupBy(*group_cols).agg(
        *(count_if(col("split") == split).alias(split) for split in (TRAIN, TEST))
    )
    split_stats = [
        struct(
            lit(split).alias("split"),
            F.sum(split).alias("n_rows"),
            count_if(col(split) > 0).alias("n_routes"),
            try_divide(F.sum(split), F.sum(TRAIN) + F.sum(TEST)).alias("row_share"),
            count_if((col(TRAIN) > 0) & (col(TEST) > 0)).alias("n_shared_routes"),
        )
        for split in (TRAIN, TEST)
    ]
    return counts_df.agg(array(*split_stats).alias("sides")).select(inline("sides"))


def group_folds(df: DataFrame, group_cols: Sequence[str], n_folds: int) -> DataFrame:
    """Add ``fold``, equivalent to greedily assigning groups, largest first, to the fold with the fewest rows.

    The greedy algorithm is sequential, but it depends only on the number of groups of each size, and N
    rows have at most sqrt(2N) distinct group sizes. Fold assignments are planned from that histogram,
    and each group's fold is looked up by its rank.
    """
    if n_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {n_folds}")
    ranked_df = with_position(
        df.groupBy(*group_cols).agg(F.count("*").alias("_size")),
        [desc("_size"), *group_cols],
    )
    histogram = sorted(ranked_df.groupBy("_size").count().collect(), reverse=True)
    n_groups = sum(count for _, count in histogram)
    if n_groups < n_folds:
        raise ValueError(f"{n_groups} groups cannot fill {n_folds} folds")

    runs_df = create_local_df(
        df.sparkSession,
        fold_assignment_runs(histogram, n_folds),
        "_size bigint, start bigint, stop bigint, cycle array<int>",
    )
    offset = col("position") - col("start")
    folds_df = (
        ranked_df.join(runs_df, "_size")
        .filter((offset >= 0) & (col("position") < col("stop")))
        .select(*group_cols, col("cycle")[offset % array_size("cycle")].alias("fold"))
    )
    return skew_join(df, folds_df, group_cols, "left").select(*df.columns, "fold")


def fold_assignment_runs(
    histogram: Iterable[tuple[int, int]], n_folds: int
) -> Iterator[tuple[int, int, int, list[int]]]:
    """Yield ``(size, start, stop, cycle)`` runs: groups ranked in [start, stop) go round-robin to the folds in cycle.

    ``histogram`` lists (size, number of groups) by descending size. For each size, groups are assigned to the
    folds with the lowest ``load // size`` until those folds reach the next-lowest value.
    """
    loads, start = [0] * n_folds, 0
    for size, count in histogram:
        end = start + count
        while start < end:
            lowest, *higher = sorted({load // size for load in loads})
            cycle = sorted(
                (fold for fold in range(n_folds) if loads[fold] // size == lowest),
                key=loads.__getitem__,
            )
            stop = (
                min(end, start + (higher[0] - lowest) * len(cycle)) if higher else end
            )
            yield size, start, stop, cycle
            for offset, fold in enumerate(cycle):
                loads[fold] += size * len(range(start + offset, stop, len(cycle)))
            start = stop


def train_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == TRAIN)


def holdout_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("split") == TEST)


def _draw(group_cols: Sequence[str], seed: int) -> Column:
    """Hash a group as the MD5 of 'seed:key:key', which is deterministic across engines and partitionings."""
    return md5(
        concat_ws(":", lit(str(seed)), *(col(key).cast("string") for key in group_cols))
    )


def _count_by_prefix(hashes_df: DataFrame, prefix: str) -> list[tuple[str, int]]:
    extended_prefix = substring("_draw", 1, len(prefix) + _DIGITS_PER_PASS)
    matched_df = (
        hashes_df.filter(col("_draw").startswith(prefix)) if prefix else hashes_df
    )
    return sorted(matched_df.groupBy(extended_prefix).count().collect())


def _split_label(is_test: Column) -> Column:
    return when(is_test, TEST).otherwise(TRAIN)


def _check_fraction(fraction: float) -> None:
    if not 0 < fraction < 1:
        raise ValueError(
            f"the fraction must lie strictly between 0 and 1, got {fraction}"
        )
