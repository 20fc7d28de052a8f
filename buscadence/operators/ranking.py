"""Ranking, lag and top-k operators that never sort an entire group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    struct,
)

from buscadence.operators.joins import skew_join
from buscadence.runtime import materialize

# monotonically_increasing_id stores the row number in this many low bits, with the partition id above them.
_ROW_NUMBER_BITS = 33
_COPIES_PER_BLOCK = 4096


def with_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a zero-based global row number ordered by ``order_by``.

    Rows are range-partitioned, sorted and numbered within each partition; only the partition sizes are
    collected. The numbering is materialized so that task retries cannot change it.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumn("_row_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_row_id", _ROW_NUMBER_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return numbered.withColumn(
        "position", partition_offset + col("_row_id") % (1 << _ROW_NUMBER_BITS)
    ).drop("_row_id")


def with_group_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``group_size`` and the zero-based ``position`` within each group of non-null ``keys``."""
    ranked = with_position(df, [*keys, *order_by])
    group_stats = ranked.groupBy(*keys).agg(
        F.min("position").alias("_first"), count("*").alias("group_size")
    )
    group_position = col("position") - col("_first")
    return (
        skew_join(ranked, group_stats, keys, "left")
        .withColumn("position", group_position)
        .drop("_first")
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row in the same group; null for a group's first row."""
    ranked = with_position(df, [*keys, *order_by])
    value_columns = [name for name in df.columns if name not in keys]
    shifted = ranked.select(
        *keys,
        (col("position") + 1).alias("position"),
        struct(*value_columns).alias("previous"),
    )
    return ranked.join(shifted, ["position", *keys], "left").select(
        *df.columns, "previous"
    )


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``copy_no``, a zero-based index among duplicates that makes each row identifiable by its content.

    Duplicates are counted and then regenerated in blocks, so a heavily duplicated row is not
    numbered by a single task.
    """
    n_copies = col("_n_copies")
    block_start = col("_first_copy")
    block_starts = sequence(lit(0), n_copies - 1, lit(_COPIES_PER_BLOCK))
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_n_copies"))
        .withColumn("_first_copy", explode(block_starts))
        .repartition(block_start, *df.columns)
        .select(
            *df.columns,
            explode(
                sequence(
                    block_start, least(block_start + _COPIES_PER_BLOCK, n_copies) - 1
                )
            ).alias("copy_no"),
        )
    )


def top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows with their one-based rank in ``place``. Each task emits at most ``k`` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(row_number.alias("place"), "*")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their one-based rank in ``place``.

    Spark also applies the rank limit before the shuffle (for ``k`` up to its window group limit
    threshold, 1000 by default), so a skewed group receives at most ``k`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
