"""Tiled pairwise comparison of large groups, without loading a whole group in one task or creating a row per pair."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    xxhash64,
)

from buscadence.operators.joins import fact_join, skew_join
from buscadence.runtime import materialize


def tile_pairs(
    members: DataFrame, tile_size: int, candidate_levels: Callable[[Column], Column]
) -> DataFrame:
    """Return the tile pairs to compare, as the array columns ``left`` and ``right``.

    ``members`` has the columns ``group``, ``level`` (within the group), ``member`` and ``size``. Each level is
    hash-partitioned into tiles with a total size of about ``tile_size``. A tile is paired with the tiles in its
    group at ``candidate_levels(level)``, an array of levels no lower than its own. Each pair appears once.
    """
    level_keys = ["group", "level"]
    tile_counts = (
        members.groupBy(*level_keys)
        .agg(ceil(F.sum("size") / tile_size).alias("n_tiles"))
        .filter("n_tiles > 1")
    )
    tile_id = pmod(xxhash64("member"), coalesce("n_tiles", lit(1))).alias("tile")
    tiles = materialize(
        skew_join(members, tile_counts, level_keys, "left")
        .groupBy(*level_keys, tile_id)
        .agg(collect_list("member").alias("left"))
    )

    right_tiles = tiles.toDF("group", "partner_level", "partner_tile", "right")
    probes = tiles.select(
        *level_keys,
        "tile",
        explode(candidate_levels(col("level"))).alias("partner_level"),
    )
    pairs = fact_join(probes, right_tiles.drop("right"), ["group", "partner_level"])
    pairs = pairs.filter("level < partner_level OR tile <= partner_tile")
    with_left = fact_join(pairs, tiles, [*level_keys, "tile"])
    return fact_join(
        with_left, right_tiles, ["group", "partner_level", "partner_tile"]
    ).select("left", "right")
