"""Spatial joins by great-circle distance, implemented as equi-joins on grid cells.

Space is divided into cubic cells twice as wide as the search radius. Each point belongs to one cell, and
each site is indexed in the eight cells its radius can overlap. A chord is never longer than its arc, so
every pair within the radius shares a cell and the result matches that of a filtered cross join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_get,
    broadcast,
    col,
    collect_list,
    explode,
    floor,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from buscadence.functions.geo import cartesian_m, haversine_km
from buscadence.functions.parsing import is_finite
from buscadence.operators.joins import fact_join, skew_join

MAX_BROADCAST_SITES = 20_000

# Added to the search radius so that rounding errors cannot drop a match, even at radius 0.
_TOLERANCE_M = 0.5


def nearest_within_radius(
    points: DataFrame,
    sites: DataFrame,
    radius_m: float,
    *,
    lat: str = "lat",
    lon: str = "lon",
    keys: Sequence[str] = (),
    max_broadcast_sites: int = MAX_BROADCAST_SITES,
) -> DataFrame:
    """Add ``nearest`` to each point: the closest site within ``radius_m``, or null.

    ``lat`` and ``lon`` name the coordinate columns of ``points``; ``sites`` always uses "lat" and
    "lon". A site only matches points with the same ``keys``. ``nearest`` is a struct of
    ``distance_m``, the site's other columns and its coordinates. Ties are broken by the lowest
    values in that field order.
    """
    if radius_m < 0:
        raise ValueError(f"radius_m must not be negative, got {radius_m}")
    padded_radius_m = radius_m + _TOLERANCE_M
    attributes = [name for name in sites.columns if name not in ("lat", "lon", *keys)]
    sites = sites.filter(is_finite(col("lat")) & is_finite(col("lon")))
    cell = xxhash64(*_grid_cell(col(lat), col(lon), padded_radius_m, shift_m=0)).alias(
        "_cell"
    )

    def build_candidate(site: Column) -> Column:
        distance_m = haversine_km(col(lat), col(lon), site["lat"], site["lon"]) * 1000
        fields = (site[name].alias(name) for name in (*attributes, "lat", "lon"))
        return struct(distance_m.alias("distance_m"), *fields)

    in_range = col("nearest.distance_m") <= radius_m

    if _has_at_most(sites, max_broadcast_sites):
        # Few sites: broadcast the grid index to avoid shuffling the points.
        site_index = _index_sites_by_cell(
            sites.repartition(1), keys, attributes, padded_radius_m
        )
        grid = site_index.groupBy("_cell", *keys).agg(
            collect_list("_site").alias("_sites")
        )
        return (
            points.select("*", cell)
            .join(broadcast(grid), ["_cell", *keys], "left")
            .withColumn("nearest", array_min(transform("_sites", build_candidate)))
            .select(*points.columns, when(in_range, col("nearest")).alias("nearest"))
        )

    # Many sites: deduplicate the points by position so that each position is matched only once.
    position_key = [*keys, lat, lon]
    point_cells = points.select(*position_key).distinct().select("*", cell)
    matches = (
        fact_join(
            point_cells,
            _index_sites_by_cell(sites, keys, attributes, padded_radius_m),
            ["_cell", *keys],
        )
        .select(*position_key, build_candidate(col("_site")).alias("nearest"))
        .filter(in_range)
        .groupBy(*position_key)
        .agg(F.min("nearest").alias("nearest"))
    )
    return skew_join(points, matches, position_key, "left").select(
        *points.columns, "nearest"
    )


def pairs_within_radius(
    points: DataFrame, sites: DataFrame, radius_m: float, *, lat: str, lon: str
) -> DataFrame:
    """Join each point, located by its ``lat`` and ``lon`` columns, to every distinct site position in range.

    The site position is added as the columns "lat" and "lon", which must not already exist in ``points``.
    """
    if radius_m < 0:
        raise ValueError(f"radius_m must not be negative, got {radius_m}")
    padded_radius_m = radius_m + _TOLERANCE_M
    site_index = _index_sites_by_cell(
        sites.filter(is_finite(col("lat")) & is_finite(col("lon"))),
        (),
        (),
        padded_radius_m,
    )
    point_cells = points.withColumn(
        "_cell", xxhash64(*_grid_cell(col(lat), col(lon), padded_radius_m, shift_m=0))
    )
    pairs = fact_join(point_cells, site_index, ["_cell"]).select(
        *points.columns, "_site.lat", "_site.lon"
    )
    return pairs.filter(
        haversine_km(col(lat), col(lon), col("lat"), col("lon")) * 1000 <= radius_m
    )


def _has_at_most(df: DataFrame, n_rows: int) -> bool:
    """Check whether ``df`` has at most ``n_rows`` rows without running a full count."""
    return df.limit(n_rows + 1).count() <= n_rows


def _grid_cell(
    lat: Column, lon: Column, radius_m: float, shift_m: float
) -> list[Column]:
    return [floor((axis - shift_m) / (2 * radius_m)) for axis in cartesian_m(lat, lon)]


def _index_sites_by_cell(
    sites: DataFrame, keys: Sequence[str], attributes: Sequence[str], radius_m: float
) -> DataFrame:
    """Deduplicate sites by key and position, keeping the lowest ``attributes``, and index each in eight cells."""
    unique_sites = sites.groupBy(*keys, "lat", "lon").agg(
        F.min(struct("lat", "lon", *attributes)).alias("_site")
    )
    min_cell = array(*_grid_cell(col("lat"), col("lon"), radius_m, shift_m=radius_m))
    cell_coords = [
        col("_lowest")[axis] + bit_get("_corner", lit(axis)) for axis in range(3)
    ]
    return (
        unique_sites.select(*keys, "_site", min_cell.alias("_lowest"))
        .withColumn("_corner", explode(sequence(lit(0), lit(7))))
        .select(xxhash64(*cell_coords).alias("_cell"), *keys, "_site")
    )
