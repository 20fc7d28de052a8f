"""Map matching of vehicle moves to their line's shapes, and interpolation of passage times at distance marks.

Each shape is projected onto a plane, in kilometres, using the latitude of its first point. Positions are
equi-joined to segments on grid cells. A segment is indexed in the finest grid whose cells are larger than its
buffered bounding box, so it covers at most four cells, whether it is ten metres long or ends at a distant outlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    cos,
    explode,
    first,
    floor,
    greatest,
    hypot,
    inline,
    lead,
    least,
    lit,
    log,
    radians,
    struct,
    try_divide,
    when,
)

from buscadence.functions.parsing import number, sequence_number
from buscadence.operators.joins import fact_join, skew_join
from buscadence.plans.moves import (
    DEFAULT_TRACKING_CONFIG,
    MOVE_KEY,
    TrackingConfig,
    seconds_between,
)
from buscadence.plans.schedule import get_trips_with_direction
from buscadence.runtime import materialize
from buscadence.sources.gtfs import LINE_KEY, SHAPE_KEY, Timetables
from buscadence.sources.tables import require_columns

KM_PER_DEGREE = 111.195

_FINEST_CELL_KM, _GRID_RATIO = 1.0, 4.0
# Beyond this distance along a shape, mark_km would overflow an int.
_MAX_SHAPE_LENGTH_KM = 2.0**31 - 1
_PASSTHROUGH_COLUMNS = (
    *MOVE_KEY,
    "to_at",
    "shape_id",
    "session_start",
    "route_id",
    "direction",
)


def match_moves_to_shapes(
    moves: DataFrame,
    timetables: Timetables,
    config: TrackingConfig = DEFAULT_TRACKING_CONFIG,
) -> DataFrame:
    """Match each move to every shape of its line that it advances along, from ``from_km`` to ``to_km``.

    Both endpoints snap to the nearest segment with a compatible heading, which disambiguates loops that use a
    street twice; ties go to the earliest point on the shape. ``moves`` is read twice and should be materialized.
    """
    line_shapes = (
        get_trips_with_direction(timetables).select(*LINE_KEY, "shape_id").distinct()
    )
    active_shapes = skew_join(
        line_shapes, moves.select(*LINE_KEY).distinct(), LINE_KEY, "left_semi"
    )
    segments = materialize(
        _build_shape_segments(
            skew_join(
                timetables.shapes,
                active_shapes.select(*SHAPE_KEY),
                SHAPE_KEY,
                "left_semi",
            ),
            config,
        )
    )
    shape_grids = segments.groupBy(*SHAPE_KEY, "km_per_lon").agg(
        collect_set("cell_km").alias("grids")
    )
    candidates = skew_join(
        moves, skew_join(active_shapes, shape_grids, SHAPE_KEY), LINE_KEY
    )

    x = col("x") - col("x0")
    y = col("y") - col("y0")
    dx = col("dx")
    dy = col("dy")
    fraction = least(
        greatest(try_divide(x * dx + y * dy, dx * dx + dy * dy), lit(0.0)), lit(1.0)
    )
    offset_km = hypot(x - fraction * dx, y - fraction * dy)
    along_km = col("start_km") + fraction * col("length_km")
    snapped_point = struct(offset_km.alias("offset_km"), along_km.alias("along_km"))
    matched_moves = (
        fact_join(
            _project_move_endpoints(candidates),
            _assign_grid_cells(segments, config),
            [*SHAPE_KEY, "cell_km", "column", "row"],
        )
        .filter(
            (col("heading_x") * dx + col("heading_y") * dy > 0)
            & (offset_km <= config.max_offset_km)
        )
        .groupBy(*_PASSTHROUGH_COLUMNS)
        .agg(
            *(
                F.min(when(col("end") == end, snapped_point))["along_km"].alias(
                    f"{end}_km"
                )
                for end in ("from", "to")
            )
        )
    )
    advance_km = col("to_km") - col("from_km")
    hours = seconds_between(col("from_at"), col("to_at")) / 3600
    return matched_moves.filter(
        (advance_km > 0) & (advance_km / hours <= config.max_speed_kmh)
    )


def mark_passages(
    matched_moves: DataFrame, config: TrackingConfig = DEFAULT_TRACKING_CONFIG
) -> DataFrame:
    """Interpolate, to the nearest second, when each matched move passed each mark in ``(from_km, to_km]``."""
    start = col("from_km")
    end = col("to_km")
    spacing = config.mark_spacing_km
    first_mark = (floor(start / spacing) + 1) * spacing
    last_mark = floor(end / spacing) * spacing
    elapsed_s = (
        (col("mark_km") - start)
        / (end - start)
        * seconds_between(col("from_at"), col("to_at"))
    )
    passed_at = col("from_at") + floor(elapsed_s + 0.5).cast("interval second")
    marks = when(
        first_mark <= last_mark, F.sequence(first_mark, last_mark, lit(spacing))
    ).cast("array<int>")
    return matched_moves.withColumn("mark_km", explode(marks)).select(
        *MOVE_KEY,
        "shape_id",
        "mark_km",
        "session_start",
        "route_id",
        "direction",
        passed_at.alias("passed_at"),
    )


def _build_shape_segments(shapes: DataFrame, config: TrackingConfig) -> DataFrame:
    """Split shapes into segments with origin (``x0``, ``y0``) at ``start_km`` and displacement (``dx``, ``dy``)."""
    columns = ["shape_pt_sequence", "shape_pt_lat", "shape_pt_lon"]
    sequence, lat, lon = map(col, columns)
    points = require_columns(shapes, columns, "timetable table shapes").select(
        *SHAPE_KEY,
        sequence_number(sequence).alias("sequence"),
        number(lat).alias("lat"),
        number(lon).alias("lon"),
    )
    shape_window = Window.partitionBy(*SHAPE_KEY).orderBy("sequence", "lat", "lon")
    cumulative_km = F.sum("length_km").over(
        shape_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    extent_in_cells = (
        greatest(F.abs("dx"), F.abs("dy")) + 2 * config.max_offset_km
    ) / _FINEST_CELL_KM
    cell_km = _FINEST_CELL_KM * F.pow(
        _GRID_RATIO, greatest(ceil(log(_GRID_RATIO, extent_in_cells)), lit(0))
    )
    return (
        points.distinct()
        .dropna()
        .withColumn(
            "km_per_lon", KM_PER_DEGREE * cos(radians(first("lat").over(shape_window)))
        )
        .withColumns(
            {"x0": col("lon") * col("km_per_lon"), "y0": col("lat") * KM_PER_DEGREE}
        )
        .withColumns(
            {
                f"d{axis}": lead(f"{axis}0").over(shape_window) - col(f"{axis}0")
                for axis in "xy"
            }
        )
        .withColumn("length_km", hypot("dx", "dy"))
        .withColumn("start_km", coalesce(cumulative_km, lit(0.0)))
        .filter(
            (col("length_km") > 0)
            & (col("start_km") + col("length_km") < _MAX_SHAPE_LENGTH_KM)
        )
        .select(
            *SHAPE_KEY,
            "km_per_lon",
            "x0",
            "y0",
            "dx",
            "dy",
            "start_km",
            "length_km",
            cell_km.alias("cell_km"),
        )
    )


def _assign_grid_cells(segments: DataFrame, config: TrackingConfig) -> DataFrame:
    def explode_cells(axis: str) -> Column:
        endpoints = col(f"{axis}0"), col(f"{axis}0") + col(f"d{axis}")
        low = least(*endpoints) - config.max_offset_km
        high = greatest(*endpoints) + config.max_offset_km
        return explode(F.sequence(_cell(low), _cell(high)))

    return (
        segments.drop("km_per_lon")
        .withColumn("column", explode_cells("x"))
        .withColumn("row", explode_cells("y"))
    )


def _project_move_endpoints(candidates: DataFrame) -> DataFrame:
    """Project both endpoints of each move onto the shape's plane, once per grid resolution the shape uses."""
    x = {end: col(f"{end}_lon") * col("km_per_lon") for end in ("from", "to")}
    y = {end: col(f"{end}_lat") * KM_PER_DEGREE for end in x}
    endpoints = array(
        *(
            struct(lit(end).alias("end"), x[end].alias("x"), y[end].alias("y"))
            for end in x
        )
    )
    heading = (x["to"] - x["from"]).alias("heading_x"), (y["to"] - y["from"]).alias(
        "heading_y"
    )
    return (
        candidates.select(*_PASSTHROUGH_COLUMNS, "grids", *heading, inline(endpoints))
        .withColumn("cell_km", explode("grids"))
        .withColumns({"column": _cell(col("x")), "row": _cell(col("y"))})
    )


def _cell(coordinate_km: Column) -> Column:
    return floor(coordinate_km / col("cell_km"))
