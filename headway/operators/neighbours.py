"""Exact k-nearest-neighbour search for points with small integer coordinates.

Only nearby points are compared. Each distinct location first derives a search radius from the
adjacent points on a Z-order curve, then searches only the grid cells within that radius.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from headway.operators.joins import shuffle_join
from headway.operators.ranking import top_n_per_group
from headway.sources.scratch import materialize

# The curve is split into segments of at most 2**18 locations to bound the window partition size.
_SEGMENT_BITS = 18


def find_nearest_neighbours(
    points: DataFrame,
    group_col: str,
    key: str,
    axes: Sequence[str],
    bits: int,
    count: int,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per point and each of its ``count`` nearest neighbours within ``group_col``.

    The coordinates in ``axes`` must be in ``[0, 2**bits)``. Adds ``neighbour`` (a struct of the
    other point's columns), the squared ``distance`` and ``rank``, breaking ties by lower key.
    The search shuffles that struct many times; ``carry`` limits it to the key and those columns.
    """
    location_cols = [group_col, *axes]
    # Ties go to lower keys, so at most this many points per location can ever be neighbours.
    wanted = count + 1
    neighbour_cols = points.columns if carry is None else [key, *carry]
    candidates = materialize(
        top_n_per_group(points, location_cols, key, wanted, "place").selectExpr(
            *location_cols, "place", f"struct({', '.join(neighbour_cols)}) AS neighbour"
        )
    )
    queries = _with_search_radius(candidates, group_col, axes, bits, wanted)
    cell_keys = [group_col, "level", *(f"{axis}_cell" for axis in axes)]
    occupied_cells = _occupied_cells(candidates, group_col, axes, bits)
    within_radius = (
        shuffle_join(_cells_to_search(queries, axes, bits), occupied_cells, cell_keys)
        .withColumn("distance", expr(_squared_distance_sql(axes, "other_")))
        .filter("distance <= squared_radius")
    )
    # Materializing forces a new shuffle, which lets Spark split skewed locations in the join below.
    nearest = materialize(
        top_n_per_group(
            within_radius, location_cols, f"distance, neighbour.{key}", wanted, "place"
        )
        .groupBy(*location_cols)
        .agg(
            expr(
                "sort_array(collect_list(struct(place, distance, neighbour))) AS nearest"
            )
        )
    )
    nearest_excluding_self = (
        f"slice(filter(nearest, near -> near.neighbour.{key} != {key}), 1, {count})"
    )
    return (
        points.join(nearest, location_cols)
        .selectExpr(
            *points.columns, f"posexplode({nearest_excluding_self}) AS (position, near)"
        )
        .selectExpr(
            *points.columns, "near.neighbour", "near.distance", "position + 1 AS rank"
        )
    )


def _with_search_radius(
    candidates: DataFrame, group_col: str, axes: Sequence[str], bits: int, wanted: int
) -> DataFrame:
    """Return each location with a ``squared_radius`` covering its ``wanted`` nearest points."""
    z_order = " + ".join(
        f"shiftleft(bigint(getbit({axis}, {bit})), {bit * len(axes) + axis_idx})"
        for bit in range(bits)
        for axis_idx, axis in enumerate(axes)
    )
    adjacent_points = f"""
        collect_list(struct({", ".join(axes)})) OVER (
            PARTITION BY {group_col}, shiftright(z_order, {_SEGMENT_BITS}) ORDER BY z_order, place
            ROWS BETWEEN {2 * wanted} PRECEDING AND {2 * wanted} FOLLOWING
        )"""
    distances = f"sort_array(transform(beside, other -> {_squared_distance_sql(axes, 'other.')}))"
    max_squared_radius = len(axes) * 4**bits
    squared_radius = (
        f"coalesce(try_element_at({distances}, {wanted}), {max_squared_radius})"
    )
    return (
        candidates.withColumn("z_order", expr(z_order))
        .withColumn("beside", expr(adjacent_points))
        .filter("place = 1")
        .selectExpr(group_col, *axes, f"{squared_radius} AS squared_radius")
    )


def _cells_to_search(queries: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Explode each query into the grid cells that cover its search radius.

    Uses the grid level whose cells are twice as wide as the radius, so two cells per axis suffice.
    """
    level = f"int(least({bits}, 1 + ceil(log2(greatest(radius, 1)))))"
    # Coordinates are integers, so flooring the per-axis radius cannot exclude a point in range.
    queries = queries.withColumn("radius", expr("floor(sqrt(squared_radius))"))
    queries = queries.withColumn("level", expr(level))
    for axis in axes:
        cell_range = f"sequence(shiftright({axis} - radius, level), shiftright({axis} + radius, level))"
        queries = queries.withColumn(f"{axis}_cell", expr(f"explode({cell_range})"))
    return queries


def _occupied_cells(
    candidates: DataFrame, group_col: str, axes: Sequence[str], bits: int
) -> DataFrame:
    cell_exprs = (f"shiftright({axis}, level) AS {axis}_cell" for axis in axes)
    coordinate_exprs = (f"{axis} AS other_{axis}" for axis in axes)
    all_levels = candidates.withColumn("level", expr(f"explode(sequence(1, {bits}))"))
    return all_levels.selectExpr(
        group_col, "level", *cell_exprs, *coordinate_exprs, "neighbour"
    )


def _squared_distance_sql(axes: Sequence[str], prefix: str) -> str:
    return " + ".join(
        f"({axis} - {prefix}{axis}) * ({axis} - {prefix}{axis})" for axis in axes
    )
