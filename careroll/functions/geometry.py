"""Planar geometry on rings, represented as arrays of ``struct<x, y>``.

A shape is an array of rings, with shells (exterior rings) wound clockwise and holes wound
counterclockwise. Coordinates are used as is, without projection.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RINGS_TYPE = "array<array<struct<x:double,y:double>>>"

# In square degrees (about one square metre). Smaller areas are treated as floating-point error
# from a degenerate ring.
AREA_EPSILON = 1e-10


def point(x: Column, y: Column) -> Column:
    """Build a ``struct<x, y>`` vertex."""
    return F.struct(x.alias("x"), y.alias("y"))


def _fields(**values: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in values.items()])


def close_ring(ring: Column) -> Column:
    """Append the first vertex to the ring unless it is already closed."""
    first = F.get(ring, 0)
    is_open = first != F.get(ring, F.size(ring) - 1)
    return F.when(is_open, F.array_append(ring, first)).otherwise(ring)


def _map_edges(ring: Column, func: Callable[[Column, Column], Column]) -> Column:
    """Apply ``func(start, end)`` to each edge, including the closing edge to the first vertex."""
    next_vertices = F.concat(F.slice(ring, 2, F.array_size(ring)), F.slice(ring, 1, 1))
    return F.zip_with(ring, next_vertices, func)


def ring_area(ring: Column) -> Column:
    """Compute a ring's signed area, which is negative for counterclockwise winding."""
    doubled_areas = _map_edges(
        ring, lambda start, end: (end["x"] - start["x"]) * (end["y"] + start["y"])
    )
    return F.aggregate(doubled_areas, F.lit(0.0), lambda acc, area: acc + area) / 2


def crosses_ray(start: Column, end: Column, x: Column, y: Column) -> Column:
    """Check whether an edge crosses the ray cast east from ``(x, y)``."""
    x_offset = F.try_divide(
        (y - start["y"]) * (end["x"] - start["x"]), end["y"] - start["y"]
    )
    return ((start["y"] > y) != (end["y"] > y)) & (x < start["x"] + x_offset)


def enclosing_shell(hole: Column, shells: Column) -> Column:
    """Return the zero-based index of the smallest shell containing a hole, or 0 if none does."""
    # Test an edge midpoint, since a hole may touch its shell at a vertex but not mid-edge.
    x, y = ((F.get(hole, 0)[axis] + F.get(hole, 1)[axis]) / 2 for axis in "xy")

    def build_candidate(shell: Column, index: Column) -> Column:
        crossings = _map_edges(shell, lambda start, end: crosses_ray(start, end, x, y))
        is_inside = F.size(F.array_remove(crossings, False)) % 2 == 1
        return F.when(is_inside, _fields(area=ring_area(shell), position=index))

    smallest_index = F.array_min(F.transform(shells, build_candidate))["position"]
    return F.zeroifnull(F.when(F.size(shells) > 1, smallest_index))


def shape_moments(rings: Column) -> Column:
    """Compute a shape's ``area`` and first moments ``moment_x`` and ``moment_y``.

    Each ring is fan-triangulated from its first vertex, which preserves precision for small shapes
    far from the origin. Counterclockwise triangles contribute negative area. Returns null if the
    shape contains a null.
    """

    def triangulate(ring: Column) -> Column:
        x, y = (F.get(ring, 0)[axis] for axis in "xy")

        def build_triangle(a: Column, b: Column) -> Column:
            return _fields(
                doubled_area=(b["x"] - a["x"]) * (a["y"] - y)
                - (a["x"] - x) * (b["y"] - a["y"]),
                sum_x=a["x"] + b["x"] + x,
                sum_y=a["y"] + b["y"] + y,
            )

        return _map_edges(ring, build_triangle)

    def accumulate(acc: Column, triangle: Column) -> Column:
        weight = triangle["doubled_area"]
        return _fields(
            weight=acc["weight"] + weight,
            x=acc["x"] + weight * triangle["sum_x"],
            y=acc["y"] + weight * triangle["sum_y"],
        )

    def rescale(acc: Column) -> Column:
        return _fields(
            area=acc["weight"] / 2, moment_x=acc["x"] / 6, moment_y=acc["y"] / 6
        )

    initial = _fields(weight=F.lit(0.0), x=F.lit(0.0), y=F.lit(0.0))
    return F.aggregate(
        F.flatten(F.transform(rings, triangulate)), initial, accumulate, rescale
    )


def centroid(moments: Column) -> Column:
    """Compute the centroid from ``shape_moments`` output, or null if the area is negligible."""
    area = moments["area"]
    centre = point(
        F.try_divide(moments["moment_x"], area), F.try_divide(moments["moment_y"], area)
    )
    return F.when(F.abs(area) >= AREA_EPSILON, centre)


def oriented_rings(polygons: Column) -> Column:
    """Flatten polygons (each a shell followed by its holes) into a shape, normalizing winding."""

    def orient(ring: Column, index: Column) -> Column:
        is_clockwise = ring_area(ring) >= 0
        return F.when(is_clockwise == (index == 0), ring).otherwise(F.reverse(ring))

    return F.flatten(
        F.transform(polygons, lambda polygon: F.transform(polygon, orient))
    )


def is_complete_shape(rings: Column) -> Column:
    """Check that all rings and vertices are non-null and all coordinates are finite."""

    def is_finite(vertex: Column) -> Column:
        return F.abs(vertex["x"]) + F.abs(vertex["y"]) < float("inf")

    return F.coalesce(F.forall(F.flatten(rings), is_finite), F.lit(False))


def shape_edges(rings: Column) -> Column:
    """Return a shape's non-zero-length edges as ``struct<start, end>``, closing any open rings."""

    def get_ring_edges(ring: Column) -> Column:
        return _map_edges(ring, lambda start, end: _fields(start=start, end=end))

    edges = F.flatten(F.transform(rings, get_ring_edges))
    return F.filter(edges, lambda edge: edge["start"] != edge["end"])


def bounding_box(vertices: Column) -> list[Column]:
    """Return ``min_x``, ``min_y``, ``max_x`` and ``max_y`` columns for an array of vertices."""
    return [
        agg_func(vertices[axis]).alias(f"{prefix}_{axis}")
        for prefix, agg_func in (("min", F.array_min), ("max", F.array_max))
        for axis in "xy"
    ]
