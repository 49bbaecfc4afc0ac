"""Point-in-polygon spatial join implemented with equi-joins only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroll.functions.columns import evaluate_once
from careroll.functions.geometry import (
    bounding_box,
    crosses_ray,
    is_complete_shape,
    shape_edges,
)
from careroll.operators.skew import join_lookup


def _explode_grid_indices(low: Column, high: Column, size: Column) -> Column:
    """Generate one row per grid index that the range from ``low`` to ``high`` overlaps."""
    return F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))


def _edge_delta_y(edge: Column) -> Column:
    return edge["end"]["y"] - edge["start"]["y"]


def locate_points(points: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Add the lowest ``boundary_id`` whose shape contains (``x``, ``y``), or null if none does.

    ``points`` must have no duplicate rows. Containment uses ray casting: a point is inside if an
    eastward ray from it crosses an odd number of edges. Two joins limit the edges tested per point:

    - a square grid, with cells the size of a typical shape, finds candidate bounding boxes;
    - each shape is split into strips of its mean edge height, and only the point's strip is tested.

    With these sizes there are, on average, at most nine grid rows per shape and three strip rows
    per edge. Skewed cells and strips are salted when the lookup table is too large to broadcast.
    Points with null coordinates or outside every bounding box bypass the joins.
    """
    rings = F.col("rings")
    non_horizontal_edges = F.filter(
        shape_edges(rings), lambda edge: _edge_delta_y(edge) != 0
    )
    shapes = (
        boundaries.filter(is_complete_shape(rings))
        .withColumn("edges", evaluate_once(non_horizontal_edges))
        .select("boundary_id", *bounding_box(F.flatten(rings)), "edges")
        .filter(F.size("edges") > 0)
    )
    total_edge_height = F.aggregate(
        "edges", F.lit(0.0), lambda acc, edge: acc + F.abs(_edge_delta_y(edge))
    )
    shapes = shapes.withColumn("strip_height", total_edge_height / F.size("edges"))

    x = F.col("x")
    y = F.col("y")
    strip_height = F.col("strip_height")
    min_x, min_y, max_x, max_y = map(F.col, ("min_x", "min_y", "max_x", "max_y"))
    extent = F.greatest(max_x - min_x, max_y - min_y)
    rms_extent, shape_count, edge_count = shapes.agg(
        F.sqrt(F.avg(extent * extent)),
        F.count("*"),
        F.zeroifnull(F.sum(F.size("edges"))),
    ).first()
    cell_size = F.lit(rms_extent or 1.0)
    bbox_cells = (
        shapes.drop("edges")
        .withColumn("cell_x", _explode_grid_indices(min_x, max_x, cell_size))
        .withColumn("cell_y", _explode_grid_indices(min_y, max_y, cell_size))
    )
    point_cells = points.dropna(subset=["x", "y"]).withColumns(
        {"cell_x": F.floor(x / cell_size), "cell_y": F.floor(y / cell_size)}
    )
    candidates = (
        join_lookup(point_cells, bbox_cells, ["cell_x", "cell_y"], 9 * shape_count)
        .filter(x.between(min_x, max_x) & y.between(min_y, max_y))
        .select(
            *points.columns, "boundary_id", F.floor(y / strip_height).alias("strip")
        )
    )

    start, end = F.col("start"), F.col("end")
    strips = shapes.select("boundary_id", strip_height, F.inline("edges")).select(
        "boundary_id",
        start,
        end,
        _explode_grid_indices(start["y"], end["y"], strip_height).alias("strip"),
    )
    contained = (
        join_lookup(candidates, strips, ["boundary_id", "strip"], 3 * edge_count)
        .filter(crosses_ray(start, end, x, y))
        .groupBy(*points.columns, "boundary_id")
        .agg((F.count("*") % 2 == 1).alias("is_inside"))
        .filter("is_inside")
    )
    return (
        points.unionByName(contained, allowMissingColumns=True)
        .groupBy(*points.columns)
        .agg(F.min("boundary_id").alias("boundary_id"))
    )
