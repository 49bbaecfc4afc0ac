"""Adjacency and dissolve for polygons that tile a region and share vertices along common borders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroll.functions.geometry import is_complete_shape, shape_edges
from careroll.functions.outlines import assemble_rings


def find_adjacent_areas(areas: DataFrame) -> DataFrame:
    """Return ``node`` and ``neighbour`` pairs for boundaries that share at least two vertices.

    Each pair appears in both directions. Areas that share a single vertex touch only at a corner
    and are not considered adjacent.
    """
    rings = areas.select("boundary_id", F.explode("rings").alias("ring"))
    vertices = rings.select("boundary_id", F.inline("ring")).dropna().distinct()
    return (
        vertices.withColumnRenamed("boundary_id", "node")
        .join(vertices.withColumnRenamed("boundary_id", "neighbour"), ["x", "y"])
        .filter(F.col("node") != F.col("neighbour"))
        .groupBy("node", "neighbour")
        .count()
        .filter(F.col("count") >= 2)
        .drop("count")
    )


def dissolve(areas: DataFrame, key: str) -> DataFrame:
    """Merge the areas for each key into a single geometry in the ``rings`` column.

    Adjacent polygons traverse a shared border in opposite directions, so interior edges cancel out
    when aggregated by edge. Only the remaining boundary edges are collected into each key's row.
    """
    start = F.col("start")
    end = F.col("end")
    direction = F.col("direction")
    forward = F.struct(F.col("low").alias("start"), F.col("high").alias("end"))
    backward = F.struct(F.col("high").alias("start"), F.col("low").alias("end"))
    return (
        areas.filter(is_complete_shape(F.col("rings")))
        .select(key, "rings")
        .distinct()
        .select(key, F.inline(shape_edges(F.col("rings"))))
        .groupBy(
            key, F.least(start, end).alias("low"), F.greatest(start, end).alias("high")
        )
        .agg(F.sum(F.when(start < end, 1).otherwise(-1)).cast("int").alias("direction"))
        .select(
            key,
            F.explode(
                F.array_repeat(
                    F.when(direction > 0, forward).otherwise(backward), F.abs(direction)
                )
            ).alias("edge"),
        )
        .groupBy(key)
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
        .select(key, assemble_rings(F.col("edges")).alias("rings"))
    )
