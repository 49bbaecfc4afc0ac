"""Loads, measures and simplifies area boundaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.columns import evaluate_once
from careroll.functions.geometry import (
    AREA_EPSILON,
    bounding_box,
    centroid,
    shape_moments,
)
from careroll.functions.outlines import simplified_vertex_indices
from careroll.inputs import read_places
from careroll.sources.geojson import load_features, read_feature_lines, to_boundaries
from careroll.sources.scratch import materialize
from careroll.sources.workspace import Workspace


def describe_features(features: DataFrame) -> DataFrame:
    """Return each line's parse status and, if valid, its geometry counts and bounding box."""
    rings = F.flatten("polygons")
    vertices = F.flatten(rings)
    return features.select(
        "line_id",
        "status",
        "statefp",
        "area_name",
        F.array_size("polygons").alias("polygon_count"),
        (F.array_size(rings) - F.array_size("polygons")).alias("hole_count"),
        F.array_size(vertices).alias("vertex_count"),
        *bounding_box(vertices),
    )


def measure_boundaries(boundaries: DataFrame) -> DataFrame:
    """Add ``planar_area`` in square degrees, ``centroid_x`` and ``centroid_y``."""
    moments = F.col("moments")
    has_area = moments["area"] >= AREA_EPSILON
    centroid_point = F.when(has_area, centroid(moments))
    return boundaries.withColumn(
        "moments", evaluate_once(shape_moments(F.col("rings")))
    ).select(
        *boundaries.columns,
        F.when(has_area, moments["area"]).otherwise(0.0).alias("planar_area"),
        centroid_point["x"].alias("centroid_x"),
        centroid_point["y"].alias("centroid_y"),
    )


def simplify_features(features: DataFrame, tolerance: float) -> DataFrame:
    """Simplify each ring to within ``tolerance`` and return one row per retained vertex."""
    rings = features.select(
        "line_id", F.posexplode("polygons").alias("polygon", "rings")
    ).select("line_id", "polygon", F.posexplode("rings").alias("ring", "vertices"))
    vertices = F.col("vertices")
    retained_vertices = F.transform(
        "positions",
        lambda idx: F.struct(
            (idx + 1).alias("vertex_no"), vertices[idx].alias("vertex")
        ),
    )
    return (
        rings.withColumn("positions", simplified_vertex_indices(vertices, tolerance))
        .select(
            "line_id",
            (F.col("polygon") + 1).alias("polygon_no"),
            (F.col("ring") + 1).alias("ring_no"),
            F.inline(retained_vertices),
        )
        .select("line_id", "polygon_no", "ring_no", "vertex_no", "vertex.*")
    )


def load_boundary_files(workspace: Workspace, path: str) -> DataFrame:
    """Overwrite the ``boundaries`` table with valid features from GeoJSON files; report on all."""
    features = load_features(read_feature_lines(workspace.spark, path))
    workspace.warehouse.replace_table("boundaries", to_boundaries(features))
    report = describe_features(features)
    key_columns = ("statefp", "area_name")
    metric_columns = report.drop("line_id", "status", *key_columns).columns
    return report.select(
        *key_columns, (F.col("status") == "ok").alias("loaded"), *metric_columns
    )


def boundary_scan(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Overwrite the ``boundaries`` table with the valid GeoJSON lines and report on every line."""
    workspace = workspace or Workspace.scratch(spark)
    features = materialize(read_places(spark, data_dir))
    workspace.warehouse.replace_table("boundaries", to_boundaries(features))
    return describe_features(features)


def area_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area and centroid of each valid boundary, handling holes and multipolygons."""
    measured = measure_boundaries(to_boundaries(read_places(spark, data_dir)))
    return measured.withColumnRenamed("boundary_id", "line_id").drop("statefp", "rings")


def boundary_simplify(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Return the vertices of each boundary after simplifying to within ``tolerance`` degrees."""
    return simplify_features(read_places(spark, data_dir), tolerance)
