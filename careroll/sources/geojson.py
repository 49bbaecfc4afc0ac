"""Convert area boundaries to and from GeoJSON (FeatureCollections or line-delimited features)."""

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.errors import MalformedFileError, MissingInputError
from careroll.functions.columns import evaluate_once, let
from careroll.functions.geometry import (
    AREA_EPSILON,
    close_ring,
    enclosing_shell,
    is_complete_shape,
    oriented_rings,
    point,
    ring_area,
)
from careroll.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
ATTRIBUTES_SCHEMA = (
    "properties struct<STATEFP:string, NAME:string>, geometry struct<type:string>"
)
POLYGON_SCHEMA = "array<array<array<double>>>"
BYTE_ORDER_MARK = "\ufeff"


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one valid JSON object.

    ``from_json`` ignores anything after the first value. Wrapping the text in an array forces it to
    parse up to a sentinel element. The sentinel is random, so the input cannot forge it and close
    the array early.
    """
    sentinel = uuid.uuid4().hex
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"end":"{sentinel}"}}]'))
    is_valid = let(
        F.from_json(wrapped, "array<struct<end:string>>", STRICT_JSON_OPTIONS),
        lambda values: (F.array_size(values) == 2)
        & (F.get(values, 1)["end"] == sentinel),
    )
    return F.when(
        text.rlike(r"\A\s*\{") & is_valid,
        F.from_json(text, schema, STRICT_JSON_OPTIONS),
    )


def read_feature_collections(spark: SparkSession, path: str) -> DataFrame:
    """Read FeatureCollection files into one row per feature, with ``line_id`` and ``feature_json``.

    Each document is split into features by a single task and must fit in its memory; geometry
    parsing is deferred and can be distributed. Raises ``MalformedFileError`` if a file is not a
    valid collection.
    """
    documents = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    text = F.ltrim("value", F.lit(BYTE_ORDER_MARK))
    features = F.col("features")
    parsed = parse_json_object(text, "features array<string>")["features"]
    df, metrics = materialize_with_metrics(
        documents.select("_metadata.file_name", evaluate_once(parsed).alias("features"))
        .select(
            F.when(features.isNull(), F.col("file_name")), F.posexplode_outer(features)
        )
        .toDF("broken_file", "position", "feature_json")
        .withColumn("line_id", F.monotonically_increasing_id() + 1),
        broken=F.min("broken_file"),
        files=F.count_if(F.zeroifnull("position") == 0),
    )
    if metrics["broken"] or metrics["files"] < len(documents.inputFiles()):
        name = metrics["broken"] or "An empty file"
        raise MalformedFileError(
            f"{name} at {path} is not a valid JSON object with a list of features"
        )
    return (
        df.filter("position IS NOT NULL")
        .select("line_id", "feature_json")
        .fillna("null")
    )


def read_feature_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON files into ``line_id`` and ``feature_json``, detecting their format.

    The files must be either all FeatureCollections or all line-delimited features.
    """
    lines = spark.read.text(path, recursiveFileLookup=True)
    line = F.col("value")
    is_feature = parse_json_object(line, "type string")["type"].eqNullSafe("Feature")
    if not lines.filter(
        line.rlike('"(features|FeatureCollection)"') & ~is_feature
    ).isEmpty():
        return read_feature_collections(spark, path)
    return lines.select(F.monotonically_increasing_id() + 1, line).toDF(
        "line_id", "feature_json"
    )


def _parse_coordinates(text: Column, geometry_type: Column) -> Column:
    def parse_as(data_type: str) -> Column:
        feature = F.from_json(
            text, f"geometry struct<coordinates:{data_type}>", STRICT_JSON_OPTIONS
        )
        return feature["geometry"]["coordinates"]

    return F.when(geometry_type == "Polygon", F.array(parse_as(POLYGON_SCHEMA))).when(
        geometry_type == "MultiPolygon", parse_as(f"array<{POLYGON_SCHEMA}>")
    )


def _has_complete_coordinates(coords: Column, depth: int) -> Column:
    """Check that every nested array is non-empty and every position has non-null x and y."""
    if depth == 0:
        return F.get(coords, 0).isNotNull() & F.get(coords, 1).isNotNull()
    return (F.size(coords) > 0) & F.forall(
        coords, lambda inner: _has_complete_coordinates(inner, depth - 1)
    )


def _to_closed_polygons(coordinates: Column) -> Column:
    def to_ring(positions: Column) -> Column:
        return F.transform(positions, lambda pos: point(F.get(pos, 0), F.get(pos, 1)))

    return F.transform(
        coordinates,
        lambda polygon: F.transform(F.transform(polygon, to_ring), close_ring),
    )


def parse_features(lines: DataFrame) -> DataFrame:
    """Parse each line into ``line_id``, ``status``, ``statefp``, ``area_name`` and ``polygons``.

    ``status`` is ``ok``, ``bad_json`` or ``no_polygon``; invalid lines do not fail the read.
    ``polygons`` is null unless the status is ``ok``. Rings are closed, with their order and winding
    preserved.
    """
    text = F.col("feature_json")
    attributes = F.col("attributes")
    coordinates = F.col("coordinates")
    parsed_attributes = parse_json_object(text, ATTRIBUTES_SCHEMA)
    parsed_coordinates = _parse_coordinates(text, attributes["geometry"]["type"])
    polygons = F.when(
        _has_complete_coordinates(coordinates, depth=3),
        _to_closed_polygons(coordinates),
    )
    status = (
        F.when(attributes.isNull(), "bad_json")
        .when(F.col("polygons").isNull(), "no_polygon")
        .otherwise("ok")
    )
    return (
        lines.withColumn("attributes", evaluate_once(parsed_attributes))
        .withColumn("coordinates", evaluate_once(parsed_coordinates))
        .withColumn("polygons", evaluate_once(polygons))
        .select(
            "line_id",
            status.alias("status"),
            attributes["properties"]["STATEFP"].alias("statefp"),
            attributes["properties"]["NAME"].alias("area_name"),
            "polygons",
        )
    )


def to_boundaries(features: DataFrame) -> DataFrame:
    """Convert valid features to a boundary table: ``boundary_id`` (the feature's ``line_id``),
    ``statefp``, ``area_name`` and ``rings``, with holes wound opposite to shells."""
    return features.filter(F.col("status") == "ok").select(
        F.col("line_id").alias("boundary_id"),
        "statefp",
        "area_name",
        oriented_rings(F.col("polygons")).alias("rings"),
    )


def load_features(lines: DataFrame) -> DataFrame:
    """Parse and materialize features, logging the valid and invalid counts.

    Raises ``MissingInputError`` if there are no valid features.
    """
    is_valid = F.col("status") == "ok"
    features, metrics = materialize_with_metrics(
        parse_features(lines),
        loaded=F.count_if(is_valid),
        set_aside=F.count_if(~is_valid),
    )
    log.info("Loaded %(loaded)d boundary features and set %(set_aside)d aside", metrics)
    if not metrics["loaded"]:
        raise MissingInputError(
            f"None of the {metrics['set_aside']} features is a usable boundary"
        )
    return features


def read_boundaries(spark: SparkSession, path: str) -> DataFrame:
    """Read a boundary table from GeoJSON files, or directly if the path ends in ``.parquet``."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return to_boundaries(load_features(read_feature_lines(spark, path)))


def to_feature_lines(areas: DataFrame) -> DataFrame:
    """Serialize each area to ``feature_json``, with its ``rings`` as a MultiPolygon.

    The other columns become properties. Degenerate (near-zero-area) rings are dropped, and an area
    without a complete shell gets a null geometry.
    """
    rings, shells = F.col("rings"), F.col("shells")
    closed = F.when(is_complete_shape(rings), F.transform(rings, close_ring))

    def assign_shell(hole: Column) -> Column:
        return F.struct(
            hole.alias("ring"), enclosing_shell(hole, shells).alias("shell")
        )

    def to_positions(ring: Column) -> Column:
        # RFC 7946 uses the opposite winding order.
        return F.transform(
            F.reverse(ring), lambda vertex: F.array(vertex["x"], vertex["y"])
        )

    def to_polygon(shell: Column, shell_index: Column) -> Column:
        shell_holes = F.filter("holes", lambda hole: hole["shell"] == shell_index)[
            "ring"
        ]
        return F.transform(F.array_prepend(shell_holes, shell), to_positions)

    clockwise_rings = F.filter(closed, lambda ring: ring_area(ring) >= AREA_EPSILON)
    holes = F.transform(
        F.filter(closed, lambda ring: ring_area(ring) <= -AREA_EPSILON), assign_shell
    )
    geometry = F.struct(
        F.lit("MultiPolygon").alias("type"),
        F.transform(shells, to_polygon).alias("coordinates"),
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        "properties",
        F.when(F.size(shells) > 0, geometry).alias("geometry"),
    )
    return (
        areas.select(rings, F.struct(areas.drop("rings").columns).alias("properties"))
        .withColumn("shells", evaluate_once(clockwise_rings))
        .withColumn("holes", evaluate_once(holes))
        .select(F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature_json"))
    )
