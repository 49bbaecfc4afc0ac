"""Build the county, city and district map layers. Rendering is left to the map viewer."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.colours import fill_colour
from careroll.functions.columns import evaluate_once
from careroll.functions.geometry import centroid, shape_moments
from careroll.functions.text import name_key
from careroll.inputs import read_cities, read_counties, read_facilities
from careroll.operators.areas import (
    join_totals_or_zero,
    format_label,
    shade_and_label,
    aggregate_by_area,
)
from careroll.operators.facilities import is_licensed
from careroll.operators.ranking import mode_from_counts
from careroll.operators.topology import dissolve
from careroll.plans.maps.boundaries import measure_boundaries
from careroll.plans.transform.extracts import publish_summary, read_summary
from careroll.sources.geojson import POLYGON_SCHEMA, to_feature_lines
from careroll.sources.scratch import materialize
from careroll.sources.tables import create_overwrite_writer
from careroll.sources.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CountyMap:
    """The stored county layer, including geometry, and its single-row join coverage report."""

    layer: DataFrame
    coverage: DataFrame


def measure_coverage(totals: DataFrame, areas: DataFrame) -> DataFrame:
    """Return one row of join coverage counts for county names, boundaries and facilities."""
    area_counts = areas.groupBy("area_key").agg(F.count("*").alias("areas"))
    has_data = F.col("total_facilities").isNotNull()
    has_area = F.col("areas").isNotNull()

    def sum_if(column: str, condition: Column, alias: str) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col(column)))).alias(alias)

    return totals.join(area_counts, "area_key", "full").agg(
        F.count_if(has_data).alias("data_counties"),
        F.count_if(has_data & ~has_area).alias("unmatched_counties"),
        sum_if("areas", has_area, "boundaries"),
        sum_if("areas", has_data, "areas_with_data"),
        sum_if("total_facilities", has_area, "mapped_facilities"),
        sum_if("total_facilities", ~has_area, "unmapped_facilities"),
    )


def count_by_county(facilities: DataFrame) -> DataFrame:
    """Return ``total_facilities`` for each normalized county name."""
    return aggregate_by_area(facilities, "county_name", total_facilities=F.count("*"))


def build_county_layer(
    totals: DataFrame, counties: DataFrame, label_count: int = 10
) -> DataFrame:
    """Return each boundary's total, shade and rings, with labels and centroids for top totals."""
    is_labeled = F.col("is_labeled")
    label_point = centroid(F.col("moments"))
    label = format_label(F.col("area_name"), F.col("total_facilities"))
    return (
        shade_and_label(materialize(join_totals_or_zero(counties, totals)), label_count)
        .withColumn(
            "moments", evaluate_once(F.when(is_labeled, shape_moments(F.col("rings"))))
        )
        .select(
            "boundary_id",
            "area_name",
            F.col("area_key").alias("county"),
            "total_facilities",
            "shade",
            F.when(is_labeled, label).alias("label"),
            label_point["x"].alias("centroid_x"),
            label_point["y"].alias("centroid_y"),
            "rings",
        )
    )


def build_county_map(
    workspace: Workspace, counties: DataFrame, label_count: int = 10
) -> CountyMap:
    """Build and write the county layer from the transform job's summary extract."""
    summary = read_summary(workspace)
    totals = aggregate_by_area(
        summary, "county", total_facilities=F.sum("total_facilities")
    )
    layer, coverage = workspace.deliver(
        {
            "county_layer": build_county_layer(totals, counties, label_count),
            "county_coverage": measure_coverage(totals, counties),
        }
    )
    log.info("County map: %s", coverage.first().asDict())
    return CountyMap(layer, coverage)


def build_city_layer(
    facilities: DataFrame, cities: DataFrame, label_count: int = 10
) -> DataFrame:
    """Return each city boundary's totals, shade and rings, flagging the top cities for labels."""
    totals = aggregate_by_area(
        facilities,
        "city",
        total_facilities=F.count("*"),
        licensed_count=F.count_if(is_licensed()),
    )
    return shade_and_label(
        materialize(join_totals_or_zero(cities, totals)), label_count
    ).select(
        F.col("boundary_id").alias("line_id"),
        "area_name",
        "total_facilities",
        "licensed_count",
        "shade",
        "is_labeled",
        "rings",
    )


def build_district_layer(facilities: DataFrame, counties: DataFrame) -> DataFrame:
    """Dissolve counties into one outline per licensing district, with facility totals.

    Each county is assigned the most frequent district among its facilities, so central office
    entries and outliers are ignored. Counties with no district are grouped under a null district.
    """
    county_districts = (
        facilities.groupBy(name_key("county_name").alias("area_key"), "district_name")
        .count()
        .groupBy("area_key")
        .agg(
            mode_from_counts("district_name", "count").alias("district_name"),
            F.sum("count").alias("total_facilities"),
        )
    )
    enriched_counties = materialize(counties.join(county_districts, "area_key", "left"))
    totals = (
        enriched_counties.select("district_name", "area_key", "total_facilities")
        .distinct()
        .groupBy("district_name")
        .agg(
            F.count("area_key").alias("county_count"),
            F.zeroifnull(F.sum("total_facilities")).alias("total_facilities"),
        )
    )
    outlines = dissolve(enriched_counties, "district_name").withColumnRenamed(
        "district_name", "outlined"
    )
    join_condition = F.col("district_name").eqNullSafe(F.col("outlined"))
    return measure_boundaries(
        totals.join(outlines, join_condition, "left").drop("outlined")
    )


def export_layer(layer: DataFrame, workspace: Workspace, name: str) -> str:
    """Write a shaded layer as newline-delimited GeoJSON and return the output directory.

    Map viewers can read each area's colour from the ``fill`` property and its name from ``NAME``.
    """
    output_dir = workspace.path("maps", name)
    styled_layer = layer.withColumn("fill", fill_colour(F.col("shade")))
    feature_lines = to_feature_lines(
        styled_layer.withColumnRenamed("area_name", "NAME")
    )
    create_overwrite_writer(feature_lines, output_dir).text(output_dir)
    return output_dir


def area_map_layer(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the county summary, build the map from it, and return the layer without geometry."""
    workspace = workspace or Workspace.scratch(spark)
    publish_summary(read_facilities(spark, data_dir), workspace)
    return build_county_map(workspace, read_counties(spark, data_dir)).layer.drop(
        "rings"
    )


def area_coverage(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Report join coverage between county totals and boundaries, and write the unmatched names."""
    workspace = workspace or Workspace.scratch(spark)
    totals = materialize(count_by_county(read_facilities(spark, data_dir)))
    counties = read_counties(spark, data_dir)
    unmatched = totals.join(counties, "area_key", "anti").withColumnRenamed(
        "area_key", "county"
    )
    coverage, _ = workspace.deliver(
        {
            "county_coverage": measure_coverage(totals, counties),
            "unmatched_counties": unmatched,
        }
    )
    return coverage


def city_map_layer(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Build and write the city layer from raw GeoJSON, and return it without geometry."""
    workspace = workspace or Workspace.scratch(spark)
    layer = build_city_layer(
        read_facilities(spark, data_dir), read_cities(spark, data_dir)
    )
    (stored_layer,) = workspace.deliver({"city_layer": layer})
    return stored_layer.drop("rings")


def city_map_export(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Export the city layer as GeoJSON and read back its totals, colours and geometry counts."""
    workspace = workspace or Workspace.scratch(spark)
    layer = build_city_layer(
        read_facilities(spark, data_dir), read_cities(spark, data_dir)
    )
    exported_df = spark.read.json(
        export_layer(layer, workspace, "cities"),
        schema="properties struct<line_id:long, NAME:string, total_facilities:long, fill:string>, "
        f"geometry struct<coordinates:array<{POLYGON_SCHEMA}>>",
    )
    polygons = F.col("geometry.coordinates")
    return exported_df.select(
        "properties.*",
        F.zeroifnull(F.array_size(polygons)).alias("polygon_count"),
        F.zeroifnull(F.array_size(F.flatten(polygons))).alias("ring_count"),
    ).withColumnRenamed("NAME", "area_name")


def district_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each licensing district's total, area and label point, with its rings as JSON."""
    layer = build_district_layer(
        read_facilities(spark, data_dir), read_counties(spark, data_dir)
    )
    return layer.withColumns(
        {
            "ring_count": F.zeroifnull(F.array_size("rings")),
            "vertex_count": F.zeroifnull(F.array_size(F.flatten("rings"))),
            "rings_json": F.to_json("rings"),
        }
    ).drop("rings")
