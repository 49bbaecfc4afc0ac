"""Reports on coverage gaps and the distance to licensed care."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.text import name_key
from careroll.inputs import read_counties, read_facilities
from careroll.operators.facilities import is_licensed
from careroll.operators.graphs import shortest_hop_counts
from careroll.operators.nearest import find_nearest_by_kind
from careroll.operators.topology import find_adjacent_areas
from careroll.sources.scratch import materialize


def _aggregate_supply(facilities: DataFrame) -> DataFrame:
    """Count facilities per county and non-null type, setting ``is_served`` if any is licensed."""
    return materialize(
        facilities.filter(F.col("facility_type").isNotNull())
        .groupBy(name_key("county_name").alias("area_key"), "facility_type")
        .agg(
            F.count("*").alias("facilities"),
            F.bool_or(is_licensed()).alias("is_served"),
        )
    )


def _explode_counties(counties: DataFrame, column: str) -> Column:
    """Explode each row into one row per county.

    The counties are safe to collect into an array, as their number does not grow with the registry.
    """
    return F.explode(counties.agg(F.collect_set(column)).scalar())


def find_coverage_gaps(facilities: DataFrame, counties: DataFrame) -> DataFrame:
    """Find each county and type with no licensed facility, including counties with no facilities."""
    supply = _aggregate_supply(facilities)
    served_counts = (
        supply.filter("is_served")
        .join(counties, "area_key", "semi")
        .groupBy("facility_type")
        .agg(F.count("*").alias("counties_served"))
    )
    return (
        supply.select("facility_type")
        .distinct()
        .join(served_counts, "facility_type", "left")
        .withColumn("area_key", _explode_counties(counties, "area_key"))
        .join(supply, ["area_key", "facility_type"], "left")
        .filter(~F.col("is_served").eqNullSafe(True))
        .select(
            F.col("area_key").alias("county"),
            "facility_type",
            F.zeroifnull("facilities").alias("other_facilities"),
            F.zeroifnull("counties_served").alias("counties_served"),
        )
    )


def count_border_crossings(facilities: DataFrame, counties: DataFrame) -> DataFrame:
    """Compute the minimum hop count to a county with a licensed facility, per boundary and type."""
    supply = _aggregate_supply(facilities).withColumnRenamed("facility_type", "kind")
    sources = supply.filter("is_served").join(counties, "area_key")
    hops = shortest_hop_counts(
        sources.withColumnRenamed("boundary_id", "node"), find_adjacent_areas(counties)
    )
    return (
        supply.select("kind")
        .distinct()
        .withColumn("node", _explode_counties(counties, "boundary_id"))
        .join(hops, ["node", "kind"], "left")
        .toDF("boundary_id", "facility_type", "hops")
    )


def find_licensed_alternatives(facilities: DataFrame) -> DataFrame:
    """Find the nearest licensed facility of the same type for each geocoded unlicensed facility."""
    has_valid_coords = F.col("latitude").between(-90, 90) & F.col("longitude").between(
        -180, 180
    )
    locations = materialize(
        facilities.filter(has_valid_coords & F.col("facility_type").isNotNull()).select(
            F.col("facility_id").alias("id"),
            F.col("facility_type").alias("kind"),
            "latitude",
            "longitude",
            is_licensed().alias("licensed"),
        )
    )
    return find_nearest_by_kind(
        locations.filter(~F.col("licensed")), locations.filter("licensed")
    ).select(
        F.col("id").alias("facility_id"),
        F.col("kind").alias("facility_type"),
        "nearest_id",
        "distance_km",
    )


def access_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the facility types for which each county has no licensed facility."""
    return find_coverage_gaps(
        read_facilities(spark, data_dir), read_counties(spark, data_dir)
    )


def county_hops_to_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minimum border crossings from each county to licensed care of each type."""
    return count_border_crossings(
        read_facilities(spark, data_dir), read_counties(spark, data_dir)
    )


def nearest_licensed_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each unlicensed facility's great-circle distance to the nearest licensed one of its type."""
    return find_licensed_alternatives(read_facilities(spark, data_dir))
