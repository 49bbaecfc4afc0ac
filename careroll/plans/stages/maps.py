"""Intermediate stages between the county totals and the map layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.text import name_key
from careroll.inputs import read_cities, read_counties, read_facilities, read_registry
from careroll.operators.areas import (
    join_totals_or_zero,
    format_count,
    join_totals,
    format_label,
    largest_areas,
    shade_and_label,
)
from careroll.plans.maps.layers import count_by_county
from careroll.plans.quality.profiles import for_each_table
from careroll.plans.stages.values import count_rule_results
from careroll.settings import COUNTY_BOUNDARIES, PLACE_FEATURES, REGISTRY
from careroll.sources.scratch import materialize


def state_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county and city boundaries for the registry's state, without geometry."""
    boundary_dfs = {
        COUNTY_BOUNDARIES: read_counties(spark, data_dir),
        PLACE_FEATURES: read_cities(spark, data_dir),
    }
    return for_each_table(
        boundary_dfs, lambda df: df.select("boundary_id", "statefp", "area_name")
    )


def county_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join key for each county name in the registry and the county boundaries."""
    county_dfs = {
        REGISTRY: read_registry(spark, data_dir).select(
            F.col("county_name").alias("area_name")
        ),
        COUNTY_BOUNDARIES: read_counties(spark, data_dir),
    }
    return for_each_table(
        county_dfs, lambda df: count_rule_results(df, "area_name", name_key)
    )


def joined_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facility totals to county boundaries, leaving null where no facility matches."""
    totals_df = count_by_county(read_facilities(spark, data_dir))
    joined_df = join_totals(read_counties(spark, data_dir), totals_df)
    return joined_df.select("boundary_id", "area_name", "total_facilities")


def zero_filled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join facility totals to county boundaries, filling missing totals with 0."""
    totals_df = count_by_county(read_facilities(spark, data_dir))
    filled_df = join_totals_or_zero(read_counties(spark, data_dir), totals_df)
    return filled_df.select("boundary_id", "area_name", "total_facilities")


def largest_mapped_areas(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top boundaries to label. Zero totals are eligible; unmatched names are not."""
    return largest_areas(zero_filled_totals(spark, data_dir), count)


def formatted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each boundary's total with thousands separators."""
    total_text = format_count(F.col("total_facilities"))
    return zero_filled_totals(spark, data_dir).withColumn("total_text", total_text)


def area_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a label for every boundary, whether or not the map displays it."""
    label = format_label(F.col("area_name"), F.col("total_facilities"))
    return zero_filled_totals(spark, data_dir).withColumn("label", label)


def area_shades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the normalized value (0 to 1) that determines each boundary's colour."""
    return shade_and_label(materialize(zero_filled_totals(spark, data_dir))).drop(
        "is_labeled"
    )
