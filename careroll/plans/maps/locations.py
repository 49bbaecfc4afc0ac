"""Validate each facility's reported county against its coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.text import name_key
from careroll.inputs import read_facilities
from careroll.operators.containment import locate_points
from careroll.operators.skew import join_lookup
from careroll.settings import COUNTY_BOUNDARIES, STATE_CODE
from careroll.sources.tables import read_table


def verify_counties(
    facilities: DataFrame, boundaries: DataFrame, state_code: str = STATE_CODE
) -> DataFrame:
    """Find the boundary containing each facility, in any state, and check its reported county."""
    x, y = F.col("x"), F.col("y")
    points = facilities.select(
        "facility_id",
        "county_name",
        F.col("longitude").alias("x"),
        F.col("latitude").alias("y"),
    )
    lookup_df = boundaries.select(
        "boundary_id", "statefp", name_key("area_name").alias("area_key")
    )
    is_match = (F.col("statefp") == state_code) & (
        F.col("area_key") == name_key("county_name")
    )
    match_status = (
        F.when(x.isNull() | y.isNull() | F.isnan(x) | F.isnan(y), "no_point")
        .when(F.col("boundary_id").isNull(), "outside")
        .when(is_match, "match")
        .otherwise("mismatch")
    )
    located_points = locate_points(points, boundaries)
    joined_df = join_lookup(
        located_points, lookup_df, ["boundary_id"], lookup_df.count(), "left"
    )
    return joined_df.select(
        "facility_id", "boundary_id", "statefp", match_status.alias("verdict")
    )


def facility_point_in_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each facility in a county polygon and flag mismatches with its reported county."""
    boundaries = read_table(spark, data_dir, COUNTY_BOUNDARIES)
    return verify_counties(read_facilities(spark, data_dir), boundaries)
