"""Dashboard reports on licensing, facility counts, capacity and services by county."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careroll.functions.numbers import parse_quantity, percent
from careroll.inputs import read_facilities
from careroll.operators.facilities import is_licensed, service_name, filter_with_county
from careroll.operators.licensing import SUMMARY_KEYS, summarize_licensing
from careroll.operators.ranking import mode_from_counts, add_running_totals
from careroll.operators.timeline import get_latest_snapshot
from careroll.settings import SERVICES
from careroll.sources.scratch import materialize
from careroll.sources.tables import read_table


def add_subtotals(summary: DataFrame) -> DataFrame:
    """Cube a licensing summary by county and type, recomputing rates from counts at each grain."""
    grain = F.get(
        F.lit(["county_type", "county", "type", "all"]), F.grouping_id().cast("int")
    )
    total = F.sum("total_facilities")
    licensed = F.sum("licensed_count")
    cube = summary.cube(*SUMMARY_KEYS).agg(
        grain.alias("grain"),
        total.alias("total_facilities"),
        licensed.alias("licensed_count"),
        percent(licensed, total).alias("compliance_rate_pct"),
    )
    return cube.select("grain", *summary.columns)


def rank_counties(summary: DataFrame) -> DataFrame:
    """Rank counties by facility count, with their share, cumulative share and most common type."""
    total = F.col("total_facilities")
    counties = summary.groupBy("county").agg(
        F.sum(total).alias("total_facilities"),
        F.count("facility_type").alias("type_count"),
        mode_from_counts("facility_type", "total_facilities").alias("leading_type"),
    )
    # Each distinct total is one block, so n facilities produce at most sqrt(2n) blocks.
    measures = {"counties": F.lit(1), "facilities": total}
    ranked = add_running_totals(counties, [], -total, ["county"], measures)
    return ranked.select(
        "county",
        total,
        F.col("counties_so_far").cast("int").alias("area_rank"),
        percent(total, "facilities_overall").alias("share_pct"),
        percent("facilities_so_far", "facilities_overall").alias("cumulative_pct"),
        "type_count",
        "leading_type",
    )


def summarize_capacity(facilities: DataFrame) -> DataFrame:
    """Compute total, licensed, median and maximum capacity per county and type from valid values.

    The exact median is derived from the cumulative counts of distinct capacities, which avoids
    holding all of a group's values in memory.
    """
    beds, count = F.col("beds"), F.col("facilities")
    histogram = materialize(
        filter_with_county(facilities)
        .groupBy(*SUMMARY_KEYS, parse_quantity("capacity").alias("beds"))
        .agg(
            F.count("*").alias("facilities"),
            F.count_if(is_licensed()).alias("licensed"),
        )
    )
    valid_count = F.when(beds.isNotNull(), count).otherwise(0)
    log_bucket = F.floor(8 * F.log1p(beds))
    ranked = add_running_totals(
        histogram, SUMMARY_KEYS, log_bucket, [beds], {"usable": valid_count}
    )
    running_count = F.col("usable_so_far")
    midpoint = F.col("usable_overall") / 2
    spans_midpoint = (running_count - valid_count <= midpoint) & (
        midpoint <= running_count
    )
    return ranked.groupBy(*SUMMARY_KEYS).agg(
        F.sum(count).alias("total_facilities"),
        F.sum(valid_count).alias("with_capacity"),
        F.zeroifnull(F.sum(beds * count)).alias("total_capacity"),
        F.zeroifnull(F.sum(beds * F.nullifzero("licensed"))).alias("licensed_capacity"),
        F.avg(F.when(spans_midpoint, beds)).alias("median_capacity"),
        F.max(beds).alias("max_capacity"),
    )


def summarize_services(
    facilities: DataFrame, facility_services: DataFrame
) -> DataFrame:
    """Compute the count and percentage of each county's facilities that offer each service."""
    county_facilities = filter_with_county(facilities).select(
        "facility_id", "county", is_licensed().alias("licensed")
    )
    services = (
        facility_services.select(
            F.col("facid").alias("facility_id"), service_name().alias("service")
        )
        .filter(F.col("service") != "")
        .distinct()
    )
    # Flag one row per facility to compute county totals without a second scan of the registry.
    is_first = (
        F.row_number().over(Window.partitionBy("facility_id").orderBy("service")) == 1
    )
    county_total = F.sum("firsts").over(Window.partitionBy("county"))
    return (
        county_facilities.join(services, "facility_id", "left")
        .withColumn("is_first", is_first)
        .groupBy("county", "service")
        .agg(
            F.count("*").alias("facility_count"),
            F.count_if("licensed").alias("licensed_count"),
            F.count_if("is_first").alias("firsts"),
        )
        .withColumn("coverage_pct", percent("facility_count", county_total))
        .filter(F.col("service").isNotNull())
        .drop("firsts")
    )


def compliance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report licensing by county and type, with subtotals for each and a grand total."""
    return add_subtotals(summarize_licensing(read_facilities(spark, data_dir)))


def county_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all counties by their share of the state's facilities."""
    return rank_counties(summarize_licensing(read_facilities(spark, data_dir)))


def capacity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, licensed, median and maximum capacity per county and facility type."""
    return summarize_capacity(read_facilities(spark, data_dir))


def service_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many facilities in each county offer each service."""
    facility_services = get_latest_snapshot(read_table(spark, data_dir, SERVICES))
    return summarize_services(read_facilities(spark, data_dir), facility_services)
