"""Intermediate stages between the raw registry and the published county summary."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from careroll.functions.numbers import exact_percent
from careroll.inputs import read_facilities, read_registry
from careroll.operators.facilities import (
    first_rows,
    standardize,
    filter_with_county,
    filter_with_id,
)
from careroll.operators.licensing import (
    SUMMARY_KEYS,
    county_totals,
    sort_for_report,
    summarize_licensing,
)
from careroll.operators.timeline import get_latest_snapshot
from careroll.plans.transform.cleaning import select_clean_columns, add_processed_at
from careroll.plans.transform.extracts import (
    SAMPLE_COLUMNS,
    publish_summary,
    read_summary,
    sample_rows,
)
from careroll.settings import DEFAULT_RUN_TIME
from careroll.sources.workspace import Workspace


def rows_with_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that have a facility id, across all snapshots."""
    return filter_with_id(read_registry(spark, data_dir))


def first_row_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows, deduplicated by facility id within each snapshot."""
    return first_rows(read_registry(spark, data_dir))


def standardized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest snapshot in the clean schema, before deduplication."""
    snapshot = get_latest_snapshot(read_registry(spark, data_dir))
    return select_clean_columns(standardize(filter_with_id(snapshot)))


def facility_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the id, name, county and status of each facility."""
    return read_facilities(spark, data_dir).select(*SAMPLE_COLUMNS)


def stamped_overview(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the facility overview with a processing timestamp."""
    return add_processed_at(facility_overview(spark, data_dir), run_time)


def facility_preview(spark: SparkSession, data_dir: str, limit: int = 5) -> DataFrame:
    """Return the sample of cleaned rows shown by the transform job."""
    return sample_rows(read_facilities(spark, data_dir), limit)


def facilities_with_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned rows that have a county, which are the input to the summary."""
    return filter_with_county(select_clean_columns(read_facilities(spark, data_dir)))


def facilities_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count facilities per county and type (the rate's denominator)."""
    summary = summarize_licensing(read_facilities(spark, data_dir))
    return summary.select(*SUMMARY_KEYS, "total_facilities")


def licensed_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count licensed facilities per county and type (the rate's numerator)."""
    summary = summarize_licensing(read_facilities(spark, data_dir))
    return summary.select(*SUMMARY_KEYS, "licensed_count")


def rate_rounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each compliance rate before and after half-up rounding."""
    exact_rate = exact_percent("licensed_count", "total_facilities")
    summary = summarize_licensing(read_facilities(spark, data_dir))
    return summary.select(
        *SUMMARY_KEYS, exact_rate.alias("exact_rate_pct"), "compliance_rate_pct"
    )


def exact_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unrounded compliance rate per county and type."""
    return rate_rounding(spark, data_dir).drop("compliance_rate_pct")


def published_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compliance rate per county and type, rounded to two decimal places."""
    return rate_rounding(spark, data_dir).drop("exact_rate_pct")


def groups_in_report_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups sorted by county and then facility count, as in the extract."""
    return sort_for_report(facilities_per_group(spark, data_dir))


def totals_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the summary to county totals across all facility types."""
    return county_totals(facilities_per_group(spark, data_dir))


def saved_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the county summary to its CSV extract and read it back as the map job does."""
    workspace = Workspace.scratch(spark)
    publish_summary(read_facilities(spark, data_dir), workspace)
    return read_summary(workspace)
