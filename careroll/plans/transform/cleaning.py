"""Deduplicate, standardize and summarize the facilities in a registry snapshot."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.columns import format_iso_timestamp
from careroll.functions.numbers import parse_number
from careroll.inputs import read_facilities, read_registry
from careroll.operators.facilities import get_snapshot_facilities
from careroll.operators.licensing import (
    sort_for_report,
    largest_counties,
    summarize_licensing,
)
from careroll.operators.timeline import get_latest_snapshot
from careroll.settings import DEFAULT_RUN_TIME, REGISTRY_COLUMNS
from careroll.sources.scratch import materialize_and_count
from careroll.sources.tables import require_columns

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = tuple(
    name for name in REGISTRY_COLUMNS if name not in ("district_name", "npi")
)


def select_clean_columns(facilities_df: DataFrame) -> DataFrame:
    """Select the output columns from standardized rows. Unparseable capacities become null."""
    return facilities_df.select(
        "facility_id",
        "facility_name",
        "facility_type",
        "county",
        "zip_code",
        "city",
        "address",
        "license_status",
        parse_number("capacity", "float").alias("capacity"),
        "phone",
        "county_code",
    )


def add_processed_at(df: DataFrame, run_time: datetime) -> DataFrame:
    """Add a ``processed_at`` column containing the run time as an ISO string."""
    return df.withColumn("processed_at", F.lit(format_iso_timestamp(run_time)))


def clean_snapshot(raw_df: DataFrame, run_time: datetime) -> DataFrame:
    """Drop rows without an ID, deduplicate by ID (keeping the first row) and standardize."""
    require_columns(
        raw_df.columns, ("src_row", *REQUIRED_COLUMNS), "The registry snapshot"
    )
    return add_processed_at(
        select_clean_columns(get_snapshot_facilities(raw_df)), run_time
    )


def log_cleaning_counts(raw_count: int, clean_count: int) -> None:
    """Log the number of rows before and after cleaning."""
    log.info("Cleaning keeps %d of %d raw rows", clean_count, raw_count)


def clean_registry(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return one standardized row per facility from the latest snapshot."""
    raw_df = get_latest_snapshot(read_registry(spark, data_dir))
    facilities_df, clean_count = materialize_and_count(clean_snapshot(raw_df, run_time))
    log_cleaning_counts(raw_df.count(), clean_count)
    return facilities_df


def compliance_summary(
    spark: SparkSession, data_dir: str, licensed: Column | None = None
) -> DataFrame:
    """Return total and licensed counts and the licensing rate per county and facility type."""
    return sort_for_report(
        summarize_licensing(read_facilities(spark, data_dir), licensed)
    )


def top_areas(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the counties with the most facilities."""
    county_summary_df = summarize_licensing(
        read_facilities(spark, data_dir), keys=["county"]
    )
    return largest_counties(county_summary_df, count)
