"""History tables: summary backfills, SCD Type 2 facility versions and as-of joins."""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careroll.inputs import read_history, read_registry
from careroll.operators.facilities import get_listings
from careroll.operators.licensing import SUMMARY_KEYS, summarize_licensing
from careroll.operators.timeline import Calendar
from careroll.settings import CROSSWALK
from careroll.sources.tables import read_table, overwrite_date_partitions
from careroll.sources.workspace import Workspace

TRACKED_COLUMNS = ("facility_name", "facility_type", "county", "license_status")
VERSIONS_TABLE = "facility_versions"


def backfill_summaries(
    listings: DataFrame,
    calendar: Calendar,
    path: str,
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Backfill the summary history for ``dates`` (default: all) and return the full table.

    Only the requested snapshots and their immediate predecessors are read.
    """
    dates = set(calendar.dates if dates is None else dates)
    input_dates = dates | {
        older for older, newer in pairwise(calendar.dates) if newer in dates
    }
    day = F.col("snapshot_date")
    total = F.col("total_facilities")
    window = Window.partitionBy(*SUMMARY_KEYS).orderBy(day)
    previous_total = F.when(
        F.lag(day).over(window) == calendar.previous(day), F.lag(total).over(window)
    ).when(calendar.number(day) > 1, 0)
    summaries = (
        summarize_licensing(
            listings.filter(day.isin(input_dates)),
            keys=["snapshot_date", *SUMMARY_KEYS],
        )
        .withColumn("total_change", total - previous_total)
        .filter(day.isin(dates))
    )
    return overwrite_date_partitions(summaries, path, dates)


def build_scd2_versions(
    listings: DataFrame, calendar: Calendar, columns: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Build one SCD Type 2 row per facility and run of consecutive snapshots with equal values.

    ``valid_to`` is the first snapshot date after the run, or null for the current version.
    """
    day = F.col("snapshot_date")
    values = F.struct(*columns)
    is_start = F.col("starts")
    window = Window.partitionBy("facility_id").orderBy(day)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def is_version_boundary(
        offset_fn: Callable[[Column], Column], expected_date: Column
    ) -> Column:
        is_adjacent = offset_fn(day).over(window).eqNullSafe(expected_date)
        return ~(is_adjacent & offset_fn(values).over(window).eqNullSafe(values))

    return (
        listings.withColumns(
            {
                "starts": is_version_boundary(F.lag, calendar.previous(day)),
                "ends": is_version_boundary(F.lead, calendar.next(day)),
            }
        )
        .filter(is_start | F.col("ends"))
        .withColumns(
            {
                "version_no": F.count_if(is_start).over(running_window).cast("int"),
                "valid_from": F.max(F.when(is_start, day)).over(running_window),
                "valid_to": calendar.next(day),
            }
        )
        .filter("ends")
        .select("facility_id", "version_no", *columns, "valid_from", "valid_to")
    )


def join_as_of(events: DataFrame, listings: DataFrame, calendar: Calendar) -> DataFrame:
    """Count events per facility and effective date, and join its attributes as of that date.

    Each effective date is first resolved to a snapshot date, which makes the lookup an equi-join.
    """
    join_keys = ["facility_id", "snapshot_date"]
    attributes = ["county", "facility_type", "license_status"]
    lookup_df = listings.select(
        *join_keys, F.lit(True).alias("was_listed"), *attributes
    )
    event_counts = (
        events.dropna(subset=["facid", "effective_date"])
        .groupBy(F.col("facid").alias("facility_id"), "effective_date")
        .agg(F.count("*").alias("event_count"))
        .withColumn("snapshot_date", calendar.in_force(F.col("effective_date")))
    )
    joined_df = event_counts.join(lookup_df, join_keys, "left").fillna(
        {"was_listed": False}
    )
    return joined_df.select(*event_counts.columns, "was_listed", *attributes)


def summary_backfill(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Backfill the licensing summary for every snapshot, with the change in each group's total."""
    workspace = workspace or Workspace.scratch(spark)
    path = workspace.path("history", "county_summary")
    registry = read_registry(spark, data_dir)
    return backfill_summaries(get_listings(registry), Calendar.of(registry), path)


def registry_versions(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Publish the SCD Type 2 facility table, with each version's validity period."""
    workspace = workspace or Workspace.scratch(spark)
    warehouse = workspace.warehouse
    warehouse.replace_table(
        VERSIONS_TABLE, build_scd2_versions(*read_history(spark, data_dir))
    )
    return warehouse.read(VERSIONS_TABLE)


def registry_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join crosswalk events to the facility registry as of their effective dates."""
    events = read_table(spark, data_dir, CROSSWALK)
    registry = read_registry(spark, data_dir)
    return join_as_of(events, get_listings(registry), Calendar.of(registry))
