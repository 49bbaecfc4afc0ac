"""Publish the registry as CSV extracts for spreadsheets, dashboards and the map."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from careroll.concurrency import map_concurrently
from careroll.errors import MissingInputError
from careroll.functions.csv_fields import EMPTY_TOKENS
from careroll.inputs import read_registry
from careroll.operators.licensing import (
    SUMMARY_SCHEMA,
    sort_for_report,
    largest_counties,
    summarize_licensing,
)
from careroll.plans.transform.cleaning import (
    REQUIRED_COLUMNS,
    clean_snapshot,
    log_cleaning_counts,
)
from careroll.settings import DEFAULT_RUN_TIME, REGISTRY, REGISTRY_COLUMNS
from careroll.sources import filesystem
from careroll.sources.downloads import Downloads
from careroll.sources.extracts import read_extract, write_extract
from careroll.sources.scratch import materialize
from careroll.sources.snapshots import SnapshotStore
from careroll.sources.tables import column_names, date_partition_name, require_columns
from careroll.sources.workspace import Workspace

CLEAN_EXTRACT = "extracts/facilities_clean"
SUMMARY_EXTRACT = "extracts/county_summary"
SNAPSHOT_EXTRACTS = "extracts/snapshots"
EXPORT_SCHEMA = ", ".join(
    [
        "src_row long",
        "snapshot_date date",
        *[f"{name} string" for name in REGISTRY_COLUMNS],
    ]
)
SAMPLE_COLUMNS = ("facility_id", "facility_name", "county", "license_status")


@dataclass(frozen=True)
class TransformResult:
    """Both extracts as read back from storage, row counts and two preview reports."""

    facilities: DataFrame
    summary: DataFrame
    raw_rows: int
    clean_rows: int
    sample: DataFrame
    largest_counties: DataFrame


def sample_rows(facilities_df: DataFrame, count: int = 5) -> DataFrame:
    """Return the first ``count`` facilities by ID as a deterministic sample."""
    return facilities_df.select(*SAMPLE_COLUMNS).orderBy("facility_id").limit(count)


def publish_summary(
    facilities_df: DataFrame, workspace: Workspace, licensed: Column | None = None
) -> None:
    """Overwrite the county summary extract."""
    summary_df = sort_for_report(summarize_licensing(facilities_df, licensed))
    write_extract(summary_df, workspace.path(SUMMARY_EXTRACT))


def read_summary(workspace: Workspace) -> DataFrame:
    """Read the saved county summary. Raise ``MissingInputError`` if the transform has not run."""
    return read_extract(
        workspace.spark, workspace.path(SUMMARY_EXTRACT), SUMMARY_SCHEMA
    )


def run_transform(
    store: SnapshotStore,
    workspace: Workspace,
    run_time: datetime,
    licensed: Column | None = None,
) -> TransformResult:
    """Transform the latest registry file into the clean extract and its county summary.

    The file is parsed and cleaned once. All outputs derive from that materialized result, so the
    extracts are always consistent.
    """
    snapshot = store.require_newest(REGISTRY)
    require_columns(snapshot.header, REQUIRED_COLUMNS, snapshot.file_name)
    raw_df = store.read(snapshot, REQUIRED_COLUMNS, EMPTY_TOKENS)
    clean_df = materialize(clean_snapshot(raw_df, run_time))
    path = workspace.path(CLEAN_EXTRACT)

    tasks = (
        lambda: store.row_count(snapshot),
        lambda: write_extract(clean_df, path),
        lambda: publish_summary(clean_df, workspace, licensed),
    )
    raw_count, clean_count, _ = map_concurrently(
        workspace.spark, lambda task: task(), tasks
    )
    log_cleaning_counts(raw_count, clean_count)
    facilities_df = read_extract(workspace.spark, path, clean_df.schema)
    summary_df = read_summary(workspace)

    reports = {
        "sample_facilities": sample_rows(clean_df),
        "largest_counties": largest_counties(summary_df),
    }
    return TransformResult(
        facilities_df, summary_df, raw_count, clean_count, *workspace.deliver(reports)
    )


def export_snapshots(registry_df: DataFrame, workspace: Workspace) -> list[date]:
    """Write extracts partitioned by snapshot date, in source row order, and return the dates."""
    sorted_df = registry_df.select(column_names(EXPORT_SCHEMA)).orderBy(
        "snapshot_date", "src_row"
    )
    observation = Observation()
    observed_df = sorted_df.observe(
        observation, F.collect_set("snapshot_date").alias("dates")
    )
    write_extract(
        observed_df, workspace.path(SNAPSHOT_EXTRACTS), divide_by=["snapshot_date"]
    )
    return sorted(observation.get["dates"])


def read_exported_snapshots(workspace: Workspace, dates: Sequence[date]) -> DataFrame:
    """Read the extracts for the given dates. Raise ``MissingInputError`` if any is missing."""
    path = workspace.path(SNAPSHOT_EXTRACTS)
    partitions = filesystem.list_names(workspace.spark, path)
    if missing_dates := [
        str(day) for day in dates if date_partition_name(day) not in partitions
    ]:
        raise MissingInputError(f"{path} has no extract for {', '.join(missing_dates)}")
    df = read_extract(workspace.spark, path, EXPORT_SCHEMA)
    return df.filter(F.col("snapshot_date").isin(*dates)).select(
        column_names(EXPORT_SCHEMA)
    )


def transform_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Publish both extracts from the latest registry file and return the county summary."""
    workspace = workspace or Workspace.scratch(spark)
    downloads = Downloads.from_tables(spark, data_dir)
    return run_transform(downloads, workspace, run_time).summary


def csv_export(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Export the full registry as date-partitioned CSV extracts and read it back."""
    workspace = workspace or Workspace.scratch(spark)
    return read_exported_snapshots(
        workspace, export_snapshots(read_registry(spark, data_dir), workspace)
    )
