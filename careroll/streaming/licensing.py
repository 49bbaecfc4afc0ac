"""Streaming licensing summary and license alerts that handle late and out-of-order data.

An arbitrarily late row can supersede a facility's deduplicated record and invalidate earlier
output. Both jobs therefore persist candidate rows and recompute only what a batch affects.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careroll.inputs import read_registry
from careroll.operators.facilities import (
    first_rows,
    is_licensed,
    get_listings,
    standardize,
    filter_with_id,
)
from careroll.operators.licensing import (
    SUMMARY_KEYS,
    SUMMARY_SCHEMA,
    summarize_licensing,
)
from careroll.operators.timeline import get_latest_date, filter_by_snapshot_date
from careroll.sources import filesystem
from careroll.sources.bucketed import BucketedTable
from careroll.sources.tables import column_names, write_table
from careroll.sources.versioned import VersionedTable
from careroll.sources.workspace import Workspace
from careroll.streaming.inbox import Inbox, update_table_from_stream, run_available_now

STATUS_SCHEMA = (
    "src_row long, snapshot_date date, facid string, licensed_certified string"
)
SUMMARY_INPUT_SCHEMA = f"{STATUS_SCHEMA}, county_name string, fac_type_code string"
ALERT_SCHEMA = (
    "facility_id string, snapshot_date date, alert string, previous_date date, "
    "old_status string, new_status string"
)
ALERT_BUCKETS = 16


def _append_batch_to_log(
    df: DataFrame, log_dir: str, batch_id: int
) -> tuple[DataFrame, DataFrame]:
    """Append a deduplicated batch to the log, and return the appended rows and the full log.

    Keeping only the first row per ID and date stops placeholder IDs from inflating the log. A
    retried batch overwrites its own entry.
    """
    candidates_df = write_table(first_rows(df), f"{log_dir}/{batch_id}")
    log_df = df.sparkSession.read.schema(df.schema).parquet(
        log_dir, recursiveFileLookup=True
    )
    return candidates_df, log_df


def update_current_summary(inbox: Inbox, job_dir: str) -> DataFrame:
    """Refresh the summary if new rows belong to the latest snapshot, and return it."""
    schema = f"snapshot_date date, {SUMMARY_SCHEMA}"
    summary_table = VersionedTable(inbox.spark, f"{job_dir}/summary", schema)

    def summarize_latest_snapshot(
        batch_df: DataFrame, batch_id: int
    ) -> DataFrame | None:
        latest_date = get_latest_date(batch_df)
        logged_dates = filesystem.list_names(inbox.spark, f"{job_dir}/rows")
        if latest_date is None or latest_date.isoformat() < max(
            logged_dates, default=""
        ):
            return None
        incoming_df = filter_by_snapshot_date(batch_df, latest_date).select(
            column_names(SUMMARY_INPUT_SCHEMA)
        )
        _, snapshot_df = _append_batch_to_log(
            incoming_df, f"{job_dir}/rows/{latest_date}", batch_id
        )
        return summarize_licensing(
            get_listings(snapshot_df), keys=["snapshot_date", *SUMMARY_KEYS]
        )

    update_table_from_stream(
        summary_table,
        inbox.stream().writeStream,
        f"{job_dir}/progress",
        summarize_latest_snapshot,
    )
    return summary_table.read()


def find_license_changes(listings_df: DataFrame) -> DataFrame:
    """Return listings where a facility gained or lost its license since its previous listing."""
    facility_window = Window.partitionBy("facility_id").orderBy("snapshot_date")
    lagged_df = listings_df.select(
        "facility_id",
        "snapshot_date",
        F.when(is_licensed(), "gained").otherwise("lost").alias("alert"),
        F.lag("snapshot_date").over(facility_window).alias("previous_date"),
        F.lag("license_status").over(facility_window).alias("old_status"),
        F.col("license_status").alias("new_status"),
        (F.lag(is_licensed()).over(facility_window) != is_licensed()).alias("differs"),
    )
    return lagged_df.filter("differs").drop("differs")


def update_alerts(
    inbox: Inbox, job_dir: str, bucket_count: int = ALERT_BUCKETS
) -> DataFrame:
    """Recompute alerts for the facilities in new files, and return the full alert table.

    Statuses and alerts are bucketed by facility ID, so each batch reads and rewrites only the
    affected buckets. The merge is idempotent if a batch is retried.
    """
    spark = inbox.spark
    statuses = BucketedTable(
        spark, f"{job_dir}/statuses", STATUS_SCHEMA, "facid", bucket_count
    )
    alerts = BucketedTable(
        spark, f"{job_dir}/alerts", ALERT_SCHEMA, "facility_id", bucket_count
    )

    def recompute_affected_buckets(batch_df: DataFrame, _: int) -> None:
        incoming_df = filter_with_id(batch_df).select(column_names(STATUS_SCHEMA))
        if buckets := incoming_df.agg(F.collect_set(statuses.bucket())).first()[0]:
            statuses.replace(
                buckets, first_rows(statuses.read(buckets).unionByName(incoming_df))
            )
            listings_df = standardize(statuses.read(buckets))
            alerts.replace(buckets, find_license_changes(listings_df))

    run_available_now(
        inbox.stream().writeStream.foreachBatch(recompute_affected_buckets),
        f"{job_dir}/progress",
    )
    return alerts.read()


def stream_current_summary(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = 3,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Replay the registry as a stream and return the final licensing summary."""
    workspace = workspace or Workspace.scratch(spark)
    inbox = Inbox(spark, workspace.path("inbox", "summary"), SUMMARY_INPUT_SCHEMA)
    for _ in inbox.replay(read_registry(spark, data_dir), deliveries):
        summary_df = update_current_summary(inbox, workspace.path("streams", "summary"))
    return summary_df


def stream_license_alerts(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = 3,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Replay the registry as a stream and return an alert for each license lost or gained."""
    workspace = workspace or Workspace.scratch(spark)
    inbox = Inbox(spark, workspace.path("inbox", "alerts"), STATUS_SCHEMA)
    for _ in inbox.replay(read_registry(spark, data_dir), deliveries):
        alerts_df = update_alerts(inbox, workspace.path("streams", "alerts"))
    return alerts_df
