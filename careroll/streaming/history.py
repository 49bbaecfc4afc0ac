"""Build the registry history incrementally, ingesting each file exactly once."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.inputs import read_registry
from careroll.settings import REGISTRY, TABLE_SCHEMAS
from careroll.sources.versioned import VersionedTable
from careroll.sources.workspace import Workspace
from careroll.streaming.inbox import Inbox, run_available_now

SNAPSHOTS_SCHEMA = "snapshot_date date, row_count long, facility_count long, last_received timestamp_ntz"


def update_history(inbox: Inbox, job_dir: str) -> DataFrame:
    """Append new files to a table partitioned by snapshot date, and return the full history."""
    writer = inbox.stream().writeStream.format("parquet").partitionBy("snapshot_date")
    run_available_now(writer.option("path", f"{job_dir}/rows"), f"{job_dir}/progress")
    return inbox.spark.read.schema(inbox.schema).parquet(f"{job_dir}/rows")


def describe_history(history_df: DataFrame, job_dir: str) -> DataFrame:
    """Return per-snapshot statistics for the output of ``update_history``.

    The latest snapshot date is marked current, regardless of arrival order. Statistics are
    persisted under ``job_dir`` and recomputed only for partitions with new files.
    """
    date_col = F.col("snapshot_date")
    table = VersionedTable(
        history_df.sparkSession, f"{job_dir}/snapshots", SNAPSHOTS_SCHEMA
    )
    file_counts = Counter(
        path.split("/")[-2].partition("=")[2] for path in history_df.inputFiles()
    )
    if stale_dates := list(file_counts - Counter(table.note().get("files"))):
        is_stale = date_col.cast("string").isin(stale_dates)
        agg_exprs = (F.count("*"), F.count_distinct("facid"), F.max("received_at"))
        recomputed_df = history_df.filter(is_stale).groupBy(date_col).agg(*agg_exprs)
        table.publish(
            table.read().filter(~is_stale).union(recomputed_df), files=file_counts
        )
    return table.read().withColumn(
        "is_current", date_col.cast("string") == max(file_counts, default="")
    )


def incremental_snapshots(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = 3,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Ingest the registry over several incremental runs and return per-snapshot statistics."""
    workspace = workspace or Workspace.scratch(spark)
    inbox = Inbox(spark, workspace.path("inbox", "history"), TABLE_SCHEMAS[REGISTRY])
    job_dir = workspace.path("streams", "history")
    for _ in inbox.replay(read_registry(spark, data_dir), deliveries):
        history_df = update_history(inbox, job_dir)
    return describe_history(history_df, job_dir)
