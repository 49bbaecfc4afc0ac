"""Run not-null checks on registry rows as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.numbers import percent
from careroll.inputs import read_registry
from careroll.sources.versioned import VersionedTable
from careroll.sources.workspace import Workspace
from careroll.streaming.inbox import Inbox, update_table_from_stream

QUALITY_INPUT_SCHEMA = (
    "snapshot_date date, received_at timestamp_ntz, facid string, facname string, "
    "county_name string, licensed_certified string"
)


def count_null_failures(df: DataFrame) -> DataFrame:
    """Count not-null check failures per arrival day and snapshot, for batch or streaming input."""
    null_id, null_name, null_county, null_status = (
        F.col(name).isNull()
        for name in ("facid", "facname", "county_name", "licensed_certified")
    )
    return (
        df.groupBy(
            F.col("received_at").cast("date").alias("arrival_day"), "snapshot_date"
        )
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(null_id).alias("null_ids"),
            F.count_if(~null_id & null_name).alias("null_names"),
            F.count_if(~null_id & null_county).alias("null_counties"),
            F.count_if(~null_id & null_status).alias("null_statuses"),
            F.count_if(null_id | null_name | null_county | null_status).alias(
                "failing_rows"
            ),
        )
        .withColumn("failing_pct", percent("failing_rows", "row_count", 1))
    )


def update_quality_report(inbox: Inbox, job_dir: str) -> DataFrame:
    """Aggregate new files into the quality report and return it.

    There is no watermark, so late data is never dropped. State is one row per day and snapshot.
    """
    counts_df = count_null_failures(inbox.stream())
    report_table = VersionedTable(
        inbox.spark, f"{job_dir}/report", counts_df.schema.toDDL()
    )
    writer = counts_df.writeStream.outputMode("complete")
    update_table_from_stream(
        report_table, writer, f"{job_dir}/progress", lambda df, _: df
    )
    return report_table.read()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    deliveries: int = 3,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Replay the registry as a stream and return the final quality report."""
    workspace = workspace or Workspace.scratch(spark)
    inbox = Inbox(spark, workspace.path("inbox", "quality"), QUALITY_INPUT_SCHEMA)
    for _ in inbox.replay(read_registry(spark, data_dir), deliveries):
        report_df = update_quality_report(inbox, workspace.path("streams", "quality"))
    return report_df
