"""Publishes landed CSV files as tables in the data directory that the reports read."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from careroll.concurrency import map_concurrently
from careroll.functions.columns import utc_timestamp
from careroll.functions.numbers import parse_number
from careroll.inputs import read_registry
from careroll.operators.facilities import get_listings
from careroll.operators.licensing import summarize_licensing
from careroll.plans.ingest.scans import union_snapshots
from careroll.settings import CROSSWALK, DEFAULT_RUN_TIME, REGISTRY, TABLE_SCHEMAS
from careroll.sources import filesystem
from careroll.sources.downloads import Downloads
from careroll.sources.snapshots import Snapshot, SnapshotStore
from careroll.sources.tables import (
    date_partition_name,
    overwrite_date_partitions,
    table_path,
    write_table,
)
from careroll.sources.workspace import Workspace


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to ``schema``. Missing columns and unparseable values become null."""

    def cast_field(field: StructField) -> Column:
        if field.name not in df.columns:
            return F.lit(None).cast(field.dataType)
        if field.dataType == DoubleType():
            return parse_number(field.name)
        return F.col(field.name).try_cast(field.dataType)

    return df.select(
        [cast_field(field).alias(field.name) for field in StructType.fromDDL(schema)]
    )


def publish_dataset(
    store: SnapshotStore, dataset: str, data_dir: str, run_time: datetime
) -> list[Snapshot]:
    """Update a dataset's table and return the snapshots that were published.

    Missing date partitions are added with ``received_at`` set to ``run_time``. The crosswalk is
    cumulative, so its table is overwritten with the latest file instead.
    """
    path = table_path(data_dir, dataset)
    snapshots = store.snapshots_of(dataset)
    if dataset == CROSSWALK:
        pending = snapshots[-1:]
    else:
        partitions = filesystem.list_names(store.spark, path)
        pending = [
            s
            for s in snapshots
            if date_partition_name(s.snapshot_date) not in partitions
        ]
    if pending:
        raw_df = union_snapshots(store, pending).withColumn(
            "received_at", utc_timestamp(run_time)
        )
        typed_df = conform_to_schema(raw_df, TABLE_SCHEMAS[dataset])
        if dataset == CROSSWALK:
            write_table(typed_df, path)
        else:
            overwrite_date_partitions(
                typed_df, path, [s.snapshot_date for s in pending]
            )
    return pending


def publish_tables(
    store: SnapshotStore,
    data_dir: str,
    run_time: datetime,
    datasets: Sequence[str] = tuple(TABLE_SCHEMAS),
) -> list[Snapshot]:
    """Publish datasets concurrently and return the snapshots that were published."""
    published = map_concurrently(
        store.spark,
        lambda dataset: publish_dataset(store, dataset, data_dir, run_time),
        datasets,
    )
    return [snapshot for snapshots in published for snapshot in snapshots]


def licensing_trend(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Report the licensing rate per facility type for every downloaded registry snapshot."""
    downloads = Downloads.from_tables(spark, data_dir)
    output_dir = (workspace or Workspace.scratch(spark)).data_dir
    downloads.require_newest(REGISTRY)
    publish_dataset(downloads, REGISTRY, output_dir, DEFAULT_RUN_TIME)
    listings = get_listings(read_registry(spark, output_dir))
    return summarize_licensing(listings, keys=["snapshot_date", "facility_type"])
