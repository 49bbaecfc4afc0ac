"""Loads CSV snapshots with known columns, with inferred schemas, or into a history table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.columns import array_literal, quote_name
from careroll.functions.numbers import parse_number
from careroll.operators.headers import normalize_header
from careroll.operators.inference import STRICT_TYPING, InferredFile, infer_file_schemas
from careroll.settings import REGISTRY, REGISTRY_COLUMNS
from careroll.sources.downloads import Downloads
from careroll.sources.snapshots import (
    MISSING_POSITION,
    Snapshot,
    SnapshotStore,
    fields_to_columns,
)
from careroll.sources.tables import overwrite_date_partitions, create_local_dataframe
from careroll.sources.workspace import Workspace

COORDINATE_COLUMNS = ("latitude", "longitude")
HISTORY_REPORT_COLUMNS = (
    "facid",
    "facname",
    "fac_type_code",
    "county_name",
    "licensed_certified",
    "npi",
    "fax_number",
    "latitude",
)


def read_registry_file(store: SnapshotStore) -> DataFrame:
    """Read the latest registry file, keeping strings as is and parsing coordinates as numbers."""
    raw_df = store.read(
        store.require_newest(REGISTRY), REGISTRY_COLUMNS + COORDINATE_COLUMNS
    )
    return raw_df.select(
        *REGISTRY_COLUMNS,
        *[parse_number(name).alias(name) for name in COORDINATE_COLUMNS]
    )


def register_typed_views(store: SnapshotStore) -> list[InferredFile]:
    """Infer each snapshot's schema and register it as the temp view ``DATASET_YYYYMMDD``."""
    files = infer_file_schemas(store, store.snapshots(), STRICT_TYPING)
    for file in files:
        view_name = file.snapshot.file_name.removesuffix(".csv")
        file.read(store).createOrReplaceTempView(quote_name(view_name))
    return files


def union_snapshots(store: SnapshotStore, snapshots: Sequence[Snapshot]) -> DataFrame:
    """Union snapshots by normalized column name, adding ``src_row`` and ``snapshot_date``.

    Columns missing from a file are null. If a file has duplicate column names, the first is used.
    """
    headers = [
        [normalize_header(name) for name in snapshot.header] for snapshot in snapshots
    ]
    reserved = ("src_row", "snapshot_date")
    column_names = dict.fromkeys(
        name for header in headers for name in header if name not in reserved
    )

    def get_column_positions(header: list[str]) -> Column:
        return array_literal(
            (
                header.index(n) if n in header else MISSING_POSITION
                for n in column_names
            ),
            "int",
        )

    file_no = F.col("file_no")
    dates = array_literal((snapshot.snapshot_date for snapshot in snapshots), "date")
    records = store.records(snapshots).withColumn(
        "snapshot_date", F.get(dates, file_no)
    )
    positions = F.get(F.array(*map(get_column_positions, headers)), file_no)
    return fields_to_columns(records, positions, list(column_names), keep=reserved)


def backfill_history(store: SnapshotStore, dataset: str, output_path: str) -> DataFrame:
    """Write a dataset's snapshots to a date-partitioned table, overwriting their partitions."""
    store.require_newest(dataset)
    snapshots = store.snapshots_of(dataset)
    dates = [snapshot.snapshot_date for snapshot in snapshots]
    return overwrite_date_partitions(
        union_snapshots(store, snapshots), output_path, dates
    )


def csv_scan_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest registry download to the landing zone and read its CSV files back."""
    downloads = Downloads.from_tables(spark, data_dir)
    landing_zone = Workspace.scratch(spark).landing
    latest = downloads.require_newest(REGISTRY)
    landing_zone.land(
        latest, downloads.texts_of(latest), downloads.sizes([latest])[latest]
    )
    return read_registry_file(landing_zone)


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred column types of each snapshot."""
    files = register_typed_views(Downloads.from_tables(spark, data_dir))
    return create_local_dataframe(
        spark,
        [(file.snapshot.file_id, *column) for file in files for column in file.columns],
        "file_id long, column_position int, column_name string, inferred_type string, "
        "value_count long",
    )


def history_backfill(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Backfill history from all registry files, merging schemas, and return the report columns."""
    workspace = workspace or Workspace.scratch(spark)
    output_path = workspace.path("history", REGISTRY)
    history = backfill_history(
        Downloads.from_tables(spark, data_dir), REGISTRY, output_path
    )
    missing_columns = set(HISTORY_REPORT_COLUMNS) - set(history.columns)
    history = history.withColumns(
        dict.fromkeys(missing_columns, F.lit(None).cast("string"))
    )
    return history.select("snapshot_date", *HISTORY_REPORT_COLUMNS)
