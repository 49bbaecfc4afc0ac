"""Full refresh of each raw table from its dataset's latest file.

Source columns are loaded as strings to preserve leading zeros in identifiers. The views in
``plans.warehouse.measures`` expose the measures as numeric types.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.concurrency import map_concurrently
from careroll.errors import JOB_FAILURES
from careroll.functions.columns import utc_timestamp
from careroll.operators.headers import normalize_column_names
from careroll.operators.timeline import filter_by_snapshot_date
from careroll.settings import DEFAULT_RUN_TIME, RAW_TABLES, SERVICES
from careroll.sources.downloads import Downloads
from careroll.sources.snapshots import Snapshot, SnapshotStore
from careroll.sources.tables import read_table, create_local_dataframe
from careroll.sources.warehouse import TableTarget
from careroll.sources.workspace import Workspace

log = logging.getLogger(__name__)

SERVICE_COLUMNS = (
    "facid",
    "factype",
    "county",
    "type_of_service",
    "license_status",
    "service_beds",
)


class TableLoadResult(NamedTuple):
    """One dataset's load status (``loaded``, ``missing`` or ``failed``) and table metrics."""

    dataset: str
    table_name: str
    file_name: str | None
    status: str
    rows_loaded: int = 0
    null_cells: int = 0
    column_names: str | None = None

    @property
    def passed(self) -> bool:
        """Whether this run loaded at least one row. Rows from earlier loads do not count."""
        return self.rows_loaded > 0


@dataclass(frozen=True)
class RawLoadResult:
    """Table load results for one run, keyed by dataset."""

    tables: dict[str, TableLoadResult]

    @property
    def total_rows(self) -> int:
        """The number of rows loaded across all tables."""
        return sum(load.rows_loaded for load in self.tables.values())

    @property
    def ok(self) -> bool:
        """Whether every table passed validation."""
        return all(load.passed for load in self.tables.values())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per dataset, each including the run-level totals."""
        return create_local_dataframe(
            spark,
            [
                (*load, load.passed, self.total_rows, self.ok)
                for load in self.tables.values()
            ],
            "dataset string, table_name string, file_name string, status string, "
            "rows_loaded long, null_cells long, column_names string, passed boolean, "
            "total_rows long, all_passed boolean",
        )


def add_loaded_at(df: DataFrame, run_time: datetime) -> DataFrame:
    """Append a ``loaded_at`` column with the same UTC timestamp on every row."""
    return df.select("*", utc_timestamp(run_time).alias("loaded_at"))


def read_raw_rows(
    store: SnapshotStore, snapshot: Snapshot, run_time: datetime
) -> DataFrame:
    """Read a full file, add ``loaded_at`` and normalize column names. Fails on data loss."""
    return normalize_column_names(
        add_loaded_at(store.read_whole(snapshot, strict=True), run_time)
    )


def load_dataset(
    store: SnapshotStore,
    target: TableTarget,
    dataset: str,
    table: str,
    run_time: datetime,
) -> TableLoadResult:
    """Load one dataset and collect the written table's metrics. Errors are reported, not raised."""
    snapshot = store.newest(dataset)
    if snapshot is None:
        log.error("%s has no snapshot to load", dataset)
        return TableLoadResult(dataset, table, None, "missing")
    try:
        row_count = target.replace_table(
            table, read_raw_rows(store, snapshot, run_time)
        )
        columns = target.columns(table)
        null_cells = row_count * len(columns) - target.count_values(table)
    except JOB_FAILURES as error:
        log.error("Could not load %s: %s", snapshot.file_name, error)
        return TableLoadResult(dataset, table, snapshot.file_name, "failed")
    metrics = (row_count, null_cells, ",".join(columns))
    return TableLoadResult(dataset, table, snapshot.file_name, "loaded", *metrics)


def load_raw_tables(
    store: SnapshotStore,
    target: TableTarget,
    run_time: datetime,
    tables: Mapping[str, str] = RAW_TABLES,
    before_table: Callable[[str], None] | None = None,
) -> RawLoadResult:
    """Load every mapped dataset. The ``before_table`` hook may raise to prevent a load."""

    def load(dataset: str) -> TableLoadResult:
        if before_table:
            before_table(tables[dataset])
        return load_dataset(store, target, dataset, tables[dataset], run_time)

    result = RawLoadResult(
        dict(zip(tables, map_concurrently(store.spark, load, tables)))
    )
    validation_status = "passed" if result.ok else "failed"
    log.info("Loaded %d rows; validation %s", result.total_rows, validation_status)
    return result


def raw_load(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Load the latest files into the raw tables and validate the output."""
    workspace = workspace or Workspace.scratch(spark)
    downloads = Downloads.from_tables(spark, data_dir)
    return load_raw_tables(downloads, workspace.warehouse, run_time).to_frame(spark)


def table_replace(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    target: TableTarget | None = None,
) -> DataFrame:
    """Load the earliest services snapshot, overwrite it with the latest, and read the table."""
    target = target or Workspace.scratch(spark).warehouse
    table = f"raw_{SERVICES}"
    services = read_table(spark, data_dir, SERVICES)
    min_date, max_date = services.agg(
        F.min("snapshot_date"), F.max("snapshot_date")
    ).first()
    target.replace_table(table, filter_by_snapshot_date(services, min_date))
    latest_services = filter_by_snapshot_date(services, max_date).select(
        *SERVICE_COLUMNS
    )
    target.replace_table(table, add_loaded_at(latest_services, run_time))
    return target.read(table)
