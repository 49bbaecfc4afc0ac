"""Entry point for the ingestion pipeline: land, profile, load and validate."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from careroll.plans.ingest.landing import (
    LandingResult,
    Sources,
    land_sources,
    sources_from_location,
)
from careroll.plans.ingest.loading import RawLoadResult, load_raw_tables
from careroll.plans.ingest.profiling import ProfileResult, profile_latest_snapshots
from careroll.settings import DEFAULT_RUN_TIME, RAW_TABLES
from careroll.sources.tables import create_local_dataframe
from careroll.sources.warehouse import TableTarget
from careroll.sources.workspace import Workspace


@dataclass(frozen=True)
class IngestResult:
    """Results of each step. ``profile`` and ``load`` are ``None`` if the landing zone is empty."""

    datasets: tuple[str, ...]
    landing: LandingResult
    profile: ProfileResult | None = None
    load: RawLoadResult | None = None

    @property
    def ok(self) -> bool:
        """Whether this run loaded rows into every raw table."""
        return self.load is not None and self.load.ok

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per dataset; ``loaded_rows`` is null for datasets with no raw table."""
        return create_local_dataframe(
            spark,
            map(self._row, self.datasets),
            "dataset string, snapshots_landed long, snapshot_date date, profiled_rows long, "
            "profiled_columns int, columns_with_nulls int, loaded_rows long, run_ok boolean",
        )

    def _row(self, dataset: str) -> tuple:
        landed_count = sum(
            snapshot.dataset == dataset for snapshot in self.landing.stored
        )
        stats = (None, None, None, None)
        if self.profile and (file := self.profile.files.get(dataset)):
            cols_with_nulls = sum(
                column.value_count < file.row_count for column in file.columns
            )
            stats = (
                file.snapshot.snapshot_date,
                file.row_count,
                len(file.columns),
                cols_with_nulls,
            )
        loaded_rows = None
        if dataset in RAW_TABLES:
            loaded_rows = self.load.tables[dataset].rows_loaded if self.load else 0
        return (dataset, landed_count, *stats, loaded_rows, self.ok)


def run_ingest(
    workspace: Workspace,
    sources: Sources,
    run_time: datetime,
    target: TableTarget | None = None,
) -> IngestResult:
    """Land, profile and load in order. Each step is idempotent, so interrupted runs can be rerun."""
    datasets = tuple(sources)
    landing = land_sources(workspace.landing, sources)
    if not landing.ok:
        return IngestResult(datasets, landing)
    profile = profile_latest_snapshots(workspace.landing, workspace, datasets)
    load = load_raw_tables(workspace.landing, target or workspace.warehouse, run_time)
    return IngestResult(datasets, landing, profile, load)


def ingest_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Land, profile and load all downloads, and report on each dataset."""
    workspace = workspace or Workspace.scratch(spark)
    return run_ingest(workspace, sources_from_location(data_dir), run_time).to_frame(
        spark
    )
