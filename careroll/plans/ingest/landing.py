"""Writes downloads to the landing zone, once per dataset and snapshot date."""

import logging
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.concurrency import map_concurrently
from careroll.errors import JOB_FAILURES, MissingInputError
from careroll.settings import DATASETS
from careroll.sources.downloads import Downloads
from careroll.sources.drop_folder import open_downloads
from careroll.sources.landing import LandingZone
from careroll.sources.snapshots import Snapshot
from careroll.sources.tables import create_local_dataframe, union_by_name
from careroll.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Maps each dataset to its download directory, or None if no location is configured.
Sources = Mapping[str, str | None]

REPORT_SCHEMA = (
    "file_id long, file_name string, dataset string, snapshot_date date, outcome string, "
    "records_landed long"
)


@dataclass(frozen=True)
class LandingResult:
    """The outcome of each download and all snapshots in the landing zone after the run."""

    report: DataFrame
    stored: list[Snapshot]

    @property
    def ok(self) -> bool:
        """Whether any snapshot has landed, in this run or an earlier one."""
        return bool(self.stored)


def sources_from_location(location: str) -> Sources:
    """Map every dataset to the same download location."""
    return dict.fromkeys(DATASETS, location)


def land_sources(zone: LandingZone, sources: Sources) -> LandingResult:
    """Land every complete, validly named download whose snapshot date has not yet landed."""
    datasets_by_location = defaultdict(list)
    for dataset, location in sources.items():
        if location:
            datasets_by_location[location].append(dataset)
        else:
            log.warning("%s has no location and is left out", dataset)

    reports = [create_local_dataframe(zone.spark, [], REPORT_SCHEMA)]
    known_files = {snapshot.file_name for snapshot in zone.snapshots()}
    for location, datasets in datasets_by_location.items():
        try:
            downloads = open_downloads(zone.spark, location, datasets, known_files)
            reports.append(land_downloads(zone, downloads))
        except JOB_FAILURES as error:
            log.error("Could not list the downloads in %s: %s", location, error)

    result = LandingResult(union_by_name(reports), zone.snapshots())
    landed_datasets = {snapshot.dataset for snapshot in result.stored} & set(sources)
    level = logging.INFO if result.ok else logging.ERROR
    log.log(
        level,
        "%d of %d datasets have a landed snapshot",
        len(landed_datasets),
        len(sources),
    )
    return result


def land_downloads(zone: LandingZone, downloads: Downloads) -> DataFrame:
    """Land one location's downloads and report the outcome of each.

    Snapshots are written independently. If a write fails, the next complete download for the
    same date is tried.
    """

    def try_land(snapshot: Snapshot) -> int | None:
        try:
            return zone.land(snapshot, downloads.texts_of(snapshot), sizes[snapshot])
        except JOB_FAILURES as error:
            log.error("Could not land %s: %s", snapshot.file_name, error)
            return None

    # Maps file name to (file ID, record count); both are None for files landed by earlier runs.
    landed = {snapshot.file_name: (None, None) for snapshot in zone.snapshots()}
    candidates = downloads
    while pending := [s for s in candidates.snapshots() if s.file_name not in landed]:
        sizes = downloads.sizes(pending)
        for snapshot, count in zip(
            pending, map_concurrently(zone.spark, try_land, pending)
        ):
            if count is None:
                candidates = candidates.with_broken([snapshot.file_id])
            else:
                landed[snapshot.file_name] = (snapshot.file_id, count)

    stored_files = create_local_dataframe(
        zone.spark,
        [(name, True, *details) for name, details in landed.items()],
        "file_name string, is_stored boolean, landed_id long, record_count long",
    )
    is_landed = F.col("file_id") == F.col("landed_id")
    outcome = (
        F.when(F.col("dataset").isNull(), "ignored")
        .when(is_landed, "landed")
        .when(
            F.col("is_stored").isNull() | (F.col("file_id") < F.col("landed_id")),
            "failed",
        )
        .otherwise("skipped")
    )
    return downloads.files.join(stored_files, "file_name", "left").select(
        "file_id",
        "file_name",
        "dataset",
        "snapshot_date",
        outcome.alias("outcome"),
        F.when(is_landed, F.col("record_count")).otherwise(0).alias("records_landed"),
    )


def snapshot_land(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Land all downloads and report which were landed, skipped, failed or ignored."""
    workspace = workspace or Workspace.scratch(spark)
    result = land_sources(workspace.landing, sources_from_location(data_dir))
    if not result.ok:
        raise MissingInputError(f"No download in {data_dir} could be landed")
    return result.report
