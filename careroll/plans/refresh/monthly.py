"""Run the land, load, transform, model build and test tasks in order.

A run processes only the latest snapshots; missed months are not backfilled. Each successful task
writes a completion marker recording its inputs, so restarting under the same run name resumes
where the run stopped and reruns completed tasks only if their inputs have changed. Scheduling is
left to an external scheduler.
"""

import hashlib
import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from careroll.errors import JOB_FAILURES, RunStopped
from careroll.operators.checks import run_checks
from careroll.operators.licensing import SUMMARY_SCHEMA
from careroll.plans.ingest.landing import Sources, land_sources, sources_from_location
from careroll.plans.ingest.loading import load_raw_tables
from careroll.plans.transform.extracts import run_transform
from careroll.plans.warehouse.declarations import DEFAULT_DECLARATIONS, Declarations
from careroll.plans.warehouse.models import (
    MART,
    REGISTRY_MODELS,
    build_missing_models,
    build_models,
    import_raw_table,
)
from careroll.settings import CROSSWALK, DEFAULT_RUN_TIME, RAW_TABLES
from careroll.sources import filesystem
from careroll.sources.drop_folder import fingerprint_downloads
from careroll.sources.tables import create_local_dataframe
from careroll.sources.warehouse import TableTarget
from careroll.sources.workspace import Workspace

log = logging.getLogger(__name__)

REPORT_SCHEMA = "task_no int, task_name string, status string, item_count long"


class TaskAttempt(NamedTuple):
    """The success flag and item count of a single task attempt."""

    ok: bool
    item_count: int | None


class TaskReport(NamedTuple):
    """A task's final status: ``succeeded``, ``failed``, or ``skipped`` on upstream failure."""

    task_no: int
    task_name: str
    status: str
    item_count: int | None


@dataclass(frozen=True)
class MonthlyRefresh:
    """A resumable refresh run for a workspace.

    ``run_name`` defaults to the month of ``run_time``. ``should_stop`` is called with the name of
    each task and raw table before it is processed; if it returns true, ``run`` raises
    ``RunStopped``. If an ``external`` database is set, the raw tables are loaded into it and the
    models are built from it.
    """

    workspace: Workspace
    sources: Sources
    run_time: datetime
    run_name: str | None = None
    retries: int = 1
    retry_delay_seconds: float = 0
    should_stop: Callable[[str], bool] | None = None
    external: TableTarget | None = None
    declared: Declarations = DEFAULT_DECLARATIONS

    def run(self) -> list[TaskReport]:
        """Run the pending tasks. A failure does not roll back the output of earlier tasks."""
        tasks = {
            "land": self._land,
            "load": self._load,
            "transform": self._transform,
            "models": self._build_models,
            "test": self._test,
        }
        reports: list[TaskReport] = []
        for task_no, (name, task) in enumerate(tasks.items(), start=1):
            if reports and reports[-1].status != "succeeded":
                reports.append(TaskReport(task_no, name, "skipped", None))
                continue
            ok, item_count = self._finish(name, task)
            reports.append(
                TaskReport(task_no, name, "succeeded" if ok else "failed", item_count)
            )
        return reports

    def _finish(self, name: str, task: Callable[[], TaskAttempt]) -> TaskAttempt:
        spark = self.workspace.spark
        run_name = self.run_name or f"{self.run_time:%Y-%m}"
        inputs = self._inputs(name)
        input_hash = hashlib.sha256(json.dumps(inputs).encode()).hexdigest()[:16]
        marker_path = self.workspace.path("runs", run_name, f"{name}-{input_hash}.json")
        if marker := filesystem.read_marker(spark, marker_path):
            log.info("Task %s of run %s is already finished", name, run_name)
            return TaskAttempt(True, marker["item_count"])
        for retry in range(self.retries + 1):
            if retry:
                log.warning("Task %s failed and is tried again", name)
                time.sleep(self.retry_delay_seconds)
            attempt = self._attempt(name, task)
            if attempt.ok:
                filesystem.write_marker(
                    spark, marker_path, {**attempt._asdict(), "inputs": inputs}
                )
                break
        return attempt

    def _inputs(self, task_name: str) -> list[str]:
        """List a task's inputs: download fingerprints, or the latest landed files and config."""
        spark = self.workspace.spark
        zone = self.workspace.landing
        if task_name == "land":
            locations = sorted(set(filter(None, self.sources.values())))
            datasets = [
                dataset for dataset, location in self.sources.items() if location
            ]
            return datasets + [
                fingerprint
                for path in locations
                for fingerprint in fingerprint_downloads(spark, path)
            ]
        inputs = [
            snapshot.file_name for snapshot in map(zone.newest, RAW_TABLES) if snapshot
        ]
        if task_name != "transform":
            inputs.append("external database" if self.external else "catalog")
        return (
            [*inputs, repr(self.declared)]
            if task_name in ("models", "test")
            else inputs
        )

    def _attempt(self, name: str, task: Callable[[], TaskAttempt]) -> TaskAttempt:
        self._stop_if_asked(name)
        try:
            return task()
        except JOB_FAILURES as error:
            log.error("Task %s: %s", name, error)
            return TaskAttempt(False, None)

    def _stop_if_asked(self, step: str) -> None:
        if self.should_stop and self.should_stop(step):
            raise RunStopped(f"Stopped before {step}")

    def _land(self) -> TaskAttempt:
        result = land_sources(self.workspace.landing, self.sources)
        return TaskAttempt(result.ok, len(result.stored))

    def _load(self) -> TaskAttempt:
        zone = self.workspace.landing
        target = self.external or self.workspace.warehouse
        result = load_raw_tables(
            zone, target, self.run_time, before_table=self._stop_if_asked
        )
        return TaskAttempt(result.ok, result.total_rows)

    def _transform(self) -> TaskAttempt:
        result = run_transform(self.workspace.landing, self.workspace, self.run_time)
        return TaskAttempt(True, result.clean_rows)

    def _build_models(self) -> TaskAttempt:
        if self.external:
            import_raw_table(self.workspace.warehouse, self.external)
        build_models(self.workspace.warehouse, REGISTRY_MODELS, self.declared)
        return TaskAttempt(True, self.workspace.warehouse.read(MART.name).count())

    def _test(self) -> TaskAttempt:
        warehouse = self.workspace.warehouse
        build_missing_models(warehouse, REGISTRY_MODELS, self.declared)
        results = run_checks(self.workspace.spark, warehouse.read, self.declared.checks)
        return TaskAttempt(results.ok, results.failure_count)


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Run the refresh from downloaded files to tested models, and return each task's status."""
    workspace = workspace or Workspace.scratch(spark)
    refresh = MonthlyRefresh(workspace, sources_from_location(data_dir), run_time)
    return create_local_dataframe(spark, refresh.run(), REPORT_SCHEMA)


def monthly_refresh_resume(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    stop_before: str = RAW_TABLES[CROSSWALK],
) -> DataFrame:
    """Simulate a recovery: interrupt a refresh, resume it, and return the published mart."""
    workspace = Workspace.scratch(spark)
    refresh = MonthlyRefresh(workspace, sources_from_location(data_dir), run_time)
    try:
        replace(refresh, should_stop=lambda step: step == stop_before).run()
    except RunStopped as error:
        log.info("%s; restarting from what is stored", error)
    resumed_workspace = Workspace(
        spark, workspace.root, workspace.database, workspace.prefix
    )
    replace(refresh, workspace=resumed_workspace).run()
    if not resumed_workspace.warehouse.has(MART.name):
        return create_local_dataframe(spark, [], SUMMARY_SCHEMA)
    return resumed_workspace.warehouse.read(MART.name)
