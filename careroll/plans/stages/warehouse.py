"""Intermediate stages between the landed files and the published models."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from careroll.inputs import read_registry
from careroll.operators.checks import Check, run_checks
from careroll.operators.timeline import get_latest_snapshot
from careroll.plans.ingest.loading import load_raw_tables, raw_load, add_loaded_at
from careroll.plans.warehouse.models import (
    MART,
    Model,
    build_from_registry,
    staging_expressions,
)
from careroll.settings import DEFAULT_RUN_TIME, RAW_TABLES, REGISTRY
from careroll.sources.downloads import Downloads
from careroll.sources.workspace import Workspace

STORED_MART = replace(MART, name=f"{MART.name}_stored", materialized="table")
COUNTY_ROWS = Model(
    "mart_county_rows",
    "view",
    "SELECT county, sum(total_facilities) AS total FROM {source} GROUP BY county",
    source=MART,
)
SOLE_PROVIDERS = Model(
    "mart_sole_providers",
    "view",
    "SELECT * FROM {source} WHERE total_facilities = 1",
    source=MART,
)
UNLICENSED_SOLE_PROVIDERS = Model(
    "mart_unlicensed_sole_providers",
    "view",
    "SELECT * FROM {source} WHERE licensed_count = 0",
    source=SOLE_PROVIDERS,
)


def _build_and_read(
    registry_df: DataFrame, model: Model, workspace: Workspace | None = None
) -> DataFrame:
    return build_from_registry(registry_df, [model], workspace=workspace).read(
        model.name
    )


def stamped_snapshot(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the latest snapshot with its ``loaded_at`` timestamp."""
    return add_loaded_at(get_latest_snapshot(read_registry(spark, data_dir)), run_time)


def raw_registry_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw registry table and read it back by name."""
    return build_from_registry(read_registry(spark, data_dir), []).read(
        RAW_TABLES[REGISTRY]
    )


def renamed_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the latest snapshot to the staging schema, keeping rows without an ID."""
    return stamped_snapshot(spark, data_dir).selectExpr(*staging_expressions())


def stored_mart(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Materialize the mart as a table so dashboards do not recompute it on every read."""
    return _build_and_read(read_registry(spark, data_dir), STORED_MART, workspace)


def county_rows_view(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Build and read a view over the mart with the registry row count per county."""
    return _build_and_read(read_registry(spark, data_dir), COUNTY_ROWS, workspace)


def sole_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mart groups with exactly one registry row. Their rate is always 0 or 100."""
    return _build_and_read(read_registry(spark, data_dir), SOLE_PROVIDERS)


def unlicensed_sole_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unlicensed sole providers, built through a four-model dependency chain."""
    return _build_and_read(read_registry(spark, data_dir), UNLICENSED_SOLE_PROVIDERS)


def loaded_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loaded row counts per raw table and in total. Missing or failed files count as 0."""
    return raw_load(spark, data_dir).select("table_name", "rows_loaded", "total_rows")


def raw_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw tables and check that each exists and is non-empty."""
    warehouse = Workspace.scratch(spark).warehouse
    load_raw_tables(Downloads.from_tables(spark, data_dir), warehouse, DEFAULT_RUN_TIME)
    checks = [Check(table, None, "non_empty") for table in RAW_TABLES.values()]
    return run_checks(spark, warehouse.read, checks).to_frame(spark)
