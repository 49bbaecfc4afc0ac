"""Profiles each dataset's latest file before downstream steps depend on its schema."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.concurrency import map_concurrently
from careroll.errors import JOB_FAILURES
from careroll.functions.csv_fields import MISSING_TOKENS, null_if_missing
from careroll.functions.numbers import percent
from careroll.operators.inference import (
    LENIENT_TYPING,
    InferredFile,
    infer_file_schemas,
)
from careroll.operators.profiling import top_values_per_group
from careroll.operators.skew import broadcast_if_small
from careroll.settings import DATASETS, KEY_COLUMNS
from careroll.sources.downloads import Downloads
from careroll.sources.snapshots import MISSING_POSITION, Snapshot, SnapshotStore
from careroll.sources.tables import create_local_dataframe
from careroll.sources.workspace import Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProfileResult:
    """The profiled file for each readable dataset and the three saved profiling reports."""

    files: dict[str, InferredFile]
    columns: DataFrame
    first_rows: DataFrame
    top_values: DataFrame


def profile_latest_snapshots(
    store: SnapshotStore,
    workspace: Workspace,
    datasets: Sequence[str] = DATASETS,
    key_columns: Sequence[str] = KEY_COLUMNS,
) -> ProfileResult:
    """Profile each dataset's latest file, skipping any that are missing or unreadable."""

    def try_infer_schema(dataset: str) -> InferredFile | None:
        try:
            return infer_file_schemas(
                store, [store.require_newest(dataset)], LENIENT_TYPING
            )[0]
        except JOB_FAILURES as error:
            log.warning("%s is left out of the profile: %s", dataset, error)
            return None

    files = [
        file
        for file in map_concurrently(store.spark, try_infer_schema, datasets)
        if file
    ]
    snapshots = [file.snapshot for file in files]
    reports = workspace.deliver(
        {
            "profile_columns": _describe_columns(store.spark, files),
            "profile_first_rows": first_records(store, snapshots),
            "profile_top_values": find_top_key_values(store, snapshots, key_columns),
        }
    )
    return ProfileResult({file.snapshot.dataset: file for file in files}, *reports)


def _describe_columns(spark: SparkSession, files: Sequence[InferredFile]) -> DataFrame:
    rows = [
        (
            file.snapshot.dataset,
            position,
            name,
            dtype,
            file.row_count,
            file.row_count - value_count,
        )
        for file in files
        for position, name, dtype, value_count in file.columns
    ]
    column_stats = create_local_dataframe(
        spark,
        rows,
        "dataset string, column_position int, column_name string, inferred_type string, "
        "row_count long, null_count long",
    )
    return column_stats.withColumn("null_pct", percent("null_count", "row_count", 1))


def first_records(
    store: SnapshotStore, snapshots: Sequence[Snapshot], limit: int = 3
) -> DataFrame:
    """Return the first ``limit`` records of each file, with their raw field values."""
    samples = map_concurrently(
        store.spark, lambda s: store.first_records(s, limit), snapshots
    )
    rows = [
        (snapshot.dataset, row_no, fields)
        for snapshot, records in zip(snapshots, samples)
        for row_no, fields in enumerate(records, start=1)
    ]
    return create_local_dataframe(
        store.spark, rows, "dataset string, row_no int, fields array<string>"
    )


def find_top_key_values(
    store: SnapshotStore, snapshots: Sequence[Snapshot], key_columns: Sequence[str]
) -> DataFrame:
    """Return the five most frequent values of each key column in a file, ignoring header case."""
    key_positions = create_local_dataframe(
        store.spark,
        [
            (file_no, snapshot.dataset, snapshot.header[position], position)
            for file_no, snapshot in enumerate(snapshots)
            for position in {snapshot.position_of(name) for name in key_columns}
            - {MISSING_POSITION}
        ],
        "file_no int, dataset string, column_name string, position int",
    )
    value = null_if_missing(F.get("fields", F.col("position")), MISSING_TOKENS)
    counts = (
        store.records(snapshots)
        .join(
            broadcast_if_small(key_positions, len(snapshots) * len(key_columns)),
            "file_no",
        )
        .groupBy("dataset", "column_name", value.alias("column_value"))
        .agg(F.count("*").alias("value_count"))
        .filter(F.col("column_value").isNotNull())
    )
    return top_values_per_group(counts, ["dataset", "column_name"])


def profile_datasets(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> DataFrame:
    """Report the shape, column types and null counts of each dataset's latest CSV file."""
    workspace = workspace or Workspace.scratch(spark)
    return profile_latest_snapshots(
        Downloads.from_tables(spark, data_dir), workspace
    ).columns
