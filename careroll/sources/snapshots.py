"""Storage-independent access to dated CSV snapshots of any schema."""

import re
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.errors import MissingInputError
from careroll.functions.columns import array_literal
from careroll.functions.csv_fields import MISSING_TOKENS, null_if_missing
from careroll.sources.tables import create_local_dataframe

# Sentinel position for a column that is not in a file's header.
MISSING_POSITION = -1

EXTRA_FIELDS_MESSAGE = "has records with more fields than its header"


@dataclass(frozen=True, order=True)
class Snapshot:
    """The canonical file for a dataset and date."""

    dataset: str
    snapshot_date: date
    file_id: int
    file_name: str
    header_line: str
    header: tuple[str, ...]

    def position_of(self, column: str) -> int:
        """Return a column's first 0-based header index (ignoring case), or ``MISSING_POSITION``."""
        names = [name.lower() for name in self.header]
        return (
            names.index(column.lower()) if column.lower() in names else MISSING_POSITION
        )

    def column_names(self) -> list[str]:
        """Return unique column names, suffixing empty or duplicate ones with their position."""
        names: list[str] = []
        seen = {""}
        for position, name in enumerate(self.header, start=1):
            while name.lower() in seen:
                name = f"{name}_{position}"
            names.append(name)
            seen.add(name.lower())
        return names


def file_name_pattern(datasets: Sequence[str]) -> str:
    """Build a regex for snapshot file names that captures the dataset and the date."""
    return rf"({'|'.join(map(re.escape, datasets))})_(?!0000)([0-9]{{8}})\.csv"


def parse_file_name(file_name: Column, datasets: Sequence[str]) -> dict[str, Column]:
    """Extract ``dataset`` and ``snapshot_date`` from ``DATASET_YYYYMMDD.csv``; null otherwise."""
    pattern = rf"\A{file_name_pattern(datasets)}\z"
    date_str = F.regexp_extract(file_name, pattern, 2)
    snapshot_date = F.regexp_replace(date_str, "(....)(..)(..)", "$1-$2-$3").try_cast(
        "date"
    )
    dataset = F.when(snapshot_date.isNotNull(), F.regexp_extract(file_name, pattern, 1))
    return {"dataset": dataset, "snapshot_date": snapshot_date}


def fields_to_columns(
    records: DataFrame,
    positions: Column,
    names: Sequence[str],
    null_tokens: Sequence[str] = MISSING_TOKENS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Project the ``fields`` at ``positions`` to named columns, passing through those in ``keep``.

    A value is null if it is a null token, the record is too short or the position is
    ``MISSING_POSITION``.
    """
    # A separate expression per column would generate code too large for the JVM to compile.
    values = F.transform(
        positions, lambda pos: null_if_missing(F.get("fields", pos), null_tokens)
    )
    columns = [f"get(picked, {i})" for i in range(len(names))]
    return (
        records.withColumn("picked", values)
        .selectExpr(*keep, *columns)
        .toDF(*keep, *names)
    )


class SnapshotStore(ABC):
    """Interface to a collection of snapshots, used for profiling, loading and cleaning."""

    spark: SparkSession

    @abstractmethod
    def snapshots(self) -> list[Snapshot]:
        """List usable snapshots, sorted by and unique on dataset and date."""

    @abstractmethod
    def records(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        """Return the non-empty records of the given snapshots.

        ``file_no`` is the file's 0-based index in ``snapshots``. ``src_row`` is the sort key within
        a file, and ``fields`` is an array of unquoted field values.
        """

    @abstractmethod
    def first_records(self, snapshot: Snapshot, count: int) -> list[list[str]]:
        """Return the fields of the first ``count`` non-empty records without parsing the rest."""

    @abstractmethod
    def row_count(self, snapshot: Snapshot) -> int:
        """Count the non-empty records without parsing them."""

    @abstractmethod
    def fitting_records(self, snapshot: Snapshot) -> DataFrame:
        """Return a file's ``records``, failing if any has more fields than the header.

        The error may be raised by this call or when the result is evaluated.
        """

    def snapshots_of(self, dataset: str) -> list[Snapshot]:
        """List a dataset's snapshots, oldest first."""
        return [
            snapshot for snapshot in self.snapshots() if snapshot.dataset == dataset
        ]

    def newest(self, dataset: str) -> Snapshot | None:
        """Return the dataset's latest snapshot by date (not arrival order), or ``None``."""
        return max(self.snapshots_of(dataset), default=None)

    def require_newest(self, dataset: str) -> Snapshot:
        """Return the dataset's latest snapshot, raising ``MissingInputError`` if there is none."""
        if snapshot := self.newest(dataset):
            return snapshot
        raise MissingInputError(
            f"There is no complete file named {dataset}_YYYYMMDD.csv"
        )

    def read(
        self,
        snapshot: Snapshot,
        columns: Sequence[str],
        null_tokens: Sequence[str] = MISSING_TOKENS,
    ) -> DataFrame:
        """Read the named columns as strings, plus ``src_row``. Columns not in the file are null."""
        positions = array_literal(map(snapshot.position_of, columns), "int")
        return fields_to_columns(
            self.records([snapshot]), positions, columns, null_tokens, ["src_row"]
        )

    def read_whole(
        self,
        snapshot: Snapshot,
        null_tokens: Sequence[str] = MISSING_TOKENS,
        strict: bool = False,
    ) -> DataFrame:
        """Read all columns as strings under their original header names.

        If ``strict``, records with extra fields raise an error.
        """
        positions = array_literal(range(len(snapshot.header)), "int")
        records = self.fitting_records(snapshot) if strict else self.records([snapshot])
        return fields_to_columns(records, positions, snapshot.header, null_tokens)

    def header_fields(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        """Return one row per file and header field, with ``file_no`` matching ``records``."""
        rows = [
            (file_no, snapshot.dataset, snapshot.snapshot_date, position, name)
            for file_no, snapshot in enumerate(snapshots)
            for position, name in enumerate(snapshot.header, start=1)
        ]
        return create_local_dataframe(
            self.spark,
            rows,
            "file_no int, dataset string, snapshot_date date, column_position int, "
            "column_name string",
        )
