"""A versioned Parquet table with atomic overwrites.

Each version is written to a new numbered directory and committed by writing a marker file. An
interrupted write leaves the previous version readable, and readers never see partial data.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from careroll.errors import MissingInputError
from careroll.sources import filesystem
from careroll.sources.tables import create_local_dataframe

MARKER = "_published.json"


@dataclass(frozen=True)
class TableVersion:
    """A committed table version. ``note`` holds the commit metadata supplied by the writer."""

    folder: str
    schema: StructType
    row_count: int
    note: dict


@dataclass(frozen=True)
class VersionedTable:
    """A table versioned under one directory. Supports concurrent readers and a single writer.

    With ``initial_schema``, the table reads as empty until its first version is published.
    """

    spark: SparkSession
    folder: str
    initial_schema: str | None = None

    def _numbers(self) -> list[int]:
        names = filesystem.list_names(self.spark, self.folder)
        return sorted(int(name) for name in names if name.isdecimal())

    def current(self) -> TableVersion | None:
        """Return the latest committed version, or ``None`` if there is none."""
        for version_number in reversed(self._numbers()):
            version_dir = f"{self.folder}/{version_number:06d}"
            if marker := filesystem.read_marker(self.spark, f"{version_dir}/{MARKER}"):
                schema = StructType.fromJson(marker["schema"])
                return TableVersion(
                    version_dir, schema, marker["row_count"], marker["note"]
                )
        return None

    def note(self) -> dict:
        """Return the current version's metadata, or an empty dict before the first commit."""
        version = self.current()
        return version.note if version else {}

    def row_count(self) -> int:
        """Return the current version's row count, or 0 before the first commit."""
        version = self.current()
        return version.row_count if version else 0

    def read(self) -> DataFrame:
        """Read the current version."""
        if version := self.current():
            return self.spark.read.schema(version.schema).parquet(version.folder)
        if self.initial_schema is None:
            raise MissingInputError(f"Nothing has been published in {self.folder}")
        return create_local_dataframe(self.spark, [], self.initial_schema)

    def publish(self, df: DataFrame, **note) -> TableVersion:
        """Atomically commit ``df`` and the ``note`` metadata as a new version."""
        version_dir = f"{self.folder}/{max(self._numbers(), default=0) + 1:06d}"
        observation = Observation()
        df.observe(observation, F.count("*").alias("row_count")).write.parquet(
            version_dir
        )
        row_count = observation.get["row_count"]
        schema = df.schema.toNullable()
        marker = {"schema": schema.jsonValue(), "row_count": row_count, "note": note}
        filesystem.write_marker(self.spark, f"{version_dir}/{MARKER}", marker)
        return TableVersion(version_dir, schema, row_count, note)
