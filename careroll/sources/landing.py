"""The landing zone: one folder of raw CSV per dataset and snapshot date.

Each snapshot is stored as part files that all start with the header, so it can be read in parallel
and opened by other tools. A snapshot is committed once its marker exists.

Records with malformed quoting or unquoted line breaks would corrupt record boundaries when
reparsed. A snapshot containing any is also stored as Parquet and read from that copy.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from careroll.errors import MalformedFileError, RegistryError
from careroll.functions.csv_fields import field_count, is_complete_record
from careroll.functions.positions import ROW_BITS, row_index_in_partition
from careroll.sources import filesystem
from careroll.sources.downloads import collect_first_records, split_records
from careroll.sources.extracts import RFC_4180_OPTIONS
from careroll.sources.snapshots import EXTRA_FIELDS_MESSAGE, Snapshot, SnapshotStore
from careroll.sources.tables import create_local_dataframe, union_by_name

MARKER = "_landed.json"
RECORDS_SCHEMA = "file_no int, src_row long, fields array<string>"

# Part files are not splittable, so target a size that suits a single task. Smaller snapshots are
# still partitioned across the cores, as long as that does not produce tiny files.
PART_BYTES = 2**27
SMALL_PART_BYTES = 2**20


class LandingZone(SnapshotStore):
    """A snapshot store laid out as ``<folder>/<dataset>/<YYYY-MM-DD>/csv``."""

    def __init__(self, spark: SparkSession, folder: str, part_bytes: int = PART_BYTES):
        self.spark = spark
        self.folder = folder
        self.part_bytes = part_bytes
        self._markers: dict[str, dict] = {}

    def day_folder(self, snapshot: Snapshot) -> str:
        """Return the snapshot's folder path, which may not exist yet."""
        return f"{self.folder}/{snapshot.dataset}/{snapshot.snapshot_date}"

    def land(self, snapshot: Snapshot, record_texts: DataFrame, size_bytes: int) -> int:
        """Write a file's header and records unchanged, and return the record count.

        ``size_bytes`` determines the number of part files. Partial output from an interrupted
        attempt is overwritten; a committed snapshot never is.
        """
        folder = self.day_folder(snapshot)
        if self._marker(folder):
            raise RegistryError(f"{snapshot.file_name} has already landed")
        stats = self._write_parts(
            snapshot.header_line, record_texts, size_bytes, f"{folder}/csv"
        )
        if not stats["is_regular"]:
            record_texts.write.parquet(f"{folder}/records", mode="overwrite")
        metadata = {
            **asdict(snapshot),
            "snapshot_date": snapshot.snapshot_date.isoformat(),
        }
        filesystem.write_marker(
            self.spark, f"{folder}/{MARKER}", {"snapshot": metadata, **stats}
        )
        return stats["record_count"]

    def snapshots(self) -> list[Snapshot]:
        markers = [
            self._marker(f"{self.folder}/{dataset}/{day}")
            for dataset in filesystem.list_names(self.spark, self.folder)
            for day in filesystem.list_names(self.spark, f"{self.folder}/{dataset}")
        ]
        return sorted(
            _build_snapshot(**marker["snapshot"]) for marker in markers if marker
        )

    def records(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        if not snapshots:
            return create_local_dataframe(self.spark, [], RECORDS_SCHEMA)
        return union_by_name(
            self._read_day(snapshot, i) for i, snapshot in enumerate(snapshots)
        )

    def first_records(self, snapshot: Snapshot, count: int) -> list[list[str]]:
        folder = self.day_folder(snapshot)
        if not self._marker(folder)["is_regular"]:
            return collect_first_records(
                self.spark.read.parquet(f"{folder}/records"), count
            )
        records: list[list[str]] = []
        for name in filesystem.list_names(self.spark, f"{folder}/csv"):
            if name.startswith("part-") and len(records) < count:
                part_df = self._read_parts(snapshot, f"{folder}/csv/{name}")
                records += map(list, part_df.take(count - len(records)))
        return records

    def row_count(self, snapshot: Snapshot) -> int:
        return self._marker(self.day_folder(snapshot))["row_count"]

    def fitting_records(self, snapshot: Snapshot) -> DataFrame:
        if self._marker(self.day_folder(snapshot))["most_fields"] > len(
            snapshot.header
        ):
            raise MalformedFileError(f"{snapshot.file_name} {EXTRA_FIELDS_MESSAGE}")
        return self.records([snapshot])

    def _marker(self, folder: str) -> dict | None:
        if folder not in self._markers:
            if marker := filesystem.read_marker(self.spark, f"{folder}/{MARKER}"):
                self._markers[folder] = marker
        return self._markers.get(folder)

    def _part_count(self, size: int) -> int:
        cores = self.spark.sparkContext.defaultParallelism
        return max(
            math.ceil(size / self.part_bytes), min(size // SMALL_PART_BYTES, cores), 1
        )

    def _write_parts(
        self, header_line: str, record_texts: DataFrame, size_bytes: int, folder: str
    ) -> dict:
        text = F.col("record_text")
        is_record = F.col("record_id").isNotNull()
        header_df = self.spark.range(1, numPartitions=1).select(
            F.lit(None).cast("long").alias("record_id"),
            F.lit(header_line).alias("record_text"),
        )
        can_round_trip = is_complete_record(text) & (is_record | (text != ""))
        observation = Observation()
        lines = (
            header_df.unionByName(record_texts)
            .repartitionByRange(
                self._part_count(size_bytes), F.asc_nulls_first("record_id")
            )
            .sortWithinPartitions(F.asc_nulls_first("record_id"))
            .observe(
                observation,
                F.count("record_id").alias("record_count"),
                F.count_if(is_record & (text != "")).alias("row_count"),
                F.max(F.when(text != "", field_count(text)).otherwise(0)).alias(
                    "most_fields"
                ),
                F.bool_and(can_round_trip).alias("is_regular"),
            )
        )
        needs_header = (row_index_in_partition() == 0) & is_record
        output = F.when(
            needs_header, F.concat(F.lit(header_line + "\n"), text)
        ).otherwise(text)
        lines.select(output).write.option("maxRecordsPerFile", 0).mode(
            "overwrite"
        ).text(folder)
        return observation.get

    def _read_parts(self, snapshot: Snapshot, path: str) -> DataFrame:
        max_fields = self._marker(self.day_folder(snapshot))["most_fields"]
        schema = StructType(
            [StructField(name, StringType()) for name in snapshot.column_names()]
        )
        reader = self.spark.read.options(**RFC_4180_OPTIONS, maxColumns=max_fields + 1)
        return reader.csv(path, schema=schema, multiLine=True)

    def _read_day(self, snapshot: Snapshot, file_no: int) -> DataFrame:
        folder = self.day_folder(snapshot)
        marker = self._marker(folder)
        file_column = F.lit(file_no).alias("file_no")
        if not marker["is_regular"]:
            return split_records(
                self.spark.read.parquet(f"{folder}/records"), file_column
            )
        parts_df = self._read_parts(snapshot, f"{folder}/csv")
        part_name = parts_df.metadataColumn("_metadata")["file_name"]
        part_no = F.split_part(part_name, F.lit("-"), F.lit(2)).cast("long")
        return parts_df.select(
            file_column,
            (F.shiftleft(part_no, ROW_BITS) + row_index_in_partition()).alias(
                "src_row"
            ),
            F.array("*").alias("fields"),
        )


def _build_snapshot(snapshot_date: str, header: list[str], **kwargs) -> Snapshot:
    parsed_date = date.fromisoformat(snapshot_date)
    return Snapshot(snapshot_date=parsed_date, header=tuple(header), **kwargs)
