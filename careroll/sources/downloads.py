"""Raw downloads, which may be truncated, misnamed or duplicated."""

from collections.abc import Collection, Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.functions.columns import ColumnOrName, array_literal, evaluate_once
from careroll.functions.csv_fields import split_record
from careroll.settings import DATASETS
from careroll.sources.snapshots import (
    EXTRA_FIELDS_MESSAGE,
    Snapshot,
    SnapshotStore,
    parse_file_name,
)
from careroll.sources.tables import read_table, repartition_for_parallelism

FILES_TABLE = "snapshot_files"
RECORDS_TABLE = "snapshot_records"


def parse_header(header_line: Column) -> Column:
    """Split a header line into fields. An empty line yields an empty array."""
    return F.when(header_line != "", split_record(header_line)).otherwise(F.array())


def split_records(record_texts: DataFrame, file_column: ColumnOrName) -> DataFrame:
    """Parse non-empty records, returning ``file_column``, ``src_row`` and ``fields``."""
    text = F.col("record_text")
    return record_texts.filter(text != "").select(
        file_column,
        F.col("record_id").alias("src_row"),
        evaluate_once(split_record(text)).alias("fields"),
    )


def collect_first_records(record_texts: DataFrame, count: int) -> list[list[str]]:
    """Parse and collect only the first ``count`` non-empty records of a single file."""
    text = F.col("record_text")
    head_df = record_texts.filter(text != "").orderBy("record_id").limit(count)
    return [
        fields
        for _, fields in sorted(
            head_df.select("record_id", split_record(text)).collect()
        )
    ]


class Downloads(SnapshotStore):
    """A log of downloaded CSV files with their unparsed records.

    ``files`` has ``file_id`` (download order), ``file_name``, ``is_complete`` and
    ``header_line``. ``record_texts`` has ``file_id``, ``record_id`` (order within the file)
    and ``record_text``. Only files named after one of ``datasets`` are treated as snapshots.
    """

    def __init__(
        self,
        files: DataFrame,
        record_texts: DataFrame,
        datasets: Sequence[str] = DATASETS,
    ):
        self.spark = files.sparkSession
        self.datasets = tuple(datasets)
        self.files = files.withColumns(parse_file_name(F.col("file_name"), datasets))
        self.record_texts = record_texts
        self._snapshots: list[Snapshot] | None = None
        self._listing = Lock()

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, datasets: Sequence[str] = DATASETS
    ) -> "Downloads":
        """Load downloads from the files and records tables in ``data_dir``."""
        files = read_table(spark, data_dir, FILES_TABLE)
        return cls(files, read_table(spark, data_dir, RECORDS_TABLE), datasets)

    def with_broken(self, file_ids: Collection[int]) -> "Downloads":
        """Return a copy with the given unreadable files marked as incomplete."""
        is_complete = F.col("is_complete") & ~F.col("file_id").isin(*file_ids)
        files = self.files.withColumn("is_complete", is_complete)
        return Downloads(files, self.record_texts, self.datasets)

    def usable_files(self) -> DataFrame:
        """Deduplicate files, keeping the first complete download per dataset and date."""
        return (
            self.files.filter(F.col("is_complete") & F.col("dataset").isNotNull())
            .groupBy("dataset", "snapshot_date")
            .agg(F.min(F.struct("file_id", "file_name", "header_line")).alias("first"))
            .select("dataset", "snapshot_date", "first.*")
        )

    def snapshots(self) -> list[Snapshot]:
        with self._listing:
            if self._snapshots is None:
                files = self.usable_files().select(
                    "*", parse_header(F.col("header_line"))
                )
                self._snapshots = sorted(
                    Snapshot(*attrs, header=tuple(header))
                    for *attrs, header in files.collect()
                )
            return self._snapshots

    def texts_of(self, snapshot: Snapshot) -> DataFrame:
        """Return ``record_id`` and ``record_text`` for a file, including empty records."""
        file_records = self.record_texts.filter(F.col("file_id") == snapshot.file_id)
        return file_records.select("record_id", "record_text")

    def sizes(self, snapshots: Sequence[Snapshot]) -> dict[Snapshot, int]:
        """Compute the size in bytes of each file's records in a single pass."""
        is_selected = F.col("file_id").isin(
            [snapshot.file_id for snapshot in snapshots]
        )
        size = F.sum(F.octet_length("record_text") + 1)
        sizes = dict(
            self.record_texts.filter(is_selected).groupBy("file_id").agg(size).collect()
        )
        return {snapshot: sizes.get(snapshot.file_id, 0) for snapshot in snapshots}

    def records(self, snapshots: Sequence[Snapshot]) -> DataFrame:
        file_ids = [snapshot.file_id for snapshot in snapshots]
        file_no = (
            F.array_position(array_literal(file_ids, "long"), F.col("file_id")) - 1
        )
        selected_df = self._all_records.filter(F.col("file_id").isin(file_ids))
        return selected_df.select(
            file_no.cast("int").alias("file_no"), "src_row", "fields"
        )

    def first_records(self, snapshot: Snapshot, count: int) -> list[list[str]]:
        return collect_first_records(self.texts_of(snapshot), count)

    def row_count(self, snapshot: Snapshot) -> int:
        return self.texts_of(snapshot).filter(F.col("record_text") != "").count()

    def fitting_records(self, snapshot: Snapshot) -> DataFrame:
        is_valid = F.size("fields") <= len(snapshot.header)
        extra_fields_error = F.raise_error(
            f"{snapshot.file_name} {EXTRA_FIELDS_MESSAGE}"
        )
        fields = F.when(is_valid, F.col("fields")).otherwise(extra_fields_error)
        return self.records([snapshot]).withColumn("fields", fields)

    @cached_property
    def _all_records(self) -> DataFrame:
        return split_records(
            repartition_for_parallelism(self.record_texts, "record_id"), "file_id"
        )
