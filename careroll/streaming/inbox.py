"""File-based streaming sources and helpers for running streaming queries over them."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from careroll.functions.columns import utc_timestamp
from careroll.sources import filesystem
from careroll.sources.scratch import SCRATCH_WRITE_OPTIONS
from careroll.sources.tables import column_names
from careroll.sources.versioned import VersionedTable


@dataclass(frozen=True)
class Inbox:
    """A streaming source directory with a declared schema, scanned recursively for new files."""

    spark: SparkSession
    folder: str
    schema: str
    file_format: str = "parquet"
    options: Mapping[str, object] = field(default_factory=dict)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the inbox files."""
        reader = self.spark.readStream.options(**self.options, recursiveFileLookup=True)
        return reader.load(self.folder, self.file_format, self.schema)

    def deliver(self, df: DataFrame) -> None:
        """Append ``df`` to the inbox as new files."""
        projected_df = df.select(column_names(self.schema))
        projected_df.write.options(**self.options).save(
            self.folder, self.file_format, "append"
        )

    def replay(self, df: DataFrame, deliveries: int = 3) -> Iterator[int]:
        """Replay a table in ``received_at`` order, yielding after each similar-sized partition.

        This backfills a stream's tables from an archive through the same code path as the live job.
        All partitions are written in one pass to a staging directory hidden from streams. A later
        replay completes any interrupted one, then delivers only rows past its high-water mark.
        """
        received_at = F.col("received_at")
        replay_number = 1
        while previous := filesystem.read_marker(
            self.spark, self._replay_marker(replay_number)
        ):
            for part in range(1, previous["parts"] + 1):
                self._release(previous["name"], part)
            if previous["until"]:
                df = df.filter(
                    received_at > F.lit(previous["until"]).cast("timestamp_ntz")
                )
            replay_number += 1

        percentiles = [part / deliveries for part in range(1, deliveries + 1)]
        bounds_df = df.agg(
            F.percentile_approx(received_at, percentiles, 100),
            F.max(received_at).cast("string"),
        )
        bounds, high_water_mark = bounds_df.first()
        bounds_exceeded = [
            (received_at > utc_timestamp(bound)).cast("int")
            for bound in (bounds or [])[:-1]
        ]
        parts_df = df.select(
            *column_names(self.schema), sum(bounds_exceeded, F.lit(1)).alias("part")
        )

        replay_id = f"replay-{uuid.uuid4().hex}"
        writer = parts_df.write.options(**SCRATCH_WRITE_OPTIONS).options(**self.options)
        writer.save(f"{self.folder}/_{replay_id}", self.file_format, partitionBy="part")
        marker = {"name": replay_id, "parts": deliveries, "until": high_water_mark}
        filesystem.write_marker(self.spark, self._replay_marker(replay_number), marker)
        for part in range(1, deliveries + 1):
            self._release(replay_id, part)
            yield part

    def _replay_marker(self, replay_number: int) -> str:
        return f"{self.folder}/_replays/{replay_number}.json"

    def _release(self, replay_id: str, part: int) -> None:
        if filesystem.exists(
            self.spark, staging_dir := f"{self.folder}/_{replay_id}/part={part}"
        ):
            filesystem.rename(
                self.spark, staging_dir, f"{self.folder}/{replay_id}-{part}"
            )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all files that have arrived since the last run, then stop."""
    writer.trigger(availableNow=True).start(
        checkpointLocation=checkpoint_dir
    ).awaitTermination()


def update_table_from_stream(
    table: VersionedTable,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    transform_batch: Callable[[DataFrame, int], DataFrame | None],
) -> None:
    """Overwrite a table with each micro-batch's ``transform_batch`` result, unless it is ``None``.

    The batch ID is committed with the data, so the write is idempotent when Spark retries a batch
    after a crash.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.note().get("batch_id") == batch_id:
            # A stateful query only commits its state if the micro-batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        elif (result_df := transform_batch(batch_df, batch_id)) is not None:
            table.publish(result_df, batch_id=batch_id)

    run_available_now(writer.foreachBatch(process_batch), checkpoint_dir)
