"""A Parquet table hash-bucketed by key, so that small updates rewrite only a few buckets."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careroll.errors import RegistryError
from careroll.sources import filesystem
from careroll.sources.tables import create_local_dataframe


@dataclass(frozen=True)
class BucketedTable:
    """A table whose buckets are written to new folders and committed by a versioned marker.

    Each marker lists the paths of all buckets. Supports concurrent readers but only one writer.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: str
    bucket_count: int

    def bucket(self) -> Column:
        """Return an expression for a row's bucket ID."""
        return F.pmod(F.xxhash64(self.key), F.lit(self.bucket_count))

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets, or all buckets by default."""
        _, bucket_paths = self._current()
        selected = (
            bucket_paths
            if buckets is None
            else [bucket_paths[bucket] for bucket in buckets]
        )
        if paths := [
            f"{self.folder}/{bucket_path}" for bucket_path in selected if bucket_path
        ]:
            return self.spark.read.schema(self.schema).parquet(*paths)
        return create_local_dataframe(self.spark, [], self.schema)

    def replace(self, buckets: Collection[int], df: DataFrame) -> None:
        """Atomically overwrite the given buckets with ``df``."""
        version, paths = self._current()
        write_id = uuid.uuid4().hex
        bucketed_df = df.withColumn("bucket", self.bucket()).hint("rebalance", "bucket")
        bucketed_df.write.partitionBy("bucket").parquet(f"{self.folder}/{write_id}")
        written = filesystem.list_names(self.spark, f"{self.folder}/{write_id}")
        for bucket in buckets:
            paths[bucket] = (
                f"{write_id}/bucket={bucket}" if f"bucket={bucket}" in written else None
            )
        marker_path = f"{self.folder}/states/{version + 1}"
        filesystem.write_marker(self.spark, marker_path, {"places": paths})

    def _current(self) -> tuple[int, list[str | None]]:
        names = filesystem.list_names(self.spark, f"{self.folder}/states")
        version = max((int(name) for name in names if name.isdecimal()), default=0)
        if not version:
            return 0, [None] * self.bucket_count
        paths = filesystem.read_marker(self.spark, f"{self.folder}/states/{version}")[
            "places"
        ]
        if len(paths) != self.bucket_count:
            raise RegistryError(
                f"{self.folder} has {len(paths)} buckets, not {self.bucket_count}"
            )
        return version, paths
